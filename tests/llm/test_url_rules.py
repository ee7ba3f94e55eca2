"""Verdicts of allow and block lists against trying every rule on every url."""

import random
import re

from tripyard.llm.url_rules import RULES, judge_urls, rule_table

PAGES = "page_id long, url string, verdict string, rule int"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
    fitting = [
        (len(h + p), len(h), h + p, verdict) for h, p, verdict in ((lower(h), p, v) for h, p, v in rules)
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return host, path, *(max(fitting)[2:] if fitting else (None, "allow"))


def check(spark, urls, rules, rules_df=None):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], PAGES)
    found = judge_urls(pages.repartition(3), rule_table(spark, rules) if rules_df is None else rules_df).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {i: expected(u, rules) for i, u in enumerate(urls)}
    assert len(found) == len(urls)


def test_equals_trying_every_rule(spark):
    rng = random.Random(4)
    host = lambda: ".".join(rng.choice(["a", "b", "ab", "B", "", "é"]) for _ in range(rng.randint(1, 4)))
    path = lambda: "".join(rng.choice("/ab\U0010ffff") for _ in range(rng.randint(0, 6)))
    rules = list({(lower(h), p): (h, p, rng.choice(["allow", "block"])) for h, p in ((host(), path()) for _ in range(150))}.values())
    urls = [f"http://{host()}/{path()}{rng.choice(['', '?a/b', '#x'])}" for _ in range(600)]
    urls += ["http://a.b/ab/a"] * 700  # one address holds half of the rows
    urls += [None, "", "a.b/ab", "://", "http://", "http://a.b", "http://A.b?/ab", "x://a://b", "http://a.b/" + "ab/" * 50_000, "http://" + "a." * 20_000 + "b/ab"]
    check(spark, urls, rules)


def test_short_list_of_rules(spark):
    check(spark, [
        "https://www.Example.org/es/1", "https://example.org/en/17?x", "https://example.org/en/2", "https://badexample.org/es/1",
        "https://x.com/fr/", "https://x.com/fr", "https://x.com/de/1", "https://x.net/de/1", "https://example.org", "https://org.com/es/"], RULES)


def test_odd_rules_and_rows(spark):
    rules = spark.createDataFrame(
        [("a.b", None, "allow"), ("a.b", "/x", "allow"), ("A.B", "/x", "block"), (None, "/", "block"), ("b", "/", None), ("b/a", "", "block")],
        "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.b/x", "", 0), (1, "http://a.b/x", "", 0), (None, "http://b/a", "", 0), (None, "http://c.a.b", "", 0)], PAGES)
    found = sorted((r.page_id or 0, r.rule, r.verdict) for r in judge_urls(pages, rules, "none").collect() if r.rule)
    assert found == [(0, "a.b", "allow"), (1, "a.b/x", "block"), (1, "a.b/x", "block")]
    assert judge_urls(pages, rules.limit(0), "none").where("verdict = 'none' and rule is null").count() == 4
    assert judge_urls(pages.limit(0), rules).count() == 0
