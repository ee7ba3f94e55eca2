"""Allow and block lists over hosts and paths, applied to urls by a sorted sweep.

A rule names a host and the start of a path; it fits that host and all its
subdomains. Written with its labels reversed (``com/example#/en/``), a rule is
a prefix, and the keys that start with a prefix form one interval in sorted
order. A url has one key for each of its parent hosts that a rule could name.

Keys and interval ends are sorted together over many ranges. Intervals of
prefixes are nested or apart, so the number of open ones is the height of a
stack, and the rule on top of it is the last one that was opened at that
height. Ranges are swept independently: each also gets the rules that are
still open where it begins. Equal urls may fall into several ranges, so no
host and no address is ever one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.inputs import read_table
from tripyard.session import saved

# (host, start of the path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_OPEN, _URL, _CLOSE = 0, 1, 2


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """A short list of (host, path, verdict) as a table; long lists are read from files instead."""
    rows = F.array(*(F.struct(*(F.lit(v).alias(c) for v, c in zip(rule, ("host", "path", "verdict")))) for rule in rules))
    return spark.range(1).select(F.inline(rows))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both are empty where it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return _lower(part(1)), part(2)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    """Sort key of a host and path. Neither ``/`` nor ``#`` can stand in a host, so only whole labels match."""
    return F.concat(F.array_join(labels, "/"), F.lit("#"), path).cast("binary")


def _prepared(rules: DataFrame) -> DataFrame:
    """One row per distinct host and path: key, rule text, its size, verdict and number of labels."""
    host, path = _lower(F.col("host")), F.coalesce("path", F.lit(""))
    return (
        rules.where("host is not null and verdict is not null").where(~F.col("host").rlike("[/?#]"))
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
        .select(_key(_labels(F.col("host")), F.col("path")).alias("key"), F.size(_labels(F.col("host"))).alias("labels"),
                F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                         F.concat("host", "path").alias("rule"), "verdict").alias("found")))


def _open_rules(events: DataFrame) -> DataFrame:
    """For each range, the rules that were opened in an earlier range and are closed in this or a later one."""
    spans = (
        events.where(F.col("kind") != _URL).groupBy("rule_key")
        .agg(F.min("range").alias("first"), F.max("range").alias("last"), F.max("found").alias("found"))
        .where("last > first"))
    return spans.select(
        F.explode(F.sequence(F.col("first") + 1, F.col("last"))).alias("range"), F.col("rule_key").alias("key"),
        F.lit(_OPEN).alias("kind"), "found")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    The longest rule that fits decides, of equally long ones that with the
    longer host; ``rule`` is its host and path as one text. Without one, rule
    is null and the verdict is ``default``. ``rules`` has the columns host,
    path and verdict. A host and path listed with several verdicts has the
    last of them in alphabetical order, so block wins over allow. Rules
    without host or verdict, or with ``/``, ``?`` or ``#`` in the host, fit
    nothing; a null path is an empty one. A url that is null or has no ``://``
    has an empty host and path. Null and repeated page_ids are passed on as
    they are. Other columns of ``pages`` are not used.
    """
    listed = saved(_prepared(rules), "url-rules")
    # How many labels rules have: a short list, as a host has few.
    depths = sorted(row.labels for row in listed.select("labels").distinct().collect())

    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("row", F.monotonically_increasing_id())
    labels = _labels(F.col("host"))
    fitting = F.filter(F.array(*map(F.lit, depths)).cast("array<int>"), lambda n: n <= F.size(labels))
    points = (
        urls.select("*", F.posexplode_outer(fitting).alias("nth", "depth"))
        .select("row", *(F.when(F.coalesce("nth", F.lit(0)) == 0, F.col(c)).alias(c) for c in ("page_id", "host", "path")),
                F.coalesce(_key(F.slice(labels, F.lit(1), F.col("depth")), F.col("path")), F.lit(b"")).alias("key"),
                F.lit(_URL).alias("kind")))
    opened = listed.select(F.col("key").alias("rule_key"), "key", F.lit(_OPEN).alias("kind"), "found")
    # The byte FF stands in no text, so this key follows all that start with the rule.
    closed = listed.select(F.col("key").alias("rule_key"), F.concat("key", F.lit(b"\xff")).alias("key"), F.lit(_CLOSE).alias("kind"))
    events = saved(
        points.unionByName(opened.unionByName(closed, allowMissingColumns=True), allowMissingColumns=True)
        .repartitionByRange("key", "kind", "row").withColumn("range", F.spark_partition_id()), "url-ranges")

    so_far = lambda *groups: Window.partitionBy(*groups).orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    step = F.when(F.col("kind") == _OPEN, 1).when(F.col("kind") == _CLOSE, -1).otherwise(0)
    swept = (
        events.drop("rule_key").unionByName(_open_rules(events), allowMissingColumns=True)
        .withColumn("height", F.sum(step).over(so_far("range")))
        .withColumn("top", F.last("found", ignorenulls=True).over(so_far("range", "height"))))
    best = (
        swept.where(F.col("kind") == _URL).groupBy("row")
        .agg(*(F.max(c).alias(c) for c in ("page_id", "host", "path")), F.max(F.when(F.col("height") > 0, F.col("top"))).alias("top")))
    return best.select("page_id", "host", "path", "top.rule", F.coalesce("top.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the allow and block list for each page of the pages table."""
    return judge_urls(read_table(spark, folder, "pages"), rule_table(spark, RULES))
