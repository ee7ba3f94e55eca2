"""Operators against brute-force computations on small made-up inputs."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tripyard.operators.components import connected_components
from tripyard.operators.intervals import peak_overlap_per_day
from tripyard.operators.keys import number_rows, register_keys
from tripyard.operators.order_stats import group_median
from tripyard.operators.ranking import top_k_with_ties
from tripyard.operators.sequences import next_later, sessionize


def test_number_rows_is_dense_and_ordered_under_any_partitioning(spark):
    keys = [f"k_{i}" for i in random.Random(1).sample(range(10_000), 700)]
    for parts in (1, 5, 13):
        df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(parts)
        got = {r.key: r.sk for r in number_rows(df, [F.col("key").asc()], "sk", start_after=10).collect()}
        assert got == {k: i + 11 for i, k in enumerate(sorted(keys))}


def test_register_keys_knows_null_keys_again(spark):
    rows = spark.createDataFrame([("a", None), ("a", "x")], "id string, part string")
    first = register_keys(None, rows, ["id", "part"], "sk")
    assert {r.part: r.sk for r in first.collect()} == {"x": 1, None: 2}
    assert register_keys(first, rows, ["id", "part"], "sk").isEmpty()


def test_register_keys_appends_after_the_maximum(spark):
    first = register_keys(None, spark.createDataFrame([("b",), ("d",)], "id string"), ["id"], "sk")
    added = register_keys(first, spark.createDataFrame([("a",), ("d",), ("c",)], "id string"), ["id"], "sk")
    assert sorted(map(tuple, first.collect())) == [("b", 1), ("d", 2)]
    assert sorted(map(tuple, added.collect())) == [("a", 3), ("c", 4)]


def test_next_later_matches_brute_force(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice("abc"), rnd.randrange(0, 50) * 7) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, t long")
    got = sorted((r.g, r.t, r.nxt) for r in next_later(df, ["g"], "t", 40, "nxt").collect())
    want = sorted((g, t, min((u for h, u in rows if h == g and u > t), default=None)) for g, t in rows)
    assert got == want


def test_sessionize_matches_brute_force(spark):
    import datetime as dt

    base = dt.datetime(2025, 8, 1)
    offsets = [0, 100, 1901, 3701, 3701, 5501, 9000]
    df = spark.createDataFrame([("d", base + dt.timedelta(seconds=s), i) for i, s in enumerate(offsets)],
                               "driver string, t timestamp, i int")
    got = sorted((r.i, r.start) for r in sessionize(df, ["driver"], "t", ["i"], 1800, "start").collect())
    starts = {0: 0, 1: 0, 2: 1901, 3: 1901, 4: 1901, 5: 1901, 6: 9000}
    assert got == [(i, base + dt.timedelta(seconds=starts[i])) for i in range(7)]


def test_peak_overlap_matches_brute_force(spark):
    import datetime as dt

    rnd = random.Random(3)
    base = dt.datetime(2025, 8, 1)
    rows = []
    for _ in range(200):
        s = base + dt.timedelta(minutes=rnd.randrange(0, 3 * 24 * 60))
        rows.append((s, s + dt.timedelta(minutes=rnd.randrange(0, 300))))
    got = {r.day: r.peak_concurrent for r in peak_overlap_per_day(
        spark.createDataFrame(rows, "s timestamp, e timestamp"), "s", "e").collect()}
    want = defaultdict(int)
    for s, e in rows:
        if e <= s:
            continue
        day = s.date()
        while dt.datetime.combine(day, dt.time()) < e:
            lo = max(s, dt.datetime.combine(day, dt.time()))
            count = sum(1 for a, b in rows if a <= lo < b)
            want[day] = max(want[day], count)
            for a, b in rows:
                if a.date() == day and lo <= a < e:
                    want[day] = max(want[day], sum(1 for c, d in rows if c <= a < d))
            day += dt.timedelta(days=1)
    assert got == dict(want)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(4)
    edges = [(f"u{rnd.randrange(60)}", f"k{rnd.randrange(45)}") for _ in range(70)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, k in edges:
        parent[find(u)] = find(k)
    groups = defaultdict(list)
    for u in {u for u, _ in edges}:
        groups[find(u)].append(u)
    want = {u: min(members) for members in groups.values() for u in members}
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "node string, key string"), "node", "key").collect()}
    assert got == want


def test_group_median_matches_numpy(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", None]), float(rnd.randrange(100)), f"id{i}") for i in range(301)]
    rows.append(("b", None, "idx"))
    got = {r.g: r.m for r in group_median(spark.createDataFrame(rows, "g string, v double, id string"),
                                          "g", "v", "id", "m").collect()}
    for g in ("a", "b", None):
        assert got[g] == float(np.median([v for h, v, _ in rows if h == g and v is not None]))


def test_top_k_with_ties_includes_the_boundary(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 3)], "id string, n long")
    got = sorted((r.id, r.rank) for r in top_k_with_ties(df, [], [F.col("n").desc()], 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]


def test_connected_components_on_a_long_chain(spark):
    # u0 - k0 - u1 - k1 - ... - u199: one component whose smallest member is u000.
    edges = [(f"u{i:03d}", f"k{i:03d}") for i in range(200)] + [(f"u{i + 1:03d}", f"k{i:03d}") for i in range(199)]
    got = {r.component for r in connected_components(
        spark.createDataFrame(edges, "node string, key string"), "node", "key").collect()}
    assert got == {"u000"}


def test_previous_in_sequence_and_sessions_across_many_buckets(spark):
    import datetime as dt

    from tripyard.operators.sequences import previous_in_sequence, time_bucket

    rnd = random.Random(6)
    base = dt.datetime(2025, 8, 1)
    rows = [(rnd.choice("ab"), base + dt.timedelta(seconds=rnd.randrange(0, 20_000)), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, t timestamp, i int")
    # Ten-minute buckets: most neighbours and sessions cross a bucket boundary.
    prev = previous_in_sequence(df, ["g"], ["t", "i"], time_bucket("t", 600_000_000), ["i"]).collect()
    ordered = {g: sorted((t, i) for h, t, i in rows if h == g) for g in "ab"}
    want_prev = {i: (seq[k - 1][1] if k else None) for seq in ordered.values() for k, (_, i) in enumerate(seq)}
    assert {r.i: r.prev_i for r in prev} == want_prev
    sessions = sessionize(df, ["g"], "t", ["i"], 120, "start", bucket_micros=600_000_000).collect()
    want_start = {}
    for seq in ordered.values():
        start = None
        for k, (t, i) in enumerate(seq):
            if k == 0 or (t - seq[k - 1][0]).total_seconds() > 120:
                start = t
            want_start[i] = start
    assert {r.i: r.start for r in sessions} == want_start


def test_skew_safe_left_join_matches_a_plain_left_join(spark):
    from tripyard.operators.star import skew_safe_left_join

    rnd = random.Random(8)
    # One key holds about a third of the fact rows; some keys are missing from the lookup.
    fact_rows = [(i, "hot" if rnd.random() < 0.33 else f"k{rnd.randrange(300)}") for i in range(3000)]
    fact_rows.append((3000, None))
    fact = spark.createDataFrame(fact_rows, "id long, key string")
    lookup = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i + 2) for i in range(0, 300, 2)], "lk string, sk int")
    want = {r.id: r.sk for r in fact.join(lookup, fact.key == lookup.lk, "left").collect()}
    for limit in (0, 10_000):
        got = skew_safe_left_join(fact, lookup, "key", "lk", broadcast_rows=limit, salts=8).collect()
        assert len(got) == len(fact_rows)
        assert {r.id: r.sk for r in got} == want
