"""Targets, quotas and the documents taken, against plain Python versions."""

import heapq
import random

from pyspark.sql import functions as F

from tripyard.llm.source_mixing import highest_quotients, mix_sources, repeat_by_mix


def targets(sizes, weights=(3, 1, 2)):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in full]
        rest = left - sum(full.values())
        total = sum(weight[s] for s in free)
        over = [s for s in free if rest * weight[s] / total > 2 * sizes[s]]
        if not over:
            return full | {s: rest * weight[s] / total for s in free}
        full |= {s: 2 * sizes[s] for s in over}


def test_quotients_equal_a_heap(spark):
    rng = random.Random(8)
    rows = [(g, p, rng.choice([0, 1, 5, rng.randint(1, 4000)])) for g in "abc" for p in range(rng.randint(1, 12))]
    seats = {"a": 0, "b": 37, "c": 500}
    df = spark.createDataFrame([(g, p, v, seats[g]) for g, p, v in rows], "g string, p int, v long, seats long")
    got = {(r.g, r.p): r.seats_won for r in highest_quotients(df, "v", F.col("seats"), ["g"], ["g", "p"]).collect()}
    want = {(g, p): 0 for g, p, _ in rows}
    for g in "abc":
        heap = [(-v, p, v) for h, p, v in rows if h == g and v]
        heapq.heapify(heap)
        for _ in range(seats[g]):
            _, p, v = heapq.heappop(heap)
            want[g, p] += 1
            heapq.heappush(heap, (-v / (2 * want[g, p] + 1), p, v))
    assert got == want


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    names = ["a", "b", "é", "B", None, "big"]
    rows = [(i, "w " * rng.randint(0, 300), rng.choice([*names, "big", "big", "big"]), 1) for i in range(900)]
    rows += [(2000, None, "a", 1), (2001, "one two", "tiny", 1), (None, "a b c", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(docs, block_words=20, shard_docs=60).collect()
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = targets(sizes)
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in found)
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert all(abs(r.target - want[source]) < 1e-6 and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) <= max(40, 0.02 * want[source]), source
    again = mix_sources(docs.repartition(7), block_words=20, shard_docs=60).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "a b c d", "s", "x") for i in range(50)] + [(1, "a b c d", "s", "x"), (None, None, None, None)],
                                 "doc_id long, text string, source string, n string")
    mixed = repeat_by_mix(docs)
    assert mixed.columns == docs.columns and 60 <= mixed.count() <= 95
    assert mix_sources(docs.limit(0)).count() == 0 and repeat_by_mix(docs.limit(0)).count() == 0
