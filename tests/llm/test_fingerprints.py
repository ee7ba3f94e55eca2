"""The winnowing rule on its own hashes, the match guarantee, and the order of documents."""

import hashlib
import random

from pyspark.sql import functions as F

from tripyard.llm.fingerprints import document_fingerprints, hashes, positions, with_fingerprint, with_next_document
from tripyard.llm.id_ranges import range_number


def made_up_texts():
    rng = random.Random(12)
    shared = [f"w{rng.randint(0, 10**6)}" for _ in range(4)]
    texts = []
    for i in range(60):
        words = [rng.choice("abcd") + str(rng.randint(0, 3 if i % 2 else 10**6)) for _ in range(rng.randint(0, 120))]
        if i % 3 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = shared
        texts.append("  \n".join(words))
    return texts + [None, "", " ", "one", "one two three four", "one two three four five", "same " * 50]


def test_windows_choose_the_rightmost_minimum(spark):
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    # hash of every three-word run, computed apart from the operator's own array steps
    grams = {}
    runs = [(i, p, (t or "").split()[p : p + 3]) for i, t in enumerate(texts) for p in range(max(0, len((t or "").split()) - 2))]
    pair = lambda a, b: F.xxhash64(a, b)
    one = [F.xxhash64(F.col("run")[k]) for k in range(3)]
    packed = pair(pair(one[0], one[1]), one[2])
    for r in spark.createDataFrame(runs, "i int, p int, run array<string>").select("i", "p", F.shiftrightunsigned(packed, 31).alias("h")).collect():
        grams.setdefault(r.i, {})[r.p] = r.h
    found = with_fingerprint(df, "text", "f").select("i", F.transform("f", lambda x: F.shiftright(x, 30)).alias("h"), positions(F.col("f")).alias("p"))
    for r in found.collect():
        own = grams.get(r.i)
        if own is None:
            assert len(r.h) == (1 if (texts[r.i] or "").split() else 0)
            continue
        chosen = set()
        for start in range(max(1, len(own) - 1)):
            window = {p: own[p] for p in range(start, min(start + 2, len(own)))}
            chosen.add(max(p for p in window if window[p] == min(window.values())))
        assert sorted(zip(r.p, r.h)) == sorted((p, own[p]) for p in chosen)


def test_a_shared_run_of_four_words_is_always_found(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(made_up_texts()[:60]) if i % 3 == 0], "i int, text string")
    sets = [set(r.h) for r in with_fingerprint(df, "text", "f").select(hashes(F.col("f")).alias("h")).collect()]
    assert all(a & b for a in sets for b in sets)


def test_next_document_and_edited_text(spark, scratch_dir):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "", "x", "é🙂ab" * rng.randint(1, 9), "word " * rng.randint(1, 40)])) for i in rng.sample(range(5000), 150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, hashes int")
    ordered = sorted(rows)
    want = {i: ordered[(k + 1) % len(ordered)][1] for k, (i, _) in enumerate(ordered)}
    assert {r.doc_id: r.next_text for r in with_next_document(docs, rows_per_bucket=7).collect()} == want

    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for r in document_fingerprints(spark, scratch_dir).collect():
        text, after = dict(rows)[r.doc_id] or "", want[r.doc_id] or ""
        half = len(text) // 2
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "doc_id long, text string")
    assert with_next_document(docs).count() == 4
    assert with_next_document(docs.limit(0)).count() == 0


def test_half_of_a_short_text_is_recognised(spark, scratch_dir):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    docs = spark.createDataFrame([(i, " ".join(word() for _ in range(8 + i % 12))) for i in range(240)], "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = document_fingerprints(spark, scratch_dir).collect()
    assert sum(r.near_edited == 0 for r in found) < 12 and sum(r.near_edited for r in found) / 240 > 0.2
    assert all(r.near_next == 0 for r in found)
    assert all(list(r.positions) == sorted(set(r.positions)) and r.positions for r in found)


def test_ids_of_any_spread_share_out_evenly(spark):
    rng = random.Random(9)
    spreads = {
        "hashed": [rng.randint(-(2**63), 2**63 - 1) for _ in range(5000)],
        "one far off": [*range(4999), 2**63 - 1],
        "clustered": [c * 10**12 + i for c in range(5) for i in range(1000)],
    }
    for name, ids in spreads.items():
        rows = spark.createDataFrame([(i,) for i in [*ids, None]], "id long")
        placed = [tuple(r) for r in rows.select("id", range_number(rows, "id", 500).alias("n")).collect()]
        in_order = [n for i, n in sorted(((i, n) for i, n in placed if i is not None))]
        assert in_order == sorted(in_order) and dict(placed)[None] == -1, name
        assert max(in_order.count(n) for n in set(in_order)) < 1000, name
