"""Rearranged texts against a plain string version, and the exact way back."""

import hashlib
import random
import re

from tripyard.llm.fill_in_middle import Chances, fill_in_middle, restore_texts

WORD = "[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+"


def expected(doc_id, text):
    tokens = re.findall(WORD, text or "")
    h = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text or ""
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_round_trip(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choice(["a", "<", "P>", "<S", "<M", " ", "\n", " ", "é", "🙂", " b"]) for _ in range(rng.randint(0, 40))) for _ in range(900)]
    texts += [None, "", " ", "\n \t", "a", "<P>", "x <M> y"] * 6 + ["é 🙂" * 700_000, " " * 300_000, "x" * 300_000] * 3
    rows = [(i, t, "form", 1) for i, t in enumerate(texts)] + [(None, "a b c d", "", 1), (7, "again a b", "", 1), (7, "again a b", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(5)
    arranged = fill_in_middle(docs)
    key = lambda rows: sorted(rows, key=repr)
    wanted = [(i, *expected(i, t)) for i, t, *_ in rows]
    assert {w[2] for w in wanted} == {"plain", "psm", "spm"}
    assert key(tuple(r) for r in arranged.collect()) == key(
        (*w, hashlib.sha256(w[-1].encode()).hexdigest()) for w in wanted)
    back = [(r.doc_id, r.text, r.restored_sha256) for r in restore_texts(arranged).collect()]
    assert key(back) == key((i, t or "", hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows)


def test_chances_and_empty_table(spark):
    docs = spark.createDataFrame([(i, f"a b {i}") for i in range(200)], "doc_id long, text string")
    forms = lambda **chances: {r.form for r in fill_in_middle(docs, Chances(**chances)).collect()}
    assert forms(cut=0) == {"plain"} and forms(cut=100, suffix_first=0) == {"psm"} and forms(cut=100, suffix_first=100) == {"spm"}
    assert restore_texts(fill_in_middle(docs.limit(0))).count() == 0
