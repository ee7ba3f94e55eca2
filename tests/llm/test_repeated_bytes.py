"""Repeated-byte removal against a search for every string of the given length."""

import random

import pytest

from tripyard.llm import repeated_bytes
from tripyard.llm.repeated_bytes import remove_repeated_bytes


def brute_force(rows, length):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - length + 1):
            string = data[at : at + length]
            if string in seen:
                covered[at : at + length] = b"\x01" * length
            seen.add(string)
        spans = [i for i in range(len(data)) if covered[i] and (i == 0 or not covered[i - 1])]
        out[doc_id] = (len(data), len(spans), bytes(b for b, c in zip(data, covered) if not c))
    return out


def made_up_rows():
    """Invented texts with shared passages, edited copies, periodic runs and exact copies."""
    rng = random.Random(3)
    chars = lambda n: "".join(rng.choice("abcd éß\n") for _ in range(n))
    passages = [chars(rng.randint(90, 400)) for _ in range(6)]
    rows = []
    for i in range(120):
        text = chars(rng.randint(0, 500))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            part = rng.choice(passages)
            cut = rng.randint(0, len(part) // 2)
            text = text[:at] + part[cut : rng.randint(cut, len(part))] + text[at:]
        rows.append((i, text))
    rows += [(200 + i, rows[i][1]) for i in range(20)]
    rows += [(230 + i, rows[i][1][: 150 + i] + "#" + rows[i][1][150 + i :]) for i in range(20)]
    rows += [(260, None), (261, ""), (262, "ab" * 300), (263, "x" * 99), (264, "x" * 100), (265, "x" * 101),
             (266, "ab" * 200), (267, passages[0]), (268, chars(600_000)), (269, "y" + rows[3][1])]
    return rows


@pytest.mark.parametrize("bucket_bytes", [1 << 22, 1 << 12])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, bucket_bytes):
    """In one bucket, and in several whose boundaries cut groups of equal strings."""
    monkeypatch.setattr(repeated_bytes, "_BUCKET_BYTES", bucket_bytes)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1, b"") for i, t in rows], "doc_id long, text string, place int, kept binary")
    got = remove_repeated_bytes(docs.repartition(6)).collect()
    assert {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept)) for r in got} == brute_force(rows, 100)
    assert len(got) == len(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(100))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "ab"), (None, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), len(r.kept)) for r in remove_repeated_bytes(docs).collect())
    assert got == [("1", len(text)), ("1", len(text)), ("2", 0), ("None", 0), ("None", 2)]
    assert remove_repeated_bytes(docs.limit(0)).count() == 0
