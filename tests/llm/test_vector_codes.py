"""Codes and codebooks against a version in plain Python that compares every entry."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np

from tripyard.llm.vector_codes import codebooks_digest, compress_vectors, nearest_entries, with_label_error

EMBEDDINGS = "vec_id long, embedding array<float>, label int, code string, error int"


def expected(rows):
    usable = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(usable[0][1]) // 8
    cut = lambda v: [v[k : k + width] for k in range(0, len(v), width)]
    parts = [cut(v) for _, v, _ in usable]
    smallest = sorted(range(len(usable)), key=lambda r: usable[r][0])[:16]
    books = [[parts[r][p] for r in smallest] for p in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((far(part, entry), i) for i, entry in enumerate(book))
    for _ in range(6):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for row in parts:
                groups[nearest(row[p], book)[1]].append(row[p])
            books[p] = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else entry for i, entry in enumerate(book)]
    coded, by_label = {}, defaultdict(int)
    for (i, _, label), row in zip(usable, parts):
        found = [nearest(part, book) for part, book in zip(row, books)]
        coded[i] = ("".join(f"{entry:02x}" for _, entry in found), sum(d for d, _ in found), label)
        by_label[label] += coded[i][1]
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: (code, error, by_label[label]) for i, (code, error, label) in coded.items()}, hashlib.sha256(numbers.encode()).hexdigest()


def test_equals_plain_version(spark):
    rng = random.Random(5)
    vector = lambda: [float(np.float32(rng.choice([rng.gauss(0, 0.1), 0.25, 0.0]))) for _ in range(24)]
    rows = [(i * 3 - 50, vector(), rng.choice([1, 2, None])) for i in range(500)]
    rows += [(2000 + i, rows[7][1], 1) for i in range(300)]  # many copies
    rows += [(-90, None, 1), (-91, [None] * 24, 1), (-92, [math.nan] * 24, 2), (-93, [math.inf] + [0.0] * 23, 2), (5000, [40.0] * 24, 3)]
    vectors = spark.createDataFrame([(*r, "x", 0) for r in rows], EMBEDDINGS).repartition(4)
    coded, codebooks = compress_vectors(vectors)
    wanted, digest = expected(rows)
    assert codebooks_digest(codebooks) == digest
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in with_label_error(coded).collect()} == wanted


def test_ties_go_to_the_lower_entry():
    rng = np.random.default_rng(1)
    for _ in range(60):
        entries, parts = rng.integers(-2, 3, (rng.integers(1, 20), 3)), rng.integers(-3, 4, (40, 3))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        code, best = nearest_entries(parts, entries)
        assert (code == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_odd_tables(spark):
    rows = [(1, [1e30] * 5, 1), (1, [1e30] * 5, 1), (None, [-1e30] * 5, None), (2, [0.0] * 4, 1), (3, [], 1)]
    vectors = spark.createDataFrame([(*r, "x", 0) for r in rows], EMBEDDINGS)
    found = with_label_error(compress_vectors(vectors)[0]).collect()
    assert sorted((r.vec_id or 0, r.error) for r in found) == [(0, 0), (1, 0), (1, 0)]
    assert with_label_error(compress_vectors(vectors.limit(0))[0]).count() == 0
