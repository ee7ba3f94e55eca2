"""Vectors compressed to short codes: each part of a vector becomes the index of its nearest codebook entry.

The nearest entry is found by the equal-average search. Entries are sorted by
the sum of their components. Starting where a part's own sum belongs, the
search widens to both sides; the squared gap between two sums, divided by the
number of components, is never more than the squared distance, so it ends
once that strictly exceeds the best distance found.

Components are whole numbers throughout, so every machine gets the same
codes. Codebooks are small; only they and their sums pass through the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.inputs import read_table
from tripyard.operators.star import skew_safe_left_join
from tripyard.session import saved

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``entries`` for each row of ``parts``, lower ones first, and its squared distance."""
    width = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums = entries.sum(axis=1)[order]
    code = np.zeros(len(parts), np.int64)
    best = np.full(len(parts), np.iinfo(np.int64).max // max(width, 1))
    open_rows, totals = np.arange(len(parts)), parts.sum(axis=1)
    above = np.searchsorted(sums, totals)
    below = above - 1
    for _ in range(len(entries)):
        gap_below = totals - sums[np.maximum(below, 0)]
        gap_above = sums[np.minimum(above, len(sums) - 1)] - totals
        down = (below >= 0) & ((above == len(sums)) | (gap_below <= gap_above))
        gap = np.where(down, gap_below, gap_above)
        going = gap * gap <= best[open_rows] * width
        open_rows, totals, above, below, down = (a[going] for a in (open_rows, totals, above, below, down))
        if not len(open_rows):
            break
        entry = order[np.where(down, below, above)]
        distance = ((parts[open_rows] - entries[entry]) ** 2).sum(axis=1)
        nearer = (distance < best[open_rows]) | ((distance == best[open_rows]) & (entry < code[open_rows]))
        best[open_rows[nearer]], code[open_rows[nearer]] = distance[nearer], entry[nearer]
        below, above = below - down, above + ~down
    return code, best


def _matrix(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of equal length as (row, part, component)."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), parts, -1)


def _sums(codebooks: np.ndarray) -> Callable:
    """Number and componentwise sum of the parts nearest to each entry, once per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, width = codebooks.shape
        totals = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), n_parts) if batch.num_rows else np.zeros((0, n_parts, width), np.int64)
            for part, entries in enumerate(codebooks):
                code, _ = nearest_entries(vectors[:, part], entries)
                order = np.argsort(code, kind="stable")
                present, first = np.unique(code[order], return_index=True)
                if len(present):
                    ones = np.ones((len(code), 1), np.int64)
                    totals[part, present] += np.add.reduceat(np.hstack([vectors[:, part], ones])[order], first, axis=0)
        places = np.flatnonzero(np.repeat(totals[..., -1:] > 0, width + 1, axis=2))
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(totals.ravel()[places], pa.int64())], names=["place", "total"])

    return run


def _codes(codebooks: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("parts"), len(codebooks))
                found = [nearest_entries(vectors[:, part], entries) for part, entries in enumerate(codebooks)]
                codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes]),
                     pa.array(sum(distance for _, distance in found), pa.int64())], names=["vec_id", "label", "code", "error"])

    return run


def whole_vectors(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """vec_id, label and parts: the components as whole numbers, filled up with zeros to a multiple of ``parts``.

    Leaves out vectors that are null or empty or hold a null, NaN or infinite
    component, and those whose length differs from that of the smallest
    vec_id. Numbers so large that squared distances would overflow (components
    beyond 4096 in vectors of up to 720 components) are cut to the largest
    allowed.
    """
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where((F.size("embedding") > 0) & ~broken)
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), F.size("embedding")).select(F.size("embedding")).first()
    size = first[0] if first else 0
    filled = -(-size // parts) * parts
    largest = min(1 << 24, (1 << 30) // max(filled // parts, math.isqrt(filled) + 1))
    number = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(largest)), F.lit(-largest)).cast("int")
    numbers = F.concat(F.transform("embedding", number), F.array_repeat(F.lit(0), filled - size))
    return usable.where(F.size("embedding") == size).select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), numbers.alias("parts"))


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` rounds over all rows of ``whole_vectors``.

    They start as the vectors with the ``entries`` smallest vec_ids, of equal
    ids those with smaller components; with fewer vectors there are fewer
    entries. An entry that no part is nearest to stays as it is.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "parts").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([row.parts for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        # One row per component of all entries, however many vectors there are.
        rows = (vectors.select("parts").mapInArrow(_sums(codebooks), "place long, total long")
                .groupBy("place").agg(F.sum("total").alias("total")).collect())
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        totals.flat[[row.place for row in rows]] = [row.total for row in rows]
        count = totals[..., -1:]
        codebooks = np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers joined by commas, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code and error of each usable vector) and the codebooks.

    ``code`` holds one index per part in two hexadecimal digits (so at most
    256 entries), ``error`` the squared distance between the vector and its
    code. See ``whole_vectors`` for the vectors that are left out. Repeated
    rows and ids are coded like any other. ``label`` is returned as text.
    """
    if entries > 256:
        raise ValueError("a code has room for 256 entries")
    numbers = saved(whole_vectors(vectors, parts), "whole-vectors")
    codebooks = learn_codebooks(numbers, parts, entries, rounds)
    return numbers.mapInArrow(_codes(codebooks), "vec_id long, label string, code string, error long"), codebooks


def with_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` with label_error, the error summed over all rows of the same label; null labels count as one.

    A sum too large for a long is null.
    """
    coded = coded.withColumn("label_key", F.coalesce(F.concat(F.lit("="), F.col("label")), F.lit("")))
    totals = coded.groupBy(F.col("label_key").alias("total_key")).agg(F.try_sum("error").alias("label_error"))
    return skew_safe_left_join(coded, totals, "label_key", "total_key").drop("label_key", "total_key")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and errors of each usable vector of the embeddings table, with a digest of the codebooks."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings"))
    return with_label_error(saved(coded, "vector-codes")).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
