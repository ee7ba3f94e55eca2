"""Passages that two places share, each to its full length.

A passage pasted into the middle of a line is no paragraph of its own. It is
found by anchors: of every eight neighbouring runs of eight words the one with
the smallest hash, so that any 15 words two places share hold a common anchor.

1. Anchors are range-partitioned and sorted by hash and place. Each one behind
   an equal one is matched with the first of them. Ranges split an anchor that
   very many documents hold; the few hashes at the edges of ranges are compared
   once more, so that all ranges agree on the first place.
2. Matched anchors of a document that keep the same distance from their first
   place become one run: one row per shared passage, however long it is.
3. A passage ends within 16 words of its outermost anchors. Only these words
   are compared, to follow each match word by word to both its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.word_sets import row_blocks, sequence_hasher, utf8_bytes, word_hashes
from tripyard.session import discard, saved

_GRAM_WORDS = _WINDOW_GRAMS = 8  # a window no longer than a gram never reaches from one text into the next
_REACH = _GRAM_WORDS + _WINDOW_GRAMS
# What ``_surroundings`` tells of a run: the hashes of the words before and after it, and where it would begin and end with them.
_SIDES = (_REACH, _REACH, _REACH + 1, _REACH + 1)


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) -> gram, doc_id and word (counted from 0) of each anchor."""
    for batch in batches:
        data, offsets = utf8_bytes(batch.column(1))
        ids = np.asarray(batch.column(0))
        for first, last in row_blocks(offsets):
            words, _, firsts = word_hashes(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            at = np.arange(len(words))
            whole = at + _GRAM_WORDS <= np.repeat(firsts[1:], np.diff(firsts))
            grams = sequence_hasher(words)(at, np.minimum(at + _GRAM_WORDS, len(words)))
            padded = np.full(len(grams) + _WINDOW_GRAMS - 1, 2**64 - 1, dtype=np.uint64)
            padded[: len(grams)][whole] = grams[whole]
            windows = np.flatnonzero(whole)
            lowest = np.lib.stride_tricks.sliding_window_view(padded, _WINDOW_GRAMS)[windows].argmin(axis=1)
            chosen = np.unique(windows + lowest)
            text = np.searchsorted(firsts, chosen, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[chosen].view(np.int64)), pa.array(ids[first + text]), pa.array(chosen - firsts[text])],
                names=["gram", "doc_id", "word"])


_MATCH = ["doc_id", "word", "first_doc_id", "first_word"]


def _match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted anchors -> those behind an equal one with the first of these, and the first and last gram of the range with its first place."""
    head = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        gram, doc, word = (np.asarray(column) for column in batch.columns)
        new = np.append(True, gram[1:] != gram[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(gram)), 0))
        first_doc, first_word = doc[first], word[first]
        if last is not None and last[0] == gram[0]:
            first_doc[first == 0], first_word[first == 0] = last[1:]
        head = head or (int(gram[0]), int(doc[0]), int(word[0]))
        last = int(gram[-1]), int(first_doc[-1]), int(first_word[-1])
        later = (doc != first_doc) | (word != first_word)
        columns = [pa.array(values[later]) for values in (doc, word, first_doc, first_word)]
        yield pa.RecordBatch.from_arrays([*columns, pa.nulls(int(later.sum()), pa.int64())], names=[*_MATCH, "edge"])
    if head is not None:
        edge, doc, word = (pa.array(values, pa.int64()) for values in zip(*{head, last}))
        yield pa.RecordBatch.from_arrays([doc, word, doc, word, edge], names=[*_MATCH, "edge"])


def _matches(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """doc_id and word of every anchor that stands somewhere before, and where it stands first; and the saved table behind them."""
    anchors = saved(texts.mapInArrow(_anchor_batches, "gram long, doc_id long, word long"), "anchors")
    order = ["gram", "doc_id", "word"]
    found = saved(
        anchors.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_match_batches, ", ".join(f"{name} long" for name in [*_MATCH, "edge"])), "matches")
    discard(anchors)

    edges = found.where("edge is not null")
    place = F.struct("doc_id", "word")
    true_first = edges.groupBy("edge").agg(F.min(place).alias("true_first"))
    moved = edges.join(true_first, "edge").where(place > F.col("true_first")).select(
        F.col("doc_id").alias("local_doc"), F.col("word").alias("local_word"), "true_first").distinct()
    within = found.where("edge is null").join(
        F.broadcast(moved),  # at most two rows per range
        (F.col("first_doc_id") == F.col("local_doc")) & (F.col("first_word") == F.col("local_word")), "left")
    matched = within.select(
        "doc_id", "word", F.coalesce("true_first.doc_id", "first_doc_id").alias("first_doc_id"),
        F.coalesce("true_first.word", "first_word").alias("first_word"),
    ).unionByName(moved.select(
        F.col("local_doc").alias("doc_id"), F.col("local_word").alias("word"),
        F.col("true_first.doc_id").alias("first_doc_id"), F.col("true_first.word").alias("first_word")))
    return matched, found


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, matched anchors) -> doc_id, first and last anchor of each run, first_doc_id and the distance to the first place."""
    for batch in batches:
        lists = batch.column(1)
        row = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
        word, first_doc, first_word = (np.asarray(lists.flatten().field(i)) for i in range(3))
        shift = first_word - word
        order = np.lexsort((word, shift, first_doc, row))
        row, word, first_doc, shift = row[order], word[order], first_doc[order], shift[order]
        apart = np.diff(word) > _REACH
        for values in (row, first_doc, shift):
            apart |= np.diff(values) != 0
        begins = np.flatnonzero(np.append(True, apart)[: len(word)])
        ends = np.append(begins[1:], len(word))[: len(begins)] - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.asarray(batch.column(0))[row[begins]]), *(pa.array(v) for v in (word[begins], word[ends], first_doc[begins], shift[begins]))],
            names=["doc_id", "first", "last", "first_doc_id", "shift"])


def _packed(numbers: np.ndarray) -> pa.Array:
    """Rows of 32-bit numbers as one binary value each, which Spark moves as a whole.

    The lowest bytes of all numbers come first, the highest last: those of small
    numbers are equal and compress well.
    """
    rows, width = numbers.shape
    by_weight = np.ascontiguousarray(numbers, dtype="<i4").view(np.uint8).reshape(rows, width, 4).transpose(0, 2, 1)
    ends = pa.array(np.arange(rows + 1, dtype=np.int32) * 4 * width)
    return pa.Array.from_buffers(pa.binary(), rows, [None, ends.buffers()[1], pa.py_buffer(np.ascontiguousarray(by_weight))])


def _unpacked(column: pa.Array, width: int) -> np.ndarray:
    """The rows of ``width`` numbers that ``_packed`` was given."""
    start, size = column.offset * 4 * width, len(column) * 4 * width
    by_weight = np.frombuffer(column.buffers()[2], dtype=np.uint8)[start : start + size].reshape(-1, 4, width)
    return np.ascontiguousarray(by_weight.transpose(0, 2, 1)).view("<i4")[:, :, 0]


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, runs) -> each run with the hashes of the words before and after it, outwards, and the bytes where it would begin and end with them.

    A hash of -1 stands for no word. Of the bytes, the first is a place and the
    others are steps from one to the next.
    """
    steps = np.arange(_REACH)
    for batch in batches:
        data, offsets = utf8_bytes(batch.column(1))
        ids, lists = np.asarray(batch.column(0)), batch.column(2)
        row = np.repeat(np.arange(len(ids)), np.asarray(lists.value_lengths()))
        runs = lists.flatten()
        firsts_of_runs, lasts_of_runs = (np.asarray(runs.field(i)) for i in range(2))
        for low, high in row_blocks(offsets):
            cuts = offsets[low : high + 1] - offsets[low]
            words, position, firsts = word_hashes(data[offsets[low] : offsets[high]], cuts)
            here = np.flatnonzero((row >= low) & (row < high))
            text = row[here] - low
            begin, end = firsts[text] + firsts_of_runs[here], firsts[text] + lasts_of_runs[here] + _GRAM_WORDS
            inside = end <= firsts[text + 1]  # fails only where several texts share a doc_id
            here, text, begin, end = here[inside], text[inside], begin[inside], end[inside]
            hashes = np.append((words >> np.uint64(33)).astype(np.int32), np.int32(-1))
            at = np.append(position, cuts[-1])
            before, after = begin[:, None] - 1 - steps, end[:, None] + steps
            before_hash = hashes[np.where(before >= firsts[text][:, None], before, -1)]
            after_hash = hashes[np.where(after < firsts[text + 1][:, None], after, -1)]
            starts = at[np.maximum(np.hstack([begin[:, None], before]), firsts[text][:, None])] - cuts[text][:, None]
            ends = np.minimum(at[np.minimum(np.hstack([after, after[:, -1:] + 1]), len(words))], cuts[text + 1][:, None]) - cuts[text][:, None]
            starts[:, 1:], ends[:, 1:] = np.diff(starts), np.diff(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row[here]]), *(runs.field(i).take(pa.array(here)) for i in range(4)),
                 _packed(np.hstack([before_hash, after_hash, starts, ends]))],
                names=["doc_id", "first", "last", "first_doc_id", "shift", "around"])


def _place_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, first_doc_id, surroundings of both places) -> doc_id, start, end, cluster, first_doc_id and removed of both places."""
    for batch in batches:
        doc, first_doc = (np.asarray(batch.column(i)) for i in range(2))
        own, other = (np.split(_unpacked(batch.column(i), sum(_SIDES)), np.cumsum(_SIDES[:-1]), axis=1) for i in (2, 3))
        reach = [np.cumprod((own[side] == other[side]) & (own[side] >= 0), axis=1).sum(axis=1) for side in (0, 1)]
        rows = np.arange(len(doc))
        spans = [[np.cumsum(sides[2 + side], axis=1)[rows, reach[side]] for side in (0, 1)] for sides in (own, other)]
        cluster = spans[1][0]
        columns = [
            np.append(doc, first_doc), *(np.append(own, first).astype(np.int64) for own, first in zip(*spans)),
            np.tile(cluster, 2).astype(np.int64), np.tile(first_doc, 2), np.repeat([True, False], len(doc))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in columns], names=["doc_id", "start", "end", "first_start", "first_doc_id", "removed"])


def shared_passages(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Places of passages that occur twice or more: doc_id, start, end, cluster, first_doc_id, removed.

    ``texts`` has doc_id (long, not null) and text. start and end count bytes.
    ``removed`` is false for the first place of a passage. A place counts if it,
    together with others that it touches, has at least ``min_bytes``.
    """
    matches, found = _matches(texts)
    matched = matches.groupBy("doc_id").agg(F.collect_list(F.struct("word", "first_doc_id", "first_word")).alias("anchors"))
    runs = saved(matched.mapInArrow(_run_batches, "doc_id long, first long, last long, first_doc_id long, shift long"), "runs")
    discard(found)

    # A first place is looked up once for all its copies; it has no first_doc_id of its own.
    first_places = runs.select(
        F.col("first_doc_id").alias("doc_id"), (F.col("first") + F.col("shift")).alias("first"), (F.col("last") + F.col("shift")).alias("last")).distinct()
    wanted = runs.unionByName(first_places, allowMissingColumns=True).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last", "first_doc_id", "shift")).alias("runs"))
    around = saved(
        # One text per doc_id, the longest. Joined by doc_id, the rows lie together already, so this moves nothing.
        texts.join(wanted, "doc_id").groupBy("doc_id")
        .agg(F.max(F.struct(F.octet_length("text"), "text")).alias("longest"), F.first("runs").alias("runs"))
        .select("doc_id", "longest.text", "runs")
        .mapInArrow(_surroundings, "doc_id long, first long, last long, first_doc_id long, shift long, around binary"),
        "surroundings")
    discard(runs)
    first_around = around.where("first_doc_id is null").select(
        F.col("doc_id").alias("first_doc_id"), F.col("first").alias("f"), F.col("last").alias("l"), F.col("around").alias("first_around"))
    places = saved(
        around.where("first_doc_id is not null")
        .withColumn("f", F.col("first") + F.col("shift")).withColumn("l", F.col("last") + F.col("shift"))
        .join(first_around, ["first_doc_id", "f", "l"])
        .select("doc_id", "first_doc_id", "around", "first_around")
        .mapInArrow(_place_batches, "doc_id long, start long, end long, first_start long, first_doc_id long, removed boolean")
        .distinct(), "places")
    discard(around)

    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    together = Window.partitionBy("doc_id", "island")
    return (
        places.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("island", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("bytes", F.max("end").over(together) - F.min("start").over(together))
        .where(F.col("bytes") >= min_bytes)
        .select("doc_id", "start", "end", F.xxhash64("first_doc_id", "first_start").alias("cluster"), "first_doc_id", "removed"))
