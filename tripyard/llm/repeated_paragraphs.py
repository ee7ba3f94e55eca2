"""Paragraphs and passages that occur again in other documents, or again in the same one.

Paragraphs are lines. Near-copies among them are found by MinHash banding with
the number of bands tuned to the wanted recall, an exact Jaccard check of the
colliding paragraphs, and connected components; of each component the earliest
paragraph stays and the others are removed.

A passage pasted into the middle of a line is no paragraph of its own; see
``shared_passages``. What is shared counts only from ``min_bytes`` on, so that
phrases everyone uses are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.inputs import read_table
from tripyard.llm.near_copies import near_copy_components
from tripyard.llm.shared_passages import shared_passages
from tripyard.llm.word_sets import mix, row_blocks, utf8_bytes, word_hashes
from tripyard.session import discard, saved

SHINGLE_WORDS, PERCENT, BAND_ROWS = 5, 80, 2


def _paragraph_batches(min_words: int):
    """(doc_id, text) -> id, doc_id, start, end (bytes) and text of each line of at least ``min_words`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            ids = np.asarray(batch.column(0))
            for first, last in row_blocks(offsets):
                block, cuts = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                _, position, _ = word_hashes(block, cuts)
                edges = np.union1d(np.flatnonzero(block == 10) + 1, cuts)
                long_enough = pa.array(np.diff(np.searchsorted(position, edges)) >= min_words)
                text = np.searchsorted(cuts, edges[:-1], "right") - 1
                starts, docs = edges[:-1] - cuts[text], ids[first + text]
                lines = pa.LargeStringArray.from_buffers(
                    len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(block)))
                key = mix(mix(docs.astype(np.uint64)) + starts.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64)), pa.array(docs), pa.array(starts),
                        pa.array(edges[1:] - cuts[text]), lines.cast(pa.string()),
                    ],
                    names=["id", "doc_id", "start", "end", "text"],
                ).filter(long_enough)

    return run


def _marked(groups: DataFrame, group: str) -> DataFrame:
    """Rows of groups with two or more places: doc_id, start, end, cluster, first_doc_id, removed."""
    place = F.struct("doc_id", "start")
    firsts = saved(
        groups.groupBy(group).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1"),
        "clusters",
    )
    return groups.join(firsts.drop("places"), group).select(
        "doc_id", "start", "end", F.col(group).alias("cluster"), F.col("first.doc_id").alias("first_doc_id"),
        (place > F.col("first")).alias("removed"),
    )


def repeated_paragraphs(docs: DataFrame, min_words: int = 20, min_bytes: int = 150) -> DataFrame:
    """One row per place of a repeated paragraph or passage: doc_id, start, end, cluster, first_doc_id, removed.

    start and end count bytes of the UTF-8 text. Paragraphs of at least
    ``min_words`` words are linked at a Jaccard similarity of 0.8 on five-word
    shingles; the earliest place (smallest doc_id, then start) of a cluster has
    removed false. Documents without repeats, null texts and rows without a
    doc_id give no rows. Rows that repeat a doc_id count as one document listed
    twice. Other columns of ``docs`` are not used.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cut = _paragraph_batches(min_words)
    paragraphs = texts.mapInArrow(cut, "id long, doc_id long, start long, end long, text string")
    place = ["doc_id", "start", "end"]
    components = near_copy_components(
        paragraphs, SHINGLE_WORDS, PERCENT, BAND_ROWS, recall=0.9999, cut_from=(texts, cut), carried=place)
    shared = (
        components.join(components.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "component")
        .select("id", "component").distinct()
    )
    clusters = saved(components.select("id", *place).join(shared, "id").distinct(), "paragraph-clusters")
    discard(components)
    return _marked(clusters, "component").unionByName(shared_passages(texts, min_bytes))


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(..., text, spans): cut the byte spans out of the text; the last column is dropped."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = []
        for text, spans in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            if text is not None and spans:
                data, kept, done = text.encode(), [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans):
                    kept.append(data[done : max(start, done)])
                    done = max(done, end)
                text = b"".join([*kept, data[done:]]).decode()
            texts.append(text)
        columns = list(batch.columns[:-1])
        columns[at] = pa.array(texts, batch.schema.field(at).type)
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])


def drop_repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """``docs`` with every removed paragraph and passage cut out of ``text``; all rows and columns stay."""
    spans = repeated_paragraphs(docs).where("removed").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("__spans"))
    order = [c for c in docs.columns]
    joined = docs.join(spans, "doc_id", "left").select(*order, "__spans")
    return joined.mapInArrow(_cut_batches, docs.schema)


def document_paragraph_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every place of a repeated paragraph or passage in the documents table."""
    return repeated_paragraphs(read_table(spark, folder, "documents"))
