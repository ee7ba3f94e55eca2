"""Near-duplicate documents: one document of each group of near-copies is kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.inputs import read_table
from tripyard.llm.near_copies import near_copy_components

BAND_ROWS = 5


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id reachable over links), kept.

    Documents are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``percent`` / 100. A document
    without words, or with null text, has no shingles, links with nothing and
    is kept. Rows without a doc_id are kept and never compared (n_shingles and
    component_id null). Rows that repeat a doc_id each get a row, and their
    texts all count as that document's. Other columns of ``docs`` are not used.
    """
    units = docs.select(F.col("doc_id").alias("id"), "text")
    found = near_copy_components(units.where("id is not null"), shingle_words, percent, BAND_ROWS).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
    unknown = docs.where("doc_id is null").select(
        "doc_id", F.lit(None).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"),
        F.lit(True).alias("kept"),
    )
    return found.unionByName(unknown)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay: the smallest doc_id of each group, whole rows as given."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents table, by three-word shingles and similarity 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)
