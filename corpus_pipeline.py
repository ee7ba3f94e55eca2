"""From raw documents to encoded training text, stage by stage.

Each stage is a function (spark, docs, folder) -> DataFrame. The result of a
stage is written as Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm.byte_bpe import encode_and_decode
from tripyard.llm.inputs import read_table
from tripyard.llm.near_duplicates import drop_near_duplicates
from tripyard.llm.quality_rules import drop_low_quality
from tripyard.llm.repeated_paragraphs import drop_repeated_paragraphs
from tripyard.llm.source_mixing import repeat_by_mix
from tripyard.session import saved

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return drop_low_quality(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return drop_near_duplicates(docs)


def repeated_paragraph_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut paragraphs and passages that occur in an earlier document."""
    return drop_repeated_paragraphs(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return repeat_by_mix(docs)


def encoding_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with their number and a digest; decoding them gives the text back."""
    return encode_and_decode(docs, keep_ids=True).withColumnRenamed("decoded", "utf8_text")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_stage),
    ("near_dedup", near_duplicate_stage),
    ("substring_dedup", repeated_paragraph_stage),
    ("source_mixing", mixing_stage),
    ("byte_level_bpe", encoding_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
