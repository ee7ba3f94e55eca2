"""Reading the text tables that the operators of this package work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (documents, labels, pages, ...) of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
