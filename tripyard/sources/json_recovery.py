"""Read JSON feed files that hold some broken lines, without losing the intact records.

A feed is often cut off mid-record when a writer dies. Instead of failing the
whole load, every line that is not exactly one record of the declared schema
is set aside with its text unchanged, and all other records are loaded.

Only JSON Lines can be recovered line by line. A file that is one JSON document
(its first line starts with ``[`` or is a lone ``{``) still fails the load when
it is broken, as does a compressed file that cannot be unpacked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripyard.operators.star import broadcast_if_small
from tripyard.session import saved
from tripyard.sources.json_feeds import MAX_BROADCAST_FILES
from tripyard.sources.table_store import TableStore

BROKEN_LINE = "broken_line"
_END = "end of line"
_GZIP_START = b"\x1f\x8b"


def _text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines with text: file, block of the file, a number that rises within the block, and the text without its line end."""
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").option("ignoreCorruptFiles", "false")
    packed = F.substring(F.col("value").cast("binary"), 1, 2) == F.lit(_GZIP_START)
    text = F.when(packed, F.raise_error(F.concat(F.lit("compressed file without a name that says so: "), "_metadata.file_path")))
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"),
        text.otherwise(F.regexp_replace("value", "\r$", "")).alias("line"),
    ).where(F.trim(F.regexp_replace("line", r"[\t\r﻿]", " ")) != "")


def _record(line: Column, schema: StructType) -> Column:
    """The record of a line, null if it isn't exactly one.

    Spark's parser stops behind the first value of a line and would lose a
    second record that follows on it, so the line is also read as part of a
    list whose last element must turn up right behind it.
    """
    text = F.regexp_replace(line, "^﻿", "")
    marked = StructType([*schema.fields, StructField("__broken", StringType())])
    record = F.from_json(text, marked, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__broken"})
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<string>")
    alone = (F.size(elements) == 2) & (F.get(elements, F.lit(1)) == _END)
    return F.when(record["__broken"].isNull() & F.coalesce(alone, F.lit(False)), record)


def _documents(lines: DataFrame) -> DataFrame:
    """Files that hold one JSON document, told by their first line with text.

    Only a flag and numbers are compared, so Spark need not sort the lines of a file.
    """
    text = F.trim("line")
    blocks = lines.groupBy("file", "block").agg(F.min_by(text.startswith("[") | (text == "{"), "row").alias("document"))
    return blocks.groupBy("file").agg(F.min_by("document", "block").alias("document")).where("document").select("file")


def recover_json_feed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """One row per record or broken line under ``folder``: the columns of ``schema``, broken_line and file.

    A broken line has nulls in all columns of ``schema``, even where part of it
    could be read. Empty lines are skipped. Names, sub-folders and compression
    don't matter, but compressed files need their usual ending (``.gz``).
    """
    lines = _text_lines(spark, folder)
    documents = saved(_documents(lines), "json-documents")
    has_documents = not documents.isEmpty()
    if has_documents:
        # Broadcast, as a join by file would gather all lines of a large file in one task.
        documents = broadcast_if_small(documents, MAX_BROADCAST_FILES)
        lines = lines.join(documents, "file", "left_anti")
    # One task reads all of a compressed file; its lines are parsed by all tasks.
    parsed = lines.repartition("row").select("file", "line", _record(F.col("line"), schema).alias("record"))
    # The parsed record is used by every column; generating one row from it keeps Spark from parsing once per column.
    parsed = parsed.select("file", "line", F.explode(F.array("record")).alias("record"))
    recovered = parsed.select(
        *(F.col("record")[name].alias(name) for name in schema.names),
        F.when(F.col("record").isNull(), F.col("line")).alias(BROKEN_LINE), "file")
    whole = (
        spark.read.option("recursiveFileLookup", "true").schema(schema).option("mode", "FAILFAST").json(folder, multiLine=True)
        .select(*(F.col(f"`{c}`") for c in schema.names), F.lit(None).cast("string").alias(BROKEN_LINE), F.col("_metadata.file_path").alias("file")))
    return recovered.unionByName(whole.join(documents, "file", "left_semi")) if has_documents else recovered


def load_with_quarantine(spark: SparkSession, folder: str, schema: StructType, store: TableStore, quarantine: str) -> DataFrame:
    """Write the broken lines under ``folder`` to the table ``quarantine`` (file, broken_line); return all rows.

    The quarantine table is replaced whole, so it always tells what is broken
    in the files as they are now.
    """
    rows = saved(recover_json_feed(spark, folder, schema), "recovered-rows")
    store.write(quarantine, rows.where(F.col(BROKEN_LINE).isNotNull()).select("file", BROKEN_LINE))
    return rows.drop("file")
