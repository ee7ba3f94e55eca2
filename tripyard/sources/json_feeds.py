"""Read raw JSON feed files against a declared schema.

Feeds arrive in three shapes: a file holding one top-level array of records, a
file holding one lone record object (both possibly pretty-printed over many
lines), and JSON Lines. Names and endings say nothing about the shape, and
Spark's multi-line reader would silently keep only the first record of a JSON
Lines file, so each file's shape is told by its content: where the first line
with text is a complete object, every line is a record; otherwise the file is
one JSON document. Compressed files are read by Spark's codecs. Sub-folders
are searched too. Absent fields read as null, and a column exists even when no
record in the batch carries it. Broken JSON, and a file that cannot be read,
fail the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.operators.star import broadcast_if_small
from tripyard.session import saved

# Up to this many file names are broadcast; the driver lists all files anyway.
MAX_BROADCAST_FILES = 1_000_000


def read_json_feed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All records of the JSON files under ``folder`` as one DataFrame with ``schema``."""
    reader = spark.read.option("recursiveFileLookup", "true")
    lines = reader.text(folder).where(F.trim("value") != "").select(
        "value", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"))
    first_line = F.min_by("value", F.struct("__block", "__row"))
    is_record = F.col("__first").rlike(r"^\s*\{") & F.try_parse_json("__first").isNotNull()
    shapes = saved(lines.groupBy("__file").agg(first_line.alias("__first")).select("__file", is_record.alias("__lines")), "json-shapes")
    # Broadcast, as a join by file would gather all lines of a large file in one task.
    line_files, document_files = (broadcast_if_small(shapes.where(c), MAX_BROADCAST_FILES) for c in ("__lines", "not __lines"))

    # Tied to the shape, so that no filter on a field is tried on lines of other files before the join.
    record = F.when(F.col("__lines"), F.from_json("value", schema, {"mode": "FAILFAST"}))
    records = lines.join(line_files, "__file").select(record.alias("record")).select("record.*")
    documents = (
        reader.schema(schema).option("mode", "FAILFAST").json(folder, multiLine=True)
        .select(*(F.col(f"`{c}`") for c in schema.names), F.col("_metadata.file_path").alias("__file"))
        .join(document_files, "__file").select(*schema.names)
    )
    return documents.unionByName(records)
