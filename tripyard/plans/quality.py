"""Data-quality reports over the raw feeds: time validity, column profiles and duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.times import parse_instant
from tripyard.sources.feeds import FEED_SCHEMAS, TIME_COLUMNS
from tripyard.plans.sql_parts import valid_time as _vt


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def malformed_times(feeds) -> DataFrame:
    """Per time column of the feeds: null, invalid and valid text counts (one scan per feed)."""
    parts = []
    for table, columns in TIME_COLUMNS.items():
        aggs = []
        for c in columns:
            parsed = parse_instant(c)
            aggs += [
                F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"),
                F.count(F.when(F.col(c).isNotNull() & parsed.isNull(), 1)).alias(f"{c}__invalid"),
                F.count(parsed).alias(f"{c}__valid"),
            ]
        stats = feeds[table].agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_count"),
                     F.col(f"{c}__invalid").alias("invalid_count"), F.col(f"{c}__valid").alias("valid_count"))
            for c in columns
        ]))
        parts.append(stats.select(F.lit(table).alias("table_name"), rows.alias("r")).select("table_name", "r.*"))
    return _union_all(parts)


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, nulls, distinct non-null values and the table's exact repeat rows.

    Rows are first grouped by all columns (nulls equal) with their repeat
    counts; every figure is then one aggregate over those distinct rows.
    """
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    stats = distinct_rows.agg(
        F.sum("__n").alias("__rows"),
        F.count(F.lit(1)).alias("__distinct_rows"),
        *[F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("__n"))), F.lit(0)).alias(f"{c}__nulls") for c in cols],
        *[F.countDistinct(c).alias(f"{c}__distinct") for c in cols],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").cast("long").alias("nulls"),
                 F.col(f"{c}__distinct").alias("distinct_values"))
        for c in cols
    ]))
    return stats.select(
        F.lit(table).alias("table_name"), rows.alias("r"), F.col("__rows").cast("long").alias("rows"),
        (F.col("__rows") - F.col("__distinct_rows")).cast("long").alias("exact_repeat_rows"),
    ).select("table_name", "r.column_name", "rows", "r.nulls", "r.distinct_values", "exact_repeat_rows")


def feed_quality_profile(feeds) -> DataFrame:
    """``profile_table`` over every column of the six raw feeds."""
    return _union_all([profile_table(feeds[name], name) for name in FEED_SCHEMAS])


def duplicate_event_report(ride_events: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, distinct contents, time span, fare changes."""
    contents = ride_events.where(F.col("event_id").isNotNull()).groupBy(*ride_events.columns).agg(
        F.count(F.lit(1)).alias("__copies")
    )
    t = parse_instant("timestamp")
    return contents.groupBy("event_id").agg(
        F.sum("__copies").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("distinct_contents"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
        (F.countDistinct("fare") > 1).alias("fare_changed"),
    ).where(F.col("copies") > 1)


# Reference SQL -------------------------------------------------------------------------

def _time_column_sql(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
       count(*) FILTER (WHERE {column} IS NULL) AS null_count,
       count(*) FILTER (WHERE {column} IS NOT NULL AND ({_vt(column)}) IS NULL) AS invalid_count,
       count(*) FILTER (WHERE ({_vt(column)}) IS NOT NULL) AS valid_count
FROM {table}"""


def _profile_sql(table: str) -> str:
    parts = [
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE "{c}" IS NULL) AS nulls, count(DISTINCT "{c}") AS distinct_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeat_rows
FROM {table}"""
        for c in FEED_SCHEMAS[table].fieldNames()
    ]
    return "\nUNION ALL\n".join(parts)


REFERENCE_SQL = {
    "malformed_times": "\nUNION ALL\n".join(
        _time_column_sql(t, '"timestamp"' if c == "timestamp" else c).replace("'\"timestamp\"'", "'timestamp'")
        for t, cols in TIME_COLUMNS.items() for c in cols
    ),
    "feed_quality_profile": "\nUNION ALL\n".join(_profile_sql(t) for t in FEED_SCHEMAS),
    "duplicate_event_report": f"""
SELECT event_id, sum(n) AS copies, count(*) AS distinct_contents, min(ts) AS first_time, max(ts) AS last_time,
       count(DISTINCT fare) > 1 AS fare_changed
FROM (SELECT *, {_vt('"timestamp"')} AS ts FROM (
          SELECT event_id, event_type, ride_id, user_id, vehicle_id, driver_id, fare, "timestamp", source,
                 count(*) AS n
          FROM ride_events WHERE event_id IS NOT NULL GROUP BY ALL))
GROUP BY event_id HAVING sum(n) > 1""",
}
