"""Session settings for running the jobs on a large cluster.

The jobs set nothing themselves; the caller owns the session. These are the
settings the plans are designed around: adaptive execution (runtime
coalescing of shuffle partitions, broadcast of sides measured small, splitting
of skewed join partitions), and shuffle partition counts that keep a task's
input near ``target_partition_bytes``.
"""

from __future__ import annotations

MIB = 1024 * 1024


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 * MIB) -> dict[str, str]:
    """Settings for a run whose largest input is about ``input_bytes``."""
    partitions = max(200, input_bytes // target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        # Broadcast only sides measured at runtime below this size.
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.autoBroadcastJoinThreshold": str(16 * MIB),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
