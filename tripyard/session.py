"""Session-level helpers: where lineage is cut and how.

Everything saved on the way goes to the folder in ``spark.checkpoint.dir``,
which every executor of a cluster can reach. A session that runs inside one
machine (master ``local``) may leave it unset; a fresh temporary folder then
serves. On a cluster an unset folder is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Folder of each table that ``saved`` wrote and that is still in use.
_saved_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured is None:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            configured = tempfile.mkdtemp(prefix="checkpoints-")
            delete_at_end(spark, configured)
        sc.setCheckpointDir(configured)
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def delete_at_end(spark: SparkSession, path: str) -> None:
    """Have the JVM delete ``path``, which this application made, when it exits."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)


def new_folder(spark: SparkSession, label: str) -> str:
    """Name of a fresh folder under the shared checkpoint folder, deleted when the application ends."""
    path = f"{checkpoint_folder(spark)}/{label}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    delete_at_end(spark, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and continue from the saved rows, partition by partition.

    Later reads see exactly the saved rows, and a lost executor re-reads them
    instead of recomputing a possibly different answer. Set
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` to have Spark delete
    each checkpoint once nothing refers to it.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, label: str = "saved") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return the table.

    Columnar and compressed, so wide intermediate rows take less disk than in
    a checkpoint, and later steps read only the columns they need. Partition
    boundaries are not kept. Deleted when the application ends, or by ``discard``.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    df.write.parquet(f"{folder}/rows")
    table = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _saved_folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables made by ``saved``, once all that was built from them is saved itself."""
    for table in tables:
        target = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_saved_folders.pop(table))
        target.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def side_by_side(spark: SparkSession, *calls: Callable[[], object]) -> list:
    """Results of independent ``calls``, each run in a thread so that Spark works on their jobs at the same time."""
    with ThreadPoolExecutor(max_workers=len(calls)) as pool:
        # Threads inherit the caller's job group, so cancelling it stops them all.
        return [future.result() for future in [pool.submit(inheritable_thread_target(spark)(call)) for call in calls]]
