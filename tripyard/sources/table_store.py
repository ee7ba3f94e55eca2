"""Versioned Parquet tables that are replaced whole and never seen half-written.

A table is a folder of numbered versions (``v000001``, ``v000002``, ...). A new
version is written beside the old ones and counts as published only once
Spark's job commit has written its ``_SUCCESS`` marker; readers always take the
newest published version. A write stopped midway leaves an unpublished folder
that readers ignore and the next write skips over, so the previous version
stays readable throughout and a rerun never appends duplicates. Each version's
schema is saved beside it before its rows are written, so an empty version
(which Spark writes without data files) still reads back with its columns.
Older versions are left in place.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{6,})$")
_MARKER = "_SUCCESS"


class TableStore:
    # Versions written by this Python process, in any store over any folder.
    _process_versions: set[str] = set()

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, list[str]] = {}
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self):
        return self._path(self.root).getFileSystem(self._conf)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        fs = self._fs()
        folder = self._path(self.table_dir(name))
        if not fs.exists(folder):
            return []
        out = []
        for status in fs.listStatus(folder):
            m = _VERSION.match(status.getPath().getName())
            if status.isDirectory() and m:
                published = fs.exists(self._path(f"{status.getPath().toString()}/{_MARKER}"))
                out.append((int(m.group(1)), published))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        published = [v for v, ok in self._versions(name) if ok]
        return f"{self.table_dir(name)}/v{published[-1]:06d}" if published else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def write_text(self, path: str, text: str) -> None:
        out = self._fs().create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a file that readers see either whole or not at all."""
        self.write_text(f"{path}.writing", text)
        if not self._fs().rename(self._path(f"{path}.writing"), self._path(path)):
            raise FileExistsError(path)

    def names(self, folder: str) -> list[str]:
        """Names of what lies in ``folder``; none if it doesn't exist."""
        fs = self._fs()
        return [s.getPath().getName() for s in fs.listStatus(self._path(folder))] if fs.exists(self._path(folder)) else []

    def delete_folder(self, path: str) -> None:
        """Delete a folder; only for folders that the caller has written itself."""
        self._fs().delete(self._path(path), True)

    def read_text(self, path: str) -> str | None:
        fs = self._fs()
        p = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _read_version(self, path: str) -> DataFrame:
        saved = self.read_text(f"{path}.schema.json")
        if saved is None:
            return self.spark.read.parquet(path)
        schema = StructType.fromJson(json.loads(saved))
        # Partition columns come back last; restore the written column order.
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def read(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return self._read_version(path) if path else None

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Publish ``df`` as the next version of ``name`` and return it read back."""
        versions = self._versions(name)
        nxt = (versions[-1][0] + 1) if versions else 1
        path = f"{self.table_dir(name)}/v{nxt:06d}"
        self.write_text(f"{path}.schema.json", df.schema.json())
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._written.setdefault(name, []).append(path)
        self._process_versions.add(path)
        return self._read_version(path)

    def drop_own_older_versions(self, name: str, keep: int = 2) -> None:
        """Delete versions of ``name`` that this store wrote itself, except the newest ``keep``.

        Long-running writers (a stream publishing a version per micro-batch) use
        this to bound disk use; versions written by earlier runs are never touched.
        """
        own = self._written.get(name, [])
        fs = self._fs()
        for path in own[:-keep] if keep > 0 else own:
            fs.delete(self._path(path), True)
            fs.delete(self._path(f"{path}.schema.json"), False)
        self._written[name] = own[-keep:] if keep > 0 else []

    def delete_older_versions(self, name: str) -> list[str]:
        """Delete all versions of ``name`` but the current one, if this process wrote them; return the folders of the others."""
        current, remaining = self.current_path(name), []
        for number, _ in self._versions(name):
            path = f"{self.table_dir(name)}/v{number:06d}"
            if path == current:
                continue
            if path in self._process_versions:
                self.delete_folder(path)
                self._fs().delete(self._path(f"{path}.schema.json"), False)
            else:
                remaining.append(path)
        return remaining
