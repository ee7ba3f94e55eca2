"""Web archives (WARC 1.1): a deterministic sharded writer, and a reader.

Pages are dealt into shards by ranges of page_id and sorted inside each. A
shard's files are rolled by their compressed size, every record is its own
gzip member, and headers and digests are made anew, so the same pages always
give the same bytes. Files are written under temporary names and renamed when
complete; they count only once the manifest lists them, so neither a retried
task nor a stopped job leaves half an archive in what readers see.

Of pages with equal payloads one keeps the payload, the others are revisit
records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.id_ranges import range_number
from tripyard.llm.inputs import read_table
from tripyard.session import new_folder, saved

_MANIFEST = "manifest.parquet"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [(html or "").encode() for html in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(payload_digest, payloads), pa.string()), pa.array(map(len, payloads), pa.int64())],
            names=["page_id", "digest", "size"])


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, as its own gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=3, mtime=0)


class _Roller:
    """Writes the files of one shard, each up to about ``limit`` compressed bytes."""

    def __init__(self, root: str, shard: int, limit: int):
        self.files, self.base = fs.FileSystem.from_uri(root)
        self.shard, self.limit, self.number, self.out = shard, limit, 0, None
        self.done: list[tuple] = []

    def add(self, data: bytes) -> None:
        if self.out is not None and self.size + len(data) > self.limit:
            self.close()
        if self.out is None:
            self.name, self.size, self.records, self.sha = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz", 0, 0, hashlib.sha256()
            self.temporary = f"{self.base}/{self.name}.{uuid.uuid4().hex}.tmp"
            self.out = self.files.open_output_stream(self.temporary, compression=None)
        self.out.write(data)
        self.sha.update(data)
        self.size, self.records = self.size + len(data), self.records + 1

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.files.move(self.temporary, f"{self.base}/{self.name}")
            self.done.append((self.name, self.records, self.size, self.sha.hexdigest()))
            self.out, self.number = None, self.number + 1


def _write_batches(root: str, limit: int, date: str):
    """Sorted rows (shard, page_id, kind, url, html, digest, refers_to) -> manifest rows of the files written.

    Rows of kind 0 say what page_id and digest refer to; the page itself, kind 1, follows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roller, page, refers, done = None, object(), {}, []
        for batch in batches:
            for shard, page_id, kind, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if roller is None or roller.shard != shard:
                    if roller:
                        roller.close()
                        done += roller.done
                    roller = _Roller(root, shard, limit)
                if page_id != page:
                    page, refers = page_id, {}
                if kind == 0:
                    refers[digest] = refers_to
                    continue
                payload = (html or "").encode()
                digest = payload_digest(payload)
                roller.add(record(page_id, url, payload, digest, refers.get(digest), date))
        if roller:
            roller.close()
            done += roller.done
        names = ["file", "records", "bytes", "sha256"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = list(zip(*done)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return run


def write_archives(
    pages: DataFrame, root: str, pages_per_shard: int = 4_000, file_bytes: int = 1 << 28, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files under ``root``, a folder all executors reach; returns the manifest.

    Pages with equal payloads refer to the one with the largest page_id. A null
    html is an empty payload. Pages without a page_id go to the first shard.
    """
    shard = F.greatest(range_number(pages, "page_id", pages_per_shard), F.lit(0)).cast("int").alias("shard")

    digests = saved(pages.select("page_id", "html").mapInArrow(_digest_batches, "page_id long, digest string, size long"), "digests")
    kept = saved(
        digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
        "kept-payloads")
    none = lambda kind: F.lit(None).cast(kind)
    revisits = digests.join(kept, "digest").where("refers_to is not null and (page_id is null or refers_to != page_id)").select(
        shard, "page_id", F.lit(0).alias("kind"), none("string").alias("url"), none("string").alias("html"), "digest", "refers_to")
    rows = pages.select(
        shard, "page_id", F.lit(1).alias("kind"), "url", "html", none("string").alias("digest"), none("long").alias("refers_to"))
    manifest = (
        rows.unionByName(revisits.distinct()).repartition("shard")
        .sortWithinPartitions("shard", "page_id", "kind", "url", "html")
        .mapInArrow(_write_batches(root, file_bytes, date), "file string, records long, bytes long, sha256 string")
    )
    manifest.write.parquet(f"{root}/{_MANIFEST}")
    return pages.sparkSession.read.parquet(f"{root}/{_MANIFEST}")


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of a WARC file whose records are gzip members."""
    member, text, rest = zlib.decompressobj(31), b"", b""
    while rest or (rest := stream.read(1 << 20)):
        text += member.decompress(rest)
        rest = member.unused_data
        if member.eof:
            head, _, block = text.partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, block[: int(headers["Content-Length"])]
            member, text = zlib.decompressobj(31), b""
    if text:
        raise ValueError("the archive ends inside a record")


def _read_batches(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(root)
        page = lambda value: None if value is None or "None" in value else int(value[len("<urn:page:") : -1])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for headers, block in records_of(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if headers["WARC-Type"] == "response" and payload_digest(payload) != digest:
                            raise ValueError(f"{name}: {headers['WARC-Record-ID']} does not match its digest")
                        rows.append((page(headers["WARC-Record-ID"]), int(http.rpartition(b"Content-Length: ")[2]), digest,
                                     headers["WARC-Type"], page(headers.get("WARC-Refers-To"))))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return run


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of the archives that the manifest under ``root`` lists; broken records are errors."""
    files = spark.read.parquet(f"{root}/{_MANIFEST}").select("file")
    # With a number given, adaptive execution leaves the files in tasks of their own.
    return files.repartition(max(1, files.count())).mapInArrow(
        _read_batches(root), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table in a fresh shared folder and list the records read back."""
    root = new_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), root)
    return read_archives(spark, root)
