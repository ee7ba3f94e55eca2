"""Byte-level BPE encoding of whole texts, and decoding back to bytes.

Texts longer than ``chunk_chars`` are cut into overlapping chunks that are
encoded by different tasks. A pre-token always ends where white space follows
another character, whatever came before it, so the pre-tokens of neighbouring
chunks agree again from the first such place in their overlap on. Each chunk
encodes the text from that place to the same place in the next overlap, and
the pieces are joined. A text that offers no such place within an overlap is
encoded in one piece. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.inputs import read_table

# How the vocabulary's makers split text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_RESUME = re.compile(r"\S(?=[ \n\r\t])")

Batches = Iterator[pa.RecordBatch]


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class RankTable:
    """A tokenizer whose rank file was read once on the driver; each worker builds the encoder once."""

    _built: dict[int, tiktoken.Encoding] = {}

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.key = hash(self.content)

    def encoding(self) -> tiktoken.Encoding:
        if self.key not in self._built:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.content.splitlines())}
            self._built[self.key] = tiktoken.Encoding(
                "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return self._built[self.key]


def _id_lists(lists: list[np.ndarray]) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(ids) for ids in lists])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*lists, np.zeros(0, np.int32)]).astype(np.int32)))


def _encode_texts(table: RankTable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = table.encoding()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                ids = [np.array(encoding.encode_ordinary(t or ""), dtype=np.int32) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), _id_lists(ids)], names=["doc_id", "ids"])

    return run


def _encode_chunks(table: RankTable, chunk_chars: int):
    """(doc_id, key, copies, chunk, last, text) -> the ids of the chunk's own part, null if no place to resume was found."""

    def own_part(text: str, chunk: int, last: bool) -> str | None:
        start = _RESUME.search(text) if chunk else None
        end = None if last else _RESUME.search(text, chunk_chars)
        if (chunk and not start) or not (last or end):
            return None
        return text[start.end() if start else 0 : end.end() if end else None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = table.encoding()
        for batch in batches:
            for low in range(batch.num_rows):
                row = batch.slice(low, 1)
                part = own_part(*(row.column(i)[0].as_py() for i in (5, 3, 4)))
                ids = None if part is None else np.array(encoding.encode_ordinary(part), dtype=np.int32).tolist()
                yield pa.RecordBatch.from_arrays(
                    [*row.columns[:4], pa.array([ids], pa.list_(pa.int32()))], names=["doc_id", "key", "copies", "chunk", "ids"])

    return run


def encode(
    docs: DataFrame, rank_file: str | None = None, chunk_chars: int = 1_000_000, overlap_chars: int = 10_000
) -> DataFrame:
    """One row per document: doc_id and ids, the token ids of its whole text, without special tokens.

    A null or empty text has no ids. Null and repeated doc_ids are passed on as
    they are. Other columns of ``docs`` are not used. ``rank_file`` defaults to
    the 50k vocabulary in the folder TOKENIZER_DIR.
    """
    return _encoded(docs, RankTable(rank_file or default_rank_file()), chunk_chars, overlap_chars)


def _encoded(
    docs: DataFrame, table: RankTable, chunk_chars: int, overlap_chars: int,
    then: Callable[[Batches], Batches] | None = None, schema: str = "doc_id long, ids array<int>",
) -> DataFrame:
    """The rows of ``encode``, put through the Arrow function ``then``, which gives ``schema``.

    Where Python encodes whole texts, ``then`` runs in the same process.
    """
    encode_texts = _encode_texts(table)
    finished = encode_texts if then is None else lambda batches: then(encode_texts(batches))
    size = F.coalesce(F.length("text"), F.lit(0))
    short = docs.where(size <= chunk_chars).select("doc_id", "text").mapInArrow(finished, schema)

    chunks = F.ceil(size / F.lit(chunk_chars)).cast("int")
    long_texts = docs.where(size > chunk_chars).groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("copies"))
    pieces = (
        long_texts.select("doc_id", "text", "copies", F.xxhash64("text").alias("key"),
                          F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk"), chunks.alias("chunks"))
        .select("doc_id", "key", "copies", "chunk", (F.col("chunk") == F.col("chunks") - 1).alias("last"),
                F.substring("text", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars + overlap_chars)).alias("text"))
        .repartition("doc_id", "key", "chunk")
        .mapInArrow(_encode_chunks(table, chunk_chars), "doc_id long, key long, copies long, chunk int, ids array<int>")
    )
    stitched = pieces.groupBy("doc_id", "key", "copies").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda p: p["ids"])).alias("ids"))
    whole = (
        stitched.where("ids is null")
        .join(long_texts.withColumn("key", F.xxhash64("text")).select(F.col("doc_id").alias("d"), F.col("key").alias("k"), "text"),
              F.col("d").eqNullSafe(F.col("doc_id")) & (F.col("k") == F.col("key")))
        .select(F.explode(F.array_repeat("doc_id", F.col("copies").cast("int"))).alias("doc_id"), "text")
        .mapInArrow(finished, schema)
    )
    joined = stitched.where("ids is not null").select(
        F.explode(F.array_repeat("doc_id", F.col("copies").cast("int"))).alias("doc_id"), "ids")
    if then is not None:
        joined = joined.mapInArrow(then, schema)
    return short.unionByName(joined).unionByName(whole)


def _decode_ids(table: RankTable, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = table.encoding()
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                lists = [ids or [] for ids in part.column(1).to_pylist()]
                kept = [part.column(1)] if keep_ids else []
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array([len(ids) for ids in lists], pa.int64()),
                        pa.array([hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest() for ids in lists]),
                        pa.array([encoding.decode_bytes(ids) for ids in lists], pa.binary()), *kept,
                    ],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded", "ids"][: 4 + len(kept)],
                )

    return run


def _decoded_schema(keep_ids: bool) -> str:
    return "doc_id long, n_tokens long, ids_sha256 string, decoded binary" + (", ids array<int>" if keep_ids else "")


def decode(encoded: DataFrame, rank_file: str | None = None, keep_ids: bool = False) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces) and decoded, the bytes of the ids.

    Null ids count as none. With ``keep_ids`` the ids follow as last column.
    """
    return encoded.select("doc_id", "ids").mapInArrow(
        _decode_ids(RankTable(rank_file or default_rank_file()), keep_ids), _decoded_schema(keep_ids))


def encode_and_decode(
    docs: DataFrame, rank_file: str | None = None, keep_ids: bool = False, chunk_chars: int = 1_000_000, overlap_chars: int = 10_000
) -> DataFrame:
    """The same rows as ``decode(encode(docs))``, with one Python process for each task instead of two.

    Each process holds the whole vocabulary, so this halves the memory for it.
    """
    table = RankTable(rank_file or default_rank_file())
    return _encoded(docs, table, chunk_chars, overlap_chars, _decode_ids(table, keep_ids), _decoded_schema(keep_ids))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table, with digests of the ids and of the text decoded from them."""
    return encode_and_decode(read_table(spark, folder, "documents")).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
