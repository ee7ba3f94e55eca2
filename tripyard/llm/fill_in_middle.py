"""Texts rearranged so that a model learns to fill in their middle.

A text is never copied while it is worked on. It is a list of pieces, each a
stretch of an immutable buffer: the text itself or a sentinel. Cutting splits
a piece in two, an arrangement puts pieces in another order, and digests read
the pieces one after the other. Restoring cuts the rearranged text at its
sentinels and applies the arrangement backwards.

Whether and where a text is cut depends only on a seed and its doc_id.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripyard.llm.inputs import read_table

# A token is a word with the white space before it, or white space at the end.
_TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")

PREFIX, MIDDLE, SUFFIX = range(3)
# Order of the three parts in the rearranged text, each behind its sentinel.
ARRANGEMENTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
SENTINELS = {PREFIX: "<P>", MIDDLE: "<M>", SUFFIX: "<S>"}

_DIGEST_CHARS = 1 << 20
_ROWS = 500


@dataclass(frozen=True)
class Piece:
    """The characters from ``start`` up to ``end`` of ``buffer``."""

    buffer: str
    start: int
    end: int

    @classmethod
    def whole(cls, buffer: str) -> Piece:
        return cls(buffer, 0, len(buffer))

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The piece before and the piece from position ``at`` of the buffer on."""
        return Piece(self.buffer, self.start, at), Piece(self.buffer, at, self.end)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the joined pieces in UTF-8, read in blocks."""
    sha = hashlib.sha256()
    for piece in pieces:
        for low in range(piece.start, piece.end, _DIGEST_CHARS):
            sha.update(piece.buffer[low : min(low + _DIGEST_CHARS, piece.end)].encode())
    return sha.hexdigest()


def joined(pieces: list[Piece]) -> str:
    return "".join(piece.buffer[piece.start : piece.end] for piece in pieces)


def arrange(parts: tuple[Piece, Piece, Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, with sentinels."""
    return [piece for part in ARRANGEMENTS[form] for piece in (Piece.whole(SENTINELS[part]), parts[part])]


def restore(output: str, form: str) -> list[Piece]:
    """The pieces of ``output`` that make up the text it was made from."""
    rest = Piece.whole(output)
    if form not in ARRANGEMENTS:
        return [rest]
    parts = {}
    order = ARRANGEMENTS[form]
    for part, following in zip(order, (*order[1:], None)):
        _, rest = rest.cut(rest.start + len(SENTINELS[part]))
        end = rest.end if following is None else output.index(SENTINELS[following], rest.start)
        parts[part], rest = rest.cut(end)
    return [parts[part] for part in (PREFIX, MIDDLE, SUFFIX)]


@dataclass(frozen=True)
class Chances:
    """How texts are chosen: ``cut`` percent of them are cut, ``suffix_first`` percent of those in the form spm."""

    seed: int = 42
    cut: int = 50
    suffix_first: int = 80

    def split(self, doc_id: int | None, text: str) -> tuple[int, str, list[Piece]]:
        """Number of tokens, form, and the pieces of the text: one if it stays plain, else prefix, middle and suffix."""
        ends = array("q", (token.end() for token in _TOKEN.finditer(text)))
        key = f"{self.seed}:{'' if doc_id is None else doc_id}"
        draws = hashlib.sha256(key.encode()).hexdigest()
        one, two, chosen, order = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
        whole = Piece.whole(text)
        if not text or chosen % 100 >= self.cut or any(sentinel in text for sentinel in SENTINELS.values()):
            return len(ends), "plain", [whole]
        low, high = (ends[place - 1] if place else 0 for place in sorted((one % (len(ends) + 1), two % (len(ends) + 1))))
        prefix, rest = whole.cut(low)
        return len(ends), "spm" if order % 100 < self.suffix_first else "psm", [prefix, *rest.cut(high)]


def fill_in_middle(docs: DataFrame, chances: Chances = Chances()) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars, output and output_sha256.

    ``n`` is the number of tokens and ``output`` the rearranged text, or the
    text as it is where form is plain; the two lengths are null then. A null
    text counts as empty, and empty texts stay plain, as do texts that hold a
    sentinel. Rows with equal doc_ids draw alike; null ids draw as an empty
    id. Other columns of ``docs`` are not used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                n, form, pieces = chances.split(doc_id, text or "")
                lengths = [None, None] if form == "plain" else [piece.end - piece.start for piece in pieces[:2]]
                output = pieces if form == "plain" else arrange(tuple(pieces), form)
                rows.append((doc_id, n, form, *lengths, joined(output), digest(output)))
            yield _batch(rows, [*_FORM_FIELDS, ("output", pa.string()), ("output_sha256", pa.string())])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")


def restore_texts(arranged: DataFrame) -> DataFrame:
    """doc_id, text and restored_sha256, with each text rebuilt from ``output`` and ``form`` alone.

    Takes rows as ``fill_in_middle`` gives them and also keeps their columns n,
    form, prefix_chars, middle_chars and output_sha256.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            pieces = [restore(output, form) for output, form in zip(part.column("output").to_pylist(), part.column("form").to_pylist())]
            kept = [name for name in part.schema.names if name != "output"]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(name) for name in kept), pa.array(map(joined, pieces), pa.string()), pa.array(map(digest, pieces), pa.string())],
                names=[*kept, "text", "restored_sha256"])

    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "output").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, text string, restored_sha256 string")


_FORM_FIELDS = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(low, _ROWS) for batch in batches for low in range(0, batch.num_rows, _ROWS))


def _batch(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Form, lengths and digests of each rearranged text of the documents table, and of the text restored from it."""
    return restore_texts(fill_in_middle(read_table(spark, folder, "documents"))).drop("text")
