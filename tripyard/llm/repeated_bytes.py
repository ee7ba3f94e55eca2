"""Removal of long byte strings that occur earlier in the corpus, with a sparse suffix array.

A string of ``length`` bytes counts as repeated where it also starts earlier:
in a document with a smaller id, or earlier in the same one. Instead of every
suffix, only suffixes at anchors are sorted. The anchor of a ``length``-byte
string is the place of its smallest 12-byte gram (by hash, leftmost of equals),
which depends on nothing but the string itself, so equal strings have the same
anchor at the same distance. Neighbouring strings that share an anchor, and lie
in the same half of the possible distances, form a segment. All strings of such
a half have over ``length`` / 2 bytes around the anchor in common: their core.

1. Each segment becomes one row led by the fingerprints of its core and of its
   whole content. Splitters taken from a sample range-partition the rows by
   these leading tokens, place included, so a passage that very many documents
   hold is spread over several buckets, and each bucket is sorted locally.
2. Neighbours in a bucket are compared. A segment equal to the one before it
   is repeated as a whole. Segments that share a core but differ (the edges of
   a passage, edited copies), and runs that touch the boundary of a bucket or
   batch, are left open.
3. Open segments fetch their bytes from the text and are sorted in the same way
   by core. Of equal strings the earliest place stays; strings of cores that
   touch a boundary are compared across all of them.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.inputs import read_table
from tripyard.llm.word_sets import mix, span_hasher, utf8_bytes
from tripyard.session import saved

GRAM = 12
_BLOCK = 1 << 18
_VALUES = np.random.default_rng(77).integers(1, 2**63, 256, dtype=np.uint64)
# A place packs a checksum of the text, the start and the number of strings of a segment into one long.
_COUNT_BITS, _START_BITS, _CHECKSUM_MASK = 7, 31, (1 << 25) - 1
_NO_ID = -(2**63)
_SAMPLED_PER_BUCKET = 100
_BUCKET_BYTES = 1 << 22


def _sort_keys(*columns: np.ndarray) -> np.ndarray:
    """One byte string per row that sorts as the signed 64-bit ``columns`` do, the first one leading."""
    unsigned = np.stack([np.asarray(c, dtype=np.int64).view(np.uint64) ^ np.uint64(1 << 63) for c in columns], axis=1)
    return unsigned.astype(">u8").view(f"S{8 * len(columns)}").ravel()


def _splitters(sample: DataFrame, buckets: int) -> np.ndarray:
    """Sort keys that cut the rows ``sample`` was drawn from into about ``buckets`` even ranges."""
    columns = sample.toPandas()
    if not len(columns):
        return np.zeros(0, dtype="S8")
    keys = np.sort(_sort_keys(*(columns[name].to_numpy() for name in columns)))
    return np.unique(keys[len(keys) * np.arange(1, buckets) // buckets])


def _buckets(splitters: np.ndarray, *columns: np.ndarray) -> pa.Array:
    return pa.array(np.searchsorted(splitters, _sort_keys(*columns), "right").astype(np.int32))


def _anchors(data: np.ndarray, strings: int, length: int) -> tuple[np.ndarray, object]:
    """Anchor position of each of the first ``strings`` strings of ``length`` bytes, and the hasher of ``data``."""
    hashes = span_hasher(data, _VALUES)
    at = np.arange(len(data) - GRAM + 1)
    smallest = (hashes(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, wanted = 1, length - GRAM + 1
    while 2 * width <= wanted:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if width < wanted:
        smallest = np.minimum(smallest[: width - wanted], smallest[wanted - width :])
    return (smallest[:strings] & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes


def _segment_batches(length: int, splitters: np.ndarray, one_of: int = 1):
    """(id, text) -> bucket, core, content, id and place of every segment, or of one in ``one_of``, picked by hash."""
    distances = length - GRAM + 1
    half = -(-distances // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(1))
            ids = np.asarray(batch.column(0))
            checksums = np.array(
                [zlib.crc32(data[a:b]) & _CHECKSUM_MASK for a, b in zip(offsets[:-1], offsets[1:])], dtype=np.int64
            )
            for low in range(0, len(data) - length + 1, _BLOCK):
                block = data[low : low + _BLOCK + length - 1]
                strings = len(block) - length + 1
                inside = np.ones(strings, dtype=bool)
                for end in offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(block))]:
                    inside[max(0, end - low - length + 1) : end - low] = False
                anchor, hashes = _anchors(block, strings, length)
                far = anchor - np.arange(strings) >= half
                changes = (anchor[1:] != anchor[:-1]) | (far[1:] != far[:-1])
                new = inside.copy()
                new[1:] &= changes | ~inside[:-1]
                starts = np.flatnonzero(new)
                if not len(starts):
                    continue
                last = inside.copy()
                last[:-1] &= changes | ~inside[1:]
                ends = np.flatnonzero(last)
                text = np.searchsorted(offsets, starts + low, "right") - 1
                place = (
                    checksums[text] << (_START_BITS + _COUNT_BITS)
                    | (starts + low - offsets[text]) << _COUNT_BITS
                    | (ends - starts)
                )
                # From where the last string of the half starts to where its first one ends.
                core_starts = anchor[starts] - np.where(far[starts], half, 0)
                core_ends = anchor[starts] - np.where(far[starts], distances, half) + 1 + length
                columns = [
                    hashes(core_starts, core_ends).view(np.int64), hashes(starts, ends + length).view(np.int64), ids[text], place,
                ]
                if one_of > 1:
                    picked = mix((place ^ columns[0]).view(np.uint64)) % np.uint64(one_of) == 0
                    columns = [c[picked] for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [_buckets(splitters, *columns), *map(pa.array, columns)], names=["bucket", "core", "content", "id", "place"])

    return run


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted segments -> those repeated as a whole, without a core, and those to compare string by string."""
    for batch in batches:
        if not batch.num_rows:
            continue
        core, content, ids, place = (np.asarray(c) for c in batch.columns[1:])
        new_core = np.append(True, core[1:] != core[:-1])
        new = new_core | np.append(True, content[1:] != content[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        repeated = (ids != ids[first]) | (place != place[first])
        run = np.cumsum(new_core) - 1
        kinds = np.bincount(run[new])
        kinds[[0, -1]] = 2  # these runs may go on beyond the batch
        picked = repeated | (new & (kinds[run] > 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[picked]), pa.array(place[picked]), pa.array(core[picked], mask=repeated[picked])],
            names=["id", "place", "core"],
        )


def _open_batches(length: int, splitters: np.ndarray):
    """(id, text, open segments) -> bucket, core, id, place and the bytes of each segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, segments in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                segments = sorted({(s["place"], s["core"]) for s in segments})
                for low in range(0, len(segments), _BLOCK):
                    place, core = np.array(segments[low : low + _BLOCK], dtype=np.int64).T
                    starts = place >> _COUNT_BITS & ((1 << _START_BITS) - 1)
                    ends = starts + (place & ((1 << _COUNT_BITS) - 1)) + length
                    ids = np.full(len(place), key, dtype=np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            _buckets(splitters, core, ids, place), pa.array(core), pa.array(ids), pa.array(place),
                            pa.array([data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
                        ],
                        names=["bucket", "core", "id", "place", "bytes"],
                    )

    return run


def _compare_strings(length: int):
    """Sorted open segments -> runs of repeated strings, and single strings still to compare across boundaries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            core, ids, place = (np.asarray(batch.column(i)) for i in (1, 2, 3))
            counts = (place & ((1 << _COUNT_BITS) - 1)) + 1
            data = np.frombuffer(b"".join(batch.column(4).to_pylist()), dtype=np.uint8)
            segment = np.repeat(np.arange(len(place)), counts)
            offset = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
            where = (place[segment] >> _COUNT_BITS) + offset
            # A segment of n strings has n + length - 1 bytes.
            starts = np.arange(len(segment)) + segment * (length - 1)
            strings = span_hasher(data, _VALUES)(starts, starts + length).view(np.int64)
            order = np.argsort(strings, kind="stable")
            new = np.append(True, strings[order][1:] != strings[order][:-1])
            first = np.empty(len(order), dtype=np.int64)
            first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            repeated = (ids[segment] != ids[segment[first]]) | (where != where[first])

            begins = repeated & ~np.append(False, repeated[:-1] & (segment[1:] == segment[:-1]))
            at = np.flatnonzero(begins)
            lengths = np.add.reduceat(repeated.astype(np.int64), at) if len(at) else at
            edge = ((core == core[0]) | (core == core[-1]))[segment] & ~repeated
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(mix((where[at] ^ ids[segment[at]]).astype(np.uint64)).view(np.int64), strings[edge])),
                    pa.array(np.append(ids[segment[at]], ids[segment[edge]])),
                    pa.array(np.append(where[at] << _COUNT_BITS | (lengths - 1), where[edge] << _COUNT_BITS)),
                    pa.array(np.append(np.zeros(len(at), dtype=bool), np.ones(edge.sum(), dtype=bool))),
                ],
                names=["string", "id", "place", "open"],
            )

    return run


def _removal_batches(length: int):
    """(doc_id, text, places) -> doc_id, n_bytes, removed spans and the bytes that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (text or "").encode()
                if not places:
                    out.append((len(data), [], data))
                    continue
                places = np.sort(np.array(places, dtype=np.int64))
                starts = places >> _COUNT_BITS & ((1 << _START_BITS) - 1)
                ends = np.maximum.accumulate(starts + (places & ((1 << _COUNT_BITS) - 1)) + length)
                new = np.append(True, starts[1:] > ends[:-1])
                starts, ends = starts[new], ends[np.append(new[1:], True)]
                kept = [data[a:b] for a, b in zip(np.append(0, ends), np.append(starts, len(data)))]
                out.append((len(data), [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())], b"".join(kept)))
            sizes, spans, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(kept, pa.binary()),
                ],
                names=["doc_id", "n_bytes", "removed", "kept"],
            )

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per document: doc_id, n_bytes, removed (maximal spans of start and end byte), kept (the other bytes).

    A null text counts as empty. Matches never cross documents. A null doc_id
    sorts before all others. Rows that repeat both doc_id and text are one
    document listed twice and get the same result; different texts under one
    doc_id are ordered by checksum. Other columns of ``docs`` are not used.
    ``length`` may be 13 to 139.
    """
    if not GRAM < length < GRAM + 2**_COUNT_BITS:
        raise ValueError(f"length must be {GRAM + 1} to {GRAM + 2**_COUNT_BITS - 1}")
    texts = docs.select(
        F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    long_enough = texts.where(F.octet_length("text") >= length)
    n_bytes = long_enough.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    most = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(most, 1 + n_bytes // _BUCKET_BYTES)

    # One text in 16 is enough to place the splitters, and of its segments only as many as they need.
    order = ["core", "content", "id", "place"]
    schema = "bucket int, core long, content long, id long, place long"
    one_of = max(1, n_bytes // (16 * length // 3 * buckets * _SAMPLED_PER_BUCKET))
    sample = long_enough.where(F.pmod(F.xxhash64("id"), F.lit(16)) == 0).mapInArrow(
        _segment_batches(length, np.zeros(0, dtype="S8"), one_of), schema)
    splitters = _splitters(sample.select(order), buckets)
    compared = saved(
        long_enough.mapInArrow(_segment_batches(length, splitters), schema)
        .repartitionById(buckets, "bucket").sortWithinPartitions(*order)
        .mapInArrow(_compare_neighbours, "id long, place long, core long"),
        "segments",
    )

    # Both joins below take the same shuffle of the texts, so the texts move once.
    keyed = texts.withColumn("checksum", F.crc32("text").bitwiseAND(F.lit(_CHECKSUM_MASK)))
    checksum = F.shiftright("place", _START_BITS + _COUNT_BITS).alias("checksum")
    still_open = compared.where("core is not null")
    n_open = still_open.count()
    buckets = min(most, 1 + n_open * length // _BUCKET_BYTES)
    order = ["core", "id", "place"]
    one_of = max(1, n_open // (buckets * _SAMPLED_PER_BUCKET))
    splitters = _splitters(still_open.where(F.pmod(F.xxhash64("id", "place"), F.lit(one_of)) == 0).select(order), buckets)
    open_segments = still_open.groupBy("id", checksum).agg(F.collect_list(F.struct("place", "core")).alias("segments"))
    strings = (
        keyed.join(open_segments, ["id", "checksum"]).select("id", "text", "segments")
        .mapInArrow(_open_batches(length, splitters), "bucket int, core long, id long, place long, bytes binary")
        .repartitionById(buckets, "bucket").sortWithinPartitions(*order)
        .mapInArrow(_compare_strings(length), "string long, id long, place long, open boolean")
    )
    repeated = strings.withColumn(
        "first", F.min(F.struct("id", "place")).over(Window.partitionBy("string"))
    ).where(~F.col("open") | (F.struct("id", "place") > F.col("first")))

    removed = (
        compared.where("core is null").select("id", "place")
        .unionByName(repeated.select("id", "place"))
        .groupBy("id", checksum).agg(F.collect_list("place").alias("places"))
    )
    return keyed.join(removed, ["id", "checksum"], "left").select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), "text", "places",
    ).mapInArrow(
        _removal_batches(length), "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of its text repeats earlier text, and a digest of what stays."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
