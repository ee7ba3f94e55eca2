"""Near-copies of texts: circulant MinHash, banding, exact Jaccard check, components.

Signatures follow circulant MinHash: one permutation scatters the shingles of
a text over 2**32 places, and a second one, circularly shifted by k places,
gives coordinate k of the signature. Two permutations thus do the work of
``bands * rows`` independent ones. Texts that agree in a whole band become
candidates, and a link holds only if the Jaccard similarity of the full
shingle sets reaches the threshold.

How hot groups are kept small:

* texts with the same shingle set are one class, represented by its smallest
  id, so exact copies never meet in a band;
* in each band bucket every text is first compared with one leader only, the
  member that shares most buckets (the text that the others were edited from
  collides with all of them). That links a group of n near-copies with about
  n comparisons;
* two texts of one bucket that are still in different components after that
  can be linked only if they differ from the leader in the same shingles: a
  link needs a small symmetric difference, and the two differences from the
  leader add up unless they overlap. So the remaining pairs are found by an
  equality join on those shingles, rarest first and only as many as a link
  could miss, instead of comparing all members. No link between texts that
  share a band is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.word_sets import mix, text_shingle_sets
from tripyard.operators.components import connected_components
from tripyard.session import discard, saved


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """Fewest bands of ``rows`` coordinates that let a pair at ``similarity`` meet with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _shuffle_places(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the places 0 .. 2**32-1."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def band_keys(shingles: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """(texts x bands) keys of texts with at least one shingle each; equal keys mean an equal band."""
    places = _shuffle_places((shingles >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x5BD1E995))
    keys = np.empty((len(offsets) - 1, bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(offsets) - 1, band + 1, dtype=np.uint64)
        for shift in range(band * rows, (band + 1) * rows):
            coordinate = np.minimum.reduceat(_shuffle_places(places + np.uint32(shift)), offsets[:-1])
            key = mix(key * np.uint64(0x9FB21C651E98DF25) + coordinate)
        keys[:, band] = key
    return keys


Batches = Iterator[pa.RecordBatch]


def _signature_batches(size: int, bands: int, rows: int, carried: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, shingles, offsets in text_shingle_sets(batch.column("text"), size):
                counts = np.diff(offsets)
                some = np.flatnonzero(counts)
                set_a, set_b = np.zeros(len(counts), dtype=np.uint64), np.zeros(len(counts), dtype=np.uint64)
                keys = np.zeros((0, bands), dtype=np.uint64)
                if len(some):
                    starts = offsets[:-1][some]
                    set_a[some] = np.add.reduceat(mix(shingles ^ np.uint64(0xA5A5A5A5)), starts)
                    set_b[some] = np.add.reduceat(mix(shingles ^ np.uint64(0x3C6EF372)), starts)
                    keys = band_keys(shingles, np.append(starts, len(shingles)), bands, rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(first, last - first),
                        pa.array(counts.astype(np.int64)),
                        pa.array(set_a.view(np.int64)),
                        pa.array(set_b.view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.append(0, np.cumsum(np.where(counts > 0, bands, 0))).astype(np.int32)),
                            pa.array(keys.ravel().view(np.int64)),
                        ),
                        *(batch.column(name).slice(first, last - first) for name in carried),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "bands", *carried],
                )

    return run


def _common(sets_a: tuple, sets_b: tuple) -> np.ndarray:
    """Size of the intersection of each pair of sets."""
    (values_a, offsets_a), (values_b, offsets_b) = sets_a, sets_b
    pairs = len(offsets_a) - 1
    pair = np.concatenate([np.repeat(np.arange(pairs), np.diff(o)) for o in (offsets_a, offsets_b)])
    values = np.concatenate([values_a, values_b])
    order = np.lexsort((values, pair))
    pair, values = pair[order], values[order]
    return np.bincount(pair[1:][(values[1:] == values[:-1]) & (pair[1:] == pair[:-1])], minlength=pairs)


def _slice_sets(column: pa.Array, first: int, last: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    parts = [(shingles, offsets) for _, _, shingles, offsets in text_shingle_sets(column.slice(first, last - first), size)]
    return (
        np.concatenate([shingles for shingles, _ in parts]),
        np.append(0, np.cumsum(np.concatenate([np.diff(offsets) for _, offsets in parts]))),
    )


def _checked_batches(size: int, percent: int):
    """Keep the pairs (a, b, text_a, text_b) whose shingle sets have Jaccard similarity >= percent / 100."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, *sets_a in text_shingle_sets(batch.column(2), size):
                values, offsets = _slice_sets(batch.column(3), first, last, size)
                both = _common(tuple(sets_a), (values, offsets))
                union = np.diff(sets_a[1]) + np.diff(offsets) - both
                rows = batch.select([0, 1]).slice(first, last - first)
                yield rows.filter(pa.array((100 * both >= percent * union) & (union > 0)))

    return run


def _difference_batches(size: int):
    """(leader, id, component, text, leader's text) -> n_shingles and the shingles that only one of the two texts has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, *sets_a in text_shingle_sets(batch.column(3), size):
                values_b, offsets_b = _slice_sets(batch.column(4), first, last, size)
                pairs = last - first
                pair = np.concatenate([np.repeat(np.arange(pairs), np.diff(o)) for o in (sets_a[1], offsets_b)])
                values = np.concatenate([sets_a[0], values_b])
                order = np.lexsort((values, pair))
                pair, values = pair[order], values[order]
                same = (values[1:] == values[:-1]) & (pair[1:] == pair[:-1])
                only = ~(np.append(False, same) | np.append(same, False))
                offsets = np.searchsorted(pair[only], np.arange(pairs + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.select([0, 1, 2]).slice(first, pairs).columns, pa.array(np.diff(sets_a[1]).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[only].view(np.int64))),
                    ],
                    names=["leader", "id", "component", "n", "apart"],
                )

    return run


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    with_texts = (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    kind = pairs.schema["a"].dataType.simpleString()
    return with_texts.mapInArrow(_checked_batches(size, percent), f"a {kind}, b {kind}")


def _components(links: DataFrame) -> DataFrame:
    """(id, component) for every linked id; component is the smallest id reachable."""
    edges = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("hub")),
        F.struct(F.col("b").alias("id"), F.col("b").alias("hub")),
    )).alias("edge")).select("edge.*")
    return connected_components(edges, "id", "hub")


def _remaining_links(
    members: DataFrame, leaders: DataFrame, component: DataFrame, texts: DataFrame, size: int, percent: int
) -> DataFrame:
    """Links (a, b) between different components whose texts share a bucket."""
    placed = members.join(component, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    around = (
        placed.join(split.select("key"), "key").join(leaders, "key").where("id != leader")
        .select("leader", "id", "component").distinct()
    )
    kind = members.schema["id"].dataType.simpleString()
    differences = saved(
        around.join(texts, "id")
        .join(texts.select(F.col("id").alias("leader"), F.col("text").alias("leader_text")), "leader")
        .select("leader", "id", "component", "text", "leader_text")
        .mapInArrow(
            _difference_batches(size), f"leader {kind}, id {kind}, component {kind}, n long, apart array<long>"),
        "differences",
    )
    shingles = differences.select("leader", "id", F.explode("apart").alias("shingle"))
    met = shingles.groupBy("leader", "shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = shingles.join(met, ["leader", "shingle"]).groupBy("leader", "id").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).getField("shingle").alias("shared"))
    # A linked text has at most n * 100 / percent shingles, which bounds how many of the differences it may lack.
    least = F.greatest(F.lit(1), F.ceil(F.col("apart") - (100 - percent) * F.col("n") / F.lit(percent) - 1e-9))
    able = saved(
        shared.join(differences.withColumn("apart", F.size("apart")), ["leader", "id"])
        .withColumn("least", least.cast("int")).where(F.size("shared") >= F.col("least")),
        "shared-differences",
    )
    ranked = able.select("*", F.posexplode(F.slice("shared", 1, F.size("shared") - F.col("least") + 1)).alias("rank", "shingle"))
    one, other = (
        ranked.select(
            "leader", "shingle", *(F.col(c).alias(f"{side}_{c}") for c in ("id", "component", "n", "apart", "shared", "rank")))
        for side in "ab"
    )
    # Linked if and only if |A xor B| * (100 + percent) <= (100 - percent) * (|A| + |B|).
    apart = F.col("a_apart") + F.col("b_apart")
    needed = F.ceil((apart - (100 - percent) * (F.col("a_n") + F.col("b_n")) / F.lit(100 + percent)) / 2 - 1e-9)
    links = (
        one.join(other, ["leader", "shingle"])
        .where("a_id < b_id and a_component != b_component")
        .where((F.col("a_rank") <= F.size("a_shared") - needed) & (F.col("b_rank") <= F.size("b_shared") - needed))
        .where(F.size(F.array_intersect("a_shared", "b_shared")) >= needed)
        .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct()
    )
    links = saved(links, "more-links")
    discard(differences, able)
    return links


def near_copy_components(
    units: DataFrame, shingle_words: int, percent: int, rows: int, recall: float = 0.99999,
    cut_from: tuple[DataFrame, Callable[[Batches], Batches]] | None = None, carried: Sequence[str] = (),
) -> DataFrame:
    """(id, n_shingles, component) for each row (id, text) of ``units``, and its columns named in ``carried``.

    Texts are linked when 100 * |A and B| >= percent * |A or B| for their sets
    of distinct ``shingle_words``-word shingles; component is the smallest id
    reachable over links, the text's own id included. Texts without words, and
    null texts, have no shingles and stand alone. Ids must not be null; rows
    that repeat an id count as further texts under that id. ``recall`` is the
    chance that a pair exactly at the threshold shares a band.

    ``cut_from`` tells that ``units`` are rows of a table put through an Arrow
    function. Both then work in one Python process for each task, not in two.
    The result is saved, and everything else that was saved for it is deleted.
    """
    bands = bands_for(percent / 100, rows, recall)
    kind = units.schema["id"].dataType.simpleString()
    sign = _signature_batches(shingle_words, bands, rows, carried)
    source, signed = units.select("id", "text", *carried), sign
    if cut_from is not None:
        source, cut = cut_from
        signed = lambda batches: sign(cut(batches))
    signatures = saved(
        source.mapInArrow(
            signed,
            f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>"
            + "".join(f", {name} {units.schema[name].dataType.simpleString()}" for name in carried),
        ),
        "signatures",
    )
    classes = saved(
        signatures.where("n_shingles > 0").groupBy("set_a", "set_b")
        .agg(F.min(F.struct("id", "bands")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("set_a", "set_b", "copies", "first.id", "first.bands"),
        "classes",
    )
    keys = classes.select("id", F.explode("bands").alias("key"))
    shared = saved(keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "buckets")
    members = saved(keys.join(shared, "key"), "members")
    texts = saved(units.select("id", "text").join(members.select("id").distinct(), "id", "left_semi"), "candidates")

    central = members.join(members.groupBy("id").agg(F.sum("size").alias("met")), "id")
    leaders = saved(central.groupBy("key").agg(F.max_by("id", F.struct("met", "id")).alias("leader")), "leaders")
    pairs = saved(
        members.join(leaders, "key").where("id != leader")
        .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct(),
        "pairs",
    )
    links = saved(_verified(pairs, texts, shingle_words, percent), "links")
    component = _components(links)

    more = _remaining_links(members, leaders, component, texts, shingle_words, percent)
    discard(shared, members, texts, leaders, pairs)
    if not more.isEmpty():
        component = _components(links.unionByName(more))
    discard(links, more)

    first_of = classes.where("copies > 1").select("set_a", "set_b", F.col("id").alias("first_id"))
    found = saved(
        signatures.drop("bands")
        .join(first_of, ["set_a", "set_b"], "left")
        .select("id", "n_shingles", F.coalesce("first_id", "id").alias("first_id"), *carried)
        .join(component.select(F.col("id").alias("first_id"), "component"), "first_id", "left")
        .select("id", "n_shingles", F.coalesce("component", "first_id").alias("component"), *carried),
        "components",
    )
    discard(signatures, classes)
    return found
