"""Mixing document sources to target weights.

Sources share a number of words by weight, but none gives more than
``max_repeats`` times what it has; the excess goes to the others by weight.
The words are dealt out in blocks of equal size by Sainte-Laguë's method
(highest quotients of votes over odd numbers), first to the sources and then
to shards of each source, so that every shard has an integer quota and can
choose on its own. A shard puts its documents in a seeded order, which cuts
them into blocks, and takes as many blocks as its quota says, starting over
when the quota exceeds what it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.inputs import read_table
from tripyard.session import saved

WEIGHTS = (3.0, 1.0, 2.0)


def highest_quotients(parties: DataFrame, votes: str, seats: Column, group: Sequence[str], party: Sequence[str]) -> DataFrame:
    """``parties`` with the long column ``seats_won``: ``seats`` of each group dealt out by votes / (2 k + 1).

    Only quotients near the deciding one are listed: the divisor that gives the
    right total lies so close to votes per seat that all but about two seats
    per party are settled beforehand. Ties go to the party first in order.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    parties = parties.withColumn("__all", F.sum(votes).over(whole)).withColumn("__n", F.count(F.lit(1)).over(whole))
    parties = parties.withColumn("__seats", seats)
    share = lambda off: F.coalesce(F.try_divide(F.col(votes) * (F.col("__seats") + off), F.col("__all")), F.lit(0.0))
    parties = parties.withColumn("__sure", F.greatest(F.lit(0), F.ceil(share(-F.col("__n") / 2) - 0.5 - 1e-9)).cast("long"))
    parties = parties.withColumn("__most", F.greatest("__sure", F.floor(share(F.col("__n") / 2) + 0.5 + 1e-9).cast("long")))
    parties = parties.withColumn("__left", F.col("__seats") - F.sum("__sure").over(whole))
    open_seats = parties.where("__most > __sure").withColumn("__k", F.explode(F.sequence(F.col("__sure"), F.col("__most") - 1)))
    order = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy(
        F.desc(F.col(votes) / (2 * F.col("__k") + 1)), *party, "__k")
    won = (
        open_seats.withColumn("__rank", F.row_number().over(order)).where("__rank <= __left")
        .groupBy(*(F.col(c).alias(f"__{c}") for c in party)).agg(F.count(F.lit(1)).alias("__won"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in party]
    condition = same[0]
    for one in same[1:]:
        condition = condition & one
    return parties.join(won, condition, "left").withColumn(
        "seats_won", F.col("__sure") + F.coalesce("__won", F.lit(0))
    ).drop("__all", "__n", "__seats", "__sure", "__most", "__left", "__won", *(f"__{c}" for c in party))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float) -> DataFrame:
    """(source, source_size, n_docs, target) for each source of ``sizes`` (source, size); one row per source."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    everyone = Window.partitionBy(F.lit(0))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
        .withColumn("weight", F.element_at(F.lit(list(weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", max_repeats * F.col("source_size")).withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("words", total_share * F.sum("source_size").over(everyone))
    )
    up_to = Window.partitionBy(F.lit(0)).orderBy("level")
    used = F.sum("limit").over(up_to) + F.col("level") * (F.sum("weight").over(everyone) - F.sum("weight").over(up_to))
    sources = sources.withColumn("full", used <= F.col("words"))
    level = F.try_divide(
        F.col("words") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(everyone),
        F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone))
    return sources.select("source", "source_size", "n_docs",
                          F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight")).cast("double").alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = 1.5, max_repeats: int = 2,
    seed: int = 1, block_words: int = 100, shard_docs: int = 5_000,
) -> DataFrame:
    """One row per document: doc_id, source, size (words), source_size, target (of its source), taken (words used).

    Weights go to the sources in code-point order, repeating, null last. A null
    or empty text has size 0 and gives nothing. No document gives more than
    ``max_repeats`` times its size. The same rows and seed give the same mix,
    whatever the partitioning. Null and repeated doc_ids are separate rows.
    """
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    n_words = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")
    sizes = saved(docs.select("doc_id", "source", n_words.alias("size")), "sizes")
    sources = highest_quotients(
        source_targets(sizes, weights, total_share, max_repeats), "target",
        F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long"), [], ["source"],
    ).withColumnRenamed("seats_won", "source_blocks")
    sources = saved(sources.withColumnRenamed("source", "of_source"), "sources")

    shard = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("n_docs") / shard_docs)).alias("shard")
    placed = sizes.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "source_blocks", shard)
    shards = placed.groupBy("source", "shard", "source_blocks").agg(F.sum("size").alias("shard_words"))
    quotas = highest_quotients(shards, "shard_words", F.col("source_blocks"), ["source"], ["source", "shard"]).select(
        F.col("source").alias("of_source"), F.col("shard").alias("of_shard"), "shard_words",
        F.least(F.col("seats_won") * block_words, F.col("shard_words") * max_repeats).alias("quota"))

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    rounds = F.coalesce(F.expr("try_divide(quota - quota % nullif(shard_words, 0), shard_words)"), F.lit(0)).cast("long")
    rest = F.col("quota") - F.col("rounds") * F.col("shard_words")
    return (
        placed.withColumn("end", end)
        .join(quotas, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("shard") == F.col("of_shard")))
        .withColumn("rounds", rounds)
        .select("doc_id", "source", "size", "source_size", "target",
                (F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least("end", rest) - (F.col("end") - F.col("size"))))
                .cast("long").alias("taken"))
    )


def repeat_by_mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mixed documents as whole rows: each as often as the mix takes it, part of a document by seeded chance."""
    part = F.try_divide("taken", "size")
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed + 2)), F.lit(1_000_000)) / 1_000_000
    copies = mix_sources(docs, seed=seed).select(
        F.col("doc_id").alias("__doc"), (F.floor(part) + (chance < part - F.floor(part)).cast("int")).cast("int").alias("n")
    ).groupBy("__doc").agg(F.max("n").alias("__copies"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return docs.join(copies.where("__copies > 0"), F.col("doc_id").eqNullSafe(F.col("__doc"))).select(
        *columns, F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy")).drop("__copy")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of the documents table the mix takes."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")
