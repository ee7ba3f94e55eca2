"""Connected components of entities linked by shared keys.

Input is a bipartite edge list (entity, key): two entities are linked when
they share a key, transitively. Labels start as the entity itself. Each round
gives every key the smallest label of its entities, every entity the smallest
label of its keys, and then lets every entity jump to its label's label
(pointer jumping), which shortens long chains of links quickly. Rounds go on
until no label changes.

A key, or a component, may hold a large share of all rows. Its rows are spread
over ``SALTS`` groups in every join on it: the side with one row per key is
repeated once per salt for hot keys only, and minimums are combined before
they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.session import discard, materialize, saved

SALTS = 32
HOT_ROWS = 100_000


def _salt(node: Column) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(SALTS)).cast("int")


def _spread_join(rows: DataFrame, per_key: DataFrame, key: str, node: str, how: str) -> DataFrame:
    """Join ``per_key`` (one row per key, with the number of ``rows`` it meets in ``__n``) to ``rows``."""
    salts = F.when(F.col("__n") > HOT_ROWS, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(-1)))
    right = per_key.withColumn("__salt", F.explode(salts)).drop("__n")
    hot = per_key.where(F.col("__n") > HOT_ROWS).select(key, F.lit(True).alias("__hot"))
    left = rows.join(F.broadcast(hot), key, "left").withColumn(
        "__salt", F.when(F.col("__hot"), _salt(F.col(node))).otherwise(F.lit(-1))
    ).drop("__hot")
    return left.join(right, [key, "__salt"], how).drop("__salt")


def connected_components(edges: DataFrame, node: str, key: str) -> DataFrame:
    """(node, component): component is the smallest node of the entity's component."""
    edges = saved(edges.select(node, key).where(F.col(node).isNotNull() & F.col(key).isNotNull()).distinct(), "edges")
    labels = edges.select(node).distinct().select(node, F.col(node).alias("component"))
    while True:
        key_labels = edges.join(labels, node).groupBy(key).agg(
            F.min("component").alias("__key_label"), F.count(F.lit(1)).alias("__n"))
        spread = materialize(
            _spread_join(edges, materialize(key_labels), key, node, "inner")
            .groupBy(node).agg(F.min("__key_label").alias("__label"))
        )
        sizes = spread.groupBy("__label").agg(F.count(F.lit(1)).alias("__n"))
        parents = materialize(
            sizes.join(spread.select(F.col(node).alias("__label"), F.col("__label").alias("__grand")), "__label")
        )
        new_labels = materialize(
            _spread_join(spread, parents, "__label", node, "left").select(
                node, F.least(F.col("__label"), F.coalesce("__grand", "__label")).alias("component")
            )
        )
        stable = (
            new_labels.alias("n").join(labels.alias("o"), node)
            .where(F.col("n.component") != F.col("o.component")).isEmpty()
        )
        labels = new_labels
        if stable:
            discard(edges)
            return labels
