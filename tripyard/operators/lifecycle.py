"""Fold an entity's lifecycle events into one row per entity.

Milestones are the first or last time of an event type; carried attributes are
the greatest non-null value over all events, each column on its own. The fold
is a plain ``groupBy().agg()``, so Spark aggregates partially on the map side
before shuffling on the entity key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST = "first"
LAST = "last"


def fold_lifecycle(
    events: DataFrame,
    key: str,
    type_col: str,
    time_col: str,
    milestones: Mapping[str, tuple[str, str]],
    carried: Sequence[str],
) -> DataFrame:
    """One row per ``key``.

    ``milestones`` maps an output column to ``(event_type, FIRST|LAST)``: the
    earliest or latest ``time_col`` among events of that type, null if none.
    ``carried`` columns take their greatest non-null value over all events.
    """
    aggs = []
    for name, (event_type, which) in milestones.items():
        t = F.when(F.col(type_col) == F.lit(event_type), F.col(time_col))
        aggs.append((F.min(t) if which == FIRST else F.max(t)).alias(name))
    aggs.extend(F.max(c).alias(c) for c in carried)
    return events.groupBy(key).agg(*aggs)
