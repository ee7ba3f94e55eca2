"""Reference SQL (DuckDB dialect) stating what each query returns.

The raw feeds are registered as views named after them. Each query's SQL is a
constant beside its Spark code; this module only collects them by query name
so that tests can compare the Spark result with it on small tables.
"""

from __future__ import annotations

from tripyard.plans import drivers, gold, gps, history, payments, quality, ride_mart, riders, rides, silver

_MODULES = (silver, gold, rides, riders, payments, quality, history, drivers, gps, ride_mart)


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in _MODULES:
        out.update(module.REFERENCE_SQL)
    return out


def sql_for(name: str) -> str:
    return reference_sql()[name]
