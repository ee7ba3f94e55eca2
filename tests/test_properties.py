"""Property tests: operators agree with plain-Python models on random rows with nulls, ties and repeats.

All rows are generated for the tests."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tripyard.operators.dedup import ascending, keep_one_per_key
from tripyard.plans import silver
from tripyard.sources.feeds import RIDE_EVENTS

TEXT = st.one_of(st.none(), st.sampled_from(["a", "B", "b ", "ä", "ä", "10", "9"]))
ROWS = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.one_of(st.none(), st.integers(0, 3)), TEXT, TEXT),
                min_size=1, max_size=25)


def _nulls_last(value):
    return (value is None, value if value is not None else 0)


def _text_nulls_last(value):
    return (value is None, [ord(c) for c in value] if value is not None else [])


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, partitions=st.integers(1, 4))
def test_keep_one_per_key_matches_python(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k string, v int, a string, b string").repartition(partitions)
    got = sorted(tuple(r) for r in keep_one_per_key(df, ["k"], ascending(["v", "a", "b"])).collect())
    best = {}
    for row in rows:
        key = (_nulls_last(row[1]), _text_nulls_last(row[2]), _text_nulls_last(row[3]))
        if row[0] not in best or key < best[row[0]][0]:
            best[row[0]] = (key, row)
    assert got == sorted(r for _, r in best.values())


EVENT = st.tuples(
    st.sampled_from(["e1", "e2", "e3", "e4", "e5", "e6"]),
    st.sampled_from(["REQUESTED", "requested", "Accepted", "COMPLETED", "completed ", "CANCELLED", None]),
    st.sampled_from(["r1", "r2"]),
    st.sampled_from(["drv_9", "drv_10", None]),
    st.one_of(st.none(), st.sampled_from([10.0, 20.5, 7.25])),
    st.sampled_from(["2025-08-01T10:00:00Z", "2025-08-01T10:05:00Z", "2025-08-01T15:35:00+05:30", "N/A", None]),
)


def _parse(text):
    if text in (None, "N/A"):
        return None
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


@settings(max_examples=12, deadline=None)
@given(events=st.lists(EVENT, min_size=1, max_size=20))
def test_clean_rides_matches_python_fold(spark, events):
    rows = [(e, t, r, "usr_1", "veh_1", d, f, ts, "web") for e, t, r, d, f, ts in events]
    got = {row.ride_id: tuple(row) for row in silver.clean_rides(spark.createDataFrame(rows, RIDE_EVENTS)).collect()}

    def order(row):
        return (_nulls_last(_parse(row[7])),) + tuple(
            _text_nulls_last(v) if isinstance(v, str) or v is None and i != 6 else _nulls_last(v)
            for i, v in enumerate(row[1:], start=1)
        )

    kept = {}
    for row in rows:
        if row[0] not in kept or order(row) < order(kept[row[0]]):
            kept[row[0]] = row
    want = {}
    for ride in {r[2] for r in kept.values()}:
        evs = [r for r in kept.values() if r[2] == ride]
        starts = [_parse(r[7]) for r in evs if r[1] is not None and r[1].upper() == "REQUESTED" and _parse(r[7])]
        ends = [_parse(r[7]) for r in evs if r[1] is not None and r[1].upper() == "COMPLETED" and _parse(r[7])]
        drivers = [r[5] for r in evs if r[5] is not None]
        fares = [r[6] for r in evs if r[6] is not None]
        end = max(ends) if ends else None
        want[ride] = (ride, min(starts) if starts else None, end, "usr_1", "veh_1",
                      max(drivers) if drivers else None, max(fares) if fares else None,
                      "INCOMPLETE" if end is None else "COMPLETED")
    assert got == want
