"""Time parsing and calendar parts that do not depend on the session time zone.

Feeds carry times as ISO-8601 text. A time is valid only when it reads
``YYYY-MM-DDTHH:MM:SS``, an optional fraction, then ``Z`` or an offset
``+HH:MM``/``-HH:MM`` that is applied, and names a real instant. Anything else
(``N/A``, empty text, month 13, day 32, a three-digit hour) becomes null.

Calendar parts are computed from epoch microseconds so that a job gives the
same dates whatever ``spark.sql.session.timeZone`` is; a time zone can be
named explicitly and defaults to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with optional fraction and a mandatory zone. The cast to a timestamp takes many more forms.
ISO_INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text to a timestamp; malformed or zone-less text is null."""
    return F.when(_col(text).rlike(ISO_INSTANT_TEXT), _col(text).try_cast("timestamp"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch; the fraction is dropped."""
    return F.unix_seconds(_col(ts))


def _local_micros(ts: Column | str, tz: str) -> Column:
    shifted = _col(ts) if tz == "UTC" else F.from_utc_timestamp(_col(ts), tz)
    return F.unix_micros(shifted)


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an instant in time zone ``tz`` (UTC by default)."""
    days = F.floor(_local_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts: Column | str, tz: str = "UTC") -> Column:
    """Hour of day, 0 to 23, of an instant in time zone ``tz``."""
    micros_of_day = F.pmod(_local_micros(ts, tz), F.lit(MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(MICROS_PER_HOUR)).cast("int")


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")


def iso_weekday(day: Column | str) -> Column:
    """ISO day of week of a date: 1 Monday to 7 Sunday."""
    return (F.weekday(_col(day)) + F.lit(1)).cast("int")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole-second difference of two instants in minutes; null if either is null."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(60.0)
