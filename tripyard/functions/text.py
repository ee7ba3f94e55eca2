"""Text normalisation used for categories and identity keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ride lifecycle event types, as the warehouse spells them after upper-casing.
REQUESTED = "REQUESTED"
ACCEPTED = "ACCEPTED"
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
RECOGNISED_EVENT_TYPES = (REQUESTED, ACCEPTED, COMPLETED, CANCELLED)
# Spellings that mean a cancellation (the feed also sends the US spelling).
CANCELLATION_TYPES = ("CANCELLED", "CANCELED")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category(c: Column | str) -> Column:
    """Upper-cased category text. Not trimmed: ' active' stays distinct."""
    return F.upper(_col(c))


def trimmed_upper(c: Column | str) -> Column:
    return F.upper(F.trim(_col(c)))


def trimmed_lower(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c)))


def phone_key(c: Column | str) -> Column:
    """Digits of a phone number; null when there are none."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(digits != F.lit(""), digits)


def email_key(c: Column | str) -> Column:
    """Trimmed, lower-cased e-mail address; null when empty."""
    key = trimmed_lower(c)
    return F.when(key != F.lit(""), key)
