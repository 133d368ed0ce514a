"""Timestamp parsing independent of the session time zone.

Accepted text: an ISO date (midnight) or date-time with optional fraction and an optional
``Z`` or ``+hh:mm`` offset.  Fractions beyond microseconds are cut.  Offsets are converted to UTC and the result is stored without
zone.  Numbers are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[Tt ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)([Zz]|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?)?\z"
)

#: The usual forms, which Spark's own cast reads once a ``Z`` is taken off.
PLAIN_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?[Zz]?)?\z"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_iso_text(c: Column) -> Column:
    """ISO text to TIMESTAMP_NTZ in UTC; null for anything else, impossible dates included."""
    date_part = F.regexp_extract(c, ISO_TIMESTAMP, 1)
    time_part = F.regexp_replace(F.regexp_extract(c, ISO_TIMESTAMP, 2), r"(\.[0-9]{6})[0-9]+", "$1")
    zone = F.regexp_extract(c, ISO_TIMESTAMP, 3)
    local = F.concat_ws(" ", date_part, F.when(time_part == "", F.lit("00:00")).otherwise(time_part))
    local_ts = local.try_cast("timestamp_ntz")
    digits = F.regexp_replace(zone, r"[^0-9]", "")
    hh = F.substring(digits, 1, 2).try_cast("int")
    mm = F.coalesce(F.when(F.length(digits) > 2, F.substring(digits, 3, 2).try_cast("int")), F.lit(0))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_s = F.when(zone.rlike("^[+-]"), sign * (hh * 3600 + mm * 60)).otherwise(F.lit(0))
    utc = F.timestamp_add("SECOND", -offset_s, local_ts)
    plain = F.rtrim(c, F.lit("Zz")).try_cast("timestamp_ntz")
    return F.when(c.rlike(PLAIN_TIMESTAMP), plain).when(c.rlike(ISO_TIMESTAMP), utc)


def from_epoch_seconds(n: Column) -> Column:
    """Epoch seconds (integer or fractional) to TIMESTAMP_NTZ in UTC; null out of range."""
    micros = (n.try_cast("decimal(20,6)") * F.lit(1000000)).try_cast("long")
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive ``datetime``, built from its text so neither the
    Python process's zone nor the session zone can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _text_parts(ts: Column) -> tuple[Column, Column]:
    """Date and time joined by ``T``, and six fraction digits.

    Casting to text ignores the session's zone; ``date_format`` would shift times that the
    zone skips.
    """
    text = ts.cast("string")
    whole = F.translate(F.substring_index(text, ".", 1), " ", "T")
    return whole, F.rpad(F.regexp_extract(text, r"\.([0-9]+)", 1), 6, "0")


def iso_z_text(ts: Column) -> Column:
    """A TIMESTAMP_NTZ (UTC) as ISO text with ``Z``: milliseconds, as the source writes them,
    or microseconds when the value has them, so the text always parses back to the value."""
    whole, fraction = _text_parts(ts)
    shown = F.when(fraction.endswith("000"), F.substring(fraction, 1, 3)).otherwise(fraction)
    return F.concat(whole, F.lit("."), shown, F.lit("Z"))


def compact_z_text(ts: Column) -> Column:
    """A TIMESTAMP_NTZ as ``yyyyMMddTHHmmss.SSSZ``, for file names."""
    whole, fraction = _text_parts(ts)
    return F.concat(F.translate(whole, "-:", ""), F.lit("."), F.substring(fraction, 1, 3), F.lit("Z"))
