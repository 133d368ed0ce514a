"""The keyset cursor: rows strictly after ``(created_at, id)`` in cursor order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def after_cursor(ts: Column, key: Column, cursor_ts: Column, cursor_key: Column) -> Column:
    """True when ``(ts, key)`` sorts strictly after the cursor.

    A null cursor key compares on time alone.  A null ``ts`` is never after the cursor.
    Written as ``ts > t OR (ts = t AND key > k)`` so the time bound reaches the scan.
    """
    later = ts > cursor_ts
    tied = (ts == cursor_ts) & cursor_key.isNotNull() & (key > cursor_key)
    return F.coalesce(later | tied, F.lit(False))
