"""Integer day keys.

Deliveries carry their on-sale day as an integer ``yyyyMMdd`` key; estimates
carry a real date.  These helpers convert between the two without string
round trips where possible, so filters on the raw key still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_to_key(col: Column | str) -> Column:
    """Date to integer ``yyyyMMdd``."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def key_to_date(col: Column | str) -> Column:
    """Integer ``yyyyMMdd`` to a date; a key that is no real date gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c.cast("string"), "yyyyMMdd")


def is_valid_key(col: Column | str) -> Column:
    """True when the key is an eight-digit ``yyyyMMdd`` that names a real day."""
    c = F.col(col) if isinstance(col, str) else col
    d = key_to_date(c)
    return c.isNotNull() & (c >= 10000101) & (c <= 99991231) & d.isNotNull() & (date_to_key(d) == c)
