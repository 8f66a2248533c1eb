"""Comparison periods for pilots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from printstock.functions.keys import date_to_key, key_to_date


def _key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def _date(key: int) -> dt.date:
    return dt.date(key // 10000, key // 100 % 100, key % 100)


def comparison_windows(start: int, pivot: int, as_of: int) -> tuple[tuple[int, int], tuple[int, int]]:
    """Old period ``[start, pivot)`` and the same-length period ending at ``as_of``.

    The new period is the old one slid forward by ``as_of - pivot`` days, so the
    two can overlap.  Keys are integer ``yyyyMMdd``; ends are exclusive.
    """
    shift = _date(as_of) - _date(pivot)
    return (start, pivot), (_key(_date(start) + shift), as_of)


def shift_key(col: Column | str, days: int) -> Column:
    """An integer day key moved by ``days`` calendar days."""
    return date_to_key(F.date_add(key_to_date(col), days))
