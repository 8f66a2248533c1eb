"""Newsvendor arithmetic as Column expressions.

demand  = round_half_even(supply - returned + lost_qty)
ratio   = c_u / (c_u + c_o)     c_u: cost of a copy too few; c_o: of a copy too many
cost(q) = c_u * (demand - q) if q <= demand else c_o * (q - demand)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def critical_ratio(c_u: float, c_o: float) -> float:
    """Service level ``c_u / (c_u + c_o)`` for literal costs.

    Underage cost must be strictly positive and overage cost non-negative;
    ``c_o = 0`` gives 1.
    """
    if c_u is None or c_o is None:
        raise ValueError("costs must not be null")
    if not c_u > 0:
        raise ValueError(f"pass a c_u above 0, so that a missing copy costs something; got {c_u}")
    if not c_o >= 0:
        raise ValueError(f"pass a c_o of 0 or more for a copy left over; got {c_o}")
    return c_u / (c_u + c_o)


def critical_ratio_column(c_u: Column | str, c_o: Column | str) -> Column:
    """Ratio per row; NULL where the costs are invalid (flag, never divide)."""
    u, o = _col(c_u), _col(c_o)
    return F.when((u > 0) & (o >= 0), u / (u + o))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so that it is neither a value nor greater than zero."""
    c = _col(col)
    return F.when(~F.isnan(c), c)


def net_sales(supply: Column | str = "supply", returned: Column | str = "returned") -> Column:
    """Copies sold: ``supply - returned``, not clamped at zero; NULL if either is NULL."""
    return _col(supply) - _col(returned)


def fill_lost_sales(lost_qty: Column | str = "lost_qty") -> Column:
    """A missing (NULL or NaN) estimate of missed sales counts as 0."""
    return F.coalesce(nan_to_null(lost_qty), F.lit(0.0))


def sold_out(returned: Column | str = "returned") -> Column:
    """True when nothing came back (``returned = 0``); NULL returns count as not sold out."""
    return F.coalesce(_col(returned) == F.lit(0), F.lit(False))


def integer_demand(col: Column | str, round_demand: bool = True) -> Column:
    """Whole copies: round half to even, or truncate toward zero."""
    c = _col(col)
    if round_demand:
        return F.bround(c, 0).cast("long")
    return c.cast("long")


def mismatch_cost(quantity: Column | str, demand: Column | str,
                  c_u: float | Column, c_o: float | Column) -> Column:
    """Cost of delivering ``quantity`` against ``demand``; NULL if either is NULL."""
    q, d = _col(quantity), _col(demand)
    u = c_u if isinstance(c_u, Column) else F.lit(float(c_u))
    o = c_o if isinstance(c_o, Column) else F.lit(float(c_o))
    return (F.when(q > d, (q - d).cast("double") * o)
             .when(q <= d, (d - q).cast("double") * u))


def shortfall(quantity: Column | str, demand: Column | str) -> Column:
    """Copies missing at ``quantity``: ``max(demand - q, 0)``, NULL if either is NULL."""
    q, d = _col(quantity), _col(demand)
    return F.when(q.isNotNull() & d.isNotNull(), F.greatest(d - q, F.lit(0)))


def surplus(quantity: Column | str, demand: Column | str) -> Column:
    """Copies left over at ``quantity``: ``max(q - demand, 0)``, NULL if either is NULL."""
    q, d = _col(quantity), _col(demand)
    return F.when(q.isNotNull() & d.isNotNull(), F.greatest(q - d, F.lit(0)))
