"""Mismatch costs of a quantity against demand.

Costs are linear in whole copies, so aggregates sum copies short and copies
over as integers and price them last: totals and means then do not depend on
the order in which partitions are summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from printstock.functions.newsvendor import shortfall, surplus


def priced(short_units: Column, over_units: Column, c_u: float, c_o: float) -> Column:
    """``c_u * short + c_o * over`` on integer unit sums."""
    return short_units.cast("double") * F.lit(float(c_u)) + over_units.cast("double") * F.lit(float(c_o))


def row_cost_sums(quantity: str, demand: str, c_u: float, c_o: float, weight: str = "n_rows") -> tuple[Column, Column]:
    """(sum of non-null costs, number of non-null costs) as aggregate expressions."""
    w = F.col(weight)
    short = F.sum(shortfall(quantity, demand) * w)
    over = F.sum(surplus(quantity, demand) * w)
    known = F.sum(F.when(F.col(quantity).isNotNull() & F.col(demand).isNotNull(), w).otherwise(0))
    return priced(F.coalesce(short, F.lit(0)), F.coalesce(over, F.lit(0)), c_u, c_o), known


def expected_cost_at_quantity(distribution: DataFrame, by: Sequence[str], quantity: str,
                              c_u: float, c_o: float) -> DataFrame:
    """Per group: mean cost of ``quantity`` over the non-null demand values.

    ``distribution`` holds (by, demand, n_obs) with the quantity as a column.
    Returns ``by + [quantity, n_obs, expected_cost]``; NULL cost when the
    quantity is NULL or the group has no demand value (``n_obs`` is 0 then).
    """
    n = F.coalesce(F.sum(F.when(F.col("demand").isNotNull(), F.col("n_obs"))), F.lit(0))
    short = F.sum(F.greatest(F.col("demand") - F.col(quantity), F.lit(0)) * F.col("n_obs"))
    over = F.sum(F.greatest(F.col(quantity) - F.col("demand"), F.lit(0)) * F.col("n_obs"))
    cost = F.when(F.first(quantity).isNotNull(), F.try_divide(priced(short, over, c_u, c_o), n))
    return distribution.groupBy(*by).agg(F.first(quantity).alias(quantity), n.cast("long").alias("n_obs"), cost.alias("expected_cost"))


def cost_curve(distribution: DataFrame, by: Sequence[str], c_u: float, c_o: float) -> DataFrame:
    """Expected cost of every whole quantity from a group's smallest to largest demand.

    ``distribution`` holds (by, demand, n_obs), every demand value of a group once.

    With prefix sums over the demand values - A(q) rows and B(q) copies at or
    below q, N rows and S copies in all - the copies over are ``q A - B`` and
    the copies short ``(S - B) - q (N - A)``.  A and B only change at demand
    values, so they are summed over those, and each value then serves all
    quantities up to the next one.
    """
    d = (distribution.where(F.col("demand").isNotNull())
         .select(*by, F.col("demand").alias("q"), F.col("n_obs").alias("n"),
                 (F.col("n_obs") * F.col("demand")).alias("copies")))
    order = Window.partitionBy(*by).orderBy("q")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = d.select(
        *by, "q", F.coalesce(F.lead("q").over(order) - 1, F.col("q")).alias("last"),
        F.sum("n").over(upto).alias("a"), F.sum("copies").over(upto).alias("b"),
        F.sum("n").over(whole).alias("n_all"), F.sum("copies").over(whole).alias("s_all"))
    points = steps.select(*by, "a", "b", "n_all", "s_all", F.explode(F.sequence("q", "last")).alias("q"))
    over_units = F.col("q") * F.col("a") - F.col("b")
    short_units = (F.col("s_all") - F.col("b")) - F.col("q") * (F.col("n_all") - F.col("a"))
    return points.select(*by, F.col("q").cast("long").alias("q"),
                         (priced(short_units, over_units, c_u, c_o) / F.col("n_all")).alias("expected_cost"))
