"""The newsvendor quantile: the smallest demand whose empirical CDF reaches a ratio.

The quantile is discrete and exact.  Built-in percentiles do not fit:
``percentile`` interpolates and ``percentile_disc`` neither takes a per-group
ratio nor follows the ">= ratio" rule at exact ties.  So:

1. count rows per (group, demand value) - a partial aggregation that collapses
   repeated values before the shuffle, however large a group is;
2. run a window over the distinct values of each group: the running count of
   non-null values and the group total (NULL demand counts in the total only);
3. take the smallest value with ``running / total >= ratio``.

The window only ever sees distinct demand values, so its partitions stay small
even for a group holding a large share of all rows.

When every group is known to be small - one title in one shop on one weekday
has at most one row per issue day and estimate value - ``colocate=True``
hash-partitions the rows by group once and counts, ranks and picks inside
that partitioning: one shuffle instead of two.  The map-side count collapses
almost nothing there anyway, since a group's rows arrive spread over every
partition of the (shop, title, day) join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from printstock.operators.demand import expand_weighted


def demand_distribution(demand: DataFrame, by: Sequence[str], weight: str | None = "n_rows",
                        colocate: bool = False) -> DataFrame:
    """Frequency and running share of each demand value per group.

    Returns ``by + [demand, n_obs, n_total, n_le]`` with one row per distinct
    demand value, plus one row with NULL ``demand`` for groups that have NULL
    demand rows.  ``n_total`` counts every row of the group, NULLs included;
    ``n_le`` counts the rows with demand <= the row's value.  ``colocate``: see
    the module notes; only for groups of bounded size.
    """
    w = F.col(weight) if weight else F.lit(1)
    if colocate and by:
        demand = demand.repartition(*by)
    counts = demand.groupBy(*by, "demand").agg(F.sum(w).cast("long").alias("n_obs"))
    order = Window.partitionBy(*by).orderBy(F.col("demand").asc_nulls_first())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (counts
            .withColumn("n_total", F.sum("n_obs").over(whole))
            .withColumn("n_le", F.coalesce(F.sum(F.when(F.col("demand").isNotNull(), F.col("n_obs"))).over(running),
                                           F.lit(0)).cast("long")))


def distribution_table(distribution: DataFrame, by: Sequence[str]) -> DataFrame:
    """Public form: ``by + [demand, n_obs, pmf, cdf]`` for non-null demand values."""
    return (distribution.where(F.col("demand").isNotNull())
            .select(*by, "demand", "n_obs",
                    (F.col("n_obs") / F.col("n_total")).alias("pmf"),
                    (F.col("n_le") / F.col("n_total")).alias("cdf")))


def quantile_expr(ratio: float | F.Column) -> F.Column:
    """Aggregate expression: smallest non-null demand with ``n_le / n_total >= ratio``."""
    ratio = ratio if isinstance(ratio, F.Column) else F.lit(float(ratio))
    reaches = F.col("demand").isNotNull() & ((F.col("n_le") / F.col("n_total")) >= ratio)
    return F.min(F.when(reaches, F.col("demand")))


def optimal_quantities(distribution: DataFrame, by: Sequence[str], ratios: Mapping[str, float]) -> DataFrame:
    """One column per named ratio, all from one pass over one distribution.

    A group with no value reaching a ratio gets NULL for it.
    """
    return distribution.groupBy(*by).agg(*[quantile_expr(r).alias(name) for name, r in ratios.items()])


def quantity_for_costs(distribution: DataFrame, by: Sequence[str], ratio: str) -> DataFrame:
    """``by + [q_opt]`` at a ratio of each group's own, a column of ``distribution``.

    Where the ratio is never reached, the largest demand is taken.
    """
    return distribution.groupBy(*by).agg(F.coalesce(quantile_expr(F.col(ratio)), F.max("demand")).alias("q_opt"))


def optimal_quantity(demand: DataFrame, by: Sequence[str], ratio: float,
                     weight: str | None = "n_rows", name: str = "q_opt", nulls: str = "count",
                     colocate: bool = False) -> DataFrame:
    """``by + [q_opt]``: one row per group that has at least one demand row.

    ``nulls="count"`` (the jobs' rule): NULL demand counts in the denominator
    and is never a candidate; a group whose CDF never reaches the ratio gets
    NULL, as does an empty ungrouped input.  ``nulls="error"`` (the rule for a
    single clean series): a NULL demand raises an error, a ratio never reached
    gives the largest demand, and an empty ungrouped input gives 0.
    """
    if nulls == "count":
        return optimal_quantities(demand_distribution(demand, by, weight, colocate), by, {name: ratio})
    if nulls != "error":
        raise ValueError(f"nulls must be 'count' or 'error', not {nulls!r}")
    checked = demand.withColumn(
        "demand", F.when(F.col("demand").isNotNull(), F.col("demand"))
                   .otherwise(F.raise_error(F.lit("demand contains NULL")).cast("long")))
    dist = demand_distribution(checked, by, weight, colocate)
    out = dist.groupBy(*by).agg(quantile_expr(ratio).alias("_q"), F.max("demand").alias("_max"))
    q = F.coalesce(F.col("_q"), F.col("_max"))
    if not by:
        q = F.coalesce(q, F.lit(0).cast("long"))
    return out.select(*by, q.alias(name))


def approximate_quantity(demand: DataFrame, by: Sequence[str], ratio: float,
                         rank_error: float = 0.01, weight: str | None = "n_rows") -> DataFrame:
    """Quantity from a mergeable quantile sketch, within ``rank_error`` of the exact rank.

    For histories too large to count per value, ``percentile_approx`` keeps a
    Greenwald-Khanna summary per group that is merged map-side, so memory per
    group is bounded by the accuracy, not the row count.  NULL demand must still
    count in the denominator, so it enters the sketch as a sentinel above every
    real value; a sentinel answer means the ratio lies among the NULL rows.  It
    is then replaced by the largest real demand if that is within the allowed
    error, else NULL.  The returned value is always an observed demand.
    """
    sentinel = F.lit(2 ** 62).cast("long")
    accuracy = int(10 / rank_error)
    rows = expand_weighted(demand, weight) if weight else demand
    agg = rows.groupBy(*by).agg(
        F.percentile_approx(F.coalesce(F.col("demand"), sentinel), F.lit(float(ratio)), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("_n"),
        F.count("demand").alias("_m"),
        F.max("demand").alias("_max"))
    q = (F.when(F.col("_q") < sentinel, F.col("_q"))
          .when(F.col("_m") / F.col("_n") >= F.lit(ratio - rank_error), F.col("_max")))
    return agg.select(*by, q.cast("long").alias("q_opt"))
