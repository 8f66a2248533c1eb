"""Gaussian kernel density estimates on a grid of points per group.

``kde_grid`` fixes, per group, the bandwidth (Silverman's rule) and an evenly
spaced grid.  ``exact_kde`` sums the kernel over every distinct value - values
repeat a lot (prices in cents), so the work is bounded by distinct values times
grid points, not by the number of rows.  ``binned_kde``
first spreads values linearly onto the grid and then convolves the bin counts
with the kernel; it is meant for many large replicated sets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from printstock.operators.joins import broadcast_if_small, spread_for_generation

POINTS = 128
#: Bandwidths from its centre at which the kernel has fallen below the precision of a double.
REACH = 9


def kde_grid(df: DataFrame, by: Sequence[str], column: str, points: int = POINTS) -> DataFrame:
    """Per group with n >= 2 and a positive sample sd: n, h, lo, step, points.

    h = 0.9 * min(s, IQR / 1.34) * n^(-1/5), with s alone when the IQR is 0;
    quartiles are linearly interpolated.  The grid runs from min - 3h to
    max + 3h.
    """
    x = F.col(column)
    st = (df.where(x.isNotNull()).groupBy(*by)
          .agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"),
               F.percentile(x, [0.25, 0.75]).alias("_q"), F.min(x).alias("_min"), F.max(x).alias("_max"))
          .where((F.col("n") >= 2) & (F.col("s") > 0)))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    spread = F.when(iqr > 0, F.least(F.col("s"), iqr / F.lit(1.34))).otherwise(F.col("s"))
    h = F.lit(0.9) * spread * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    return (st.withColumn("h", h)
            .withColumn("lo", F.col("_min") - F.lit(3.0) * F.col("h"))
            .withColumn("step", (F.col("_max") - F.col("_min") + F.lit(6.0) * F.col("h")) / F.lit(points - 1))
            .withColumn("points", F.lit(points))
            .select(*by, "n", "h", "lo", "step", "points"))


def widen_grid(grid: DataFrame, df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """``grid`` stretched to hold all values of ``df`` as well, with points at most half a bandwidth apart."""
    ends = df.where(F.col(column).isNotNull()).groupBy(*by).agg(F.min(column).alias("_min"), F.max(column).alias("_max"))
    top = F.col("lo") + F.col("step") * (F.col("points") - 1)
    wide = (grid.join(ends, list(by), "left")
            .withColumn("_hi", F.greatest(top, F.col("_max") + F.lit(3.0) * F.col("h")))
            .withColumn("lo", F.least(F.col("lo"), F.col("_min") - F.lit(3.0) * F.col("h"))))
    points = F.greatest(F.col("points"), F.ceil(F.lit(2.0) * (F.col("_hi") - F.col("lo")) / F.col("h")).cast("int") + 1)
    return (wide.withColumn("points", points).withColumn("step", (F.col("_hi") - F.col("lo")) / (F.col("points") - 1))
            .select(*by, "n", "h", "lo", "step", "points"))


def exact_kde(df: DataFrame, by: Sequence[str], column: str, grid: DataFrame) -> DataFrame:
    """density(x) = sum_p exp(-((x - p) / h)^2 / 2) / (n h sqrt(2 pi)) at every grid point.

    Every distinct value counts at every point.
    """
    values = spread_for_generation(df.where(F.col(column).isNotNull())
                                   .groupBy(*by, F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    g = broadcast_if_small(grid)
    pts = (values.join(g, list(by))
           .select(*by, "_v", "_c", "n", "h", "lo", "step",
                   F.explode(F.sequence(F.lit(0), F.col("points") - 1)).alias("i")))
    x = F.col("lo") + F.col("i") * F.col("step")
    kern = F.col("_c") * F.exp(-F.lit(0.5) * ((x - F.col("_v")) / F.col("h")) ** 2)
    sums = pts.groupBy(*by, "i").agg(F.sum(kern).alias("_k"))
    full = g.select(*by, "n", "h", "lo", "step", F.explode(F.sequence(F.lit(0), F.col("points") - 1)).alias("i"))
    return (full.join(sums, [*by, "i"], "left")
            .select(*by, (F.col("lo") + F.col("i") * F.col("step")).alias("x"),
                    (F.coalesce(F.col("_k"), F.lit(0.0))
                     / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density")))


def binned_kde(df: DataFrame, by: Sequence[str], sets: Sequence[str], column: str, grid: DataFrame) -> DataFrame:
    """Kernel density of each set (``by + sets``) on its group's grid and bandwidth.

    The grid must hold all values (``widen_grid``).  Values are split linearly
    between the two nearest grid points, counted per set and point, and the counts
    convolved with the kernel as far as ``REACH`` bandwidths.  A set's lowest count
    goes to every grid point, so every set has a density at every point.
    Error is of the order of (step / h)^2 / 12.
    """
    # Groups go by number: the values of all sets are counted by short keys of fixed width.
    g = broadcast_if_small(grid.withColumn("_g", F.monotonically_increasing_id()))
    one = ["_g", *sets]
    t = (F.col(column) - F.col("lo")) / F.col("step")
    # A value's weights depend on its place between two points alone, so places are summed first and split afterwards.
    cells = (df.where(F.col(column).isNotNull()).join(g, list(by))
             .select(*one, F.floor(t).cast("int").alias("i"), (t - F.floor(t)).alias("_f"))
             .groupBy(*one, "i").agg(F.count("_f").alias("_c"), F.sum("_f").alias("_f")))
    spread = (cells.repartition(*one)
              .select(*one, F.explode(F.array(
                  F.struct(F.col("i"), (F.col("_c") - F.col("_f")).alias("w")),
                  F.struct((F.col("i") + 1).alias("i"), F.col("_f").alias("w")))).alias("_b"))
              .select(*one, F.col("_b.i").alias("i"), F.col("_b.w").alias("w")))
    # Each value's two weights sum to 1, so a set's size is the sum of all its
    # weights, in range or not: no second pass over the values.
    bins = (spread.groupBy(*one, "i").agg(F.sum("w").alias("w"))
            .withColumn("_n", F.sum("w").over(Window.partitionBy(*one)))
            .withColumn("_lowest", F.min("i").over(Window.partitionBy(*one)) == F.col("i")))
    last, near = F.col("points") - 1, F.ceil(F.lit(REACH) * F.col("h") / F.col("step")).cast("int")
    conv = (bins.join(g, "_g")
            .select(*by, *sets, "i", "w", "_n", "h", "lo", "step", F.explode(F.sequence(
                F.when(F.col("_lowest"), F.lit(0)).otherwise(F.greatest(F.lit(0), F.col("i") - near)),
                F.when(F.col("_lowest"), last).otherwise(F.least(last, F.col("i") + near)))).alias("target"))
            .withColumn("m", F.col("target") - F.col("i"))
            .groupBy(*by, *sets, "target", "_n", "h", "lo", "step")
            .agg(F.sum(F.col("w") * F.exp(-F.lit(0.5) * (F.col("m") * F.col("step") / F.col("h")) ** 2)).alias("_k")))
    return conv.select(*by, *sets, (F.col("lo") + F.col("target") * F.col("step")).alias("x"),
                       (F.col("_k") / (F.round("_n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))
