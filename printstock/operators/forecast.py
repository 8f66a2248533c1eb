"""Expected demand of coming deliveries, and the safety copies that pay off on top of it.

The mean demand of a title in a shop on a weekday is drawn towards the title's mean in
that shop over all weekdays, the more so the fewer days there are, and follows the
season.  Shops and titles without common history borrow from each other: the title's
mean times how well the shop sells.  How many copies to add is learned from months that
the means haven't seen, by size of the expected demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The mean over all weekdays counts as much as so many days.
PRIOR_DAYS = 4.0


def month_of(key: Column | str) -> Column:
    """Calendar month of an integer day key."""
    return F.floor((F.col(key) if isinstance(key, str) else key) / 100).cast("int") % 100


def _mean(value: str = "x") -> Column:
    return F.sum(F.col(value) * F.col("n_rows")) / F.sum("n_rows")


class DemandModel:
    """Means learned from weighted demand rows (title_id, shop_id, weekday, issue_key, demand, n_rows)."""

    def __init__(self, rows: DataFrame):
        rows = rows.where("demand is not null").withColumn("month", month_of("issue_key"))
        usual = rows.groupBy("title_id", "shop_id").agg(_mean("demand").alias("usual"))
        season = rows.join(usual, ["title_id", "shop_id"]).groupBy("month").agg(
            F.try_divide(F.sum(F.col("demand") * F.col("n_rows")), F.sum(F.col("usual") * F.col("n_rows"))).alias("season"))
        # At most one row per calendar month
        self.season = {r.month: r.season for r in season.collect() if r.season is not None and r.season > 0}
        flat = rows.withColumn("x", F.col("demand") / self._season())
        self.groups = flat.groupBy("title_id", "shop_id", "weekday").agg(F.sum(F.col("x") * F.col("n_rows")).alias("total"), F.sum("n_rows").alias("days"))
        self.pairs = flat.groupBy("title_id", "shop_id").agg(_mean().alias("pair_mean"))
        self.titles = flat.groupBy("title_id").agg(_mean().alias("title_mean"))
        self.shops = (flat.join(self.titles, "title_id").groupBy("shop_id")
                      .agg(F.try_divide(_mean(), _mean("title_mean")).alias("shop_factor")))
        self.overall = flat.agg(_mean()).first()[0] or 0.0

    def _season(self) -> Column:
        factor = F.lit(1.0)
        for month, value in self.season.items():
            factor = F.when(F.col("month") == month, F.lit(value)).otherwise(factor)
        return factor

    def expect(self, deliveries: DataFrame) -> DataFrame:
        """``deliveries`` with ``expected``, never NULL or negative."""
        rows = deliveries.withColumn("month", month_of("issue_key"))
        for table, key in ((self.groups, ["title_id", "shop_id", "weekday"]), (self.pairs, ["title_id", "shop_id"]),
                           (self.titles, ["title_id"]), (self.shops, ["shop_id"])):
            rows = rows.join(table, key, "left")
        own = (F.col("total") + F.lit(PRIOR_DAYS) * F.col("pair_mean")) / (F.col("days") + F.lit(PRIOR_DAYS))
        borrowed = F.coalesce("title_mean", F.lit(self.overall)) * F.coalesce("shop_factor", F.lit(1.0))
        expected = F.greatest(F.lit(0.0), F.coalesce(own, "pair_mean", borrowed) * self._season())
        return rows.withColumn("expected", expected).drop("month", "total", "days", "pair_mean", "title_mean", "shop_factor")


def _size_class() -> Column:
    return F.floor(F.log2(F.col("expected") + 1)).cast("int")


def _spread() -> Column:
    return F.sqrt(F.col("expected") + 0.5)


def learn_safety(unseen: DataFrame, ratio: float) -> tuple[dict[int, float], float]:
    """Safety copies in units of the spread, per size class and over all, from rows with ``expected`` and ``demand``.

    A size class doubles the expected demand of the one before it, so there are few.
    """
    gap = F.percentile_approx((F.col("demand") - F.col("expected")) / _spread(), ratio, 1000)
    rows = unseen.where("demand is not null").groupBy(_size_class().alias("size_class")).agg(gap.alias("gap"), F.count("*").alias("n")).collect()
    n = sum(r.n for r in rows)
    return {r.size_class: r.gap for r in rows}, sum(r.gap * r.n for r in rows) / n if n else 0.0


def order_quantity(safety: dict[int, float], otherwise: float) -> Column:
    """Whole copies for ``expected`` demand plus its safety copies."""
    gap = F.lit(otherwise)
    for size_class, value in safety.items():
        gap = F.when(_size_class() == size_class, F.lit(value)).otherwise(gap)
    return F.greatest(F.lit(0), F.ceil(F.col("expected") + gap * _spread() - 0.5)).cast("long")
