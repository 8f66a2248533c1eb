"""Shop pilots: scoring shops, choosing the costliest, and judging a trial.

A pilot list (cohort) names shops and a test start day.  Cost here is the
mismatch cost of the copies actually delivered, against reconstructed demand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from printstock.functions.keys import date_to_key, key_to_date
from printstock.functions.newsvendor import shortfall, surplus
from printstock.functions.newsvendor import sold_out as sold_out_flag
from printstock.operators.costs import priced
from printstock.operators.demand import expand_weighted
from printstock.session import stored_table


def _w() -> Column:
    return F.col("n_rows")


def weighted_mean(value: Column) -> Column:
    """Mean of the non-null values of ``value`` over weighted rows."""
    return F.sum(value * _w()) / F.sum(F.when(value.isNotNull(), _w()))


def cost_mean(c_u: float, c_o: float, quantity: str = "supply", where: Column | None = None) -> Column:
    """Mean mismatch cost of ``quantity`` over rows with a known cost (optionally only where ``where``)."""
    keep = F.col(quantity).isNotNull() & F.col("demand").isNotNull()
    if where is not None:
        keep = keep & where
    w = F.when(keep, _w())
    short = F.sum(shortfall(quantity, "demand") * w)
    over = F.sum(surplus(quantity, "demand") * w)
    return priced(short, over, c_u, c_o) / F.sum(w)


def cost_sum(c_u: float, c_o: float, quantity: str = "supply", where: Column | None = None) -> Column:
    """Total mismatch cost of ``quantity`` over rows with a known cost; 0 when there are none."""
    keep = F.col(quantity).isNotNull() & F.col("demand").isNotNull()
    if where is not None:
        keep = keep & where
    w = F.when(keep, _w())
    short = F.coalesce(F.sum(shortfall(quantity, "demand") * w), F.lit(0))
    over = F.coalesce(F.sum(surplus(quantity, "demand") * w), F.lit(0))
    return priced(short, over, c_u, c_o)


def shop_scorecard(demand: DataFrame, c_u: float, c_o: float, by: Sequence[str] = ("shop_id",)) -> DataFrame:
    """Per shop: mean cost of actual supply, mean sold, mean demand, rows with supply, last issue."""
    return demand.groupBy(*by).agg(
        cost_mean(c_u, c_o).alias("mean_cost"),
        weighted_mean(F.col("sold")).alias("mean_sold"),
        weighted_mean(F.col("demand")).alias("mean_demand"),
        F.coalesce(F.sum(F.when(F.col("supply").isNotNull(), _w())), F.lit(0)).cast("long").alias("supply_rows"),
        F.max("issue_key").alias("last_issue"))


def eligible(scorecard: DataFrame, min_rows: int = 30, active_after: int = 20240101) -> DataFrame:
    """Shops with more than ``min_rows`` supplied rows and a last issue after ``active_after``."""
    return scorecard.where((F.col("supply_rows") > F.lit(min_rows)) & (F.col("last_issue") > F.lit(active_after)))


def _cost_order() -> list[Column]:
    return [F.col("mean_cost").desc_nulls_last(), F.col("shop_id").asc()]


def top_cost_shops(scorecard: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` costliest shops, ranked 1..k (ties: smaller shop id first).

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its own
    best k); only those k rows are then numbered.
    """
    top = scorecard.orderBy(*_cost_order()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_cost_order())))


def top_cost_shops_per(scorecard: DataFrame, by: Sequence[str], k: int = 50) -> DataFrame:
    """The ``k`` costliest shops of every group, ranked within it."""
    w = Window.partitionBy(*by).orderBy(*_cost_order())
    return scorecard.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))


def listed_rows(demand: DataFrame, listing: DataFrame, days_before: int = 14) -> DataFrame:
    """Demand rows of each list's shops from ``days_before`` days before its test start.

    ``listing`` is (cohort_name, shop_id, test_start) with one row per listing.
    A shop on several lists gets its rows once per list.
    """
    starts = listing.select("cohort_name", "shop_id",
                            date_to_key("test_start").alias("test_key"),
                            date_to_key(F.date_sub("test_start", days_before)).alias("from_key"))
    return (demand.join(starts, "shop_id")
            .where(F.col("issue_key") >= F.col("from_key"))
            .drop("from_key"))


def horizons(rows: DataFrame) -> DataFrame:
    """Per list: the last issue with a positive missed-sales estimate (NULL if none)."""
    return rows.groupBy("cohort_name").agg(
        F.max(F.when(F.col("lost_qty") > 0, F.col("issue_key"))).alias("horizon"))


def with_phase(rows: DataFrame) -> DataFrame:
    """``phase``: 'before' the test start, 'during' from it to the horizon, else NULL."""
    rows = rows.join(horizons(rows), "cohort_name", "left")
    phase = (F.when(F.col("issue_key") < F.col("test_key"), F.lit("before"))
              .when((F.col("issue_key") >= F.col("test_key")) & (F.col("issue_key") <= F.col("horizon")),
                    F.lit("during")))
    return rows.withColumn("phase", phase)


def phase_kpis(rows: DataFrame, by: Sequence[str], c_u: float, c_o: float) -> DataFrame:
    """Rows, percent sold out and mean cost per phase, and the percent change in cost.

    Sold out means nothing came back (``returned = 0``).  Rates are pooled over
    rows.  The change is (during - before) / before * 100, so it is negative
    when costs fall, and NULL for an empty phase or a zero baseline.
    """
    before = F.col("phase") == F.lit("before")
    during = F.col("phase") == F.lit("during")
    sold_out = sold_out_flag()

    def n(cond):
        return F.coalesce(F.sum(F.when(cond, _w())), F.lit(0)).cast("long")

    def pct(cond):
        return F.try_divide(F.sum(F.when(cond & sold_out, _w()).otherwise(0)) * F.lit(100.0),
                            F.sum(F.when(cond, _w())))

    agg = rows.groupBy(*by).agg(
        n(before).alias("before_rows"), n(during).alias("during_rows"),
        pct(before).alias("before_sold_out_pct"), pct(during).alias("during_sold_out_pct"),
        cost_mean(c_u, c_o, where=before).alias("before_mean_cost"),
        cost_mean(c_u, c_o, where=during).alias("during_mean_cost"))
    change = F.try_divide((F.col("during_mean_cost") - F.col("before_mean_cost")) * F.lit(100.0),
                          F.col("before_mean_cost"))
    return agg.withColumn("cost_change_pct", F.when(F.col("before_mean_cost") != 0, change))


def shop_days(rows: DataFrame) -> DataFrame:
    """Per shop and issue day: copies short and over, rows with a known cost, and the largest missed-sales estimate."""
    keep = F.col("supply").isNotNull() & F.col("demand").isNotNull()
    w = F.when(keep, _w()).otherwise(0)
    return rows.groupBy("shop_id", "issue_key").agg(
        F.coalesce(F.sum(shortfall("supply", "demand") * w), F.lit(0)).alias("short"),
        F.coalesce(F.sum(surplus("supply", "demand") * w), F.lit(0)).alias("over"),
        F.sum(w).alias("n"), F.max("lost_qty").alias("lost_qty"))


def effect_beyond_controls(rows: DataFrame, listing: DataFrame, c_u: float, c_o: float, days_before: int = 14) -> DataFrame:
    """Mean cost before and during each trial, for its shops and for shops on no list, and the difference of the changes.

    ``rows`` are weighted demand rows of all shops, ``listing`` (cohort_name, shop_id,
    test_start) with one row per listing.  Rows are summed per shop and day first.
    Shops on no list are the same for every trial, so their days are added up once,
    as running sums from which each trial takes the difference between its first and last day.
    """
    sums = ["short", "over", "n"]
    days = stored_table(shop_days(rows), "shop-days")

    def mean(part: str) -> Column:
        return F.try_divide(priced(F.col(f"{part}_short"), F.col(f"{part}_over"), c_u, c_o), F.col(f"{part}_n"))

    trials = listing.groupBy("cohort_name").agg(F.min("test_start").alias("start")).select(
        "cohort_name", date_to_key("start").alias("test_key"), date_to_key(F.date_sub("start", days_before)).alias("from_key"))
    phased = with_phase(listed_rows(days, listing, days_before))
    pilots = phased.groupBy("cohort_name").agg(F.max("horizon").alias("horizon"), *(
        F.sum(F.when(F.col("phase") == phase, F.col(c))).alias(f"{phase}_{c}") for phase in ("before", "during") for c in sums))
    pilots = trials.join(pilots, "cohort_name", "left").select(
        "cohort_name", "test_key", "from_key", "horizon", mean("before").alias("pilot_before"), mean("during").alias("pilot_during"))

    controls = days.join(listing.select("shop_id"), "shop_id", "left_anti").groupBy("issue_key").agg(*(F.sum(c).alias(c) for c in sums))
    edges = {"a": F.col("from_key"), "b": F.col("test_key"), "c": F.greatest(F.col("horizon") + 1, F.col("test_key"))}
    edges = pilots.select("cohort_name", F.inline(F.array(*(F.struct(F.lit(e).alias("edge"), k.alias("issue_key")) for e, k in edges.items()))))
    # One row per calendar day and three per trial: small enough for one running sum.
    before = Window.orderBy("issue_key", F.col("edge").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = controls.unionByName(edges, allowMissingColumns=True).select(
        "cohort_name", "edge", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums)).where("edge is not null")
    at = upto.groupBy("cohort_name").agg(*(F.max(F.when(F.col("edge") == e, F.col(c))).alias(f"{e}_{c}") for e in "abc" for c in sums))
    at = at.select("cohort_name", *((F.col(f"{last}_{c}") - F.col(f"{first}_{c}")).alias(f"{part}_{c}")
                                    for part, first, last in (("before", "a", "b"), ("during", "b", "c")) for c in sums))
    at = at.select("cohort_name", mean("before").alias("control_before"), mean("during").alias("control_during"))
    change = (F.col("pilot_during") - F.col("pilot_before")) - (F.col("control_during") - F.col("control_before"))
    # Without a horizon there is no trial period to compare.
    return pilots.join(at, "cohort_name").withColumn("control_during", F.when(F.col("horizon").isNotNull(), F.col("control_during"))).select(
        "cohort_name", "pilot_before", "pilot_during", "control_before", "control_during", change.alias("effect"))


def period_costs(rows: DataFrame, by: Sequence[str], old: tuple[int, int], new: tuple[int, int],
                 c_u: float, c_o: float) -> DataFrame:
    """Sum and mean cost in an old and a new period, in one pass (periods may overlap).

    Only groups with old-period rows are kept.  Sums are 0 when no cost is
    known; the new-period columns are NULL for groups without new-period rows.
    """
    in_old = (F.col("issue_key") >= F.lit(old[0])) & (F.col("issue_key") < F.lit(old[1]))
    in_new = (F.col("issue_key") >= F.lit(new[0])) & (F.col("issue_key") < F.lit(new[1]))
    agg = rows.groupBy(*by).agg(
        F.sum(F.when(in_old, _w())).alias("_old_rows"),
        F.sum(F.when(in_new, _w())).alias("_new_rows"),
        cost_sum(c_u, c_o, where=in_old).alias("old_sum"),
        cost_mean(c_u, c_o, where=in_old).alias("old_mean"),
        cost_sum(c_u, c_o, where=in_new).alias("new_sum"),
        cost_mean(c_u, c_o, where=in_new).alias("new_mean"))
    has_new = F.col("_new_rows").isNotNull()
    return (agg.where(F.col("_old_rows").isNotNull())
            .select(*by, "old_sum", "old_mean",
                    F.when(has_new, F.col("new_sum")).alias("new_sum"),
                    F.when(has_new, F.col("new_mean")).alias("new_mean")))


def timelines(rows: DataFrame) -> DataFrame:
    """Per (list, shop): every demand row up to the list's horizon, numbered in date order.

    Numbering a whole shop with one window would put a large shop in one task.
    Instead rows are counted per shop and day, a running sum over the (few)
    days gives each day's offset, and the weighted rows of a day get offsets
    within it.  Only then are they expanded, in pieces dealt over all tasks.
    """
    shop = ["cohort_name", "shop_id"]
    kept = (rows.join(horizons(rows), "cohort_name")
            .where(F.col("issue_key") <= F.col("horizon")))
    days = kept.groupBy(*shop, "issue_key").agg(
        F.sum("n_rows").alias("_day_rows"), F.min("demand").alias("_day_low"), F.max("supply").alias("_day_high"))
    by_day = Window.partitionBy(*shop).orderBy("issue_key")
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = days.select(
        *shop, "issue_key",
        F.coalesce(F.sum("_day_rows").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.min("_day_low").over(whole).alias("marker_low"),
        F.max("_day_high").over(whole).alias("marker_high"))
    within = Window.partitionBy(*shop, "issue_key").orderBy(
        F.col("title_id").asc(), F.col("demand").asc_nulls_last(), F.col("supply").asc())
    before = F.sum("n_rows").over(within.rowsBetween(Window.unboundedPreceding, -1))
    placed = (kept.select(*shop, "issue_key", "title_id", "supply", "demand", "n_rows",
                          F.coalesce(before, F.lit(0)).alias("_before"))
              .join(days, [*shop, "issue_key"]))
    return (expand_weighted(placed, number="_n")
            .select(*shop, (F.col("_offset") + F.col("_before") + F.col("_n")).cast("int").alias("seq"),
                    key_to_date("issue_key").alias("issue_date"), "title_id", "supply", "demand",
                    "marker_low", "marker_high"))
