"""Planning beyond one network policy: missed sales, print runs, costs per title, history windows, periods.

* ``estimate_missed_sales`` puts back the demand that sold-out days hid, from the
  deliveries alone.
* ``allocate_print_run`` shares a title's latest print run anew among its shops.
* ``title_policy`` gives order quantities when every title has unit costs of its own.
* ``tune_history_window`` finds how many weeks of history serve unseen months best.
* ``forecast_order_quantities`` gives every coming delivery a quantity, also where a
  shop or title has no history.
* ``period_policies`` derives quantities for any span of months from stored monthly
  counts, without a second pass over the deliveries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from printstock.functions.newsvendor import critical_ratio_column, shortfall, surplus
from printstock.operators import allocation as al
from printstock.operators import censored as ce
from printstock.operators import deliveries as dl
from printstock.operators import demand as dm
from printstock.operators import forecast as fc
from printstock.operators import quantile as qt
from printstock.operators import replay as rp
from printstock.operators.costs import priced
from printstock.operators.scenarios import Scenario, get_scenario
from printstock.plans.policy import GROUP, HISTORY_START, PRODUCT_GROUP, SCENARIO
from printstock.session import fresh_output_path, stored_table
from printstock.sources.tables import Tables

TITLE_DAY = ["title_id", "weekday"]
TUNED_YEAR, WEEKS = 2024, (13, 26, 52)
FORECAST_START, FORECAST_END, UNSEEN_FROM = 20240901, 20241201, 20240601
#: Name, first and last month of each period.
PERIODS = {"2023": (202301, 202312), "2024": (202401, 202412), "since_202307": (202307, None)}


def estimate_missed_sales(shop_issues: DataFrame, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Expected missed sales of every sold-out delivery of the product group."""
    return ce.missed_sales(dl.usable_deliveries(shop_issues, product_group))


def estimate_missed_sales_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimate_missed_sales(Tables(spark, tables_dir).shop_issues)


def allocate_print_run(shop_issues: DataFrame, lost_estimates: DataFrame, ratio: float,
                       start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """(title_id, weekday, shop_id, supply, quantity) for the deliveries of each title and weekday's last issue day.

    ``quantity`` shares out the copies delivered that day so that no other split costs
    less in expectation.  Shops without a known demand get none.
    """
    rows = dm.demand_rows(shop_issues, lost_estimates, product_group, start_key).repartition(*GROUP)
    summary = rows.groupBy(*GROUP).agg(
        F.max(F.struct("issue_key", "supply")).alias("last"),
        F.collect_list(F.when(F.col("demand").isNotNull(), F.struct("demand", "n_rows"))).alias("demands"))
    summary = stored_table(summary, "shop-demands")

    newest = summary.groupBy(*TITLE_DAY).agg(F.max("last.issue_key").alias("issue_key"))
    shops = summary.join(newest, TITLE_DAY).where(F.col("last.issue_key") == F.col("issue_key"))
    runs = shops.groupBy(*TITLE_DAY).agg(F.coalesce(F.sum("last.supply"), F.lit(0)).alias("run"))
    known = shops.select(*GROUP, F.inline("demands"))
    copies = stored_table(al.wanted_copies(qt.demand_distribution(known, GROUP, colocate=True), GROUP, ratio), "wanted-copies")
    sent = al.allocate(copies, runs, TITLE_DAY)
    return shops.select(*GROUP, F.col("last.supply").alias("supply")).join(sent, GROUP, "left").select(
        "title_id", "weekday", "shop_id", "supply", F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"))


def allocate_print_run_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return allocate_print_run(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO).ratio)


def rejected_title_costs(title_costs: DataFrame) -> DataFrame:
    """Titles that get no quantities because their costs give no ratio."""
    return title_costs.where(critical_ratio_column("c_u", "c_o").isNull()).select("title_id", "c_u", "c_o")


def title_policy(shop_issues: DataFrame, lost_estimates: DataFrame, title_costs: DataFrame,
                 start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """(title_id, shop_id, weekday, c_u, c_o, q_opt), every title at its own unit costs.

    ``title_costs`` has one row (title_id, c_u, c_o) per title.  Where the demands known
    never reach the ratio, the largest one is taken.  Titles without valid costs have
    no rows; ``rejected_title_costs`` lists them.
    """
    costs = title_costs.select("title_id", "c_u", "c_o", critical_ratio_column("c_u", "c_o").alias("ratio")).where("ratio is not null")
    demand = dm.demand_rows(shop_issues, lost_estimates, product_group, start_key)
    distribution = qt.demand_distribution(demand, GROUP, colocate=True).join(costs, "title_id")
    return qt.quantity_for_costs(distribution, [*GROUP, "c_u", "c_o"], "ratio")


def month_windows(year: int, weeks: Sequence[int]) -> list[tuple[int, int, int, list[int]]]:
    """(month, first day, first day of the next month, first day of each window before it) as integer keys."""
    def key(day: dt.date) -> int:
        return day.year * 10000 + day.month * 100 + day.day

    starts = [dt.date(year, m, 1) for m in range(1, 13)] + [dt.date(year + 1, 1, 1)]
    return [(m, key(a), key(b), [key(a - dt.timedelta(weeks=w)) for w in weeks]) for m, (a, b) in enumerate(zip(starts, starts[1:]), 1)]


def tune_history_window(shop_issues: DataFrame, lost_estimates: DataFrame, scenario: Scenario, year: int = TUNED_YEAR,
                        weeks: Sequence[int] = WEEKS, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """(month, weeks, rows, policy_cost): what quantities from so many weeks of history cost in each month after them.

    Only rows that all windows have a quantity for are tested, so windows compare on
    the same rows, up to the last issue day with missed sales.  A demand row
    serves the months that it is history of and the month that it tests; rows move once, to
    their shop, title and weekday, where all windows are counted, ranked and priced.
    """
    months = month_windows(year, weeks)
    rows = dm.demand_rows(shop_issues, lost_estimates, product_group, min(min(m[3]) for m in months))
    key, n = F.col("issue_key"), F.col("n_rows")
    # A row is history from the first month after it to the last one whose window reaches back to it.
    rows = stored_table(rows.select(
        *GROUP, "issue_key", "demand", "lost_qty", "n_rows", rp.passed(key, [m[1] for m in months]).alias("since"),
        *(rp.passed(key, [m[3][i] for m in months]).alias(f"upto_{i}") for i in range(len(weeks)))), "demand-rows")
    horizon = rows.where("lost_qty > 0").agg(F.max("issue_key")).first()[0] or 0
    tested = (F.col("since") > 0) & (key < F.lit(months[-1][2])) & (key <= F.lit(horizon)) & F.col("demand").isNotNull()
    # The month that a row tests is the last one that has begun.
    used = rp.deal_by_group(rows, GROUP).select(
        *GROUP, "demand", "n_rows", "since", *(f"upto_{i}" for i in range(len(weeks))), F.when(tested, F.col("since") - 1).alias("plan"))
    found = rp.planned(used, GROUP, {f"q_{i}": f"upto_{i}" for i in range(len(weeks))}, scenario.ratio)
    totals = found.where(F.concat(*(F.col(f"q_{i}").cast("string") for i in range(len(weeks)))).isNotNull()).groupBy((F.col("plan") + 1).alias("month")).agg(F.sum(n).alias("rows"), *(
        F.sum(f(f"q_{i}", "demand") * n).alias(f"{name}_{i}")
        for i in range(len(weeks)) for name, f in (("short", shortfall), ("over", surplus))))
    return totals.select("month", "rows", F.inline(F.array(*(F.struct(
        F.lit(w).alias("weeks"), priced(F.col(f"short_{i}"), F.col(f"over_{i}"), scenario.c_u, scenario.c_o).alias("policy_cost"))
        for i, w in enumerate(weeks))))).select("month", "weeks", "rows", "policy_cost")


def tune_history_window_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tune_history_window(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO))


def forecast_order_quantities(shop_issues: DataFrame, lost_estimates: DataFrame, ratio: float, start_key: int = FORECAST_START,
                              end_key: int = FORECAST_END, unseen_from: int = UNSEEN_FROM,
                              product_group: int = PRODUCT_GROUP) -> DataFrame:
    """(shop_id, title_id, issue_key, quantity) for every delivery in ``[start_key, end_key)``, learned from the time before.

    The safety copies come from the months since ``unseen_from``, judged by means from
    before them; the quantities then use means up to ``start_key``.  Without any
    history all quantities are 0.
    """
    rows = dm.demand_rows(shop_issues, lost_estimates, product_group, None, start_key)
    rows = stored_table(rows.select(*GROUP, "issue_key", "demand", "n_rows"), "past-demand")
    recent = F.col("issue_key") >= F.lit(unseen_from)
    safety = fc.learn_safety(fc.DemandModel(rows.where(~recent)).expect(rows.where(recent)), ratio)
    coming = dl.usable_deliveries(shop_issues, product_group, start_key, end_key).select("shop_id", "title_id", "issue_key", "weekday")
    return fc.DemandModel(rows).expect(coming).select("shop_id", "title_id", "issue_key", fc.order_quantity(*safety).alias("quantity"))


def forecast_order_quantities_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities for September to November 2024."""
    t = Tables(spark, tables_dir)
    return forecast_order_quantities(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO).ratio)


def write_monthly_demand(shop_issues: DataFrame, lost_estimates: DataFrame, path: str, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Writes one row per title, shop, weekday and issue month (``yyyyMM``) to ``path`` and returns the table.

    ``demands`` holds each demand of the month with its number of rows.  A month has at
    most five issue days per weekday, so these counts are exact and still no larger
    than a sketch.
    """
    rows = dm.demand_rows(shop_issues, lost_estimates, product_group)
    month = F.floor(F.col("issue_key") / 100).cast("int").alias("month")
    counts = rows.repartition(*GROUP).groupBy(*GROUP, month, "demand").agg(F.sum("n_rows").alias("n_rows"))
    months = counts.groupBy(*GROUP, "month").agg(F.collect_list(F.struct("demand", "n_rows")).alias("demands"))
    months.write.partitionBy("month").parquet(path)
    return shop_issues.sparkSession.read.schema(months.schema).parquet(path)


def period_policies(monthly: DataFrame, ratio: float, periods: Mapping[str, tuple[int, int | None]] | None = None) -> DataFrame:
    """(period, title_id, shop_id, weekday, n, q_opt) for each named span of months, from monthly counts alone."""
    periods = PERIODS if periods is None else periods
    month = F.col("month")
    inside = F.array(*(F.when((month >= first) & (month <= (last or 999912)), F.lit(name)) for name, (first, last) in periods.items()))
    rows = monthly.where(month >= min(first for first, _ in periods.values())).repartition(*GROUP)
    rows = rows.select(*GROUP, F.explode(F.array_compact(inside)).alias("period"), "demands").select("period", *GROUP, F.inline("demands"))
    distribution = qt.demand_distribution(rows, ["period", *GROUP])
    return distribution.groupBy("period", *GROUP).agg(F.max("n_total").alias("n"), qt.quantile_expr(ratio).alias("q_opt"))


def period_policies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities for 2023, for 2024 and since July 2023."""
    t = Tables(spark, tables_dir)
    monthly = write_monthly_demand(t.shop_issues, t.lost_estimates, fresh_output_path(spark, "monthly-demand"))
    return period_policies(monthly, get_scenario(t.cost_scenarios, SCENARIO).ratio)
