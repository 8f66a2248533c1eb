"""Reviews of the policy: choosing a cost scenario, weekday patterns, and what changed.

* ``scenario_backtest`` replays a test year under every valid cost scenario at
  once, so a planner can pick the scenario whose quantities would have cost the
  least.  Every scenario's quantities come from one demand distribution and are
  priced in one pass over the test rows.
* ``demand_weekday_profile`` gives, per shop and title, the share of demand and
  of supply falling on each weekday, so shops whose order pattern misses their
  demand pattern stand out.
* ``backtest_by_month`` spreads the test year's actual and policy cost over
  issue months, to see when the policy would have saved.
* ``service_level_by_branch`` checks the policy against its own target: the
  share of test rows whose demand the quantity covers should be near the
  critical ratio; actual deliveries are measured the same way.
* ``print_run_plan`` sums the network quantities per title and weekday - the
  copies to print - beside the copies delivered per issue so far.
* ``policy_change_log`` lists the quantities that differ between the policy as
  the tables stood at an earlier moment and the policy now, for the field team.
  Both runs come from one shuffle of each input table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from printstock.functions.newsvendor import shortfall, surplus
from printstock.operators import costs as co
from printstock.operators import demand as dm
from printstock.operators import deliveries as dl
from printstock.operators import estimates as es
from printstock.operators import hierarchy as hi
from printstock.operators import quantile as qt
from printstock.operators.scenarios import Scenario, get_scenario, scenario_blocks
from printstock.plans.costs import BACKTEST_END, BACKTEST_START, backtest_rows, backtest_totals
from printstock.plans.policy import GROUP, HISTORY_START, PRODUCT_GROUP, SCENARIO
from printstock.sources.tables import Tables

KEY = ["shop_id", "title_id", "issue_key"]
CHANGE_WEEKS = 4

_BACKTEST_COLUMNS = ["scenario", "c_u", "c_o", "ratio", "rows", "uncovered_rows", "actual_copies",
                     "policy_copies", "actual_cost", "policy_cost", "saving", "policy_cost_at_reference"]


def scenario_backtest(shop_issues: DataFrame, lost_estimates: DataFrame, cost_scenarios: DataFrame,
                      reference: str = SCENARIO, history_start: int = HISTORY_START,
                      start_key: int = BACKTEST_START, end_key: int = BACKTEST_END,
                      versions: str = "latest", product_group: int = PRODUCT_GROUP) -> DataFrame:
    """The backtest of ``[start_key, end_key)`` under every valid cost scenario.

    One row per scenario: test rows, rows its policy does not cover, copies
    delivered and copies the policy would have delivered, the cost of both at
    the scenario's own unit costs, the saving, and the policy's cost at the
    ``reference`` scenario's unit costs - the common yardstick for choosing.

    The history feeds one distribution and one aggregate with a quantity column
    per scenario; the test rows are joined to it once and every scenario's sums
    are taken in the same aggregate, so the work does not grow with the number
    of scenarios beyond one column each (and one more pass per block of them).
    """
    ref = get_scenario(cost_scenarios, reference)
    periods = (history_start, start_key, end_key, versions, product_group)
    return reduce(DataFrame.unionByName, (_backtest_of(shop_issues, lost_estimates, block, ref, *periods)
                                          for block in scenario_blocks(cost_scenarios)))


def _backtest_of(shop_issues: DataFrame, lost_estimates: DataFrame, scenarios: list[Scenario], ref: Scenario, history_start: int,
                 start_key: int, end_key: int, versions: str, product_group: int) -> DataFrame:
    spark = shop_issues.sparkSession
    if not scenarios:
        return spark.createDataFrame([], "scenario string, c_u double, c_o double, ratio double, rows bigint, "
                                         "uncovered_rows bigint, actual_copies bigint, policy_copies bigint, "
                                         "actual_cost double, policy_cost double, saving double, "
                                         "policy_cost_at_reference double")
    history = dm.demand_rows(shop_issues, lost_estimates, product_group, history_start)
    quantities = qt.optimal_quantities(qt.demand_distribution(history, GROUP, colocate=True), GROUP,
                                       {f"_q{i}": s.ratio for i, s in enumerate(scenarios)})
    deliveries = dl.usable_deliveries(shop_issues, product_group, start_key, end_key)
    rows = dm.reconstruct_demand(deliveries, es.estimates(lost_estimates, versions, start_key, end_key))
    rows = rows.join(quantities, GROUP, "left")

    w = F.col("n_rows")

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    sums = [total(w).alias("rows"),
            total(shortfall("supply", "demand") * w).alias("a_short"),
            total(surplus("supply", "demand") * w).alias("a_over"),
            total(F.when(F.col("supply").isNotNull(), F.col("supply") * w)).alias("a_copies")]
    for i in range(len(scenarios)):
        q = f"_q{i}"
        sums += [total(F.when(F.col(q).isNull(), w)).alias(f"u{i}"),
                 total(shortfall(q, "demand") * w).alias(f"s{i}"),
                 total(surplus(q, "demand") * w).alias(f"o{i}"),
                 total(F.col(q) * w).alias(f"c{i}")]
    totals = rows.agg(*sums)

    def priced(short: str, over: str, c_u: float, c_o: float) -> Column:
        return co.priced(F.col(short), F.col(over), c_u, c_o)

    per_scenario = []
    for i, s in enumerate(scenarios):
        actual = priced("a_short", "a_over", s.c_u, s.c_o)
        policy = priced(f"s{i}", f"o{i}", s.c_u, s.c_o)
        per_scenario.append(F.struct(
            F.lit(s.name).alias("scenario"), F.lit(float(s.c_u)).alias("c_u"), F.lit(float(s.c_o)).alias("c_o"),
            F.lit(float(s.ratio)).alias("ratio"), F.col("rows"), F.col(f"u{i}").alias("uncovered_rows"),
            F.col("a_copies").alias("actual_copies"), F.col(f"c{i}").alias("policy_copies"),
            actual.alias("actual_cost"), policy.alias("policy_cost"), (actual - policy).alias("saving"),
            priced(f"s{i}", f"o{i}", ref.c_u, ref.c_o).alias("policy_cost_at_reference")))
    return totals.select(F.inline(F.array(*per_scenario))).select(*_BACKTEST_COLUMNS)


def scenario_backtest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scenario_backtest(t.shop_issues, t.lost_estimates, t.cost_scenarios)


def backtest_by_month(shop_issues: DataFrame, lost_estimates: DataFrame, scenario: Scenario,
                      history_start: int = HISTORY_START, start_key: int = BACKTEST_START,
                      end_key: int = BACKTEST_END) -> DataFrame:
    """Per issue month (``yyyyMM``) of the test period: rows, uncovered rows, actual and policy cost, saving.

    Newest estimates; the policy is the network policy from ``history_start``.
    The month is computed from the integer key, so the sums are one partial
    aggregation over at most twelve groups per map task.
    """
    policy = qt.optimal_quantity(dm.demand_rows(shop_issues, lost_estimates, PRODUCT_GROUP, history_start),
                                 GROUP, scenario.ratio, colocate=True)
    rows = backtest_rows(shop_issues, lost_estimates, policy, start_key, end_key, "latest")
    month = (F.col("issue_key") / 100).cast("int").alias("issue_month")
    totals = backtest_totals(rows.withColumn("issue_month", month), ["issue_month"], scenario)
    return totals.withColumn("saving", F.col("actual_cost") - F.col("policy_cost"))


def backtest_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return backtest_by_month(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO))


def in_stock_share(quantity: str, weight: str = "n_rows") -> Column:
    """Aggregate: weighted share of rows with ``quantity >= demand``, over rows where both are known."""
    known = F.col(quantity).isNotNull() & F.col("demand").isNotNull()
    covered = F.sum(F.when(known & (F.col(quantity) >= F.col("demand")), F.col(weight)).otherwise(0))
    return covered / F.sum(F.when(known, F.col(weight)))


def service_level_by_branch(shop_issues: DataFrame, lost_estimates: DataFrame, outlets: DataFrame, ratio: float,
                            history_start: int = HISTORY_START, start_key: int = BACKTEST_START,
                            end_key: int = BACKTEST_END) -> DataFrame:
    """Per branch and weekday of the test period: rows, the target, and the realised in-stock shares.

    The newsvendor quantity is the demand quantile at the critical ratio, so
    over fresh data ``policy_in_stock`` (the weighted share of rows with
    ``q_opt >= demand``) should lie near ``target_ratio``; far below means the
    history understates demand.  The history ends where the test period begins, so
    the policy has not seen the days it is tested on.  ``actual_in_stock`` measures the deliveries
    made.  Test rows use the newest estimates; shares are NULL where no row has
    both values.
    """
    policy = qt.optimal_quantity(dm.demand_rows(shop_issues, lost_estimates, PRODUCT_GROUP, history_start, start_key),
                                 GROUP, ratio, colocate=True)
    rows = hi.attach_hierarchy(backtest_rows(shop_issues, lost_estimates, policy, start_key, end_key, "latest"),
                               outlets, "branch_id")
    return rows.groupBy("branch_id", "weekday").agg(
        F.sum("n_rows").cast("long").alias("rows"), F.lit(float(ratio)).alias("target_ratio"),
        in_stock_share("supply").alias("actual_in_stock"), in_stock_share("q_opt").alias("policy_in_stock"))


def service_level_by_branch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service_level_by_branch(t.shop_issues, t.lost_estimates, t.outlets,
                                   get_scenario(t.cost_scenarios, SCENARIO).ratio)


def print_run_plan(shop_issues: DataFrame, lost_estimates: DataFrame, ratio: float,
                   start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Per (title_id, weekday): shops with a quantity, the policy's total copies, and delivered copies per issue.

    ``mean_supply`` is the mean over issue days of the copies delivered to all
    shops that day (current delivery versions, from ``start_key``);
    ``change_pct`` is ``(policy_copies - mean_supply) / mean_supply * 100``.
    Both sides are two-level aggregates (per shop, then per title), so a title
    delivered to every shop is summed in partial aggregates, not in one task.
    """
    deliveries = dl.usable_deliveries(shop_issues, product_group, start_key)
    demand = dm.reconstruct_demand(deliveries, es.latest_estimates(lost_estimates, start_key))
    policy = qt.optimal_quantity(demand, GROUP, ratio, colocate=True)
    planned = policy.groupBy("title_id", "weekday").agg(
        F.count("q_opt").alias("shops"), F.coalesce(F.sum("q_opt"), F.lit(0)).cast("long").alias("policy_copies"))
    delivered = (deliveries.groupBy("title_id", "weekday", "issue_key").agg(F.sum("supply").alias("_day"))
                 .groupBy("title_id", "weekday")
                 .agg(F.count(F.lit(1)).alias("issues"), F.avg("_day").alias("mean_supply")))
    change = F.when(F.col("mean_supply") != 0,
                    (F.col("policy_copies") - F.col("mean_supply")) / F.col("mean_supply") * F.lit(100.0))
    return (planned.join(delivered, ["title_id", "weekday"], "left")
            .select("title_id", "weekday", "shops", "policy_copies", "issues", "mean_supply",
                    change.alias("change_pct")))


def print_run_plan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return print_run_plan(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO).ratio)


def demand_weekday_profile(shop_issues: DataFrame, lost_estimates: DataFrame,
                           start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Per (shop_id, title_id, weekday): rows, demand and supply, and each one's share of the week.

    Only rows with a known demand count, so both shares rest on the same
    deliveries.  ``share_gap = supply_share - demand_share``: positive where
    the shop is sent more of its copies on that weekday than its demand calls
    for.  A share is NULL when the shop and title's weekly total is 0.

    The sums are a partial aggregation per weekday; the share window then sees
    at most seven rows per shop and title, whatever the size of a title.
    """
    rows = dm.demand_rows(shop_issues, lost_estimates, product_group, start_key).where(F.col("demand").isNotNull())
    w = F.col("n_rows")
    per_day = rows.groupBy("shop_id", "title_id", "weekday").agg(
        F.sum(w).cast("long").alias("n_rows"),
        F.sum(F.col("demand") * w).cast("long").alias("demand"),
        F.sum(F.col("supply") * w).cast("long").alias("supply"))
    week = Window.partitionBy("shop_id", "title_id")

    def share(c: str) -> Column:
        whole = F.sum(c).over(week)
        return F.when(whole != 0, F.col(c) / whole)

    return (per_day.select("shop_id", "title_id", "weekday", "n_rows", "demand", "supply",
                           share("demand").alias("demand_share"), share("supply").alias("supply_share"))
            .withColumn("share_gap", F.col("supply_share") - F.col("demand_share")))


def demand_weekday_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return demand_weekday_profile(t.shop_issues, t.lost_estimates)


def weeks_before_last_issue(shop_issues: DataFrame, weeks: int = CHANGE_WEEKS) -> int:
    """Microseconds since the epoch of 00:00 UTC, ``weeks`` weeks before the last issue day.

    Late loads trail the issue calendar by months, so a run date is taken from
    the issue days, not from the newest load.  One aggregate over one column;
    only the value reaches the driver.
    """
    row = shop_issues.agg(F.max("issue_key").alias("k")).collect()[0]
    if row.k is None:
        raise ValueError("shop_issues is empty")
    day = es.key_date(int(row.k)) - dt.timedelta(weeks=weeks)
    return (day - dt.date(1970, 1, 1)).days * 86_400 * 1_000_000


def policy_change_log(shop_issues: DataFrame, lost_estimates: DataFrame, ratio: float, as_of_us: int,
                      start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Quantities that differ between the policy as of ``as_of_us`` and the policy now.

    The earlier run sees the delivery loads with ``loaded_at <= as_of`` and the
    estimate versions with ``estimated_at <= as_of``; the current run sees
    everything.  One row per (title_id, shop_id, weekday) whose quantity
    differs, with ``status``: ``new`` (no earlier quantity row), ``dropped``
    (no current row) or ``changed``; ``change`` is current minus previous.

    Every input row is tagged with the runs that see it (a load before the
    cut-off belongs to both) before anything is shuffled; deduplication,
    newest estimates and their join then run per (shop, title, day, run) on one
    partitioning, so each table is scanned once and the join needs no
    exchange.  The demand rows then move once, by group, so the distribution,
    the quantile and the comparison run where the rows are.
    """
    as_of = F.timestamp_micros(F.lit(int(as_of_us)))

    def runs_of(ts: str) -> Column:
        """The runs that see a row stamped ``ts``: both up to the cut-off, the current one after it."""
        return (F.when(F.col(ts) <= as_of, F.array(F.lit("previous"), F.lit("current")))
                 .otherwise(F.array(F.lit("current"))))

    issues = shop_issues
    if start_key is not None:
        issues = issues.where(F.col("issue_key") >= F.lit(start_key))
    deliveries = (issues.select(*KEY, *dl.VALUE_COLUMNS, F.explode(runs_of("loaded_at")).alias("run"))
                  .groupBy(*KEY, "run").agg(F.max(dl.version_order()).alias("_v"))
                  .select(*KEY, "run", *[F.col("_v." + c).alias(c) for c in dl.VALUE_COLUMNS])
                  .where((F.col("product_group") == F.lit(product_group)) & F.col("weekday").isNotNull()))

    versions = (es.dated_versions(lost_estimates, start_key).where(F.col("estimated_at").isNotNull())
                .select("*", F.explode(runs_of("estimated_at")).alias("run"))
                .groupBy(*KEY, "run", "estimated_at", "lost_qty").agg(F.count(F.lit(1)).alias("n_versions")))
    newest = (versions.withColumn("_newest", F.max("estimated_at").over(Window.partitionBy(*KEY, "run")))
              .where(F.col("estimated_at") == F.col("_newest"))
              .select(*KEY, "run", "lost_qty", "n_versions"))

    demand = dm.reconstruct_demand(deliveries, newest, on=[*KEY, "run"])
    # Partitioned by group alone, both runs of a group meet in one task: the
    # distribution, the quantile and the comparison below need no more shuffles.
    policy = qt.optimal_quantity(demand.repartition(*GROUP), ["run", *GROUP], ratio)
    prev = F.col("run") == F.lit("previous")
    cur = F.col("run") == F.lit("current")
    both = policy.groupBy(*GROUP).agg(
        F.max(prev).alias("_in_prev"), F.max(cur).alias("_in_cur"),
        F.max(F.when(prev, F.col("q_opt"))).alias("q_previous"),
        F.max(F.when(cur, F.col("q_opt"))).alias("q_current"))
    status = (F.when(~F.col("_in_prev"), F.lit("new"))
               .when(~F.col("_in_cur"), F.lit("dropped"))
               .otherwise(F.lit("changed")))
    return (both.where(~F.col("q_previous").eqNullSafe(F.col("q_current"))
                       | (F.col("_in_prev") != F.col("_in_cur")))
            .select(*GROUP, "q_previous", "q_current",
                    (F.col("q_current") - F.col("q_previous")).alias("change"), status.alias("status")))


def policy_change_log_query(spark: SparkSession, tables_dir: str, weeks: int = CHANGE_WEEKS) -> DataFrame:
    """The current network policy against the one run ``weeks`` weeks before the last issue day."""
    t = Tables(spark, tables_dir)
    ratio = get_scenario(t.cost_scenarios, SCENARIO).ratio
    return policy_change_log(t.shop_issues, t.lost_estimates, ratio, weeks_before_last_issue(t.shop_issues, weeks))
