"""Costs of the policy: expected cost, cost curves, cost history and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from printstock.functions.newsvendor import mismatch_cost
from printstock.operators import costs as co
from printstock.operators import demand as dm
from printstock.operators import deliveries as dl
from printstock.operators import estimates as es
from printstock.operators import hierarchy as hi
from printstock.operators import quantile as qt
from printstock.operators.scenarios import Scenario, get_scenario
from printstock.plans.policy import GROUP, HISTORY_START, PRODUCT_GROUP, SCENARIO
from printstock.sources.tables import Tables

BACKTEST_START, BACKTEST_END = 20240101, 20250101


def _with_quantity(distribution: DataFrame, ratio: float) -> DataFrame:
    """Distribution rows with their group's ``q_opt`` (a window on the same partitioning)."""
    return distribution.withColumn("q_opt", qt.quantile_expr(ratio).over(Window.partitionBy(*GROUP)))


def policy_expected_cost(shop_issues: DataFrame, lost_estimates: DataFrame, scenario: Scenario,
                         start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """``q_opt``, the number of non-null demand rows and the expected cost at ``q_opt`` per group."""
    demand = dm.demand_rows(shop_issues, lost_estimates, product_group, start_key)
    dist = _with_quantity(qt.demand_distribution(demand, GROUP, colocate=True), scenario.ratio)
    return co.expected_cost_at_quantity(dist, GROUP, "q_opt", scenario.c_u, scenario.c_o)


def policy_expected_cost_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return policy_expected_cost(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO))


def cost_curve(shop_issues: DataFrame, lost_estimates: DataFrame, scenario: Scenario,
               start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Expected cost per group and whole quantity between the smallest and largest demand."""
    demand = dm.demand_rows(shop_issues, lost_estimates, product_group, start_key)
    counts = demand.groupBy(*GROUP, "demand").agg(F.sum("n_rows").alias("n_obs"))
    return co.cost_curve(counts, GROUP, scenario.c_u, scenario.c_o)


def cost_curve_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_curve(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO))


def cost_history(shop_issues: DataFrame, lost_estimates: DataFrame, scenario: Scenario,
                 start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Every demand row with its group's ``q_opt`` and the cost of actual supply and of the policy."""
    demand = dm.demand_rows(shop_issues, lost_estimates, product_group, start_key)
    policy = qt.optimal_quantity(demand, GROUP, scenario.ratio, colocate=True)
    rows = demand.join(policy, GROUP, "left")
    return (dm.expand_rows(rows)
            .select("shop_id", "title_id", "issue_key", "weekday", "supply", "demand", "q_opt",
                    mismatch_cost("supply", "demand", scenario.c_u, scenario.c_o).alias("actual_cost"),
                    mismatch_cost("q_opt", "demand", scenario.c_u, scenario.c_o).alias("policy_cost")))


def cost_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cost_history(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO))


def backtest_rows(shop_issues: DataFrame, lost_estimates: DataFrame, policy: DataFrame,
                  start_key: int, end_key: int, versions: str, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Weighted demand rows of the test period with the policy's quantity attached."""
    deliveries = dl.usable_deliveries(shop_issues, product_group, start_key, end_key)
    demand = dm.reconstruct_demand(deliveries, es.estimates(lost_estimates, versions, start_key, end_key))
    return demand.join(policy, GROUP, "left")


def backtest_totals(rows: DataFrame, by: list[str], scenario: Scenario) -> DataFrame:
    """Rows, rows without a quantity, and total actual and policy cost."""
    actual, _ = co.row_cost_sums("supply", "demand", scenario.c_u, scenario.c_o)
    policy, _ = co.row_cost_sums("q_opt", "demand", scenario.c_u, scenario.c_o)
    n = F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long")
    uncovered = F.coalesce(F.sum(F.when(F.col("q_opt").isNull(), F.col("n_rows")).otherwise(0)), F.lit(0)).cast("long")
    return rows.groupBy(*by).agg(n.alias("rows"), uncovered.alias("uncovered_rows"),
                                 actual.alias("actual_cost"), policy.alias("policy_cost"))


def backtest_policy(shop_issues: DataFrame, lost_estimates: DataFrame, scenario: Scenario,
                    history_start: int = HISTORY_START, start_key: int = BACKTEST_START,
                    end_key: int = BACKTEST_END, versions: str = "all") -> DataFrame:
    """Cost of actual deliveries against the network policy over a test period.

    The test rows count every estimate version, as the original comparison did;
    pass ``versions="latest"`` for one row per delivery and newest version.
    """
    policy = qt.optimal_quantity(dm.demand_rows(shop_issues, lost_estimates, PRODUCT_GROUP, history_start),
                                 GROUP, scenario.ratio, colocate=True)
    rows = backtest_rows(shop_issues, lost_estimates, policy, start_key, end_key, versions)
    return backtest_totals(rows, [], scenario)


def backtest_policy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return backtest_policy(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO))


def backtest_by_branch(shop_issues: DataFrame, lost_estimates: DataFrame, outlets: DataFrame, scenario: Scenario,
                       history_start: int = HISTORY_START, start_key: int = BACKTEST_START,
                       end_key: int = BACKTEST_END) -> DataFrame:
    """The backtest per branch and weekday, newest estimates."""
    policy = qt.optimal_quantity(dm.demand_rows(shop_issues, lost_estimates, PRODUCT_GROUP, history_start),
                                 GROUP, scenario.ratio, colocate=True)
    rows = hi.attach_hierarchy(backtest_rows(shop_issues, lost_estimates, policy, start_key, end_key, "latest"),
                               outlets, "branch_id")
    return backtest_totals(rows, ["branch_id", "weekday"], scenario)


def backtest_by_branch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return backtest_by_branch(t.shop_issues, t.lost_estimates, t.outlets, get_scenario(t.cost_scenarios, SCENARIO))
