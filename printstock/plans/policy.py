"""Order quantities: the newsvendor policy at several scopes.

The grain is always title x shop x weekday; scopes (network, branch,
wholesaler, pilot list, one branch and weekday) only restrict the shops and
days that feed it.  Each scope runs as one job over all its groups at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from printstock.operators import demand as dm
from printstock.operators import deliveries as dl
from printstock.operators import estimates as es
from printstock.operators import hierarchy as hi
from printstock.operators import quantile as qt
from printstock.operators.scenarios import Scenario, get_scenario, rejected_scenarios, scenario_blocks, scenario_ratios
from printstock.sources.tables import Tables

GROUP = ["title_id", "shop_id", "weekday"]

HISTORY_START = 20230701
PRODUCT_GROUP = 7
SCENARIO = "supply_chain"
YEAR_START, YEAR_END = 20230101, 20240101
WEEKDAY = 1
TASKS_PER_MONTH = 64


def network_policy(shop_issues: DataFrame, lost_estimates: DataFrame, ratio: float,
                   start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP,
                   versions: str = "latest") -> DataFrame:
    """``q_opt`` per (title_id, shop_id, weekday) over the whole network."""
    demand = dm.demand_rows(shop_issues, lost_estimates, product_group, start_key, versions=versions)
    return qt.optimal_quantity(demand, GROUP, ratio, colocate=True)


def network_policy_query(spark: SparkSession, tables_dir: str, start_key: int = HISTORY_START,
                         product_group: int = PRODUCT_GROUP, scenario: str = SCENARIO) -> DataFrame:
    """Network quantities from the tables of a folder."""
    t = Tables(spark, tables_dir)
    ratio = get_scenario(t.cost_scenarios, scenario).ratio
    return network_policy(t.shop_issues, t.lost_estimates, ratio, start_key, product_group)


def run_network_policy(spark: SparkSession, tables_dir: str, output_path: str,
                       start_key: int = HISTORY_START, product_group: int = PRODUCT_GROUP,
                       scenario: str = SCENARIO) -> DataFrame:
    """Compute the network policy and write it as a Parquet table at ``output_path``.

    ``output_path`` must not exist yet; the written table is returned.
    """
    policy = network_policy_query(spark, tables_dir, start_key, product_group, scenario)
    policy.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def demand_history(shop_issues: DataFrame, lost_estimates: DataFrame,
                   product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Every delivery of the product group with its reconstructed demand.

    One row per current delivery and newest estimate version (a delivery
    without estimates gives one row).
    """
    rows = dm.demand_rows(shop_issues, lost_estimates, product_group, None, versions="latest")
    return dm.expand_rows(rows).select("shop_id", "title_id", "issue_key", "weekday", "supply", "returned",
                                       "sold", "lost_qty", "demand")


def demand_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return demand_history(t.shop_issues, t.lost_estimates)


def run_demand_history(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Write the demand history as a table partitioned by issue month (``yyyyMM``).

    Several tasks write each month, so no task holds a whole one.
    """
    hist = demand_history_query(spark, tables_dir)
    (hist.withColumn("issue_month", (F.col("issue_key") / 100).cast("int"))
         .repartition("issue_month", F.pmod(F.xxhash64("shop_id", "title_id", "issue_key"), F.lit(TASKS_PER_MONTH)))
         .write.mode("errorifexists").partitionBy("issue_month").parquet(output_path))
    return spark.read.parquet(output_path)


def demand_distribution(shop_issues: DataFrame, lost_estimates: DataFrame,
                        start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Frequency (``n_obs``, ``pmf``) and running share (``cdf``) of each demand value per group."""
    demand = dm.demand_rows(shop_issues, lost_estimates, product_group, start_key)
    return qt.distribution_table(qt.demand_distribution(demand, GROUP, colocate=True), GROUP)


def demand_distribution_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return demand_distribution(t.shop_issues, t.lost_estimates)


def hierarchy_policy(shop_issues: DataFrame, lost_estimates: DataFrame, outlets: DataFrame, level: str,
                     ratio: float, start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP,
                     versions: str = "all") -> DataFrame:
    """Quantities per branch or wholesaler, every group of every unit in one job."""
    deliveries = hi.attach_hierarchy(dl.usable_deliveries(shop_issues, product_group, start_key), outlets, level)
    demand = dm.reconstruct_demand(deliveries, es.estimates(lost_estimates, versions, start_key))
    return qt.optimal_quantity(demand, [level, *GROUP], ratio, colocate=True)


def branch_policy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch, counting every estimate version."""
    t = Tables(spark, tables_dir)
    ratio = get_scenario(t.cost_scenarios, SCENARIO).ratio
    return hierarchy_policy(t.shop_issues, t.lost_estimates, t.outlets, "branch_id", ratio)


def wholesaler_policy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wholesaler, counting every estimate version."""
    t = Tables(spark, tables_dir)
    ratio = get_scenario(t.cost_scenarios, SCENARIO).ratio
    return hierarchy_policy(t.shop_issues, t.lost_estimates, t.outlets, "wholesaler_id", ratio)


def branch_weekday_distribution(shop_issues: DataFrame, lost_estimates: DataFrame, outlets: DataFrame,
                                branch_id: int, weekday: int = WEEKDAY, start_key: int = YEAR_START,
                                end_key: int = YEAR_END, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Demand distribution per (title_id, shop_id) for one branch and weekday in ``[start, end)``."""
    deliveries = (dl.usable_deliveries(shop_issues, product_group, start_key, end_key)
                  .where(F.col("weekday") == F.lit(weekday)))
    deliveries = hi.restrict_to_shops(deliveries, hi.shops_of(outlets, "branch_id", branch_id))
    demand = dm.reconstruct_demand(deliveries, es.latest_estimates(lost_estimates, start_key, end_key))
    return qt.demand_distribution(demand, ["title_id", "shop_id"], colocate=True)


def branch_weekday_policy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest branch, Mondays of 2023, newest estimates."""
    t = Tables(spark, tables_dir)
    ratio = get_scenario(t.cost_scenarios, SCENARIO).ratio
    dist = branch_weekday_distribution(t.shop_issues, t.lost_estimates, t.outlets, hi.largest_branch(t.outlets))
    return qt.optimal_quantities(dist, ["title_id", "shop_id"], {"q_opt": ratio})


def compare_scenarios(distribution: DataFrame, by: list[str], scenarios: dict[str, float]) -> DataFrame:
    """Quantities under several ratios side by side, from one distribution."""
    return qt.optimal_quantities(distribution, by, scenarios)


def compare_scenarios_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher against supply-chain quantities for the largest branch, Mondays of 2023."""
    t = Tables(spark, tables_dir)
    ratios = {"q_publisher": get_scenario(t.cost_scenarios, "publisher").ratio,
              "q_supply_chain": get_scenario(t.cost_scenarios, "supply_chain").ratio}
    dist = branch_weekday_distribution(t.shop_issues, t.lost_estimates, t.outlets, hi.largest_branch(t.outlets))
    return compare_scenarios(dist, ["title_id", "shop_id"], ratios)


def scenario_totals(side_by_side: DataFrame, first: str, second: str) -> DataFrame:
    """Total copies under ``first`` and how many more than under ``second``."""
    total_first = F.coalesce(F.sum(first), F.lit(0)).cast("long")
    total_second = F.coalesce(F.sum(second), F.lit(0)).cast("long")
    return side_by_side.agg(total_first.alias("total_publisher"),
                            (total_first - total_second).alias("difference"))


def scenario_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenario_totals(compare_scenarios_query(spark, tables_dir), "q_publisher", "q_supply_chain")


def cohort_policy(shop_issues: DataFrame, lost_estimates: DataFrame, pilot_shops: DataFrame, ratio: float,
                  start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Quantities per pilot list: every list's shops in one job.

    Demand is computed once per shop; a shop on several lists is then repeated
    per list by a join on the (small, de-duplicated) listing table.
    """
    listing = hi.cohorts(pilot_shops).select("cohort_name", "shop_id")
    deliveries = hi.restrict_to_shops(dl.usable_deliveries(shop_issues, product_group, start_key), listing)
    demand = dm.reconstruct_demand(deliveries, es.latest_estimates(lost_estimates, start_key))
    policy = qt.optimal_quantity(demand, GROUP, ratio, colocate=True)
    return policy.join(listing, "shop_id").select("cohort_name", *GROUP, "q_opt")


def cohort_policy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ratio = get_scenario(t.cost_scenarios, SCENARIO).ratio
    return cohort_policy(t.shop_issues, t.lost_estimates, t.pilot_shops, ratio)


def estimate_version_effect(shop_issues: DataFrame, lost_estimates: DataFrame, ratio: float,
                            start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Quantities with the newest estimates against counting every version, per group.

    The deliveries are de-duplicated once and feed both variants.
    """
    deliveries = dl.usable_deliveries(shop_issues, product_group, start_key)
    latest = qt.optimal_quantity(dm.reconstruct_demand(deliveries, es.latest_estimates(lost_estimates, start_key)),
                                 GROUP, ratio, name="q_latest", colocate=True)
    every = qt.optimal_quantity(dm.reconstruct_demand(deliveries, es.all_estimates(lost_estimates, start_key)),
                                GROUP, ratio, name="q_all", colocate=True)
    return (latest.join(every, GROUP, "full")
            .select(*GROUP, "q_latest", "q_all",
                    (~F.col("q_latest").eqNullSafe(F.col("q_all"))).alias("differs")))


def estimate_version_effect_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ratio = get_scenario(t.cost_scenarios, SCENARIO).ratio
    return estimate_version_effect(t.shop_issues, t.lost_estimates, ratio)


def scenario_ratios_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scenario's ratio; invalid scenarios are flagged with a NULL ratio."""
    return scenario_ratios(Tables(spark, tables_dir).cost_scenarios)


def rejected_scenarios_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error report of the scenarios that cannot be used."""
    return rejected_scenarios(Tables(spark, tables_dir).cost_scenarios)


def scenario_policies(shop_issues: DataFrame, lost_estimates: DataFrame, cost_scenarios: DataFrame,
                      start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Network quantities under every valid scenario, in long form.

    One distribution, one aggregate with a column per scenario, then an
    unpivot: no join of demand with the scenario table.
    """
    demand = dm.demand_rows(shop_issues, lost_estimates, product_group, start_key)
    dist = qt.demand_distribution(demand, GROUP, colocate=True)
    return reduce(DataFrame.unionByName, (_policies_of(dist, block) for block in scenario_blocks(cost_scenarios)))


def _policies_of(dist: DataFrame, scenarios: list[Scenario]) -> DataFrame:
    if not scenarios:
        return dist.select(F.lit(None).cast("string").alias("scenario"), *GROUP,
                           F.lit(None).cast("long").alias("q_opt")).where(F.lit(False))
    cols = {f"_s{i}": s.ratio for i, s in enumerate(scenarios)}
    wide = qt.optimal_quantities(dist, GROUP, cols)
    pairs = F.array(*[F.struct(F.lit(s.name).alias("scenario"), F.col(f"_s{i}").alias("q_opt"))
                      for i, s in enumerate(scenarios)])
    return (wide.select(*GROUP, F.inline(pairs))
                .select("scenario", *GROUP, "q_opt"))


def scenario_policies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scenario_policies(t.shop_issues, t.lost_estimates, t.cost_scenarios)


def approx_network_policy(shop_issues: DataFrame, lost_estimates: DataFrame, ratio: float,
                          rank_error: float = 0.01, start_key: int | None = HISTORY_START,
                          product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Network quantities from quantile sketches, within ``rank_error`` of the exact rank."""
    demand = dm.demand_rows(shop_issues, lost_estimates, product_group, start_key)
    return qt.approximate_quantity(demand, GROUP, ratio, rank_error)


def approx_network_policy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ratio = get_scenario(t.cost_scenarios, SCENARIO).ratio
    return approx_network_policy(t.shop_issues, t.lost_estimates, ratio)
