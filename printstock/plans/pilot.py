"""Pilot jobs: choose shops for a trial, plan it, and evaluate it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from printstock.functions.periods import comparison_windows
from printstock.operators import chance
from printstock.operators import demand as dm
from printstock.operators import hierarchy as hi
from printstock.operators import pilot as pl
from printstock.operators import quantile as qt
from printstock.operators.scenarios import Scenario, get_scenario
from printstock.plans.policy import GROUP, HISTORY_START, PRODUCT_GROUP, SCENARIO
from printstock.session import stored_table
from printstock.sources.tables import Tables

SCORE_START, SCORE_END = 20230101, 20240301
MIN_ROWS, ACTIVE_AFTER, TOP_K = 30, 20240101, 50
PERIOD_START, PERIOD_PIVOT, PERIOD_AS_OF = 20230301, 20240401, 20240513


def scoring_rows(shop_issues: DataFrame, lost_estimates: DataFrame, start_key: int = SCORE_START,
                 end_key: int = SCORE_END, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Weighted demand rows used to score shops (a NULL weekday is kept)."""
    return dm.demand_rows(shop_issues, lost_estimates, product_group, start_key, end_key, require_weekday=False)


def shop_scorecard(shop_issues: DataFrame, lost_estimates: DataFrame, scenario: Scenario,
                   start_key: int = SCORE_START, end_key: int = SCORE_END) -> DataFrame:
    rows = scoring_rows(shop_issues, lost_estimates, start_key, end_key)
    return pl.shop_scorecard(rows, scenario.c_u, scenario.c_o)


def shop_scorecard_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shop_scorecard(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO))


_RANKED = ["shop_id", "rank", "mean_cost", "supply_rows", "last_issue"]


def top_cost_shops_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 costliest eligible shops of the whole network."""
    t = Tables(spark, tables_dir)
    card = shop_scorecard(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO))
    return pl.top_cost_shops(pl.eligible(card, MIN_ROWS, ACTIVE_AFTER), TOP_K).select(*_RANKED)


def pilot_candidates(shop_issues: DataFrame, lost_estimates: DataFrame, outlets: DataFrame, branch_id: int,
                     scenario: Scenario, k: int = TOP_K) -> DataFrame:
    """The ``k`` costliest eligible shops of one branch."""
    rows = hi.restrict_to_shops(scoring_rows(shop_issues, lost_estimates),
                                hi.shops_of(outlets, "branch_id", branch_id))
    card = pl.shop_scorecard(rows, scenario.c_u, scenario.c_o)
    return pl.top_cost_shops(pl.eligible(card, MIN_ROWS, ACTIVE_AFTER), k).select(*_RANKED)


def pilot_candidates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pilot_candidates(t.shop_issues, t.lost_estimates, t.outlets, hi.largest_branch(t.outlets),
                            get_scenario(t.cost_scenarios, SCENARIO))


def worst_shops_per_branch(shop_issues: DataFrame, lost_estimates: DataFrame, outlets: DataFrame,
                           scenario: Scenario, k: int = TOP_K) -> DataFrame:
    """Every branch's ``k`` costliest eligible shops, in one job."""
    rows = hi.attach_hierarchy(scoring_rows(shop_issues, lost_estimates), outlets, "branch_id")
    card = pl.shop_scorecard(rows, scenario.c_u, scenario.c_o, by=("branch_id", "shop_id"))
    return (pl.top_cost_shops_per(pl.eligible(card, MIN_ROWS, ACTIVE_AFTER), ["branch_id"], k)
            .select("branch_id", *_RANKED))


def worst_shops_per_branch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return worst_shops_per_branch(t.shop_issues, t.lost_estimates, t.outlets, get_scenario(t.cost_scenarios, SCENARIO))


def compare_periods(shop_issues: DataFrame, lost_estimates: DataFrame, listing: DataFrame, scenario: Scenario,
                    start: int = PERIOD_START, pivot: int = PERIOD_PIVOT, as_of: int = PERIOD_AS_OF) -> DataFrame:
    """Old-period and new-period cost per listed shop and weekday.

    ``listing`` is (cohort_name, shop_id).  Costs are computed once per shop
    and weekday and then repeated for every list naming the shop.
    """
    old, new = comparison_windows(start, pivot, as_of)
    lo, hi_key = min(old[0], new[0]), max(old[1], new[1])
    shops = listing.select("shop_id").distinct()
    rows = hi.restrict_to_shops(
        dm.demand_rows(shop_issues, lost_estimates, PRODUCT_GROUP, lo, hi_key), shops)
    costs = pl.period_costs(rows, ["shop_id", "weekday"], old, new, scenario.c_u, scenario.c_o)
    return (costs.join(listing, "shop_id")
            .select("cohort_name", "shop_id", "weekday", "old_sum", "old_mean", "new_sum", "new_mean"))


def compare_periods_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    listing = hi.cohorts(t.pilot_shops).select("cohort_name", "shop_id")
    return compare_periods(t.shop_issues, t.lost_estimates, listing, get_scenario(t.cost_scenarios, SCENARIO))


def plan_pilot(shop_issues: DataFrame, lost_estimates: DataFrame, outlets: DataFrame, branch_id: int,
               scenario: Scenario, k: int = TOP_K) -> DataFrame:
    """Pilot plan for one branch: its ``k`` costliest shops, their order quantities and period costs.

    One row per chosen shop, title and weekday: the shop's rank, the newsvendor
    quantity from ``HISTORY_START`` on, and the shop-and-weekday cost of the
    old and new comparison periods (pooled over titles, so summing these
    columns over titles double-counts).
    """
    chosen = pilot_candidates(shop_issues, lost_estimates, outlets, branch_id, scenario, k)
    shops = stored_table(chosen.select("shop_id", "rank"), "chosen-shops")
    demand = hi.restrict_to_shops(dm.demand_rows(shop_issues, lost_estimates, PRODUCT_GROUP, HISTORY_START), shops)
    policy = qt.optimal_quantity(demand, GROUP, scenario.ratio, colocate=True)
    listing = shops.select(F.lit("pilot").alias("cohort_name"), "shop_id")
    costs = compare_periods(shop_issues, lost_estimates, listing, scenario).drop("cohort_name")
    return (policy.join(shops, "shop_id")
            .join(costs, ["shop_id", "weekday"], "left")
            .select("shop_id", "rank", "title_id", "weekday", "q_opt",
                    "old_sum", "old_mean", "new_sum", "new_mean"))


def plan_pilot_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_pilot(t.shop_issues, t.lost_estimates, t.outlets, hi.largest_branch(t.outlets),
                      get_scenario(t.cost_scenarios, SCENARIO))


def cohort_rows(shop_issues: DataFrame, lost_estimates: DataFrame, pilot_shops: DataFrame,
                days_before: int = 14) -> DataFrame:
    """Demand rows of every list's shops from two weeks before its test start."""
    listing = hi.cohorts(pilot_shops)
    first_start = listing.agg(F.min("test_start")).first()[0]
    start_key = None
    if first_start is not None:
        d = first_start - dt.timedelta(days=days_before)
        start_key = d.year * 10000 + d.month * 100 + d.day
    rows = dm.demand_rows(shop_issues, lost_estimates, PRODUCT_GROUP, start_key, require_weekday=False)
    rows = hi.restrict_to_shops(rows, listing)
    return pl.listed_rows(rows, listing, days_before)


def evaluate_pilot(shop_issues: DataFrame, lost_estimates: DataFrame, pilot_shops: DataFrame,
                   scenario: Scenario) -> DataFrame:
    """Per list: horizon, rows, sell-out rates and mean cost before and during, and the cost change."""
    rows = pl.with_phase(cohort_rows(shop_issues, lost_estimates, pilot_shops))
    kpis = pl.phase_kpis(rows, ["cohort_name", "horizon"], scenario.c_u, scenario.c_o)
    return kpis.select("cohort_name", "horizon", "before_rows", "during_rows", "before_sold_out_pct",
                       "during_sold_out_pct", "before_mean_cost", "during_mean_cost", "cost_change_pct")


def evaluate_pilot_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return evaluate_pilot(t.shop_issues, t.lost_estimates, t.pilot_shops, get_scenario(t.cost_scenarios, SCENARIO))


def pilot_effect_vs_controls(shop_issues: DataFrame, lost_estimates: DataFrame, pilot_shops: DataFrame,
                             scenario: Scenario) -> DataFrame:
    """Per list: mean cost before and during the trial, its shops against shops on no list, and the effect beyond them."""
    rows = dm.demand_rows(shop_issues, lost_estimates, PRODUCT_GROUP, require_weekday=False)
    return pl.effect_beyond_controls(rows, hi.cohorts(pilot_shops), scenario.c_u, scenario.c_o)


def pilot_effect_vs_controls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pilot_effect_vs_controls(t.shop_issues, t.lost_estimates, t.pilot_shops, get_scenario(t.cost_scenarios, SCENARIO))


def pilot_chance_test(shop_issues: DataFrame, lost_estimates: DataFrame, pilot_shops: DataFrame, scenario: Scenario) -> DataFrame:
    """Per list: the mean change in cost of its shops, and how often equally many random shops do as well."""
    rows = dm.demand_rows(shop_issues, lost_estimates, PRODUCT_GROUP, require_weekday=False)
    listing = hi.cohorts(pilot_shops)
    found = chance.chance_of_change(chance.shop_changes(rows, listing, scenario.c_u, scenario.c_o))
    counts = (F.coalesce(c, F.lit(0)).alias(c) for c in ("pilot_shops", "control_shops"))
    return listing.select("cohort_name").distinct().join(found, "cohort_name", "left").select("cohort_name", *counts, "pilot_change", "chance")


def pilot_chance_test_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pilot_chance_test(t.shop_issues, t.lost_estimates, t.pilot_shops, get_scenario(t.cost_scenarios, SCENARIO))


def sold_out_by_shop(shop_issues: DataFrame, lost_estimates: DataFrame, pilot_shops: DataFrame,
                     scenario: Scenario) -> DataFrame:
    """The pilot evaluation per list and shop."""
    rows = pl.with_phase(cohort_rows(shop_issues, lost_estimates, pilot_shops))
    return pl.phase_kpis(rows, ["cohort_name", "shop_id"], scenario.c_u, scenario.c_o)


def sold_out_by_shop_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sold_out_by_shop(t.shop_issues, t.lost_estimates, t.pilot_shops, get_scenario(t.cost_scenarios, SCENARIO))


def shop_timelines(shop_issues: DataFrame, lost_estimates: DataFrame, pilot_shops: DataFrame) -> DataFrame:
    """Supply and demand per list and shop in date order, up to the list's horizon."""
    return pl.timelines(cohort_rows(shop_issues, lost_estimates, pilot_shops))


def shop_timelines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return shop_timelines(t.shop_issues, t.lost_estimates, t.pilot_shops)
