"""Forecast quantities cost less than plain quantiles, and don't look ahead."""

import os

import pytest
from pyspark.sql import functions as F

from printstock.operators import demand as dm
from printstock.operators import quantile as qt
from printstock.operators.pilot import cost_sum
from printstock.operators.scenarios import get_scenario
from printstock.plans import planning
from printstock.plans.policy import GROUP
from printstock.schemas import LOST_ESTIMATES, SHOP_ISSUES
from printstock.sources.tables import Tables

START, END = planning.FORECAST_START, planning.FORECAST_END


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cheaper_than_quantiles_of_the_same_history(spark, scale):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale))
    costs = get_scenario(t.cost_scenarios, "supply_chain")
    forecast = planning.forecast_order_quantities_query(spark, t.tables_dir)
    baseline = qt.optimal_quantity(dm.demand_rows(t.shop_issues, t.lost_estimates, end_key=START), GROUP, costs.ratio, colocate=True)
    rows = dm.demand_rows(t.shop_issues, t.lost_estimates, start_key=START, end_key=END)
    rows = rows.join(forecast, ["shop_id", "title_id", "issue_key"], "left").join(baseline, GROUP, "left").cache()
    assert rows.where("quantity is null or quantity < 0").count() == 0
    tested = rows.where("demand is not null and q_opt is not null")
    ours, plain, n = tested.agg(cost_sum(costs.c_u, costs.c_o, "quantity"), cost_sum(costs.c_u, costs.c_o, "q_opt"), F.count("*")).first()
    assert n >= 1000 and ours < 0.985 * plain


def test_later_rows_change_nothing(spark, mid_dir):
    t = Tables(spark, mid_dir)
    later = F.col("issue_key") >= START
    issues = t.shop_issues.withColumn("supply", F.when(later, F.col("supply") * 3).otherwise(F.col("supply"))).withColumn(
        "returned", F.when(later, None).otherwise(F.col("returned")))
    estimates = t.lost_estimates.withColumn("lost_qty", F.when(F.col("issue_date") >= "2024-09-01", 50.0).otherwise(F.col("lost_qty")))
    want = planning.forecast_order_quantities(t.shop_issues, t.lost_estimates, 0.88).collect()
    assert sorted(want) == sorted(planning.forecast_order_quantities(issues, estimates, 0.88).collect()) and want


def test_shops_and_titles_without_history(spark):
    rows = [(s, t, 20240100 + d, 1, 7, 10 * s, 0, None) for s in (1, 2) for t in (1, 2) for d in (1, 8, 15, 22)]
    coming = [(1, 1), (1, 3), (3, 1), (3, 3), (2, 1)]  # title 3 and shop 3 are new
    rows += [(s, t, 20240902, 1, 7, 0, 0, None) for s, t in coming]
    issues, estimates = spark.createDataFrame(rows, SHOP_ISSUES), spark.createDataFrame([], LOST_ESTIMATES)
    found = {(r.shop_id, r.title_id): r.quantity for r in planning.forecast_order_quantities(issues, estimates, 0.88).collect()}
    assert found == {(1, 1): 10, (1, 3): 10, (3, 1): 15, (3, 3): 15, (2, 1): 20}
    nothing = planning.forecast_order_quantities(issues.where(F.col("issue_key") > START), estimates, 0.88).collect()
    assert len(nothing) == 5 and all(r.quantity == 0 for r in nothing)
