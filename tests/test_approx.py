"""Sketch-based quantities against the exact distribution of every group."""

from pyspark.sql import functions as F

from printstock.operators.scenarios import get_scenario
from printstock.plans import policy
from printstock.sources.tables import Tables

RANK_ERROR = 0.01


def test_sketch_quantity_is_within_the_rank_error(spark, mid_dir):
    approx = policy.approx_network_policy_query(spark, mid_dir).withColumnRenamed("q_opt", "q_approx")
    exact = policy.network_policy_query(spark, mid_dir)
    dist = policy.demand_distribution_query(spark, mid_dir)
    ratio = get_scenario(Tables(spark, mid_dir).cost_scenarios, "supply_chain").ratio
    group = ["title_id", "shop_id", "weekday"]
    # F(q) and F(q-) of the returned value; it must be an observed demand value.
    at_q = (approx.where(F.col("q_approx").isNotNull())
            .join(dist.withColumnRenamed("demand", "q_approx"), [*group, "q_approx"], "left"))
    rows = at_q.select(*group, "q_approx", "cdf", (F.col("cdf") - F.col("pmf")).alias("below")).collect()
    assert rows and all(r.cdf is not None for r in rows)
    assert all(r.below - RANK_ERROR <= ratio <= r.cdf + RANK_ERROR for r in rows)
    # NULL only where the exact rule gives NULL as well.
    nulls = approx.where(F.col("q_approx").isNull()).join(exact, group)
    assert nulls.where(F.col("q_opt").isNotNull()).count() == 0
    assert approx.count() == exact.count()
