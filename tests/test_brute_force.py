"""Jobs without reference SQL, checked against brute-force versions on the sf0.01 tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from printstock.plans import pilot, policy
from printstock.sources.tables import Tables

ROUTE = ["origin", "destination"]


def test_plan_pilot_is_the_candidates_with_their_network_quantities(spark, mid_dir):
    plan = pilot.plan_pilot_query(spark, mid_dir)
    chosen = {r.shop_id: r.rank for r in pilot.pilot_candidates_query(spark, mid_dir).collect()}
    rows = plan.collect()
    assert rows and {r.shop_id for r in rows} <= set(chosen)
    assert all(r.rank == chosen[r.shop_id] for r in rows)
    network = policy.network_policy_query(spark, mid_dir).where(F.col("shop_id").isin(list(chosen)))
    want = sorted((r.shop_id, r.title_id, r.weekday, r.q_opt) for r in network.collect())
    assert sorted((r.shop_id, r.title_id, r.weekday, r.q_opt) for r in rows) == want
