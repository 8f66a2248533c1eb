"""Planning jobs against reference SQL, plain searches and separate runs."""

import itertools
import math
import os

import numpy as np
import pytest

from printstock.operators import allocation, censored, scenarios
from printstock.operators.pilot import effect_beyond_controls
from printstock.operators.quantile import demand_distribution
from printstock.plans import planning, planning_sql, policy, policy_sql, review, review_sql
from printstock.schemas import SHOP_ISSUES
from tests.oracle import assert_same_rows

CASES = [
    (planning.allocate_print_run_query, planning_sql.ALLOCATE_PRINT_RUN_SQL),
    (planning.tune_history_window_query, planning_sql.TUNE_HISTORY_WINDOW_SQL),
    (planning.period_policies_query, planning_sql.PERIOD_POLICIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(query(spark, tables), tables, sql)


def log_likelihood(mean, days):
    """Of made-up days (copies sold, sold out) under Poisson demand, summed term by term."""
    total = 0.0
    for sold, out in days:
        chances = [math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1)) for k in range(400)]
        total += math.log(sum(chances[sold:]) if out else chances[sold])
    return total


@pytest.mark.parametrize("query,sql", [(policy.scenario_policies_query, policy_sql.SCENARIO_POLICIES_SQL),
                                       (review.scenario_backtest_query, review_sql.SCENARIO_BACKTEST_SQL)], ids=["policies", "backtest"])
def test_more_scenarios_than_a_block_holds(spark, small_dir, monkeypatch, query, sql):
    monkeypatch.setattr(scenarios, "BLOCK", 2)
    assert_same_rows(query(spark, small_dir), small_dir, sql)


GROUPS = {
    "never sold out": [(3, False), (5, False), (4, False)],
    "partly": [(3, False), (5, True), (2, True), (6, False), (5, True)],
    "mostly": [(0, False), (7, True), (7, True), (9, True), (8, True)],
    "large": [(180, False), (150, True), (200, True), (120, True)],
    "nothing came": [(0, True), (4, False)],
}


def test_mean_of_sold_out_days_is_the_most_likely_one():
    for name, days in GROUPS.items():
        sold, out = np.array([d[0] for d in days]), np.array([d[1] for d in days])
        mean = censored.most_likely_mean(np.zeros(len(days), int), sold, out, 1)[0]
        assert mean >= sold.mean() - 1e-12, name
        best = log_likelihood(mean, days)
        assert all(best >= log_likelihood(mean * f, days) for f in (0.9, 0.999, 1.001, 1.1)), name
        low, high = 1e-3, 400.0  # the slope changes its sign at the mean
        for _ in range(80):
            middle = (low + high) / 2
            low, high = (middle, high) if log_likelihood(middle * (1 + 1e-5), days) > log_likelihood(middle * (1 - 1e-5), days) else (low, middle)
        assert mean == pytest.approx(low, rel=1e-4), name


def test_missed_sales_of_made_up_deliveries(spark):
    rows, day = [], 0
    for title, days in enumerate(GROUPS.values()):
        for sold, out in days:
            day += 1
            rows.append((1, title, 20240100 + day, 1, 7, sold if out else sold + 2, 0 if out else 2, None))
    # All sold out; no demand at all; rows that can't be used; a repeated row.
    rows += [(2, 0, 20240101, 1, 7, 5, 0, None), (3, 0, 20240101, 1, 7, 0, 0, None), (3, 0, 20240108, 1, 7, 2, 2, None),
             (4, 0, 20240101, 1, 7, 5, 9, None), (4, 0, 20240102, 1, 7, None, 0, None), (4, 0, 20240103, None, 7, 5, 0, None), rows[3]]
    found = planning.estimate_missed_sales(spark.createDataFrame(rows, SHOP_ISSUES)).collect()
    assert len(found) == sum(out for days in GROUPS.values() for _, out in days) + 2
    by_key = {(r.shop_id, r.issue_key): r for r in found}
    assert by_key[2, 20240101].mean_demand is None and by_key[2, 20240101].lost_qty is None
    assert (by_key[3, 20240101].mean_demand, by_key[3, 20240101].lost_qty) == (0.0, 0.0)
    for r in found:
        if r.shop_id == 1:
            chances = [math.exp(-r.mean_demand + k * math.log(r.mean_demand) - math.lgamma(k + 1)) for k in range(600)]
            expected = sum(k * c for k, c in enumerate(chances) if k >= r.sold) / sum(chances[r.sold:])
            assert r.lost_qty == pytest.approx(expected - r.sold, rel=1e-7, abs=1e-9)


def test_missed_sales_do_not_depend_on_repeats(spark, small_dir):
    issues = planning.Tables(spark, small_dir).shop_issues
    once = planning.estimate_missed_sales(issues).collect()
    twice = planning.estimate_missed_sales(issues.union(issues).repartition(3)).collect()
    assert sorted((r[:5] for r in once)) == sorted((r[:5] for r in twice)) and len(once) > 0
    assert all(r.lost_qty is None or r.lost_qty >= 0 for r in once)


@pytest.mark.parametrize("run", [0, 1, 4, 7, 30])
def test_no_split_of_a_print_run_costs_less(spark, run, monkeypatch):
    monkeypatch.setattr(allocation, "SHOP_PARTS", 2)
    c_u, c_o = 3.0, 1.0
    # Made-up demands of four shops; the second and the third are alike.
    shops = {11: [0, 1, 1, 4], 12: [2, 2, 3], 13: [2, 2, 3], 900: [-1, 0, 5]}
    rows = [(1, s, d, 1) for s, demands in shops.items() for d in demands]
    distribution = demand_distribution(spark.createDataFrame(rows, "title_id long, shop_id long, demand long, n_rows long"), ["title_id", "shop_id"])
    copies = allocation.wanted_copies(distribution, ["title_id", "shop_id"], c_u / (c_u + c_o))
    found = allocation.allocate(copies, spark.createDataFrame([(1, run)], "title_id long, run long"), ["title_id"])
    sent = {r.shop_id: r.quantity for r in found.collect()}
    assert sum(sent.values()) <= run

    def cost(quantities):
        return sum(sum(max(d - q, 0) * c_u + max(q - d, 0) * c_o for d in shops[s]) / len(shops[s]) for s, q in zip(shops, quantities))

    least = min(cost(split) for split in itertools.product(range(6), repeat=len(shops)) if sum(split) <= run)
    assert cost([sent.get(s, 0) for s in shops]) == pytest.approx(least)


def test_pilot_effect_is_what_the_trial_changed_beyond_the_season(spark):
    # Made up: every shop is sent 10 copies. Season: demand falls from 8 to 6 for all. The trial: its shops get 7 instead.
    rows = []
    for shop in (1, 2, 3, 4, 5):
        for day in (20240301, 20240305, 20240312, 20240314):
            during, listed = day >= 20240310, shop < 3
            supply, demand = 7 if during and listed else 10, 6 if during else 8
            rows.append((shop, day, supply, demand, 1.0 if day < 20240314 else None, 2))
    demand = spark.createDataFrame(rows, "shop_id long, issue_key int, supply long, demand long, lost_qty double, n_rows long")
    listing = spark.createDataFrame([("a", 1, "2024-03-10"), ("a", 2, "2024-03-10"), ("nobody", 99, "2024-03-10")],
                                    "cohort_name string, shop_id long, day string").selectExpr("cohort_name", "shop_id", "date(day) as test_start")
    found = {r.cohort_name: tuple(r[1:]) for r in effect_beyond_controls(demand, listing, 3.0, 1.0).collect()}
    assert found["a"] == (2.0, 1.0, 2.0, 4.0, -3.0)
    assert found["nobody"] == (None, None, 2.0, None, None)
