"""Policy reviews: reference SQL on the sf0.01 and odd tables, and hand-worked change logs."""

import datetime as dt
import os

import pytest

from printstock.plans import review, review_sql
from printstock.schemas import LOST_ESTIMATES, SHOP_ISSUES
from tests.oracle import assert_same_rows

CASES = [
    (review.scenario_backtest_query, review_sql.SCENARIO_BACKTEST_SQL),
    (review.backtest_by_month_query, review_sql.BACKTEST_BY_MONTH_SQL),
    (review.service_level_by_branch_query, review_sql.SERVICE_LEVEL_BY_BRANCH_SQL),
    (review.print_run_plan_query, review_sql.PRINT_RUN_PLAN_SQL),
    (review.demand_weekday_profile_query, review_sql.DEMAND_WEEKDAY_PROFILE_SQL),
    (review.policy_change_log_query, review_sql.POLICY_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, query, sql):
    assert_same_rows(query(spark, mid_dir), mid_dir, sql, rel=1e-6)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, query, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(query(spark, odd), odd, sql, rel=1e-6)


T0 = dt.datetime(2024, 1, 1)
CUT = dt.datetime(2024, 2, 1)
LATE = dt.datetime(2024, 3, 1)


def _micros(t):
    return int((t - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000


def test_change_log_statuses(spark):
    # shop 1: a late correction raises its demand -> changed
    # shop 2: first delivered after the cut-off -> new
    # shop 3: a correction moves its only record to another product group -> dropped
    # shop 4: repeated identical loads before and after the cut-off -> no row
    # shop 5: a newer estimate after the cut-off lifts demand -> changed; the undated one never counts
    rows = [
        (1, 10, 20240101, 1, 7, 5, 1, T0), (1, 10, 20240101, 1, 7, 9, 0, LATE),
        (2, 10, 20240101, 1, 7, 3, 0, LATE),
        (3, 10, 20240101, 1, 7, 4, 0, T0), (3, 10, 20240101, 1, 5, 4, 0, LATE),
        (4, 10, 20240101, 1, 7, 6, 2, T0), (4, 10, 20240101, 1, 7, 6, 2, T0), (4, 10, 20240101, 1, 7, 6, 2, LATE),
        (5, 10, 20240101, 1, 7, 2, 0, T0),
    ]
    issues = spark.createDataFrame(rows, SHOP_ISSUES)
    estimates = spark.createDataFrame([
        (5, 10, dt.date(2024, 1, 1), 1.0, T0), (5, 10, dt.date(2024, 1, 1), 4.0, LATE),
        (5, 10, dt.date(2024, 1, 1), 9.0, None),
    ], LOST_ESTIMATES)
    got = {r.shop_id: r for r in review.policy_change_log(issues, estimates, 0.5, _micros(CUT)).collect()}
    assert set(got) == {1, 2, 3, 5}
    assert (got[1].q_previous, got[1].q_current, got[1].change, got[1].status) == (4, 9, 5, "changed")
    assert (got[2].q_previous, got[2].q_current, got[2].status) == (None, 3, "new")
    assert (got[3].q_previous, got[3].q_current, got[3].status) == (4, None, "dropped")
    assert (got[5].q_previous, got[5].q_current, got[5].change, got[5].status) == (3, 6, 3, "changed")


def test_scenario_backtest_prices_every_scenario_once(spark):
    # The history runs on into the test year, as in the network policy.
    hist = [(1, 10, 20230703 + 7 * i, 1, 7, 5, r, T0) for i, r in enumerate([0, 1, 2, 3])]
    test = [(1, 10, 20240101, 1, 7, 5, 1, T0), (2, 10, 20240101, 1, 7, 4, 0, T0),
            (3, 10, 20240101, 1, 7, 4, None, T0)]
    issues = spark.createDataFrame(hist + test, SHOP_ISSUES)
    estimates = spark.createDataFrame([], LOST_ESTIMATES)
    scenarios = spark.createDataFrame([("a", 1.0, 1.0), ("b", 3.0, 1.0), ("bad", 0.0, 1.0), ("supply_chain", 1.0, 3.0)],
                                      "scenario string, c_u double, c_o double")
    got = {r.scenario: r for r in review.scenario_backtest(issues, estimates, scenarios).collect()}
    assert set(got) == {"a", "b", "supply_chain"}
    # Shop 1's demand is 5, 4, 3, 2 and 4: quantity 4 at ratios 0.5 and 0.75, 3 at 0.25.
    # Shop 2 always gets 4; shop 3 has no known demand, so no quantity.
    for r in got.values():
        assert (r.rows, r.uncovered_rows, r.actual_copies) == (3, 1, 13)
    assert [got[s].policy_copies for s in ("a", "b", "supply_chain")] == [8, 8, 7]
    assert got["a"].actual_cost == pytest.approx(1.0) and got["a"].policy_cost == pytest.approx(0.0)
    assert got["supply_chain"].actual_cost == pytest.approx(3.0)
    assert got["supply_chain"].policy_cost == pytest.approx(1.0)
    assert got["supply_chain"].saving == pytest.approx(2.0)
    assert got["supply_chain"].policy_cost_at_reference == pytest.approx(1.0)
    assert got["b"].policy_cost_at_reference == pytest.approx(0.0)


def test_in_stock_share_weights_rows_and_skips_unknowns(spark):
    df = spark.createDataFrame([(5, 4, 1), (3, 4, 2), (None, 4, 7), (4, None, 9), (4, 4, 1)],
                               "q long, demand long, n_rows long")
    got = df.agg(review.in_stock_share("q").alias("s")).collect()[0].s
    assert got == pytest.approx(2 / 4)      # covered weights 1 + 1 of known weights 1 + 2 + 1
