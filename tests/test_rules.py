"""Hand-worked cases for the model's rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from printstock.functions.newsvendor import critical_ratio, integer_demand, mismatch_cost
from printstock.functions.periods import comparison_windows
from printstock.operators import costs as co
from printstock.operators import demand as dm
from printstock.operators import deliveries as dl
from printstock.operators import estimates as es
from printstock.operators import pilot as pl
from printstock.operators import quantile as qt
from printstock.schemas import LOST_ESTIMATES, SHOP_ISSUES

TS = dt.datetime(2023, 6, 1)


def issues(spark, rows):
    full = [(1, 10, k, 1, 7, s, r, TS) for k, s, r in rows]
    return spark.createDataFrame(full, SHOP_ISSUES)


def q_of(spark, values, ratio):
    df = spark.createDataFrame([(1, v) for v in values], "g int, demand long").withColumn("n_rows", F.lit(1))
    rows = qt.optimal_quantity(df, ["g"], ratio).collect()
    return rows[0].q_opt if rows else "no group"


def test_half_even_rounding_and_truncation(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-2.5,), (2.7,), (-2.7,)], "x double")
    got = df.select(integer_demand("x").alias("r"), integer_demand("x", False).alias("t")).collect()
    assert [r.r for r in got] == [0, 2, 2, -2, 3, -3]
    assert [r.t for r in got][4:] == [2, -2]


def test_quantile_is_exact_at_ties(spark):
    assert q_of(spark, list(range(1, 11)), 0.8) == 8
    assert q_of(spark, list(range(1, 26)), 0.28) == 7


def test_null_demand_counts_in_the_total_only(spark):
    assert q_of(spark, [1, 2, 3, None], 0.6) == 3
    assert q_of(spark, [1, 2, 3, None], 0.8) is None
    assert q_of(spark, [1, 2, 3], 1.2) is None
    assert q_of(spark, [None, None], 0.5) is None


def test_quantile_properties(spark):
    base = [4, 9, 9, 1, 7, 3, 3, 12, 5]
    q = q_of(spark, base, 0.7)
    assert q in base
    assert q_of(spark, [v + 5 for v in base], 0.7) == q + 5
    assert q_of(spark, base, 0.5) <= q <= q_of(spark, base, 0.9)


def test_quantile_minimises_expected_cost(spark):
    values = [3, 8, 8, 2, 6, 11, 5, 5, 7, 9, 4]
    c_u, c_o = 3.0, 1.0
    q = q_of(spark, values, critical_ratio(c_u, c_o))

    def cost(x):
        return sum(c_u * max(v - x, 0) + c_o * max(x - v, 0) for v in values) / len(values)
    assert cost(q) == min(cost(x) for x in range(0, 15))


def test_critical_ratio_guards():
    with pytest.raises(ValueError):
        critical_ratio(0, 1)
    with pytest.raises(ValueError):
        critical_ratio(1, -1)
    assert critical_ratio(1, 0) == 1.0


def test_hand_worked_pipeline(spark):
    """One shop, one title, five Mondays; c_u = 3, c_o = 1, test start 20230515."""
    si = issues(spark, [(20230501, 10, 0), (20230508, 10, 4), (20230515, 12, 3), (20230522, 12, 0), (20230529, 12, 1)])
    le = spark.createDataFrame([
        (1, 10, dt.date(2023, 5, 1), 5.0, dt.datetime(2023, 5, 2)),
        (1, 10, dt.date(2023, 5, 1), 2.5, dt.datetime(2023, 5, 3)),
        (1, 10, dt.date(2023, 5, 22), 1.5, dt.datetime(2023, 5, 23))], LOST_ESTIMATES)
    latest = dm.demand_rows(si, le, 7)
    assert sorted(r.demand for r in latest.collect()) == [6, 9, 11, 12, 14]
    by = ["title_id", "shop_id", "weekday"]
    assert qt.optimal_quantity(latest, by, 0.75).first().q_opt == 12
    every = dm.demand_rows(si, le, 7, versions="all")
    assert qt.optimal_quantity(every, by, 0.75).first().q_opt == 14
    counts = latest.groupBy(*by, "demand").agg(F.sum("n_rows").alias("n_obs"))
    curve = {r.q: r.expected_cost for r in co.cost_curve(counts, by, 3.0, 1.0).collect()}
    assert curve[11] == pytest.approx(3.8) and curve[12] == pytest.approx(3.2) and curve[13] == pytest.approx(3.4)
    listing = spark.createDataFrame([("c", 1, dt.date(2023, 5, 15))], "cohort_name string, shop_id long, test_start date")
    rows = pl.with_phase(pl.listed_rows(latest, listing))
    assert pl.horizons(rows).first().horizon == 20230522
    k = pl.phase_kpis(rows, ["cohort_name"], 3.0, 1.0).first()
    assert (k.before_sold_out_pct, k.during_sold_out_pct) == (50.0, 50.0)
    assert (k.before_mean_cost, k.during_mean_cost) == (pytest.approx(5.0), pytest.approx(4.5))
    assert k.cost_change_pct == pytest.approx(-10.0)


def test_mismatch_cost_keeps_nulls(spark):
    df = spark.createDataFrame([(5, 3), (None, 3), (5, None), (2, 3)], "q long, d long")
    got = [r.c for r in df.select(mismatch_cost("q", "d", 3.0, 1.0).alias("c")).collect()]
    assert got == [2.0, None, None, 3.0]


def test_current_version_rules(spark):
    later = TS + dt.timedelta(days=1)
    rows = [(1, 10, 20230501, 1, 7, 10, 2, TS), (1, 10, 20230501, 1, 7, 10, 3, later),
            (1, 10, 20230501, 1, 7, 11, None, later), (1, 10, 20230501, 1, 7, 10, 3, later)]
    # At the latest load the larger returned wins over a NULL one.
    got = dl.current_deliveries(spark.createDataFrame(rows, SHOP_ISSUES)).collect()
    assert len(got) == 1 and got[0].returned == 3 and got[0].supply == 10


def test_tied_and_undated_estimates(spark):
    le = spark.createDataFrame([
        (1, 10, dt.date(2023, 5, 1), 1.0, TS), (1, 10, dt.date(2023, 5, 1), 2.0, TS),
        (1, 10, dt.date(2023, 5, 1), 2.0, TS), (1, 10, dt.date(2023, 5, 8), 4.0, None),
        (1, 10, dt.date(2023, 5, 15), float("nan"), TS)], LOST_ESTIMATES)
    latest = {(r.issue_key, r.lost_qty): r.n_versions for r in es.latest_estimates(le).collect()}
    assert latest == {(20230501, 1.0): 1, (20230501, 2.0): 2, (20230515, None): 1}
    every = {(r.issue_key, r.lost_qty): r.n_versions for r in es.all_estimates(le).collect()}
    assert every[(20230508, 4.0)] == 1


def test_expanded_rows_follow_weights(spark):
    si = issues(spark, [(20230501, 10, 0)])
    le = spark.createDataFrame([(1, 10, dt.date(2023, 5, 1), 1.0, TS)] * 3, LOST_ESTIMATES)
    rows = dm.expand_rows(dm.demand_rows(si, le, 7)).collect()
    assert len(rows) == 3 and {r.demand for r in rows} == {11}


def test_overlapping_comparison_periods():
    assert comparison_windows(20220101, 20230201, 20230313) == ((20220101, 20230201), (20220210, 20230313))


def test_eligibility_is_strict(spark):
    card = spark.createDataFrame([(1, 1.0, 30, 20240301), (2, 1.0, 31, 20240301), (3, 1.0, 31, 20240101)],
                                 "shop_id long, mean_cost double, supply_rows long, last_issue int")
    assert [r.shop_id for r in pl.eligible(card).collect()] == [2]


def test_top_k_ties_break_on_shop(spark):
    card = spark.createDataFrame([(3, 2.0), (1, 2.0), (2, None), (4, 5.0)], "shop_id long, mean_cost double")
    top = pl.top_cost_shops(card, 3).orderBy("rank").collect()
    assert [(r.shop_id, r.rank) for r in top] == [(4, 1), (1, 2), (3, 3)]


def test_repartitioning_changes_nothing(spark, mid_dir):
    from printstock.plans import policy
    si = spark.read.parquet(f"{mid_dir}/shop_issues.parquet")
    le = spark.read.parquet(f"{mid_dir}/lost_estimates.parquet")
    a = sorted(policy.network_policy(si, le, 0.88).collect())
    b = sorted(policy.network_policy(si.repartition(13), le.repartition(5), 0.88).collect())
    assert a == b


def test_single_series_variant(spark):
    def q(values, ratio, by=("g",)):
        df = spark.createDataFrame([(1, v) for v in values], "g int, demand long").withColumn("n_rows", F.lit(1))
        rows = qt.optimal_quantity(df, list(by), ratio, nulls="error").collect()
        return rows[0].q_opt if rows else "no group"
    assert q([1, 2, 3], 1.2) == 3
    assert q([1, 2, 3], 0.5) == 2
    empty = spark.createDataFrame([], "demand long").withColumn("n_rows", F.lit(1))
    assert qt.optimal_quantity(empty, [], 0.5, nulls="error").first().q_opt == 0
    assert qt.optimal_quantity(empty, [], 0.5).first().q_opt is None
    with pytest.raises(Exception):
        q([1, None, 3], 0.5)


def test_weighted_rows_expand_exactly_and_heavy_rows_are_cut(spark):
    df = spark.createDataFrame([(1, 1), (2, 7), (3, 3), (4, 10), (5, 25_003)], "k int, n_rows long")
    small = dm.expand_weighted(df, chunk=3).groupBy("k").count()
    assert sorted(tuple(r) for r in small.collect()) == [(1, 1), (2, 7), (3, 3), (4, 10), (5, 25_003)]
    assert dm.expand_rows(df).count() == 1 + 7 + 3 + 10 + 25_003
    assert "n_rows" not in dm.expand_rows(df).columns
