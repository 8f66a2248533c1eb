"""Quantities of many planning dates at once, against a plain search; and the number of tasks."""

import datetime as dt
import random

from printstock.operators import replay as rp
from printstock.operators.scenarios import Scenario
from printstock.plans import simulation
from printstock.schemas import LOST_ESTIMATES, SHOP_ISSUES
from printstock.sources.tables import Tables
from tests.test_plans import exchanges, planned

COLUMNS = "title_id long, shop_id long, demand long, n_rows long, since int, upto int, plan int"


def test_quantities_of_all_dates_equal_a_plain_search(spark):
    random.seed(5)
    rows = []  # made up
    for title in range(40):
        for _ in range(random.randrange(1, 30)):
            since = random.randrange(6)
            rows.append((title // 3, title, random.choice([None, 0, 1, 2, 5, 5, 9]), random.randrange(1, 4), since, random.randrange(since, 8), random.choice([None, *range(7)])))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")  # groups go on in the next batch
    try:
        df = spark.createDataFrame(rows, COLUMNS).repartition(3, "title_id", "shop_id")
        found = rp.planned(df, ["title_id", "shop_id"], {"q": "upto"}, 0.6).collect()
    finally:
        spark.conf.set(key, before)

    def quantity(row):
        past = [r for r in rows if r[:2] == row[:2] and r[4] <= row[6] < r[5]]
        total = sum(r[3] for r in past)
        return min((r[2] for r in past if r[2] is not None
                    and sum(o[3] for o in past if o[2] is not None and o[2] <= r[2]) / total >= 0.6), default=None)

    def ordered(x):
        return sorted(x, key=str)

    assert ordered(tuple(r) for r in found) == ordered((*r, quantity(r)) for r in rows if r[6] is not None)


def test_more_rows_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(rp, "ROWS_PER_TASK", 10)
    assert rp.deal_by_group(spark.range(1000), ["id"]).rdd.getNumPartitions() == 100


def made_up_history(spark):
    """Two deliveries, one without a title, and versions of estimates: repeated, tied, undated, without a title."""
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    days = dt.timedelta(days=1)
    issues = [(1, 2, 20231225, 1, 7, 10, 4, day - 6 * days)] * 2 + [(1, None, 20231226, 2, 7, 5, 0, day + 8 * days)]
    estimates = [(1, 2, dt.date(2023, 12, 25), *v) for v in (
        (2.0, day + 2 * days), (2.0, day + 2 * days), (None, day + 2 * days), (1.0, day + 9 * days), (99.0, None))]
    estimates.append((1, None, dt.date(2023, 12, 26), 3.0, day))
    return spark.createDataFrame(issues, SHOP_ISSUES), spark.createDataFrame(estimates, LOST_ESTIMATES)


def test_what_was_known_on_each_planning_day(spark):
    known = simulation.known_demand(*made_up_history(spark), dt.date(2024, 1, 1), 3)
    found = known.select("title_id", "lost_qty", "demand", "n_rows", "since", "upto", "last").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (2, None, 6, 1, 0, 1, False), (2, 2.0, 8, 2, 1, 2, False), (2, None, 6, 1, 1, 2, False), (2, 1.0, 7, 1, 2, 3, True),
        (None, None, 5, 1, 2, 3, True)], key=str)


def test_a_replay_shuffles_each_table_twice(spark, small_dir):
    tables = Tables(spark, small_dir)
    plan = planned(spark, simulation.known_demand(tables.shop_issues, tables.lost_estimates, dt.date(2024, 1, 1), 53))
    # To collapse copies, and to bring the versions of a key together.
    assert len(exchanges(plan)) == 4 and plan.count("ReadSchema") == 2


def test_a_replay_needs_only_titles_of_its_group(spark, monkeypatch):
    issues, estimates = made_up_history(spark)
    other = issues.where("title_id = 2").selectExpr("shop_id", "3L title_id", "issue_key", "weekday", "5 product_group", "supply", "returned", "loaded_at")
    known, seen = simulation.known_demand, []

    def looked_at(shop_issues, *rest):
        seen.extend(r.title_id for r in shop_issues.collect())
        return known(shop_issues, *rest)

    monkeypatch.setattr(simulation, "known_demand", looked_at)
    simulation.simulate_weekly_planning(issues.unionByName(other), estimates, Scenario("made up", 7.0, 1.0))
    assert set(seen) == {2, None}
