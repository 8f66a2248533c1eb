"""Insight jobs against reference SQL and plain searches."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from printstock.operators import demand as dm
from printstock.operators.levels import stretches
from printstock.plans import insights, insights_sql, policy, simulation, simulation_sql
from printstock.schemas import LOST_ESTIMATES, SHOP_ISSUES
from tests.oracle import assert_same_rows
from tests.test_plans import planned

CASES = [
    (insights.title_substitution_query, insights_sql.TITLE_SUBSTITUTION_SQL),
    (insights.unusual_issue_days_query, insights_sql.UNUSUAL_ISSUE_DAYS_SQL),
    (simulation.simulate_weekly_planning_query, simulation_sql.SIMULATE_WEEKLY_PLANNING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(query(spark, tables), tables, sql)


@pytest.mark.parametrize("query", [insights.demand_levels_query])
def test_titles_of_other_groups_are_left_out_before_any_shuffle(spark, small_dir, query):
    assert planned(spark, query(spark, small_dir)).count("BroadcastHashJoin LeftSemi") >= 2


def test_demand_of_a_group_needs_only_its_titles(spark, monkeypatch):
    # Made up: title 1 left the group, title 2 came into it, title 3 was never in it, one title is missing; rows repeat.
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    later = day + dt.timedelta(days=1)
    issues = spark.createDataFrame([(9, title, 20240101, 1, group, 5, sent_back, at) for title, group, sent_back, at in (
        (1, 7, 0, day), (1, 5, 0, later), (2, 5, 1, day), (2, 7, 2, later), (2, 7, 2, later), (3, 5, 0, day), (3, None, 0, later), (None, 7, None, day))], SHOP_ISSUES)
    estimates = spark.createDataFrame([(9, title, day.date(), 2.0, at) for title in (1, 2, 2, 3, None) for at in (day, None)], LOST_ESTIMATES)
    want = sorted(map(str, dm.demand_rows(issues, estimates).collect()))
    fewer = dm.of_titles_in_group(issues, estimates)
    assert sorted(map(str, dm.demand_rows(*fewer).collect())) == want and len(want) == 2
    assert [{r.title_id for r in rows.collect()} for rows in fewer] == [{1, 2, None}] * 2
    monkeypatch.setattr(dm, "MOST_TITLES", 2)
    assert dm.of_titles_in_group(issues, estimates) == (issues, estimates)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=15))
def test_stretches_are_the_cheapest_of_all_cuts(demand):
    x = np.array(demand, dtype=float)
    n = len(x)
    if n < 8:
        assert stretches(x) == [0]
        return
    fee = np.mean(np.diff(x) ** 2) * np.log(n)
    cuts = []
    for k in range(n // 4):
        for inner in itertools.combinations(range(4, n - 3), k):
            parts = [x[a:b] for a, b in zip([0, *inner], [*inner, n])]
            if min(map(len, parts)) >= 4:
                cuts.append((sum(((p - p.mean()) ** 2).sum() + fee for p in parts), inner))
    least = min(c for c, _ in cuts)
    best = min((tuple(reversed(inner)) for c, inner in cuts if c <= least + 1e-9))
    assert tuple(reversed(stretches(x)[1:])) == best


def test_demand_levels_cover_every_day_once(spark, mid_dir):
    found = insights.demand_levels_query(spark, mid_dir).toPandas()
    groups = found.sort_values("level").groupby(["title_id", "shop_id", "weekday"])
    assert len(found) > len(groups) > 0
    for _, g in list(groups)[:300]:
        assert list(g.level) == list(range(1, len(g) + 1)) and (len(g) == 1 or g.days.min() >= 4)
        assert (g.first_issue <= g.last_issue).all() and (g.last_issue.to_numpy()[:-1] < g.first_issue.to_numpy()[1:]).all()


def test_confidence_against_drawn_histories(spark, mid_dir):
    ratio = 0.88
    found = insights.policy_confidence_query(spark, mid_dir).toPandas()
    quantities = policy.network_policy_query(spark, mid_dir).count()
    assert len(found) == quantities
    known = found.dropna(subset=["q_opt", "q_low", "q_high"])
    assert len(known) and (known.q_low <= known.q_opt).all() and (known.q_opt <= known.q_high).all()
    random = np.random.default_rng(3)
    demand = np.array([2, 3, 3, 5, 8, 8, 9, 12, 20, 21])  # made up
    least = int(np.ceil(ratio * len(demand)))
    draws = np.sort(random.choice(demand, (100_000, len(demand))), axis=1)[:, least - 1]
    for d in np.unique(demand):
        assert insights.chance_of_reaching(least, len(demand), int((demand <= d).sum())) == pytest.approx((draws <= d).mean(), abs=0.006)
