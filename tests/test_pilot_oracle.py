"""Pilot jobs against their reference SQL on the sf0.01 tables."""

import pytest

from printstock.plans import pilot as P
from printstock.plans import pilot_sql as S
from printstock.plans import validation as V
from tests.oracle import assert_same_rows

CASES = [
    (P.shop_scorecard_query, S.SHOP_SCORECARD_SQL),
    (P.top_cost_shops_query, S.TOP_COST_SHOPS_SQL),
    (P.pilot_candidates_query, S.PILOT_CANDIDATES_SQL),
    (P.worst_shops_per_branch_query, S.WORST_SHOPS_PER_BRANCH_SQL),
    (P.compare_periods_query, S.COMPARE_PERIODS_SQL),
    (P.evaluate_pilot_query, S.EVALUATE_PILOT_SQL),
    (P.sold_out_by_shop_query, S.SOLD_OUT_BY_SHOP_SQL),
    (P.pilot_effect_vs_controls_query, S.PILOT_EFFECT_VS_CONTROLS_SQL),
    (V.unmatched_shops_query, S.UNMATCHED_SHOPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, query, sql):
    assert_same_rows(query(spark, mid_dir), mid_dir, sql)


def test_timelines_match_reference_sql(spark, mid_dir):
    # Tied rows are identical in every output column, so comparing the whole
    # rows (with seq) checks both the numbering and the content.
    assert_same_rows(P.shop_timelines_query(spark, mid_dir), mid_dir, S.SHOP_TIMELINES_SQL)
