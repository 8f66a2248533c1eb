"""Cost jobs against their reference SQL on the sf0.01 tables."""

import pytest

from printstock.plans import costs as C
from printstock.plans import costs_sql as S
from tests.oracle import assert_same_rows

CASES = [
    (C.policy_expected_cost_query, S.POLICY_EXPECTED_COST_SQL),
    (C.cost_curve_query, S.COST_CURVE_SQL),
    (C.cost_history_query, S.COST_HISTORY_SQL),
    (C.backtest_policy_query, S.BACKTEST_POLICY_SQL),
    (C.backtest_by_branch_query, S.BACKTEST_BY_BRANCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, query, sql):
    assert_same_rows(query(spark, mid_dir), mid_dir, sql)
