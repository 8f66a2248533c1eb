"""Policy jobs against their reference SQL on the sf0.01 tables."""

import pytest

from printstock.plans import policy as P
from printstock.plans import policy_sql as S
from tests.oracle import assert_same_rows

CASES = [
    (P.network_policy_query, S.NETWORK_POLICY_SQL),
    (P.demand_history_query, S.DEMAND_HISTORY_SQL),
    (P.demand_distribution_query, S.DEMAND_DISTRIBUTION_SQL),
    (P.branch_policy_query, S.BRANCH_POLICY_SQL),
    (P.wholesaler_policy_query, S.WHOLESALER_POLICY_SQL),
    (P.branch_weekday_policy_query, S.BRANCH_WEEKDAY_POLICY_SQL),
    (P.compare_scenarios_query, S.COMPARE_SCENARIOS_SQL),
    (P.scenario_totals_query, S.SCENARIO_TOTALS_SQL),
    (P.cohort_policy_query, S.COHORT_POLICY_SQL),
    (P.estimate_version_effect_query, S.ESTIMATE_VERSION_EFFECT_SQL),
    (P.scenario_ratios_query, S.SCENARIO_RATIOS_SQL),
    (P.scenario_policies_query, S.SCENARIO_POLICIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, query, sql):
    assert_same_rows(query(spark, mid_dir), mid_dir, sql)
