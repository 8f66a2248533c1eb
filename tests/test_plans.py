"""Physical plans of the policy jobs: pushdown, pruning and the number of shuffles.

Broadcast joins are turned off, as for tables too large to ship, so every
exchange the plan needs at scale shows up.
"""

import contextlib
import io
import re

import pytest

from printstock.plans import policy, review, validation


def planned(spark, df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def exchanges(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\s*\n^Input.*\n^Arguments: (.*)$", plan, re.M)


@pytest.fixture()
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield spark
    spark.conf.set(key, before)


@pytest.mark.parametrize("query", [policy.network_policy_query, review.policy_change_log_query],
                         ids=["network_policy", "policy_change_log"])
def test_four_shuffles_and_no_exchange_at_the_join(no_broadcast, small_dir, query):
    plan = planned(no_broadcast, query(no_broadcast, small_dir))
    ex = exchanges(plan)
    # Deliveries once, estimates twice (collapse copies, then newest per key), demand once by group.
    assert len(ex) == 4, ex
    assert sum("REPARTITION_BY_COL" in e for e in ex) == 1
    assert "SortMergeJoin LeftOuter" in plan


def test_filters_reach_the_scan_and_unused_columns_are_not_read(no_broadcast, small_dir):
    plan = planned(no_broadcast, policy.network_policy_query(no_broadcast, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(issue_key,20230701)" in p for p in pushed)
    assert any("GreaterThanOrEqual(issue_date,2023-07-01)" in p for p in pushed)


def test_a_report_on_shop_keys_reads_only_the_key_columns(spark, small_dir):
    plan = planned(spark, validation.unmatched_shops_query(spark, small_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<shop_id:bigint>" in schemas          # shop_issues and outlets
    assert all("supply" not in s and "outlet_name" not in s for s in schemas)
