"""Jobs that write tables: the policy, the partitioned demand history and the shop report."""

import os
import tempfile

from printstock.plans import policy, validation


def test_policy_and_history_tables(spark, small_dir):
    out = tempfile.mkdtemp(prefix="printstock-test-")
    written = policy.run_network_policy(spark, small_dir, f"{out}/policy")
    assert sorted(written.collect()) == sorted(policy.network_policy_query(spark, small_dir).collect())
    hist = policy.run_demand_history(spark, small_dir, f"{out}/history")
    months = [d for d in os.listdir(f"{out}/history") if d.startswith("issue_month=")]
    assert months and hist.count() == policy.demand_history_query(spark, small_dir).count()


def test_unmatched_shop_report(spark, small_dir):
    out = tempfile.mkdtemp(prefix="printstock-test-") + "/report"
    report = validation.write_unmatched_shops_report(spark, small_dir, out)
    assert sorted(report.collect()) == sorted(validation.unmatched_shops_query(spark, small_dir).collect())


def test_command_line_runner_writes_a_job(spark, small_dir):
    from printstock.__main__ import JOBS, main
    from printstock.plans import review

    out = tempfile.mkdtemp(prefix="printstock-test-") + "/plan"
    assert main(["print_run_plan", "--tables", small_dir, "--out", out]) == 0
    want = review.print_run_plan_query(spark, small_dir)
    assert sorted(spark.read.parquet(out).select(*want.columns).collect()) == sorted(want.collect())
    assert {"scenario_backtest", "policy_change_log", "network_policy"} <= set(JOBS)
