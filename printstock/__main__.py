"""Run one job over a folder of input tables and write its result.

    python -m printstock network_policy --tables /data/tables --out /data/out/network_policy

The output path must not exist yet.  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import sys

from printstock.plans import costs, ingestion, insights, pilot, planning, policy, prices, review, simulation, validation
from printstock.session import build_session

JOBS = {
    "network_policy": policy.network_policy_query,
    "demand_history": policy.demand_history_query,
    "demand_distribution": policy.demand_distribution_query,
    "branch_policy": policy.branch_policy_query,
    "wholesaler_policy": policy.wholesaler_policy_query,
    "branch_weekday_policy": policy.branch_weekday_policy_query,
    "compare_scenarios": policy.compare_scenarios_query,
    "scenario_totals": policy.scenario_totals_query,
    "cohort_policy": policy.cohort_policy_query,
    "estimate_version_effect": policy.estimate_version_effect_query,
    "scenario_ratios": policy.scenario_ratios_query,
    "rejected_scenarios": policy.rejected_scenarios_query,
    "scenario_policies": policy.scenario_policies_query,
    "approx_network_policy": policy.approx_network_policy_query,
    "policy_expected_cost": costs.policy_expected_cost_query,
    "cost_curve": costs.cost_curve_query,
    "cost_history": costs.cost_history_query,
    "backtest_policy": costs.backtest_policy_query,
    "backtest_by_branch": costs.backtest_by_branch_query,
    "scenario_backtest": review.scenario_backtest_query,
    "backtest_by_month": review.backtest_by_month_query,
    "service_level_by_branch": review.service_level_by_branch_query,
    "print_run_plan": review.print_run_plan_query,
    "demand_weekday_profile": review.demand_weekday_profile_query,
    "policy_change_log": review.policy_change_log_query,
    "shop_scorecard": pilot.shop_scorecard_query,
    "top_cost_shops": pilot.top_cost_shops_query,
    "pilot_candidates": pilot.pilot_candidates_query,
    "worst_shops_per_branch": pilot.worst_shops_per_branch_query,
    "compare_periods": pilot.compare_periods_query,
    "plan_pilot": pilot.plan_pilot_query,
    "evaluate_pilot": pilot.evaluate_pilot_query,
    "sold_out_by_shop": pilot.sold_out_by_shop_query,
    "shop_timelines": pilot.shop_timelines_query,
    "pilot_effect_vs_controls": pilot.pilot_effect_vs_controls_query,
    "estimate_missed_sales": planning.estimate_missed_sales_query,
    "allocate_print_run": planning.allocate_print_run_query,
    "tune_history_window": planning.tune_history_window_query,
    "forecast_order_quantities": planning.forecast_order_quantities_query,
    "period_policies": planning.period_policies_query,
    "simulate_weekly_planning": simulation.simulate_weekly_planning_query,
    "title_substitution": insights.title_substitution_query,
    "unusual_issue_days": insights.unusual_issue_days_query,
    "demand_levels": insights.demand_levels_query,
    "policy_confidence": insights.policy_confidence_query,
    "unmatched_shops": validation.unmatched_shops_query,
    "impute_ticket_prices": prices.impute_ticket_prices_query,
    "sample_ticket_prices": prices.sample_ticket_prices_query,
    "price_model": prices.price_model_query,
    "price_density": prices.price_density_query,
    "posterior_joint_density": prices.posterior_joint_density_query,
    "posterior_marginals": prices.posterior_marginals_query,
    "posterior_draws": prices.posterior_draws_query,
    "posterior_predictive": prices.posterior_predictive_query,
    "predictive_density_check": prices.predictive_density_check_query,
    "predictive_mean_check": prices.predictive_mean_check_query,
    "ingest_shop_issues": ingestion.ingest_shop_issues_query,
    "ingest_lost_estimates": ingestion.ingest_lost_estimates_query,
    "stream_latest_estimates": ingestion.stream_latest_estimates_query,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="printstock", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job to run")
    parser.add_argument("--tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="output folder (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
