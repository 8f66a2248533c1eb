"""Reference SQL for the policy reviews (see ``common_sql``)."""

from printstock.plans.common_sql import (
    DEMAND_ROWS, NEWEST_ESTIMATES, SUPPLY_CHAIN_COSTS, cost_at, current_deliveries, quantile, running_counts,
)
from printstock.plans.costs_sql import NETWORK_POLICY_CTES

_G = "title_id, shop_id, weekday"

SCENARIO_BACKTEST_SQL = f"""WITH {current_deliveries("issue_key >= 20230701")},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{running_counts("demand_rows", _G)},
{SUPPLY_CHAIN_COSTS},
valid AS (SELECT scenario, c_u, c_o, c_u / (c_u + c_o) AS ratio FROM cost_scenarios WHERE c_u > 0 AND c_o >= 0),
policies AS (
  SELECT v.scenario, c.title_id, c.shop_id, c.weekday,
         CAST(min(c.demand) FILTER (WHERE c.demand IS NOT NULL AND c.n_le / c.n_all >= v.ratio) AS BIGINT) AS q
  FROM counted c CROSS JOIN valid v
  GROUP BY v.scenario, c.title_id, c.shop_id, c.weekday),
test_rows AS (SELECT * FROM demand_rows WHERE issue_key >= 20240101 AND issue_key < 20250101),
costed AS (
  SELECT v.scenario, v.c_u, v.c_o, v.ratio, t.supply, p.q,
         {cost_at("t.supply", "t.demand", "v.c_u", "v.c_o")} AS actual_cost,
         {cost_at("p.q", "t.demand", "v.c_u", "v.c_o")} AS policy_cost,
         {cost_at("p.q", "t.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")} AS reference_cost
  FROM test_rows t CROSS JOIN valid v
  LEFT JOIN policies p ON p.scenario = v.scenario AND p.title_id = t.title_id AND p.shop_id = t.shop_id
                      AND p.weekday = t.weekday)
SELECT scenario, c_u, c_o, ratio, count(*) AS rows, count(*) FILTER (WHERE q IS NULL) AS uncovered_rows,
       coalesce(sum(supply), 0) AS actual_copies, coalesce(sum(q), 0) AS policy_copies,
       coalesce(sum(actual_cost), 0) AS actual_cost, coalesce(sum(policy_cost), 0) AS policy_cost,
       coalesce(sum(actual_cost), 0) - coalesce(sum(policy_cost), 0) AS saving,
       coalesce(sum(reference_cost), 0) AS policy_cost_at_reference
FROM costed GROUP BY scenario, c_u, c_o, ratio"""

BACKTEST_BY_MONTH_SQL = f"""{NETWORK_POLICY_CTES},
costed AS (
  SELECT CAST(floor(r.issue_key / 100) AS INTEGER) AS issue_month, p.q_opt,
         {cost_at("r.supply", "r.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")} AS actual_cost,
         {cost_at("p.q_opt", "r.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")} AS policy_cost
  FROM demand_rows r
  LEFT JOIN policy p ON p.title_id = r.title_id AND p.shop_id = r.shop_id AND p.weekday = r.weekday
  WHERE r.issue_key >= 20240101 AND r.issue_key < 20250101)
SELECT issue_month, count(*) AS rows, count(*) FILTER (WHERE q_opt IS NULL) AS uncovered_rows,
       coalesce(sum(actual_cost), 0) AS actual_cost, coalesce(sum(policy_cost), 0) AS policy_cost,
       coalesce(sum(actual_cost), 0) - coalesce(sum(policy_cost), 0) AS saving
FROM costed GROUP BY issue_month"""

SERVICE_LEVEL_BY_BRANCH_SQL = f"""{NETWORK_POLICY_CTES},
past_counted AS (
  SELECT *, count(demand) OVER (PARTITION BY {_G} ORDER BY demand) AS n_le, count(*) OVER (PARTITION BY {_G}) AS n_all
  FROM demand_rows WHERE issue_key < 20240101),
past_policy AS (
  SELECT {_G}, {quantile("(SELECT ratio FROM costs)")} AS q_opt FROM past_counted GROUP BY {_G}),
test_rows AS (
  SELECT o.branch_id, r.weekday, r.supply, r.demand, p.q_opt
  FROM demand_rows r
  JOIN outlets o ON r.shop_id = o.shop_id AND o.branch_id IS NOT NULL
  LEFT JOIN past_policy p ON p.title_id = r.title_id AND p.shop_id = r.shop_id AND p.weekday = r.weekday
  WHERE r.issue_key >= 20240101 AND r.issue_key < 20250101)
SELECT branch_id, weekday, count(*) AS rows, (SELECT ratio FROM costs) AS target_ratio,
       avg(CASE WHEN supply >= demand THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE supply IS NOT NULL AND demand IS NOT NULL) AS actual_in_stock,
       avg(CASE WHEN q_opt >= demand THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE q_opt IS NOT NULL AND demand IS NOT NULL) AS policy_in_stock
FROM test_rows GROUP BY branch_id, weekday"""

PRINT_RUN_PLAN_SQL = f"""{NETWORK_POLICY_CTES},
planned AS (
  SELECT title_id, weekday, count(q_opt) AS shops, coalesce(sum(q_opt), 0) AS policy_copies
  FROM policy GROUP BY title_id, weekday),
per_issue AS (
  SELECT title_id, weekday, issue_key, sum(supply) AS supply FROM deliveries GROUP BY title_id, weekday, issue_key),
delivered AS (
  SELECT title_id, weekday, count(*) AS issues, avg(supply) AS mean_supply FROM per_issue GROUP BY title_id, weekday)
SELECT p.title_id, p.weekday, p.shops, CAST(p.policy_copies AS BIGINT) AS policy_copies, d.issues, d.mean_supply,
       CASE WHEN d.mean_supply <> 0 THEN (p.policy_copies - d.mean_supply) / d.mean_supply * 100 END AS change_pct
FROM planned p LEFT JOIN delivered d ON p.title_id = d.title_id AND p.weekday = d.weekday"""

DEMAND_WEEKDAY_PROFILE_SQL = f"""WITH {current_deliveries("issue_key >= 20230701")},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
per_day AS (
  SELECT shop_id, title_id, weekday, count(*) AS n_rows, sum(demand) AS demand, sum(supply) AS supply
  FROM demand_rows WHERE demand IS NOT NULL GROUP BY shop_id, title_id, weekday),
shares AS (
  SELECT shop_id, title_id, weekday, n_rows, CAST(demand AS BIGINT) AS demand, CAST(supply AS BIGINT) AS supply,
         CASE WHEN sum(demand) OVER w <> 0 THEN demand / sum(demand) OVER w END AS demand_share,
         CASE WHEN sum(supply) OVER w <> 0 THEN supply / sum(supply) OVER w END AS supply_share
  FROM per_day WINDOW w AS (PARTITION BY shop_id, title_id))
SELECT *, supply_share - demand_share AS share_gap FROM shares"""


def _policy_run(name: str, load_cut: str, estimate_cut: str) -> str:
    """CTEs ending in ``{name}_policy``: the network policy over the rows passing the cuts."""
    return f"""{name}_loads AS (
  SELECT *, row_number() OVER (
      PARTITION BY shop_id, title_id, issue_key
      ORDER BY loaded_at DESC, returned DESC NULLS LAST, supply DESC NULLS LAST,
               weekday DESC NULLS LAST, product_group DESC NULLS LAST) AS load_rank
  FROM shop_issues WHERE issue_key >= 20230701 AND {load_cut}),
{name}_deliveries AS (
  SELECT * FROM {name}_loads WHERE load_rank = 1 AND product_group = 7 AND weekday IS NOT NULL),
{name}_versions AS (SELECT * FROM lost_estimates WHERE {estimate_cut}),
{name}_newest AS (
  SELECT shop_id, title_id, issue_date, max(estimated_at) AS newest
  FROM {name}_versions GROUP BY shop_id, title_id, issue_date),
{name}_estimates AS (
  SELECT e.shop_id, e.title_id,
         CAST(year(e.issue_date) * 10000 + month(e.issue_date) * 100 + day(e.issue_date) AS INTEGER) AS issue_key,
         CASE WHEN isnan(e.lost_qty) THEN NULL ELSE e.lost_qty END AS lost_qty
  FROM {name}_versions e
  JOIN {name}_newest n ON e.shop_id = n.shop_id AND e.title_id = n.title_id
                      AND e.issue_date = n.issue_date AND e.estimated_at = n.newest),
{name}_demand AS (
  SELECT d.title_id, d.shop_id, d.weekday,
         CAST(round_even(d.supply - d.returned + coalesce(e.lost_qty, 0), 0) AS BIGINT) AS demand
  FROM {name}_deliveries d LEFT JOIN {name}_estimates e
    ON d.shop_id = e.shop_id AND d.title_id = e.title_id AND d.issue_key = e.issue_key),
{name}_counted AS (
  SELECT *, count(demand) OVER (PARTITION BY {_G} ORDER BY demand
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_le,
            count(*) OVER (PARTITION BY {_G}) AS n_all
  FROM {name}_demand),
{name}_policy AS (
  SELECT title_id, shop_id, weekday, {quantile("(SELECT ratio FROM costs)")} AS q
  FROM {name}_counted GROUP BY title_id, shop_id, weekday)"""


POLICY_CHANGE_LOG_SQL = f"""WITH {SUPPLY_CHAIN_COSTS},
cutoff AS (
  SELECT CAST(strptime(CAST(max(issue_key) AS VARCHAR), '%Y%m%d') - INTERVAL 28 DAY AS TIMESTAMPTZ) AS t
  FROM shop_issues),
{_policy_run("prev", "loaded_at <= (SELECT t FROM cutoff)", "estimated_at <= (SELECT t FROM cutoff)")},
{_policy_run("cur", "TRUE", "TRUE")}
SELECT coalesce(c.title_id, p.title_id) AS title_id, coalesce(c.shop_id, p.shop_id) AS shop_id,
       coalesce(c.weekday, p.weekday) AS weekday, p.q AS q_previous, c.q AS q_current, c.q - p.q AS change,
       CASE WHEN p.title_id IS NULL THEN 'new' WHEN c.title_id IS NULL THEN 'dropped' ELSE 'changed' END AS status
FROM prev_policy p FULL JOIN cur_policy c
  ON p.title_id = c.title_id AND p.shop_id = c.shop_id AND p.weekday = c.weekday
WHERE p.title_id IS NULL OR c.title_id IS NULL OR p.q IS DISTINCT FROM c.q"""
