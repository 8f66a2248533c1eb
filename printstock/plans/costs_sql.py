"""Reference SQL for the cost jobs (see ``common_sql``)."""

from printstock.plans.common_sql import (
    ALL_ESTIMATES, DEMAND_ROWS, NEWEST_ESTIMATES, SUPPLY_CHAIN_COSTS, cost_at, current_deliveries, quantile,
    running_counts,
)

_G = "title_id, shop_id, weekday"

# The network policy as CTEs (``deliveries``, ``demand_rows``, ``costs``, ``policy``), for further CTEs to follow.
NETWORK_POLICY_CTES = f"""WITH {current_deliveries("issue_key >= 20230701")},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{running_counts("demand_rows", _G)},
{SUPPLY_CHAIN_COSTS},
policy AS (
  SELECT title_id, shop_id, weekday, {quantile("(SELECT ratio FROM costs)")} AS q_opt
  FROM counted GROUP BY title_id, shop_id, weekday)"""

POLICY_EXPECTED_COST_SQL = f"""{NETWORK_POLICY_CTES}
SELECT p.title_id, p.shop_id, p.weekday, p.q_opt, count(r.demand) AS n_obs,
       CASE WHEN p.q_opt IS NOT NULL THEN
         (SELECT c_u FROM costs) * avg(greatest(r.demand - p.q_opt, 0)) FILTER (WHERE r.demand IS NOT NULL)
         + (SELECT c_o FROM costs) * avg(greatest(p.q_opt - r.demand, 0)) FILTER (WHERE r.demand IS NOT NULL)
         END AS expected_cost
FROM policy p JOIN demand_rows r USING (title_id, shop_id, weekday)
GROUP BY p.title_id, p.shop_id, p.weekday, p.q_opt"""

COST_CURVE_SQL = f"""WITH {current_deliveries("issue_key >= 20230701")},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{SUPPLY_CHAIN_COSTS},
known AS (SELECT * FROM demand_rows WHERE demand IS NOT NULL),
ranges AS (SELECT title_id, shop_id, weekday, min(demand) AS lo, max(demand) AS hi
           FROM known GROUP BY title_id, shop_id, weekday),
grid AS (SELECT title_id, shop_id, weekday, unnest(range(lo, hi + 1)) AS q FROM ranges)
SELECT g.title_id, g.shop_id, g.weekday, CAST(g.q AS BIGINT) AS q,
       (SELECT c_u FROM costs) * avg(greatest(k.demand - g.q, 0))
       + (SELECT c_o FROM costs) * avg(greatest(g.q - k.demand, 0)) AS expected_cost
FROM grid g JOIN known k USING (title_id, shop_id, weekday)
GROUP BY g.title_id, g.shop_id, g.weekday, g.q"""

COST_HISTORY_SQL = f"""{NETWORK_POLICY_CTES}
SELECT r.shop_id, r.title_id, r.issue_key, r.weekday, r.supply, r.demand, p.q_opt,
       {cost_at("r.supply", "r.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")} AS actual_cost,
       {cost_at("p.q_opt", "r.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")} AS policy_cost
FROM demand_rows r LEFT JOIN policy p USING (title_id, shop_id, weekday)"""

BACKTEST_POLICY_SQL = f"""{NETWORK_POLICY_CTES},
all_versions AS (
  SELECT shop_id, title_id,
         CAST(year(issue_date) * 10000 + month(issue_date) * 100 + day(issue_date) AS INTEGER) AS issue_key,
         CASE WHEN isnan(lost_qty) THEN NULL ELSE lost_qty END AS lost_qty
  FROM lost_estimates),
test_rows AS (
  SELECT d.title_id, d.shop_id, d.weekday, d.supply,
         CAST(round_even(d.supply - d.returned + coalesce(e.lost_qty, 0), 0) AS BIGINT) AS demand
  FROM deliveries d LEFT JOIN all_versions e
    ON d.shop_id = e.shop_id AND d.title_id = e.title_id AND d.issue_key = e.issue_key
  WHERE d.issue_key >= 20240101 AND d.issue_key < 20250101),
costed AS (
  SELECT t.*, p.q_opt,
         {cost_at("t.supply", "t.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")} AS actual_cost,
         {cost_at("p.q_opt", "t.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")} AS policy_cost
  FROM test_rows t LEFT JOIN policy p USING (title_id, shop_id, weekday))
SELECT count(*) AS rows, count(*) FILTER (WHERE q_opt IS NULL) AS uncovered_rows,
       coalesce(sum(actual_cost), 0) AS actual_cost, coalesce(sum(policy_cost), 0) AS policy_cost
FROM costed"""

BACKTEST_BY_BRANCH_SQL = f"""{NETWORK_POLICY_CTES},
costed AS (
  SELECT o.branch_id, r.weekday, p.q_opt,
         {cost_at("r.supply", "r.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")} AS actual_cost,
         {cost_at("p.q_opt", "r.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")} AS policy_cost
  FROM demand_rows r
  JOIN outlets o ON r.shop_id = o.shop_id AND o.branch_id IS NOT NULL
  LEFT JOIN policy p ON p.title_id = r.title_id AND p.shop_id = r.shop_id AND p.weekday = r.weekday
  WHERE r.issue_key >= 20240101 AND r.issue_key < 20250101)
SELECT branch_id, weekday, count(*) AS rows, count(*) FILTER (WHERE q_opt IS NULL) AS uncovered_rows,
       coalesce(sum(actual_cost), 0) AS actual_cost, coalesce(sum(policy_cost), 0) AS policy_cost
FROM costed GROUP BY branch_id, weekday"""
