"""Reference SQL for the policy jobs (see ``common_sql``)."""

from printstock.plans.common_sql import (
    ALL_ESTIMATES, DEMAND_ROWS, NEWEST_ESTIMATES, SUPPLY_CHAIN_COSTS, current_deliveries, quantile,
    running_counts,
)

_G = "title_id, shop_id, weekday"

NETWORK_POLICY_SQL = f"""WITH {current_deliveries("issue_key >= 20230701")},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{running_counts("demand_rows", _G)},
{SUPPLY_CHAIN_COSTS}
SELECT title_id, shop_id, weekday, {quantile("(SELECT ratio FROM costs)")} AS q_opt
FROM counted GROUP BY title_id, shop_id, weekday"""

DEMAND_HISTORY_SQL = f"""WITH {current_deliveries()},
{NEWEST_ESTIMATES},
{DEMAND_ROWS}
SELECT shop_id, title_id, issue_key, weekday, supply, returned, sold, lost_qty, demand FROM demand_rows"""

DEMAND_DISTRIBUTION_SQL = f"""WITH {current_deliveries("issue_key >= 20230701")},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{running_counts("demand_rows", _G)}
SELECT title_id, shop_id, weekday, demand, count(*) AS n_obs,
       count(*) / max(n_all) AS pmf, max(n_le) / max(n_all) AS cdf
FROM counted WHERE demand IS NOT NULL
GROUP BY title_id, shop_id, weekday, demand"""

BRANCH_POLICY_SQL = f"""WITH {current_deliveries("issue_key >= 20230701")},
{ALL_ESTIMATES},
{DEMAND_ROWS},
scoped AS (
  SELECT o.branch_id, r.* FROM demand_rows r JOIN outlets o ON r.shop_id = o.shop_id
  WHERE o.branch_id IS NOT NULL),
{running_counts("scoped", "branch_id, " + _G)},
{SUPPLY_CHAIN_COSTS}
SELECT branch_id, title_id, shop_id, weekday, {quantile("(SELECT ratio FROM costs)")} AS q_opt
FROM counted GROUP BY branch_id, title_id, shop_id, weekday"""

WHOLESALER_POLICY_SQL = f"""WITH {current_deliveries("issue_key >= 20230701")},
{ALL_ESTIMATES},
{DEMAND_ROWS},
scoped AS (
  SELECT o.wholesaler_id, r.* FROM demand_rows r JOIN outlets o ON r.shop_id = o.shop_id
  WHERE o.wholesaler_id IS NOT NULL),
{running_counts("scoped", "wholesaler_id, " + _G)},
{SUPPLY_CHAIN_COSTS}
SELECT wholesaler_id, title_id, shop_id, weekday, {quantile("(SELECT ratio FROM costs)")} AS q_opt
FROM counted GROUP BY wholesaler_id, title_id, shop_id, weekday"""

_LARGEST_BRANCH = """top_branch AS (
  SELECT branch_id FROM outlets WHERE branch_id IS NOT NULL
  GROUP BY branch_id ORDER BY count(*) DESC, branch_id LIMIT 1)"""

_BRANCH_MONDAYS = f"""WITH {current_deliveries(
    "issue_key >= 20230101 AND issue_key < 20240101 AND weekday = 1")},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{_LARGEST_BRANCH},
scoped AS (
  SELECT r.* FROM demand_rows r
  WHERE r.shop_id IN (SELECT shop_id FROM outlets WHERE branch_id = (SELECT branch_id FROM top_branch))),
{running_counts("scoped", "title_id, shop_id")},
ratios AS (
  SELECT max(CASE WHEN scenario = 'publisher' THEN c_u / (c_u + c_o) END) AS r_publisher,
         max(CASE WHEN scenario = 'supply_chain' THEN c_u / (c_u + c_o) END) AS r_supply_chain
  FROM cost_scenarios)"""

BRANCH_WEEKDAY_POLICY_SQL = f"""{_BRANCH_MONDAYS}
SELECT title_id, shop_id, {quantile("(SELECT r_supply_chain FROM ratios)")} AS q_opt
FROM counted GROUP BY title_id, shop_id"""

COMPARE_SCENARIOS_SQL = f"""{_BRANCH_MONDAYS}
SELECT title_id, shop_id, {quantile("(SELECT r_publisher FROM ratios)")} AS q_publisher,
       {quantile("(SELECT r_supply_chain FROM ratios)")} AS q_supply_chain
FROM counted GROUP BY title_id, shop_id"""

SCENARIO_TOTALS_SQL = f"""{_BRANCH_MONDAYS},
side AS (
  SELECT title_id, shop_id, {quantile("(SELECT r_publisher FROM ratios)")} AS q_publisher,
         {quantile("(SELECT r_supply_chain FROM ratios)")} AS q_supply_chain
  FROM counted GROUP BY title_id, shop_id)
SELECT CAST(coalesce(sum(q_publisher), 0) AS BIGINT) AS total_publisher,
       CAST(coalesce(sum(q_publisher), 0) - coalesce(sum(q_supply_chain), 0) AS BIGINT) AS difference
FROM side"""

COHORT_POLICY_SQL = f"""WITH {current_deliveries("issue_key >= 20230701")},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
listing AS (SELECT DISTINCT cohort_name, shop_id FROM pilot_shops),
scoped AS (SELECT l.cohort_name, r.* FROM demand_rows r JOIN listing l ON r.shop_id = l.shop_id),
{running_counts("scoped", "cohort_name, " + _G)},
{SUPPLY_CHAIN_COSTS}
SELECT cohort_name, title_id, shop_id, weekday, {quantile("(SELECT ratio FROM costs)")} AS q_opt
FROM counted GROUP BY cohort_name, title_id, shop_id, weekday"""

ESTIMATE_VERSION_EFFECT_SQL = f"""WITH {current_deliveries("issue_key >= 20230701")},
{NEWEST_ESTIMATES},
all_versions AS (
  SELECT shop_id, title_id,
         CAST(year(issue_date) * 10000 + month(issue_date) * 100 + day(issue_date) AS INTEGER) AS issue_key,
         CASE WHEN isnan(lost_qty) THEN NULL ELSE lost_qty END AS lost_qty
  FROM lost_estimates),
latest_rows AS (
  SELECT d.title_id, d.shop_id, d.weekday,
         CAST(round_even(d.supply - d.returned + coalesce(e.lost_qty, 0), 0) AS BIGINT) AS demand
  FROM deliveries d LEFT JOIN estimates e
    ON d.shop_id = e.shop_id AND d.title_id = e.title_id AND d.issue_key = e.issue_key),
every_rows AS (
  SELECT d.title_id, d.shop_id, d.weekday,
         CAST(round_even(d.supply - d.returned + coalesce(e.lost_qty, 0), 0) AS BIGINT) AS demand
  FROM deliveries d LEFT JOIN all_versions e
    ON d.shop_id = e.shop_id AND d.title_id = e.title_id AND d.issue_key = e.issue_key),
{SUPPLY_CHAIN_COSTS},
q_latest AS (
  SELECT title_id, shop_id, weekday, {quantile("(SELECT ratio FROM costs)")} AS q
  FROM (SELECT *, count(demand) OVER (PARTITION BY {_G} ORDER BY demand
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_le,
                  count(*) OVER (PARTITION BY {_G}) AS n_all FROM latest_rows)
  GROUP BY title_id, shop_id, weekday),
q_every AS (
  SELECT title_id, shop_id, weekday, {quantile("(SELECT ratio FROM costs)")} AS q
  FROM (SELECT *, count(demand) OVER (PARTITION BY {_G} ORDER BY demand
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_le,
                  count(*) OVER (PARTITION BY {_G}) AS n_all FROM every_rows)
  GROUP BY title_id, shop_id, weekday)
SELECT l.title_id, l.shop_id, l.weekday, l.q AS q_latest, a.q AS q_all,
       l.q IS DISTINCT FROM a.q AS differs
FROM q_latest l JOIN q_every a USING (title_id, shop_id, weekday)"""

SCENARIO_RATIOS_SQL = """SELECT scenario, c_u, c_o, coalesce(c_u > 0 AND c_o >= 0, FALSE) AS valid,
       CASE WHEN c_u > 0 AND c_o >= 0 THEN c_u / (c_u + c_o) END AS ratio
FROM cost_scenarios"""

SCENARIO_POLICIES_SQL = f"""WITH {current_deliveries("issue_key >= 20230701")},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{running_counts("demand_rows", _G)},
valid AS (SELECT scenario, c_u / (c_u + c_o) AS ratio FROM cost_scenarios WHERE c_u > 0 AND c_o >= 0)
SELECT v.scenario, c.title_id, c.shop_id, c.weekday,
       CAST(min(c.demand) FILTER (WHERE c.demand IS NOT NULL AND c.n_le / c.n_all >= v.ratio) AS BIGINT) AS q_opt
FROM counted c CROSS JOIN valid v
GROUP BY v.scenario, c.title_id, c.shop_id, c.weekday"""
