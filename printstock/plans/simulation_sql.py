"""Reference SQL for the weekly planning simulation: every week's tables are rebuilt from scratch."""

from printstock.plans.common_sql import DEMAND_ROWS, NEWEST_ESTIMATES, SUPPLY_CHAIN_COSTS, cost_at, current_deliveries, quantile

_G = "title_id, shop_id, weekday"

SIMULATE_WEEKLY_PLANNING_SQL = f"""WITH {current_deliveries()},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{SUPPLY_CHAIN_COSTS},
weeks AS (
  SELECT CAST(d AS DATE) AS week_start, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS week_key,
         CAST(strftime(d + INTERVAL 7 DAY, '%Y%m%d') AS INTEGER) AS next_key
  FROM (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-30', INTERVAL 7 DAY)) AS d)),
loads AS (
  SELECT w.week_start, s.*, row_number() OVER (
      PARTITION BY w.week_start, s.shop_id, s.title_id, s.issue_key
      ORDER BY s.loaded_at DESC, s.returned DESC NULLS LAST, s.supply DESC NULLS LAST,
               s.weekday DESC NULLS LAST, s.product_group DESC NULLS LAST) AS place
  FROM weeks w JOIN shop_issues s ON s.loaded_at < w.week_start AND s.issue_key < w.week_key),
versions AS (
  SELECT w.week_start, e.*, rank() OVER (
      PARTITION BY w.week_start, e.shop_id, e.title_id, e.issue_date ORDER BY e.estimated_at DESC) AS place
  FROM weeks w JOIN lost_estimates e ON e.estimated_at < w.week_start),
known AS (
  SELECT l.week_start, l.title_id, l.shop_id, l.weekday,
         CAST(round_even(l.supply - l.returned + coalesce(CASE WHEN isnan(v.lost_qty) THEN NULL ELSE v.lost_qty END, 0), 0) AS BIGINT) AS demand
  FROM loads l LEFT JOIN versions v
    ON v.place = 1 AND v.week_start = l.week_start AND v.shop_id = l.shop_id AND v.title_id = l.title_id
   AND CAST(strftime(v.issue_date, '%Y%m%d') AS INTEGER) = l.issue_key
  WHERE l.place = 1 AND l.product_group = 7 AND l.weekday IS NOT NULL),
counted AS (
  SELECT *, count(demand) OVER (PARTITION BY week_start, {_G} ORDER BY demand) AS n_le,
         count(*) OVER (PARTITION BY week_start, {_G}) AS n_all FROM known),
plan AS (SELECT week_start, {_G}, {quantile("(SELECT ratio FROM costs)")} AS q_opt FROM counted GROUP BY week_start, {_G})
SELECT w.week_start, count(*) AS rows,
       coalesce(sum({cost_at("r.supply", "r.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")}), 0) AS actual_cost,
       sum({cost_at("p.q_opt", "r.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")}) AS policy_cost
FROM demand_rows r JOIN weeks w ON r.issue_key >= w.week_key AND r.issue_key < w.next_key
JOIN plan p ON p.week_start = w.week_start AND p.title_id = r.title_id AND p.shop_id = r.shop_id AND p.weekday = r.weekday
WHERE r.demand IS NOT NULL AND p.q_opt IS NOT NULL AND r.issue_key <= (SELECT max(issue_key) FROM demand_rows WHERE lost_qty > 0)
GROUP BY w.week_start"""
