"""Reference SQL for the planning jobs (see ``common_sql``)."""

from printstock.plans.common_sql import (
    DEMAND_ROWS, NEWEST_ESTIMATES, SUPPLY_CHAIN_COSTS, cost_at, current_deliveries, quantile, running_counts,
)

_G = "title_id, shop_id, weekday"

ALLOCATE_PRINT_RUN_SQL = f"""WITH {current_deliveries("issue_key >= 20230701")},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{SUPPLY_CHAIN_COSTS},
last_days AS (SELECT title_id, weekday, max(issue_key) AS issue_key FROM deliveries GROUP BY title_id, weekday),
shops AS (SELECT d.title_id, d.weekday, d.shop_id, d.supply FROM deliveries d JOIN last_days USING (title_id, weekday, issue_key)),
runs AS (SELECT title_id, weekday, coalesce(sum(supply), 0) AS run FROM shops GROUP BY title_id, weekday),
known AS (SELECT {_G}, demand FROM demand_rows JOIN shops USING ({_G}) WHERE demand IS NOT NULL),
copies AS (
  SELECT {_G}, unnest(generate_series(1, greatest(max(demand), 0))) AS k FROM known GROUP BY {_G}),
shares AS (
  SELECT c.title_id, c.shop_id, c.weekday, c.k, count(*) FILTER (WHERE n.demand < c.k) / count(*) AS share
  FROM copies c JOIN known n ON c.title_id = n.title_id AND c.shop_id = n.shop_id AND c.weekday = n.weekday
  GROUP BY c.title_id, c.shop_id, c.weekday, c.k),
queue AS (
  SELECT *, row_number() OVER (PARTITION BY title_id, weekday ORDER BY share, k, shop_id) AS place
  FROM shares WHERE share < (SELECT ratio FROM costs)),
sent AS (
  SELECT q.title_id, q.shop_id, q.weekday, count(*) AS quantity
  FROM queue q JOIN runs r ON q.title_id = r.title_id AND q.weekday = r.weekday AND q.place <= r.run
  GROUP BY q.title_id, q.shop_id, q.weekday)
SELECT s.title_id, s.weekday, s.shop_id, s.supply, coalesce(t.quantity, 0) AS quantity
FROM shops s LEFT JOIN sent t ON s.title_id = t.title_id AND s.shop_id = t.shop_id AND s.weekday = t.weekday"""

TUNE_HISTORY_WINDOW_SQL = f"""WITH {current_deliveries()},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{SUPPLY_CHAIN_COSTS},
months AS (
  SELECT month, make_date(2024, month, 1) AS first_day, CAST(make_date(2024, month, 1) + INTERVAL 1 MONTH AS DATE) AS next_month
  FROM (SELECT CAST(unnest(generate_series(1, 12)) AS INTEGER) AS month)),
windows AS (
  SELECT month, weeks, CAST(strftime(first_day, '%Y%m%d') AS INTEGER) AS upto,
         CAST(strftime(first_day - to_weeks(weeks), '%Y%m%d') AS INTEGER) AS since
  FROM months CROSS JOIN (SELECT unnest([13, 26, 52]) AS weeks)),
history AS (
  SELECT w.month, w.weeks, r.title_id, r.shop_id, r.weekday, r.demand
  FROM windows w JOIN demand_rows r ON r.issue_key >= w.since AND r.issue_key < w.upto),
{running_counts("history", f"month, weeks, {_G}")},
policy AS (
  SELECT month, weeks, {_G}, {quantile("(SELECT ratio FROM costs)")} AS q_opt FROM counted GROUP BY month, weeks, {_G}),
covered AS (SELECT month, {_G} FROM policy WHERE q_opt IS NOT NULL GROUP BY month, {_G} HAVING count(*) = 3),
tested AS (
  SELECT c.month, r.title_id, r.shop_id, r.weekday, r.demand
  FROM demand_rows r JOIN covered c ON r.title_id = c.title_id AND r.shop_id = c.shop_id AND r.weekday = c.weekday
   AND r.issue_key // 100 = 202400 + c.month
  WHERE r.demand IS NOT NULL AND r.issue_key <= (SELECT max(issue_key) FROM demand_rows WHERE lost_qty > 0))
SELECT p.month, p.weeks, count(*) AS rows,
       sum({cost_at("p.q_opt", "t.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")}) AS policy_cost
FROM tested t JOIN policy p ON p.month = t.month AND p.title_id = t.title_id AND p.shop_id = t.shop_id AND p.weekday = t.weekday
GROUP BY p.month, p.weeks"""

PERIOD_POLICIES_SQL = f"""WITH {current_deliveries()},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{SUPPLY_CHAIN_COSTS},
periods AS (
  SELECT * FROM (VALUES ('2023', 20230101, 20240101), ('2024', 20240101, 20250101), ('since_202307', 20230701, 99999999))
    AS p(period, since, upto)),
history AS (SELECT p.period, r.* FROM periods p JOIN demand_rows r ON r.issue_key >= p.since AND r.issue_key < p.upto),
{running_counts("history", f"period, {_G}")}
SELECT period, {_G}, count(*) AS n, {quantile("(SELECT ratio FROM costs)")} AS q_opt FROM counted GROUP BY period, {_G}"""

TITLE_POLICY_SQL = f"""WITH {current_deliveries("issue_key >= 20230701")},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{running_counts("demand_rows", _G)}
SELECT c.title_id, c.shop_id, c.weekday, t.c_u, t.c_o,
       CAST(coalesce(min(c.demand) FILTER (WHERE c.demand IS NOT NULL AND c.n_le / c.n_all >= t.c_u / (t.c_u + t.c_o)),
                     max(c.demand)) AS BIGINT) AS q_opt
FROM counted c JOIN title_costs t ON c.title_id = t.title_id
WHERE t.c_u > 0 AND t.c_o >= 0
GROUP BY c.title_id, c.shop_id, c.weekday, t.c_u, t.c_o"""
