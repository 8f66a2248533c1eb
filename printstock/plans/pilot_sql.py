"""Reference SQL for the pilot jobs (see ``common_sql``)."""

from printstock.plans.common_sql import DEMAND_ROWS, NEWEST_ESTIMATES, SUPPLY_CHAIN_COSTS, cost_at, current_deliveries

_COST = cost_at("supply", "demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")

_SCORE = f"""WITH {current_deliveries("issue_key >= 20230101 AND issue_key < 20240301", require_weekday=False)},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{SUPPLY_CHAIN_COSTS},
costed AS (SELECT *, {_COST} AS cost FROM demand_rows),
card AS (
  SELECT shop_id, avg(cost) AS mean_cost, avg(sold) AS mean_sold, avg(demand) AS mean_demand,
         count(supply) AS supply_rows, max(issue_key) AS last_issue
  FROM costed GROUP BY shop_id)"""

SHOP_SCORECARD_SQL = f"""{_SCORE}
SELECT * FROM card"""

TOP_COST_SHOPS_SQL = f"""{_SCORE}
SELECT shop_id, CAST(rank AS INTEGER) AS rank, mean_cost, supply_rows, last_issue FROM (
  SELECT *, row_number() OVER (ORDER BY mean_cost DESC NULLS LAST, shop_id) AS rank
  FROM card WHERE supply_rows > 30 AND last_issue > 20240101)
WHERE rank <= 50"""

PILOT_CANDIDATES_SQL = f"""WITH {current_deliveries("issue_key >= 20230101 AND issue_key < 20240301", require_weekday=False)},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{SUPPLY_CHAIN_COSTS},
top_branch AS (
  SELECT branch_id FROM outlets WHERE branch_id IS NOT NULL
  GROUP BY branch_id ORDER BY count(*) DESC, branch_id LIMIT 1),
costed AS (
  SELECT *, {_COST} AS cost FROM demand_rows
  WHERE shop_id IN (SELECT shop_id FROM outlets WHERE branch_id = (SELECT branch_id FROM top_branch))),
card AS (
  SELECT shop_id, avg(cost) AS mean_cost, count(supply) AS supply_rows, max(issue_key) AS last_issue
  FROM costed GROUP BY shop_id)
SELECT shop_id, CAST(rank AS INTEGER) AS rank, mean_cost, supply_rows, last_issue FROM (
  SELECT *, row_number() OVER (ORDER BY mean_cost DESC NULLS LAST, shop_id) AS rank
  FROM card WHERE supply_rows > 30 AND last_issue > 20240101)
WHERE rank <= 50"""

WORST_SHOPS_PER_BRANCH_SQL = f"""WITH {current_deliveries("issue_key >= 20230101 AND issue_key < 20240301", require_weekday=False)},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{SUPPLY_CHAIN_COSTS},
costed AS (
  SELECT o.branch_id, r.*, {cost_at("r.supply", "r.demand", "(SELECT c_u FROM costs)", "(SELECT c_o FROM costs)")} AS cost
  FROM demand_rows r JOIN outlets o ON r.shop_id = o.shop_id WHERE o.branch_id IS NOT NULL),
card AS (
  SELECT branch_id, shop_id, avg(cost) AS mean_cost, count(supply) AS supply_rows, max(issue_key) AS last_issue
  FROM costed GROUP BY branch_id, shop_id)
SELECT branch_id, shop_id, CAST(rank AS INTEGER) AS rank, mean_cost, supply_rows, last_issue FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY mean_cost DESC NULLS LAST, shop_id) AS rank
  FROM card WHERE supply_rows > 30 AND last_issue > 20240101)
WHERE rank <= 50"""

COMPARE_PERIODS_SQL = f"""WITH {current_deliveries()},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{SUPPLY_CHAIN_COSTS},
listing AS (SELECT DISTINCT cohort_name, shop_id FROM pilot_shops),
costed AS (SELECT l.cohort_name, r.*, {_COST} AS cost FROM demand_rows r JOIN listing l USING (shop_id)),
old AS (
  SELECT cohort_name, shop_id, weekday, coalesce(sum(cost), 0) AS old_sum, avg(cost) AS old_mean
  FROM costed WHERE issue_key >= 20230301 AND issue_key < 20240401
  GROUP BY cohort_name, shop_id, weekday),
new AS (
  SELECT cohort_name, shop_id, weekday, coalesce(sum(cost), 0) AS new_sum, avg(cost) AS new_mean
  FROM costed WHERE issue_key >= 20230412 AND issue_key < 20240513
  GROUP BY cohort_name, shop_id, weekday)
SELECT o.cohort_name, o.shop_id, o.weekday, o.old_sum, o.old_mean, n.new_sum, n.new_mean
FROM old o LEFT JOIN new n USING (cohort_name, shop_id, weekday)"""

_COHORT_ROWS = f"""WITH {current_deliveries(require_weekday=False)},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{SUPPLY_CHAIN_COSTS},
listing AS (SELECT cohort_name, shop_id, min(test_start) AS test_start FROM pilot_shops GROUP BY cohort_name, shop_id),
listed AS (
  SELECT l.cohort_name,
         CAST(strftime(l.test_start, '%Y%m%d') AS INTEGER) AS test_key, r.*, {_COST} AS cost,
         CASE WHEN r.returned = 0 THEN 1 ELSE 0 END AS sold_out
  FROM demand_rows r JOIN listing l USING (shop_id)
  WHERE r.issue_key >= CAST(strftime(l.test_start - INTERVAL 14 DAY, '%Y%m%d') AS INTEGER)),
horizon AS (SELECT cohort_name, max(issue_key) FILTER (WHERE lost_qty > 0) AS horizon FROM listed GROUP BY cohort_name),
phased AS (
  SELECT x.*, h.horizon,
         CASE WHEN x.issue_key < x.test_key THEN 'before'
              WHEN x.issue_key >= x.test_key AND x.issue_key <= h.horizon THEN 'during' END AS phase
  FROM listed x JOIN horizon h USING (cohort_name))"""


def _kpis(by: str, extra: str = "") -> str:
    return f"""SELECT {by}{extra},
       count(*) FILTER (WHERE phase = 'before') AS before_rows,
       count(*) FILTER (WHERE phase = 'during') AS during_rows,
       100.0 * sum(sold_out) FILTER (WHERE phase = 'before') / nullif(count(*) FILTER (WHERE phase = 'before'), 0)
         AS before_sold_out_pct,
       100.0 * sum(sold_out) FILTER (WHERE phase = 'during') / nullif(count(*) FILTER (WHERE phase = 'during'), 0)
         AS during_sold_out_pct,
       avg(cost) FILTER (WHERE phase = 'before') AS before_mean_cost,
       avg(cost) FILTER (WHERE phase = 'during') AS during_mean_cost,
       (avg(cost) FILTER (WHERE phase = 'during') - avg(cost) FILTER (WHERE phase = 'before')) * 100.0
         / nullif(avg(cost) FILTER (WHERE phase = 'before'), 0) AS cost_change_pct
FROM phased GROUP BY {by}{extra}"""


EVALUATE_PILOT_SQL = f"""{_COHORT_ROWS}
{_kpis("cohort_name", ", horizon")}"""

SOLD_OUT_BY_SHOP_SQL = f"""{_COHORT_ROWS}
{_kpis("cohort_name, shop_id")}"""

SHOP_TIMELINES_SQL = f"""{_COHORT_ROWS},
kept AS (SELECT * FROM phased WHERE issue_key <= horizon)
SELECT cohort_name, shop_id,
       CAST(row_number() OVER (PARTITION BY cohort_name, shop_id
                               ORDER BY issue_key, title_id, demand NULLS LAST) AS INTEGER) AS seq,
       strptime(CAST(issue_key AS VARCHAR), '%Y%m%d')::DATE AS issue_date, title_id, supply, demand,
       min(demand) OVER (PARTITION BY cohort_name, shop_id) AS marker_low,
       max(supply) OVER (PARTITION BY cohort_name, shop_id) AS marker_high
FROM kept"""

UNMATCHED_SHOPS_SQL = """WITH d AS (SELECT shop_id, count(*) AS delivery_rows FROM shop_issues GROUP BY shop_id),
p AS (SELECT shop_id, count(DISTINCT cohort_name) AS cohorts FROM pilot_shops GROUP BY shop_id),
s AS (SELECT shop_id FROM d UNION SELECT shop_id FROM p)
SELECT s.shop_id, coalesce(d.delivery_rows, 0) AS delivery_rows, coalesce(p.cohorts, 0) AS cohorts
FROM s LEFT JOIN d USING (shop_id) LEFT JOIN p USING (shop_id)
WHERE s.shop_id NOT IN (SELECT shop_id FROM outlets)"""

PILOT_EFFECT_VS_CONTROLS_SQL = f"""WITH {current_deliveries(require_weekday=False)},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
{SUPPLY_CHAIN_COSTS},
costed AS (SELECT *, {_COST} AS cost FROM demand_rows),
listing AS (SELECT DISTINCT cohort_name, shop_id FROM pilot_shops),
trials AS (
  SELECT p.cohort_name, CAST(strftime(min(p.test_start), '%Y%m%d') AS INTEGER) AS test_key,
         CAST(strftime(min(p.test_start) - INTERVAL 14 DAY, '%Y%m%d') AS INTEGER) AS from_key,
         (SELECT max(r.issue_key) FROM demand_rows r JOIN listing l USING (shop_id)
          WHERE l.cohort_name = p.cohort_name AND r.lost_qty > 0) AS horizon
  FROM pilot_shops p GROUP BY p.cohort_name),
pilots AS (
  SELECT t.cohort_name, avg(cost) FILTER (WHERE issue_key >= from_key AND issue_key < test_key) AS pilot_before,
         avg(cost) FILTER (WHERE issue_key >= test_key AND issue_key <= horizon) AS pilot_during
  FROM trials t LEFT JOIN listing l USING (cohort_name) LEFT JOIN costed c USING (shop_id) GROUP BY t.cohort_name),
controls AS (
  SELECT t.cohort_name, avg(cost) FILTER (WHERE issue_key >= from_key AND issue_key < test_key) AS control_before,
         avg(cost) FILTER (WHERE issue_key >= test_key AND issue_key <= horizon) AS control_during
  FROM trials t LEFT JOIN costed c ON c.shop_id NOT IN (SELECT shop_id FROM listing) GROUP BY t.cohort_name)
SELECT *, (pilot_during - pilot_before) - (control_during - control_before) AS effect
FROM pilots JOIN controls USING (cohort_name)"""
