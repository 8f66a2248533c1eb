"""Reference SQL for the insight jobs (see ``common_sql``)."""

from printstock.plans.common_sql import DEMAND_ROWS, NEWEST_ESTIMATES, current_deliveries

TITLE_SUBSTITUTION_SQL = f"""WITH {current_deliveries("supply > 0 AND returned >= 0 AND returned <= supply")},
sold AS (
  SELECT shop_id, issue_key, title_id, weekday, supply - returned AS sold, returned = 0 AS sold_out,
         sum(supply - returned) OVER (PARTITION BY shop_id, issue_key) - (supply - returned) AS rest
  FROM deliveries),
pairs AS (
  SELECT a.shop_id, a.weekday, a.title_id, b.title_id AS other_title_id, a.sold_out, a.rest, b.sold AS other_sold
  FROM sold a JOIN sold b ON a.shop_id = b.shop_id AND a.issue_key = b.issue_key AND a.title_id <> b.title_id),
usual AS (
  SELECT shop_id, weekday, title_id, other_title_id, sum(other_sold) / sum(rest) AS share
  FROM pairs WHERE NOT sold_out GROUP BY shop_id, weekday, title_id, other_title_id HAVING sum(rest) > 0)
SELECT p.title_id, p.other_title_id, count(*) AS days, CAST(sum(p.other_sold) AS BIGINT) AS other_sold,
       sum(u.share * p.rest) AS expected_sold
FROM pairs p JOIN usual u USING (shop_id, weekday, title_id, other_title_id)
WHERE p.sold_out GROUP BY p.title_id, p.other_title_id"""

UNUSUAL_ISSUE_DAYS_SQL = f"""WITH {current_deliveries()},
{NEWEST_ESTIMATES},
{DEMAND_ROWS},
dated AS (
  SELECT *, row_number() OVER () AS id, CAST(try_strptime(CAST(issue_key AS VARCHAR), '%Y%m%d') AS DATE) AS day
  FROM demand_rows WHERE demand IS NOT NULL AND try_strptime(CAST(issue_key AS VARCHAR), '%Y%m%d') IS NOT NULL),
usual AS (
  SELECT a.id, a.shop_id, a.issue_key, a.demand, avg(b.demand) AS usual
  FROM dated a JOIN dated b ON a.title_id = b.title_id AND a.shop_id = b.shop_id AND a.weekday = b.weekday
   AND a.issue_key <> b.issue_key AND abs(a.day - b.day) <= 28
  GROUP BY a.id, a.shop_id, a.issue_key, a.demand)
SELECT o.branch_id, u.issue_key, count(*) AS rows, CAST(sum(u.demand) AS BIGINT) AS demand, sum(u.usual) AS usual_demand,
       CASE WHEN sum(u.usual) <> 0 THEN sum(u.demand) / sum(u.usual) END AS ratio
FROM usual u JOIN outlets o ON u.shop_id = o.shop_id WHERE o.branch_id IS NOT NULL
GROUP BY o.branch_id, u.issue_key"""
