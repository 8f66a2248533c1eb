"""Reference SQL for the ingestion and streaming jobs (see ``common_sql``)."""

INGEST_SHOP_ISSUES_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY shop_id, title_id, issue_key
      ORDER BY loaded_at DESC, returned DESC NULLS LAST, supply DESC NULLS LAST,
               weekday DESC NULLS LAST, product_group DESC NULLS LAST) AS load_rank
  FROM shop_issues),
current AS (SELECT * EXCLUDE (load_rank) FROM ranked WHERE load_rank = 1)
SELECT *, CASE
    WHEN supply IS NULL OR supply < 0 OR returned < 0 OR returned > supply
      OR try_strptime(CAST(issue_key AS VARCHAR), '%Y%m%d') IS NULL
      OR strftime(try_strptime(CAST(issue_key AS VARCHAR), '%Y%m%d'), '%Y%m%d') <> CAST(issue_key AS VARCHAR)
      THEN 'invalid'
    WHEN returned IS NULL THEN 'pending'
    ELSE 'ok' END AS status
FROM current"""

INGEST_LOST_ESTIMATES_SQL = """WITH distinct_rows AS (SELECT DISTINCT * FROM lost_estimates)
SELECT shop_id, title_id, issue_date,
       CASE WHEN isnan(lost_qty) THEN NULL ELSE lost_qty END AS lost_qty, estimated_at,
       CASE WHEN lost_qty IS NULL OR isnan(lost_qty) OR lost_qty < 0 THEN 'invalid'
            WHEN estimated_at IS NULL THEN 'undated' ELSE 'ok' END AS status
FROM distinct_rows"""

STREAM_LATEST_ESTIMATES_SQL = """WITH newest AS (
  SELECT shop_id, title_id, issue_date, max(estimated_at) AS newest
  FROM lost_estimates WHERE estimated_at IS NOT NULL GROUP BY shop_id, title_id, issue_date)
SELECT e.shop_id, e.title_id, e.issue_date,
       CASE WHEN isnan(e.lost_qty) THEN NULL ELSE e.lost_qty END AS lost_qty, e.estimated_at
FROM lost_estimates e JOIN newest n
  ON e.shop_id = n.shop_id AND e.title_id = n.title_id AND e.issue_date = n.issue_date
 AND e.estimated_at = n.newest"""
