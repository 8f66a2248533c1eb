"""Shared pieces of the reference SQL used to test the jobs.

The statements are plain SQL over the input tables registered as views under
their own names (they run on DuckDB).  They deliberately restate each job the
slow, row-by-row way - a ``row_number`` de-duplication, a self-join on the
newest timestamp, per-row window counts - so that they check the Spark plans
rather than repeat them.
"""

SUPPLY_CHAIN_COSTS = """costs AS (
  SELECT c_u, c_o, c_u / (c_u + c_o) AS ratio FROM cost_scenarios WHERE scenario = 'supply_chain')"""


def current_deliveries(where: str = "TRUE", require_weekday: bool = True) -> str:
    """CTE ``deliveries``: current version of each key, product group 7 (and a known weekday)."""
    weekday = "AND weekday IS NOT NULL" if require_weekday else ""
    return f"""ranked_loads AS (
  SELECT *, row_number() OVER (
      PARTITION BY shop_id, title_id, issue_key
      ORDER BY loaded_at DESC, returned DESC NULLS LAST, supply DESC NULLS LAST,
               weekday DESC NULLS LAST, product_group DESC NULLS LAST) AS load_rank
  FROM shop_issues),
deliveries AS (
  SELECT shop_id, title_id, issue_key, weekday, product_group, supply, returned, loaded_at
  FROM ranked_loads
  WHERE load_rank = 1 AND product_group = 7 {weekday} AND ({where}))"""


NEWEST_ESTIMATES = """newest_time AS (
  SELECT shop_id, title_id, issue_date, max(estimated_at) AS newest
  FROM lost_estimates GROUP BY shop_id, title_id, issue_date),
estimates AS (
  SELECT e.shop_id, e.title_id,
         CAST(year(e.issue_date) * 10000 + month(e.issue_date) * 100 + day(e.issue_date) AS INTEGER) AS issue_key,
         CASE WHEN isnan(e.lost_qty) THEN NULL ELSE e.lost_qty END AS lost_qty
  FROM lost_estimates e
  JOIN newest_time n ON e.shop_id = n.shop_id AND e.title_id = n.title_id
                    AND e.issue_date = n.issue_date AND e.estimated_at = n.newest)"""

ALL_ESTIMATES = """estimates AS (
  SELECT shop_id, title_id,
         CAST(year(issue_date) * 10000 + month(issue_date) * 100 + day(issue_date) AS INTEGER) AS issue_key,
         CASE WHEN isnan(lost_qty) THEN NULL ELSE lost_qty END AS lost_qty
  FROM lost_estimates)"""

DEMAND_ROWS = """demand_rows AS (
  SELECT d.shop_id, d.title_id, d.issue_key, d.weekday, d.supply, d.returned,
         d.supply - d.returned AS sold, e.lost_qty,
         CAST(round_even(d.supply - d.returned + coalesce(e.lost_qty, 0), 0) AS BIGINT) AS demand
  FROM deliveries d LEFT JOIN estimates e
    ON d.shop_id = e.shop_id AND d.title_id = e.title_id AND d.issue_key = e.issue_key)"""


def running_counts(source: str, by: str) -> str:
    """CTE ``counted``: per row, rows of its group at or below its demand, and all rows."""
    return f"""counted AS (
  SELECT *, count(demand) OVER (PARTITION BY {by} ORDER BY demand
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_le,
            count(*) OVER (PARTITION BY {by}) AS n_all
  FROM {source})"""


def quantile(ratio: str) -> str:
    """Aggregate: smallest non-null demand whose share reaches ``ratio``."""
    return f"CAST(min(demand) FILTER (WHERE demand IS NOT NULL AND n_le / n_all >= {ratio}) AS BIGINT)"


def cost_at(q: str, d: str = "demand", c_u: str = "c_u", c_o: str = "c_o") -> str:
    """Mismatch cost of quantity ``q``; NULL when either side is NULL."""
    return (f"CASE WHEN {q} > {d} THEN ({q} - {d}) * {c_o} "
            f"WHEN {q} <= {d} THEN ({d} - {q}) * {c_u} END")
