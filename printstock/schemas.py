"""Declared schemas of the input tables.

Inputs are read with these schemas rather than inferred, so a changed upstream
type fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOP_ISSUES = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("title_id", T.LongType()),
    T.StructField("issue_key", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("product_group", T.IntegerType()),
    T.StructField("supply", T.LongType()),
    T.StructField("returned", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

LOST_ESTIMATES = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("title_id", T.LongType()),
    T.StructField("issue_date", T.DateType()),
    T.StructField("lost_qty", T.DoubleType()),
    T.StructField("estimated_at", T.TimestampType()),
])

OUTLETS = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("branch_id", T.IntegerType()),
    T.StructField("wholesaler_id", T.IntegerType()),
    T.StructField("outlet_name", T.StringType()),
])

PILOT_SHOPS = T.StructType([
    T.StructField("cohort_name", T.StringType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("test_start", T.DateType()),
])

COST_SCENARIOS = T.StructType([
    T.StructField("scenario", T.StringType()),
    T.StructField("c_u", T.DoubleType()),
    T.StructField("c_o", T.DoubleType()),
])

TICKET_PRICES = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departs_at", T.TimestampType()),
    T.StructField("train_type", T.StringType()),
    T.StructField("travel_class", T.StringType()),
    T.StructField("fare", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

TABLES = {
    "shop_issues": SHOP_ISSUES,
    "lost_estimates": LOST_ESTIMATES,
    "outlets": OUTLETS,
    "pilot_shops": PILOT_SHOPS,
    "cost_scenarios": COST_SCENARIOS,
    "ticket_prices": TICKET_PRICES,
}
