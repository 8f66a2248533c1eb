"""Data checks across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from printstock.sources.tables import Tables


def unmatched_shops(shop_issues: DataFrame, pilot_shops: DataFrame, outlets: DataFrame) -> DataFrame:
    """Shops found in deliveries or pilot lists but missing from the shop master.

    Both sides are reduced to one row per shop before anything is joined, so
    the anti join only sees shop keys.
    """
    deliveries = shop_issues.groupBy("shop_id").agg(F.count(F.lit(1)).alias("delivery_rows"))
    listed = pilot_shops.groupBy("shop_id").agg(F.countDistinct("cohort_name").alias("cohorts"))
    both = deliveries.join(listed, "shop_id", "full")
    return (both.join(outlets.select("shop_id"), "shop_id", "left_anti")
            .select("shop_id",
                    F.coalesce("delivery_rows", F.lit(0)).cast("long").alias("delivery_rows"),
                    F.coalesce("cohorts", F.lit(0)).cast("long").alias("cohorts")))


def unmatched_shops_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unmatched_shops(t.shop_issues, t.pilot_shops, t.outlets)


def write_unmatched_shops_report(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Write the unmatched shops as a validation report (CSV with a header) and return it."""
    report = unmatched_shops_query(spark, tables_dir).orderBy("shop_id")
    report.coalesce(1).write.mode("errorifexists").option("header", True).csv(output_path)
    return spark.read.schema(report.schema).option("header", True).csv(output_path)
