"""Ingestion and streaming jobs over a folder of input tables.

Outputs go to a new folder below the cluster's checkpoint root
(``spark.checkpoint.dir``) for every run; the published tables are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from printstock.session import fresh_output_path
from printstock.sources import ingest
from printstock.streaming import estimates as st


def ingest_shop_issues_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current, validated delivery records (invalid ones also quarantined)."""
    out = fresh_output_path(spark, "ingest_shop_issues")
    return ingest.ingest_shop_issues(spark, f"{tables_dir}/shop_issues.parquet", f"{out}/table", f"{out}/quarantine")


def ingest_lost_estimates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated, validated estimate versions (invalid ones also quarantined)."""
    out = fresh_output_path(spark, "ingest_lost_estimates")
    return ingest.ingest_lost_estimates(spark, f"{tables_dir}/lost_estimates.parquet", f"{out}/table",
                                        f"{out}/quarantine")


def stream_latest_estimates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest estimate rows per key, maintained by a streaming job over the estimates table."""
    out = fresh_output_path(spark, "stream_latest_estimates")
    table = st.run_latest_estimates_stream(spark, f"{tables_dir}/lost_estimates.parquet", f"{out}/table",
                                           f"{out}/checkpoint")
    return st.kept_rows(table)
