"""Ingestion: read raw loads with declared schemas, validate, and write clean tables.

Outputs are ``BucketedTable`` snapshots, so a rerun publishes a new version
that replaces the old one for readers, without duplicates and without
deleting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from printstock.functions.keys import is_valid_key
from printstock.operators.deliveries import current_deliveries
from printstock.schemas import LOST_ESTIMATES, SHOP_ISSUES
from printstock.sources.keyed import BucketedTable

STATUS = T.StructField("status", T.StringType())


def publish(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType, batch: str | None = None) -> DataFrame:
    """Publish ``df`` as the new whole content of the table at ``path`` and return it."""
    table = BucketedTable(spark, path, schema, [schema.fields[0].name], buckets=1)
    table.commit(df, [0], batch)
    return table.read()


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return BucketedTable(spark, path, schema, [schema.fields[0].name], buckets=1).read()


def issue_status(df: DataFrame) -> DataFrame:
    """'invalid' for impossible records, 'pending' while returns are not booked, else 'ok'."""
    supply, returned = F.col("supply"), F.col("returned")
    invalid = (supply.isNull() | (supply < 0) | (returned < 0) | (returned > supply)
               | ~is_valid_key("issue_key"))
    status = (F.when(F.coalesce(invalid, F.lit(False)), F.lit("invalid"))
               .when(returned.isNull(), F.lit("pending")).otherwise(F.lit("ok")))
    return df.withColumn("status", status)


def clean_shop_issues(raw: DataFrame) -> DataFrame:
    """The current version of every key, with its validation status."""
    return issue_status(current_deliveries(raw))


def ingest_shop_issues(spark: SparkSession, source_path: str, output_path: str, quarantine_path: str) -> DataFrame:
    """Read raw delivery loads, keep each key's current version, flag it, and write it.

    Every key appears once in the output whatever its status; invalid rows are
    also written to the quarantine folder.  Returns the published table.
    """
    raw = spark.read.schema(SHOP_ISSUES).parquet(source_path)
    schema = T.StructType([*SHOP_ISSUES.fields, STATUS])
    clean = clean_shop_issues(raw)
    out = publish(spark, clean, output_path, schema)
    publish(spark, out.where(F.col("status") == "invalid"), quarantine_path, schema)
    return out


def estimate_status(df: DataFrame) -> DataFrame:
    """'invalid' for a missing, NaN or negative estimate, 'undated' without a timestamp, else 'ok'."""
    q = F.col("lost_qty")
    invalid = q.isNull() | F.isnan(q) | (q < 0)
    return (df.withColumn("status", F.when(invalid, F.lit("invalid"))
                                     .when(F.col("estimated_at").isNull(), F.lit("undated"))
                                     .otherwise(F.lit("ok")))
              .withColumn("lost_qty", F.when(~F.isnan(q), q)))


def clean_lost_estimates(raw: DataFrame) -> DataFrame:
    """Repeated whole rows collapse (NaN equals NaN in grouping); every row gets a status."""
    return estimate_status(raw.dropDuplicates())


def ingest_lost_estimates(spark: SparkSession, source_path: str, output_path: str, quarantine_path: str) -> DataFrame:
    """Read raw estimates, collapse repeats, flag unusable versions, write the table and the quarantine."""
    raw = spark.read.schema(LOST_ESTIMATES).parquet(source_path)
    schema = T.StructType([*LOST_ESTIMATES.fields, STATUS])
    out = publish(spark, clean_lost_estimates(raw), output_path, schema)
    publish(spark, out.where(F.col("status") == "invalid"), quarantine_path, schema)
    return out
