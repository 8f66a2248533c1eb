"""Versions of the missed-sales estimate.

Several versions of an estimate can exist per shop, title and issue day.  Jobs
use either the newest version (every row at the largest non-null
``estimated_at``; ties and repeated rows all count) or every version.

Rather than carrying repeated rows, both forms are returned pre-aggregated:
one row per key and distinct ``lost_qty`` with ``n_versions``, the number of
input rows it stands for.  Demand rows built from them carry that count as a
weight, so a key with a huge number of copies never becomes a hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from printstock.functions.keys import date_to_key
from printstock.functions.newsvendor import nan_to_null

KEY = ["shop_id", "title_id", "issue_key"]


def key_date(key: int) -> dt.date:
    """The date of an integer ``yyyyMMdd`` key."""
    return dt.date(key // 10000, key // 100 % 100, key % 100)


def dated_versions(lost_estimates: DataFrame, start_key: int | None = None,
                   end_key: int | None = None) -> DataFrame:
    """Estimate rows of issue days in ``[start_key, end_key)``: key, ``lost_qty`` (NaN as NULL), ``estimated_at``."""
    df = lost_estimates
    # Bound the real date too: Parquet statistics can prune on it, but not on
    # the integer key computed from it.
    if start_key is not None:
        df = df.where(F.col("issue_date") >= F.lit(key_date(start_key)))
    if end_key is not None:
        df = df.where(F.col("issue_date") < F.lit(key_date(end_key)))
    return df.select("shop_id", "title_id", date_to_key("issue_date").alias("issue_key"),
                     nan_to_null("lost_qty").alias("lost_qty"), "estimated_at")


def latest_estimates(lost_estimates: DataFrame, start_key: int | None = None,
                     end_key: int | None = None) -> DataFrame:
    """Rows at each key's largest non-null ``estimated_at``, as (key, lost_qty, n_versions).

    Copies collapse in a partial aggregation before the shuffle; the rank then
    runs over distinct (timestamp, value) pairs only.  The final partitioning is
    on (shop_id, title_id, issue_key), the same as ``current_deliveries``, so
    the join with deliveries needs no further exchange.
    """
    df = dated_versions(lost_estimates, start_key, end_key).where(F.col("estimated_at").isNotNull())
    versions = df.groupBy(*KEY, "estimated_at", "lost_qty").agg(F.count(F.lit(1)).alias("n_versions"))
    newest = F.max("estimated_at").over(Window.partitionBy(*KEY))
    return (versions.withColumn("_newest", newest)
                    .where(F.col("estimated_at") == F.col("_newest"))
                    .select(*KEY, "lost_qty", "n_versions"))


def all_estimates(lost_estimates: DataFrame, start_key: int | None = None,
                  end_key: int | None = None) -> DataFrame:
    """Every version of every key, whatever its timestamp, as (key, lost_qty, n_versions)."""
    df = dated_versions(lost_estimates, start_key, end_key)
    return df.groupBy(*KEY, "lost_qty").agg(F.count(F.lit(1)).alias("n_versions"))


def estimates(lost_estimates: DataFrame, versions: str = "latest", start_key: int | None = None,
              end_key: int | None = None) -> DataFrame:
    """``latest_estimates`` or ``all_estimates`` by name."""
    if versions == "latest":
        return latest_estimates(lost_estimates, start_key, end_key)
    if versions == "all":
        return all_estimates(lost_estimates, start_key, end_key)
    raise ValueError(f"versions must be 'latest' or 'all', not {versions!r}")
