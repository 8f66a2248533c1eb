"""Current delivery records.

``shop_issues`` holds every load of a delivery record: a later load with a later
``loaded_at`` corrects an earlier one, and some loads repeat verbatim.  The
current record of a (shop, title, issue day) is the one loaded last; at equal
``loaded_at`` the larger ``returned`` (NULL last), then the larger ``supply``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["shop_id", "title_id", "issue_key"]
VALUE_COLUMNS = ["weekday", "product_group", "supply", "returned", "loaded_at"]


def version_order() -> Column:
    """A struct whose maximum is the winning version of a key.

    Struct comparison is field by field with NULL lowest, which gives "latest
    load, then largest returned with NULL last, then largest supply"; the
    remaining fields only make the choice between differing rows total.
    """
    return F.struct("loaded_at", "returned", "supply", "weekday", "product_group")


def current_deliveries(shop_issues: DataFrame, start_key: int | None = None,
                       end_key: int | None = None) -> DataFrame:
    """One row per (shop_id, title_id, issue_key): its current version.

    Bounds on ``issue_key`` (``start_key`` inclusive, ``end_key`` exclusive) are
    applied before the shuffle, on the key column itself, so they are pushed into
    the Parquet scan.  Product group and weekday are attributes of the winning
    version and must be filtered afterwards.

    The maximum is an aggregate, so repeated loads collapse in the map-side
    partial aggregation before anything is shuffled: a key with millions of
    copies costs one row per map task, not one hot reducer.
    """
    df = shop_issues
    if start_key is not None:
        df = df.where(F.col("issue_key") >= F.lit(start_key))
    if end_key is not None:
        df = df.where(F.col("issue_key") < F.lit(end_key))
    return (df.groupBy(*KEY)
              .agg(F.max(version_order()).alias("_v"))
              .select(*KEY, *[F.col("_v." + c).alias(c) for c in VALUE_COLUMNS]))


def usable_deliveries(shop_issues: DataFrame, product_group: int = 7,
                      start_key: int | None = None, end_key: int | None = None,
                      require_weekday: bool = True) -> DataFrame:
    """Current versions of one product group (by default only those with a known weekday)."""
    keep = F.col("product_group") == F.lit(product_group)
    if require_weekday:
        keep = keep & F.col("weekday").isNotNull()
    return current_deliveries(shop_issues, start_key, end_key).where(keep)
