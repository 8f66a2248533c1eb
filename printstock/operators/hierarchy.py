"""The shop master: branches, wholesalers and pilot lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def largest_branch(outlets: DataFrame) -> int:
    """The branch with the most shops (ties: the smaller id).

    One small aggregate over the shop master; only the winning id reaches the
    driver.
    """
    row = (outlets.where(F.col("branch_id").isNotNull())
           .groupBy("branch_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("branch_id")).limit(1).collect())
    if not row:
        raise ValueError("the shop master names no branch")
    return int(row[0].branch_id)


def attach_hierarchy(df: DataFrame, outlets: DataFrame, level: str) -> DataFrame:
    """Add ``branch_id`` or ``wholesaler_id``; shops missing from the master, or
    with a NULL value at that level, are dropped.

    The master is a dimension table: adaptive execution broadcasts it when its
    measured size allows, and falls back to a shuffled join when not.
    """
    if level not in ("branch_id", "wholesaler_id"):
        raise ValueError(level)
    dim = outlets.where(F.col(level).isNotNull()).select("shop_id", level)
    return df.join(dim, "shop_id", "inner")


def shops_of(outlets: DataFrame, level: str, value: int) -> DataFrame:
    """Shop ids of one branch or wholesaler."""
    return outlets.where(F.col(level) == F.lit(value)).select("shop_id")


def restrict_to_shops(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Rows of the listed shops (a semi join: valid for lists of any size)."""
    return df.join(shops.select("shop_id"), "shop_id", "left_semi")


def cohorts(pilot_shops: DataFrame) -> DataFrame:
    """(cohort_name, shop_id, test_start), each listing once."""
    return pilot_shops.groupBy("cohort_name", "shop_id").agg(F.min("test_start").alias("test_start"))
