"""Late corrections of delivery records, applied batch by batch as keyed upserts.

A record replaces the stored one only if it was loaded later (at equal load
time, the larger ``returned``, NULL last, then the larger ``supply``), which is
exactly the rule ``current_deliveries`` applies; merging is therefore
order-free and idempotent, and replaying a batch changes nothing.  A batch is
stored beside the earlier ones, and the rule is applied when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from printstock.operators.deliveries import KEY, current_deliveries
from printstock.schemas import SHOP_ISSUES
from printstock.sources.keyed import BucketedTable


def issues_table(spark: SparkSession, path: str, buckets: int | None = None) -> BucketedTable:
    """The keyed table of current delivery records at ``path``."""
    return BucketedTable(spark, path, SHOP_ISSUES, KEY, buckets, current_deliveries)


def merge_issue_batch(table: BucketedTable, batch: DataFrame, batch_id: str) -> bool:
    """Upsert one batch; what is written grows with the batch, not with the table.

    Returns False when the batch was applied before (after a restart, say).
    """
    if table.has_applied(batch_id):
        return False
    rows = batch.select(*SHOP_ISSUES.names)
    touched = table.touched(rows)
    if not touched:
        return False
    table.add(rows, touched, batch_id)
    return True
