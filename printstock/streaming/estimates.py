"""Newest missed-sales estimates, maintained from a stream.

The stream keeps, in Spark's state store, a running count of rows per
(shop, title, issue day, estimated_at, lost_qty): a streaming aggregation, so
the state survives restarts through the checkpoint and is updated on the JVM.
Each micro-batch emits the counts that changed; ``merge_kept`` folds them into
a ``BucketedTable`` that gives, per key, only the rows at its newest
timestamp.  An older version arriving late changes nothing, an equal one adds
its rows, a newer one replaces them: the result is the same whatever the
arrival order, and the batch id makes a replay after a restart a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from printstock.functions.newsvendor import nan_to_null
from printstock.schemas import LOST_ESTIMATES
from printstock.session import stored_table
from printstock.sources.keyed import BucketedTable

KEY = ["shop_id", "title_id", "issue_date"]

KEPT = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("title_id", T.LongType()),
    T.StructField("issue_date", T.DateType()),
    T.StructField("lost_qty", T.DoubleType()),
    T.StructField("ts", T.LongType()),
    T.StructField("n", T.LongType()),
])


def version_counts(stream: DataFrame) -> DataFrame:
    """Streaming running count of rows per key, timestamp and value (undated rows ignored)."""
    dated = (stream.where(F.col("estimated_at").isNotNull())
             .select(*KEY, nan_to_null("lost_qty").alias("lost_qty"), F.unix_micros("estimated_at").alias("ts")))
    return dated.groupBy(*KEY, "ts", "lost_qty").agg(F.count(F.lit(1)).alias("n"))


def newest_rows(rows: DataFrame) -> DataFrame:
    """Per key, the rows at its largest timestamp; for a repeated (ts, value) the larger count."""
    merged = rows.groupBy(*KEY, "ts", "lost_qty").agg(F.max("n").alias("n"))
    newest = F.max("ts").over(Window.partitionBy(*KEY))
    return (merged.withColumn("_newest", newest).where(F.col("ts") == F.col("_newest"))
            .select(*[f.name for f in KEPT.fields]))


def kept_table(spark: SparkSession, path: str, buckets: int | None = None) -> BucketedTable:
    return BucketedTable(spark, path, KEPT, KEY, buckets, newest_rows)


def merge_kept(table: BucketedTable, changed: DataFrame, batch_id: str) -> None:
    """Fold a micro-batch of updated counts into the kept rows; what is written grows with the batch."""
    if table.has_applied(batch_id):
        return
    changed = stored_table(changed.select(*[f.name for f in KEPT.fields]), "estimate-batch")  # used twice below
    touched = table.touched(changed)
    if not touched:
        return
    table.add(changed, touched, batch_id)


def run_latest_estimates_stream(spark: SparkSession, source: str, table_path: str, checkpoint_path: str,
                                files_per_batch: int | None = None) -> BucketedTable:
    """Process every file of the table ``source`` as a stream and stop; rerun to pick up new files.

    ``source`` is a folder of Parquet files or a single file.

    Progress (files read, per-key state) is kept at ``checkpoint_path``, so a
    stopped run resumes where it left off.
    """
    reader = spark.readStream.schema(LOST_ESTIMATES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = kept_table(spark, table_path)
    path = source.rstrip("/")
    path = f"{path[:-1]}[{path[-1]}]"  # as a pattern, which a stream takes for a single file too
    query = (version_counts(reader.parquet(path)).writeStream
             .outputMode("update")
             .option("checkpointLocation", checkpoint_path)
             .foreachBatch(lambda df, epoch: merge_kept(table, df, f"epoch-{epoch}"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return table


def kept_rows(table: BucketedTable) -> DataFrame:
    """The kept estimate rows, one per input row (tied versions and repeats each a row)."""
    df = table.read()
    return (df.select(*KEY, "lost_qty", F.timestamp_micros("ts").alias("estimated_at"),
                      F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("_copy"))
              .drop("_copy"))
