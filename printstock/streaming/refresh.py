"""Keep the network policy current as deliveries and estimates arrive in batches.

Two keyed tables, bucketed by (shop_id, title_id), hold the state: delivery versions,
and estimate rows as counts per version and value.  A batch is stored beside the earlier
ones; which versions count is decided when they are read.  The policy is a table of
changes: a batch adds the quantities of the shops and titles it touches, under the
number of the state they come from, and readers take the newest of each.  Nothing
else is computed or written.

The state tables record the batches they applied, so a batch replayed after a stop
changes them only once.  Its policy changes are computed again from the same state, and
rows with the same number are the same rows, so nothing is lost or doubled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from printstock.functions.keys import date_to_key
from printstock.functions.newsvendor import nan_to_null
from printstock.operators import demand as dm
from printstock.operators import quantile as qt
from printstock.operators.deliveries import current_deliveries
from printstock.operators.joins import BROADCAST_ROWS
from printstock.schemas import SHOP_ISSUES
from printstock.session import stored_table
from printstock.sources.keyed import BucketedTable

SHOP_TITLE = ["shop_id", "title_id"]
EST_KEY = ["shop_id", "title_id", "issue_key"]
ESTIMATES = T.StructType([
    T.StructField("shop_id", T.LongType()), T.StructField("title_id", T.LongType()),
    T.StructField("issue_key", T.IntegerType()), T.StructField("estimated_at", T.TimestampType()),
    T.StructField("lost_qty", T.DoubleType()), T.StructField("n_versions", T.LongType()),
])
#: ``listed`` is false in the one row of a shop and title that have no quantities any more.
POLICY_CHANGES = T.StructType([
    T.StructField("shop_id", T.LongType()), T.StructField("title_id", T.LongType()),
    T.StructField("weekday", T.IntegerType()), T.StructField("q_opt", T.LongType()),
    T.StructField("listed", T.BooleanType()), T.StructField("version", T.LongType()),
])


@dataclass
class PolicyState:
    deliveries: BucketedTable
    estimates: BucketedTable
    policy_path: str
    ratio: float
    start_key: int = 20230701
    product_group: int = 7


def open_state(spark: SparkSession, path: str, ratio: float, buckets: int | None = None, start_key: int = 20230701,
               product_group: int = 7) -> PolicyState:
    return PolicyState(BucketedTable(spark, f"{path}/deliveries", SHOP_ISSUES, SHOP_TITLE, buckets, current_deliveries),
                       BucketedTable(spark, f"{path}/estimates", ESTIMATES, SHOP_TITLE, buckets, newest_counts),
                       f"{path}/policy",
                       ratio, start_key, product_group)


def version_counts(rows: DataFrame) -> DataFrame:
    """Repeated rows as one row with their number."""
    counted = rows.groupBy(*EST_KEY, "estimated_at", "lost_qty").agg(F.sum("n_versions").alias("n_versions"))
    return counted.select(*ESTIMATES.names)


def newest_counts(rows: DataFrame) -> DataFrame:
    """Rows at each key's newest timestamp, as counts per (timestamp, value).

    Expects repeated rows to be counted within each batch, so that a key has few rows:
    they are brought together once, to be counted and compared in one place.
    """
    newest = F.max("estimated_at").over(Window.partitionBy(*EST_KEY))
    return (version_counts(rows.repartition(*EST_KEY)).withColumn("_newest", newest)
            .where(F.col("estimated_at") == F.col("_newest")).select(*ESTIMATES.names))


def touched_groups(issues: DataFrame, estimates: DataFrame) -> DataFrame:
    """(shop_id, title_id): what a batch touches."""
    return issues.select(*SHOP_TITLE).union(estimates.select(*SHOP_TITLE)).distinct()


def add_batch(table: BucketedTable, rows: DataFrame, batch_id: str) -> DataFrame:
    """Adds a batch unless ``table`` has it; returns its rows, from the table where it keeps them apart.

    The batch itself may be costly to read: a filter over all that ever arrived, say.
    """
    if table.has_applied(batch_id):
        return rows
    table.add(rows, batch=batch_id)
    stored = table.added()
    return rows if stored is None else stored


def apply_batch(state: PolicyState, issues: DataFrame, estimates: DataFrame, batch_id: str) -> list[int]:
    """Fold one batch of raw delivery loads and raw estimates into the state; returns touched buckets."""
    new_issues = issues.where(F.col("issue_key") >= F.lit(state.start_key)).select(*[f.name for f in SHOP_ISSUES.fields])
    new_est = (estimates.where(F.col("estimated_at").isNotNull())
               .select("shop_id", "title_id", date_to_key("issue_date").alias("issue_key"), "estimated_at",
                       nan_to_null("lost_qty").alias("lost_qty"), F.lit(1).cast("long").alias("n_versions"))
               .where(F.col("issue_key") >= F.lit(state.start_key)))
    new_issues = add_batch(state.deliveries, new_issues, batch_id)
    new_est = add_batch(state.estimates, version_counts(new_est), batch_id)
    pairs = stored_table(touched_groups(new_issues, new_est), "touched-groups")
    touched = state.deliveries.touched(pairs)
    if touched:
        policy_changes(state, touched, pairs).write.mode("append").parquet(state.policy_path)
    return touched


def policy_changes(state: PolicyState, buckets: list[int], pairs: DataFrame) -> DataFrame:
    """The quantities of some shops and titles (all in ``buckets``), computed anew from the state.

    A few pairs are sent to every task, which then leaves out other rows before any
    shuffle.  Many pairs would need a shuffle of the whole state for that, so they meet the
    demand rows instead, which are brought together by shop and title anyway.
    """
    few = pairs.count() <= BROADCAST_ROWS

    def of_pairs(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(pairs), SHOP_TITLE, "left_semi") if few else rows

    deliveries = (current_deliveries(of_pairs(state.deliveries.stored(buckets)))
                  .where((F.col("product_group") == F.lit(state.product_group)) & F.col("weekday").isNotNull()))
    est = newest_counts(of_pairs(state.estimates.stored(buckets))).select(*EST_KEY, "lost_qty", "n_versions")
    demand = dm.reconstruct_demand(deliveries, est).select(*SHOP_TITLE, "weekday", "demand", "n_rows").repartition(*SHOP_TITLE)
    if not few:
        demand = demand.join(pairs, SHOP_TITLE, "left_semi")
    policy = qt.optimal_quantity(demand, ["title_id", "shop_id", "weekday"], state.ratio)
    version = sum(table.head().version for table in (state.deliveries, state.estimates) if table.head())
    return pairs.join(policy.withColumn("listed", F.lit(True)), SHOP_TITLE, "left").select(
        *SHOP_TITLE, "weekday", "q_opt", F.coalesce("listed", F.lit(False)).alias("listed"), F.lit(version).cast("long").alias("version"))


def current_policy(state: PolicyState) -> DataFrame:
    """(title_id, shop_id, weekday, q_opt) after all batches so far."""
    spark = state.deliveries.spark
    if state.deliveries.head() is None and state.estimates.head() is None:
        return spark.createDataFrame([], "title_id long, shop_id long, weekday int, q_opt long")
    changes = spark.read.schema(POLICY_CHANGES).parquet(state.policy_path)
    newest = F.max("version").over(Window.partitionBy(*SHOP_TITLE))
    return (changes.withColumn("_newest", newest).where(F.col("listed") & (F.col("version") == F.col("_newest")))
            .select("title_id", "shop_id", "weekday", "q_opt").distinct())
