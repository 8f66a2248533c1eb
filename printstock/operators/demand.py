"""Reconstructed (uncensored) demand.

A sold-out day hides demand: the shop sold everything it got.  The estimate of
missed sales puts it back: ``demand = round_half_even(sold + lost_qty)`` with
``sold = supply - returned`` (not clamped) and a missing estimate counting 0.

Demand rows carry ``n_rows``: how many input rows each stands for (one per
matching estimate version, at least one).  Aggregates weight by it; only
``expand_rows`` turns them back into one output row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from printstock.functions.newsvendor import fill_lost_sales, integer_demand, net_sales
from printstock.operators import deliveries as dl
from printstock.operators import estimates as es
from printstock.session import stored_table

KEY = ["shop_id", "title_id", "issue_key"]
#: Titles that are sent to every task, at most.
MOST_TITLES = 100_000


def of_titles_in_group(shop_issues: DataFrame, lost_estimates: DataFrame, product_group: int = 7) -> tuple[DataFrame, DataFrame]:
    """Both tables without titles that no load ever put in ``product_group``.

    The group of a delivery is that of its newest load, so it is only known after the
    loads have been shuffled.  A title outside the group can be left out before: none of its
    loads can win.  What stays is the same demand.  A catalogue of more than ``MOST_TITLES``
    titles in the group isn't sent to every task, and the tables stay as they are.
    """
    # A missing title is kept or left out together with title 0.
    title = F.coalesce("title_id", F.lit(0))
    titles = shop_issues.where(F.col("product_group") == F.lit(product_group)).select(title.alias("_title")).distinct()
    titles = stored_table(titles, "titles")
    if titles.count() > MOST_TITLES:
        return shop_issues, lost_estimates
    issues, estimates = (rows.join(F.broadcast(titles), title == F.col("_title"), "left_semi") for rows in (shop_issues, lost_estimates))
    return issues, estimates


def reconstruct_demand(deliveries: DataFrame, versions: DataFrame, round_demand: bool = True,
                       on: list[str] | None = None) -> DataFrame:
    """Deliveries left-joined to weighted estimate versions, with ``sold`` and ``demand``.

    ``on`` is the join key, (shop_id, title_id, issue_key) unless extended
    (for example by a run label when two runs are computed together).
    """
    joined = deliveries.join(versions, on or KEY, "left")
    sold = net_sales()
    return (joined
            .withColumn("sold", sold)
            .withColumn("demand", integer_demand(sold + fill_lost_sales(), round_demand))
            .withColumn("n_rows", F.coalesce(F.col("n_versions"), F.lit(1)).cast("long"))
            .drop("n_versions"))


def demand_rows(shop_issues: DataFrame, lost_estimates: DataFrame, product_group: int = 7,
                start_key: int | None = None, end_key: int | None = None,
                versions: str = "latest", require_weekday: bool = True) -> DataFrame:
    """Weighted demand rows of one product group, issue keys in ``[start_key, end_key)``.

    Columns: shop_id, title_id, issue_key, weekday, product_group, supply,
    returned, loaded_at, lost_qty, sold, demand, n_rows.
    """
    deliveries = dl.usable_deliveries(shop_issues, product_group, start_key, end_key, require_weekday)
    vers = es.estimates(lost_estimates, versions, start_key, end_key)
    return reconstruct_demand(deliveries, vers)


EXPAND_CHUNK = 10_000


def expand_weighted(weighted: DataFrame, weight: str = "n_rows", chunk: int = EXPAND_CHUNK,
                    number: str = "_copy") -> DataFrame:
    """One row per represented input row; the weight column is kept.

    A ``number`` other than the default names a column that counts the copies of a row from 1.

    Every row is cut into pieces of at most ``chunk`` copies, and the pieces are
    dealt out by a hash of the row and the piece before they are expanded, so
    no task generates a large share of the copies, whatever the weights.
    """
    w = F.col(weight).cast("long")
    pieces = weighted.where(w > 0).withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((w - 1) / chunk))))
    tasks = int(weighted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.repartition(tasks, F.xxhash64(*weighted.columns, "_piece"))
    size = F.least(F.lit(chunk).cast("long"), w - F.col("_piece") * F.lit(chunk))
    copies = pieces.withColumn(number, F.explode(F.sequence(F.lit(1), size.cast("int"))))
    return copies.withColumn(number, F.col(number) + F.col("_piece") * F.lit(chunk)).drop("_copy", "_piece")


def expand_rows(weighted: DataFrame, weight: str = "n_rows") -> DataFrame:
    """One row per represented input row, without the weight column."""
    return expand_weighted(weighted, weight).drop(weight)
