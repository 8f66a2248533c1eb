"""Sharing a limited print run among shops.

The next copy for a shop saves most where the chance to sell it is highest, so copies
go out by the share of past demands below them.  A title's shops can be many, so
nothing is sorted per title: histograms of the shares, then of the copy numbers,
then of the shop ids tell where the run ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Shops are counted in so many parts per title before one part is numbered.
SHOP_PARTS = 1024


def wanted_copies(distribution: DataFrame, by: Sequence[str], ratio: float) -> DataFrame:
    """Runs of copies that a shop should get if there are enough: ``by`` + [share, low, high].

    ``share`` of the group's demands lie below each of the copies ``low`` to ``high``
    (counted from 1); copies whose share reaches ``ratio`` cost more than they save.
    ``distribution`` holds the known demands only.
    """
    order = Window.partitionBy(*by).orderBy("demand")
    low = F.greatest(F.coalesce(F.lag("demand").over(order), F.lit(0)), F.lit(0)) + 1
    share = (F.col("n_le") - F.col("n_obs")) / F.col("n_total")
    return (distribution.select(*by, share.alias("share"), low.alias("low"), F.col("demand").alias("high"))
            .where((F.col("share") < F.lit(ratio)) & (F.col("low") <= F.col("high"))))


def _cut(counts: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Where ``left`` runs out among ``counts`` (by, left, key, n) in order of ``key``: by + [key, what is left there].

    No row for groups in which everything fits.
    """
    before = F.coalesce(F.sum("n").over(Window.partitionBy(*by).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (counts.withColumn("_before", before)
            .where((F.col("_before") <= F.col("left")) & (F.col("left") < F.col("_before") + F.col("n")))
            .select(*by, F.col(key).alias(f"cut_{key}"), (F.col("left") - F.col("_before")).alias("left")))


def allocate(copies: DataFrame, runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Copies sent per shop: ``by`` + [shop_id, quantity], shops without any left out.

    ``copies`` are the wanted copies (by, shop_id, share, low, high), ``runs`` the
    copies to share out (by, run).  Copies go by smallest share, then number, then
    shop id, until the run is spent.
    """
    by = list(by)
    size = F.col("high") - F.col("low") + 1
    shares = copies.groupBy(*by, "share").agg(F.sum(size).alias("n")).join(runs.withColumnRenamed("run", "left"), by)
    by_share = _cut(shares, by, "share")

    # Copies at the last share, by number: how many shops still take copy k changes only where a run of copies starts or ends.
    last = copies.join(by_share, by).where(F.col("share") == F.col("cut_share"))
    edges = last.select(*by, "left", F.explode(F.array(
        F.struct(F.col("low").alias("k"), F.lit(1).alias("shops")), F.struct((F.col("high") + 1).alias("k"), F.lit(-1).alias("shops")))).alias("e"))
    edges = edges.groupBy(*by, "left", F.col("e.k").alias("k")).agg(F.sum("e.shops").alias("shops"))
    order = Window.partitionBy(*by).orderBy("k")
    levels = edges.select(*by, "left", "k", F.sum("shops").over(order).alias("shops"), (F.lead("k").over(order) - F.col("k")).alias("numbers"))
    levels = levels.where("shops > 0").withColumn("n", F.col("shops") * F.col("numbers"))
    by_number = _cut(levels, by, "k").join(levels.select(*by, F.col("k").alias("cut_k"), "shops"), [*by, "cut_k"]).select(
        *by, (F.col("cut_k") + F.floor(F.col("left") / F.col("shops"))).alias("cut_k"), (F.col("left") % F.col("shops")).alias("left"))

    # Shops that would take that copy, by id: first the part of the ids in which the run ends, then the shop.
    final = last.drop("left").join(by_number, by).where("low <= cut_k and cut_k <= high")
    bounds = final.groupBy(*by).agg(F.min("shop_id").alias("first"), (F.floor((F.max("shop_id") - F.min("shop_id")) / SHOP_PARTS) + 1).alias("width"))
    final = final.join(bounds, by).withColumn("part", F.floor((F.col("shop_id") - F.col("first")) / F.col("width")))
    parts = _cut(final.groupBy(*by, "left", "part").agg(F.count("*").alias("n")), by, "part")
    shops = final.drop("left").join(parts, by).where(F.col("part") == F.col("cut_part")).select(*by, "left", "shop_id", F.lit(1).alias("n"))
    by_shop = _cut(shops, by, "shop_id").select(*by, "cut_shop_id")

    cuts = by_share.drop("left").join(by_number.drop("left"), by, "left").join(by_shop, by, "left")
    partly = (F.greatest(F.lit(0), F.least("high", F.col("cut_k") - 1) - F.col("low") + 1)
              + F.when((F.col("low") <= F.col("cut_k")) & (F.col("cut_k") <= F.col("high")) & (F.col("shop_id") < F.col("cut_shop_id")), 1).otherwise(0))
    sent = F.when(F.col("cut_share").isNull() | (F.col("share") < F.col("cut_share")), size).when(F.col("share") == F.col("cut_share"), partly).otherwise(0)
    return copies.join(cuts, by, "left").groupBy(*by, "shop_id").agg(F.sum(sent).cast("long").alias("quantity")).where("quantity > 0")
