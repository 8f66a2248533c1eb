"""Could a pilot's result be chance?  A permutation test over shops.

Equally many shops are drawn at random, again and again, from those of the pilot and
those outside any pilot; the share of draws that did as well as the pilot is the
chance of such a result without any effect.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from printstock.functions.keys import date_to_key, key_to_date
from printstock.operators.costs import priced
from printstock.operators.pilot import horizons, listed_rows, shop_days
from printstock.session import stored_table

#: Random sets per pilot; the share found is off by 0.0035 at most in two of three runs.
DRAWS = 20_000
#: Shops that one task draws from, on average.
BLOCK_SHOPS = 2048
#: Mean changes closer than this are equal.
TOLERANCE = 1e-9


def shop_changes(rows: DataFrame, listing: DataFrame, c_u: float, c_o: float, days_before: int = 14) -> DataFrame:
    """(cohort_name, shop_id, pilot, change) for the shops of each trial and those on no list.

    ``change`` is a shop's mean cost during the trial minus that in the ``days_before``
    days before it; shops without a cost in both are left out.
    """
    days = stored_table(shop_days(rows), "shop-days")
    last = horizons(listed_rows(days, listing, days_before))
    trials = listing.groupBy("cohort_name").agg(F.min("test_start").alias("start")).join(last, "cohort_name")
    trials = trials.where(F.col("horizon") >= date_to_key("start"))
    calendar = trials.select("cohort_name", "start", F.explode(F.sequence(
        F.date_sub("start", days_before), key_to_date("horizon"))).alias("day"))
    calendar = stored_table(calendar.select(
        "cohort_name", date_to_key("day").alias("issue_key"), (F.col("day") < F.col("start")).alias("before")), "trial-days")

    def mean(phase: Column) -> Column:
        short, over, n = (F.sum(F.when(phase, F.col(c))) for c in ("short", "over", "n"))
        return F.try_divide(priced(short, over, c_u, c_o), n)

    change = mean(~F.col("before")) - mean(F.col("before"))
    changes = days.join(calendar, "issue_key").groupBy("cohort_name", "shop_id").agg(change.alias("change")).where("change is not null")
    here = listing.select("cohort_name", "shop_id", F.lit(True).alias("pilot"))
    listed = listing.select("shop_id", F.lit(True).alias("listed")).distinct()
    return (changes.join(here, ["cohort_name", "shop_id"], "left").join(listed, "shop_id", "left")
            .where("pilot or listed is null").select("cohort_name", "shop_id", F.coalesce("pilot", F.lit(False)).alias("pilot"), "change"))


def drawn_sums(values: np.ndarray, sizes: np.ndarray, block: int, picks: int, seed: int) -> np.ndarray:
    """What block ``block`` adds to the sum of ``picks`` random values, once per draw.

    All blocks of a pilot draw from one seed how many values each of them gives, so
    together they give ``picks``, and every set of values is equally likely.
    """
    given = np.random.default_rng(seed).multivariate_hypergeometric(sizes, picks, size=DRAWS, method="marginals")[:, block]
    random = np.random.default_rng([seed, block])
    sums = np.zeros(DRAWS)
    step = max(1, (1 << 20) // len(values))
    for low in range(0, DRAWS, step):
        taken = given[low:low + step]
        mixed = random.permuted(np.broadcast_to(values, (len(taken), len(values))), axis=1)
        sums[low:low + step] = np.where(np.arange(len(values)) < taken[:, None], mixed, 0).sum(axis=1)
    return sums


def _draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sums = drawn_sums(np.array(row["changes"]), np.array([s["n"] for s in row["sizes"]]),
                              [s["block"] for s in row["sizes"]].index(row["block"]), row["pilot_shops"], zlib.crc32(row["cohort_name"].encode()))
            yield pa.RecordBatch.from_arrays([pa.array([row["cohort_name"]] * DRAWS), pa.array(np.arange(DRAWS, dtype=np.int32)), pa.array(sums)],
                                             names=["cohort_name", "draw", "total"])


def chance_of_change(changes: DataFrame) -> DataFrame:
    """(cohort_name, pilot_shops, control_shops, pilot_change, chance) from the ``changes`` of shops.

    ``pilot_change`` is the mean change of the pilot's shops, ``chance`` the share of
    random sets of as many shops whose mean change is at most that; null without
    shops on either side.  The draws depend on the pilot's name and its shops' changes only.
    """
    changes = stored_table(changes, "shop-changes")
    pilots = stored_table(changes.groupBy("cohort_name").agg(
        F.count_if("pilot").alias("pilot_shops"), F.count_if(~F.col("pilot")).alias("control_shops"),
        F.avg(F.when(F.col("pilot"), F.col("change"))).alias("pilot_change")), "pilots")
    tested = pilots.where("pilot_shops > 0 and control_shops > 0")
    n_blocks = F.ceil((F.col("pilot_shops") + F.col("control_shops")) / BLOCK_SHOPS)
    blocks = changes.join(tested, "cohort_name").groupBy(
        "cohort_name", "pilot_shops", F.pmod(F.xxhash64("shop_id"), n_blocks).alias("block")).agg(F.sort_array(F.collect_list("change")).alias("changes"))
    blocks = stored_table(blocks, "shop-blocks")
    sizes = blocks.groupBy("cohort_name").agg(F.sort_array(F.collect_list(F.struct("block", F.size("changes").alias("n")))).alias("sizes"))
    # One row per pilot and block is little data but much work, so rows are dealt over all tasks.
    dealt = blocks.join(sizes, "cohort_name").repartition(blocks.sparkSession.sparkContext.defaultParallelism, "cohort_name", "block")
    draws = dealt.mapInArrow(_draw, "cohort_name string, draw int, total double").groupBy("cohort_name", "draw").agg(F.sum("total").alias("total"))
    as_good = F.col("total") / F.col("pilot_shops") <= F.col("pilot_change") + TOLERANCE
    chances = draws.join(tested, "cohort_name").groupBy("cohort_name").agg(F.avg(as_good.cast("double")).alias("chance"))
    return pilots.join(chances, "cohort_name", "left")
