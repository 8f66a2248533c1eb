"""What the demand history says about itself: substitutes, odd days, lasting changes, and how sure a quantity is.

* ``title_substitution`` shows which titles sell more than usual when another one is sold out.
* ``unusual_issue_days`` finds days on which a branch's demand was far from usual.
* ``demand_levels`` cuts a history where demand moved to a new level.
* ``policy_confidence`` gives the range in which an order quantity would lie had
  history turned out slightly differently.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from printstock.functions.keys import is_valid_key, key_to_date
from printstock.operators import deliveries as dl
from printstock.operators import demand as dm
from printstock.operators import hierarchy as hi
from printstock.operators import levels as lv
from printstock.operators import quantile as qt
from printstock.operators import replay as rp
from printstock.operators.scenarios import get_scenario
from printstock.plans.policy import GROUP, HISTORY_START, PRODUCT_GROUP, SCENARIO
from printstock.session import stored_table
from printstock.sources.tables import Tables

NEAR_DAYS = 28
LOW, HIGH = 0.05, 0.95


def title_substitution(shop_issues: DataFrame, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """(title_id, other_title_id, days, other_sold, expected_sold): sales of other titles on days when ``title_id`` sold out.

    ``expected_sold`` is what the other title would have sold at its usual share of the
    shop's remaining sales, as on days when ``title_id`` was still there.  All rows of a shop
    are in one place, so its titles pair up day by day without another shuffle.
    """
    sold = (dl.usable_deliveries(shop_issues, product_group)
            .where("supply > 0 and 0 <= returned and returned <= supply")
            .select("shop_id", "issue_key", F.struct("title_id", "weekday", (F.col("supply") - F.col("returned")).alias("sold"),
                                                     (F.col("returned") == 0).alias("out")).alias("t")))
    days = sold.repartition("shop_id").groupBy("shop_id", "issue_key").agg(F.collect_list("t").alias("titles"), F.sum("t.sold").alias("total"))
    pairs = days.select("shop_id", "total", "titles", F.explode("titles").alias("a")).select("shop_id", "total", "a", F.explode("titles").alias("b"))
    pairs = pairs.where("a.title_id <> b.title_id").withColumn("rest", F.col("total") - F.col("a.sold"))
    out = F.col("a.out")
    usual = pairs.groupBy("shop_id", F.col("a.weekday").alias("weekday"), F.col("a.title_id").alias("title_id"), F.col("b.title_id").alias("other_title_id")).agg(
        F.sum(F.when(~out, F.col("b.sold"))).alias("usual_sold"), F.sum(F.when(~out, F.col("rest"))).alias("usual_rest"),
        F.count(F.when(out, 1)).alias("days"), F.sum(F.when(out, F.col("b.sold"))).alias("sold"), F.sum(F.when(out, F.col("rest"))).alias("rest"))
    return (usual.where("days > 0 and usual_rest > 0").groupBy("title_id", "other_title_id")
            .agg(F.sum("days").alias("days"), F.sum("sold").alias("other_sold"),
                 F.sum(F.col("usual_sold") / F.col("usual_rest") * F.col("rest")).alias("expected_sold")))


def title_substitution_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_substitution(Tables(spark, tables_dir).shop_issues)


def unusual_issue_days(shop_issues: DataFrame, lost_estimates: DataFrame, outlets: DataFrame, near_days: int = NEAR_DAYS,
                       product_group: int = PRODUCT_GROUP) -> DataFrame:
    """(branch_id, issue_key, rows, demand, usual_demand, ratio) per branch and issue day.

    A row's usual demand is the mean of its shop, title and weekday on other days at most
    ``near_days`` before or after; rows without such days don't count.
    """
    rows = dm.demand_rows(shop_issues, lost_estimates, product_group).where(F.col("demand").isNotNull() & is_valid_key("issue_key"))
    rows = stored_table(rows.select(*GROUP, "issue_key", "demand", "n_rows"), "known-demand")
    n = F.col("n_rows")
    days = rp.deal_by_group(rows, GROUP).groupBy(*GROUP, "issue_key").agg(F.sum(n).alias("rows"), F.sum(F.col("demand") * n).alias("demand"))
    days = days.withColumn("day", F.unix_date(key_to_date("issue_key")))
    near = Window.partitionBy(*GROUP).orderBy("day").rangeBetween(-near_days, near_days)
    others, their_rows = F.sum("demand").over(near) - F.col("demand"), F.sum("rows").over(near) - F.col("rows")
    days = days.withColumn("usual", F.try_divide(others, their_rows) * F.col("rows")).where("usual is not null")
    found = hi.attach_hierarchy(days, outlets, "branch_id").groupBy("branch_id", "issue_key").agg(
        F.sum("rows").alias("rows"), F.sum("demand").alias("demand"), F.sum("usual").alias("usual_demand"))
    return found.withColumn("ratio", F.try_divide("demand", "usual_demand"))


def unusual_issue_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unusual_issue_days(t.shop_issues, t.lost_estimates, t.outlets)


def demand_levels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels of demand of every title in every shop on every weekday."""
    t = Tables(spark, tables_dir)
    rows = dm.demand_rows(*dm.of_titles_in_group(t.shop_issues, t.lost_estimates)).where("demand is not null").repartition(*GROUP)
    days = rows.groupBy(*GROUP, "issue_key").agg((F.sum(F.col("demand") * F.col("n_rows")) / F.sum("n_rows")).alias("demand"))
    return lv.demand_levels(days)


@lru_cache(maxsize=1 << 16)
def chance_of_reaching(least: int, n: int, share: int) -> float:
    """P(at least ``least`` of ``n`` draws hit), where ``share`` of ``n`` rows are hits."""
    if share >= n or least <= 0:
        return 1.0
    if share <= 0:
        return 0.0
    hits = np.arange(least, n + 1)
    # log of n over k, from sums of logarithms
    logs = np.append(0, np.cumsum(np.log(np.arange(1, n + 1))))
    p = share / n
    return float(min(1.0, np.exp(logs[n] - logs[hits] - logs[n - hits] + hits * math.log(p) + (n - hits) * math.log1p(-p)).sum()))


def policy_confidence(shop_issues: DataFrame, lost_estimates: DataFrame, ratio: float, low: float = LOW, high: float = HIGH,
                      start_key: int | None = HISTORY_START, product_group: int = PRODUCT_GROUP) -> DataFrame:
    """(title_id, shop_id, weekday, n, q_opt, q_low, q_high): the quantity, and its range over resampled histories.

    A history drawn anew from a group's ``n`` rows has a quantity of at most d if enough
    draws are at or below d, so the chance follows from the binomial distribution,
    without any drawing.
    """
    dist = qt.demand_distribution(dm.demand_rows(shop_issues, lost_estimates, product_group, start_key), GROUP, colocate=True)

    @F.pandas_udf("double")
    def chance(n: pd.Series, at_most: pd.Series) -> pd.Series:
        def one(total: int, hits: int) -> float:
            least = math.ceil(ratio * total)
            least += (least / total < ratio) - ((least - 1) / total >= ratio)  # by the same division as the quantile
            return chance_of_reaching(least, total, hits)

        return pd.Series([one(int(a), int(b)) for a, b in zip(n, at_most)], dtype=float)

    dist = dist.withColumn("chance", chance("n_total", "n_le"))

    def reaching(p: float) -> F.Column:
        return F.min(F.when(F.col("chance") >= p, F.col("demand")))

    return dist.groupBy(*GROUP).agg(F.max("n_total").alias("n"), qt.quantile_expr(ratio).alias("q_opt"),
                                    reaching(low).alias("q_low"), reaching(high).alias("q_high"))


def policy_confidence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return policy_confidence(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO).ratio)
