"""The policy replayed week by week, each week planned only from what was known before it.

What is known about a delivery changes as loads and estimates arrive.  Every version
of a record therefore gets the span of planning days on which it was the current one;
a year of plans then comes from one pass over the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from printstock.functions.newsvendor import shortfall, surplus
from printstock.operators import deliveries as dl
from printstock.operators import demand as dm
from printstock.operators import estimates as es
from printstock.operators import replay as rp
from printstock.operators.costs import priced
from printstock.operators.scenarios import Scenario, get_scenario
from printstock.plans.policy import GROUP, PRODUCT_GROUP, SCENARIO
from printstock.session import stored_table
from printstock.sources.tables import Tables

YEAR = 2024


def mondays(year: int) -> list[dt.date]:
    first = dt.date(year, 1, 1)
    first += dt.timedelta(days=-first.weekday() % 7)
    return [day for day in (first + dt.timedelta(weeks=k) for k in range(54)) if day.year == year]


def _plan_after(moment: Column, first: dt.date, plans: int) -> Column:
    """Number of the first planning day after a timestamp, counted from 0; ``plans`` if there is none."""
    start = int(dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    weeks = F.floor((F.unix_micros(moment) - F.lit(start)) / F.lit(7 * 86_400 * 1_000_000)) + 1
    return F.least(F.lit(plans), F.greatest(F.lit(0), weeks)).cast("int")


def _spans(versions: DataFrame, stamp: str, first: dt.date, plans: int) -> DataFrame:
    """``versions`` with the planning days [since, upto) on which each was its key's newest.

    ``first`` marks each key's oldest version, ``last`` the one that is still its newest.
    """
    order = Window.partitionBy(*dm.KEY).orderBy(stamp)
    return (versions.withColumn("_later", F.lead(stamp).over(order)).withColumn("first", F.lag(stamp).over(order).isNull())
            .withColumn("since", _plan_after(F.col(stamp), first, plans))
            .withColumn("upto", F.when(F.col("_later").isNull(), plans).otherwise(_plan_after(F.col("_later"), first, plans)))
            .withColumn("last", F.col("_later").isNull()).drop("_later"))


def known_demand(shop_issues: DataFrame, lost_estimates: DataFrame, first: dt.date, plans: int,
                 product_group: int = PRODUCT_GROUP) -> DataFrame:
    """Weighted demand rows, each with the planning days [since, upto) on which it was what the tables said, and ``last``."""
    loads = shop_issues.groupBy(*dm.KEY, "loaded_at").agg(F.max(dl.version_order().dropFields("loaded_at")).alias("v")).select(*dm.KEY, "loaded_at", "v.*")
    loads = _spans(loads, "loaded_at", first, plans).where((F.col("product_group") == F.lit(product_group)) & F.col("weekday").isNotNull())
    loads = loads.select(*dm.KEY, "weekday", "supply", "returned", "since", "upto", "last")

    dated = es.dated_versions(lost_estimates).where(F.col("estimated_at").isNotNull())
    # Copies are counted before the counts of a key are brought together, for all steps up to the join.
    counts = dated.groupBy(*dm.KEY, "estimated_at", "lost_qty").agg(F.count("*").alias("n_versions")).repartition(*dm.KEY)
    versions = counts.groupBy(*dm.KEY, "estimated_at").agg(F.collect_list(F.struct("lost_qty", "n_versions")).alias("rows"))
    versions = _spans(versions, "estimated_at", first, plans)
    # Until the first estimate there was none, so the first one comes with a row for the days before it.
    versions = versions.withColumn("none", F.explode(F.when(F.col("first"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    no_rows = F.array(F.struct(F.lit(None).cast("double").alias("lost_qty"), F.lit(1).cast("long").alias("n_versions")))
    versions = versions.select(
        *dm.KEY, F.when(F.col("none"), 0).otherwise(F.col("since")).alias("e_since"),
        F.when(F.col("none"), F.col("since")).otherwise(F.col("upto")).alias("e_upto"), (F.col("last") & ~F.col("none")).alias("e_last"),
        F.inline(F.when(F.col("none"), no_rows).otherwise(F.col("rows"))))
    rows = dm.reconstruct_demand(loads, versions)
    return rows.select(*dm.KEY, "weekday", "supply", "lost_qty", "demand", "n_rows",
                       F.greatest("since", F.coalesce("e_since", F.lit(0))).alias("since"),
                       F.least("upto", F.coalesce("e_upto", F.lit(plans))).alias("upto"),
                       (F.col("last") & F.coalesce("e_last", F.lit(True))).alias("last"))


def simulate_weekly_planning(shop_issues: DataFrame, lost_estimates: DataFrame, scenario: Scenario, year: int = YEAR,
                             product_group: int = PRODUCT_GROUP) -> DataFrame:
    """(week_start, rows, actual_cost, policy_cost) for every week of ``year`` that starts in it.

    A week is planned on its Monday from earlier issue days, with the loads and
    estimates that had arrived by then, and judged by what the tables say now, up to the
    last issue day with missed sales.  Rows without a demand or a planned quantity don't count.
    """
    days = mondays(year)
    keys = [d.year * 10000 + d.month * 100 + d.day for d in [*days, days[-1] + dt.timedelta(weeks=1)]]
    key, n = F.col("issue_key"), F.col("n_rows")
    # Planning days up to the issue day; the last of them starts its week.
    tables = dm.of_titles_in_group(shop_issues, lost_estimates, product_group)
    rows = known_demand(*tables, days[0], len(days), product_group).withColumn("passed", rp.passed(key, keys))
    rows = stored_table(rows, "known-demand")
    horizon = rows.where("last and lost_qty > 0").agg(F.max("issue_key")).first()[0] or 0
    tested = F.col("last") & (key <= F.lit(horizon)) & F.col("demand").isNotNull() & F.col("passed").between(1, len(days))
    rows = rows.select(*GROUP, "demand", "supply", "n_rows", F.greatest("since", "passed").alias("since"), "upto",
                       F.when(tested, F.col("passed") - 1).alias("plan"))
    both = rp.planned(rp.deal_by_group(rows, GROUP).where("plan is not null or since < upto"), GROUP, {"q_opt": "upto"}, scenario.ratio)
    totals = both.where("q_opt is not null").groupBy(F.col("plan").alias("week")).agg(
        F.sum(n).alias("rows"), F.sum(shortfall("supply", "demand") * n).alias("short"), F.sum(surplus("supply", "demand") * n).alias("over"),
        F.sum(shortfall("q_opt", "demand") * n).alias("p_short"), F.sum(surplus("q_opt", "demand") * n).alias("p_over"))
    return totals.select(F.date_add(F.lit(days[0]), F.col("week") * 7).alias("week_start"), "rows",
                         priced(F.col("short"), F.col("over"), scenario.c_u, scenario.c_o).alias("actual_cost"),
                         priced(F.col("p_short"), F.col("p_over"), scenario.c_u, scenario.c_o).alias("policy_cost"))


def simulate_weekly_planning_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return simulate_weekly_planning(t.shop_issues, t.lost_estimates, get_scenario(t.cost_scenarios, SCENARIO))
