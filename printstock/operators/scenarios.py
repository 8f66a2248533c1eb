"""Cost scenarios: named unit costs and their critical ratios.

The scenario table is configuration, a handful of rows.  Jobs that evaluate
several scenarios turn each ratio into a literal, so one pass over the demand
distribution serves a whole block of scenarios without a join; more scenarios than a
block holds take more passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from printstock.functions.newsvendor import critical_ratio, critical_ratio_column

#: Scenarios that one pass evaluates side by side, a column each.
BLOCK = 256


@dataclass(frozen=True)
class Scenario:
    name: str
    c_u: float
    c_o: float

    @property
    def ratio(self) -> float:
        return critical_ratio(self.c_u, self.c_o)


def scenario_ratios(cost_scenarios: DataFrame) -> DataFrame:
    """Every scenario with ``valid`` and its ratio; invalid scenarios get a NULL ratio."""
    valid = (F.col("c_u") > 0) & (F.col("c_o") >= 0)
    return cost_scenarios.select(
        "scenario", "c_u", "c_o",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        critical_ratio_column("c_u", "c_o").alias("ratio"))


def rejected_scenarios(cost_scenarios: DataFrame) -> DataFrame:
    """Error report: the scenarios that cannot give a ratio, and why."""
    reason = (F.when(F.col("c_u").isNull() | F.col("c_o").isNull(), F.lit("missing cost"))
               .when(~(F.col("c_u") > 0), F.lit("a missing copy costs nothing (c_u isn't above 0)"))
               .when(~(F.col("c_o") >= 0), F.lit("a copy left over brings money in (c_o is below 0)")))
    return (cost_scenarios.select("scenario", "c_u", "c_o", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def scenario_blocks(cost_scenarios: DataFrame) -> list[list[Scenario]]:
    """All valid scenarios by name, in blocks; one empty block if there are none."""
    rows = scenario_ratios(cost_scenarios).where("valid").select("scenario", "c_u", "c_o").collect()
    found = sorted((Scenario(r.scenario, r.c_u, r.c_o) for r in rows), key=lambda s: s.name)
    return [found[k:k + BLOCK] for k in range(0, max(1, len(found)), BLOCK)]


def get_scenario(cost_scenarios: DataFrame, name: str) -> Scenario:
    """One named scenario; an unknown or invalid scenario is an error."""
    rows = cost_scenarios.where(F.col("scenario") == F.lit(name)).select("scenario", "c_u", "c_o").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"cost scenario {name!r} found {len(rows)} times")
    s = Scenario(rows[0].scenario, rows[0].c_u, rows[0].c_o)
    s.ratio  # validates
    return s
