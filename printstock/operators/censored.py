"""Missed sales estimated from deliveries alone.

Where copies came back, demand equals the copies sold.  Where none came back, the
shop sold out, and demand is only known to be at least that high.  With Poisson
demand, one mean per shop, title and weekday makes both kinds of days most likely
together; it then says how much demand a sold-out day is likely to have hidden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS, PRECISION = 100, 1e-14


def hazard(least: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """P(demand = least - 1) / P(demand >= least) for Poisson demand; 0 where ``least`` is 0.

    Its inverse is the sum of mean^(k + 1) / (least (least + 1) ... (least + k)) over k >= 0,
    positive terms that need no logarithms.  Where the sum is beyond 1e20 the result
    can't matter any more.
    """
    first = np.maximum(least, 1)
    term = mean / first
    total, k = term.copy(), 0
    while np.any((term > 1e-17 * total) & (total < 1e20)):
        k += 1
        with np.errstate(over="ignore"):
            term = term * mean / (first + k)
            total = total + term
    with np.errstate(divide="ignore"):
        return np.where(least > 0, 1 / total, 0.0)


def most_likely_mean(owner: np.ndarray, sold: np.ndarray, sold_out: np.ndarray, groups: int) -> np.ndarray:
    """The Poisson mean per group that makes its days most likely; NaN where all days sold out.

    The slope of the log-likelihood falls with the mean and is zero between all sales
    divided by all days and all sales divided by the days that didn't sell out.
    """
    total = np.bincount(owner, sold, groups)
    days, open_days = np.bincount(owner, minlength=groups), np.bincount(owner, ~sold_out, groups)
    mean = total / np.maximum(1, days)
    low, high = mean.copy(), total / np.maximum(1, open_days)
    out, least = owner[sold_out], sold[sold_out].astype(np.float64)
    known = np.bincount(owner[~sold_out], sold[~sold_out], groups)
    todo = (total > 0) & (open_days > 0) & (low < high)
    for _ in range(STEPS):
        if not todo.any():
            break
        asked = todo[out]
        at = mean[out[asked]]
        h = hazard(least[asked], at)
        slope = known[todo] / mean[todo] - open_days[todo] + np.bincount(out[asked], h, groups)[todo]
        bend = -known[todo] / mean[todo] ** 2 + np.bincount(out[asked], h * ((least[asked] - 1) / at - 1 - h), groups)[todo]
        low[todo] = np.where(slope >= 0, mean[todo], low[todo])
        high[todo] = np.where(slope <= 0, mean[todo], high[todo])
        with np.errstate(divide="ignore", invalid="ignore"):
            step = mean[todo] - slope / bend
        inside = (step >= low[todo]) & (step <= high[todo])
        after = np.where(inside, step, (low[todo] + high[todo]) / 2)
        moved = np.abs(after - mean[todo]) > PRECISION * after
        mean[todo] = after
        todo[np.flatnonzero(todo)[~moved]] = False
    return np.where(open_days > 0, mean, np.nan)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        days = batch.column(3)
        owner = np.repeat(np.arange(batch.num_rows), days.value_lengths().to_numpy())
        issue_key, sold, sold_out = days.flatten().flatten()
        sold_, out = sold.to_numpy(), sold_out.to_numpy(zero_copy_only=False)
        mean = most_likely_mean(owner, sold_, out, batch.num_rows)[owner[out]]
        with np.errstate(invalid="ignore"):
            known = ~np.isnan(mean)
            expected = np.where(known, mean, 1.0)
            lost = np.maximum(0, expected * (1 + hazard(sold_[out].astype(np.float64), expected)) - sold_[out])
        rows = pa.array(owner[out])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), issue_key.filter(sold_out), batch.column(2).take(rows),
             sold.filter(sold_out), pa.array(mean, mask=~known), pa.array(lost, mask=~known)],
            names=["shop_id", "title_id", "issue_key", "weekday", "sold", "mean_demand", "lost_qty"])


def missed_sales(deliveries: DataFrame) -> DataFrame:
    """Expected missed sales of every sold-out delivery, from current deliveries with a weekday.

    (shop_id, title_id, issue_key, weekday, sold, mean_demand, lost_qty); deliveries
    with missing or impossible numbers (``returned`` below 0 or above ``supply``) are left
    out.  Both estimates are NULL where every day of the group sold out.  A group has one
    row per issue day, so its days travel as one short list, and groups are solved
    side by side in each task.
    """
    days = deliveries.where("0 <= returned and returned <= supply and weekday is not null").select(
        "shop_id", "title_id", "weekday",
        F.struct("issue_key", (F.col("supply") - F.col("returned")).alias("sold"), (F.col("returned") == 0).alias("sold_out")).alias("day"))
    groups = days.groupBy("shop_id", "title_id", "weekday").agg(F.collect_list("day").alias("days"))
    return groups.where(F.exists("days", lambda d: d["sold_out"])).mapInArrow(
        _solve, "shop_id long, title_id long, issue_key int, weekday int, sold long, mean_demand double, lost_qty double")
