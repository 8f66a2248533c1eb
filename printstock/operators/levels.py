"""Levels of a demand history: where it moved for good, and not just for a day."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Issue days of a stretch, at least; costs within this distance count as equal.
LEAST_DAYS, EQUAL = 4, 1e-9


def stretches(x: np.ndarray) -> list[int]:
    """Where each stretch of ``x`` starts.

    A stretch costs the squared deviations from its mean and a fee that grows with the
    day-to-day noise, so a new level must explain more than noise would.  The cheapest
    cut is built up from the cheapest cuts of all beginnings; of equal ones the
    longest last stretch wins.
    """
    n = len(x)
    if n < 2 * LEAST_DAYS:
        return [0]
    fee = np.mean(np.diff(x) ** 2) * np.log(n)
    x = x - x.mean()
    total, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x ** 2))
    least, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    least[0] = 0
    for end in range(LEAST_DAYS, n + 1):
        first = np.arange(end - LEAST_DAYS + 1)
        cost = least[first] + squares[end] - squares[first] - (total[end] - total[first]) ** 2 / (end - first) + fee
        start[end] = np.flatnonzero(cost <= cost.min() + EQUAL)[0]
        least[end] = cost[start[end]]
    found = [int(start[n])]
    while found[-1]:
        found.append(int(start[found[-1]]))
    return found[::-1]


def demand_levels(days: DataFrame) -> DataFrame:
    """One row per level for ``days`` (title_id, shop_id, weekday, issue_key, demand), one row per issue day.

    (title_id, shop_id, weekday, level, first_issue, last_issue, days, mean_demand),
    levels counted from 1.  A group has one row per issue day, so it fits one list.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, group in enumerate(batch.column(3)):
                keys, x = (np.array(v) for v in zip(*((d["issue_key"], d["demand"]) for d in group.as_py())))
                starts = stretches(x)
                rows += [(i, k + 1, keys[a], keys[b - 1], b - a, x[a:b].mean()) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(x)]))]
            own, *values = zip(*rows) if rows else [()] * 6
            kinds = [pa.int32()] * 3 + [pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(own, pa.int64())) for c in range(3)),
                                              *(pa.array(v, k) for v, k in zip(values, kinds))],
                                             names=["title_id", "shop_id", "weekday", "level", "first_issue", "last_issue", "days", "mean_demand"])

    groups = days.groupBy("title_id", "shop_id", "weekday").agg(F.array_sort(F.collect_list(F.struct("issue_key", "demand"))).alias("days"))
    return groups.mapInArrow(cut, "title_id long, shop_id long, weekday int, level int, first_issue int, last_issue int, days long, mean_demand double")
