"""Order quantities of many planning dates at once.

A demand row is history for some planning dates in a row, from the first one after
it was known to the last one before it fell out of the window.  So a group's rows stay
as they are, each with its span of dates, and every date takes its quantile from the
same sorted rows.  Writing a row once per date instead would multiply the rows
by the number of dates before anything is counted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_TASK = 500_000


def deal_by_group(stored: DataFrame, by: Sequence[str]) -> DataFrame:
    """A stored table dealt out by group, over more tasks the more rows it has, so that a task's memory doesn't grow."""
    tasks = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored.repartition(max(tasks, -(-stored.count() // ROWS_PER_TASK)), *by)


def passed(value: Column, steps: Sequence[int]) -> Column:
    """How many of the ``steps`` are at most ``value``.  Store it where it is used more than once: every step is looked at."""
    return F.size(F.filter(F.array(*map(F.lit, steps)), lambda s: s <= value))


def span_quantities(rows: pa.Table, by: Sequence[str], spans: Mapping[str, str], ratio: float) -> pa.Table:
    """The rows with a ``plan``, with the quantities of that date; whole groups, each in one piece, sorted by demand."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for c in by:
        key = rows[c].to_numpy()
        new[1:] |= key[1:] != key[:-1]
    group = np.cumsum(new) - 1
    known = rows["demand"].is_valid().to_numpy()
    demand, n, since = rows["demand"].fill_null(0).to_numpy(), rows["n_rows"].to_numpy(), rows["since"].to_numpy()
    asked = np.flatnonzero(rows["plan"].is_valid().to_numpy())
    out, plan_asked = rows.take(pa.array(asked)), rows["plan"].fill_null(0).to_numpy()[asked]
    for name, upto in spans.items():
        end = rows[upto].to_numpy()
        found, missing = np.zeros(len(asked), np.int64), np.ones(len(asked), bool)
        for plan in np.unique(plan_asked):
            at = np.flatnonzero((since <= plan) & (plan < end))
            total = np.bincount(group[at], n[at], group[-1] + 1)
            at = at[known[at]]
            own, count = group[at], n[at]
            running, first = np.cumsum(count), np.flatnonzero(np.diff(own, prepend=-1))
            before = np.repeat(running[first] - count[first], np.diff(np.append(first, len(own))))
            reached = np.flatnonzero((running - before) / total[own] >= ratio)
            reached = reached[np.diff(own[reached], prepend=-1) != 0]
            quantity = np.full(group[-1] + 1, -1)
            quantity[own[reached]] = at[reached]
            here = np.flatnonzero(plan_asked == plan)
            row = quantity[group[asked[here]]]
            found[here], missing[here] = demand[row], row < 0
        out = out.append_column(name, pa.array(found, mask=missing))
    return out


def planned(rows: DataFrame, by: Sequence[str], spans: Mapping[str, str], ratio: float) -> DataFrame:
    """The ``rows`` that have a ``plan``, with a quantity for that planning date per entry of ``spans``.

    A row (``by``, demand, n_rows, since, plan, ...) counts ``n_rows`` times on the dates
    from ``since`` to before the column that ``spans`` names for the quantity.  The quantity is
    the smallest known demand whose share of all rows of the group, unknown demands included,
    reaches ``ratio``; null if there is none.  ``rows`` must be dealt out by group.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            if not len(table):
                continue
            # The last group may go on in the next batch.
            same = np.logical_and.reduce([table[c].to_numpy() == table[c][-1].as_py() for c in by])
            whole = len(table) - int(same.sum())
            if whole:
                yield from span_quantities(table.slice(0, whole), by, spans, ratio).combine_chunks().to_batches()
            rest = table.slice(whole)
        if rest is not None:
            yield from span_quantities(rest, by, spans, ratio).combine_chunks().to_batches()

    kinds = T.StructType([*rows.schema.fields, *(T.StructField(name, T.LongType()) for name in spans)])
    return rows.sortWithinPartitions(*by, "demand").mapInArrow(judge, kinds)
