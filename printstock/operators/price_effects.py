"""Expected ticket prices from additive effects on the logarithm of the price.

A route has an effect of its own, and so has each value of a few attributes (train
type, class, fare).  Tickets are first counted per combination.  Route effects are
taken out route by route, which leaves one small system of equations for the values
of the attributes, whatever the number of routes and tickets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from printstock.session import stored_table

#: Relative size below which an eigenvalue, or a disagreement of best-fitting effects, counts as zero.
FLAT, AGREE = 1e-12, 1e-6


@dataclass
class Effects:
    """Best-fitting effects of the attribute values, and the directions in which they could move without a worse fit."""

    values: np.ndarray
    free: np.ndarray


def solve(equations: np.ndarray) -> Effects:
    """The effects for the normal equations (square matrix, then the right side as last column)."""
    matrix, right = (equations[:, :-1] + equations[:, :-1].T) / 2, equations[:, -1]
    scale = 1 / np.sqrt(np.where(np.diag(matrix) > 0, np.diag(matrix), 1))
    sizes, directions = np.linalg.eigh(matrix * scale[:, None] * scale)
    flat = sizes <= FLAT * max(1, len(sizes))
    used = directions[:, ~flat]
    values = scale * (used @ ((used.T @ (scale * right)) / sizes[~flat]))
    return Effects(values, np.linalg.qr(scale[:, None] * directions[:, flat])[0])


def _route(cells: list[dict], n_values: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Of one route: the value numbers and priced tickets of its cells, the share of its tickets per value, mean log price."""
    places = np.array([c["places"] for c in cells])
    n = np.array([c["n"] for c in cells], dtype=float)
    share = np.zeros(n_values)
    np.add.at(share, places, (n / n.sum())[:, None])
    return places, n, share, sum(c["total"] for c in cells) / n.sum()


def _equations(n_values: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_values, n_values + 1))
        for batch in batches:
            for cells in batch.column("cells").to_pylist():
                cells = [c for c in cells if c["n"]]
                if cells:
                    places, n, share, mean = _route(cells, n_values)
                    rows = np.zeros((len(cells), n_values))
                    np.put_along_axis(rows, places, 1, axis=1)
                    rows -= share  # differences from the route's mean: its own effect drops out
                    sums[:, :-1] += rows.T @ (rows * n[:, None])
                    sums[:, -1] += rows.T @ (np.array([c["total"] for c in cells]) - n * mean)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "value"])
    return add_up


def _expect(effects: Effects):
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, prices = [], []
            for cells in batch.column("cells").to_pylist():
                priced = [c for c in cells if c["n"]]
                if priced:
                    _, _, share, mean = _route(priced, len(effects.values))
                    places = np.array([c["places"] for c in cells])
                    logs = mean - share @ effects.values + effects.values[places].sum(axis=1)
                    moves = np.abs(effects.free[places].sum(axis=1) - share @ effects.free).max(axis=1, initial=0)
                    numbers += [c["cell"] for c in cells]
                    prices += [float(np.exp(x)) if move < AGREE else None for x, move in zip(logs, moves)]
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(prices, pa.float64())], names=["cell", "expected_price"])
    return expect


def expected_prices(tickets: DataFrame, route: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """``tickets`` with ``expected_price``, from the tickets with a finite price above 0.

    Null where best-fitting effects disagree: a route or value without prices, or one
    that no priced tickets connect with the rest.  A null attribute is a value of its own.
    A route is handled as one row with its combinations of attribute values, whose number
    doesn't grow with the tickets.
    """
    names = [*route, *attributes]
    usable = (F.col("price") > 0) & (F.col("price") < float("inf"))
    cells = tickets.groupBy(*names).agg(F.count_if(usable).alias("n"), F.coalesce(F.sum(F.when(usable, F.ln("price"))), F.lit(0.0)).alias("total"))
    cells = stored_table(cells.withColumn("cell", F.monotonically_increasing_id()), "price-cells")

    value = F.array(*(F.struct(F.lit(i).alias("attribute"), F.col(c).cast("string").alias("value")) for i, c in enumerate(attributes)))
    values = sorted((tuple(r) for r in cells.select(F.inline(value)).distinct().collect()), key=str)
    numbered = cells.sparkSession.createDataFrame([(*v, i) for i, v in enumerate(values)], "attribute int, value string, place int")
    placed = cells
    for i, c in enumerate(attributes):
        mine = numbered.where(F.col("attribute") == i).select(F.col("value").alias(f"_value_{i}"), F.col("place").alias(f"_place_{i}"))
        placed = placed.join(mine, F.col(c).cast("string").eqNullSafe(F.col(f"_value_{i}")))
    places = F.array(*(f"_place_{i}" for i in range(len(attributes)))).alias("places")
    routes = stored_table(placed.select(*route, F.struct("cell", "n", "total", places).alias("cell")).groupBy(*route).agg(
        F.sort_array(F.collect_list("cell")).alias("cells")).select("cells"), "price-routes")

    equations = np.zeros((len(values), len(values) + 1))
    sums = routes.mapInArrow(_equations(len(values)), "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    for place, total in sums.collect():
        equations.flat[place] = total
    found = routes.mapInArrow(_expect(solve(equations)), "cell long, expected_price double")
    expected = stored_table(cells.join(found, "cell").select(*(F.col(c).alias(f"_{c}") for c in names), "expected_price"), "expected-prices")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]
    return tickets.join(expected, same, "left").select(*tickets.columns, "expected_price")
