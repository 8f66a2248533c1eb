"""The chance of a pilot's change against all equally large sets of shops."""

import datetime as dt
import itertools

import numpy as np
import pytest

from printstock.operators import chance

SCHEMA = "cohort_name string, shop_id long, pilot boolean, change double"


def exact_chance(pilots, controls):
    changes = pilots + controls
    sets = [sum(s) / len(pilots) for s in itertools.combinations(changes, len(pilots))]
    return sum(s <= sum(pilots) / len(pilots) + 1e-9 for s in sets) / len(sets)


# Made-up changes of pilot shops and of others.
TRIALS = {"clear": ([-5.0, -4.0, -6.0], [0.0, 1.0, -1.0, 2.0, 0.5, -0.5, 1.5]),
          "none": ([0.1, -0.1, 0.3, 1.0], [0.0, 0.2, -0.3, 0.4, -1.0, 0.6]),
          "ties": ([1.0, 1.0], [1.0, 1.0, 1.0]), "one": ([-1.0], [-2.0, 3.0, 4.0])}


@pytest.mark.parametrize("block", [2048, 3])
def test_chance_equals_that_of_all_sets(spark, monkeypatch, block):
    monkeypatch.setattr(chance, "BLOCK_SHOPS", block)
    rows = [(name, i, i < len(p), x) for name, (p, c) in TRIALS.items() for i, x in enumerate(p + c)]
    rows += [("no controls", 1, True, 1.0), ("no pilots", 1, False, 1.0)]
    found = {r.cohort_name: r for r in chance.chance_of_change(spark.createDataFrame(rows, SCHEMA)).collect()}
    for name, (pilots, controls) in TRIALS.items():
        assert (found[name].pilot_shops, found[name].control_shops) == (len(pilots), len(controls))
        assert found[name].pilot_change == pytest.approx(np.mean(pilots))
        assert found[name].chance == pytest.approx(exact_chance(pilots, controls), abs=0.02)
    assert found["no controls"].chance is None and found["no pilots"].chance is None and found["no pilots"].pilot_change is None


def test_changes_of_shops(spark):
    # Made-up deliveries: shop 1 is in the trial, 2 in another one, 3 and 4 in none; 4 has nothing before.
    rows = [(1, 20240301, 5, 3, 0.0), (1, 20240310, 5, 5, 1.0), (1, 20240311, 9, 3, 0.0), (2, 20240301, 5, 5, 0.0), (2, 20240310, 5, 1, 0.0),
            (3, 20240225, 5, 5, 0.0), (3, 20240224, 99, 5, 0.0), (3, 20240310, 4, 5, 0.0), (3, 20240309, None, 5, 0.0), (4, 20240310, 4, 5, 0.0)]
    demand = spark.createDataFrame([(*r, 1) for r in rows], "shop_id long, issue_key int, supply long, demand long, lost_qty double, n_rows long")
    listing = spark.createDataFrame([("a", 1, dt.date(2024, 3, 10)), ("b", 2, dt.date(2025, 1, 1))], "cohort_name string, shop_id long, test_start date")
    found = {tuple(r) for r in chance.shop_changes(demand, listing, c_u=3.0, c_o=1.0).collect()}
    assert found == {("a", 1, True, -2.0), ("a", 3, False, 3.0)}
