"""Restarts after a stop, and inputs stored as one file or as a folder."""

import math
import uuid

import numpy as np
import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from printstock.session import fresh_output_path
from printstock.sources.keyed import PIECES, BucketedTable, CommitRefused
from printstock.sources.tables import Tables
from printstock.streaming import estimates as st
from printstock.streaming import refresh

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])


@pytest.mark.parametrize("stop_at", ["data", "log"])
def test_a_stopped_commit_is_repeated(spark, monkeypatch, stop_at):
    path = fresh_output_path(spark, "stopped")
    table = BucketedTable(spark, path, SCHEMA, ["k"], 4)
    rows = spark.createDataFrame([(k, k) for k in range(20)], SCHEMA)
    table.commit(rows, range(4), "first")
    newer = rows.withColumn("v", F.col("v") + 100)

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if stop_at == "data":
            patch.setattr(type(newer), "inputFiles", stop)
        else:
            patch.setattr(BucketedTable, "_publish", stop)
        with pytest.raises(RuntimeError):
            table.commit(newer, range(4), "second")
    again = BucketedTable(spark, path, SCHEMA, ["k"])
    assert again.applied_batches() == {"first"}
    again.commit(newer, range(4), "second")
    found = BucketedTable(spark, path, SCHEMA, ["k"])
    assert sorted(r.v for r in found.read().collect()) == list(range(100, 120))


def test_two_writers_from_one_state(spark):
    path = fresh_output_path(spark, "writers")
    rows = spark.createDataFrame([(k, k) for k in range(20)], SCHEMA)
    BucketedTable(spark, path, SCHEMA, ["k"], 4).commit(rows, range(4), "first")
    one, two = (BucketedTable(spark, path, SCHEMA, ["k"]) for _ in range(2))
    one.commit(one.read().unionByName(spark.createDataFrame([(100, 1)], SCHEMA)), range(4), "one")
    more = spark.createDataFrame([(200, 2)], SCHEMA)
    with pytest.raises(CommitRefused):
        two.commit(two.read().unionByName(more), range(4), "two")
    two = BucketedTable(spark, path, SCHEMA, ["k"])
    assert two.has_applied("one") and not two.has_applied("two")
    two.commit(two.read().unionByName(more), range(4), "two")
    found = BucketedTable(spark, path, SCHEMA, ["k"])
    assert found.applied_batches() == {"first", "one", "two"} and found.head().version == 3
    assert sorted(r.k for r in found.read().collect()) == [*range(20), 100, 200]


def test_added_rows_are_stored_beside_the_others(spark):
    def largest(rows):
        return rows.groupBy("k").agg(F.max("v").alias("v"))

    table = BucketedTable(spark, fresh_output_path(spark, "added"), SCHEMA, ["k"], 2, largest)
    table.add(spark.createDataFrame([(k, 0) for k in range(100)], SCHEMA), range(2), "first")
    want = dict.fromkeys(range(100), 0)
    for i in range(1, 2 * PIECES + 2):
        batch = {k: (i * 7 + k) % 11 for k in (0, 1, 2, 3, 100 + i)}
        rows = spark.createDataFrame(list(batch.items()), SCHEMA)
        table.add(rows, table.touched(rows), f"batch {i}")
        if i < PIECES - 1:
            assert spark.read.parquet(f"{table.path}/data/v{i + 1:010d}-*").count() == len(batch)
        want.update({k: max(v, want.get(k, 0)) for k, v in batch.items()})
    assert max(len(pieces) for pieces in table.pieces().values()) < PIECES
    again = BucketedTable(spark, table.path, SCHEMA, ["k"], merge=largest)
    assert {r.k: r.v for r in again.read().collect()} == want


def test_a_batch_is_found_again_until_it_is_merged(spark):
    table = BucketedTable(spark, fresh_output_path(spark, "found"), SCHEMA, ["k"], 3, DataFrame.distinct)
    assert table.add(spark.createDataFrame([], SCHEMA)) == 0 and table.head() is None and table.added().isEmpty()
    for i in range(1, PIECES):
        batch = [(i, i), (i, i), (None, i), (1, None)]
        assert table.add(spark.createDataFrame(batch, SCHEMA), batch=f"batch {i}") == i
        assert sorted(map(str, table.added().collect())) == sorted(str(Row(k=k, v=v)) for k, v in batch)
    assert table.add(spark.createDataFrame([(0, 0)], SCHEMA)) == PIECES and table.added() is None
    want = {(i, i) for i in range(PIECES)} | {(None, i) for i in range(1, PIECES)} | {(1, None)}
    assert {tuple(r) for r in table.read().collect()} == want


def test_a_refresh_computes_its_batch_once(spark, small_dir):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    tables = Tables(spark, small_dir)
    state = refresh.open_state(spark, fresh_output_path(spark, "refresh"), 0.88, buckets=2)
    issues, estimates = (t.mapInArrow(counted, t.schema) for t in (tables.shop_issues, tables.lost_estimates))
    refresh.apply_batch(state, issues, estimates, "all")
    assert seen.value == tables.shop_issues.count() + tables.lost_estimates.count()


def test_a_table_logged_without_levels_takes_more_rows(spark):
    path = fresh_output_path(spark, "levels")
    table = BucketedTable(spark, path, SCHEMA, ["k"], 1, DataFrame.distinct)
    table.commit(spark.createDataFrame([(1, 1)], SCHEMA), [0], "first")
    entry = spark.read.json(f"{path}/commits/0000000001.json").first().asDict(recursive=True)
    entry["version"] = 2
    for piece in entry["buckets"]:
        del piece["level"]
    table._publish(Row(**entry))
    table = BucketedTable(spark, path, SCHEMA, ["k"], merge=DataFrame.distinct)
    for k in range(2, PIECES + 2):
        table.add(spark.createDataFrame([(k, k), (1, 1)], SCHEMA), [0])
    assert sorted(r.k for r in table.read().collect()) == list(range(1, PIECES + 2))


def test_a_batch_of_one_shop_writes_only_its_groups(spark, small_dir):
    tables = Tables(spark, small_dir)
    state = refresh.open_state(spark, fresh_output_path(spark, "refresh"), 0.88, buckets=2)
    refresh.apply_batch(state, tables.shop_issues, tables.lost_estimates, "all")
    shop = refresh.current_policy(state).groupBy("shop_id").count().orderBy(F.desc("count")).first().shop_id
    # Made up: the shop's deliveries all move to another product group, so its quantities go.
    moved = tables.shop_issues.where(F.col("shop_id") == shop).withColumn("product_group", F.lit(1)).withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("interval 9 years"))
    before = {tuple(r) for r in refresh.current_policy(state).collect()}
    for _ in range(2):  # the second time as after a stop
        refresh.apply_batch(state, moved, tables.lost_estimates.limit(0), "moved")
        changes = spark.read.parquet(state.policy_path)
        newest = changes.where(F.col("version") == changes.agg(F.max("version")).first()[0])
        assert {r.shop_id for r in newest.collect()} == {shop}
        assert {tuple(r) for r in refresh.current_policy(state).collect()} == {r for r in before if r[1] != shop}


def test_a_stream_reads_a_file_and_a_folder_alike(spark, small_dir):
    file = f"{small_dir}/lost_estimates.parquet"
    folder = f"{fresh_output_path(spark, 'folder')}/lost_estimates.parquet"
    spark.read.parquet(file).repartition(3).write.parquet(folder)
    out = fresh_output_path(spark, f"stream-{uuid.uuid4().hex}")
    one, many = (st.kept_rows(st.run_latest_estimates_stream(spark, source, f"{out}/{k}/table", f"{out}/{k}/ckpt"))
                 for k, source in enumerate((file, folder)))
    assert one.count() == many.count() > 0 and one.exceptAll(many).isEmpty()


def posterior_by_quadrature(x):
    """Mean and sd of mu and sigma by plain sums over a fine grid."""
    mu = np.linspace(0, 300, 12_001)[:, None]
    sigma = np.exp(np.linspace(math.log(0.005), math.log(90), 1500))[None, :]
    log = -(len(x) - 1) * np.log(sigma) - (((x - x.mean()) ** 2).sum() + len(x) * (x.mean() - mu) ** 2) / (2 * sigma ** 2) - sigma ** 2 / 200
    w = np.exp(log - log.max())
    out = []
    for v in (mu, sigma):
        mean = (w * v).sum() / w.sum()
        out.append((mean, math.sqrt((w * v * v).sum() / w.sum() - mean ** 2)))
    return out
