"""Sources, keyed upserts, streaming and the incremental refresh."""

import datetime as dt
import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from printstock.operators.deliveries import current_deliveries
from printstock.plans import policy
from printstock.schemas import LOST_ESTIMATES, SHOP_ISSUES
from printstock.sources.corrections import issues_table, merge_issue_batch
from printstock.streaming import estimates as st
from printstock.streaming.refresh import apply_batch, current_policy, open_state


def scratch():
    return tempfile.mkdtemp(prefix="printstock-test-")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_merge_is_order_and_batch_free_and_replay_safe(spark, small_dir):
    issues = spark.read.schema(SHOP_ISSUES).parquet(f"{small_dir}/shop_issues.parquet")
    want = sorted_rows(current_deliveries(issues))
    month = F.date_format("loaded_at", "yyyyMM")
    months = sorted(r[0] for r in issues.select(month).distinct().collect())
    coarse = issues_table(spark, scratch() + "/t", buckets=4)
    for i in range(0, len(months), 6):
        part = months[i:i + 6]
        merge_issue_batch(coarse, issues.where(month.isin(part)), f"b{i}")
    fine = issues_table(spark, scratch() + "/t", buckets=4)
    for m in reversed(months):                     # newest first: older loads must not win
        merge_issue_batch(fine, issues.where(month == m), m)
    assert not merge_issue_batch(fine, issues.where(month == months[0]), months[0])   # a replay is skipped
    assert sorted_rows(coarse.read()) == want == sorted_rows(fine.read())
    # A restart opens the table afresh and sees the same state.
    reopened = issues_table(spark, fine.path, buckets=4)
    assert sorted_rows(reopened.read()) == want and months[0] in reopened.applied_batches()
    # The bucket count is kept with the table: left out, it is taken over; a different one is refused.
    assert issues_table(spark, fine.path).buckets == 4
    try:
        issues_table(spark, fine.path, buckets=8)
    except ValueError:
        pass
    else:
        raise AssertionError("a table was reopened with another bucket count")


def test_a_correction_writes_only_its_own_rows(spark, small_dir):
    issues = spark.read.schema(SHOP_ISSUES).parquet(f"{small_dir}/shop_issues.parquet")
    table = issues_table(spark, scratch() + "/t", buckets=2)
    merge_issue_batch(table, issues, "all")
    # Made up: a few records loaded again, later and with another supply; they lie in both buckets.
    late = current_deliveries(issues).orderBy("shop_id", "title_id", "issue_key").limit(20).withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("interval 9 years")).withColumn("supply", F.lit(77).cast("long"))
    merge_issue_batch(table, late, "late")
    assert spark.read.parquet(f"{table.path}/data/v0000000002-*").count() == 20
    assert sorted_rows(table.read()) == sorted_rows(current_deliveries(issues.unionByName(late)))


def test_one_bucket_holding_every_row_is_written_by_many_tasks(spark, small_dir):
    issues = spark.read.schema(SHOP_ISSUES).parquet(f"{small_dir}/shop_issues.parquet")
    one = issues_table(spark, scratch() + "/t", buckets=1)
    # Adaptive execution would rightly merge this small input into one task; keep the planned tasks.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        merge_issue_batch(one, issues, "all")
    finally:
        spark.conf.set(key, before)
    files = one.read().inputFiles()
    assert len(files) > 1
    assert sorted_rows(one.read()) == sorted_rows(current_deliveries(issues))


def test_stream_keeps_newest_versions_across_restarts(spark, small_dir):
    est = spark.read.schema(LOST_ESTIMATES).parquet(f"{small_dir}/lost_estimates.parquet")
    source, out = scratch() + "/in", scratch()
    rank = F.pmod(F.xxhash64("shop_id", "issue_date", "estimated_at"), F.lit(3))
    # Arrival out of timestamp order: three files, each a hash slice of the rows.
    for i in range(3):
        est.where(rank == i).write.parquet(f"{source}/part{i}")
    for i in range(2):
        est.where(rank == i).coalesce(1).write.mode("append").parquet(f"{source}/flat")
    table = st.run_latest_estimates_stream(spark, f"{source}/flat", f"{out}/table", f"{out}/ckpt", files_per_batch=1)
    est.where(rank == 2).coalesce(1).write.mode("append").parquet(f"{source}/flat")
    table = st.run_latest_estimates_stream(spark, f"{source}/flat", f"{out}/table", f"{out}/ckpt", files_per_batch=1)
    newest = F.max("estimated_at").over(Window.partitionBy(
        "shop_id", "title_id", "issue_date"))
    want = (est.where(F.col("estimated_at").isNotNull()).withColumn("_n", newest)
            .where(F.col("estimated_at") == F.col("_n"))
            .select("shop_id", "title_id", "issue_date",
                    F.when(~F.isnan("lost_qty"), F.col("lost_qty")).alias("lost_qty"), "estimated_at"))
    got = st.kept_rows(table)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_refresh_equals_full_recomputation(spark, small_dir):
    issues = spark.read.schema(SHOP_ISSUES).parquet(f"{small_dir}/shop_issues.parquet")
    est = spark.read.schema(LOST_ESTIMATES).parquet(f"{small_dir}/lost_estimates.parquet")
    state = open_state(spark, scratch(), 0.88, buckets=4)
    half = F.date_trunc("quarter", "loaded_at")
    half_e = F.date_trunc("quarter", "estimated_at")
    quarters = sorted({r[0] for r in issues.select(half).distinct().collect()}
                      | {r[0] for r in est.select(half_e).distinct().collect() if r[0] is not None})
    for i, q in enumerate(quarters):
        e = est.where(half_e == F.lit(q))
        if i == 0:
            e = e.unionByName(est.where(F.col("estimated_at").isNull()))
        apply_batch(state, issues.where(half == F.lit(q)), e, f"q{i}")
        if i == len(quarters) // 2:
            apply_batch(state, issues.where(half == F.lit(q)), e, f"q{i}")     # replay after a stop
    full = policy.network_policy(issues, est, 0.88)
    assert sorted_rows(current_policy(state)) == sorted_rows(full)


def test_refresh_stores_only_the_rows_of_a_batch(spark, small_dir, monkeypatch):
    issues = spark.read.schema(SHOP_ISSUES).parquet(f"{small_dir}/shop_issues.parquet")
    est = spark.read.schema(LOST_ESTIMATES).parquet(f"{small_dir}/lost_estimates.parquet")
    monkeypatch.setattr("printstock.streaming.refresh.BROADCAST_ROWS", 5)    # the first batch has many pairs, the second few
    state = open_state(spark, scratch(), 0.88, buckets=1)
    apply_batch(state, issues, est, "all")
    assert sorted_rows(current_policy(state)) == sorted_rows(policy.network_policy(issues, est, 0.88))
    # Made up: one delivery and one estimate that came later.
    late = issues.where("issue_key >= 20230701").orderBy(*issues.columns).limit(1).withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("interval 9 years"))
    newer = est.where("estimated_at is not null and issue_date >= '2023-07-01'").orderBy(*est.columns).limit(1).withColumn(
        "estimated_at", F.col("estimated_at") + F.expr("interval 9 years")).withColumn("lost_qty", F.lit(50.0))
    apply_batch(state, late, newer, "late")
    for table in (state.deliveries, state.estimates):
        assert spark.read.parquet(f"{table.path}/data/v0000000002-*").count() == 1
    assert sorted_rows(current_policy(state)) == sorted_rows(policy.network_policy(issues.unionByName(late), est.unionByName(newer), 0.88))


def _workbook(values):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = "".join(f'<row r="{i}"><c r="B{i}"><v>{v}</v></c></row>' for i, v in enumerate(values, start=2))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c>'
                   '<c r="B1" t="inlineStr"><is><t>shop_id</t></is></c></row>'
                   f'{cells}</sheetData></worksheet>')
    return buf.getvalue()
