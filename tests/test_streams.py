"""Streams and tables that take small additions: any order, repeated batches, restarts."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from funnelspark.operators.crm import latest_cards
from funnelspark.plans import queries as q
from funnelspark.plans.funnel import funnel
from funnelspark.streaming import jobs
from funnelspark.streaming.refresh import HistoryTable
from funnelspark.streaming.tables import GroupedTable, KeyedTable

SCHEMA = "k long, export string, pos int, value string"


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def same(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_newest_record_wins_in_any_order(spark, tmp_path):
    batches = [[(1, "a", 1, "old"), (2, "a", 2, "only"), (1, "a", 3, "later")], [(1, "b", 0, "new"), (3, "b", 1, None), (None, "b", 2, "null key")],
               [(3, "a", 9, "older"), (4, "c", 0, "x")]]
    expected = {1: "new", 2: "only", 3: None, 4: "x", None: "null key"}
    for n, order in enumerate(itertools.permutations(batches)):
        table = KeyedTable(spark, str(tmp_path / str(n)), SCHEMA, ["k"], ["export", "pos"], buckets=3)
        assert table.read().count() == 0
        for i, rows in enumerate([*order, order[-1]]):
            table.add(min(i, 2), spark.createDataFrame(rows, SCHEMA))
            if i == n % 3:
                table.compact()
        assert {r.k: r.value for r in table.read().collect()} == expected
        near = spark.createDataFrame([(1,)], "k long")
        assert {r.k: r.value for r in table.read(near).collect()}.items() <= expected.items()
        assert table.read(near).where("k = 1").first().value == "new"


def test_an_addition_leaves_other_folders_alone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"], ["export", "pos"])
    table.add(0, spark.range(100).selectExpr("id AS k", "'a' AS export", "0 AS pos", "'x' AS value"))
    before = {f.name: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    table.add(1, spark.createDataFrame([(5, "b", 0, "y")], SCHEMA))
    after = {f.name: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    assert before.items() <= after.items() and len(after) == len(before) + 1
    plan = table.read(spark.createDataFrame([(5,)], "k long"))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(key_bucket" in plan or "PartitionFilters: [key_bucket" in plan


def test_groups_are_replaced_whole(spark, tmp_path):
    table = GroupedTable(spark, str(tmp_path), SCHEMA, "k")
    rows = [(1, "a", 1, "x"), (1, "a", 2, "y"), (2, "a", 1, "z")]
    table.replace(0, spark.createDataFrame([(1,), (2,)], "k long"), spark.createDataFrame(rows, SCHEMA))
    for _ in range(2):
        table.replace(1, spark.createDataFrame([(1,)], "k long"), spark.createDataFrame([], SCHEMA))
    assert [tuple(r) for r in table.read().collect()] == rows[2:] and table.has(1) and not table.has(2)


def land(df, folder, parts):
    """One file for each part, so that a workbook or an export arrives in several."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns[:3]), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/{len(os.listdir(folder)):03}")


def test_events_arrive_in_any_order_with_a_restart(spark, root, tmp_path):
    events, leads = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("crm_events", "crm_leads"))
    os.mkdir(tmp_path / "landing")
    late = F.col("export_file") < "events/export_004"
    for wave in (~late, late, late):  # the last exports come first, the others twice
        land(events.where(wave), tmp_path / "landing", 2)
        jobs.dedup_event_stream(spark, f"{tmp_path}/landing/*", events.schema, f"{tmp_path}/events", f"{tmp_path}/a", files_per_batch=1)
        jobs.stage_count_stream(spark, f"{tmp_path}/landing/*", events.schema, f"{tmp_path}/latest", f"{tmp_path}/b")
    assert same(jobs.landed_events(spark, f"{tmp_path}/events", events.schema, leads), q.funnel_events(spark, root))
    last = (events.where("type = 'lead_status_changed'").groupBy(F.col("entity_id").alias("lead_id"))
            .agg(F.max(F.struct("created_at", "event_id")).alias("m")).select("lead_id", "m.*"))
    assert same(last, jobs.status_table(spark, f"{tmp_path}/latest").read())


def test_workbooks_arrive_in_parts(spark, root, tmp_path):
    files, cells = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("intake_files", "intake_cells"))
    table = jobs.CohortTable(spark, f"{tmp_path}/cohort", files.schema, cells.schema)
    for name in ("files", "cells"):
        os.mkdir(tmp_path / name)
    for wave in (1, 0):  # headers come last, and each file record before or after its rows
        land(cells.where(F.col("row_no") > 20 if wave else F.col("row_no") <= 25), tmp_path / "cells", 2)
        land(files.where(F.col("file_id") % 2 == wave), tmp_path / "files", 1)
        jobs.cohort_stream(spark, f"{tmp_path}/files/*", f"{tmp_path}/cells/*", table, f"{tmp_path}/progress", files_per_batch=1)
    assert same(table.read(), q.cohort_build(spark, root))
    assert same(table.rejects.read(), q.intake_file_reject(spark, root))


def test_refresh_goes_on_after_a_stop(spark, root, tmp_path):
    run = funnel(spark, root)
    cards, events = run.t.crm_leads, run.t.crm_events

    def opened():
        return HistoryTable(spark, str(tmp_path), run.cohort, run.t.crm_pipelines, run.t.crm_users, cards.schema, events.schema)

    old = F.col("export_file") < "events/export_003"
    opened().apply(0, None, events.where(~old))  # moves of leads without a card yet
    opened().apply(1, cards, None)
    table = opened()
    table.cards.add(2, cards.limit(0))  # a stop in the middle of a batch
    table.events.add(2, jobs.crm.dedup_events(events.where(old)))
    assert not table.history.has(2)
    for _ in range(2):
        opened().apply(2, None, events.where(old))
    assert same(opened().read(), q.lead_history_build(spark, root))
    assert same(table.cards.read(), latest_cards(cards))


def test_reading_near_values_leaves_other_records_out(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], ["export", "pos"], buckets=1)
    table.add(0, spark.createDataFrame([(k, "a", k, "v") for k in range(9)], SCHEMA))
    near = spark.createDataFrame([(3,), (5,)], "k long")
    assert sorted(r.k for r in table.read(near).collect()) == [3, 5]


def test_a_table_that_outgrows_the_shuffle_partitions_is_read_in_more_tasks(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], ["export", "pos"])
    for batch in range(2):
        table.add(batch, spark.range(1000).selectExpr("id AS k", f"'{batch}' AS export", "0 AS pos", "'v' AS value"))
    names = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"
    before = [spark.conf.get(n) for n in names]
    try:
        for name, value in zip(names, ("1", "4096")):
            spark.conf.set(name, value)
        rows = table.read()
        assert rows.rdd.getNumPartitions() > 1
        assert rows.count() == 1000 and rows.where("export = '1'").count() == 1000
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
