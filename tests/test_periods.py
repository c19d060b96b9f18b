"""Runs of several intake periods, and reports as they were known before."""

import dataclasses
import datetime as dt
import logging
import os

import pytest
from pyspark.sql import functions as F

from funnelspark.config import DEFAULT
from funnelspark.operators.compare import change_name, changed_rows
from funnelspark.plans import jobs
from funnelspark.plans import queries as q
from funnelspark.plans.funnel import funnel


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def files_below(path):
    return {(os.path.join(d, f), os.stat(os.path.join(d, f)).st_mtime_ns) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_periods_keep_their_own_outputs(spark, root, tmp_path):
    march, later = (DEFAULT.period_from, DEFAULT.period_to), (dt.date(2026, 5, 1), None)
    board = jobs.period_backfill(spark, root, str(tmp_path), (march, later))
    own = board.where(F.col("period_from") == F.lit(march[0])).drop("period_from", "period_to")
    whole = q.advisor_effectiveness_cutoff(spark, root).select(own.columns)
    assert own.count() == whole.count() > 1 and own.exceptAll(whole).count() == 0
    assert {r.period_to for r in board.where(F.col("period_from") == F.lit(later[0])).collect()} == {DEFAULT.as_of.date()}

    before, rows = files_below(tmp_path), sorted(board.collect())
    jobs.period_job(funnel(spark, root), str(tmp_path), *march)
    assert before <= files_below(tmp_path)
    assert sorted(jobs.period_leaderboards(spark, str(tmp_path)).collect()) == rows
    records = jobs.latest_manifest(spark, str(tmp_path), "period_from").collect()
    assert sorted((r.job, r.period_from) for r in records) == [(j, p) for j in ("cohort", "history", "intake", "leaderboard") for p in (march[0], later[0])]
    cohort = next(r for r in records if r.job == "cohort" and r.period_from == march[0])
    assert (cohort.first_day, cohort.last_day, cohort.leads) == tuple(q.cohort_period(spark, root).first())


def test_without_a_record_the_cohort_gives_the_period(spark, root, tmp_path):
    run = jobs.recorded_run(funnel(spark, root), str(tmp_path))
    first, last, _ = q.cohort_period(spark, root).first()
    assert (run.cfg.period_from, run.cfg.period_to, run.cfg.cutoff.date()) == (first, last, last)


def test_report_as_known_before_an_export(spark, root, tmp_path):
    """The earlier version equals a report over tables that never had the later events."""
    for name in ("crm_leads", "crm_users", "crm_pipelines", "advisor_roster", "intake_files", "intake_cells"):
        os.symlink(f"{root}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{root}/crm_events.parquet").where("export_file < 'events/export_006'").write.parquet(f"{tmp_path}/crm_events.parquet")
    columns = ["advisor_name", "lead_id", "category", "idle_days", "first_won_ts"]
    then = q.advisor_current_state_cutoff(spark, str(tmp_path)).select(columns)
    now = q.advisor_current_state_cutoff(spark, root).select(columns)
    found = {(r.advisor_name, r.lead_id): r.change for r in q.late_event_restatement(spark, root).collect()}
    old, new = ({r[:2]: r[2:] for r in map(tuple, df.collect())} for df in (then, now))
    assert found == {k: "added" if k not in old else "removed" if k not in new else "changed"
                     for k in old | new if old.get(k) != new.get(k)}
    assert q.late_event_restatement(spark, str(tmp_path)).count() == 0


def test_changes_add_up(spark, root):
    found = q.report_changes(spark, root)
    moves = found.groupBy("advisor_name").agg((F.count_if(F.col("change") == "entered") - F.count_if(F.col("change") == "left")).alias("n"))
    counts = [{r.advisor_name: r["count"] for r in f(spark, root).groupBy("advisor_name").count().collect()}
              for f in (q.advisor_current_state_cutoff, q.advisor_current_state_live)]
    net = {r.advisor_name: r.n for r in moves.collect()}
    assert all(counts[0].get(a, 0) + net.get(a, 0) == counts[1].get(a, 0) for a in counts[0] | counts[1])


def test_compared_tables_treat_null_as_a_value(spark):
    old = spark.createDataFrame([(1, None, 5), (2, "a", 5), (None, "b", 5), (4, "x", 1)], "k int, v string, extra int")
    new = spark.createDataFrame([(1, None, 6), (2, None, 5), (None, "b", 5), (5, None, None)], "k int, v string, extra int")
    rows = changed_rows(old, new, ["k"], ["v"], ("extra",)).select("k", change_name("in", "out", "other"), "old.v", "new.extra").collect()
    assert sorted(map(tuple, rows)) == [(2, "other", "a", 5), (4, "out", "x", None), (5, "in", None, None)]


def test_packages_hold_their_own_day_and_leads(spark, root, tmp_path, caplog, monkeypatch):
    monkeypatch.setitem(jobs.STATUS_PACKAGES, "nobody_", ("NO SUCH STATUS",))
    with caplog.at_level(logging.WARNING):
        figures = jobs.status_report_packages(spark, root, str(tmp_path)).where("advisor_name = 'TOTAL'").collect()
    day = DEFAULT.cutoff.date()
    assert "nobody_" in caplog.text and not os.path.exists(jobs.package_path(str(tmp_path), day, "nobody_"))
    for row in figures:
        path = jobs.published_package(spark, str(tmp_path), day, row.package)
        sales = spark.read.parquet(f"{path}/sales")
        assert sales.count() == row.day_sales and sales.where(F.to_date("first_won_ts") != F.lit(day)).count() == 0
        assert spark.read.parquet(f"{path}/totals").first().day_amount == row.day_amount
        numbers = spark.read.parquet(f"{path}/state").groupBy("advisor_name").agg(F.max("row_pos").alias("last"), F.count("*").alias("n"))
        assert numbers.where("last <> n").count() == 0


def test_intake_tables_and_listings(spark, root, tmp_path):
    kept = jobs.publish_intake(spark, root, str(tmp_path))
    loc = jobs.latest_manifest(spark, str(tmp_path)).first().location
    for source in DEFAULT.sources:
        table = spark.read.parquet(f"{loc}/sources/{source.name}")
        own = kept.where(F.col("source") == source.name)
        assert table.columns == ["position", *source.output_columns] and table.count() == own.count() > 0
        status = table.select("position", F.col(source.status_column).alias("status"))
        assert status.exceptAll(own.select("position", "status")).count() == 0
    run = funnel(spark, root)
    assert jobs.current_listing(spark, f"{tmp_path}/anomalies") is None
    first, second = (jobs.anomaly_listing_job(run, f"{tmp_path}/anomalies") for _ in range(2))
    assert first != second == jobs.current_listing(spark, f"{tmp_path}/anomalies")
    lines = spark.read.text(f"{second}/text").count()
    assert lines == spark.read.parquet(f"{second}/by_reason").count() > 0
