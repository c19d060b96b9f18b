"""A run follows its input files, and small faults of single cells stay small."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelspark.functions import lead_id_from_text, money
from funnelspark.functions.parse import number_text
from funnelspark.operators import intake
from funnelspark.plans import queries as q
from funnelspark.plans.funnel import Funnel, funnel
from funnelspark.plans.jobs import read_package_states, write_report_package
from funnelspark.sources.files import path_exists
from funnelspark.streaming.refresh import history_incremental_refresh


def test_new_export_replaces_the_old_result(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    cards = spark.read.parquet(f"{source}/crm_leads.parquet")
    for name in ("crm_users", "crm_events", "crm_pipelines", "advisor_roster", "intake_files", "intake_cells"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    target = f"{tmp_path}/crm_leads.parquet"
    cards.where("lead_id % 2 = 0").write.parquet(target)
    before = q.lead_cards(spark, str(tmp_path)).count()
    cards.write.mode("overwrite").parquet(target)
    assert before < q.lead_cards(spark, str(tmp_path)).count() == cards.select("lead_id").distinct().count()


def test_closed_run_leaves_no_folder(spark, data_dir):
    run = Funnel(spark, f"{data_dir}/sf0.001")
    assert run.cohort.count() > 0 and path_exists(spark, run.run_dir)
    run.close()
    assert not path_exists(spark, run.run_dir)


def test_history_reads_the_moves_of_cohort_leads_only(spark, data_dir):
    run = Funnel(spark, f"{data_dir}/sf0.001")
    assert run.history.count() > 0
    kept = spark.read.parquet(f"{run.run_dir}/cohort_moves")
    assert {r.type for r in kept.select("type").distinct().collect()} == {"lead_added", "lead_status_changed"}
    assert 0 < kept.count() < run.events.count() and kept.join(run.cohort, "lead_id", "left_anti").count() == 0
    run.close()


def test_overlong_numbers_are_null(spark):
    df = spark.createDataFrame([("99999999999999999999",), ("1e300",), ("12.0",)], "t string")
    rows = df.select(lead_id_from_text(F.col("t")).alias("lead"), money(F.col("t")).alias("money")).collect()
    assert [r.lead for r in rows] == [None, None, 12]
    assert rows[0].money is None and rows[2].money == 12


def test_number_text_has_no_exponent(spark):
    df = spark.createDataFrame([(12345678.5,), (0.1,), (3.0,), (-0.00025,)], "n double")
    assert [r.t for r in df.select(number_text(F.col("n")).alias("t")).collect()] == ["12345678.5", "0.1", "3", "-0.00025"]


def test_empty_cohort_has_no_period(spark):
    with pytest.raises(Exception, match="no leads"):
        intake.cohort_period(spark.createDataFrame([], "lead_id long, cohort_ts timestamp_ntz")).collect()


def test_cutoff_package_has_no_later_moves(spark, data_dir, tmp_path):
    run = funnel(spark, f"{data_dir}/sf0.01")
    cutoff = dt.datetime(2026, 3, 30, 23, 59, 59)
    path = write_report_package(run, str(tmp_path), cutoff.date(), "T", cutoff)
    assert spark.read.parquet(f"{path}/timeline").where(F.col("change_ts") > F.lit(cutoff).cast("timestamp_ntz")).count() == 0
    assert read_package_states(spark, str(tmp_path), cutoff.date(), "T").count() > 0


def test_refresh_by_batches_equals_full_build(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = history_incremental_refresh(spark, root)
    full = q.lead_history_build(spark, root).select(got.columns)
    assert got.count() == full.count() > 0
    assert got.exceptAll(full).count() == 0
