"""Reports on moves, wins, drift and idle leads, with expected rows worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from funnelspark.operators import crm, reports
from funnelspark.plans.funnel import funnel
from funnelspark.plans.jobs import STATUS_PACKAGES, status_report_packages

START = dt.datetime(2026, 3, 1)


def moves(spark, rows):
    """History rows of (lead, seq, day, pipeline, stage), with the pipeline of the row before."""
    before = {(lead, seq + 1): pipeline for lead, seq, _, pipeline, _ in rows}
    full = [(lead, seq, START + dt.timedelta(days=day), p, stage, before.get((lead, seq))) for lead, seq, day, p, stage in rows]
    return spark.createDataFrame(full, "lead_id long, seq int, event_ts timestamp_ntz, pipeline string, new_stage string, prev_pipeline string")


def test_stage_drift(spark):
    catalog = spark.createDataFrame([(1, 10, "New", 1, 1), (1, 11, "Offer", 1, 2)],
                                    "pipeline_id long, status_id long, stage_name string, pipeline_pos int, status_pos int")
    cards = spark.createDataFrame([(1, 1, 10), (2, 1, 11), (3, 1, 11), (4, 1, 10)], "lead_id long, pipeline_id long, status_id long")
    events = [(1, "lead_added", 0, "a", 10, 1), (1, "lead_status_changed", 5, "b", 11, 1), (1, "lead_status_changed", 3, "c", 10, 1),
              (2, "lead_added", 0, "d", 11, None), (3, "lead_added", 0, "e", None, None), (9, "lead_added", 0, "f", 10, 1)]
    events = spark.createDataFrame([(a, b, START + dt.timedelta(days=c), *rest) for a, b, c, *rest in events],
                                   "lead_id long, type string, event_ts timestamp_ntz, event_id string, after_status_id long, after_pipeline_id long")
    rows = [tuple(r) for r in crm.stage_drift(cards, events, catalog).collect()]
    assert rows == [(1, 1, 10, "New", 1, 11, "Offer", START + dt.timedelta(days=5))]


def test_idle_leads(spark):
    rows = [("ANA", 1, "s", "OFERTA", 8.0), ("ANA", 2, "s", "OFERTA", 7.0), ("ANA", 3, "s", "CAPTURADO", 9.5), ("ANA", 4, "s", "GANADOS", 99.0),
            ("EVA", 1, "s", "OFERTA", 8.0), ("ANA", 5, "s", "DOCUMENTACION", 8.0)]
    rows = spark.createDataFrame(rows, "advisor_name string, lead_id long, current_stage string, category string, idle_days double")
    state = spark.createDataFrame([(i, START) for i in range(1, 6)], "lead_id long, last_move_ts timestamp_ntz")
    found = {(r.advisor_name, r.lead_id, r.idle_rank) for r in reports.idle_leads(rows, state, 7).collect()}
    assert found == {("ANA", 3, 1), ("ANA", 1, 2), ("ANA", 5, 3), ("EVA", 1, 1)}


def test_status_packages_stay_within_the_leaderboard(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    figures = status_report_packages(spark, root, str(tmp_path))
    assert {r.package for r in figures.collect()} <= set(STATUS_PACKAGES)
    run = funnel(spark, root)
    whole = reports.effectiveness(run.advisor_cutoff()).select("advisor_name", F.col("total").alias("all"), F.col("won").alias("all_won"))
    joined = figures.join(whole, "advisor_name").collect()
    assert len(joined) == figures.count() > 0
    assert all(r.total <= r["all"] and r.won <= r.all_won for r in joined)
    totals = figures.groupBy("package", F.col("advisor_name") == "TOTAL").agg(F.sum("total").alias("n"), F.sum("day_amount").alias("a")).collect()
    assert len({(r.package, r.n, r.a) for r in totals}) == len({r.package for r in totals})
