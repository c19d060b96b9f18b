"""Whole-table queries on the smallest landed tables and their odd copy, checked by laws."""

import dataclasses
import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from funnelspark.config import DEFAULT
from funnelspark.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_intake_audit_laws(spark, root):
    for r in q.intake_filter_audit(spark, root).collect():
        assert r.data_rows >= r.after_status >= r.after_lead >= r.kept
        assert r.after_lead >= r.undated + r.kept


def test_cohort_one_row_per_lead(spark, root):
    c = q.cohort_build(spark, root)
    assert c.count() == c.select("lead_id").distinct().count()
    period = q.cohort_period(spark, root).first()
    assert period.leads == c.count()


def test_funnel_events_against_duckdb(spark, root):
    got = {(r.event_id, r.lead_id, r.type, r.event_ts) for r in q.funnel_events(spark, root).collect()}
    con = duckdb.connect()
    want = con.execute(f"""
        with e as (
          select *, row_number() over (partition by event_id order by export_file desc, record_pos desc) rn
          from '{root}/crm_events.parquet'
          where type in ('lead_added', 'lead_status_changed', 'entity_tag_added'))
        select event_id, entity_id, type,
               timestamp '1970-01-01' + to_seconds(created_at - 21600)
        from e where rn = 1 and entity_id in (select lead_id from '{root}/crm_leads.parquet')
    """).fetchall()
    assert got == {(a, b, c, d) for a, b, c, d in want}


def test_history_numbering(spark, root):
    h = q.lead_history_build(spark, root)
    assert h.count() == h.select("lead_id", "seq").distinct().count()
    tagged = h.where(F.col("tags").isNotNull()).groupBy("lead_id").count()
    assert tagged.where(F.col("count") > 1).count() == 0


def test_summary_and_leaderboard_laws(spark, root):
    s = q.advisor_category_summary(spark, root)
    sums = s.where(F.col("category") != "TOTAL").groupBy("advisor_name").agg(F.sum("leads").alias("n"))
    tot = s.where(F.col("category") == "TOTAL").select("advisor_name", F.col("leads").alias("t"))
    assert sums.join(tot, "advisor_name").where(F.col("n") != F.col("t")).count() == 0
    for r in q.advisor_effectiveness_live(spark, root).collect():
        assert r.gross_rate <= r.net_rate + 1e-12
        assert r.total == r.closable + r.sin_capacidad + r.bimestre


def test_late_cutoff_gives_live_state(spark, root):
    late = dataclasses.replace(DEFAULT, cutoff=dt.datetime(2030, 1, 1))
    cut = q.lead_state_cutoff(spark, root, late).select("lead_id", "current_stage", "category")
    live = q.lead_state_live(spark, root).select("lead_id", "current_stage", "category")
    assert cut.exceptAll(live).count() == 0 and live.exceptAll(cut).count() == 0
