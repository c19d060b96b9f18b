"""Per-lead state at a reference time, and each advisor's report rows.

A lead's state does not depend on the advisor, so it is computed once per lead
(one partial aggregate plus the bucketed route) and then joined to the
advisor membership, instead of once per advisor.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions import days_between, elapsed_text, fold, minute_label, ntz
from funnelspark.operators.attribution import roster_dim
from funnelspark.operators.categories import category_rank, is_deferred, is_won, lead_category
from funnelspark.operators.history import BUCKET, ordered_concat, stage_label
from funnelspark.operators.ordering import ordered_position

NO_PREVIOUS = "(sin etapa previa)"
UNKNOWN_STAGE = "(unknown)"

STATE_COLUMNS = ["lead_id", "created_ts", "pipeline", "current_stage", "category", "is_won", "is_deferred",
                 "business_status", "ruling_date", "amount", "loss_reason", "last_move_ts", "idle_days",
                 "elapsed_text", "total_moves", "route", "mailbox", "origin", "first_won_ts"]

ADVISOR_STATE_COLUMNS = ["advisor_name", "lead_id", "current_stage", "category", "is_won", "idle_days", "amount",
                         "first_won_ts", "row_pos"]


def last_rows(history: DataFrame) -> DataFrame:
    """Each lead's last history row (by seq)."""
    return history.where(F.col("row_pos") == F.col("total_rows"))


def report_leads(history: DataFrame, cohort: DataFrame, roster: DataFrame) -> DataFrame:
    """History leads with a ruling date whose tag text names a roster advisor as written.

    Returns ``lead_id, origin, tags_text``.
    """
    last = last_rows(history).where(F.col("ruling_date").isNotNull()).select("lead_id", "tags_text")
    r = F.broadcast(roster.select("advisor_name"))
    named = last.join(r, F.coalesce(F.col("tags_text").contains(F.col("advisor_name")), F.lit(False)), "left_semi")
    return named.join(cohort.select("lead_id", "origin"), "lead_id")


def lead_state(history: DataFrame, leads: DataFrame, as_of: _dt.datetime,
               cutoff: _dt.datetime | None = None) -> DataFrame:
    """State of each lead in ``leads`` (``lead_id, origin``) at ``as_of``.

    With a cutoff only rows up to it count, and leads with none left vanish.
    Card fields are today's in both modes.
    """
    h = history.join(leads.select("lead_id", "origin"), "lead_id")
    if cutoff is not None:
        h = h.where(F.col("event_ts") <= ntz(cutoff))
    agg = h.groupBy("lead_id").agg(
        F.max_by(F.struct("pipeline", "new_stage", "event_ts", "created_ts", "business_status", "ruling_date",
                          "amount", "loss_reason", "mailbox", "origin"), "seq").alias("l"),
        F.min_by("previous_stage", "seq").alias("first_prev"),
        F.count(F.lit(1)).cast("int").alias("total_moves"),
        F.min(F.when(is_won(F.col("new_stage")), F.col("event_ts"))).alias("first_won_ts"),
    )
    parts = h.select("lead_id", BUCKET, "seq", F.concat(
        stage_label(F.col("new_stage"), F.col("pipeline"), UNKNOWN_STAGE),
        F.lit(" ("), minute_label(F.col("event_ts")), F.lit(")")).alias("part"))
    routes = ordered_concat(parts, "lead_id", " → ")
    st = agg.join(routes, "lead_id")
    idle = days_between(F.col("l.event_ts"), ntz(as_of))
    stage = F.col("l.new_stage")
    return st.select(
        "lead_id", F.col("l.created_ts").alias("created_ts"), F.col("l.pipeline").alias("pipeline"),
        stage.alias("current_stage"),
        lead_category(stage, F.col("l.loss_reason")).alias("category"),
        is_won(stage).alias("is_won"), is_deferred(stage).alias("is_deferred"),
        F.col("l.business_status").alias("business_status"), F.col("l.ruling_date").alias("ruling_date"),
        F.col("l.amount").alias("amount"), F.col("l.loss_reason").alias("loss_reason"),
        F.col("l.event_ts").alias("last_move_ts"), idle.alias("idle_days"), elapsed_text(idle).alias("elapsed_text"),
        "total_moves",
        F.concat_ws(" → ", F.coalesce(F.col("first_prev"), F.lit(NO_PREVIOUS)), F.col("text")).alias("route"),
        F.col("l.mailbox").alias("mailbox"), F.col("l.origin").alias("origin"), "first_won_ts",
    )


def advisor_membership(leads: DataFrame, roster: DataFrame) -> DataFrame:
    """(advisor_name, advisor_position, lead_id) where the advisor's name is inside the tag text."""
    r = F.broadcast(roster_dim(roster))
    return leads.join(r, F.coalesce(F.col("tags_text").contains(F.col("advisor_name")), F.lit(False))) \
        .select("advisor_name", "advisor_position", "_fa", "lead_id")


def advisor_rows(state: DataFrame, leads: DataFrame, roster: DataFrame, credit: DataFrame,
                 credit_col: str, absent_keeps: bool = True) -> DataFrame:
    """Each advisor's report rows.

    ``credit`` has one row per lead with an array of credited advisor names in
    ``credit_col``; a lead with a row is kept for an advisor only if the
    advisor's folded name is among them (an empty array removes it for all).
    Leads without a row stay for every advisor their tag text names.
    """
    m = advisor_membership(leads, roster)
    c = credit.select("lead_id", F.transform(F.col(credit_col), lambda a: fold(a)).alias("_credit"))
    m = m.join(c, "lead_id", "left")
    keep = F.col("_credit").isNull() if absent_keeps else F.lit(False)
    m = m.where(keep | F.array_contains(F.coalesce(F.col("_credit"), F.array().cast("array<string>")), F.col("_fa")))
    return number_rows(m.select("advisor_name", "lead_id").join(state, "lead_id"))


def number_rows(rows: DataFrame) -> DataFrame:
    """``row_pos`` within each advisor's report rows: by category, then longest idle first."""
    rows = rows.drop("row_pos").withColumn("_cat", category_rank(F.col("category")))
    ranked = ordered_position(rows, ["advisor_name"], [F.asc_nulls_last("_cat"), F.desc_nulls_last("idle_days"),
                                                       F.asc("lead_id")], "row_pos")
    return ranked.withColumn("row_pos", F.col("row_pos").cast("int")).drop("_cat")
