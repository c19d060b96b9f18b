"""Report queries over a folder of landed tables, each a ``(spark, root) -> DataFrame``.

Every function reads the raw tables under ``root`` through the shared run
context (:func:`funnelspark.plans.funnel.funnel`) with the default settings;
pass another :class:`~funnelspark.config.FunnelConfig` to change the period,
cutoff or lists.  The first query of a run writes the tables that reports share;
the report itself runs when the caller writes or collects it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.config import DEFAULT, FunnelConfig
from funnelspark.functions import date_lit, end_of_day, fold, fold_py
from funnelspark.operators import attribution as A
from funnelspark.operators import categories, crm, history, intake, reports, state
from funnelspark.operators.compare import change_name, changed_rows
from funnelspark.plans.funnel import funnel


# ------------------------------------------------------------------ intake

def intake_source_extract(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Kept intake rows of each source in intake order."""
    return funnel(spark, root, cfg).source_extract.drop("sheet")


def cohort_build(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """One cohort row per lead: earliest cohort date and the source that brought it."""
    return funnel(spark, root, cfg).cohort


def intake_header_promotion(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Every sheet's cells under their header names, long format."""
    return intake.header_promotion_long(funnel(spark, root, cfg).t.intake_cells)


def intake_file_reject(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Landed files that are not workbooks or lack their source's sheet."""
    return intake.rejected_files(funnel(spark, root, cfg).t.intake_files, cfg.sources)


def intake_schema_audit(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Configured columns of every workbook: where they stand, if at all, and what kinds of cells they hold."""
    t = funnel(spark, root, cfg).t
    return intake.column_audit(t.intake_files, t.intake_cells, cfg).drop("path")


def intake_filter_audit(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Rows left after each intake filter, per source."""
    f = funnel(spark, root, cfg)
    return intake.filter_audit(f.intake_rows, f.source_names())


def intake_undated_rows(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Rows with an allowed status but no readable date, with the raw date texts."""
    return intake.undated_rows(funnel(spark, root, cfg).intake_rows)


def cohort_period(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """First and last cohort day and the cohort size."""
    return intake.cohort_period(funnel(spark, root, cfg).cohort)


def cohort_daily_intake(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Leads entering the cohort per day and origin."""
    return intake.daily_intake(funnel(spark, root, cfg).cohort)


# ------------------------------------------------------------------ CRM

def lead_cards(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Current card of every lead with decoded business fields."""
    return crm.lead_cards_view(funnel(spark, root, cfg).cards)


def funnel_events(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """De-duplicated lead-added, status-change and tag-added events of known leads."""
    return funnel(spark, root, cfg).events.select(
        "event_id", "lead_id", "type", "event_ts", "before_status_id", "before_pipeline_id",
        "after_status_id", "after_pipeline_id", "tag_name")


def stage_catalog(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Pipeline catalog flattened to one row per pipeline and status."""
    return funnel(spark, root, cfg).catalog


def stage_category(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Report category and flags of every catalog stage."""
    return categories.classify_catalog(funnel(spark, root, cfg).catalog)


def orphan_events(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Funnel events naming leads that have no card."""
    f = funnel(spark, root, cfg)
    return crm.orphan_events(f.t.crm_events, f.t.crm_leads, cfg.utc_offset_hours)


def unknown_stage_events(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Status sides of events the stage catalog cannot name."""
    f = funnel(spark, root, cfg)
    return crm.unknown_stage_events(f.events, f.catalog)


def same_second_moves(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Leads with several status changes in one second."""
    return crm.same_second_moves(funnel(spark, root, cfg).events)


def card_fields_typed(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Configured card fields as dates, times, numbers or text."""
    leads = funnel(spark, root, cfg).t.crm_leads
    return crm.typed_fields(crm.latest_cards(leads.select("lead_id", "custom_fields_values", "export_file", "record_pos")),
                            offset_hours=cfg.utc_offset_hours)


def card_field_parse_issues(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Ruling dates and amounts present on a card but unreadable."""
    return crm.card_parse_issues(funnel(spark, root, cfg).cards)


# ------------------------------------------------------------------ attribution

def tag_advisor_match(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Roster advisors named by each distinct card tag."""
    f = funnel(spark, root, cfg)
    return A.tag_advisor_map(A.card_tags(f.t.crm_leads), f.t.advisor_roster)


def tag_dates(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Latest tag-added time per lead and card advisor."""
    return funnel(spark, root, cfg).tag_dates.select("lead_id", "advisor_name", "tagged_at")


def live_attribution(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Credited advisors of leads tagged with several advisors, and the deciding rule."""
    return funnel(spark, root, cfg).live_attribution


def as_of_attribution(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Advisors allowed to take credit at the cutoff."""
    return funnel(spark, root, cfg).as_of_attribution()


def mailbox_advisor_match(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Leads whose mailbox singles out one of their advisors."""
    f = funnel(spark, root, cfg)
    return A.mailbox_match(f.tag_dates, f.cards)


# ------------------------------------------------------------------ history

def lead_history_build(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Stage history of the cohort leads with card fields."""
    return history.published(funnel(spark, root, cfg).history)


def stage_first_entry_pivot(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """First time in each pipeline-stage per lead, long form, with pipeline changes."""
    return history.first_entry_pivot(funnel(spark, root, cfg).history)


def stage_wide_table(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """One row per lead with a column for each pipeline and stage, holding the first time there."""
    f = funnel(spark, root, cfg)
    return history.stage_table(f.history, f.catalog)


def late_ruling_discard(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Cohort leads ruled after the period end."""
    f = funnel(spark, root, cfg)
    return history.late_rulings(f.cohort, f.cards, cfg.last_day)


def event_cutoff(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """History as of the cutoff."""
    cut = history.cut_history(history.in_time_order(funnel(spark, root, cfg).history), cfg.cutoff)
    return cut.select("lead_id", "seq", "event_ts", "new_stage", "tags")


# ------------------------------------------------------------------ state and reports

def lead_state_live(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Current state of every report lead."""
    return funnel(spark, root, cfg).state_live.select(*state.STATE_COLUMNS)


def lead_state_cutoff(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """State of every report lead as of the cutoff."""
    return funnel(spark, root, cfg).state_cutoff().select(
        "lead_id", "created_ts", "pipeline", "current_stage", "category", "is_won", "is_deferred",
        "last_move_ts", "idle_days", "elapsed_text", "total_moves", "route", "amount", "first_won_ts")


def advisor_current_state_live(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Each advisor's report rows, live."""
    return funnel(spark, root, cfg).advisor_live.select(*state.ADVISOR_STATE_COLUMNS)


def advisor_current_state_cutoff(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Each advisor's report rows at the cutoff."""
    return funnel(spark, root, cfg).advisor_cutoff().select(*state.ADVISOR_STATE_COLUMNS)


def advisor_category_summary(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Leads, share and mean idle days per advisor and category, live."""
    return reports.category_summary(funnel(spark, root, cfg).advisor_live)


def advisor_category_summary_cutoff(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Leads, share and mean idle days per advisor and category at the cutoff."""
    return reports.category_summary(funnel(spark, root, cfg).advisor_cutoff())


def advisor_effectiveness_live(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Leaderboard of close rates, live."""
    return funnel(spark, root, cfg).leaderboard_live


def advisor_effectiveness_cutoff(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Leaderboard of close rates at the cutoff."""
    return reports.effectiveness(funnel(spark, root, cfg).advisor_cutoff(), cfg.flag_gross_rate)


def amount_granted(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Amount granted per advisor over currently won leads."""
    return reports.amount_granted(funnel(spark, root, cfg).advisor_live)


def amount_granted_cutoff(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Amount granted per advisor over leads won as of the cutoff."""
    return reports.amount_granted(funnel(spark, root, cfg).advisor_cutoff())


def sales_of_day(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Leads first won on the sales day, per advisor, live."""
    f = funnel(spark, root, cfg)
    return reports.sales_of_day(f.advisor_live, f.state_live, cfg.sales_day)


def sales_of_day_cutoff(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Leads first won on the sales day, per advisor credited at the cutoff."""
    f = funnel(spark, root, cfg)
    return reports.sales_of_day(f.advisor_cutoff(), f.state_cutoff(), cfg.sales_day, with_status=False)


def general_detail(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Every advisor's lead rows in leaderboard order."""
    f = funnel(spark, root, cfg)
    return reports.general_detail(f.advisor_live, f.state_live, f.leaderboard_live)


def double_counted_leads(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Leads reported under several advisors."""
    f = funnel(spark, root, cfg)
    return reports.double_counted(f.advisor_live, f.t.advisor_roster)


def unlisted_statuses(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Business statuses of report leads that are not configured."""
    return reports.unlisted_statuses(funnel(spark, root, cfg).state_live, cfg.allowed_statuses)


def unclassified_stages(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Current stages of report leads that matched no category rule."""
    s = funnel(spark, root, cfg).state_live
    return (s.where(categories.is_unclassified(F.col("current_stage")))
            .groupBy("current_stage").agg(F.count(F.lit(1)).alias("leads")))


def advisor_lead_selection(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Report leads per advisor under the exact and folded tag matchers."""
    f = funnel(spark, root, cfg)
    leads = f.report_leads.select("lead_id", "tags_text")
    return A.tag_text_matches(leads, f.t.advisor_roster)


# ------------------------------------------------------------------ analytics


def win_credit_audit(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Won leads credited to other advisors than those who held them when they were won."""
    f = funnel(spark, root, cfg)
    return A.win_credit(f.state_live, f.advisor_live, f.events, f.tag_map, f.t.advisor_roster)


def card_stage_drift(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Leads whose card shows another stage than their events, which reports built on events misplace."""
    f = funnel(spark, root, cfg)
    return crm.stage_drift(f.cards, f.events, f.catalog)


def advisor_idle_leads(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT, min_days: float = 7) -> DataFrame:
    """Each advisor's open leads without a move for longer than ``min_days`` at the cutoff."""
    f = funnel(spark, root, cfg)
    return reports.idle_leads(f.advisor_cutoff(), f.state_cutoff(), min_days)


def general_report_totals(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """The closing line of the general report at the cutoff, with the sales of that day."""
    return reports.report_totals(funnel(spark, root, cfg).advisor_cutoff(), cfg.cutoff.date())


def report_changes(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Leads that entered or left an advisor's report, or changed category, between the cutoff and now."""
    f = funnel(spark, root, cfg)
    found = changed_rows(f.advisor_cutoff(), f.advisor_live, ["advisor_name", "lead_id"], ["category"], ("current_stage",))
    return found.select(
        "advisor_name", "lead_id", change_name("entered", "left", "moved").alias("change"),
        F.col("old.category").alias("category_before"), F.col("new.category").alias("category_now"),
        F.col("old.current_stage").alias("stage_before"), F.col("new.current_stage").alias("stage_now"))


def late_event_restatement(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT,
                           next_export: str = "events/export_006") -> DataFrame:
    """Rows of the report at the cutoff that events exported from ``next_export`` on have changed since.

    The published report is built anew from the event exports that had landed by then.
    """
    f = funnel(spark, root, cfg)
    watched = ["category", "idle_days", "first_won_ts"]
    found = changed_rows(f.as_exported_before(next_export).advisor_cutoff(), f.advisor_cutoff(), ["advisor_name", "lead_id"], watched)
    return found.select(
        "advisor_name", "lead_id", change_name("added", "removed", "changed").alias("change"),
        *(F.col(f"{version}.{c}").alias(f"{name}_{c}") for c in watched for version, name in (("old", "published"), ("new", "restated"))))


def daily_sales_series(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """First wins and their amount per day and advisor."""
    return reports.daily_sales(funnel(spark, root, cfg).advisor_live)


def effectiveness_by_origin(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Close rates per advisor split by intake source."""
    f = funnel(spark, root, cfg)
    rows = f.advisor_live  # report rows carry the lead's cohort origin
    return reports.effectiveness(rows, cfg.flag_gross_rate, by=["origin"]).select(
        "origin", "advisor_name", "won", "closable", "total", "net_rate", "gross_rate")
