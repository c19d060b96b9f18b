"""Stage history of each lead: a creation row and one row per status change.

The history is the fact table of the funnel.  Rows are numbered per lead in
order with :func:`ordered_steps`, which spreads large leads over tasks, so a
robot lead owning a large share of events does not serialise the job.  Besides
the published columns the DataFrame carries row position, row count and
neighbour values that later operators (timeline, pivot, transitions, cutoff)
reuse without another window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.config import FunnelConfig
from funnelspark.functions import date_lit, days_between, minute_label, ntz
from funnelspark.operators.crm import name_stages, pipeline_names
from funnelspark.operators.ordering import BUCKET, ordered_steps, range_buckets

HISTORY_COLUMNS = ["lead_id", "seq", "event_ts", "pipeline", "previous_stage", "new_stage", "days_in_previous",
                   "created_ts", "mailbox", "business_status", "ruling_date", "amount", "loss_reason", "tags"]

CARD_FIELDS = ["created_ts", "mailbox", "business_status", "ruling_date", "amount", "amount_raw",
               "loss_reason", "tag_list"]


def history_leads(cohort: DataFrame, decoded: DataFrame, period_to: _dt.date) -> DataFrame:
    """Cohort leads with a card whose ruling date is not after the period end."""
    cards = decoded.join(cohort.select("lead_id"), "lead_id", "left_semi")
    return cards.where(~F.coalesce(F.col("ruling_date") > date_lit(period_to), F.lit(False)))


def late_rulings(cohort: DataFrame, decoded: DataFrame, period_to: _dt.date) -> DataFrame:
    cards = decoded.join(cohort.select("lead_id"), "lead_id", "left_semi")
    return cards.where(F.col("ruling_date") > date_lit(period_to)).select("lead_id", "ruling_date")


def _pipeline_label(pid: Column) -> Column:
    return F.when(pid.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.coalesce(F.col("_pn"), pid.cast("string")))


def build_history(hleads: DataFrame, fevents: DataFrame, catalog: DataFrame, pipelines: DataFrame,
                  cfg: FunnelConfig) -> DataFrame:
    """Full history of the given leads (cards already decoded)."""
    info = hleads.select("lead_id", "pipeline_id", "status_id",
                         *[F.col(c) for c in CARD_FIELDS if c != "tag_list"], F.col("tags").alias("tag_list"))
    ev = fevents.where(F.col("type").isin("lead_added", "lead_status_changed"))
    order = F.struct("created_at", "event_id")
    firsts = ev.groupBy("lead_id").agg(
        F.min(F.when(F.col("type") == "lead_added", F.struct(
            order.alias("o"), "event_ts", "after_status_id", "after_pipeline_id"))).alias("fa"),
        F.min(F.when(F.col("type") == "lead_status_changed", F.struct(
            order.alias("o"), "before_status_id", "before_pipeline_id"))).alias("fc"),
    )
    info = info.join(firsts, "lead_id", "left")
    has_added, has_change = F.col("fa").isNotNull(), F.col("fc").isNotNull()
    info = info.select(
        "*",
        F.coalesce(F.col("created_ts"), F.col("fa.event_ts")).alias("creation_ts"),
        F.when(has_added, F.col("fa.after_status_id")).when(has_change, F.col("fc.before_status_id"))
        .otherwise(F.col("status_id")).alias("sid0"),
        F.when(has_added, F.col("fa.after_pipeline_id")).when(has_change, F.col("fc.before_pipeline_id"))
        .otherwise(F.col("pipeline_id")).alias("pid0"),
    ).drop("fa", "fc", "pipeline_id", "status_id")

    card_cols = [c for c in CARD_FIELDS]
    creation = info.where(F.col("creation_ts").isNotNull()).select(
        "lead_id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("event_id"),
        F.col("creation_ts").alias("event_ts"),
        F.lit(None).cast("long").alias("before_status_id"), F.lit(None).cast("long").alias("before_pipeline_id"),
        F.col("sid0").alias("after_status_id"), F.col("pid0").alias("after_pipeline_id"),
        "creation_ts", *card_cols)
    changes = ev.where(F.col("type") == "lead_status_changed").select(
        "lead_id", F.lit(1).alias("kind"), "event_id", "event_ts",
        "before_status_id", "before_pipeline_id", "after_status_id", "after_pipeline_id",
    ).join(info.select("lead_id", "creation_ts", *card_cols), "lead_id")
    rows = creation.unionByName(changes)

    rows = name_stages(rows, catalog, "after_status_id", "after_pipeline_id", "new_")
    rows = name_stages(rows, catalog, "before_status_id", "before_pipeline_id", "old_")
    pn = F.broadcast(pipeline_names(pipelines, cfg.pipelines).select(
        F.col("pipeline_id").alias("_pid"), F.col("pipeline_name").alias("_pn")))
    rows = rows.join(pn, F.col("after_pipeline_id") == F.col("_pid"), "left") \
        .withColumn("pipeline", _pipeline_label(F.col("after_pipeline_id"))).drop("_pid", "_pn")
    rows = rows.withColumn("new_stage", F.col("new_stage")) \
        .withColumn("previous_stage", F.when(F.col("kind") == 0, F.lit(None).cast("string"))
                    .otherwise(F.nullif(F.col("old_stage"), F.lit(""))))

    # the creation row comes first even if the card says that it was created after its first move
    rows = rows.withColumn("_eid", F.coalesce(F.col("event_id"), F.lit("")))
    order = ["kind", "event_ts", "_eid"]
    rows = range_buckets(rows, [F.col(c) for c in ["lead_id", *order]])
    steps = ordered_steps(rows, "lead_id", order, ["event_ts", "pipeline", "new_stage"], prefix="h_")
    seq = F.col("h_pos") - F.when(F.col("creation_ts").isNotNull(), 1).otherwise(0)
    tags_text = F.when(F.size(F.col("tag_list")) > 0, F.array_join(F.col("tag_list"), ", "))
    return steps.select(
        "lead_id", seq.cast("int").alias("seq"), "event_ts", "pipeline", "previous_stage", "new_stage",
        days_between(F.col("h_prev_event_ts"), F.col("event_ts")).alias("days_in_previous"),
        "created_ts", "mailbox", "business_status", "ruling_date", "amount", "loss_reason",
        F.when(F.col("h_pos") == F.col("h_total"), tags_text).alias("tags"),
        # internal columns reused downstream
        "event_id", "amount_raw", tags_text.alias("tags_text"),
        F.col("h_pos").alias("row_pos"), F.col("h_total").alias("total_rows"),
        F.col("h_prev_pipeline").alias("prev_pipeline"), F.col("h_prev_new_stage").alias("prev_new_stage"),
        F.col("h_next_event_ts").alias("next_ts"),
        F.col("new_pipeline_pos").alias("pipeline_pos"), F.col("new_status_pos").alias("status_pos"),
        BUCKET,
    )


def published(history: DataFrame) -> DataFrame:
    return history.select(*HISTORY_COLUMNS)


def cut_history(history: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """History as of a cutoff: rows up to it, tags moved to the last kept row.

    ``history`` comes from :func:`in_time_order`, so kept rows are the first steps of each lead and
    their previous values stand; only the last-row marks change.
    """
    kept = history.where(F.col("event_ts") <= ntz(cutoff))
    last_step = kept.groupBy("lead_id").agg(F.max("step").alias("_last"))
    kept = kept.join(last_step, "lead_id")
    is_last = F.col("step") == F.col("_last")
    return (kept.withColumn("tags", F.when(is_last, F.col("tags_text")))
            .withColumn("total_rows", F.col("_last"))
            .withColumn("next_ts", F.when(is_last, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("next_ts")))
            .drop("_last"))


def in_time_order(history: DataFrame) -> DataFrame:
    """``history`` with each row's ``step`` by time, and ``prev_pipeline`` and ``next_ts`` of the steps around it.

    Rows are numbered with the creation first.  The two orders differ only for leads whose card was
    created after their first move: there the creation moves behind the ``_k`` moves before it.
    """
    late = history.where((F.col("seq") == 0) & (F.col("next_ts") < F.col("event_ts"))).select(
        "lead_id", F.col("event_ts").alias("_created"), F.col("pipeline").alias("_pipeline"))
    earlier = F.col("event_ts") < F.col("_created")
    around = history.where("seq > 0").join(late, "lead_id").groupBy("lead_id", "_created", "_pipeline").agg(
        F.count_if(earlier).cast("int").alias("_k"), F.max_by("pipeline", F.when(earlier, F.col("seq"))).alias("_before"),
        F.min(F.when(~earlier, F.col("event_ts"))).alias("_after"))
    same, creation = F.col("_created").isNull(), F.col("seq") == 0
    pos, k = F.col("row_pos"), F.col("_k")
    return history.join(around, "lead_id", "left").withColumns({
        "step": F.when(same, pos).when(creation, k + 1).when(earlier, pos - 1).otherwise(pos),
        "prev_pipeline": F.when(same, F.col("prev_pipeline")).when(creation, F.col("_before"))
        .when(pos == 2, F.lit(None)).when(pos == k + 2, F.col("_pipeline")).otherwise(F.col("prev_pipeline")),
        "next_ts": F.when(same, F.col("next_ts")).when(creation, F.col("_after"))
        .when(pos == k + 1, F.col("_created")).otherwise(F.col("next_ts")),
    }).drop("_created", "_pipeline", "_k", "_before", "_after")


def stage_label(stage: Column, pipeline: Column, unknown: str | None = None) -> Column:
    """``pipeline: stage``; the stage alone when the pipeline is blank; null (or ``unknown``) without a stage."""
    blank = pipeline.isNull() | (F.trim(pipeline) == "")
    label = F.when(stage.isNull(), F.lit(unknown).cast("string")) \
        .when(blank, stage).otherwise(F.concat(pipeline, F.lit(": "), stage))
    return label


def entry_label(pipeline: Column, stage: Column) -> Column:
    return F.concat(F.coalesce(pipeline, F.lit("None")), F.lit(" - "), stage)


def pipelines_of(history: DataFrame) -> DataFrame:
    """Each lead's current pipeline and the list of its pipeline changes."""
    change = (F.col("prev_pipeline").isNotNull() & (F.trim(F.col("prev_pipeline")) != "")
              & ~F.col("prev_pipeline").eqNullSafe(F.col("pipeline")))
    parts = history.where(change).select(
        "lead_id", BUCKET, "seq",
        F.concat(F.col("prev_pipeline"), F.lit(" → "), F.coalesce(F.col("pipeline"), F.lit("None")),
                 F.lit(" ("), minute_label(F.col("event_ts")), F.lit(")")).alias("part"))
    changes = ordered_concat(parts, "lead_id", "; ").withColumnRenamed("text", "pipeline_changes")
    current = history.groupBy("lead_id").agg(F.max_by("pipeline", "seq").alias("current_pipeline"))
    return current.join(changes, "lead_id", "left")


def stage_table(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row for each lead with a column for each pipeline and stage: when the lead was there first.

    Columns follow the catalog; stages that it doesn't list come last.  Names that differ in case only
    share a column, as Spark does not tell them apart.
    """
    label = entry_label(F.col("pipeline"), F.col("new_stage"))
    listed = catalog.where("stage_name IS NOT NULL").select(
        entry_label(F.col("pipeline_name"), F.col("stage_name")).alias("label"), F.struct("pipeline_pos", "status_pos").alias("place"))
    seen = history.where("new_stage IS NOT NULL").select(label.alias("label")).distinct().select("label", F.lit(None).alias("place"))
    # as many names as there are stages
    names = (listed.unionByName(seen).groupBy(F.lower("label").alias("key")).agg(F.min("place").alias("place"), F.min_by("label", F.struct(
        F.col("place").isNull(), "place", "label")).alias("label")).orderBy(F.asc_nulls_last("place"), "key").collect())
    wide = history.withColumn("key", F.lower(label)).groupBy("lead_id").pivot("key", [n.key for n in names]).agg(F.min("event_ts"))
    wide = wide.toDF("lead_id", *(n.label for n in names))
    return pipelines_of(history).join(wide, "lead_id")


def first_entry_pivot(history: DataFrame) -> DataFrame:
    """Long form of the first-entry pivot with the lead's current pipeline and pipeline changes."""
    h = history
    label = entry_label(F.col("pipeline"), F.col("new_stage"))
    entries = h.where(F.col("new_stage").isNotNull()).groupBy("lead_id", label.alias("stage_label")).agg(
        F.min("event_ts").alias("first_ts"),
        F.min(F.struct(F.coalesce("pipeline_pos", F.lit(1 << 30)).alias("pp"),
                       F.coalesce("status_pos", F.lit(999)).alias("sp"))).alias("o"))
    out = entries.join(pipelines_of(h), "lead_id")
    ranks = entries.select("stage_label", "o").groupBy("stage_label").agg(F.min("o").alias("o"))
    # one row per distinct label: bounded by the stage catalog
    ranks = ranks.select("stage_label", F.dense_rank().over(
        Window.orderBy(F.col("o.pp"), F.col("o.sp"), F.col("stage_label"))).cast("int").alias("label_pos"))
    return out.join(F.broadcast(ranks), "stage_label").select(
        "lead_id", "stage_label", "first_ts", "label_pos", "current_pipeline", "pipeline_changes")


def ordered_concat(parts: DataFrame, key: str, sep: str) -> DataFrame:
    """Join ``part`` strings per key in seq order, bucket by bucket.

    Each (key, bucket) is sorted and joined on its own, then the bucket strings
    are joined in bucket order, so a hot key is assembled from bounded pieces.
    """
    per_bucket = parts.groupBy(key, BUCKET).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("seq", "part"))), lambda x: x["part"]), sep).alias("s"))
    return per_bucket.groupBy(key).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct(BUCKET, "s"))), lambda x: x["s"]), sep).alias("text"))
