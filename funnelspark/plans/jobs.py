"""Jobs that write outputs: cohort, history publication, report packages, side tables, manifest.

Outputs are parquet datasets under an output root.  A run writes into its own
folder and is *published* by appending one row to the run manifest after all
of its outputs are complete; readers resolve the latest manifest row, so a
failed or half-written run is never read.  Report packages are replaced as a
whole (the package path is overwritten), so an advisor who no longer has
leads does not keep an old part.
"""

from __future__ import annotations

import datetime as _dt
import functools
import logging
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.config import FunnelConfig
from funnelspark.functions import end_of_day
from funnelspark.operators import analytics, history, intake, quality, reports, state
from funnelspark.operators.categories import lead_category
from funnelspark.plans.funnel import Funnel, funnel
from funnelspark.sources.files import list_folder, path_exists

LOG = logging.getLogger(__name__)

MANIFEST_SCHEMA = ("job string, period_from date, period_to date, first_day date, last_day date, rows bigint, "
                   "leads bigint, run_at timestamp_ntz, location string")

# Saved-history headers of earlier releases and of the export layout, mapped to current names.
HISTORY_HEADERS = {
    "LEAD ID": "lead_id",
    "LEAD": "lead_id",
    "LEAD_ID": "lead_id",
    "FECHA CREACION DE LEAD": "created_ts",
    "CREACION": "created_ts",
    "DIAS EN ETAPA ANTERIOR": "days_in_previous",
    "DIAS ETAPA ANTERIOR": "days_in_previous",
    "EMBUDO": "pipeline",
    "ETAPA ANTERIOR": "previous_stage",
    "ETAPA NUEVA": "new_stage",
    "FECHA EVENTO": "event_ts",
    "ESTATUS DE NEGOCIO": "business_status",
    "FECHA DICTAMEN": "ruling_date",
    "MONTO OTORGADO": "amount",
    "MOTIVO LEAD PERDIDO": "loss_reason",
    "ETIQUETAS": "tags",
    "BUZON": "mailbox",
}
HISTORY_REQUIRED = ("lead_id", "previous_stage", "new_stage", "event_ts")
HISTORY_OPTIONAL = {
    "seq": "int", "pipeline": "string", "days_in_previous": "double", "created_ts": "timestamp_ntz",
    "mailbox": "string", "business_status": "string", "ruling_date": "date", "amount": "decimal(18,2)",
    "loss_reason": "string", "tags": "string",
}


def _new_folder(parent: str, run_at: _dt.datetime | None = None) -> str:
    """A new folder whose name sorts by time."""
    return f"{parent}/{run_at or _dt.datetime.now():%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


# ------------------------------------------------------------------ manifest

def append_manifest(spark: SparkSession, out_root: str, job: str, cfg: FunnelConfig, counts: DataFrame,
                    run_at: _dt.datetime, location: str) -> None:
    """Append one manifest row; ``counts`` is a one-row DataFrame with ``rows`` and ``leads``.

    ``first_day`` and ``last_day`` of a cohort run are the cohort's own first and last date.
    """
    days = [F.col(c) if c in counts.columns else F.lit(None).cast("date").alias(c) for c in ("first_day", "last_day")]
    row = counts.select(
        F.lit(job).alias("job"), F.lit(cfg.period_from).alias("period_from"), F.lit(cfg.last_day).alias("period_to"), *days,
        F.col("rows").cast("long"), F.col("leads").cast("long"),
        F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("run_at"),
        F.lit(location).alias("location"))
    row.coalesce(1).write.mode("append").parquet(f"{out_root}/manifest")


def latest_manifest(spark: SparkSession, out_root: str, *by: str) -> DataFrame:
    """The latest valid record of each job, or of each job and value of the columns ``by``."""
    path = f"{out_root}/manifest"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    m = spark.read.schema(MANIFEST_SCHEMA).parquet(path).where(F.col("period_from").isNotNull() & F.col("period_to").isNotNull())
    best = m.groupBy("job", *by).agg(F.max_by(F.struct(*m.columns), "run_at").alias("r"))
    return best.select("r.*")


# ------------------------------------------------------------------ intake and cohort

def source_tables(run: Funnel) -> dict[str, DataFrame]:
    """Kept intake rows of each source with its configured output columns in order, as text."""
    places = run.source_extract.select("file_id", "sheet", "row_no", "position")
    return {s.name: run.intake_texts.where(F.col("source") == s.name).join(places, ["file_id", "sheet", "row_no"]).select(
        "position", *(F.get("texts", F.lit(k)).alias(name) for k, name in enumerate(s.output_columns))) for s in run.cfg.sources}


def intake_job(run: Funnel, out_root: str) -> str:
    """Write the kept intake rows, one table per source with its columns, and the rejected files; then record the run."""
    run_at = _dt.datetime.now()
    loc = _new_folder(f"{out_root}/intake_runs", run_at)
    run.source_extract.write.parquet(f"{loc}/extract")
    for name, df in source_tables(run).items():
        df.write.parquet(f"{loc}/sources/{name}")
    run.rejected_files.write.parquet(f"{loc}/rejected_files")
    counts = run.source_extract.agg(F.count("*").alias("rows"), F.count_distinct("lead_text").alias("leads"))
    append_manifest(run.spark, out_root, "intake", run.cfg, counts, run_at, loc)
    return loc


def cohort_job(run: Funnel, out_root: str) -> str:
    """Write the cohort, then record the run with its period and the cohort's own first and last date."""
    spark, cfg = run.spark, run.cfg
    run_at = _dt.datetime.now()
    loc = _new_folder(f"{out_root}/cohort_runs", run_at)
    run.cohort.write.parquet(f"{loc}/cohort")
    written = spark.read.parquet(f"{loc}/cohort")
    counts = written.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("lead_id").alias("leads"),
                         F.to_date(F.min("cohort_ts")).alias("first_day"), F.to_date(F.max("cohort_ts")).alias("last_day"))
    append_manifest(spark, out_root, "cohort", cfg, counts, run_at, loc)
    return loc


def recorded_run(run: Funnel, out_root: str, period_from: _dt.date | None = None) -> Funnel:
    """The run that history and reports continue with: cohort, period and cutoff of a recorded cohort run.

    The latest record counts, or the latest of the period that begins on ``period_from``.  Without one
    the run's own cohort is used, and its first and last date are the period.
    """
    records = latest_manifest(run.spark, out_root, "period_from").where(F.col("job") == "cohort")
    if period_from is not None:
        records = records.where(F.col("period_from") == F.lit(period_from))
    record = records.orderBy(F.desc("run_at")).first()
    if record is None:
        days = intake.cohort_period(run.cohort).first()
        first, last, cohort = days.first_day, days.last_day, run.cohort
    else:
        first, last, cohort = record.period_from, record.period_to, run.spark.read.parquet(f"{record.location}/cohort")
    return run.variant(replace(run.cfg, period_from=first, period_to=last, cutoff=end_of_day(last)), cohort=cohort)


# ------------------------------------------------------------------ history

def check_configured_pipelines(run: Funnel) -> None:
    """Fail when a configured pipeline id is missing from the CRM catalog."""
    if not run.cfg.pipelines:
        return
    wanted = run.spark.createDataFrame([(int(p), n) for p, n in run.cfg.pipelines], "pipeline_id long, name string")
    missing = wanted.join(run.t.crm_pipelines.select("pipeline_id"), "pipeline_id", "left_anti").limit(1).collect()
    if missing:
        raise ValueError(f"configured pipeline {missing[0]['name']} ({missing[0]['pipeline_id']}) "
                         "is not in the CRM catalog")


def history_job(run: Funnel, out_root: str) -> str:
    """Write history and first entries, in long and wide form, to a new run folder, then publish it in the manifest."""
    spark, cfg = run.spark, run.cfg
    check_configured_pipelines(run)
    run_at = _dt.datetime.now()
    loc = _new_folder(f"{out_root}/history_runs", run_at)
    history.published(run.history).write.parquet(f"{loc}/history")
    history.first_entry_pivot(run.history).write.parquet(f"{loc}/pivot")
    history.stage_table(run.history, run.catalog).write.parquet(f"{loc}/stages")
    written = spark.read.parquet(f"{loc}/history")
    counts = written.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("lead_id").alias("leads"))
    append_manifest(spark, out_root, "history", cfg, counts, run_at, loc)
    return loc


def published_history(spark: SparkSession, out_root: str) -> DataFrame:
    rec = latest_manifest(spark, out_root).where(F.col("job") == "history").select("location").collect()
    if not rec:
        raise FileNotFoundError("no published history run")
    return spark.read.parquet(f"{rec[0]['location']}/history")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved history under current or older headers.

    Headers are mapped to current names, required columns are checked before
    anything is read further, and missing optional columns are added as null.
    """
    df = spark.read.parquet(path)
    renames = {c: HISTORY_HEADERS[c] for c in df.columns if c in HISTORY_HEADERS}
    df = df.withColumnsRenamed(renames)
    missing = [c for c in HISTORY_REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"saved history lacks required columns: {', '.join(missing)}")
    for c, t in HISTORY_OPTIONAL.items():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast(t))
    return df


# ------------------------------------------------------------------ side tables

SIDE_SCHEMAS = {
    "assignments": "lead_id bigint, advisor_name string",
    "tag_dates": "lead_id bigint, advisor_name string, tagged_at timestamp_ntz",
    "discarded": "lead_id bigint",
}


def write_side_tables(run: Funnel, out_dir: str) -> None:
    """Extraction side outputs: credited advisors, tag dates and late-ruling discards."""
    run.live_attribution.select("lead_id", F.explode("advisors").alias("advisor_name")) \
        .write.mode("overwrite").parquet(f"{out_dir}/assignments")
    run.tag_dates.select("lead_id", "advisor_name", "tagged_at").write.mode("overwrite").parquet(f"{out_dir}/tag_dates")
    history.late_rulings(run.cohort, run.cards, run.cfg.last_day).select("lead_id") \
        .write.mode("overwrite").parquet(f"{out_dir}/discarded")


def read_side_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """Side outputs stacked as (kind, lead_id, advisor_name, tagged_at); a missing one reads as empty."""
    parts = []
    for kind, name in (("assignment", "assignments"), ("tag_date", "tag_dates"), ("discarded", "discarded")):
        path = f"{out_dir}/{name}"
        df = spark.read.schema(SIDE_SCHEMAS[name]).parquet(path) if path_exists(spark, path) \
            else spark.createDataFrame([], SIDE_SCHEMAS[name])
        for c, t in (("advisor_name", "string"), ("tagged_at", "timestamp_ntz")):
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast(t))
        parts.append(df.select(F.lit(kind).alias("kind"), "lead_id", "advisor_name", "tagged_at"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------------------ report package

def package_path(out_root: str, report_date: _dt.date, prefix: str) -> str:
    return f"{out_root}/packages/date={report_date.isoformat()}/prefix={prefix}"


def published_package(spark: SparkSession, out_root: str, report_date: _dt.date, prefix: str) -> str:
    """Folder of the package's latest complete version."""
    base = package_path(out_root, report_date, prefix)
    versions = [v for v in list_folder(spark, base) if path_exists(spark, f"{base}/{v}/complete/_SUCCESS")]
    return f"{base}/{max(versions)}" if versions else base


class EmptyPackage(ValueError):
    """No advisor has a lead for the package, so there is nothing to write."""


def write_report_package(run: Funnel, out_root: str, report_date: _dt.date, prefix: str,
                         cutoff: _dt.datetime | None = None, statuses: tuple[str, ...] | None = None) -> str:
    """Per-advisor state, summary and timeline plus the general tables, as one dated package.

    Live mode by default; with ``cutoff`` the package is built as of that time.  With ``statuses``
    every table covers only leads that carry one of these business statuses.  Sales are those of
    ``report_date``.  The tables go to a new version folder, which readers see once all of them are written.
    """
    spark, cfg = run.spark, run.cfg
    rows = run.advisor_cutoff(cutoff) if cutoff else run.advisor_live
    lead_states = run.state_cutoff(cutoff) if cutoff else run.state_live
    if statuses is not None:
        rows = state.number_rows(rows.join(quality.status_leads(run.history, statuses), "lead_id", "left_semi"))
    if rows.isEmpty():
        raise EmptyPackage(f"no advisor has report leads for package {prefix} of {report_date}")
    path = _new_folder(package_path(out_root, report_date, prefix))
    rows.write.mode("overwrite").partitionBy("advisor_name").parquet(f"{path}/state")
    reports.category_summary(rows).write.mode("overwrite").partitionBy("advisor_name").parquet(f"{path}/summary")
    moves = history.in_time_order(run.history)
    if cutoff:
        moves = history.cut_history(moves, cutoff)
    tl = analytics.timeline(moves, lead_states, cutoff or cfg.as_of)
    tl.join(rows.select("advisor_name", "lead_id"), "lead_id").write.mode("overwrite") \
        .partitionBy("advisor_name").parquet(f"{path}/timeline")
    board = reports.effectiveness(rows, cfg.flag_gross_rate)
    board.write.mode("overwrite").parquet(f"{path}/effectiveness")
    reports.amount_granted(rows).write.mode("overwrite").parquet(f"{path}/amount")
    reports.sales_of_day(rows, lead_states, report_date).write.mode("overwrite").parquet(f"{path}/sales")
    reports.report_totals(rows, report_date).write.mode("overwrite").parquet(f"{path}/totals")
    reports.general_detail(rows, lead_states, board).write.mode("overwrite").parquet(f"{path}/detail")
    spark.range(1).write.parquet(f"{path}/complete")
    return path


#: Business statuses of the leads in each standing package.
STATUS_PACKAGES = {
    "sin_restringido_": ("COMPRA MAYOR", "COMPRA MENOR", "NUEVO MAYOR", "NUEVO MENOR"),
    "solo_restringido_": ("RESTRINGIDA",),
}


def status_report_packages(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the cutoff package of each choice of business statuses and return their key figures.

    A choice that no advisor's lead carries is reported in the log and not written.
    """

    run = funnel(spark, root)
    day, out_root = run.cfg.cutoff.date(), out_root or f"{run.run_dir}/reports"
    figures = []
    for prefix, statuses in STATUS_PACKAGES.items():
        try:
            path = write_report_package(run, out_root, day, prefix, run.cfg.cutoff, statuses)
        except EmptyPackage as empty:
            LOG.warning("%s", empty)
            continue
        figures.append(reports.package_figures(spark.read.parquet(f"{path}/state"), day)
                       .select(F.lit(prefix).alias("package"), "*"))
    if not figures:
        return reports.package_figures(run.advisor_cutoff().limit(0), day).select(F.lit("").alias("package"), "*")
    return functools.reduce(DataFrame.unionByName, figures)


def read_package_states(spark: SparkSession, out_root: str, report_date: _dt.date, prefix: str) -> DataFrame:
    """All advisors' state parts of one package, aligned by name; category recomputed, won backfilled."""
    path = f"{published_package(spark, out_root, report_date, prefix)}/state"
    df = spark.read.option("mergeSchema", "true").parquet(path)
    if "is_won" not in df.columns:
        df = df.withColumn("is_won", F.lit(None).cast("boolean"))
    if "loss_reason" not in df.columns:
        df = df.withColumn("loss_reason", F.lit(None).cast("string"))
    cat = lead_category(F.col("current_stage"), F.col("loss_reason"))
    return df.withColumn("category", cat).withColumn("is_won", F.coalesce(F.col("is_won"), cat == "GANADOS"))


def report_package_build(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the live package for the configured reference day and list what was written."""
    run = funnel(spark, root)
    out_root = out_root or f"{run.run_dir}/reports"
    day = run.cfg.as_of.date()
    path = write_report_package(run, out_root, day, run.cfg.report_prefix)
    parts = []
    for table in ("state", "summary", "timeline"):
        d = spark.read.parquet(f"{path}/{table}")
        parts.append(d.groupBy("advisor_name").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table"), "advisor_name", "rows"))
    for table in ("effectiveness", "amount", "sales", "detail"):
        d = spark.read.parquet(f"{path}/{table}")
        parts.append(d.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table"), F.lit(None).cast("string").alias("advisor_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Intake periods of the monthly comparison; the last one is still open.
MONTHS = (
    (_dt.date(2026, 2, 1), _dt.date(2026, 2, 28)),
    (_dt.date(2026, 3, 1), _dt.date(2026, 3, 31)),
    (_dt.date(2026, 4, 1), _dt.date(2026, 4, 30)),
    (_dt.date(2026, 5, 1), None),
)


def period_job(run: Funnel, out_root: str, period_from: _dt.date, period_to: _dt.date | None) -> str:
    """Run intake, cohort, history and leaderboard for one intake period.

    History and leaderboard take their period from the record that the cohort run left.  Running a
    period again adds newer records of this period, which readers then follow; the others stay as they are.
    """
    own = run.variant(replace(run.cfg, period_from=period_from, period_to=period_to))
    intake_job(own, out_root)
    cohort_job(own, out_root)
    later = recorded_run(run, out_root, period_from)
    history_job(later, out_root)
    run_at = _dt.datetime.now()
    loc = _new_folder(f"{out_root}/leaderboard_runs", run_at)
    rows = later.advisor_cutoff()
    reports.effectiveness(rows, run.cfg.flag_gross_rate).select(
        F.lit(later.cfg.period_from).alias("period_from"), F.lit(later.cfg.period_to).alias("period_to"), "*").write.parquet(loc)
    counts = rows.agg(F.count("*").alias("rows"), F.count_distinct("lead_id").alias("leads"))
    append_manifest(run.spark, out_root, "leaderboard", later.cfg, counts, run_at, loc)
    return loc


def period_leaderboards(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest leaderboard of every period that was run."""
    records = latest_manifest(spark, out_root, "period_from").where(F.col("job") == "leaderboard")
    # one row for each period
    return spark.read.parquet(*(r.location for r in records.select("location").collect())).select(
        "period_from", "period_to", "advisor_name", "won", "closable", "total", "net_rate", "gross_rate")


def period_backfill(spark: SparkSession, root: str, out_root: str | None = None, periods: tuple = MONTHS) -> DataFrame:
    """Run every period from its own intake and compare the advisors' close rates between them."""
    run = funnel(spark, root)
    out_root = out_root or _output(run, "periods")
    for first, last in periods:
        period_job(run, out_root, first, last)
    return period_leaderboards(spark, out_root)


def _output(run: Funnel, name: str) -> str:
    return f"{run.run_dir}/{name}-{uuid.uuid4().hex[:8]}"


def publish_intake(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the intake job and return the rows it kept, in intake order."""
    run = funnel(spark, root)
    return spark.read.parquet(f"{intake_job(run, out_root or _output(run, 'intake'))}/extract").drop("sheet")


def publish_cohort(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the cohort job and return the cohort it wrote."""
    run = funnel(spark, root)
    return spark.read.parquet(f"{cohort_job(run, out_root or _output(run, 'cohort'))}/cohort")


def publish_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the history job and return the history it published."""
    run = funnel(spark, root)
    out_root = out_root or _output(run, "history")
    history_job(run, out_root)
    return published_history(spark, out_root)


def publish_anomalies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the anomaly listing and return its rows."""
    run = funnel(spark, root)
    written = anomaly_listing_job(run, out_dir or _output(run, "anomalies"))
    return spark.read.parquet(f"{written}/by_reason").select(quality.anomalies(run).columns)


def run_manifest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the cohort job and then the history job, and read back the latest record per job."""
    run = funnel(spark, root)
    out_root = out_root or f"{run.run_dir}/jobs-{uuid.uuid4().hex[:8]}"
    cohort_job(run, out_root)
    history_job(recorded_run(run, out_root), out_root)
    return latest_manifest(spark, out_root).select("job", "period_from", "period_to", "rows", "leads", "run_at")


def anomaly_listing_job(run: Funnel, out_dir: str) -> str:
    """Write the anomaly listing partitioned by reason and a readable text listing, in a new folder.

    The text comes last, so :func:`current_listing` finds complete listings only.
    """
    spark = run.spark
    loc = _new_folder(f"{out_dir}/listings")
    rows = quality.anomalies(run)
    rows.write.partitionBy("reason").parquet(f"{loc}/by_reason")
    written = spark.read.parquet(f"{loc}/by_reason")
    dates = run.tag_dates.groupBy("lead_id").agg(F.array_join(F.array_sort(F.collect_list(F.format_string(
        "%s (%s)", F.col("advisor_name"),
        F.coalesce(F.date_format("tagged_at", "dd/MM/yyyy HH:mm"), F.lit("sin fecha"))))), ", ").alias("tags"))
    counts = written.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    lines = written.join(counts, "reason").join(dates, "lead_id", "left").select(F.format_string(
        "%s (%d): lead %d%s%s", F.col("reason"), F.col("n"), F.col("lead_id"),
        F.coalesce(F.concat(F.lit(" | "), F.col("detail")), F.lit("")),
        F.coalesce(F.concat(F.lit(" | "), F.col("tags")), F.lit(""))).alias("value"))
    lines.write.text(f"{loc}/text")
    return loc


def current_listing(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the latest complete anomaly listing."""
    names = [n for n in list_folder(spark, f"{out_dir}/listings") if path_exists(spark, f"{out_dir}/listings/{n}/text/_SUCCESS")]
    return f"{out_dir}/listings/{max(names)}" if names else None
