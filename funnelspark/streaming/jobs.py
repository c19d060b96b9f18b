"""Streams of exports and workbooks that land as files, and card upserts.

Every stream reads what has landed, enters each micro-batch in a table of
:mod:`funnelspark.streaming.tables` and resumes from its checkpoint folder.  A micro-batch that is
replayed after a failure writes the same folder again.  Nothing is kept in executor memory between
batches, so records may arrive in any order and arbitrarily late.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelspark.config import DEFAULT, FunnelConfig
from funnelspark.functions import lead_id_from_text
from funnelspark.operators import crm, intake
from funnelspark.plans.funnel import funnel
from funnelspark.streaming.tables import GroupedTable, KeyedTable

EVENT_COLUMNS = ["event_id", "lead_id", "type", "event_ts", "after_status_id", "after_pipeline_id", "tag_name"]
COMPACT_EVERY = 32  # batches


def run_stream(stream: DataFrame, enter: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Enter everything that has landed, batch by batch, and stop."""
    query = (stream.writeStream.foreachBatch(enter).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _landing(spark: SparkSession, source: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _enter(table: KeyedTable, batch: int, rows: DataFrame) -> None:
    table.add(batch, rows)
    if batch % COMPACT_EVERY == COMPACT_EVERY - 1:
        table.compact()


# ------------------------------------------------------------------ events

def event_table(spark: SparkSession, path: str, events_schema: StructType, offset_hours: int = -6) -> KeyedTable:
    """Funnel events by id, each as last exported, near their lead."""
    flat = crm.flat_events(spark.createDataFrame([], events_schema), offset_hours=offset_hours).schema
    return KeyedTable(spark, path, flat, ["event_id"], crm.EXPORT_ORDER, near="lead_id")


def dedup_event_stream(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                       offset_hours: int = -6, files_per_batch: int = 8) -> None:
    """Land the funnel events of ``source``, whether or not their lead's card has arrived yet."""
    events = event_table(spark, table, schema, offset_hours)
    run_stream(_landing(spark, source, schema, files_per_batch),
               lambda batch, n: _enter(events, n, crm.flat_events(batch, offset_hours=offset_hours)), checkpoint)


def landed_events(spark: SparkSession, table: str, schema: StructType, leads: DataFrame) -> DataFrame:
    """One row for each landed event of a lead with a card."""
    return event_table(spark, table, schema).read().join(crm.known_lead_ids(leads), "lead_id", "left_semi").select(*EVENT_COLUMNS)


# ------------------------------------------------------------------ stage counts

LATEST_STATUS = "lead_id bigint, created_at bigint, event_id string, status_id bigint, pipeline_id bigint"


def status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Each lead's latest status, by time and event id."""
    return KeyedTable(spark, path, LATEST_STATUS, ["lead_id"], ["created_at", "event_id"])


def stage_count_stream(spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
                       files_per_batch: int = 8) -> None:
    """Keep each lead's latest status from the status changes of ``source``."""
    after = F.get("value_after", F.lit(0))["lead_status"]
    moves = _landing(spark, source, schema, files_per_batch).where(F.col("type") == "lead_status_changed").select(
        F.col("entity_id").alias("lead_id"), "created_at", "event_id",
        after["id"].alias("status_id"), after["pipeline_id"].alias("pipeline_id"))
    latest = status_table(spark, table)
    run_stream(moves, lambda batch, n: _enter(latest, n, batch), checkpoint)


def stage_counts(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Leads per (pipeline, status) of their latest status, with the stage name."""
    counts = latest.groupBy("pipeline_id", "status_id").agg(F.count(F.lit(1)).alias("leads"))
    named = crm.name_stages(counts, catalog, "status_id", "pipeline_id", "s_")
    return named.select("pipeline_id", "status_id", F.col("s_stage").alias("stage_name"), "leads")


# ------------------------------------------------------------------ cohort

CANDIDATES = "file_id bigint, lead_id bigint, cohort_ts timestamp_ntz, origin string, source_order int, path string, row_no int"
REJECTS = "file_id bigint, source string, path string, reason string"


class CohortTable:
    """The cohort under ``path``, kept current while workbook files and rows arrive in any order.

    Rows and file records are kept as they come.  A batch reads the workbooks that it touches anew, so rows
    count as soon as their header and file record are there, and replaces what these gave the cohort before.
    """

    def __init__(self, spark: SparkSession, path: str, files_schema: StructType, cells_schema: StructType,
                 cfg: FunnelConfig = DEFAULT):
        self.cfg = cfg
        self.files = KeyedTable(spark, f"{path}/files", files_schema, ["file_id"], ["landed_at"])
        self.cells = KeyedTable(spark, f"{path}/cells", cells_schema, ["file_id", "sheet", "row_no"], ["row_no"])
        self.candidates = GroupedTable(spark, f"{path}/candidates", CANDIDATES, "file_id")
        self.rejects = GroupedTable(spark, f"{path}/rejects", REJECTS, "file_id")

    def enter(self, batch: DataFrame, number: int) -> None:
        """Take in a batch with ``file`` or ``cell`` records."""
        batch = batch.persist()
        _enter(self.files, number, batch.where("file IS NOT NULL").select("file.*"))
        _enter(self.cells, number, batch.where("cell IS NOT NULL").select("cell.*"))
        touched = batch.select(F.coalesce("file.file_id", "cell.file_id").alias("file_id")).distinct().checkpoint()
        batch.unpersist()
        files = self.files.read(touched).join(touched, "file_id", "left_semi")
        rows = intake.intake_rows(files, self.cells.read(touched), self.cfg)
        kept = intake.kept_rows(rows).withColumn("lead_id", lead_id_from_text(F.col("lead_text"))).where("lead_id IS NOT NULL")
        self.rejects.replace(number, touched, intake.rejected_files(files, self.cfg.sources))
        self.candidates.replace(number, touched, kept.withColumn("origin", F.col("source")))

    def read(self) -> DataFrame:
        """One row for each lead: earliest cohort date, then source, path and row."""
        best = self.candidates.read().groupBy("lead_id").agg(F.min(F.struct(
            F.col("cohort_ts").isNull().alias("undated"), "cohort_ts", "source_order", "path", "row_no", "origin")).alias("b"))
        return best.select("lead_id", "b.cohort_ts", "b.origin")


def cohort_stream(spark: SparkSession, files_source: str, cells_source: str, table: CohortTable, checkpoint: str,
                  files_per_batch: int = 8) -> None:
    """Keep ``table`` current from landed file records and landed sheet rows, read as one stream."""
    files, cells = table.files.schema, table.cells.schema
    file, cell = F.struct(*files.names), F.struct(*cells.names)
    landed = _landing(spark, files_source, files, files_per_batch).select(file.alias("file"), F.lit(None).cast(cells).alias("cell"))
    rows = _landing(spark, cells_source, cells, files_per_batch).select(F.lit(None).cast(files).alias("file"), cell.alias("cell"))
    run_stream(landed.union(rows), table.enter, checkpoint)


# ------------------------------------------------------------------ cards

def card_table(spark: SparkSession, path: str, schema: StructType) -> KeyedTable:
    """The latest exported card of each lead, with all of its columns."""
    return KeyedTable(spark, path, schema, ["lead_id"], crm.EXPORT_ORDER)


def export_folders(*tables: DataFrame) -> list[str]:
    """The export batches that records of ``tables`` name: the first two folders of their export files.

    They are few, one for each export run, so their names can drive a loop.
    """
    found = None
    for table in tables:
        names = table.select(F.regexp_extract("export_file", r"^([^/]+/[^/]+)", 1).alias("b")).distinct()
        found = names if found is None else found.union(names)
    return [r.b for r in found.orderBy("b").collect()]


def of_export(folder: str):
    """Whether a record belongs to an export batch, in a form that the scan can filter by."""
    return F.col("export_file").startswith(f"{folder}/")


def card_upsert_merge(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Merge the card export batch by batch (export folders in order), the last one twice."""
    run = funnel(spark, root, cfg)
    leads = run.t.crm_leads
    table = card_table(spark, f"{run.run_dir}/cards-{uuid.uuid4().hex}", leads.schema)
    folders = export_folders(leads)
    for number, folder in enumerate(folders + folders[-1:]):
        table.add(number, leads.where(of_export(folder)))
    return table.read().select("lead_id", "updated_at", "pipeline_id", "status_id", "responsible_user_id", "export_file", "record_pos")
