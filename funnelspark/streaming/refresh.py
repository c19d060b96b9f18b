"""Incremental history refresh as export batches land.

Each batch (one export folder of events or cards) touches the cohort leads that its records name.  Its
records enter tables that hold the newest copy of every card and event near its lead, so only the
touched leads' records are read back and only their history is written anew; the other leads keep their
rows.  A batch appears at once or not at all, a stopped refresh goes on with the first batch that it has not
finished, and after all batches, in any order, the table equals a full build.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelspark.config import DEFAULT, FunnelConfig
from funnelspark.operators import crm, history
from funnelspark.plans.funnel import funnel
from funnelspark.streaming.jobs import card_table, event_table, export_folders, of_export
from funnelspark.streaming.tables import GroupedTable

ROWS = ("lead_id bigint, seq int, event_ts timestamp_ntz, pipeline string, previous_stage string, "
        "new_stage string, days_in_previous double")


class HistoryTable:
    """Stage history of the ``cohort`` leads under ``path``, refreshed export batch by export batch."""

    def __init__(self, spark: SparkSession, path: str, cohort: DataFrame, pipelines: DataFrame, users: DataFrame,
                 cards_schema: StructType, events_schema: StructType, cfg: FunnelConfig = DEFAULT):
        self.spark, self.path = spark, path
        self.cohort, self.pipelines, self.users, self.cfg = cohort, pipelines, users, cfg
        self.cards = card_table(spark, f"{path}/cards", cards_schema)
        self.events = event_table(spark, f"{path}/events", events_schema, cfg.utc_offset_hours)
        self.history = GroupedTable(spark, f"{path}/history", ROWS, "lead_id")

    def apply(self, batch: int, cards: DataFrame | None, events: DataFrame | None) -> None:
        """Enter the new ``cards`` and ``events`` of a batch and rebuild the cohort leads that they name.

        A batch that was finished before is skipped.
        """
        if self.history.has(batch):
            return
        named = []
        if cards is not None:
            self.cards.add(batch, cards)
            named.append(cards.select("lead_id"))
        if events is not None:
            events = crm.flat_events(events, offset_hours=self.cfg.utc_offset_hours)
            self.events.add(batch, events)
            named.append(events.select("lead_id"))
        leads = named[0] if len(named) == 1 else named[0].union(named[1])
        # a table of known size, so that a short list is broadcast and the other leads' records are never shuffled
        folder = f"{self.path}/touched/batch={batch:012d}"
        self.cohort.select("lead_id").join(leads, "lead_id", "left_semi").write.mode("overwrite").parquet(folder)
        touched = self.spark.read.schema("lead_id bigint").parquet(folder)
        # the history reads both several times, so they are merged once before
        decoded = crm.decode_cards(self.cards.read(touched), self.users, self.cfg.utc_offset_hours).checkpoint()
        own_events = self.events.read(touched).join(decoded.select("lead_id"), "lead_id", "left_semi").checkpoint()
        rows = history.build_history(history.history_leads(touched, decoded, self.cfg.last_day), own_events,
                                     crm.stage_catalog(self.pipelines), self.pipelines, self.cfg)
        self.history.replace(batch, touched, rows)

    def read(self) -> DataFrame:
        """The current history of all leads."""
        return self.history.read()


def history_incremental_refresh(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> DataFrame:
    """Apply the card and event exports batch by batch (export folders) and return the refreshed history."""
    run = funnel(spark, root, cfg)
    cards, events = run.t.crm_leads, run.t.crm_events
    table = HistoryTable(spark, f"{run.run_dir}/history-refresh-{uuid.uuid4().hex}", run.cohort, run.t.crm_pipelines,
                         run.t.crm_users, cards.schema, events.schema, cfg)
    folders = [(cards, f) for f in export_folders(cards)] + [(events, f) for f in export_folders(events)]
    for number, (source, folder) in enumerate(folders):
        new = source.where(of_export(folder))
        table.apply(number, new if source is cards else None, new if source is events else None)
    return table.read()
