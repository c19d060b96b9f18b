"""One funnel run over a folder of landed tables.

:class:`Funnel` builds each intermediate table (cohort, cards, events, tag
dates, history, lead states, advisor rows) once per run and hands it to every
report that needs it.  The hub tables are *materialized*: written as parquet
under the session's shared checkpoint folder (``spark.checkpoint.dir``) and
read back.  That cuts the lineage (reports stay small plans even though the
history is built with several self-joins), survives lost executors (the data
sits on shared storage, not in executor memory), and lets every report prune
columns and push filters into the written tables.  Nothing passes through the
Spark driver.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.config import DEFAULT, FunnelConfig
from funnelspark.operators import attribution as A
from funnelspark.operators import crm, history, intake, reports, state
from funnelspark.session import checkpoint_dir
from funnelspark.sources.tables import Tables, table_files


class Funnel:
    def __init__(self, spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT, materialize: bool = True):
        self.spark = spark
        self.root = root
        self.cfg = cfg
        self.t = Tables(spark, root)
        self._materialize = materialize
        self._run_dir: str | None = None
        self.closed = False
        self._base: Funnel | None = None
        self._cut: dict = {}

    @property
    def run_dir(self) -> str:
        """This run's folder for materialized tables, inside the shared checkpoint folder."""
        if self._run_dir is None:
            base = checkpoint_dir(self.spark)
            self._run_dir = f"{base.rstrip('/')}/funnel-run-{uuid.uuid4().hex}"
        return self._run_dir

    def variant(self, cfg: FunnelConfig, **given: DataFrame) -> Funnel:
        """A run with other settings or some other tables, which are ``given`` by name.

        It shares this run's cards, events and intake rows, as they do not depend on the settings that
        reports change, and writes its own tables below this run's folder.
        """
        run = Funnel(self.spark, self.root, cfg, self._materialize)
        run._run_dir = f"{self.run_dir}/variant-{uuid.uuid4().hex}"
        run._base = self
        shared = {"cards": self.cards, "rejected_files": self.rejected_files,
                  "intake_rows": intake.within_period(self.intake_rows, cfg)}
        if "events" not in given:
            shared |= {"events": self.events, "tag_dates": self.tag_dates}
        vars(run).update(shared | given)
        return run

    def as_exported_before(self, export_file: str) -> Funnel:
        """The run as it was known when only the event exports before ``export_file`` had landed."""
        landed = self.t.crm_events.where(F.col("export_file") < export_file)
        events = crm.funnel_events(landed, self.t.crm_leads, self.cfg.utc_offset_hours)
        return self.variant(self.cfg, cohort=self.cohort, events=self._keep(events))

    def close(self) -> None:
        """Delete this run's folder.  DataFrames that came from the run can't be read afterwards."""
        self.closed = True
        if self._run_dir:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._run_dir)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def _keep(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``df`` once to the run folder and continue from the written table."""
        if not self._materialize:
            return df
        path = f"{self.run_dir}/{name or uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------ intake
    @cached_property
    def intake_rows(self) -> DataFrame:
        return self._keep(intake.intake_rows(self.t.intake_files, self.t.intake_cells, self.cfg), "intake_rows")

    @cached_property
    def intake_texts(self) -> DataFrame:
        """Output columns of the rows that any period can keep; runs with other settings share them."""
        if self._base:
            return self._base.intake_texts
        rows = intake.intake_rows(self.t.intake_files, self.t.intake_cells, self.cfg, with_texts=True)
        return self._keep(rows.where("texts IS NOT NULL").select("source", "file_id", "sheet", "row_no", "texts"), "intake_texts")

    @cached_property
    def rejected_files(self) -> DataFrame:
        """Files that are no workbook, or lack their sheet or a column that the intake filters by."""
        files = intake.rejected_files(self.t.intake_files, self.cfg.sources)
        return self._keep(files.unionByName(intake.missing_columns(self.t.intake_files, self.t.intake_cells, self.cfg)), "rejected_files")

    @cached_property
    def source_extract(self) -> DataFrame:
        return self._keep(intake.source_extract(self.intake_rows), "source_extract")

    @cached_property
    def cohort(self) -> DataFrame:
        return self._keep(intake.build_cohort(self.intake_rows), "cohort")

    def source_names(self) -> DataFrame:
        return self.spark.createDataFrame([(s.name,) for s in self.cfg.sources], "source string")

    # ------------------------------------------------------------ CRM
    @cached_property
    def cards(self) -> DataFrame:
        """Latest card per lead, decoded."""
        return self._keep(crm.decode_cards(self.t.crm_leads, self.t.crm_users, self.cfg.utc_offset_hours), "cards")

    @cached_property
    def events(self) -> DataFrame:
        return self._keep(crm.funnel_events(self.t.crm_events, self.t.crm_leads, self.cfg.utc_offset_hours),
                          "events")

    @cached_property
    def catalog(self) -> DataFrame:
        return crm.stage_catalog(self.t.crm_pipelines)

    @cached_property
    def tag_map(self) -> DataFrame:
        tags = A.card_tags(self.t.crm_leads).unionByName(
            self.events.where(F.col("type") == "entity_tag_added").select(F.col("tag_name").alias("tag")))
        return A.tag_advisor_map(tags, self.t.advisor_roster)

    @cached_property
    def tag_dates(self) -> DataFrame:
        return self._keep(A.tag_dates(self.cards, self.events, self.tag_map), "tag_dates")

    @cached_property
    def live_attribution(self) -> DataFrame:
        return A.live_attribution(self.tag_dates, self.cards)

    def as_of_attribution(self, cutoff: _dt.datetime | None = None) -> DataFrame:
        return A.as_of_attribution(self.tag_dates, self.cards, cutoff or self.cfg.cutoff)

    # ------------------------------------------------------------ history
    @cached_property
    def history_leads(self) -> DataFrame:
        return history.history_leads(self.cohort, self.cards, self.cfg.last_day)

    @cached_property
    def cohort_moves(self) -> DataFrame:
        """Creations and moves of cohort leads; the history reads them several times, so the others are left out once."""
        moves = self.events.where(F.col("type").isin("lead_added", "lead_status_changed"))
        return self._keep(moves.join(self.cohort.select("lead_id"), "lead_id", "left_semi"), "cohort_moves")

    @cached_property
    def history(self) -> DataFrame:
        h = history.build_history(self.history_leads, self.cohort_moves, self.catalog, self.t.crm_pipelines, self.cfg)
        return self._keep(h, "history")

    @cached_property
    def report_leads(self) -> DataFrame:
        return self._keep(state.report_leads(self.history, self.cohort, self.t.advisor_roster), "report_leads")

    @cached_property
    def state_live(self) -> DataFrame:
        return self._keep(state.lead_state(self.history, self.report_leads, self.cfg.as_of), "state_live")

    def state_cutoff(self, cutoff: _dt.datetime | None = None) -> DataFrame:
        c = cutoff or self.cfg.cutoff
        key = ("state", c)
        if key not in self._cut:
            self._cut[key] = self._keep(state.lead_state(self.history, self.report_leads, c, cutoff=c))
        return self._cut[key]

    @cached_property
    def advisor_live(self) -> DataFrame:
        rows = state.advisor_rows(self.state_live, self.report_leads, self.t.advisor_roster,
                                  self.live_attribution, "advisors")
        return self._keep(rows, "advisor_live")

    def advisor_cutoff(self, cutoff: _dt.datetime | None = None) -> DataFrame:
        c = cutoff or self.cfg.cutoff
        key = ("advisor", c)
        if key not in self._cut:
            rows = state.advisor_rows(self.state_cutoff(c), self.report_leads, self.t.advisor_roster,
                                      self.as_of_attribution(c), "allowed")
            self._cut[key] = self._keep(rows)
        return self._cut[key]

    @cached_property
    def leaderboard_live(self) -> DataFrame:
        return reports.effectiveness(self.advisor_live, self.cfg.flag_gross_rate)


_RUNS: dict = {}


def funnel(spark: SparkSession, root: str, cfg: FunnelConfig = DEFAULT) -> Funnel:
    """The run context for (session, folder, settings), shared while the landed files stay the same."""
    key, files = (root.rstrip("/"), cfg), table_files(spark, root)
    run, seen = _RUNS.get(key, (None, None))
    if run is None or run.spark is not spark or run.closed or seen != files:
        run = Funnel(spark, root, cfg)
        _RUNS[key] = (run, files)
    return run
