"""What the shared steps shuffle and read: no more than their results need."""

import dataclasses
import datetime as dt

from funnelspark.config import DEFAULT
from funnelspark.operators import crm, intake
from funnelspark.plans import jobs
from funnelspark.plans.funnel import Funnel
from funnelspark.sources.tables import Tables


USERS = "user_id long, name string"
CARD = ("lead_id long, created_at long, responsible_user_id long, pipeline_id long, status_id long, "
        "custom_fields_values array<struct<field_name string, field_type string, values array<struct<value string>>>>, "
        "tags array<struct<name string>>, export_file string, record_pos int")


def exchanges(df):
    """The columns of each shuffle in the plan."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [part.split("Input")[1].split("\n")[0] for part in plan.split("\n\n") if ") Exchange" in part and "Input" in part]


def test_latest_card_is_decoded_without_shuffling_whole_records(spark):
    # cards made up for this test
    old = [("Monto Otorgado", "text", [("$1,000",)]), ("Otro", "text", [("x",)])]
    new = [("MONTO  otorgado", "text", [("$2,000.50",), (" ",)]), ("Otro", "text", [("y",)])]
    cards = spark.createDataFrame([(1, 10, 7, 1, 1, new, [("A",)], "b", 0), (1, 10, 7, 1, 1, old, [("B",)], "a", 5), (2, 10, None, 1, 1, None, None, "a", 1)], CARD)
    got = crm.decode_cards(cards, spark.createDataFrame([(7, "ANA")], USERS))
    assert sorted((r.lead_id, r.mailbox, r.amount_raw, r.tags) for r in got.collect()) == [(1, "ANA", "$2,000.50", ["A"]), (2, None, None, [])]
    assert exchanges(got) and not any("custom_fields_values" in columns for columns in exchanges(got))


def test_sheet_rows_are_narrowed_before_copies_are_dropped(spark, data_dir):
    tables = Tables(spark, f"{data_dir}/sf0.001")
    rows = intake.intake_rows(tables.intake_files, tables.intake_cells.union(tables.intake_cells), DEFAULT)
    assert rows.count() == rows.select("file_id", "sheet", "row_no").distinct().count() > 0
    # the only whole rows that are shuffled are the sheets' headers
    assert sum("cells" in columns for columns in exchanges(rows)) == 0


def test_sources_are_written_without_reading_the_sheets_again(spark, data_dir):
    run = Funnel(spark, f"{data_dir}/sf0.001")
    april = run.variant(dataclasses.replace(DEFAULT, period_from=dt.date(2026, 4, 1), period_to=None))
    for one in (run, april):
        tables = jobs.source_tables(one)
        assert sum(t.count() for t in tables.values()) == one.source_extract.count()
        assert not any("intake_cells" in f for t in tables.values() for f in t.inputFiles())
