import datetime as dt

from pyspark.sql import functions as F

from funnelspark.functions import (
    cell_text,
    cell_to_timestamp,
    days_between,
    elapsed_text,
    fold,
    fold_py,
    lead_id_from_text,
    money,
    ntz,
    ruling_date,
    text_to_timestamp,
    wall_time,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_fold_strips_accents_case_and_spaces(spark):
    rows = [("  Noé   SANDOVÁL ",), ("PEÑA",), (None,), ("Documentación",), ("ª",)]
    got = [r["f"] for r in spark.createDataFrame(rows, "v string").select(fold(F.col("v")).alias("f")).collect()]
    assert got == ["noe sandoval", "pena", None, "documentacion", "a"]
    assert fold_py("  Noé   SANDOVÁL ") == "noe sandoval"


def test_text_dates(spark):
    cases = {
        "03/09/2026": dt.datetime(2026, 9, 3),
        "3/9/2026 7:05": dt.datetime(2026, 9, 3, 7, 5),
        "2026-09-03 10:11:12": dt.datetime(2026, 9, 3, 10, 11, 12),
        "2026-9-3": dt.datetime(2026, 9, 3),
        " 01/02/2026 ": dt.datetime(2026, 2, 1),
        "31/02/2026": None,   # impossible date
        "pendiente": None,
        "2026/09/03": None,
    }
    for text, want in cases.items():
        assert _one(spark, text_to_timestamp(F.col("v")), text) == want, text


def test_serial_and_cells(spark):
    schema = "c struct<kind:string,text:string,number:double,stamp:timestamp_ntz>"
    serial = _one(spark, cell_to_timestamp(F.col("c")), ("number", None, 46266.0, None), schema)
    assert serial == dt.datetime(2026, 9, 1)
    half = _one(spark, cell_to_timestamp(F.col("c")), ("number", None, 46266.5, None), schema)
    assert half == dt.datetime(2026, 9, 1, 12)
    assert _one(spark, cell_to_timestamp(F.col("c")), ("number", None, 0.5, None), schema) is None
    assert _one(spark, cell_text(F.col("c")), ("number", None, 123.0, None), schema) == "123"
    assert _one(spark, cell_text(F.col("c")), ("number", None, 12.5, None), schema) == "12.5"
    assert _one(spark, cell_text(F.col("c")), ("empty", None, None, None), schema) is None


def test_lead_ids_and_money(spark):
    assert _one(spark, lead_id_from_text(F.col("v")), "123.0") == 123
    assert _one(spark, lead_id_from_text(F.col("v")), " 24000001 ") == 24000001
    assert _one(spark, lead_id_from_text(F.col("v")), "N/A") is None
    assert _one(spark, lead_id_from_text(F.col("v")), "") is None
    assert str(_one(spark, money(F.col("v")), "$10,000.50")) == "10000.50"
    assert str(_one(spark, money(F.col("v")), " $ 8,000 ")) == "8000.00"
    assert _one(spark, money(F.col("v")), "N/A") is None


def test_days_round_half_even_and_elapsed(spark):
    start = ntz(dt.datetime(2026, 9, 1, 0, 0, 0))
    three_hours = _one(spark, days_between(start, ntz(dt.datetime(2026, 9, 1, 3, 0, 0))), "x")
    assert three_hours == 0.12
    assert _one(spark, elapsed_text(F.lit(12.4)), "x") == "12 d 10 h"
    assert _one(spark, elapsed_text(F.lit(0.58)), "x") == "0 d 14 h"
    assert _one(spark, elapsed_text(F.lit(None).cast("double")), "x") == ""


def test_epoch_wall_time_and_ruling(spark):
    # 2026-09-01 06:00 UTC is midnight at UTC-6
    assert _one(spark, wall_time(F.col("v")), 1788242400, "v long") == dt.datetime(2026, 9, 1)
    assert _one(spark, wall_time(F.col("v")), 0, "v long") is None
    schema = "v string, t string"
    df = spark.createDataFrame([("1788242400", "date"), ("05/09/2026 10:00", "text"), ("31/02/2026", "text"),
                                ("pendiente", "date")], schema)
    got = [r["d"] for r in df.select(ruling_date(F.col("v"), F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2026, 9, 1), dt.date(2026, 9, 5), None, None]
