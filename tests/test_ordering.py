"""Numbering in ranges must equal a plain per-key window, hot keys included."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelspark.operators.ordering import ordered_position, ordered_steps, range_buckets


def _events(spark):
    rnd = random.Random(7)
    rows = []
    base = dt.datetime(2026, 3, 1)
    for i in range(600):
        key = 1 if i % 2 == 0 else rnd.randint(2, 40)  # key 1 holds half of all rows
        ts = base + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        rows.append((key, ts, f"e{rnd.randint(0, 9999):04d}", f"p{rnd.randint(0, 3)}"))
    rows.append((41, base, "same", "p0"))   # a tie on time broken by id
    rows.append((41, base, "also", None))   # a null carried value
    return spark.createDataFrame(rows, "k long, ts timestamp_ntz, id string, val string")


def test_ordered_steps_matches_window(spark):
    df = _events(spark)
    split = ordered_steps(range_buckets(df, [F.col("k"), F.col("ts"), F.col("id")]),
                          "k", ["ts", "id"], ["ts", "val"])
    w = Window.partitionBy("k").orderBy("ts", "id")
    brute = df.select("k", "ts", "id", F.row_number().over(w).alias("pos"),
                      F.lag("ts").over(w).alias("prev_ts"), F.lead("val").over(w).alias("next_val"),
                      F.count(F.lit(1)).over(Window.partitionBy("k")).alias("total"))
    got = split.select("k", "ts", "id", "pos", "prev_ts", "next_val", "total")
    assert got.withColumn("total", F.col("total").cast("long")).exceptAll(
        brute.withColumn("pos", F.col("pos").cast("int"))).count() == 0
    assert got.count() == df.count()
    assert split.where(F.col("k") == 1).select("_bucket").distinct().count() > 1


def test_ordered_position_matches_row_number(spark):
    df = _events(spark).withColumn("day", F.to_date("ts"))
    got = ordered_position(df, ["val"], [F.desc_nulls_last("day"), F.col("ts"), F.col("id")], "position")
    w = Window.partitionBy("val").orderBy(F.col("day").desc_nulls_last(), "ts", "id")
    brute = df.withColumn("position", F.row_number().over(w).cast("long"))
    assert got.select(*brute.columns).exceptAll(brute).count() == 0


def test_ordered_position_over_all_rows(spark):
    got = ordered_position(_events(spark), [], [F.col("ts"), F.col("id"), F.col("k")], "position")
    rows = got.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 603))
    assert [(r.ts, r.id) for r in rows] == sorted((r.ts, r.id) for r in rows)
