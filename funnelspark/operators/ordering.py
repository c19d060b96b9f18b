"""Ordered operators that no single key can slow down: step numbers and positions.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, and a CRM test
lead can own a large share of all events.  So rows are range-partitioned by key and order, whatever
the key's size: a large key spreads over several partitions, each is numbered on its own, and a small
summary with one row for each key and partition carries offsets and neighbouring rows across the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark.session import checkpoint_dir

BUCKET = "_bucket"


def range_buckets(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` in ranges of ``order``, with each row's range number as ``_bucket``.

    The rows are written to the shared checkpoint folder once, since a second evaluation could draw
    other range bounds.
    """
    checkpoint_dir(df.sparkSession)
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(ranges, *order).withColumn(BUCKET, F.spark_partition_id().cast("long")).checkpoint()


def ordered_steps(df: DataFrame, key: str, order: list[str], carry: list[str],
                  prefix: str = "") -> DataFrame:
    """Number rows within ``key`` by ``order`` and attach neighbour values.

    ``df`` must carry ``_bucket`` from :func:`range_buckets` over ``key`` and ``order``.  Adds ``{prefix}pos`` (1-based),
    ``{prefix}total`` (rows of the key), and ``{prefix}prev_<c>`` /
    ``{prefix}next_<c>`` for each column in ``carry``.
    """
    order_struct = F.struct(*[F.col(c) for c in order])
    carry_struct = F.struct(*[F.col(c) for c in carry])
    stats = df.groupBy(key, BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(carry_struct, order_struct).alias("_last"),
        F.min_by(carry_struct, order_struct).alias("_first"),
    )
    wk = Window.partitionBy(key).orderBy(BUCKET)
    stats = stats.select(
        key, BUCKET,
        F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(key)).alias(f"{prefix}total"),
        F.lag("_last").over(wk).alias("_prev_last"),
        F.lead("_first").over(wk).alias("_next_first"),
    )
    joined = df.join(stats, [key, BUCKET])
    wb = Window.partitionBy(key, BUCKET).orderBy(*[F.col(c) for c in order])
    rn = F.row_number().over(wb)
    cnt = F.count(F.lit(1)).over(Window.partitionBy(key, BUCKET))
    out = joined.withColumn("_rn", rn).withColumn("_cnt", cnt)
    out = out.withColumn(f"{prefix}pos", (F.col("_off") + F.col("_rn")).cast("int"))
    for c in carry:
        out = out.withColumn(
            f"{prefix}prev_{c}",
            F.when(F.col("_rn") == 1, F.col("_prev_last")[c]).otherwise(F.lag(c).over(wb)))
        out = out.withColumn(
            f"{prefix}next_{c}",
            F.when(F.col("_rn") == F.col("_cnt"), F.col("_next_first")[c]).otherwise(F.lead(c).over(wb)))
    out = out.withColumn(f"{prefix}total", F.col(f"{prefix}total").cast("int"))
    return out.drop("_off", "_prev_last", "_next_first", "_rn", "_cnt")


def ordered_position(df: DataFrame, part: list[str], order: list[Column], name: str) -> DataFrame:
    """Dense 1-based position within ``part`` (or among all rows) by ``order``."""
    rows = range_buckets(df, [*(F.col(c) for c in part), *order])
    counts = rows.groupBy(*part, BUCKET).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*part).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*(F.col(c).alias(f"_o_{c}") for c in [*part, BUCKET]),
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    same = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in [*part, BUCKET]]
    number = F.row_number().over(Window.partitionBy(*part, BUCKET).orderBy(*order))
    return (rows.join(offsets, same).withColumn(name, F.col("_off") + number)
            .drop("_off", BUCKET, *(f"_o_{c}" for c in [*part, BUCKET])))
