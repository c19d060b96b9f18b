"""General report tables built from advisors' report rows.

Advisor-level results have one row per roster advisor at most, so their ranks
are windows over a bounded table.  Everything above that level is a single
aggregate with a TOTAL row from ``rollup``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelspark import config as C
from funnelspark.functions import date_lit, fold, fold_py, round_half_even
from funnelspark.operators.categories import is_unclassified
from funnelspark.operators.ordering import ordered_position

TOTAL = "TOTAL"
COUNT_COLUMNS = ["won", "oferta", "oferta_en_espera", "documentacion", "capturado", "lead_perdido",
                 "sin_capacidad", "bimestre"]


def _rate(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _category_counts(group_cols: list[str]) -> list[Column]:
    cat = F.col("category")
    return [F.count_if(cat == F.lit(c)).alias(n) for c, n in zip(C.CATEGORY_ORDER, COUNT_COLUMNS)]


def effectiveness(rows: DataFrame, flag_rate: float = C.DEFAULT.flag_gross_rate,
                  by: list[str] | None = None) -> DataFrame:
    """Per advisor (and TOTAL) category counts, closable, total, net and gross rates, rank."""
    by = by or []
    extra = [F.grouping(by[0]).alias("_gb")] if by else []
    agg = rows.rollup(*by, "advisor_name").agg(*_category_counts(by), F.grouping("advisor_name").alias("_g"), *extra)
    if by:
        agg = agg.where(F.col("_gb") == 0).drop("_gb")
    closable = (F.col("won") + F.col("oferta") + F.col("oferta_en_espera") + F.col("documentacion")
                + F.col("capturado") + F.col("lead_perdido"))
    out = agg.select(
        *by, F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col("advisor_name")).alias("advisor_name"),
        *[F.col(c).cast("long").alias(c) for c in COUNT_COLUMNS],
        closable.cast("long").alias("closable"),
        (closable + F.col("sin_capacidad") + F.col("bimestre")).cast("long").alias("total"),
        F.col("_g"),
    )
    out = out.withColumn("net_rate", _rate(F.col("won"), F.col("closable"))) \
        .withColumn("gross_rate", _rate(F.col("won"), F.col("total"))) \
        .withColumn("flagged", F.col("gross_rate") >= F.lit(flag_rate))
    # one row per advisor: the ranking window covers a roster-sized table
    w = Window.partitionBy(*by, "_g").orderBy(F.desc("net_rate"), F.desc("won"), fold(F.col("advisor_name")))
    out = out.withColumn("rank", F.when(F.col("_g") == 0, F.row_number().over(w)).cast("int"))
    return out.drop("_g")


def amount_granted(rows: DataFrame) -> DataFrame:
    won = F.col("category") == "GANADOS"
    agg = rows.rollup("advisor_name").agg(
        F.count_if(won).alias("won"),
        F.sum(F.when(won, F.col("amount"))).alias("_sum"),
        F.grouping("advisor_name").alias("_g"))
    total = F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(18,2)")
    out = agg.select(
        F.when(F.col("_g") == 1, F.lit(TOTAL)).otherwise(F.col("advisor_name")).alias("advisor_name"),
        F.col("won").cast("long").alias("won"), total.alias("amount_total"),
        F.when(F.col("won") == 0, F.lit(0.0)).otherwise(total.cast("double") / F.col("won")).alias("amount_mean"),
        "_g")
    w = Window.partitionBy("_g").orderBy(F.desc("amount_total"), fold(F.col("advisor_name")))
    return out.withColumn("rank", F.when(F.col("_g") == 0, F.row_number().over(w)).cast("int")).drop("_g")


def category_summary(rows: DataFrame) -> DataFrame:
    """Per advisor: each category and TOTAL with leads, share and mean idle days.

    One aggregate per advisor computes all categories at once; the result is
    unpivoted with ``inline``, so no advisor x category spine is needed.
    """
    cat = F.col("category")
    aggs = []
    for c in C.CATEGORY_ORDER + (TOTAL,):
        cond = F.lit(True) if c == TOTAL else (cat == F.lit(c))
        aggs += [F.count_if(cond).alias(f"n_{c}"),
                 F.avg(F.when(cond, F.col("idle_days"))).alias(f"m_{c}")]
    per = rows.groupBy("advisor_name").agg(*aggs)
    total = F.col(f"n_{TOTAL}")
    structs = [F.struct(F.lit(c).alias("category"), F.col(f"n_{c}").cast("long").alias("leads"),
                        _rate(F.col(f"n_{c}"), total).alias("share"),
                        round_half_even(F.col(f"m_{c}"), 2).alias("mean_idle_days"))
               for c in C.CATEGORY_ORDER + (TOTAL,)]
    return per.select("advisor_name", F.inline(F.array(*structs)))


def sales_of_day(rows: DataFrame, state: DataFrame, day: _dt.date, with_status: bool = True) -> DataFrame:
    s = state.select("lead_id", "pipeline", F.col("business_status"))
    out = rows.select("advisor_name", "lead_id", "first_won_ts", "current_stage", "amount") \
        .where(F.to_date("first_won_ts") == date_lit(day)).join(s, "lead_id")
    cols = ["advisor_name", "lead_id", "first_won_ts", "pipeline", "current_stage"]
    if with_status:
        cols.append("business_status")
    return out.select(*cols, "amount")


def daily_sales(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("first_won_ts").isNotNull())
            .groupBy(F.to_date("first_won_ts").alias("day"), "advisor_name")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount")))


def package_figures(rows: DataFrame, day: _dt.date) -> DataFrame:
    """Won, closable and total leads, rates, amount granted and the day's sales per advisor and in TOTAL."""
    sold = F.to_date("first_won_ts") == date_lit(day)

    def money(counts: Column) -> Column:
        return F.coalesce(F.sum(F.when(counts, F.col("amount"))), F.lit(0)).cast("decimal(18,2)")

    sums = rows.rollup("advisor_name").agg(
        money(F.col("category") == "GANADOS").alias("amount_total"), F.count_if(sold).alias("day_sales"),
        money(sold).alias("day_amount"), F.grouping("advisor_name").alias("_g"))
    sums = sums.withColumn("advisor_name", F.when(F.col("_g") == 1, TOTAL).otherwise(F.col("advisor_name"))).drop("_g")
    return (effectiveness(rows).select("advisor_name", "won", "closable", "total", "net_rate", "gross_rate")
            .join(sums, "advisor_name"))


def report_totals(rows: DataFrame, day: _dt.date) -> DataFrame:
    """The closing line of a general report, in one row: what it covers and what was sold on ``day``.

    Without report rows there is no line.  A stage that no category rule knows counts once, as written.
    """
    sold = F.to_date("first_won_ts") == date_lit(day)
    stage = F.struct("current_stage")  # a struct, so that a missing stage is counted
    totals = rows.agg(
        F.count_distinct("advisor_name").alias("advisors"), F.count_distinct("lead_id").alias("leads"),
        F.count_distinct(F.when(is_unclassified(F.col("current_stage")), stage)).alias("unclassified_stages"),
        F.count_if(sold).alias("day_sales"),
        F.coalesce(F.sum(F.when(sold, F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("day_amount"))
    several = rows.groupBy("lead_id").agg(F.count_distinct("advisor_name").alias("n")).where("n > 1")
    return totals.where("advisors > 0").select(
        "advisors", "leads", several.agg(F.count("*")).scalar().alias("double_counted"), "unclassified_stages", "day_sales", "day_amount")


def idle_leads(rows: DataFrame, state: DataFrame, min_days: float) -> DataFrame:
    """Open leads that have not moved for more than ``min_days``, longest idle first for each advisor."""
    idle = rows.where(F.col("category").isin(*C.OPEN_CATEGORIES) & (F.col("idle_days") > min_days)).select(
        "advisor_name", "lead_id", "current_stage", "category", "idle_days")
    ranked = ordered_position(idle, ["advisor_name"], [F.desc("idle_days"), F.asc("lead_id")], "idle_rank")
    return ranked.join(state.select("lead_id", "last_move_ts"), "lead_id").select(
        "advisor_name", "lead_id", "current_stage", "category", "last_move_ts", "idle_days", F.col("idle_rank").cast("int"))


def double_counted(rows: DataFrame, roster: DataFrame) -> DataFrame:
    pos = F.broadcast(roster.select("advisor_name", F.col("position").cast("int").alias("p")))
    r = rows.select("lead_id", "advisor_name").distinct().join(pos, "advisor_name", "left")
    g = r.groupBy("lead_id").agg(F.collect_list(F.struct("p", "advisor_name")).alias("a"))
    return g.where(F.size("a") >= 2).select(
        "lead_id", F.size("a").cast("int").alias("advisor_count"),
        F.transform(F.array_sort("a"), lambda x: x["advisor_name"]).alias("advisors"))


def unlisted_statuses(state: DataFrame, allowed: tuple[str, ...]) -> DataFrame:
    folded = [fold_py(s) for s in allowed]
    parts = state.select("lead_id", F.explode(F.split(F.col("business_status"), r" \| ")).alias("p")) \
        .select("lead_id", F.trim(F.col("p")).alias("status")).where(F.col("status") != "")
    return (parts.where(~fold(F.col("status")).isin(folded))
            .groupBy("status").agg(F.count_distinct("lead_id").alias("leads")))


def general_detail(rows: DataFrame, state: DataFrame, leaderboard: DataFrame) -> DataFrame:
    rank = F.broadcast(leaderboard.where(F.col("advisor_name") != TOTAL).select("advisor_name", "rank"))
    s = state.select("lead_id", "pipeline", "created_ts", "business_status", "ruling_date", "loss_reason",
                     "last_move_ts", "elapsed_text", "total_moves", "route", "mailbox", "origin")
    d = rows.select("advisor_name", "lead_id", "current_stage", "category", "is_won", "amount") \
        .join(s, "lead_id").join(rank, "advisor_name", "left")
    d = ordered_position(d, [], [F.asc_nulls_last("rank"), F.asc("lead_id"), F.asc("advisor_name")], "position")
    return d.select("advisor_name", "lead_id", "current_stage", "category", "is_won", "pipeline", "created_ts",
                    "business_status", "ruling_date", "loss_reason", "last_move_ts", "elapsed_text", "total_moves",
                    "route", "mailbox", "origin", "amount", F.col("position").cast("long"))
