"""Report categories of stages, as Column expressions built from the rule table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark import config as C
from funnelspark.functions import fold


def _alias_category(stage: Column) -> Column:
    f = fold(stage)
    expr = None
    for alias, cat in C.STAGE_ALIASES.items():
        cond = f == F.lit(alias)
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    return expr


def is_deferred(stage: Column) -> Column:
    return F.coalesce(stage.contains(C.DEFERRED_MARK), F.lit(False))


def stage_category(stage: Column) -> Column:
    """Alias lookup on the folded name; else a name containing 20 is BIMESTRE; else SIN CAPACIDAD."""
    return F.coalesce(_alias_category(stage),
                      F.when(is_deferred(stage), F.lit("BIMESTRE")),
                      F.lit(C.DEFAULT_CATEGORY))


def lead_category(stage: Column, loss_reason: Column) -> Column:
    """Stage category, with lost leads whose reason shows no capacity moved to SIN CAPACIDAD."""
    base = stage_category(stage)
    reason = F.coalesce(fold(loss_reason), F.lit(""))
    no_cap = None
    for frag in C.NO_CAPACITY_REASONS:
        cond = reason.contains(frag)
        no_cap = cond if no_cap is None else (no_cap | cond)
    return F.when((base == "LEAD PERDIDO") & no_cap, F.lit("SIN CAPACIDAD")).otherwise(base)


def is_won(stage: Column) -> Column:
    return F.coalesce(_alias_category(stage) == "GANADOS", F.lit(False))


def is_unclassified(stage: Column) -> Column:
    return _alias_category(stage).isNull() & ~is_deferred(stage)


def category_rank(category: Column) -> Column:
    """Report order of a category (1 = GANADOS)."""
    expr = None
    for i, cat in enumerate(C.CATEGORY_ORDER, start=1):
        cond = category == F.lit(cat)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(C.CATEGORY_ORDER) + 1))


def classify_catalog(catalog: DataFrame) -> DataFrame:
    cat = stage_category(F.col("stage_name"))
    return catalog.select(
        "pipeline_id", "status_id", "stage_name",
        cat.alias("category"),
        (cat == "GANADOS").alias("is_won"),
        is_deferred(F.col("stage_name")).alias("is_deferred"),
        is_unclassified(F.col("stage_name")).alias("unclassified"),
        (~cat.isin(*C.NOT_CLOSABLE)).alias("closable"),
    )
