"""Intake workbooks: file screening, header promotion, row filters and the cohort.

Landed workbooks arrive as two tables: ``intake_files`` (one row per file with
its first bytes and sheet names) and ``intake_cells`` (one row per sheet row
with its cells left to right).  Every step here is a DataFrame transformation
keyed by file, so the work spreads over files and rows; only the per-sheet
header (one row per sheet) is ever joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.config import FunnelConfig, IntakeSource
from funnelspark.functions import (
    cell_is_empty,
    cell_text,
    cell_to_timestamp,
    date_lit,
    fold,
    fold_py,
    lead_id_from_text,
)
from funnelspark.operators.ordering import ordered_position

def _empty_cell() -> Column:
    return F.struct(F.lit("empty").alias("kind"), F.lit(None).cast("string").alias("text"),
                    F.lit(None).cast("double").alias("number"),
                    F.lit(None).cast("timestamp_ntz").alias("stamp"))


def _by_source(sources: tuple[IntakeSource, ...], attr: str) -> Column:
    """A per-row setting chosen by the row's ``source``."""
    expr = None
    for s in sources:
        value = getattr(s, attr)
        if isinstance(value, bool):
            lit = F.lit(value)
        else:
            lit = F.lit(value).cast("string") if value is None else F.lit(value)
        expr = F.when(F.col("source") == s.name, lit) if expr is None else expr.when(F.col("source") == s.name, lit)
    return expr


def screen_files(files: DataFrame, sources: tuple[IntakeSource, ...]) -> DataFrame:
    """Each landed file with its resolved sheet and, when unusable, the reason.

    A workbook starts with the zip magic ``PK``.  The configured sheet is found
    by exact name first, then by folded name; a null sheet list has no sheets.
    """
    wanted = _by_source(sources, "sheet")
    names = F.coalesce(F.col("sheet_names"), F.array().cast("array<string>"))
    exact = F.try_element_at(F.filter(names, lambda s: s == wanted), F.lit(1))
    loose = F.try_element_at(F.filter(names, lambda s: fold(s) == fold(wanted)), F.lit(1))
    is_zip = F.coalesce(F.hex(F.substring(F.col("head_bytes"), 1, 2)) == "504B", F.lit(False))
    return files.select(
        "file_id", "source", "path",
        F.coalesce(exact, loose).alias("sheet"),
        F.when(~is_zip, F.lit("not_workbook"))
        .when(F.coalesce(exact, loose).isNull(), F.lit("missing_sheet")).alias("reason"),
    )


def rejected_files(files: DataFrame, sources: tuple[IntakeSource, ...]) -> DataFrame:
    return screen_files(files, sources).where(F.col("reason").isNotNull()) \
        .select("file_id", "source", "path", "reason")


def _row_is_nonempty(cells: Column) -> Column:
    return F.exists(F.coalesce(cells, F.array()), lambda c: ~cell_is_empty(c))


def distinct_rows(cells: DataFrame) -> DataFrame:
    """One row per (file, sheet, row); repeated exports of a row are copies.

    The rows of one workbook spread over all tasks.
    """
    return cells.dropDuplicates(["file_id", "sheet", "row_no"])


def sheet_headers(rows: DataFrame) -> DataFrame:
    """Header of each (file, sheet): its first non-empty row, trailing empty cells cut.

    Returns ``file_id, sheet, header_row, names`` where ``names`` are the trimmed
    header texts (numbers as text).  Sheets without a non-empty row are absent.
    ``rows`` may hold copies of a row.
    """
    nonempty = rows.where(_row_is_nonempty(F.col("cells"))).select("file_id", "sheet", "row_no", F.col("cells").alias("hcells"))
    # one number for each sheet, so that only the header rows themselves are shuffled
    numbers = nonempty.groupBy("file_id", "sheet").agg(F.min("row_no").alias("header_row"))
    first = nonempty.join(F.broadcast(numbers), ["file_id", "sheet"]).where("row_no = header_row").dropDuplicates(["file_id", "sheet"])
    last_idx = F.array_max(F.transform(F.col("hcells"), lambda c, i: F.when(cell_is_empty(c), F.lit(-1)).otherwise(i)))
    kept = F.slice(F.col("hcells"), F.lit(1), last_idx + 1)
    return first.select(
        "file_id", "sheet", "header_row",
        F.transform(kept, lambda c: F.trim(cell_text(c))).alias("names"),
    )


def data_rows(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Non-empty rows below each sheet's header, with the header names attached."""
    nonempty = rows.where(_row_is_nonempty(F.col("cells")))
    return (nonempty.join(headers, ["file_id", "sheet"])
            .where(F.col("row_no") > F.col("header_row")))


def header_promotion_long(cells: DataFrame) -> DataFrame:
    """Long form of every sheet: one row per data row and header column.

    A sheet with no non-empty row yields one marker row with column 0 and no name.
    """
    rows = distinct_rows(cells)
    headers = sheet_headers(rows)
    body = data_rows(rows, headers)
    long = body.select(
        "file_id", "sheet", "row_no", "cells",
        F.posexplode("names").alias("pos", "column_name"),
    ).select(
        "file_id", "sheet", "row_no",
        (F.col("pos") + 1).cast("int").alias("column_no"),
        "column_name",
        F.coalesce(F.get(F.col("cells"), F.col("pos")), _empty_cell()).alias("cell"),
    )
    empty_sheets = (rows.groupBy("file_id", "sheet")
                    .agg(F.bool_or(_row_is_nonempty(F.col("cells"))).alias("_any"))
                    .where(~F.col("_any"))
                    .select("file_id", "sheet", F.lit(None).cast("int").alias("row_no"),
                            F.lit(0).alias("column_no"), F.lit(None).cast("string").alias("column_name"),
                            _empty_cell().alias("cell")))
    return long.unionByName(empty_sheets).select(
        "file_id", "sheet", "row_no", "column_no", "column_name",
        F.col("cell.kind").alias("kind"), F.col("cell.text").alias("text"),
        F.col("cell.number").alias("number"), F.col("cell.stamp").cast("timestamp_ntz").alias("stamp"),
    )


def _column_index(role_name: Column) -> Column:
    """0-based position of the first header whose fold equals the role's column name, else null."""
    idx = F.array_position(F.transform(F.col("names"), lambda n: fold(n)), fold(role_name))
    return F.when(idx > 0, (idx - 1).cast("int"))


def _cell_at(index_col: str) -> Column:
    return F.when(F.col(index_col).isNotNull(), F.get(F.col("cells"), F.col(index_col)))


def intake_rows(files: DataFrame, cells: DataFrame, cfg: FunnelConfig, with_texts: bool = False) -> DataFrame:
    """Every data row of every usable workbook, with its filter decisions.

    Columns: ``source, source_order, file_id, path, sheet, row_no, status,
    status_ok, lead_text, lead_ok, main_ts, fallback_ts, effective_ts,
    used_fallback, cohort_ts, in_period, main_raw, fallback_raw``.  ``with_texts`` adds ``texts``, the
    source's output columns as text, for rows that pass the status and lead filters.
    Column positions are resolved once per sheet header, not per row.  Workbooks of
    :func:`missing_columns` give no rows.
    """
    sources = cfg.sources
    good, wanted = _readable(files, cells, cfg)
    headers = sheet_headers(wanted).join(good, ["file_id", "sheet"])
    fb_name = _by_source(sources, "fallback_date_column")
    folded, places = F.transform("names", lambda n: fold(n)), None
    for s in sources:
        own = F.transform(F.array(*(F.lit(fold_py(c)) for c in s.output_columns)), lambda c: F.array_position(folded, c).cast("int"))
        places = F.when(F.col("source") == s.name, own) if places is None else places.when(F.col("source") == s.name, own)
    headers = headers.select(
        "file_id", "sheet", "header_row", "source", "path",
        _column_index(_by_source(sources, "status_column")).alias("_i_status"),
        _column_index(_by_source(sources, "lead_column")).alias("_i_lead"),
        _column_index(_by_source(sources, "date_column")).alias("_i_main"),
        F.when(fb_name.isNotNull(), _column_index(fb_name)).alias("_i_fb"),
        _column_index(_by_source(sources, "cohort_date_column")).alias("_i_cohort"),
        fb_name.isNull().alias("_no_fb"), places.alias("_places"),
    ).where("_i_status IS NOT NULL AND _i_lead IS NOT NULL AND _i_main IS NOT NULL AND _i_cohort IS NOT NULL AND (_no_fb OR _i_fb IS NOT NULL)")
    # one header for each workbook; the rows of a large one stay spread over all tasks
    body = wanted.where(_row_is_nonempty(F.col("cells"))).join(F.broadcast(headers), ["file_id", "sheet"]) \
        .where(F.col("row_no") > F.col("header_row"))
    allowed = [fold_py(s) for s in cfg.allowed_statuses]
    status_cell, lead_cell, main_cell = _cell_at("_i_status"), _cell_at("_i_lead"), _cell_at("_i_main")
    fb_cell, cohort_cell = _cell_at("_i_fb"), _cell_at("_i_cohort")

    excluded = None
    for s in sources:
        if s.apply_exclusions and s.excluded_leads:
            cond = (F.col("source") == s.name) & F.col("lead_text").isin(list(s.excluded_leads))
            excluded = cond if excluded is None else (excluded | cond)
    excluded = F.coalesce(excluded, F.lit(False)) if excluded is not None else F.lit(False)

    # pick each role's cell once, then derive texts and dates from the picked cells
    picked = body.select(
        "source", _by_source(sources, "order").alias("source_order"),
        "file_id", "path", "sheet", "row_no",
        status_cell.alias("_status"), lead_cell.alias("_lead"), main_cell.alias("_main"),
        fb_cell.alias("_fb"), cohort_cell.alias("_cohort"), "cells", "_places",
    )
    out = picked.select(
        "source", "source_order", "file_id", "path", "sheet", "row_no",
        cell_text(F.col("_status")).alias("status"),
        F.trim(cell_text(F.col("_lead"))).alias("lead_text"),
        cell_to_timestamp(F.col("_main")).cast("timestamp_ntz").alias("main_ts"),
        cell_to_timestamp(F.col("_fb")).cast("timestamp_ntz").alias("fallback_ts"),
        cell_to_timestamp(F.col("_cohort")).cast("timestamp_ntz").alias("cohort_ts"),
        cell_text(F.col("_main")).alias("main_raw"),
        cell_text(F.col("_fb")).alias("fallback_raw"), "cells", "_places",
    )
    out = out.withColumn("status_ok", F.coalesce(fold(F.col("status")).isin(allowed), F.lit(False)))
    out = out.withColumn("lead_ok", ~F.coalesce(excluded, F.lit(False)))
    out = out.withColumn("effective_ts", F.coalesce("main_ts", "fallback_ts"))
    out = out.withColumn("used_fallback", F.col("main_ts").isNull() & F.col("fallback_ts").isNotNull())
    if with_texts:
        # one expression for all columns, as a projection that repeats it for each is too large to compile
        texts = F.transform("_places", lambda i: cell_text(F.when(i > 0, F.get(F.col("cells"), i - 1))))
        out = out.withColumn("texts", F.when(F.col("status_ok") & F.col("lead_ok"), texts))
    return within_period(distinct_rows(out.drop("cells", "_places")), cfg)


def within_period(rows: DataFrame, cfg: FunnelConfig) -> DataFrame:
    """``rows`` with ``in_period`` for the period of ``cfg``; an open period has no last day."""
    day = F.to_date("effective_ts")
    inside = day >= date_lit(cfg.period_from)
    if cfg.period_to is not None:
        inside &= day <= date_lit(cfg.period_to)
    return rows.withColumn("in_period", F.coalesce(inside, F.lit(False)))


def column_places(good: DataFrame, headers: DataFrame, cfg: FunnelConfig) -> DataFrame:
    """Where each workbook of ``good`` has each configured column of its source.

    ``column_no`` counts from 1 and is null for a missing column; a sheet without rows misses all.
    """
    named = None
    for s in cfg.sources:
        columns = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(fold_py(c)).alias("folded")) for c in s.output_columns))
        named = F.when(F.col("source") == s.name, columns) if named is None else named.when(F.col("source") == s.name, columns)
    place = F.array_position(F.transform("names", lambda n: fold(n)), F.col("c.folded"))
    return good.join(headers, ["file_id", "sheet"], "left").select("*", F.explode(named).alias("c")).select(
        "file_id", "source", "path", "c.column_name", F.nullif(place, F.lit(0)).cast("int").alias("column_no"))


def _readable(files: DataFrame, cells: DataFrame, cfg: FunnelConfig) -> tuple[DataFrame, DataFrame]:
    """The usable workbooks and the rows of the sheets that their sources read."""
    good = screen_files(files, cfg.sources).where(F.col("reason").isNull()).select("file_id", "source", "path", "sheet")
    return good, cells.join(good, ["file_id", "sheet"], "left_semi")


def column_audit(files: DataFrame, cells: DataFrame, cfg: FunnelConfig) -> DataFrame:
    """The :func:`column_places` of each readable workbook, and the kinds of the cells in each column.

    Blank text is not counted.  Cells are counted by position within each task before the shuffle.
    """
    good, rows = _readable(files, cells, cfg)
    headers = sheet_headers(rows)
    wanted, rows = column_places(good, headers, cfg), distinct_rows(rows)
    below = rows.join(headers.select("file_id", "sheet", "header_row", F.size("names").alias("width")), ["file_id", "sheet"])
    body = below.where("row_no > header_row").select("file_id", F.posexplode(F.expr("slice(cells, 1, width)")).alias("i", "cell"))
    kind = F.when(~cell_is_empty(F.col("cell")), F.col("cell.kind"))
    counts = body.groupBy("file_id", (F.col("i") + 1).alias("column_no")).agg(
        *(F.count_if(kind == k).alias(f"{k}_cells") for k in ("text", "number", "date")))
    return wanted.join(counts, ["file_id", "column_no"], "left").select(
        "file_id", "column_name", "source", "path", "column_no",
        *(F.coalesce(f"{k}_cells", F.lit(0)).alias(f"{k}_cells") for k in ("text", "number", "date")))


def missing_columns(files: DataFrame, cells: DataFrame, cfg: FunnelConfig) -> DataFrame:
    """Workbooks that lack a column which the intake filters by, with the missing names as the reason.

    Their rows can't be judged, so none of them is kept.
    """
    needed = {s.name: [c for c in (s.status_column, s.lead_column, s.date_column, s.fallback_date_column, s.cohort_date_column) if c]
              for s in cfg.sources}
    filtered_by = F.lit(False)
    for source, names in needed.items():
        filtered_by |= (F.col("source") == source) & F.col("column_name").isin(names)
    good, rows = _readable(files, cells, cfg)
    lacking = column_places(good, sheet_headers(rows), cfg).where(F.col("column_no").isNull() & filtered_by)
    return lacking.groupBy("file_id", "source", "path").agg(
        F.concat(F.lit("missing_column: "), F.array_join(F.array_sort(F.collect_list("column_name")), ", ")).alias("reason"))


def kept_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("status_ok") & F.col("lead_ok") & F.col("in_period"))


def source_extract(rows: DataFrame) -> DataFrame:
    """Kept intake rows of each source in intake order (effective day, file path, row)."""
    kept = kept_rows(rows).withColumn("_day", F.to_date("effective_ts"))
    ranked = ordered_position(kept, ["source"], [F.asc_nulls_last("_day"), F.asc_nulls_last("path"), F.asc("row_no")],
                              "position")
    return ranked.select("source", "file_id", "sheet", "row_no", "lead_text", "effective_ts", "used_fallback",
                         "status", F.col("position").cast("long"))


def filter_audit(rows: DataFrame, source_names: DataFrame) -> DataFrame:
    """Rows left after each intake filter, per source (zero rows for a source with no files)."""
    s, le = F.col("status_ok"), F.col("lead_ok")
    agg = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(s).alias("after_status"),
        F.count_if(s & le).alias("after_lead"),
        F.count_if(s & le & F.col("used_fallback")).alias("fallback_dated"),
        F.count_if(s & le & F.col("effective_ts").isNull()).alias("undated"),
        F.count_if(s & le & F.col("in_period")).alias("kept"),
    )
    cols = ["data_rows", "after_status", "after_lead", "fallback_dated", "undated", "kept"]
    return source_names.join(agg, "source", "left").select(
        "source", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def undated_rows(rows: DataFrame) -> DataFrame:
    """Rows passing the status and lead filters whose dates are all missing or unreadable."""
    return rows.where(F.col("status_ok") & F.col("lead_ok") & F.col("effective_ts").isNull()).select(
        "source", "file_id", "row_no", "main_raw", "fallback_raw")


def build_cohort(rows: DataFrame) -> DataFrame:
    """One row per numeric lead id: earliest cohort date (nulls last), first source, path, row.

    ``min`` over a struct is a partial aggregate, so a lead repeated in millions
    of rows is reduced map-side before the shuffle.
    """
    kept = kept_rows(rows).withColumn("lead_id", lead_id_from_text(F.col("lead_text"))) \
        .where(F.col("lead_id").isNotNull())
    best = kept.groupBy("lead_id").agg(F.min(F.struct(
        F.col("cohort_ts").isNull().alias("k0"), F.col("cohort_ts").alias("k1"),
        F.col("source_order").alias("k2"), F.col("path").alias("k3"), F.col("row_no").alias("k4"),
        F.col("source").alias("origin"))).alias("b"))
    return best.select("lead_id", F.col("b.k1").alias("cohort_ts"), F.col("b.origin").alias("origin"))


def cohort_period(cohort: DataFrame) -> DataFrame:
    """First and last cohort day and the number of leads; evaluating it for an empty cohort fails."""
    empty = F.raise_error(F.lit("the cohort has no leads, so it has no period")).cast("long")
    return cohort.agg(
        F.to_date(F.min("cohort_ts")).alias("first_day"),
        F.to_date(F.max("cohort_ts")).alias("last_day"),
        F.count(F.lit(1)).alias("leads"),
    ).withColumn("leads", F.when(F.col("leads") > 0, F.col("leads")).otherwise(empty))


def daily_intake(cohort: DataFrame) -> DataFrame:
    return (cohort.where(F.col("cohort_ts").isNotNull())
            .groupBy(F.to_date("cohort_ts").alias("day"), "origin")
            .agg(F.count(F.lit(1)).alias("leads")))
