"""Parsing of untyped spreadsheet cells and CRM field text into typed columns.

Every parser is a null-returning Column expression (regular-expression guards
and ``try_*`` functions), so one dirty cell never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelspark.functions.time import SERIAL_EPOCH, wall_time

# Ruling dates: the same two date orders, any time of day ignored.
_RULING_DMY = r"^(\d{1,2})/(\d{1,2})/(\d{4})(\s+\d{1,2}:\d{1,2}(:\d{1,2})?)?$"
_RULING_YMD = r"^(\d{4})-(\d{1,2})-(\d{1,2})([ T]\d{1,2}:\d{1,2}(:\d{1,2})?)?$"

SERIAL_MIN, SERIAL_MAX = 1.0, 2958466.0


def _g(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def _make(y, mo, d, h=None, mi=None, s=None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(y, mo, d, h if h is not None else zero,
                                    mi if mi is not None else zero, s if s is not None else zero)


def text_to_timestamp(text: Column) -> Column:
    """``d/M/yyyy [H:m[:s]]`` or ``yyyy-M-d [H:m:s]``; anything else (or an impossible date) is null.

    Every layout is one regular expression with optional groups, so the input
    expression appears only a few times in the generated plan.
    """
    t = F.trim(text)
    # day-first with an optional H:m[:s], or year-first with an optional H:m:s
    dmy = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?$"
    ymd = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:\s+(\d{1,2}):(\d{1,2}):(\d{1,2}))?$"
    parts = F.coalesce(
        F.when(t.rlike(dmy), F.array(*[F.regexp_extract(t, dmy, i) for i in (3, 2, 1, 4, 5, 6)])),
        F.when(t.rlike(ymd), F.array(*[F.regexp_extract(t, ymd, i) for i in (1, 2, 3, 4, 5, 6)])))
    return F.transform(F.array(parts), lambda p: _make(*[F.coalesce(F.nullif(p[i], F.lit("")), F.lit("0")).cast("int")
                                                         for i in range(6)]))[0]


def serial_to_timestamp(number: Column) -> Column:
    """Spreadsheet serial day number to wall time, rounded to the second."""
    seconds = F.rint(number * F.lit(86400.0)).cast("long")
    return F.timestamp_add("SECOND", seconds, F.expr(SERIAL_EPOCH))


def cell_to_timestamp(cell: Column) -> Column:
    """A date cell, a serial number in [1, 2958466), or a text date; else null."""
    kind = cell["kind"]
    num = cell["number"]
    return (
        F.when(kind == "date", cell["stamp"])
        .when((kind == "number") & (num >= SERIAL_MIN) & (num < SERIAL_MAX), serial_to_timestamp(num))
        .when(kind == "text", text_to_timestamp(cell["text"]))
    )


def number_text(num: Column) -> Column:
    """Shortest decimal text of a number: integral values without ``.0``, no exponent from 1e-9 to 1e15."""
    digits = F.regexp_replace(num.try_cast("decimal(38,20)").cast("string"), r"\.?0+$", "")
    plain = F.when((F.abs(num) >= F.lit(1e-9)) & (F.abs(num) < F.lit(1e15)), digits)
    integral = (num == F.floor(num)) & (F.abs(num) < F.lit(1e15))
    return F.when(num.isNull(), F.lit(None)).when(
        integral, num.cast("long").cast("string")).otherwise(F.coalesce(plain, num.cast("string")))


def cell_text(cell: Column) -> Column:
    """A cell shown as text: text as written, numbers in shortest form, dates as
    ``yyyy-MM-dd HH:mm:ss``; empty cells are null."""
    kind = cell["kind"]
    return (
        F.when(kind == "text", cell["text"])
        .when(kind == "number", number_text(cell["number"]))
        .when(kind == "date", F.date_format(cell["stamp"], "yyyy-MM-dd HH:mm:ss"))
    )


def cell_is_empty(cell: Column) -> Column:
    """Empty kind, a missing cell, or text that is blank after trimming."""
    kind = cell["kind"]
    return (
        cell.isNull() | kind.isNull() | (kind == "empty")
        | ((kind == "text") & F.coalesce(F.trim(cell["text"]) == "", F.lit(True)))
    )


def lead_id_from_text(text: Column) -> Column:
    """A lead id written as a number or numeric text (``123.0``) to an integer; else null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"),
                  t.try_cast("double")).try_cast("decimal(38,6)").try_cast("long")


def money(text: Column) -> Column:
    """Money text such as ``$10,000.50`` or `` $ 8,000 `` to decimal(18,2); unreadable -> null."""
    cleaned = F.trim(F.regexp_replace(text, r"[$, ]", ""))
    ok = cleaned.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
    return F.when(ok, cleaned.try_cast("decimal(38,10)").try_cast("decimal(18,2)"))


def ruling_date(raw: Column, field_type: Column, offset_hours: int = -6) -> Column:
    """Ruling date of a card field.

    Date-typed fields carry epoch seconds (read as the business-day date);
    text fields carry ``d/M/yyyy`` or ``yyyy-M-d`` with any time of day ignored.
    """
    t = F.trim(raw)
    is_epoch = field_type.isin("date", "birthday", "date_time") & t.rlike(r"^-?\d+(\.0+)?$")
    epoch = F.when(is_epoch, t.try_cast("double").cast("long"))
    from_text = (
        F.when(t.rlike(_RULING_DMY), _make(_g(t, _RULING_DMY, 3), _g(t, _RULING_DMY, 2), _g(t, _RULING_DMY, 1)))
        .when(t.rlike(_RULING_YMD), _make(_g(t, _RULING_YMD, 1), _g(t, _RULING_YMD, 2), _g(t, _RULING_YMD, 3)))
    )
    return F.when(is_epoch, F.to_date(wall_time(epoch, offset_hours))).otherwise(
        F.when(~field_type.isin("date", "birthday", "date_time"), F.to_date(from_text)))
