"""Text folding and matching helpers, all as JVM-side Column expressions.

Names of advisors, stages, statuses and sheets are compared after *folding*:
accents stripped, lower case, runs of white space collapsed to one space and
the ends trimmed.  Spark has no Unicode normaliser, so the accent table is
generated once from :mod:`unicodedata` (compatibility decomposition with the
combining marks removed) for the Latin blocks and applied with ``translate``;
any combining mark left over is removed with a regular expression.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Single-character accent removals for Latin-1, Latin Extended-A/B."""
    src, dst = [], []
    for cp in range(0x00C0, 0x0250):
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    # feminine and masculine ordinals decompose to plain letters as well
    for ch in ("ª", "º"):
        src.append(ch)
        dst.append(unicodedata.normalize("NFKD", ch))
    return "".join(src), "".join(dst)


def strip_accents(col: Column) -> Column:
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(col, src, dst), r"\p{M}+", "")


def fold(col: Column | str) -> Column:
    """Accent-free, lower-case, white-space-collapsed and trimmed text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(strip_accents(c)), r"(?U)\s+", " "))


def fold_py(text: str | None) -> str | None:
    """The same fold in plain Python, for configuration values known on the driver."""
    if text is None:
        return None
    src, dst = _accent_table()
    t = str(text).translate(str.maketrans(src, dst))
    t = "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c))
    return " ".join(t.lower().split())


def is_blank(col: Column) -> Column:
    """Null, empty or only white space."""
    return col.isNull() | (F.trim(F.regexp_replace(col, r"(?U)\s+", " ")) == "")


def contains_literal(text: Column, part: Column) -> Column:
    """Case-sensitive substring test; ``%`` and ``_`` in ``part`` are plain characters.

    Null on either side gives false.
    """
    return F.coalesce(text.contains(part), F.lit(False))
