"""Differences between two versions of a keyed table."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str], watched: list[str],
                 carried: tuple[str, ...] = ()) -> DataFrame:
    """The keys whose row is in one version only, or differs in a ``watched`` column.

    Returns the keys with ``old`` and ``new``, structs of the watched and ``carried`` columns; the struct
    of a missing row is null.  Null equals null in keys and values.  Both versions are stacked and
    grouped by key, so each is shuffled once.  Keys are unique within a version.
    """
    columns = [*watched, *carried]
    stacked = old.select(*keys, F.struct(*columns).alias("old"), F.lit(None).alias("new")).unionByName(
        new.select(*keys, F.lit(None).alias("old"), F.struct(*columns).alias("new")))
    pairs = stacked.groupBy(*keys).agg(F.any_value("old", ignoreNulls=True).alias("old"), F.any_value("new", ignoreNulls=True).alias("new"))
    same: list[Column] = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in watched]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return pairs.where(~(both & functools.reduce(Column.__and__, same)))


def change_name(entered: str, left: str, otherwise: str) -> Column:
    """What happened to a row of :func:`changed_rows`, in the caller's words."""
    return F.when(F.col("old").isNull(), entered).when(F.col("new").isNull(), left).otherwise(otherwise)
