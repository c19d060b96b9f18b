"""Scalar Column expressions shared by the operators."""

from funnelspark.functions.parse import (
    cell_is_empty,
    cell_text,
    cell_to_timestamp,
    lead_id_from_text,
    money,
    number_text,
    ruling_date,
    serial_to_timestamp,
    text_to_timestamp,
)
from funnelspark.functions.text import contains_literal, fold, fold_py, is_blank, strip_accents
from funnelspark.functions.time import (
    date_lit,
    days_between,
    elapsed_text,
    end_of_day,
    minute_label,
    ntz,
    round_half_even,
    wall_time,
)

__all__ = [
    "cell_is_empty", "cell_text", "cell_to_timestamp", "lead_id_from_text", "money", "number_text",
    "ruling_date", "serial_to_timestamp", "text_to_timestamp", "contains_literal", "fold", "fold_py",
    "is_blank", "strip_accents", "date_lit", "days_between", "elapsed_text", "end_of_day",
    "minute_label", "ntz", "round_half_even", "wall_time",
]
