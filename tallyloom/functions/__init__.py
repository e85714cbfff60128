"""Column functions: money, dates, classification, ratios, labels and JSON."""

from tallyloom.functions.columns import (
    MONEY,
    classify,
    coalesce_zero,
    month_start,
    parse_date,
    parse_money,
    pct_change,
    safe_ratio,
    select_positions,
    unnest,
    week_start_sunday,
)
from tallyloom.functions.json import LINE_ITEM, LINE_ITEMS, decode_array, explode_outer_struct
from tallyloom.functions.labels import direction_label, percent_label, scaled_label

__all__ = [
    "LINE_ITEM",
    "LINE_ITEMS",
    "MONEY",
    "classify",
    "coalesce_zero",
    "decode_array",
    "direction_label",
    "explode_outer_struct",
    "month_start",
    "parse_date",
    "parse_money",
    "pct_change",
    "percent_label",
    "safe_ratio",
    "scaled_label",
    "select_positions",
    "unnest",
    "week_start_sunday",
]
