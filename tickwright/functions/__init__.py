"""Column expressions shared by the operators: exact decimal rounding, time
buckets, ordering keys and text formats."""

from tickwright.functions.columns import (
    bucket_start, current_row_key, currency_text, floor_ratio, from_units,
    iso_text_from_millis, mean_half_up, normalize_symbol, pct_change_half_up,
    price_8, round_half_up_ratio, tick_key, units,
)

__all__ = [
    "bucket_start", "current_row_key", "currency_text", "floor_ratio", "from_units",
    "iso_text_from_millis", "mean_half_up", "normalize_symbol", "pct_change_half_up",
    "price_8", "round_half_up_ratio", "tick_key", "units",
]
