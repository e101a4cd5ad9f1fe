"""Column expressions shared by the operators."""

from segmenta.functions.days import (
    check_day, day_range, days_between, latest_day, latest_snapshot, on_day, shift,
)
from segmenta.functions.ids import classify_ids, is_excluded_id, platform_id_type
from segmenta.functions.joins import sized_broadcast
from segmenta.functions.prices import is_bad_price, price_value

__all__ = [
    "check_day", "day_range", "days_between", "latest_day", "latest_snapshot", "on_day",
    "shift", "classify_ids", "is_excluded_id", "platform_id_type", "sized_broadcast",
    "is_bad_price", "price_value",
]
