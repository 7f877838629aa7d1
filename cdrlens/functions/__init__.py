"""Column expressions shared by batch and streaming jobs."""

from cdrlens.functions.expressions import (
    classify_event,
    day_of,
    floor_hour,
    floor_slot,
    hour_of_day,
    is_weekend,
    weekday_monday0,
    hmac_sha256_hex,
    parse_price,
    parse_result_code,
    rround,
    safe_ratio,
    strict_timestamp,
    lenient_timestamp,
)

__all__ = [
    "classify_event",
    "day_of",
    "floor_hour",
    "floor_slot",
    "hour_of_day",
    "is_weekend",
    "weekday_monday0",
    "hmac_sha256_hex",
    "parse_price",
    "parse_result_code",
    "rround",
    "safe_ratio",
    "strict_timestamp",
    "lenient_timestamp",
]
