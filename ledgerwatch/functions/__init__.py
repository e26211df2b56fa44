"""Column expressions shared by the operators; all are Spark built-ins."""

from ledgerwatch.functions.columns import (
    AMOUNT_SCALE, TYPE_CODES, decode_type, encode_type, epoch_seconds, is_finite,
    is_plain_decimal, minute_bucket, parse_event_time, to_double_if_decimal,
)

__all__ = [
    "AMOUNT_SCALE", "TYPE_CODES", "decode_type", "encode_type", "epoch_seconds", "is_finite",
    "is_plain_decimal", "minute_bucket", "to_double_if_decimal",
]
