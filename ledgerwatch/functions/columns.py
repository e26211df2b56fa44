"""Scalar column expressions.

All of these compile to JVM expressions inside whole-stage code generation;
none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Money and balances are divided by this before they become model features.
AMOUNT_SCALE = 1_000_000.0

# The fixed transaction type codes the models were trained with.
TYPE_CODES = {"transfer": 0, "payment": 1, "cash_out": 2, "cash_in": 3, "debit": 4}

# Text that holds a plain decimal number: optional sign, digits with an optional
# point, optional exponent. No thousands separators, blanks or NaN/Infinity words.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO-8601 date, optionally with a time and a zone (Z or an offset).
ISO_DATE_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                 r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?"
                 r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$")
ISO_HAS_TIME = r"[T ][0-9]{2}:[0-9]{2}"
ISO_HAS_ZONE = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def computed_once(df: DataFrame, keep: list[str], values: list[Column]) -> DataFrame:
    """The columns ``keep`` of ``df`` and the named ``values``, each computed once a row.

    Spark moves a later filter ahead of a plain projection and then computes what the filter
    reads again for each mention; it does not do so with the output of a generator.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*values))))


def type_code_map() -> Column:
    return F.create_map(*[x for k, v in TYPE_CODES.items() for x in (F.lit(k), F.lit(v))])


def encode_type(col: Column) -> Column:
    """Type name to its fixed code; null for any other text (case-sensitive)."""
    return F.try_element_at(type_code_map(), col)


def decode_type(col: Column) -> Column:
    """Code back to the type name, ``unknown`` for any other code."""
    inverse = F.create_map(*[x for k, v in TYPE_CODES.items() for x in (F.lit(v), F.lit(k))])
    return F.coalesce(F.try_element_at(inverse, col.cast("int")), F.lit("unknown"))


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)


def to_double_if_decimal(text: Column) -> Column:
    """The number held by plain decimal text, else null. May be infinite."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def parse_event_time(text: Column) -> Column:
    """Event time from message text.

    Plain decimal text (a JSON number or numeric text) is epoch seconds.
    ISO-8601 text with a zone is that instant; without a zone it is read as
    UTC whatever the session zone. Anything else is null.
    """
    t = F.trim(text)
    epoch = t.try_cast("double")
    from_epoch = F.timestamp_micros(F.round(epoch * F.lit(1_000_000.0)).try_cast("bigint"))
    with_time = F.when(t.rlike(ISO_HAS_TIME), t).otherwise(F.concat(t, F.lit("T00:00:00")))
    zoned = F.when(with_time.rlike(ISO_HAS_ZONE), with_time).otherwise(F.concat(with_time, F.lit("+00:00")))
    iso = F.try_to_timestamp(F.regexp_replace(zoned, ",", "."))
    return (F.when(is_plain_decimal(t) & is_finite(epoch), from_epoch)
             .when(t.rlike(ISO_DATE_TIME), iso))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970 with fraction; 0 for a null time."""
    return F.coalesce(F.unix_micros(ts) / F.lit(1_000_000.0), F.lit(0.0))


def minute_bucket(ts: Column) -> Column:
    """The UTC minute of a timestamp as ``yyyy-MM-ddTHH:mm:00`` text."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")), "yyyy-MM-dd'T'HH:mm:00")
