"""Model features: ten per-transaction values and four from the sender's history.

The history of a row is the sender's previous ``n`` rows in arrival order,
excluding the row itself. A plain ``Window.partitionBy(sender)`` would put a
hot sender (an aggregator can send a large share of all traffic) into a single
task, so :func:`previous_rows` splits each sender's rows into fixed ranges of
the arrival position, computes the in-range history with a bounded window, and
carries the last ``n`` rows of earlier ranges in from a much smaller
range-level table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerwatch.functions.columns import AMOUNT_SCALE, epoch_seconds
from ledgerwatch.session import cached

HISTORY_SIZE = 10
# Rows of one sender that share a range of arrival positions; bounds the work
# of one window partition.
DEFAULT_RANGE_SIZE = 1 << 16
FREQUENCY_CAP = 1000.0
MIN_MINUTES = 1e-6
RATIO_CAP = 10.0

TRANSACTION_FEATURES = [
    "type_encoded", "amount_norm", "sender_bal_before_norm", "sender_bal_after_norm",
    "receiver_bal_before_norm", "receiver_bal_after_norm", "balance_delta_sender",
    "balance_delta_receiver", "sender_balance_drained", "amount_to_balance_ratio",
]
HISTORY_FEATURES = ["sender_tx_count", "sender_avg_amount", "sender_max_amount", "sender_tx_frequency"]
FEATURE_ORDER = TRANSACTION_FEATURES + HISTORY_FEATURES


def transaction_feature_columns() -> list[Column]:
    """The ten per-transaction features of a cleaned row, as 4-byte floats."""
    s = F.lit(AMOUNT_SCALE)
    sb, sa = F.col("sender_balance_before"), F.col("sender_balance_after")
    rb, ra = F.col("receiver_balance_before"), F.col("receiver_balance_after")
    ratio = F.least(F.try_divide(F.col("amount"), sb + 1.0), F.lit(RATIO_CAP))
    values = {
        "type_encoded": F.col("type_encoded"),
        "amount_norm": F.col("amount") / s,
        "sender_bal_before_norm": sb / s,
        "sender_bal_after_norm": sa / s,
        "receiver_bal_before_norm": rb / s,
        "receiver_bal_after_norm": ra / s,
        "balance_delta_sender": (sa - sb) / s,
        "balance_delta_receiver": (ra - rb) / s,
        "sender_balance_drained": F.when((sa == 0) & (sb > 0), 1.0).otherwise(0.0),
        "amount_to_balance_ratio": F.when(sb + 1.0 == 0, F.lit(RATIO_CAP)).otherwise(ratio),
    }
    return [v.cast("float").alias(k) for k, v in values.items()]


def previous_rows(df: DataFrame, key: str, order: list[str], value: str, epoch: str,
                  n: int = HISTORY_SIZE, range_size: int = DEFAULT_RANGE_SIZE) -> DataFrame:
    """Add ``_hist``: the previous ``n`` rows of the same ``key`` by ``order``.

    ``_hist`` is an array of ``struct(<order...>, v, t)`` (oldest first) built
    from ``value`` and ``epoch``. The last ``order`` column must be a long
    position; the others (for example a topic partition) come before it in the
    ordering.
    """
    prefix, pos = order[:-1], order[-1]
    rng = F.floor(F.col(pos) / F.lit(range_size)).alias("_rng")
    entry = F.struct(*[F.col(c) for c in order], F.col(value).alias("v"), F.col(epoch).alias("t"))
    part = [key, *prefix, "_rng"]
    w_in = Window.partitionBy(*part).orderBy(*order)
    # Read twice below (range tails and the final join): keep one copy,
    # spilling to disk, instead of decoding and sorting the input twice.
    rows = cached(
        df.withColumn("_rng", rng)
          .withColumn("_entry", entry)
          .withColumn("_local", F.collect_list("_entry").over(w_in.rowsBetween(-n, -1)))
          .withColumn("_rn", F.row_number().over(w_in))
          .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*part))))
    # The last n rows of each range, then the last n rows before each range.
    tails = (rows.filter(F.col("_rn") > F.col("_cnt") - n)
                 .groupBy(*part).agg(F.array_sort(F.collect_list("_entry")).alias("_tail")))
    w_rng = Window.partitionBy(key).orderBy(*prefix, "_rng").rowsBetween(-n, -1)
    carry = tails.select(*part, F.flatten(F.collect_list("_tail").over(w_rng)).alias("_carry"))
    joined = rows.join(carry, on=part, how="left")
    merged = F.concat(F.coalesce(F.col("_carry"), F.array()), F.col("_local"))
    last_n = F.slice(merged, F.greatest(F.size(merged) - n + 1, F.lit(1)), n)
    return joined.withColumn("_hist", last_n).drop("_rng", "_entry", "_local", "_rn", "_cnt", "_carry")


def history_feature_columns(now_epoch: Column | None, with_frequency: bool = True) -> list[Column]:
    """Count, mean, max (scaled) and frequency from ``_hist``."""
    h = F.col("_hist")
    n = F.size(h)
    total = F.aggregate(h, F.lit(0.0), lambda acc, x: acc + x["v"])
    mean = F.when(n > 0, total / n).otherwise(0.0)
    mx = F.when(n > 0, F.array_max(F.transform(h, lambda x: x["v"]))).otherwise(0.0)
    cols = [n.cast("int").alias("sender_tx_count"),
            (mean / F.lit(AMOUNT_SCALE)).alias("sender_avg_amount"),
            (mx / F.lit(AMOUNT_SCALE)).alias("sender_max_amount")]
    if with_frequency and now_epoch is not None:
        t0 = F.element_at(h, 1)["t"]
        minutes = F.greatest((now_epoch - t0) / 60.0, F.lit(MIN_MINUTES))
        freq = F.when((n >= 2) & (now_epoch > t0), F.least(n / minutes, F.lit(FREQUENCY_CAP))).otherwise(0.0)
        cols.append(freq.cast("double").alias("sender_tx_frequency"))
    else:
        cols.append(F.lit(0.0).alias("sender_tx_frequency"))
    return cols


def with_sender_history(clean: DataFrame, range_size: int = DEFAULT_RANGE_SIZE) -> DataFrame:
    """Cleaned topic rows plus the four history features, arrival order by position."""
    df = clean.withColumn("event_epoch", epoch_seconds(F.col("event_time")))
    df = previous_rows(df, "sender_id", ["kafka_partition", "kafka_offset"], "amount", "event_epoch",
                       range_size=range_size)
    return df.select("*", *history_feature_columns(F.col("event_epoch"))).drop("_hist")


def with_features(clean: DataFrame, range_size: int = DEFAULT_RANGE_SIZE) -> DataFrame:
    """Cleaned rows plus the fourteen features as float columns and as one array."""
    return joined_features(with_sender_history(clean, range_size=range_size))


def joined_features(known: DataFrame) -> DataFrame:
    """The same for cleaned rows that carry the four history features already."""
    df = known.select("*", *[c.alias(f"_f_{i}") for i, c in enumerate(transaction_feature_columns())])
    renames = {f"_f_{i}": name for i, name in enumerate(TRANSACTION_FEATURES) if name != "type_encoded"}
    df = df.drop("amount_norm").withColumnsRenamed(renames).withColumn("type_encoded_f", F.col("_f_0")).drop("_f_0")
    floats = {name: F.col(name).cast("float") for name in HISTORY_FEATURES}
    df = df.withColumns(floats)
    feature_cols = [F.col("type_encoded_f") if c == "type_encoded" else F.col(c) for c in FEATURE_ORDER]
    return df.withColumn("features", F.array(*feature_cols))


def feature_vector(clean: DataFrame, range_size: int = DEFAULT_RANGE_SIZE) -> DataFrame:
    """All fourteen features of every cleaned row, as floats and as one array."""
    df = with_features(clean, range_size=range_size)
    cols = [F.col("type_encoded_f").alias("type_encoded") if c == "type_encoded" else F.col(c)
            for c in FEATURE_ORDER]
    return df.select("kafka_partition", "kafka_offset", "transaction_id", "features", *cols)
