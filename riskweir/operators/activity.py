"""Per-user transaction counts over the trailing window before each transaction.

Counts are computed from running sums, which avoids a pairwise self-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from riskweir.functions.times import MICROS_PER_SECOND
from riskweir.operators.dominance import sum_dominated
from riskweir.operators.skew import Lookup, key_hash, with_preceding_sum
from riskweir.policy import DEFAULT_POLICY, Policy


def filter_nearby_periods(
    stored: DataFrame, rows: DataFrame, period: Column, shifts: Sequence[int]
) -> DataFrame:
    """Keep stored rows whose ``period`` is offset by one of ``shifts`` from that user's new rows.

    Most new rows fall in periods with no stored data. They are dropped before any shuffle by a
    broadcast semi join on the stored periods, whose number is bounded by the date range.
    """
    stored_periods = broadcast(stored.select(period.alias("_period")).distinct())
    shifted = explode(array(*[period + shift for shift in shifts])).alias("_period")
    matched_df = rows.select("user_id", shifted).join(
        stored_periods, "_period", "left_semi"
    )
    join_keys_df = matched_df.select(
        key_hash("user_id", "_period").alias("_place")
    ).distinct()
    keyed_df = stored.withColumn("_place", key_hash("user_id", period))
    return Lookup(join_keys_df, ["_place"]).join(keyed_df, "left_semi").drop("_place")


def with_recent_counts(
    rows: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    identity: Sequence[str] = ("tx_id",),
    counting: Column | None = None,
) -> DataFrame:
    """Add ``recent_tx_count``: the count of the user's rows with ``created_at`` in [t - window, t).

    Null user IDs are treated as a single user. The ``identity`` columns break ties between a user's
    rows with the same timestamp. If ``counting`` is set, only rows that match it are counted.
    """
    weight = lit(1) if counting is None else counting.cast("int")
    time = unix_micros("created_at")
    window = policy.window_seconds * MICROS_PER_SECOND
    return with_preceding_sum(
        rows, "recent_tx_count", ["user_id"], time, weight, identity, window
    )


def with_counts_on_arrival(
    rows: DataFrame, stored: DataFrame | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``recent_tx_count``, counting only transactions that arrived before each row.

    All ``stored`` rows count as earlier; ``rows`` are ordered by ``received_at`` and ``tx_id``.
    """
    # Emit a +1 event at creation and a -1 event one window later, both effective from arrival time.
    offset = when(col("weight") == 1, 0).otherwise(
        policy.window_seconds * MICROS_PER_SECOND
    )
    events = rows.withColumn(
        "weight", explode(lit([1, -1]).cast("array<long>"))
    ).select(
        "user_id",
        col("tx_id").alias("id"),
        (unix_micros("created_at") + offset).alias("x"),
        unix_micros("received_at").alias("y"),
        "weight",
    )
    batch_counts = (
        sum_dominated(events, "user_id")
        .filter("weight = 1")
        .groupBy(col("id").alias("tx_id"))
        .agg(F.sum("total").alias("_among_rows"))
    )
    if stored is None:
        df = rows.withColumn("recent_tx_count", lit(0))
    else:
        history = stored.select(
            "tx_id", "user_id", "created_at", lit(True).alias("_stored")
        )
        combined_df = rows.withColumn("_stored", lit(False)).unionByName(history, True)
        df = with_recent_counts(combined_df, policy, counting=col("_stored")).filter(
            "NOT _stored"
        )
    total = col("recent_tx_count") + zeroifnull("_among_rows")
    joined_df = df.join(batch_counts, "tx_id", "left")
    return joined_df.select(*rows.columns, total.alias("recent_tx_count"))
