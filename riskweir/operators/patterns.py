"""Detect suspicious patterns that span multiple transactions from the same user."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    struct,
    unix_micros,
)

from riskweir.functions.features import is_external
from riskweir.functions.rules import OUTGOING_TYPES, is_near_threshold
from riskweir.functions.times import MICROS_PER_SECOND, period_index
from riskweir.operators.scoring import filter_scorable, with_rule_points
from riskweir.operators.skew import Lookup, with_row_number
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.sources.storage import materialize


def structuring_runs(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find runs of just-under-threshold amounts, at most one window apart, with a large total.

    Rows in the same window-length period always belong to the same run, so runs are sessionized
    from per-period aggregates. This avoids shuffling all of a user's rows to a single task.
    """
    threshold = policy.very_large_amount
    candidates = (
        filter_scorable(transactions)
        .filter(
            col("user_id").isNotNull()
            & (col("amount") <= threshold)
            & is_near_threshold(policy)
        )
        .withColumn("period", period_index("created_at", policy.window_seconds))
    )
    period_stats = candidates.groupBy("user_id", "period").agg(
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
        count("*").alias("made"),
        F.sum("amount").alias("amount"),
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    run_window = Window.partitionBy("user_id", "run")
    gap_micros = unix_micros("first") - unix_micros(lag("last").over(user_window))
    run_aggs = {
        "run_start": F.min("first").over(run_window),
        "run_end": F.max("last").over(run_window),
        "tx_count": F.sum("made").over(run_window),
        "amount_sum": F.sum("amount").over(run_window),
    }
    large_runs = (
        period_stats.withColumn(
            "opens", gap_micros > policy.window_seconds * MICROS_PER_SECOND
        )
        .withColumn("run", count_if("opens").over(user_window))
        .withColumns(run_aggs)
        .filter(col("amount_sum") > threshold)
        .select("user_id", "period", *run_aggs)
    )
    destinations = candidates.select("tx_id", "user_id", "period", "destination_id")
    return (
        Lookup(large_runs, ["user_id", "period"])
        .join(destinations)
        .groupBy("user_id", *run_aggs)
        .agg(count_distinct("destination_id").alias("n_destinations"))
    )


def transfers_to_new_destinations(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return transfers and withdrawals that are a user's first transaction to a destination."""
    earliest = F.min(struct("created_at", "tx_id", "amount", "transaction_type"))
    first_transactions = (
        filter_scorable(transactions)
        .filter(is_external())
        .groupBy("user_id", "destination_id")
        .agg(earliest.alias("first"))
        .select("user_id", "destination_id", "first.*")
    )
    sort_keys = [unix_micros("created_at"), col("tx_id")]
    ranked = with_row_number(
        materialize(first_transactions), "contact_no", ["user_id"], sort_keys
    )
    outgoing = ranked.filter(col("transaction_type").isin(*OUTGOING_TYPES))
    return with_rule_points(outgoing, policy).select(
        "tx_id",
        "user_id",
        "destination_id",
        "amount",
        "created_at",
        (col("contact_no") - 1).alias("known_destinations"),
        "map_score",
    )
