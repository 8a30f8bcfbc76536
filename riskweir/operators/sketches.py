"""Approximate aggregations that shuffle a fixed-size mergeable sketch per group instead of rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    struct,
    xxhash64,
)

from riskweir.functions.features import has_amount
from riskweir.functions.text import normalize_code, normalize_currency
from riskweir.functions.times import week_start, utc_date
from riskweir.policy import DEFAULT_POLICY, Policy

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 5_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
REGISTER_BITS = 14
# Each field's values are hashed into SHARDS disjoint shards, merged by separate tasks. Tracking
# TRACKED_VALUES values per shard keeps the count error below 0.05% of the total value count.
SHARDS = 32
TRACKED_VALUES = 500


def amount_quantiles(
    transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute amount quantiles and exact over-threshold counts by normalised currency and type."""
    amount = col("amount")
    thresholds = (policy.large_amount, policy.very_large_amount)
    grouped = transactions.filter(has_amount() & (amount > 0)).groupBy(
        normalize_currency(col("currency")).alias("currency"),
        normalize_code(col("transaction_type")).alias("transaction_type"),
    )
    counts_above = [
        count_if(amount > limit).alias(f"over_{limit:.0f}") for limit in thresholds
    ]
    return _expand_quantiles(
        grouped.agg(count("*").alias("n_rows"), *counts_above, _quantiles("amount"))
    )


def daily_score_quantiles(user_windows: DataFrame) -> DataFrame:
    """Compute the user window count and approximate score quantiles for each day."""
    by_day = user_windows.groupBy(utc_date("window_start").alias("risk_date"))
    return _expand_quantiles(
        by_day.agg(count("*").alias("n_windows"), _quantiles("total_score"))
    )


def users_by_risk_level(user_windows: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct users per risk level from daily HLL sketches."""
    # Hash the ID first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), REGISTER_BITS)
    daily_sketches = (
        user_windows.filter("user_id IS NOT NULL")
        .groupBy(utc_date("window_start").alias("day"), "risk_level")
        .agg(count("*").alias("windows"), sketch.alias("users"))
    )
    period_starts = {
        "day": col("day"),
        "week": week_start(col("day")),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "risk_level")
        .agg(
            F.sum("windows").alias("n_windows"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def heavy_hitters(
    transactions: DataFrame,
    fields: tuple[str, ...] = ("user_id", "destination_id", "ip_address"),
    min_share: float = 0.0075,
) -> DataFrame:
    """Return values estimated to make up at least ``min_share`` of a field's non-null values."""
    unpivoted = transactions.unpivot([], list(fields), "field_name", "field_value")
    k = int(2 / min_share)
    top_k = expr(f"approx_top_k(field_value, {k}, {max(k, TRACKED_VALUES)})")
    return (
        unpivoted.filter("field_value IS NOT NULL")
        .groupBy("field_name", pmod(xxhash64("field_value"), SHARDS).alias("shard"))
        .agg(count("*").alias("values"), top_k.alias("commonest"))
        .withColumn(
            "all_values", F.sum("values").over(Window.partitionBy("field_name"))
        )
        .select("*", inline("commonest").alias("field_value", "approx_count"))
        .filter(col("approx_count") >= min_share * col("all_values"))
        .select("field_name", "field_value", "approx_count")
    )


def _quantiles(name: str) -> Column:
    return percentile_approx(name, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
        "quantiles"
    )


def _expand_quantiles(df: DataFrame) -> DataFrame:
    columns = {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
    return df.withColumns(columns).drop("quantiles")
