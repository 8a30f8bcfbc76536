"""User risk reports, computed from scored transactions over spans of identical windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from riskweir.functions import rules
from riskweir.functions.times import utc_date
from riskweir.operators.scoring import Model, filter_scorable, score, with_model_outputs
from riskweir.operators.skew import Lookup
from riskweir.operators.windows import (
    ALERT_LEVELS,
    slot_index,
    user_span_window_spec,
    user_windows,
    window_end,
    window_spans,
    window_start,
)
from riskweir.policy import DEFAULT_POLICY, Policy

# Scores that match to this many decimal places count as tied.
SCORE_DECIMALS = 6


def peak_risk(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return each user's window counts by risk level and earliest peak-score window."""
    n_windows = col("n_windows")
    total_score = col("total_score")
    peak_score = F.max(total_score).over(user_span_window_spec())
    is_peak = col("peak_score") - total_score <= 10**-SCORE_DECIMALS
    level_counts = [
        F.sum(when(col("risk_level") == level, n_windows).otherwise(0)).alias(name)
        for name, level in (("high_windows", "HIGH"), ("critical_windows", "CRITICAL"))
    ]
    user_stats = (
        window_spans(scored, policy)
        .withColumn("peak_score", peak_score)
        .groupBy("user_id")
        .agg(
            F.sum(n_windows).alias("n_windows"),
            *level_counts,
            F.max("peak_score").alias("peak_score"),
            F.min(when(is_peak, struct("slot", "risk_level", "tx_count"))).alias(
                "peak"
            ),
        )
    )
    peak_cols = {
        "peak_start": window_start(col("peak.slot"), policy),
        "peak_level": col("peak.risk_level"),
        "peak_tx_count": col("peak.tx_count"),
    }
    return user_stats.withColumns(peak_cols).drop("peak")


def episodes(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Merge each user's overlapping or adjacent high or critical windows into one row per episode."""
    window_spec = user_span_window_spec().orderBy("slot")
    alerts = (
        window_spans(scored, policy)
        .withColumn("so_far", F.sum("entered").over(window_spec))
        .filter(col("risk_level").isin(*ALERT_LEVELS))
        .withColumn("last_slot", col("slot") + col("n_windows") - 1)
    )
    gap = col("slot") - lag("last_slot").over(window_spec)
    return (
        alerts.withColumn("opens", gap > policy.slots_per_window)
        .withColumn("episode", count_if("opens").over(window_spec))
        .groupBy("user_id", "episode")
        .agg(
            window_start(F.min("slot"), policy).alias("episode_start"),
            window_end(F.max("last_slot"), policy).alias("episode_end"),
            F.sum("n_windows").alias("n_windows"),
            F.max("total_score").alias("peak_score"),
            rules.risk_level(F.max("total_score"), policy).alias("peak_level"),
            # Cumulative transaction count at the episode's end, minus that before its first window.
            (F.max("so_far") - F.min(col("so_far") - col("tx_count"))).alias(
                "tx_count"
            ),
        )
        .drop("episode")
    )


def top_users_per_day(
    scored: DataFrame, top_n: int = 20, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each day's ``top_n`` riskiest users. Spark limits rows per task before shuffling by day."""
    daily_stats = (
        user_windows(scored.filter("user_id IS NOT NULL"), policy)
        .groupBy("user_id", utc_date("window_start").alias("risk_date"))
        .agg(
            F.max("total_score").alias("peak_score"),
            count_if(col("risk_level") == "CRITICAL").alias("critical_windows"),
        )
    )
    rank_spec = Window.partitionBy("risk_date").orderBy(
        F.round("peak_score", SCORE_DECIMALS).desc(),
        desc("critical_windows"),
        "user_id",
    )
    ranked = daily_stats.withColumn("rank_no", row_number().over(rank_spec))
    return ranked.filter(col("rank_no") <= top_n).select(
        "risk_date", "rank_no", "user_id", "peak_score", "critical_windows"
    )


def critical_evidence(
    scored: DataFrame, decisions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the transactions in ``decisions`` that fall in one of their user's critical windows."""
    is_critical = col("risk_level") == "CRITICAL"
    # A slot belongs to exactly those spans that start in [slot, slot + slots_per_window).
    frame = (
        user_span_window_spec()
        .orderBy("slot")
        .rangeBetween(0, policy.slots_per_window - 1)
    )
    critical_count = F.sum(when(is_critical, col("n_windows"))).over(frame)
    first_critical_slot = F.min(when(is_critical, col("slot"))).over(frame)
    slots = window_spans(scored, policy).select(
        "user_id",
        "slot",
        "entered",
        critical_count.cast("int").alias("critical_windows"),
        window_start(first_critical_slot, policy).alias("first_window_start"),
        F.max(when(is_critical, col("total_score"))).over(frame).alias("peak_score"),
    )
    critical_slots = slots.filter("entered > 0 AND critical_windows > 0").drop(
        "entered"
    )
    decisions_with_slot = decisions.withColumn(
        "slot", slot_index("created_at", policy)
    ).select("tx_id", "user_id", "created_at", "slot", "status")
    matched = Lookup(critical_slots, ["user_id", "slot"]).join(decisions_with_slot)
    return matched.withColumn("own_status", col("status")).drop("slot", "status")


def first_critical_times(
    scored: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return users with a critical window, and the start of their earliest one as ``since``."""
    critical_spans = window_spans(scored, policy).filter("risk_level = 'CRITICAL'")
    return critical_spans.groupBy("user_id").agg(
        window_start(F.min("slot"), policy).alias("since")
    )


def risk_level_transitions(
    transactions: DataFrame,
    old_models: Sequence[Model],
    live_model: Model,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarize window risk level transitions from each old model to the live model.

    All models score in a single pass, so comparing a window across versions needs no join.
    """
    models_by_col = {f"old_score_{i}": model for i, model in enumerate(old_models)}
    rescored = with_model_outputs(
        filter_scorable(transactions), models_by_col, "ml_score", policy
    )
    spans = window_spans(
        score(rescored, live_model, policy), policy, other_scores=list(models_by_col)
    )
    old_scores = [
        struct(
            lit(model.version),
            rules.blend_scores(spans.rules_score, spans[f"{name}_avg"], policy),
        )
        for name, model in models_by_col.items()
    ]
    version_scores = array(*old_scores).cast(
        "array<struct<old_version: string, old_score: double>>"
    )
    transitions = spans.select("*", inline(version_scores)).withColumns(
        {
            "old_level": rules.risk_level(col("old_score"), policy),
            "new_level": spans.risk_level,
        }
    )
    n_windows = col("n_windows")
    return transitions.groupBy("old_version", "old_level", "new_level").agg(
        F.sum(n_windows).alias("n_windows"),
        count_distinct("user_id").alias("n_users"),
        (F.sum(col("old_score") * n_windows) / F.sum(n_windows)).alias(
            "old_mean_score"
        ),
        (F.sum(col("total_score") * n_windows) / F.sum(n_windows)).alias(
            "new_mean_score"
        ),
    )
