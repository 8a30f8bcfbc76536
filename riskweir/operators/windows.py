"""Per-user risk scoring over sliding windows.

Time is divided into slots of one slide interval, and a window is identified by its last slot index.
Batch inputs are pre-aggregated by user and slot. This leaves even the busiest user with one row per
slot, so downstream per-user work is bounded by the time range rather than by transaction volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    window,
)

from riskweir.functions import rules
from riskweir.functions.times import period_index, period_start
from riskweir.operators.skew import key_hash
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.schemas import USER_WINDOW

ALERT_LEVELS = ("HIGH", "CRITICAL")

# Greater than the slot index of any timestamp.
_SENTINEL_SLOT = 2**62


def slot_index(time_col: str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the index of the slot containing a timestamp."""
    return period_index(time_col, policy.slide_seconds)


def window_start(last_slot: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the inclusive start of the window that ends with ``last_slot``."""
    return period_start(last_slot + 1 - policy.slots_per_window, policy.slide_seconds)


def window_end(last_slot: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the exclusive end of the window that ends with ``last_slot``."""
    return period_start(last_slot + 1, policy.slide_seconds)


def with_window_risk(totals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add scores and risk level, derived from ``tx_count``, ``map_score_sum`` and ``ml_score_avg``."""
    frequency_score = rules.frequency_points(col("tx_count"), policy)
    rules_score = rules.cap_score(col("map_score_sum") + frequency_score, policy)
    total_score = rules.blend_scores(rules_score, col("ml_score_avg"), policy)
    return totals.withColumns(
        {
            "score_frequency": frequency_score,
            "rules_score": rules_score,
            "total_score": total_score,
            "risk_level": rules.risk_level(total_score, policy),
        }
    )


def user_span_window_spec() -> WindowSpec:
    """Return a window spec that reuses the spans' partitioning, hash first for faster sorting."""
    return Window.partitionBy("user_hash", "user_id")


def slot_totals(
    scored: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate by user and slot: transaction count (``entered``), score sums and ``extra_aggs``."""
    score_sums = [F.sum(name).alias(name) for name in ("map_score", "ml_score")]
    grouped = scored.groupBy("user_id", slot_index("created_at", policy).alias("slot"))
    return grouped.agg(count("*").alias("entered"), *score_sums, *extra_aggs)


def window_spans(
    scored: DataFrame, policy: Policy = DEFAULT_POLICY, other_scores: Sequence[str] = ()
) -> DataFrame:
    """Return one scored row per span: ``n_windows`` consecutive windows with the same transactions.

    A window's contents change only when a slot enters or exits it. Both events are computed on the
    slot's own row, which avoids generating a row for every slide of the window.
    ``slot`` identifies the span's first window and ``entered`` counts its new transactions. Each
    of ``other_scores`` is averaged like ``ml_score``, as ``<name>_avg``.
    """
    slots = slot_totals(
        scored, policy, [F.sum(name).alias(name) for name in other_scores]
    )
    return spans_from_slots(slots, policy, other_scores)


def spans_from_slots(
    slots: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    other_scores: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Compute ``window_spans`` from slot totals, plus the maximum of each column in ``maxima``.

    Multiple rows for the same slot are summed.
    """
    window_size = policy.slots_per_window
    score_cols = ["ml_score", *other_scores]
    slot = col("slot")
    next_slot = col("_following")
    spec = user_span_window_spec().orderBy("slot")
    entry_frame = spec.rangeBetween(1 - window_size, 0)
    exit_frame = spec.rangeBetween(1, window_size)

    def build_span(
        start: Column, end: Column, new_tx_count: Column, frame: WindowSpec
    ) -> Column:
        tx_count = F.sum("entered").over(frame)
        return struct(
            start.alias("slot"),
            (end - start).alias("n_windows"),
            new_tx_count.alias("entered"),
            tx_count.alias("tx_count"),
            F.sum("map_score").over(frame).alias("map_score_sum"),
            *[
                (F.sum(name).over(frame) / tx_count).alias(f"{name}_avg")
                for name in score_cols
            ],
            *[F.max(name).over(frame).alias(name) for name in maxima],
        )

    # A span ends when its oldest slot exits or another slot enters.
    entry_span_end = least(F.min(slot).over(entry_frame) + window_size, next_slot)
    exit_span_end = least(next_slot + window_size, F.max(next_slot).over(exit_frame))
    # If one slot exits just as another enters, only the entering slot emits the span.
    is_exit_only = F.max(slot).over(exit_frame) < slot + window_size
    candidate_spans = array(
        build_span(slot, entry_span_end, col("entered"), entry_frame),
        build_span(
            slot + window_size, when(is_exit_only, exit_span_end), lit(0), exit_frame
        ),
    )
    spans = (
        slots.repartition("user_id")
        .withColumn("user_hash", key_hash("user_id"))
        .withColumn("_following", lead(slot, default=_SENTINEL_SLOT).over(spec))
        .select("user_hash", "user_id", candidate_spans.alias("spans"))
        .select("user_hash", "user_id", inline("spans"))
    )
    return with_window_risk(spans.filter("n_windows > 0 AND tx_count > 0"), policy)


def user_windows(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Aggregate a batch of scored transactions into one row per user and non-empty window."""
    return explode_spans(window_spans(scored, policy), policy).select(
        *USER_WINDOW.names
    )


def explode_spans(spans: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Explode each span into one row per window, with the window's start and end."""
    span_start = col("slot")
    last_slot = col("last_slot")
    bounds = {
        "window_start": window_start(last_slot, policy),
        "window_end": window_end(last_slot, policy),
    }
    last_slots = explode(sequence(span_start, span_start + col("n_windows") - 1))
    return spans.withColumn("last_slot", last_slots).withColumns(bounds)


def streaming_user_windows(
    scored: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    extra_aggs: Sequence[Column] = (),
    only: Column | None = None,
) -> DataFrame:
    """Compute ``user_windows`` as a stateful streaming aggregation, plus any ``extra_aggs``.

    ``only`` is an optional filter applied after window assignment, so it can reference ``window``.
    """
    duration = f"{policy.window_seconds} seconds"
    slide = f"{policy.slide_seconds} seconds"
    windowed = scored.select("*", window("created_at", duration, slide))
    filtered = windowed if only is None else windowed.filter(only)
    totals = filtered.groupBy("user_id", "window").agg(
        count("*").alias("tx_count"),
        F.sum("map_score").alias("map_score_sum"),
        avg("ml_score").alias("ml_score_avg"),
        *extra_aggs,
    )
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    return with_window_risk(totals.withColumns(bounds).drop("window"), policy)
