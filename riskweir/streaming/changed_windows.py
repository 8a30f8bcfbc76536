"""Streaming per-user window aggregation that accepts arbitrarily late data.

Windows never close, so the state covers the full history. It is stored as per-batch slot totals,
which take a twelfth as many rows as the windows themselves. Each micro-batch recomputes the windows
it affects from its own totals and the stored totals of neighbouring slots.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from riskweir.functions.times import DAY_SECONDS, week_start, utc_date
from riskweir.operators.activity import filter_nearby_periods
from riskweir.operators.windows import slot_totals, spans_from_slots, explode_spans
from riskweir.policy import Policy
from riskweir.schemas import DATE, DOUBLE, LONG, TEXT, layout
from riskweir.sources import storage
from riskweir.sources.commits import CommitTable
from riskweir.streaming.runner import StreamRun

# Above this many days, listing partitions costs more than partition pruning saves.
MAX_LISTED_DAYS = 1_000

_SLOT_TOTAL = layout(
    user_id=TEXT,
    slot=LONG,
    entered=LONG,
    map_score=LONG,
    ml_score=DOUBLE,
    batch_week=DATE,
    day=LONG,
)


def slot_table(spark: SparkSession, run: StreamRun, name: str) -> CommitTable:
    """Return the state table for output ``name``, with one row per batch, user and slot."""
    return CommitTable(
        spark, f"{run.checkpoint}/{name}-slots", _SLOT_TOTAL, partition_by=["day"]
    )


def commit_changed_windows(
    name: str, scored_df: DataFrame, table: CommitTable, run: StreamRun, policy: Policy
) -> StreamingQuery:
    """Write the windows changed by each micro-batch to ``table`` exactly once.

    If the input has ``received_at``, ``batch_week`` is the week of a window's latest arrival.
    """
    spark = scored_df.sparkSession
    if storage.exists(spark, f"{run.checkpoint}/{name}/state"):
        raise ValueError(
            f"{run.checkpoint} holds windows, not slot totals; start from a new one"
        )
    history = slot_table(spark, run, name)
    arrival = col("received_at") if "received_at" in scored_df.columns else lit(None)
    week = week_start(utc_date(arrival.cast("timestamp"))).alias("batch_week")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        totals = slot_totals(
            batch_df, policy, [F.max("batch_week").alias("batch_week")]
        )
        day = floor(col("slot") * policy.slide_seconds / DAY_SECONDS)
        slots = storage.materialize(totals.withColumn("day", day))
        # Commit the history last so that a replayed batch never reads back its own totals.
        table.add_once(lambda: _changed_windows(slots, history, policy), label)
        history.add_once(lambda: slots, label)

    input_df = scored_df.select("user_id", "created_at", "map_score", "ml_score", week)
    return run.process(name, input_df, write_batch)


def _changed_windows(
    slots: DataFrame, history: CommitTable, policy: Policy
) -> DataFrame:
    combined_df = slots.withColumn("is_new", lit(True))
    if not history.is_empty():
        stored_df = _read_neighbouring_slots(slots, history, policy)
        combined_df = combined_df.unionByName(
            stored_df.withColumn("is_new", lit(False))
        )
    spans = spans_from_slots(combined_df, policy, maxima=["is_new", "batch_week"])
    return explode_spans(spans.filter("is_new"), policy)


def _read_neighbouring_slots(
    slots: DataFrame, history: CommitTable, policy: Policy
) -> DataFrame:
    slot_start = col("slot") * policy.slide_seconds
    duration = policy.window_seconds
    day_range = sequence(
        *[
            floor((slot_start + offset) / DAY_SECONDS)
            for offset in (-duration, duration)
        ]
    )
    days = [
        day
        for (day,) in slots.select(explode(day_range))
        .distinct()
        .take(MAX_LISTED_DAYS + 1)
    ]
    if not days:
        return slots
    stored_df = (
        history.read_partitions(days)
        if len(days) <= MAX_LISTED_DAYS
        else history.read()
    )
    return filter_nearby_periods(
        stored_df, slots, floor(slot_start / duration), shifts=(-1, 0, 1)
    )
