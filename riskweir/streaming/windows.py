"""User risk windows over a stream of typed transactions ordered by ``received_at``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from riskweir.functions.times import MICROS_PER_SECOND, delay_micros
from riskweir.models.store import load_live_forest
from riskweir.operators.scoring import filter_scorable, score
from riskweir.operators.windows import (
    ALERT_LEVELS,
    slot_index,
    window_end,
    window_start,
    with_window_risk,
)
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.schemas import DATE, DOUBLE, LONG, TEXT, TIME, USER_WINDOW, layout
from riskweir.sources.commits import CommitTable
from riskweir.sources.topic import stream_parquet_folder
from riskweir.streaming.changed_windows import commit_changed_windows
from riskweir.streaming.closing_windows import (
    publish_batch_idempotently,
    start_window_finalization,
)
from riskweir.streaming.runner import StreamRun

# The user table is hash-partitioned by user ID, so a batch reads only its users' partitions.
USER_BUCKETS = 64

WINDOW_CHANGE = StructType([*layout(batch_week=DATE), *USER_WINDOW])

_SLOT = layout(
    slot=LONG, last_seen=TIME, tx_count=LONG, map_score=LONG, ml_score=DOUBLE
)
CURRENT_RISK = layout(
    user_id=TEXT,
    last_seen=TIME,
    window_start=TIME,
    window_end=TIME,
    tx_count=LONG,
    rules_score=LONG,
    total_score=DOUBLE,
    risk_level=TEXT,
    slots=ArrayType(_SLOT),
    bucket=LONG,
)


class WindowTable(CommitTable):
    """A table of upserted user windows, plus an append-only table of settled windows."""

    @property
    def settled(self) -> CommitTable:
        """Windows that were final when first written, so reads do not need to merge by key."""
        return CommitTable(self.spark, f"{self.path}/settled", self.schema)

    def read(self) -> DataFrame:
        """Return the current state of both upserted and settled windows."""
        return super().read().union(self.settled.read())

    def compact(self) -> None:
        """Compact the upserted and settled tables into one commit each."""
        super().compact()
        self.settled.compact()


def window_table(spark: SparkSession, path: str) -> WindowTable:
    """Return the table holding the latest emitted state of each user window."""
    return WindowTable(spark, path, USER_WINDOW, keys=["user_id", "window_start"])


def changelog_table(spark: SparkSession, path: str) -> CommitTable:
    """Return the table holding every emitted state of each user window."""
    return CommitTable(spark, path, WINDOW_CHANGE)


def current_risk_table(spark: SparkSession, path: str) -> CommitTable:
    """Return the table of each user's latest window and the slot totals needed to advance it."""
    return CommitTable(
        spark, path, CURRENT_RISK, keys=["user_id"], partition_by=["bucket"]
    )


def out_of_bounds_reason(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return ``late`` or ``future`` if event time is too far from arrival time, otherwise null."""
    late = when(delay_micros() > policy.max_delay_seconds * MICROS_PER_SECOND, "late")
    return late.when(
        delay_micros() < -policy.max_lead_seconds * MICROS_PER_SECOND, "future"
    )


def start_changelog(
    transactions: DataFrame,
    models: str,
    output: str,
    run: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Append each batch's window updates to the changelog, tagged with their arrival week."""
    spark = transactions.sparkSession
    scored = score(transactions, load_live_forest(spark, models), policy)
    table = changelog_table(spark, output)
    return [commit_changed_windows("changelog", scored, table, run, policy)]


def start_bounded_windows(
    transactions: DataFrame,
    models: str,
    output: str,
    run: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Update ``output/windows`` from on-time rows and route others to ``output/quarantine``."""
    table = window_table(transactions.sparkSession, f"{output}/windows")

    def write_settled(settled: DataFrame, label: str) -> None:
        table.settled.add_once(lambda: settled, label)

    scored = _score_on_time_rows(transactions, models, policy)
    finalization_query, windows = start_window_finalization(
        "windows", scored, write_settled, f"{output}/_work", run, policy
    )
    with_reason = filter_scorable(transactions).withColumn(
        "reason", out_of_bounds_reason(policy)
    )
    return [
        finalization_query,
        run.commit("windows", windows, table),
        run.append(
            "quarantine",
            with_reason.filter("reason IS NOT NULL"),
            f"{output}/quarantine",
        ),
    ]


def start_closed_window_alerts(
    transactions: DataFrame,
    models: str,
    output: str,
    run: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Append each high or critical window once, when on-time rows can no longer change it."""
    work_dir = f"{output}/_work"
    is_alert = col("risk_level").isin(*ALERT_LEVELS)

    def write_settled(settled: DataFrame, label: str) -> None:
        publish_batch_idempotently(
            settled.filter(is_alert), f"{work_dir}/settled", label
        )

    scored = _score_on_time_rows(transactions, models, policy)
    finalization_query, windows = start_window_finalization(
        "alerts", scored, write_settled, work_dir, run, policy
    )
    settled_alerts = stream_parquet_folder(
        transactions.sparkSession, f"{work_dir}/settled", USER_WINDOW
    )
    alerts = windows.select(*USER_WINDOW.names).filter(is_alert).union(settled_alerts)
    return [finalization_query, run.append("alerts", alerts, output)]


def start_current_risk(
    transactions: DataFrame,
    models: str,
    output: str,
    run: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Maintain one row per user with the risk of that user's latest activity window."""
    spark = transactions.sparkSession
    table = current_risk_table(spark, output)
    is_eligible = col("user_id").isNotNull() & ~out_of_bounds_reason(policy).eqNullSafe(
        "future"
    )
    scored = score(
        transactions.filter(is_eligible), load_live_forest(spark, models), policy
    )
    slot_columns = {
        "slot": slot_index("created_at", policy),
        "last_seen": col("created_at"),
    }
    partial_aggregates = scored.withColumns(
        {**slot_columns, "tx_count": lit(1)}
    ).select("user_id", *_SLOT.names)
    bucket = pmod(xxhash64("user_id"), USER_BUCKETS)

    def compute_user_updates(batch: DataFrame) -> DataFrame:
        bucket_rows = table.read_partitions(
            [bucket_id for (bucket_id,) in batch.select(bucket).distinct().collect()]
        )
        existing_users = bucket_rows.join(
            batch.select("user_id").distinct(), "user_id", "left_semi"
        )
        combined_slots = batch.union(existing_users.select("user_id", inline("slots")))
        return _latest_windows(combined_slots, policy).withColumn("bucket", bucket)

    def upsert(batch: DataFrame, label: str) -> None:
        table.add_once(lambda: compute_user_updates(batch), label)

    return [run.process("users", partial_aggregates, upsert)]


def _score_on_time_rows(
    transactions: DataFrame, models: str, policy: Policy
) -> DataFrame:
    """Score on-time rows, filtering before the watermark so clock skew cannot close windows."""
    on_time = transactions.filter(out_of_bounds_reason(policy).isNull())
    return score(on_time, load_live_forest(transactions.sparkSession, models), policy)


def _latest_windows(partial_aggregates: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate each user's latest window. It only moves forward, so older slots are dropped."""
    aggregations = [F.max("last_seen").alias("last_seen")]
    aggregations += [
        F.sum(name).alias(name) for name in ("tx_count", "map_score", "ml_score")
    ]
    last_slot = col("last_slot")
    user_totals = (
        partial_aggregates.groupBy("user_id", "slot")
        .agg(*aggregations)
        .withColumn("last_slot", F.max("slot").over(Window.partitionBy("user_id")))
        .filter(last_slot - col("slot") < policy.slots_per_window)
        .groupBy("user_id", "last_slot")
        .agg(*aggregations, collect_list(struct(*_SLOT.names)).alias("slots"))
    )
    window_columns = {
        "window_start": window_start(last_slot, policy),
        "window_end": window_end(last_slot, policy),
        "map_score_sum": col("map_score"),
        "ml_score_avg": col("ml_score") / col("tx_count"),
    }
    return with_window_risk(user_totals.withColumns(window_columns), policy)
