"""Streaming risk decisions for transactions and requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from riskweir.functions.times import period_index
from riskweir.models.store import find_model
from riskweir.operators.activity import with_counts_on_arrival
from riskweir.operators.decisions import with_verdict
from riskweir.operators.scoring import filter_scorable
from riskweir.operators.skew import Lookup
from riskweir.operators.validation import accepted_rows, rejected_rows, validate
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.schemas import LONG, TEXT, TIME, layout
from riskweir.sources.audit import AuditTable, to_audit_rows
from riskweir.sources.commits import CommitTable
from riskweir.streaming.runner import StreamRun

ACTIVITY = layout(tx_id=LONG, user_id=TEXT, created_at=TIME, period=LONG)
# Above this many periods, listing them costs more than partition pruning saves.
MAX_LISTED_PERIODS = 1_000


def activity_table(
    spark: SparkSession, audit: str, policy: Policy = DEFAULT_POLICY
) -> CommitTable:
    """Return the user activity table for decided transactions, partitioned by window-length period."""
    path = f"{audit}/activity-{policy.window_seconds}s"
    return CommitTable(spark, path, ACTIVITY, partition_by=["period"])


def start_decisions(
    transactions: DataFrame,
    models: str | None,
    output: str,
    run: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Append one final decision per transaction, counting only activity that arrived before it.

    Rows can arrive arbitrarily late, so activity never expires. It is stored in a narrow table
    alongside the audit rows; a state store would put a high-volume user's history in one task.
    """
    spark = transactions.sparkSession
    period = period_index("created_at", policy.window_seconds)
    model = find_model(spark, models)
    # Decisions are append-only here, so reads do not need to merge by key.
    audit = AuditTable(spark, output, keys=())
    activity = activity_table(spark, output, policy)
    if activity.is_empty() and not audit.is_empty():
        existing_decisions = AuditTable(spark, output).read()
        activity.add(
            existing_decisions.withColumn("period", period), audit.last_label()
        )

    def decide_batch(batch: DataFrame) -> DataFrame:
        history = None if activity.is_empty() else _recent_activity(activity, batch)
        with_counts = with_counts_on_arrival(batch, history, policy)
        return to_audit_rows(with_verdict(with_counts, model, policy))

    def write_batch(batch: DataFrame, label: str) -> None:
        audit.add_once(lambda: decide_batch(batch), label)
        activity.add_once(lambda: batch, label)

    return [
        run.process(
            "decisions",
            filter_scorable(transactions).withColumn("period", period),
            write_batch,
        )
    ]


def start_request_decisions(
    requests: DataFrame,
    models: str | None,
    quarantine: str,
    audit: str,
    run: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Validate each request once, then quarantine it or append its decision to the audit table.

    If there is no model at ``models``, decisions use the rules only.
    """
    validation_query, validated = run.share(
        "checked", validate(requests), f"{audit}/checked"
    )
    accepted = accepted_rows(validated).withColumnRenamed("request_id", "tx_id")
    return [
        validation_query,
        *start_decisions(accepted, models, audit, run, policy),
        run.append("quarantine", rejected_rows(validated), quarantine),
    ]


def _recent_activity(activity: CommitTable, batch: DataFrame) -> DataFrame:
    """Read stored activity for each user and period in the batch, plus the preceding period."""
    periods = explode(array(col("period") - 1, "period")).alias("period")
    user_periods = Lookup(
        batch.select("user_id", periods).distinct(), ["user_id", "period"]
    )
    partitions = [
        period
        for (period,) in user_periods.table.select("period")
        .distinct()
        .take(MAX_LISTED_PERIODS + 1)
    ]
    should_prune = len(partitions) <= MAX_LISTED_PERIODS
    history = activity.read_partitions(partitions) if should_prune else activity.read()
    return user_periods.join(history, "left_semi")
