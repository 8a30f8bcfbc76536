"""Queries that backfill the streaming jobs from stored tables.

Each table is replayed in several batches. For each batch, the job resumes from its checkpoint and
stops once it has processed all available data, as it does in a scheduled run.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from riskweir.jobs.intake import publish_requests, publish_uploads
from riskweir.jobs.retraining import ensure_live_model, retrain
from riskweir.models.forest import load_forests
from riskweir.models.store import ModelStore
from riskweir.operators.messages import decode_messages
from riskweir.operators.scoring import score
from riskweir.operators.training_sets import class_counts
from riskweir.operators.windows import user_windows
from riskweir.plans.inputs import load_live_model, saved_models_path
from riskweir.schemas import (
    DOUBLE,
    FEEDBACK,
    FIELDS,
    FLAG,
    LONG,
    TEXT,
    USER_WINDOW,
    DECISION_COLUMNS,
    layout,
)
from riskweir.sources.audit import AuditTable
from riskweir.sources.labelled import read_labelled
from riskweir.sources.replay import Replay
from riskweir.sources.storage import (
    create_local_dataframe,
    read_if_exists,
    create_work_folder,
)
from riskweir.sources.tables import (
    read_for_parsing,
    read_table,
    stream_for_parsing,
    table_path,
)
from riskweir.sources.topic import FolderTopic, Topic
from riskweir.sources.uploads import loaded_rows
from riskweir.streaming import decisions, intake, scoring, windows
from riskweir.streaming.runner import StreamRun, await_queries

# Default timestamp for switching models or attaching a subscriber during a topic replay.
SWITCH_AT = datetime(2025, 3, 10, tzinfo=UTC)

_CYCLE = layout(
    feedback_rows=LONG,
    label_counts=ArrayType(LONG),
    source=TEXT,
    retrain_rows=LONG,
    first_f1=DOUBLE,
    second_f1=DOUBLE,
    replaced=FLAG,
    rows_after_restart=LONG,
)


def stream_risk_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Run the risk scoring job on the topic and return the final state of each user window."""
    output_path = _backfill(
        _message_replay(spark, folder),
        scoring.start_risk_scoring,
        saved_models_path(folder),
    )
    return windows.window_table(spark, f"{output_path}/windows").read()


def stream_feedback_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Convert topic messages to training data and return the rows in the feedback sink."""
    output_path = _backfill(
        _message_replay(spark, folder),
        scoring.start_feedback,
        saved_models_path(folder),
    )
    return read_if_exists(spark, output_path, FEEDBACK)


def stream_label_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic's hourly counts of messages, dropped messages and labels."""
    output_path = _backfill(
        _message_replay(spark, folder),
        scoring.start_label_monitor,
        saved_models_path(folder),
    )
    return scoring.label_hours(spark, output_path).read()


def live_topic_subscription(
    spark: SparkSession,
    folder: str,
    attach_at: datetime = SWITCH_AT,
    topic: Topic | None = None,
) -> DataFrame:
    """Return user windows from a scoring job that subscribes at ``attach_at`` from the latest offset.

    The stored messages are published to ``topic``, which defaults to a new folder so that they
    never reach a live broker by accident. Pass ``open_topic()`` to use the environment's broker.
    """
    messages = read_table(spark, folder, "topic_messages")
    work_dir = create_work_folder(spark, "stream")
    topic = topic or FolderTopic(f"{work_dir}/topic")
    run = StreamRun(f"{work_dir}/checkpoint")
    for batch_filter in (
        col("published_at") < attach_at,
        col("published_at") >= attach_at,
    ):
        topic.publish(messages.filter(batch_filter))
        subscription = topic.subscribe_at_latest(spark, run.checkpoint)
        await_queries(
            scoring.start_risk_scoring(
                subscription, saved_models_path(folder), work_dir, run
            )
        )
    return windows.window_table(spark, f"{work_dir}/windows").read()


def stream_restart_model_switch(
    spark: SparkSession, folder: str, switch_at: datetime = SWITCH_AT
) -> DataFrame:
    """Score the topic with the previous model up to ``switch_at``, then restart with the latest."""
    replay = Replay.split_at(
        read_table(spark, folder, "topic_messages"), "published_at", switch_at
    )
    forests = load_forests(read_table(spark, folder, "forest_nodes"), newest=2)
    work_dir = create_work_folder(spark, "stream")
    store = ModelStore(spark, f"{work_dir}/models")
    run = StreamRun(f"{work_dir}/checkpoint")
    for batch_index, model in enumerate((forests[0], forests[-1])):
        store.publish(model)
        replay.release(batch_index)
        await_queries(
            scoring.start_message_scores(
                replay.stream(), store.path, f"{work_dir}/scores", run
            )
        )
    return read_if_exists(spark, f"{work_dir}/scores", scoring.MESSAGE_SCORE)


def requests_to_risk_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and publish API requests, then stream them into user windows."""
    work_dir = create_work_folder(spark, "stream")
    topic = FolderTopic(f"{work_dir}/topic")
    run = StreamRun(f"{work_dir}/checkpoint")
    publish_requests(
        read_table(spark, folder, "api_requests"), topic, f"{work_dir}/quarantine"
    )
    await_queries(
        scoring.start_risk_scoring(
            topic.subscribe(spark), saved_models_path(folder), work_dir, run
        )
    )
    return windows.window_table(spark, f"{work_dir}/windows").read()


def uploads_to_risk_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, parse, publish and score uploaded files, then aggregate into user windows."""
    work_dir = create_work_folder(spark, "uploads")
    topic = FolderTopic(f"{work_dir}/topic")
    publish_uploads(
        read_for_parsing(spark, folder, "uploads"), topic, f"{work_dir}/report"
    )
    return user_windows(
        score(decode_messages(topic.replay(spark)), load_live_model(spark, folder))
    )


def cold_start_to_retrain_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full cycle from a cold start: train, stream, retrain on the feedback and restart."""
    work_dir = create_work_folder(spark, "cycle")
    starter_path = table_path(folder, "starter_txns")
    models_path = f"{work_dir}/models"
    feedback_path = f"{work_dir}/feedback"
    messages = stream_for_parsing(spark, folder, "topic_messages")
    run = StreamRun(f"{work_dir}/checkpoint")

    initial_result = ensure_live_model(spark, starter_path, models_path)
    await_queries(scoring.start_feedback(messages, models_path, feedback_path, run))
    label_counts = class_counts(read_labelled(spark, feedback_path))
    retrain_result = retrain(spark, feedback_path, starter_path, models_path)
    await_queries(scoring.start_feedback(messages, models_path, feedback_path, run))
    summary = {
        "feedback_rows": sum(label_counts),
        "label_counts": label_counts,
        "source": retrain_result.source,
        "retrain_rows": retrain_result.usable_rows,
        "first_f1": initial_result.weighted_f1,
        "second_f1": retrain_result.weighted_f1,
        "replaced": retrain_result.promoted,
        "rows_after_restart": read_labelled(spark, feedback_path).count(),
    }
    return create_local_dataframe(spark, [summary], _CYCLE)


def stream_window_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user window changelog, with one batch per arrival week."""
    weekly_replay = Replay.weekly(read_table(spark, folder, "txns"), "received_at")
    output_path = _backfill(
        weekly_replay, windows.start_changelog, saved_models_path(folder)
    )
    return windows.changelog_table(spark, output_path).read()


def stream_windows_bounded_state(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate on-time transactions into user windows using a stream with bounded state."""
    replay = _transaction_replay(spark, folder)
    output_path = _backfill(
        replay, windows.start_bounded_windows, saved_models_path(folder)
    )
    return windows.window_table(spark, f"{output_path}/windows").read()


def stream_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return one final alert per closed window with high or critical risk."""
    replay = _transaction_replay(spark, folder)
    output_path = _backfill(
        replay, windows.start_closed_window_alerts, saved_models_path(folder)
    )
    return read_if_exists(spark, output_path, USER_WINDOW)


def stream_current_user_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the risk for each user's most recent hour of activity."""
    replay = _transaction_replay(spark, folder)
    output_path = _backfill(
        replay, windows.start_current_risk, saved_models_path(folder)
    )
    return windows.current_risk_table(spark, output_path).read().drop("slots", "bucket")


def stream_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decision made for each transaction on arrival."""
    replay = _transaction_replay(spark, folder)
    output_path = _backfill(
        replay, decisions.start_decisions, saved_models_path(folder)
    )
    return (
        AuditTable(spark, output_path, keys=())
        .read()
        .select("tx_id", *DECISION_COLUMNS)
    )


def stream_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Route requests to the topic or to quarantine and return the hourly counts."""
    replay = Replay.in_parts(read_table(spark, folder, "api_requests"), "received_at")
    topic = FolderTopic(f"{create_work_folder(spark, 'stream')}/topic")
    output_path = _backfill(replay, intake.start_request_validation, topic)
    return intake.request_hours(spark, f"{output_path}/hours").read()


def stream_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load each uploaded file once as it arrives and return all loaded transactions."""
    replay = Replay.in_parts(read_table(spark, folder, "uploads"), "uploaded_at")
    output_path = _backfill(replay, intake.start_upload_loading)
    return loaded_rows(intake.read_upload_content(spark, output_path))


def stream_request_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's validation errors or, if valid, its decision on arrival and model version."""
    replay = Replay.in_parts(read_table(spark, folder, "api_requests"), "received_at")
    quarantine_path = f"{create_work_folder(spark, 'stream')}/quarantine"
    audit_path = _backfill(
        replay,
        decisions.start_request_decisions,
        saved_models_path(folder),
        quarantine_path,
    )
    request_columns = col("tx_id").alias("request_id"), lit("").alias("errors")
    audit_df = AuditTable(spark, audit_path, keys=()).read()
    rejected_df = read_if_exists(
        spark, quarantine_path, layout(request_id=LONG, errors=TEXT)
    )
    accepted_df = audit_df.select(
        *request_columns, *FIELDS, *DECISION_COLUMNS, "model_version"
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_upload_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Store, publish and score files as they arrive, and return the state of every user window."""
    replay = Replay.in_parts(read_table(spark, folder, "uploads"), "uploaded_at")
    work_dir = create_work_folder(spark, "stream")
    job_args = (
        f"{work_dir}/files",
        FolderTopic(f"{work_dir}/topic"),
        saved_models_path(folder),
        f"{work_dir}/output",
    )
    run = StreamRun(f"{work_dir}/checkpoint")
    # The final iteration restarts the job with no new files.
    for _ in chain(replay.deliveries(), [None]):
        await_queries(intake.start_upload_scoring(replay.stream(), *job_args, run))
    return windows.window_table(spark, f"{work_dir}/output/windows").read()


def _message_replay(spark: SparkSession, folder: str) -> Replay:
    return Replay.in_parts(read_table(spark, folder, "topic_messages"), "published_at")


def _transaction_replay(spark: SparkSession, folder: str) -> Replay:
    return Replay.in_parts(read_table(spark, folder, "txns"), "received_at")


def _backfill(replay: Replay, start: Callable, *args: object) -> str:
    """Run ``start(stream, *args, output_path, run)`` once per batch and return ``output_path``."""
    work_dir = create_work_folder(replay.spark, "stream")
    output_path = f"{work_dir}/output"
    run = StreamRun(f"{work_dir}/checkpoint")
    for _ in replay.deliveries():
        await_queries(start(replay.stream(), *args, output_path, run))
    return output_path
