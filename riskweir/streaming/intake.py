"""Streaming ingestion of requests and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskweir.operators.intake_reports import hourly_outcomes
from riskweir.operators.messages import encode_messages
from riskweir.operators.validation import accepted_rows, rejected_rows, validate
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.schemas import LONG, TIME, layout
from riskweir.sources.commits import CommitTable
from riskweir.sources.storage import read_if_exists
from riskweir.sources.topic import Topic
from riskweir.sources.uploads import (
    UPLOAD_CONTENT,
    loaded_rows,
    parse_uploads,
    write_files_lazily,
)
from riskweir.streaming.runner import StreamRun
from riskweir.streaming.scoring import start_risk_scoring

REQUEST_HOUR = layout(
    hour_start=TIME, n_requests=LONG, queued=LONG, rejected=LONG, rule_rejected=LONG
)


def request_hours(spark: SparkSession, path: str) -> CommitTable:
    """Return the table of hourly counts maintained by ``start_request_validation``."""
    return CommitTable(spark, path, REQUEST_HOUR, keys=["hour_start"])


def start_request_validation(
    requests: DataFrame, topic: Topic, output: str, run: StreamRun
) -> list[StreamingQuery]:
    """Route requests to the topic or ``output/quarantine``, with hourly counts in ``output/hours``."""
    validation_query, validated = run.share(
        "checked", validate(requests), f"{output}/checked"
    )
    hourly_table = request_hours(requests.sparkSession, f"{output}/hours")
    return [
        validation_query,
        run.start("topic", topic.sink(encode_messages(accepted_rows(validated)))),
        run.append("quarantine", rejected_rows(validated), f"{output}/quarantine"),
        run.commit("hours", hourly_outcomes(validated), hourly_table),
    ]


def start_upload_loading(
    uploads: DataFrame, output: str, run: StreamRun
) -> list[StreamingQuery]:
    """Append each new file's transactions, or the reason it has none, in one atomic write."""
    return [run.append("uploads", parse_uploads(uploads), output, "status")]


def start_upload_intake(
    uploads: DataFrame, files: str, topic: Topic, output: str, run: StreamRun
) -> list[StreamingQuery]:
    """Store each accepted upload in ``files`` on arrival and publish its rows without validation.

    ``output/manifest`` lists the stored files, and ``output/content`` has each upload's outcome.
    """
    load_query, content = run.share(
        "uploads", parse_uploads(uploads), f"{output}/content", "status"
    )
    return [
        load_query,
        run.append(
            "manifest", write_files_lazily(uploads, files), f"{output}/manifest"
        ),
        run.start("topic", topic.sink(encode_messages(loaded_rows(content)))),
    ]


def start_upload_scoring(
    uploads: DataFrame,
    files: str,
    topic: Topic,
    models: str,
    output: str,
    run: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> list[StreamingQuery]:
    """Start the end-to-end upload pipeline: ingest files into the topic and score its messages."""
    intake_queries = start_upload_intake(uploads, files, topic, output, run)
    run.settle(*intake_queries)
    messages = topic.subscribe(uploads.sparkSession)
    return intake_queries + start_risk_scoring(messages, models, output, run, policy)


def read_upload_content(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of ``start_upload_loading``, for ``loaded_rows`` and ``file_report``."""
    return read_if_exists(spark, output, UPLOAD_CONTENT)
