"""Ingest client transactions into the topic and quarantine invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskweir.operators.messages import (
    decode_messages,
    encode_messages,
    unscorable_reason,
)
from riskweir.operators.validation import accepted_rows, rejected_rows, validate
from riskweir.sources.storage import exists, materialize
from riskweir.sources.topic import Topic
from riskweir.sources.uploads import (
    LOADABLE_FORMATS,
    file_report,
    loaded_rows,
    parse_uploads,
    store_files,
)


def validate_and_route(df: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Append cleaned valid rows to ``accepted_path`` and quarantine invalid rows unmodified."""
    validated_df = validate(df)
    rejected_rows(validated_df).write.mode("append").parquet(quarantine_path)
    accepted_rows(validated_df).write.mode("append").parquet(accepted_path)


def publish_requests(requests: DataFrame, topic: Topic, quarantine_path: str) -> None:
    """Publish one message per valid request and quarantine invalid requests with their errors."""
    validated_df = validate(requests)
    rejected_rows(validated_df).write.mode("append").parquet(quarantine_path)
    topic.publish(encode_messages(accepted_rows(validated_df)))


def load_uploads(
    uploads: DataFrame, report_path: str, formats: tuple[str, ...] = LOADABLE_FORMATS
) -> DataFrame:
    """Parse each file once, append its status to ``report_path``, and return the transactions."""
    parsed_df = materialize(parse_uploads(uploads, formats))
    file_report(parsed_df).write.mode("append").parquet(report_path)
    return loaded_rows(parsed_df)


def publish_uploads(uploads: DataFrame, topic: Topic, report_path: str) -> None:
    """Publish all rows from readable files without validation and record each file's status."""
    parsed_df = materialize(parse_uploads(uploads))
    topic.publish(encode_messages(loaded_rows(parsed_df)))
    file_report(parsed_df).write.mode("append").parquet(report_path)


def ingest_uploads(uploads: DataFrame, topic: Topic, output_path: str) -> None:
    """Store and publish uploads, skipping any already listed in a previous run's report.

    Writes ``files``, ``manifest`` and ``report`` under ``output_path``.
    """
    spark = uploads.sparkSession
    if exists(spark, f"{output_path}/report"):
        processed_df = spark.read.schema("upload_id long").parquet(
            f"{output_path}/report"
        )
        uploads = uploads.join(processed_df, "upload_id", "left_anti")
    store_files(uploads, f"{output_path}/files", f"{output_path}/manifest")
    publish_uploads(uploads, topic, f"{output_path}/report")


def quarantine_unscorable(messages: DataFrame, quarantine_path: str) -> None:
    """Quarantine unscorable messages with their raw payload and rejection reason."""
    reason = unscorable_reason().alias("reason")
    decoded_df = decode_messages(messages).select(
        "message_id", reason, "value", "published_at"
    )
    decoded_df.filter(col("reason").isNotNull()).write.mode("append").parquet(
        quarantine_path
    )
