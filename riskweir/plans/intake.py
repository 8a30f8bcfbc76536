"""Ingestion queries for API requests, topic messages and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from riskweir.jobs import intake
from riskweir.operators.intake_reports import (
    daily_outcomes,
    find_duplicate_transactions,
)
from riskweir.operators.messages import decode_messages, message_text
from riskweir.operators.validation import validate
from riskweir.schemas import FIELDS
from riskweir.sources.storage import create_work_folder
from riskweir.sources.tables import read_for_parsing, read_table
from riskweir.sources.topic import FolderTopic
from riskweir.sources.uploads import screen_upload_metadata, store_files


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned fields for accepted requests and all validation errors for rejected ones."""
    work_dir = create_work_folder(spark, "requests")
    requests_df = read_for_parsing(spark, folder, "api_requests")
    intake.validate_and_route(
        requests_df, f"{work_dir}/accepted", f"{work_dir}/quarantine"
    )
    outcomes_df = _read_request_outcomes(spark, work_dir, "request_id").withColumn(
        "accepted", col("errors") == ""
    )
    return outcomes_df.select("request_id", "accepted", "errors", *FIELDS)


def request_intake_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid requests, then replay the topic and decode its messages."""
    work_dir = create_work_folder(spark, "requests")
    requests_df = read_for_parsing(spark, folder, "api_requests")
    topic = FolderTopic(f"{work_dir}/topic")
    intake.publish_requests(requests_df, topic, f"{work_dir}/quarantine")
    return decode_messages(topic.replay(spark)).select(*FIELDS)


def intake_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests and distinct users by day and outcome (accepted or rejection reason)."""
    return daily_outcomes(validate(read_for_parsing(spark, folder, "api_requests")))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the transaction table in bulk and return each transaction's serialized message."""
    topic = FolderTopic(f"{create_work_folder(spark, 'bulk')}/topic")
    message_id = col("tx_id").alias("message_id")
    value = message_text().cast("binary").alias("value")
    topic.publish(read_for_parsing(spark, folder, "txns").select(message_id, value))
    return topic.replay(spark).selectExpr(
        "message_id AS tx_id", "string(value) AS message"
    )


def topic_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every topic message into the seven typed transaction fields."""
    decoded_df = decode_messages(read_for_parsing(spark, folder, "topic_messages"))
    return decoded_df.select("message_id", "malformed", *FIELDS)


def unscorable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the messages that scoring drops so they can be repaired."""
    quarantine_path = f"{create_work_folder(spark, 'messages')}/quarantine"
    intake.quarantine_unscorable(
        read_for_parsing(spark, folder, "topic_messages"), quarantine_path
    )
    return spark.read.parquet(quarantine_path)


def repeated_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate transactions in the topic."""
    return find_duplicate_transactions(
        decode_messages(read_for_parsing(spark, folder, "topic_messages"))
    )


def screen_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each upload's file extension and declared content type."""
    screened_df = screen_upload_metadata(read_table(spark, folder, "uploads"))
    return screened_df.select("upload_id", "extension", "accepted", "reject_reason")


def upload_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Store accepted uploads and return a manifest of their names, formats, sizes and paths."""
    work_dir = create_work_folder(spark, "uploads", keep=True)
    store_files(
        read_table(spark, folder, "uploads"),
        f"{work_dir}/files",
        f"{work_dir}/manifest",
    )
    return spark.read.parquet(f"{work_dir}/manifest")


def load_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Load transactions from all readable CSV uploads."""
    return _load_format(spark, folder, "csv")


def load_json_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Load transactions from all readable JSON uploads."""
    return _load_format(spark, folder, "json")


def load_xlsx_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Load transactions from the first sheet of each readable XLSX upload."""
    return _load_format(spark, folder, "xlsx")


def upload_intake_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Screen, store, parse and publish uploads, and return the ingestion outcome of each."""
    uploads_df = read_for_parsing(spark, folder, "uploads")
    work_dir = create_work_folder(spark, "uploads")
    intake.ingest_uploads(uploads_df, FolderTopic(f"{work_dir}/topic"), work_dir)
    return spark.read.parquet(f"{work_dir}/report").withColumnRenamed(
        "n_rows", "rows_published"
    )


def validate_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Apply request validation rules to uploaded rows and count rows by upload and errors."""
    work_dir = create_work_folder(spark, "uploads")
    parsed_df = intake.load_uploads(
        read_for_parsing(spark, folder, "uploads"), f"{work_dir}/report"
    )
    intake.validate_and_route(
        parsed_df, f"{work_dir}/accepted", f"{work_dir}/quarantine"
    )
    outcomes_df = _read_request_outcomes(spark, work_dir, "upload_id")
    return outcomes_df.groupBy("upload_id", "errors").agg(count("*").alias("n_rows"))


def _load_format(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    uploads_df = read_for_parsing(spark, folder, "uploads")
    work_dir = create_work_folder(spark, "uploads")
    matching_df = screen_upload_metadata(uploads_df).filter(
        col("extension") == file_format
    )
    return intake.load_uploads(matching_df, f"{work_dir}/report", (file_format,)).drop(
        "file_format"
    )


def _read_request_outcomes(spark: SparkSession, work: str, source_id: str) -> DataFrame:
    accepted_df = spark.read.parquet(f"{work}/accepted").withColumn("errors", lit(""))
    rejected_df = spark.read.parquet(f"{work}/quarantine").select(source_id, "errors")
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
