"""Run the library's jobs from the command line. Locations can be any path that Spark can read."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from riskweir import schemas
from riskweir.command_line import run_command
from riskweir.functions.draws import SEED
from riskweir.jobs import audit, intake, retraining
from riskweir.jobs.network_training import train_network
from riskweir.models.starter import STARTER_ROWS
from riskweir.models.store import MIN_F1, ModelStore, find_model
from riskweir.operators.messages import decode_messages, encode_messages
from riskweir.plans import accounts, decisions, models, streams, training_data, windows
from riskweir.plans import intake as intake_queries
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.sources.audit import AuditTable
from riskweir.sources.topic import BROKERS_ENV_VAR, open_topic, stream_parquet_folder
from riskweir.sources.uploads import read_files_as_uploads, read_csv_export
from riskweir.streaming import intake as intake_streams
from riskweir.streaming import scoring as scoring_streams
from riskweir.streaming import windows as window_streams
from riskweir.streaming.decisions import start_decisions, start_request_decisions
from riskweir.streaming.runner import StreamRun, await_queries

QUERIES = {
    name: function
    for module in (
        intake_queries,
        decisions,
        windows,
        accounts,
        training_data,
        models,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

TOPIC_JOBS = {
    "risk": scoring_streams.start_risk_scoring,
    "feedback": scoring_streams.start_feedback,
    "scores": scoring_streams.start_message_scores,
    "monitor": scoring_streams.start_label_monitor,
}
TRANSACTION_JOBS = {
    "decisions": start_decisions,
    "windows": window_streams.start_bounded_windows,
    "alerts": window_streams.start_closed_window_alerts,
    "changelog": window_streams.start_changelog,
    "users": window_streams.start_current_risk,
}
COMMIT_TABLES = {
    "audit": AuditTable,
    "windows": window_streams.window_table,
    "changelog": window_streams.changelog_table,
    "users": window_streams.current_risk_table,
    "monitor": scoring_streams.label_hours,
    "requests": intake_streams.request_hours,
}


def publish_requests(
    spark: SparkSession, requests: str, quarantine: str, topic: str | None = None
) -> None:
    """Validate a table of requests and publish the valid ones."""
    requests_df = spark.read.schema(schemas.REQUEST).parquet(requests)
    intake.publish_requests(requests_df, open_topic(topic), quarantine)


def publish_table(
    spark: SparkSession, transactions: str, topic: str | None = None
) -> None:
    """Publish a table of typed transactions without validating them."""
    open_topic(topic).publish(encode_messages(_read_transactions(spark, transactions)))


def publish_files(
    spark: SparkSession, files: str, output: str, topic: str | None = None
) -> None:
    """Validate, store, parse and publish the files in a directory."""
    intake.ingest_uploads(
        read_files_as_uploads(spark, files), open_topic(topic), output
    )


def publish_export(spark: SparkSession, csv: str, topic: str | None = None) -> None:
    """Publish a large CSV export without validating it."""
    open_topic(topic).publish(encode_messages(read_csv_export(spark, csv)))


def replay_topic(
    spark: SparkSession, topic: str | None = None, output: str | None = None
) -> None:
    """Decode the topic's messages from the earliest offset."""
    _write_or_print(
        decode_messages(open_topic(topic).replay(spark)).drop("value"), output
    )


def decide_requests(
    spark: SparkSession,
    requests: str,
    audit_table: str,
    quarantine: str,
    model: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Validate and score a table of requests, and write the decisions to the audit table."""
    requests_df = spark.read.schema(schemas.REQUEST).parquet(requests)
    audit.audit_requests(requests_df, model, audit_table, quarantine, policy)


def decide(
    spark: SparkSession,
    transactions: str,
    audit_table: str,
    model: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Score a batch of typed transactions and upsert the decisions into the audit table."""
    table = AuditTable(spark, audit_table)
    batch_df = _read_transactions(spark, transactions)
    audit.upsert_audit_batch(table, batch_df, find_model(spark, model), policy)


def show_audit(
    spark: SparkSession,
    audit_table: str,
    tx_id: list[int] | None = None,
    user: str | None = None,
    output: str | None = None,
) -> None:
    """Show the full audit table, specific transactions by ID, or one user's history."""
    table = AuditTable(spark, audit_table)
    if tx_id is not None:
        _write_or_print(table.lookup(tx_id), output)
    else:
        _write_or_print(table.read() if user is None else table.history(user), output)


def build_starter(
    spark: SparkSession, output: str, rows: int = STARTER_ROWS, seed: int = SEED
) -> None:
    """Write the labelled starter table used to train the initial model."""
    retraining.build_starter_table(spark, output, rows, seed)


def first_start(spark: SparkSession, starter: str, store: str) -> None:
    """Train on the starter table unless a live model already exists."""
    retraining.ensure_live_model(spark, starter, store)


def retrain(
    spark: SparkSession,
    starter: str,
    store: str,
    feedback: str | None = None,
    min_f1: float = MIN_F1,
) -> None:
    """Train a random forest and deploy it if it passes the quality gate."""
    retraining.retrain(spark, feedback, starter, store, min_f1=min_f1)


def fit_forest(spark: SparkSession, feedback: str, store: str) -> None:
    """Fit a random forest on all labelled rows and deploy it, with no holdout or quality gate."""
    retraining.train_on_full_dataset(spark, feedback, store)


def export_forest(
    spark: SparkSession, starter: str, output: str, feedback: str | None = None
) -> None:
    """Train a random forest and save it as an MLlib pipeline that other programs can load."""
    retraining.export_forest(spark, feedback, starter, output)


def fit_network(
    spark: SparkSession,
    transactions: str,
    store: str,
    evaluate: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Train the neural classifier on rule-based labels and deploy it."""
    training_result = train_network(
        _read_transactions(spark, transactions), store, policy=policy
    )
    if evaluate:
        _write_or_print(training_result.report(), None)


def roll_back(spark: SparkSession, store: str, version: str) -> None:
    """Roll back the live model to an earlier version in the model store."""
    model_store = ModelStore(spark, store)
    if version not in model_store.versions():
        raise SystemExit(
            f"unknown version; the store has: {', '.join(model_store.versions())}"
        )
    model_store.publish(model_store.load(version))


def relabel(
    spark: SparkSession,
    feedback: str,
    model: str,
    output: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Relabel the feedback with the live model and write the result."""
    retraining.relabel_feedback(spark, feedback, model, output, policy)


def stream_topic(
    spark: SparkSession,
    model: str,
    output: str,
    checkpoint: str,
    topic: str | None = None,
    topic_job: str = "risk",
    from_start: bool = False,
    console: bool = False,
    interval: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Run a streaming scoring job on the topic."""
    source = open_topic(topic)
    run_config = StreamRun(checkpoint, interval)
    if from_start:
        stream = source.subscribe(spark)
    else:
        stream = source.subscribe_at_latest(spark, checkpoint)
    console_queries = (
        scoring_streams.start_console(stream, model, run_config, policy)
        if console
        else []
    )
    await_queries(
        TOPIC_JOBS[topic_job](stream, model, output, run_config, policy)
        + console_queries
    )


def stream_transactions(
    spark: SparkSession,
    transactions: str,
    job: str,
    model: str,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Run a streaming job on a directory of typed transactions."""
    stream = stream_parquet_folder(spark, transactions, schemas.TRANSACTION)
    await_queries(
        TRANSACTION_JOBS[job](
            stream, model, output, StreamRun(checkpoint, interval), policy
        )
    )


def stream_requests(
    spark: SparkSession,
    requests: str,
    output: str,
    checkpoint: str,
    topic: str | None = None,
    interval: str | None = None,
) -> None:
    """Validate and publish requests as they arrive in a directory."""
    stream = stream_parquet_folder(spark, requests, schemas.REQUEST)
    run_config = StreamRun(checkpoint, interval)
    await_queries(
        intake_streams.start_request_validation(
            stream, open_topic(topic), output, run_config
        )
    )


def stream_decisions(
    spark: SparkSession,
    requests: str,
    audit_table: str,
    quarantine: str,
    checkpoint: str,
    model: str | None = None,
    interval: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Validate and score requests arriving in a directory, writing decisions to the audit table."""
    stream = stream_parquet_folder(spark, requests, schemas.REQUEST)
    run_config = StreamRun(checkpoint, interval)
    await_queries(
        start_request_decisions(
            stream, model, quarantine, audit_table, run_config, policy
        )
    )


def stream_files(
    spark: SparkSession,
    files: str,
    output: str,
    checkpoint: str,
    topic: str | None = None,
    interval: str | None = None,
) -> None:
    """Validate, store, parse and publish files as they arrive in a directory, once per file."""
    stream = read_files_as_uploads(spark, files, streaming=True)
    run_config = StreamRun(checkpoint, interval)
    sinks = f"{output}/files", open_topic(topic), output
    await_queries(intake_streams.start_upload_intake(stream, *sinks, run_config))


def compact(spark: SparkSession, kind: str, table: str) -> None:
    """Compact a table's commits into a single commit. The table's writer must not be running."""
    COMMIT_TABLES[kind](spark, table).compact()


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a named query over a directory of tables."""
    _write_or_print(QUERIES[name](spark, tables), output)


COMMANDS = (
    publish_requests,
    publish_table,
    publish_files,
    publish_export,
    replay_topic,
    decide_requests,
    decide,
    show_audit,
    build_starter,
    first_start,
    retrain,
    fit_forest,
    export_forest,
    fit_network,
    roll_back,
    relabel,
    stream_topic,
    stream_transactions,
    stream_requests,
    stream_decisions,
    stream_files,
    compact,
    query,
)

# Command parameters map to CLI options; those without a default are required.
OPTIONS = {
    "audit_table": {"help": "folder of the audit table"},
    "checkpoint": {"help": "folder from which the stream resumes"},
    "console": {
        "action": "store_true",
        "help": "also print the riskiest changed user windows",
    },
    "csv": {"help": "CSV file, or folder of CSV files with one header"},
    "evaluate": {
        "action": "store_true",
        "help": "print the quality per class on the test rows",
    },
    "feedback": {"help": "Parquet location of labelled transactions"},
    "files": {"help": "folder of uploaded files"},
    "from_start": {
        "action": "store_true",
        "help": "begin at the earliest message, not the latest",
    },
    "interval": {
        "help": "keep running at this pace, such as '1 minute'; else catch up once"
    },
    "job": {"choices": TRANSACTION_JOBS, "help": "what to maintain"},
    "kind": {"choices": COMMIT_TABLES, "help": "what the table holds"},
    "min_f1": {
        "type": float,
        "help": "weighted F1 that a model needs (default: %(default)s)",
    },
    "model": {"help": "model store, node table or saved MLlib pipeline"},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "output": {"help": "folder to write to"},
    "policy": {
        "type": lambda path: Policy(**json.loads(Path(path).read_text())),
        "help": "JSON file with the policy values that differ from the standard",
    },
    "quarantine": {"help": "folder for rejected requests"},
    "requests": {"help": "Parquet location of requests"},
    "rows": {"type": int, "help": "number of rows (default: %(default)s)"},
    "seed": {"type": int, "help": "seed of the draws (default: %(default)s)"},
    "starter": {"help": "Parquet location of the starter table"},
    "store": {"help": "folder of the model store"},
    "table": {"help": "folder of the table"},
    "tables": {"help": "folder holding <table>.parquet"},
    "topic": {
        "help": f"kafka://brokers/name or a folder (default: brokers in {BROKERS_ENV_VAR})"
    },
    "topic_job": {
        "choices": TOPIC_JOBS,
        "help": "what to maintain (default: %(default)s)",
    },
    "transactions": {"help": "Parquet location of typed transactions"},
    "tx_id": {"type": int, "nargs": "+", "help": "transactions to look up"},
    "user": {"help": "user whose history to list"},
    "version": {"help": "model version"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="riskweir", description=__doc__)
    run_command(parser, COMMANDS, OPTIONS, argv)


def _read_transactions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.TRANSACTION).parquet(path)


def _write_or_print(rows: DataFrame, output: str | None) -> None:
    """Write rows as Parquet, or print them as JSON lines, fetching one partition at a time."""
    if output is None:
        for (line,) in rows.select(to_json(struct("*"))).toLocalIterator():
            print(line)
    else:
        rows.write.parquet(output)
