"""Tests for streaming job restarts, replays and state. Results are also validated against SQL."""

import json
import shutil
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskweir.models.store import load_live_forest
from riskweir.operators.messages import decode_messages, encode_messages
from riskweir.operators.scoring import score
from riskweir.operators.windows import user_windows
from riskweir.plans import streams
from riskweir.schemas import LONG, MESSAGE, REQUEST, TRANSACTION, layout
from riskweir.sources import storage
from riskweir.sources.audit import AuditTable
from riskweir.sources.commits import CommitTable
from riskweir.sources.labelled import read_labelled
from riskweir.sources.replay import Replay
from riskweir.sources.tables import read_table
from riskweir.sources.topic import FolderTopic, stream_parquet_folder
from riskweir.sources.uploads import file_report, read_files_as_uploads
from riskweir.streaming import decisions, intake, scoring, windows
from riskweir.streaming.runner import StreamRun, await_queries
from tests import samples
from tests.comparison import assert_same_rows
from tests.samples import HOUR, MINUTE, MONDAY, as_dicts, transactions


@pytest.fixture
def deliver(spark, tmp_path, saved_forests):
    """Return a helper that appends input transactions and runs a job from its checkpoint."""

    def append_and_run(start_job, *rows, checkpoint="checkpoint"):
        transactions(spark, *rows).write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = stream_parquet_folder(spark, f"{tmp_path}/inbox", TRANSACTION)
        run = StreamRun(f"{tmp_path}/{checkpoint}")
        await_queries(start_job(stream, saved_forests, f"{tmp_path}/out", run))

    return append_and_run


def test_risk_scoring_skips_backlog_and_counts_late_messages(
    spark, tmp_path, saved_forests
):
    topic = FolderTopic(f"{tmp_path}/topic")
    run = StreamRun(f"{tmp_path}/checkpoint")
    for hours in ([10], [10, 20], [10]):
        rows = [{"created_at": MONDAY + hour * HOUR} for hour in hours]
        topic.publish(encode_messages(transactions(spark, *rows)))
        stream = topic.subscribe_at_latest(spark, run.checkpoint)
        await_queries(
            scoring.start_risk_scoring(stream, saved_forests, str(tmp_path), run)
        )
    windows_df = windows.window_table(spark, f"{tmp_path}/windows").read()
    assert [row["tx_count"] for row in as_dicts(windows_df, "window_start")] == [
        2
    ] * 12 + [1] * 12
    assert read_labelled(spark, f"{tmp_path}/feedback").count() == 3
    assert {path.name for path in tmp_path.glob("feedback/hour=*")} == {
        "hour=10",
        "hour=20",
    }


def test_subscriber_tracks_files_and_never_reads_backlog(
    spark, tmp_path, saved_forests
):
    topic = FolderTopic(f"{tmp_path}/topic", batch_bytes=1)
    run = StreamRun(f"{tmp_path}/run")

    def publish(message_id, published_at):
        value = json.dumps(samples.MESSAGE).encode()
        message = {
            "message_id": message_id,
            "value": value,
            "published_at": published_at,
        }
        storage.create_local_dataframe(spark, [message], MESSAGE).write.mode(
            "append"
        ).parquet(topic.path)

    publish(0, MONDAY)
    stream = topic.subscribe_at_latest(spark, run.checkpoint)
    (backlog_file,) = tmp_path.glob("topic/*.parquet")
    original_bytes = backlog_file.read_bytes()
    # Corrupt the backlog file so that any attempt to read it fails the job.
    backlog_file.write_bytes(b"unreadable")
    publish(1, MONDAY)
    publish(2, MONDAY - HOUR)
    queries = scoring.start_risk_scoring(stream, saved_forests, str(tmp_path), run)
    await_queries(queries)
    backlog_file.write_bytes(original_bytes)
    new_txns_df = decode_messages(topic.replay(spark).filter("message_id > 0"))
    expected_df = user_windows(
        score(new_txns_df, load_live_forest(spark, saved_forests))
    )
    assert_same_rows(
        windows.window_table(spark, f"{tmp_path}/windows").read(), expected_df
    )
    assert len(queries[0].recentProgress) == 3


def test_compaction_bounds_read_cost_after_fifty_batches(spark, tmp_path):
    spark.range(50, numPartitions=50).write.parquet(f"{tmp_path}/inbox")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    stream = stream_parquet_folder(
        session, f"{tmp_path}/inbox", layout(id=LONG), maxFilesPerTrigger=1
    )
    table = CommitTable(
        spark, f"{tmp_path}/out", layout(key=LONG, count=LONG), keys=["key"]
    )

    def count_by_key(df):
        return df.groupBy((col("id") % 11).alias("key")).count()

    query = StreamRun(f"{tmp_path}/checkpoint").commit(
        "counts", count_by_key(stream), table
    )
    await_queries([query])
    with patch.object(storage, "_locate", wraps=storage._locate) as locate_spy:
        actual_df = table.read()
    assert len(query.recentProgress) == 50 and locate_spy.call_count <= 20
    assert [commit.level for commit in table.current()] == [0] * 2 + [1] * 6
    assert_same_rows(actual_df, count_by_key(spark.range(50)))


def test_micro_batch_is_computed_once(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/inbox")
    stream = stream_parquet_folder(spark, f"{tmp_path}/inbox", layout(id=LONG))
    run = StreamRun(f"{tmp_path}/checkpoint")
    query = run.process(
        "thrice", stream, lambda batch_df, _: [batch_df.collect() for _ in range(3)]
    )
    await_queries([query])
    assert query.lastProgress.numInputRows == 5


def test_decisions_prune_hourly_partitions_and_clean_up_temp_tables(
    spark, tmp_path, deliver
):
    deliver(
        decisions.start_decisions,
        *[{"created_at": MONDAY + hour * HOUR} for hour in range(6)],
    )
    late_txn = {
        "tx_id": 9,
        "created_at": MONDAY + 3.5 * HOUR,
        "received_at": MONDAY + 9 * HOUR,
    }
    work_root = storage.create_work_folder(spark, "probe").rpartition("/")[0]
    entries_before = set(storage.list_names_descending(spark, work_root))
    count_fn = decisions.with_counts_on_arrival
    with patch.object(decisions, "with_counts_on_arrival", wraps=count_fn) as count_spy:
        deliver(decisions.start_decisions, late_txn)
    input_files = [
        file for file in count_spy.call_args.args[1].inputFiles() if "period=" in file
    ]
    hours = {int(file.split("period=")[1].split("/")[0]) for file in input_files}
    assert hours == {MONDAY.timestamp() // 3_600 + hour for hour in (2, 3)}
    assert set(storage.list_names_descending(spark, work_root)) == entries_before
    (row,) = AuditTable(spark, f"{tmp_path}/out").lookup([9]).collect()
    assert (row.recent_tx_count, row.model_version) == (1, "v3")


def test_requests_are_decided_exactly_once_after_crash_without_model(spark, tmp_path):
    def submit(checkpoint, *overrides):
        rows = [
            {**samples.REQUEST, "received_at": MONDAY, **override}
            for override in overrides
        ]
        storage.create_local_dataframe(spark, rows, REQUEST).write.mode(
            "append"
        ).parquet(f"{tmp_path}/in")
        paths = None, f"{tmp_path}/quarantine", f"{tmp_path}/audit"
        stream = stream_parquet_folder(spark, f"{tmp_path}/in", REQUEST)
        run = StreamRun(str(checkpoint))
        await_queries(decisions.start_request_decisions(stream, *paths, run))

    submit(tmp_path / "run", {"request_id": 1}, {"request_id": 2, "amount": "ten"})
    shutil.copytree(
        tmp_path / "run", tmp_path / "crash", ignore=shutil.ignore_patterns("commits")
    )
    submit(tmp_path / "crash", {"request_id": 3, "created_at": "2025-03-03T11:00:00Z"})
    audit_df = AuditTable(spark, f"{tmp_path}/audit", keys=()).read()
    decision_rows = audit_df.select(
        "tx_id", "recent_tx_count", "model_version"
    ).collect()
    assert sorted(decision_rows) == [(1, 0, None), (3, 1, None)]
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "request_id", "amount", "errors"
    )
    assert rejected_df.collect() == [(2, "ten", "amount")]


def test_streaming_upload_windows_match_batch(spark, small_tables):
    expected_df = streams.uploads_to_risk_windows(spark, small_tables)
    assert_same_rows(streams.stream_upload_scoring(spark, small_tables), expected_df)


def test_console_sink_prints_updated_windows(spark, tmp_path, saved_forests, capsys):
    topic = FolderTopic(f"{tmp_path}/topic")
    run = StreamRun(f"{tmp_path}/checkpoint")
    for level in ("HIGH", "CRITICAL"):
        topic.publish(encode_messages(transactions(spark, {"amount": 20_000.0})))
        await_queries(scoring.start_console(topic.subscribe(spark), saved_forests, run))
        assert capsys.readouterr().out.count(level) == 12


@pytest.mark.parametrize(
    "start, table, counts",
    [
        (windows.start_changelog, windows.changelog_table, [1] * 12 + [2] * 12),
        (windows.start_current_risk, windows.current_risk_table, [2]),
    ],
)
def test_batch_replay_is_idempotent(spark, tmp_path, deliver, start, table, counts):
    deliver(start, {})
    # Copy the checkpoint without its commit log to simulate a crash just after the sink write.
    ignore_commits = shutil.ignore_patterns("commits")
    shutil.copytree(
        tmp_path / "checkpoint", tmp_path / "crashed", ignore=ignore_commits
    )
    deliver(start, checkpoint="crashed")
    deliver(start, {}, checkpoint="crashed")
    output_df = table(spark, f"{tmp_path}/out").read()
    assert sorted(row.tx_count for row in output_df.collect()) == counts


def test_bounded_windows_evict_state_and_quarantine_late_and_future_events(
    spark, tmp_path, deliver
):
    future_txn = {"created_at": MONDAY + 9_000 * HOUR, "received_at": MONDAY}
    deliver(windows.start_bounded_windows, {"created_at": MONDAY}, future_txn)
    late_txn = {"created_at": MONDAY, "received_at": MONDAY + 10 * HOUR}
    deliver(windows.start_bounded_windows, {}, late_txn)
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/checkpoint/windows").count()
        == 12
    )
    assert windows.window_table(spark, f"{tmp_path}/out/windows").read().count() == 24
    reasons = (
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("reason").collect()
    )
    assert sorted(reasons) == [("future",), ("late",)]


def test_alert_is_emitted_only_after_window_closes(spark, tmp_path, deliver):
    start_job = windows.start_closed_window_alerts
    large_txn = {"amount": 20_000.0, "created_at": MONDAY}
    deliver(
        start_job, large_txn, {"user_id": "u2", "created_at": MONDAY + 69.99 * MINUTE}
    )
    assert spark.read.schema("user_id string").parquet(f"{tmp_path}/out").isEmpty()
    deliver(start_job, {"user_id": "u2", "created_at": MONDAY + 70 * MINUTE})
    (alert,) = as_dicts(spark.read.parquet(f"{tmp_path}/out"))
    assert (alert["window_end"], alert["risk_level"]) == (MONDAY + 5 * MINUTE, "HIGH")


def test_each_request_is_routed_to_exactly_one_sink(
    spark, odd_tables, saved_forests, tmp_path
):
    requests_df = read_table(spark, odd_tables, "api_requests")
    topic = FolderTopic(f"{tmp_path}/topic")
    run = StreamRun(f"{tmp_path}/checkpoint")
    replay = Replay.in_parts(requests_df, "received_at", parts=2)
    for _ in replay.deliveries():
        await_queries(
            intake.start_request_validation(replay.stream(), topic, str(tmp_path), run)
        )
    hourly_df = intake.request_hours(spark, f"{tmp_path}/hours").read()
    queued_count, rejected_count = hourly_df.agg(
        F.sum("queued"), F.sum("rejected")
    ).first()
    assert queued_count + rejected_count == requests_df.count()
    assert rejected_count == spark.read.parquet(f"{tmp_path}/quarantine").count()
    assert queued_count == len(
        [json.loads(row.value) for row in topic.replay(spark).collect()]
    )
    await_queries(
        scoring.start_feedback(
            topic.subscribe(spark), saved_forests, f"{tmp_path}/fed", run
        )
    )
    assert read_labelled(spark, f"{tmp_path}/fed").count() == queued_count


@pytest.mark.parametrize("interval", [None, "0 seconds"])
def test_incoming_files_are_stored_and_published_once(spark, tmp_path, interval):
    (tmp_path / "files").mkdir()
    topic = FolderTopic(f"{tmp_path}/topic")
    run = StreamRun(f"{tmp_path}/checkpoint", interval)
    for filename, content in (
        ("a.csv", "amount\n1\n2"),
        ("b.json", "[{"),
        ("c.txt", "note"),
    ):
        (tmp_path / "files" / filename).write_text(content)
        stream = read_files_as_uploads(spark, f"{tmp_path}/files", streaming=True)
        for query in intake.start_upload_intake(
            stream, f"{tmp_path}/kept", topic, tmp_path, run
        ):
            query.processAllAvailable()
            query.stop()
    report_df = file_report(intake.read_upload_content(spark, f"{tmp_path}/content"))
    actual = sorted(report_df.select("status", "n_rows").collect())
    assert actual == [("loaded", 2), ("unreadable", 0), ("unsupported", 0)]
    manifest_files = [
        row.filename for row in spark.read.parquet(f"{tmp_path}/manifest").collect()
    ]
    assert sorted(manifest_files) == sorted(
        file.name for file in tmp_path.glob("kept/*")
    )
    assert (len(manifest_files), topic.replay(spark).count()) == (3, 2)


def test_query_failure_stops_other_queries(spark, tmp_path):
    transactions(spark, {}).write.parquet(f"{tmp_path}/inbox")
    stream = stream_parquet_folder(spark, f"{tmp_path}/inbox", TRANSACTION)
    run = StreamRun(f"{tmp_path}/checkpoint", interval="1 second")
    healthy_query = run.append("healthy", stream, f"{tmp_path}/healthy")
    failing_query = run.append(
        "failing", stream.selectExpr("1 / tx_id AS broken"), f"{tmp_path}/failing"
    )
    with pytest.raises(StreamingQueryException):
        await_queries([healthy_query, failing_query])
    assert not healthy_query.isActive
