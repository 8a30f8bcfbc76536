"""Tests that streaming window jobs keep minimal state while still matching the batch results."""

import shutil

import pytest

from riskweir.models.store import load_live_forest
from riskweir.operators.scoring import score
from riskweir.operators.windows import user_windows
from riskweir.schemas import TRANSACTION
from riskweir.sources.storage import materialize
from riskweir.sources.topic import stream_parquet_folder
from riskweir.streaming import windows
from riskweir.streaming.changed_windows import slot_table
from riskweir.streaming.runner import StreamRun, await_queries
from tests.comparison import assert_same_rows
from tests.samples import MINUTE, MONDAY, transactions


@pytest.fixture
def deliver(spark, tmp_path, saved_forests):
    """Stream transactions at the given minute offsets and return batch windows for all input so far."""

    def append_and_run(start_job, minute_offsets, checkpoint="checkpoint"):
        timestamps = [MONDAY + offset * MINUTE for offset in minute_offsets]
        rows = [{"created_at": ts, "received_at": ts} for ts in timestamps]
        transactions(spark, *rows).write.mode("append").parquet(f"{tmp_path}/inbox")
        stream = stream_parquet_folder(spark, f"{tmp_path}/inbox", TRANSACTION)
        run = StreamRun(f"{tmp_path}/{checkpoint}")
        await_queries(start_job(stream, saved_forests, f"{tmp_path}/out", run))
        all_txns_df = spark.read.parquet(f"{tmp_path}/inbox")
        return user_windows(score(all_txns_df, load_live_forest(spark, saved_forests)))

    return append_and_run


def test_windows_contained_in_one_batch_bypass_state_store(spark, tmp_path, deliver):
    deliver(windows.start_bounded_windows, range(0, 601, 5))
    # Omitting commit logs from a checkpoint simulates a crash just after the sink writes.
    ignore_commits = shutil.ignore_patterns("commits", "windows", "quarantine")
    shutil.copytree(
        tmp_path / "checkpoint", tmp_path / "crashed", ignore=ignore_commits
    )
    for query_name in ("windows", "quarantine"):
        shutil.copytree(
            tmp_path / "checkpoint" / query_name, tmp_path / "crashed" / query_name
        )
    expected_df = deliver(
        windows.start_bounded_windows, range(535, 1_201, 5), "crashed"
    )
    table = windows.window_table(spark, f"{tmp_path}/out/windows")
    assert_same_rows(table.read(), expected_df)
    stateful_output_df = spark.read.parquet(
        *[commit.path for commit in table.current()]
    )
    assert stateful_output_df.select("window_start").distinct().count() == 2 * 25
    with pytest.raises(ValueError, match="another checkpoint"):
        deliver(windows.start_bounded_windows, [], "fresh")


def test_changelog_stores_state_per_slot_instead_of_per_window(
    spark, tmp_path, deliver
):
    first_run_df = materialize(deliver(windows.start_changelog, [-55, -54, 55, 300]))
    second_run_df = deliver(windows.start_changelog, [0])
    updated_df = second_run_df.filter(
        (second_run_df.window_start <= MONDAY) & (second_run_df.window_end > MONDAY)
    )
    changelog_df = windows.changelog_table(spark, f"{tmp_path}/out").read()
    assert_same_rows(changelog_df.drop("batch_week"), first_run_df.union(updated_df))
    assert (
        slot_table(spark, StreamRun(f"{tmp_path}/checkpoint"), "changelog")
        .read()
        .count()
        == 4
    )
    assert not (tmp_path / "checkpoint/changelog/state").exists()
