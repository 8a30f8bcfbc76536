"""Tests for commit tables, scratch directories and the audit table."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import every

from riskweir.jobs.audit import audit_requests, upsert_audit_batch
from riskweir.schemas import LONG, layout
from riskweir.sources import storage
from riskweir.sources.audit import AuditTable
from riskweir.sources.commits import CommitTable
from riskweir.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.samples import HOUR, MINUTE, MONDAY, transactions

KEY_VALUE_SCHEMA = layout(key=LONG, value=LONG)


def pairs(spark, mapping):
    return storage.create_local_dataframe(
        spark, [{"key": k, "value": v} for k, v in mapping.items()], KEY_VALUE_SCHEMA
    )


def test_uncommitted_write_is_invisible_and_does_not_block_retry(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with pytest.raises(KeyboardInterrupt), table.commit("batch/1") as path:
        pairs(spark, {1: 1}).write.parquet(path)
        raise KeyboardInterrupt
    assert table.read().isEmpty() and table.last_label() is None
    table.add(pairs(spark, {1: 2}), "batch/1")
    assert table.read().collect() == [(1, 2)] and table.last_label() == "batch/1"


def test_upserts_keep_latest_row_after_compaction(spark, tmp_path):
    table = CommitTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, keys=["key"])
    for i in range(4):
        table.compact()
        table.add(pairs(spark, {None: i, i: i}), f"batch {i}")
    assert_same_rows(table.read(), pairs(spark, {0: 0, 1: 1, 2: 2, 3: 3, None: 3}))
    assert [commit.label for commit in table.current()] == ["batch 3", "batch 2"]


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(storage.materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert storage.materialize_result(spark, build_result).count() == 2
    assert not any(
        storage.exists(spark, file) for file in intermediate_dfs[0].inputFiles()
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file,) = storage.materialize(spark.range(1).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_cluster_requires_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_work_folder(mock_spark, "table")


def test_late_batch_updates_only_affected_rows(spark, tmp_path):
    def make_batch(first_id, *minutes):
        rows = [{"amount": 6_000.0, "created_at": MONDAY + m * MINUTE} for m in minutes]
        return transactions(spark, *rows, first_id=first_id)

    upsert_audit_batch(
        AuditTable(spark, str(tmp_path)), make_batch(0, -20, 10, 20, 50, 51), None
    )
    audit = AuditTable(spark, str(tmp_path))
    for _ in range(2):
        upsert_audit_batch(audit, make_batch(10, -10), None)
    latest_commit, _ = audit.commits()
    written_df = spark.read.parquet(latest_commit.path)
    assert sorted(row.tx_id for row in written_df.collect()) == [1, 2, 3, 10]
    (updated_row,) = audit.lookup([2, 99]).collect()
    assert (updated_row.first_recent_tx_count, updated_row.first_status) == (
        2,
        "APPROVED",
    )
    assert (updated_row.recent_tx_count, updated_row.status) == (3, "FLAGGED")


def test_user_history_is_sorted_newest_first(spark, tmp_path):
    audit = AuditTable(spark, str(tmp_path))
    df = transactions(
        spark, {}, {"created_at": MONDAY + 30 * HOUR}, {}, {"user_id": "U1"}
    )
    upsert_audit_batch(audit, df, None)
    assert [row.tx_id for row in audit.history("u1").collect()] == [1, 2, 0]
    assert audit.history("unknown").isEmpty()


def test_audit_requests_is_idempotent_and_works_without_model(
    spark, odd_tables, tmp_path
):
    requests_df = read_table(spark, odd_tables, "api_requests")
    quarantine_path = f"{tmp_path}/rejected"
    file_listings = []
    for _ in range(2):
        audit = audit_requests(
            requests_df, f"{tmp_path}/no model", f"{tmp_path}/audit", quarantine_path
        )
        file_listings.append(sorted(Path(audit.path).rglob("*")))
    assert file_listings[0] == file_listings[1]
    audit_df = audit.read()
    assert (
        audit_df.count() + spark.read.parquet(quarantine_path).count()
        == requests_df.count()
    )
    assert audit_df.agg(every(audit_df.final_score == audit_df.rules_score)).first()[0]
