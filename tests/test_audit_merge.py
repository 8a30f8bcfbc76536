"""Tests for audit table upserts: which rows are kept and how much data is materialized."""

from unittest.mock import patch

import pytest

from riskweir.jobs import audit as audit_job
from riskweir.operators import skew
from riskweir.sources import storage
from riskweir.sources.audit import AuditTable
from tests.samples import HOUR, MINUTE, MONDAY, transactions


def test_upsert_materializes_only_adjacent_rows_in_full(spark, tmp_path):
    audit = AuditTable(spark, str(tmp_path))
    materialized_ids = []
    materialize = storage.materialize
    audit_job.upsert_audit_batch(
        audit, transactions(spark, {"created_at": MONDAY}), None
    )
    batch = [{"created_at": MONDAY + i * HOUR} for i in range(1, 21)]

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "amount" in materialized_df.columns:
            materialized_ids.extend(row.tx_id for row in materialized_df.collect())
        return materialized_df

    with patch.object(storage, "materialize", materialize_spy):
        with patch.object(audit_job, "materialize", materialize_spy):
            for _ in range(2):
                audit_job.upsert_audit_batch(
                    audit, transactions(spark, *batch, first_id=1), None
                )
    assert materialized_ids == [0]
    assert (
        sorted(row.recent_tx_count for row in audit.read().collect()) == [0] + [1] * 20
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, skew.BROADCAST_BYTES])
def test_upsert_deduplicates_incoming_rows(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    audit = AuditTable(spark, str(tmp_path))
    df = transactions(spark, *[{"created_at": MONDAY + i * MINUTE} for i in range(4)])
    audit_job.upsert_audit_batch(audit, df.filter("tx_id = 2"), None)
    audit_job.upsert_audit_batch(audit, df.union(df.filter("tx_id = 1")), None)
    counts_df = audit.read().select("tx_id", "recent_tx_count", "first_recent_tx_count")
    assert sorted(counts_df.collect()) == [(0, 0, 0), (1, 1, 1), (2, 2, 0), (3, 3, 3)]
