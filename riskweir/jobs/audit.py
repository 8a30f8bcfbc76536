"""Score transactions incrementally and upsert the decisions into the audit table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    every,
    lit,
    row_number,
    some,
)

from riskweir.models.store import find_model
from riskweir.operators.activity import with_recent_counts
from riskweir.operators.decisions import decide, with_verdict
from riskweir.operators.scoring import Model, filter_scorable
from riskweir.operators.skew import Lookup
from riskweir.operators.validation import accepted_rows, rejected_rows, validate
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.schemas import TRANSACTION
from riskweir.sources.audit import AuditTable, to_audit_rows
from riskweir.sources.storage import (
    materialize,
    materialize_with_metrics,
    read_if_exists,
    releasing_work_tables,
)

# A transaction's count reads its own and the previous period; it can affect counts into the next.
_SHIFTS = (-1, 0, 1)


def upsert_audit_batch(
    audit: AuditTable,
    batch_df: DataFrame,
    model: Model | None,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Upsert a batch so the audit table matches a full recompute over all transactions so far.

    A new transaction raises the recent count of the same user's stored rows in the window after it.
    Only stored rows close in time to the batch are read, and only new or changed rows are written.
    A ``tx_id`` always identifies the same transaction, so redelivery is idempotent.
    """
    batch_df = filter_scorable(batch_df).select(*TRANSACTION.names)
    if audit.is_empty():
        audit.add(to_audit_rows(decide(batch_df, model, policy)), "delivery")
        return

    with releasing_work_tables(audit.spark):
        merged_df = _deduplicate_with_neighbours(audit, batch_df, policy)
        if merged_df is None:
            return
        # The earliest rows are only lookback context. They undercount, so they are not updated.
        stored_count = col("stored_count")
        is_changed = stored_count.isNull() | (col("recent_tx_count") > stored_count)
        changed_df = with_recent_counts(merged_df, policy).filter(is_changed)
        audit.add(to_audit_rows(with_verdict(changed_df, model, policy)), "delivery")


def audit_requests(
    requests: DataFrame,
    model_path: str | None,
    audit_path: str,
    quarantine: str,
    policy: Policy = DEFAULT_POLICY,
) -> AuditTable:
    """Validate, score and store requests, using only the rules if there is no model.

    Idempotent: rerunning with the same requests adds no rows to the audit table or the quarantine.
    """
    spark = requests.sparkSession
    validated_df = validate(requests)
    rejected_df = rejected_rows(validated_df)
    quarantined_df = read_if_exists(spark, quarantine, rejected_df.schema)
    rejected_df.join(quarantined_df, "request_id", "left_anti").write.mode(
        "append"
    ).parquet(quarantine)

    audit = AuditTable(spark, audit_path)
    accepted_df = materialize(
        accepted_rows(validated_df).withColumnRenamed("request_id", "tx_id")
    )
    upsert_audit_batch(audit, accepted_df, find_model(spark, model_path), policy)
    return audit


def _deduplicate_with_neighbours(
    audit: AuditTable, batch_df: DataFrame, policy: Policy
) -> DataFrame | None:
    """Return the batch and nearby stored rows, deduplicated by ``tx_id``; None if no ID is new.

    Duplicates are detected on IDs alone, so only they and the neighbours are shuffled as full rows.
    """
    stored_ids_df = audit.ids_near(batch_df, _SHIFTS, policy).withColumn(
        "delivered", lit(False)
    )
    grouped_ids = stored_ids_df.union(batch_df.select("tx_id", lit(True))).groupBy(
        "tx_id"
    )
    id_flags_df, metrics = materialize_with_metrics(
        grouped_ids.agg(
            every("delivered").alias("is_new"),
            (some("delivered") & (count("*") > 1)).alias("is_repeated"),
        ).filter("is_new OR is_repeated"),
        new=count_if("is_new"),
        repeated=count_if("is_repeated"),
    )
    if not metrics["new"]:
        return None
    stored_df = audit.near(batch_df, _SHIFTS, policy).select(
        *TRANSACTION.names,
        "first_recent_tx_count",
        "first_status",
        col("recent_tx_count").alias("stored_count"),
    )
    if metrics["repeated"]:
        duplicate_ids = Lookup(
            id_flags_df.filter("is_repeated").select("tx_id"), ["tx_id"]
        )
        stored_df = stored_df.unionByName(
            duplicate_ids.join(batch_df, "left_semi"), allowMissingColumns=True
        )
        batch_df = duplicate_ids.join(batch_df, "left_anti")
    dedup_window = Window.partitionBy("tx_id").orderBy(asc_nulls_last("stored_count"))
    deduped_df = stored_df.withColumn(
        "copy_no", row_number().over(dedup_window)
    ).filter("copy_no = 1")
    return materialize(deduped_df.drop("copy_no")).unionByName(
        batch_df, allowMissingColumns=True
    )
