"""User windows over a stream with bounded out-of-orderness, using state only where needed.

A window is *settled* if it has no rows from earlier batches and the current batch closes it. All its
rows are in that batch, so the batch operator computes its final result. Only windows that cross a
batch boundary go through Spark's state store, which costs a read and a write per window.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from riskweir.operators.windows import streaming_user_windows, slot_index, user_windows
from riskweir.policy import Policy
from riskweir.schemas import DOUBLE, INT, LONG, TEXT, TIME, layout
from riskweir.sources import storage
from riskweir.sources.commits import CommitTable
from riskweir.sources.topic import stream_parquet_folder
from riskweir.streaming.runner import StreamRun

_SCORED = {"user_id": TEXT, "created_at": TIME, "map_score": INT, "ml_score": DOUBLE}
# Last slot of the first window that is open before the batch, settled by it, and open after it.
_BOUNDS = ("open_from", "settled_from", "unsettled_from")
_BOUNDARY_ROW = layout(**_SCORED, **dict.fromkeys(_BOUNDS, LONG))
_MAX_EVENT_TIME_SCHEMA = layout(newest_second=LONG)
_MIN_TIME_SENTINEL = -(2**62)


def start_window_finalization(
    name: str,
    scored: DataFrame,
    write_settled: Callable[[DataFrame, str], object],
    work_dir: str,
    run: StreamRun,
    policy: Policy,
) -> tuple[StreamingQuery, DataFrame]:
    """Start a query that passes each batch's settled windows and label to ``write_settled``.

    Return the query and a stream of the remaining windows, intended for the output ``name``.
    ``work_dir`` stores the batch boundary rows and must be retained as long as the checkpoint.
    """
    spark = scored.sparkSession
    boundary_path = f"{work_dir}/edges"
    checkpoint = f"{run.checkpoint}/{name}"
    if not storage.exists(spark, f"{checkpoint}-settling"):
        if storage.exists(spark, boundary_path):
            raise ValueError(f"{work_dir} was written under another checkpoint")
        if storage.exists(spark, checkpoint):
            raise ValueError(
                f"{run.checkpoint} knows no settled windows; start from a new one"
            )
    event_time_table = CommitTable(spark, f"{checkpoint}-clock", _MAX_EVENT_TIME_SCHEMA)
    watermark_delay = policy.max_delay_seconds + policy.max_lead_seconds
    slide = policy.slide_seconds
    slots_per_window = policy.slots_per_window
    open_from, settled_from, unsettled_from = map(col, _BOUNDS)

    def split_batch(batch: DataFrame, label: str) -> None:
        if event_time_table.last_label() == label:
            return
        (max_event_time,) = batch.agg(F.max(unix_seconds("created_at"))).first()
        if max_event_time is None:
            return
        previous_max = (
            _MIN_TIME_SENTINEL
            if event_time_table.is_empty()
            else event_time_table.read().first().newest_second
        )
        max_event_time = max(max_event_time, previous_max)
        start_slot = previous_max // slide + slots_per_window
        end_slot = (max_event_time - watermark_delay) // slide
        is_settled = slot_index("window_end", policy).between(start_slot + 1, end_slot)
        if start_slot < end_slot:
            write_settled(user_windows(batch, policy).filter(is_settled), label)
        bounds = zip(
            _BOUNDS, ((previous_max - watermark_delay) // slide, start_slot, end_slot)
        )
        with_bounds = batch.withColumns(
            {name: lit(bound).cast("long") for name, bound in bounds}
        )
        is_interior = slot_index("created_at", policy).between(
            start_slot, end_slot - slots_per_window
        )
        publish_batch_idempotently(
            with_bounds.filter(~is_interior), boundary_path, label
        )
        event_time_table.replace(
            storage.create_local_dataframe(
                spark, [{"newest_second": max_event_time}], _MAX_EVENT_TIME_SCHEMA
            ),
            label,
        )

    query = run.process(f"{name}-settling", scored.select(*_SCORED), split_batch)
    run.settle(query)
    boundary_rows = stream_parquet_folder(
        spark, boundary_path, _BOUNDARY_ROW
    ).withWatermark("created_at", f"{watermark_delay} seconds")
    last_slot = slot_index("window.end", policy) - 1
    is_boundary_window = (last_slot >= open_from) & (
        (last_slot < settled_from) | (last_slot >= unsettled_from)
    )
    return query, streaming_user_windows(boundary_rows, policy, only=is_boundary_window)


def publish_batch_idempotently(df: DataFrame, path: str, label: str) -> None:
    """Atomically publish a batch to a streaming source directory, unless already published."""
    spark = df.sparkSession
    staging_path = f"{path}-staged/{uuid.uuid4().hex}"
    if not storage.exists(spark, f"{path}/{label}"):
        df.write.parquet(staging_path)
        storage.make_folder(spark, path)
        storage.rename(spark, staging_path, f"{path}/{label}")
