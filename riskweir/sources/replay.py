"""Backfill a streaming job by replaying a stored table in arrival order."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, unix_date, unix_seconds

from riskweir.functions.times import week_start, utc_date
from riskweir.sources import storage
from riskweir.sources.topic import stream_parquet_folder

DELIVERY_ROWS = 2_000_000_000


class Replay:
    """A table staged once as numbered batches (deliveries), which are released one at a time.

    Spark's file source orders files only by modification time. Releasing a whole batch between
    stream runs makes the order deterministic while allowing any number of files per batch.
    """

    def __init__(self, table: DataFrame, batch_number: Column) -> None:
        self.spark = table.sparkSession
        self.schema = table.schema
        work_dir = storage.create_work_folder(self.spark, "replay")
        self.inbox = f"{work_dir}/inbox"
        self._waiting = f"{work_dir}/waiting"
        storage.make_folder(self.spark, self.inbox)
        batched_df = table.withColumn("delivery", batch_number)
        batched_df.write.parquet(self._waiting, partitionBy="delivery")

    @classmethod
    def weekly(cls, table: DataFrame, arrival_col: str) -> "Replay":
        """Create one batch per UTC week of ``arrival_col``, with weeks starting on Monday."""
        return cls(table, unix_date(week_start(utc_date(arrival_col))))

    @classmethod
    def split_at(cls, table: DataFrame, arrival_col: str, cutoff: datetime) -> "Replay":
        """Assign rows that arrived before ``cutoff`` to batch 0 and the rest to batch 1."""
        return cls(table, (col(arrival_col) >= cutoff).cast("int"))

    @classmethod
    def in_parts(cls, table: DataFrame, arrival_col: str, parts: int = 3) -> "Replay":
        """Split ``arrival_col`` into ``parts`` equal intervals, or more for a very large table."""
        seconds = unix_seconds(arrival_col)
        stats = table.agg(F.min(seconds), F.max(seconds), count("*")).first()
        start, end, row_count = (value or 0 for value in stats)
        parts = max(parts, row_count // DELIVERY_ROWS)
        return cls(table, floor((seconds - start) * parts / (end - start + 1)))

    def stream(self) -> DataFrame:
        """Read the released batches as a stream."""
        return stream_parquet_folder(self.spark, self.inbox, self.schema)

    def release(self, number: int) -> DataFrame:
        """Move a staged batch into the inbox and return its rows, if any."""
        source = f"{self._waiting}/delivery={number}"
        target = f"{self.inbox}/delivery-{number}"
        if storage.exists(self.spark, source):
            storage.rename(self.spark, source, target)
        return storage.read_if_exists(self.spark, target, self.schema)

    def deliveries(self) -> Iterator[DataFrame]:
        """Return an iterator that lazily releases the staged batches in order."""
        names = storage.list_names_descending(self.spark, self._waiting, "delivery=*")
        return map(
            self.release, sorted(int(name.removeprefix("delivery=")) for name in names)
        )
