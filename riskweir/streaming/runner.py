"""Helpers for starting and awaiting checkpointed streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskweir.sources.commits import CommitTable
from riskweir.sources.storage import releasing_work_tables
from riskweir.sources.topic import stream_parquet_folder


@dataclass(frozen=True)
class StreamRun:
    """Runs queries every ``interval`` or, if it is unset, until all available data is processed.

    Each named output has its own checkpoint under ``checkpoint``.
    """

    checkpoint: str
    interval: str | None = None

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with this run's trigger and the checkpoint for ``name``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.checkpoint}/{name}"
        )

    def append(
        self, name: str, df: DataFrame, path: str, *partition_by: str
    ) -> StreamingQuery:
        """Append rows to a Parquet directory exactly once."""
        writer = df.writeStream.format("parquet").option("path", path)
        return self.start(name, writer.partitionBy(*partition_by))

    def settle(self, *queries: StreamingQuery) -> None:
        """In ``availableNow`` mode, wait for upstream queries to finish before their output is read."""
        if not self.interval:
            await_queries(queries)

    def share(
        self, name: str, df: DataFrame, path: str, *partition_by: str
    ) -> tuple[StreamingQuery, DataFrame]:
        """Materialize an expensive stream and read it back for reuse, without partition columns."""
        query = self.append(name, df, path, *partition_by)
        self.settle(query)
        return query, stream_parquet_folder(
            df.sparkSession, path, df.drop(*partition_by).schema
        )

    def show(self, name: str, df: DataFrame, order_by: Column) -> StreamingQuery:
        """Print each batch's top updated rows. The console sink would collect the whole batch."""

        def show_top_rows(batch: DataFrame, _: int) -> None:
            batch.orderBy(order_by).show(truncate=False)

        return self.start(
            name, df.writeStream.outputMode("update").foreachBatch(show_top_rows)
        )

    def commit(self, name: str, df: DataFrame, table: CommitTable) -> StreamingQuery:
        """Commit each batch's updated rows to a table idempotently."""

        def write_batch(batch: DataFrame, label: str) -> None:
            if not table.add_once(lambda: batch, label):
                # A replayed batch must still run, or its state would not be saved.
                batch.write.format("noop").mode("append").save()

        return self._for_each_batch(name, df, write_batch)

    def process(
        self, name: str, df: DataFrame, batch_fn: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each batch and its label, then release the work tables it created.

        The batch is cached, so it is computed only once. A replayed batch has the same label.
        """

        def process_cached_batch(batch: DataFrame, label: str) -> None:
            batch.persist()
            try:
                with releasing_work_tables(batch.sparkSession):
                    batch_fn(batch, label)
            finally:
                batch.unpersist()

        return self._for_each_batch(name, df, process_cached_batch)

    def _for_each_batch(
        self, name: str, df: DataFrame, batch_fn: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        def call_with_label(batch: DataFrame, batch_id: int) -> None:
            # The query ID is tied to the checkpoint, so it has the same lifetime as the batch IDs.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            batch_fn(batch, f"{query_id}-{batch_id}")

        return self.start(
            name, df.writeStream.outputMode("update").foreachBatch(call_with_label)
        )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
