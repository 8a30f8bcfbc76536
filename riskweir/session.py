"""Spark session configuration and helpers for sharing a session across threads."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STREAMING = "org.apache.spark.sql.execution.streaming"

SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A duplicate key in one JSON object must not make the whole file unreadable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit memory use: Python tasks hold several copies of each batch of whole files or texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Window state grows with the number of users, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    # Tracking the state store's row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

LOCAL_SETTINGS = {
    # The shuffle data is highly compressed, so even small shuffles benefit from multiple cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Avoid recompiling generated code and starting new Python workers on every stream restart.
    "spark.sql.artifact.isolation.enabled": "false",
    # On local disks the default manager spawns several shell commands for every file rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the default settings without overriding any already set on the session."""
    parallelism = spark.sparkContext.defaultParallelism
    is_local_mode = is_local(spark)
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            parallelism if is_local_mode else max(200, 2 * parallelism)
        )
    }
    for key, value in (
        SQL_SETTINGS | shuffle_settings | (LOCAL_SETTINGS if is_local_mode else {})
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def defaulting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of the block, unless it is already set."""
    was_unset = spark.conf.get(key, None) is None
    if was_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)


def start_session(app_name: str = "riskweir") -> SparkSession:
    """Get or create a configured session; the master and resources come from ``spark-submit``."""
    # Recording the call site of every expression makes plans slower to build.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return configure(builder.appName(app_name).getOrCreate())


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, threads: int = 4
) -> list:
    """Apply ``func`` to each item concurrently, for Spark job chains that underutilise the cluster."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
