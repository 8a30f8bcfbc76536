"""The service's input tables, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from riskweir import schemas
from riskweir.session import configure
from riskweir.sources.storage import count_files_and_bytes

TABLES = {
    "txns": schemas.TRANSACTION,
    "topic_messages": schemas.MESSAGE,
    "api_requests": schemas.REQUEST,
    "uploads": schemas.UPLOAD,
    "feedback_txns": schemas.LABELLED,
    "starter_txns": schemas.LABELLED,
    "forest_nodes": schemas.FOREST_NODE,
}

# Minimum input size that justifies a task, and the size above which a file has several row groups.
TASK_BYTES = 128 * 2**10
ROW_GROUP_BYTES = 128 * 2**20


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return configure(spark).read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream, for jobs that do not depend on file order."""
    # The streaming file source accepts a single file only if the path is a glob pattern.
    pattern = table_path(folder, f"[{name[0]}]{name[1:]}")
    return configure(spark).readStream.schema(TABLES[name]).parquet(pattern)


def read_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to parse or format, repartitioning it if small."""
    return repartition_if_small(
        read_table(spark, folder, name), table_path(folder, name)
    )


def stream_for_parsing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a table whose rows are expensive to parse, repartitioning it if small."""
    return repartition_if_small(
        stream_table(spark, folder, name), table_path(folder, name)
    )


def repartition_if_small(table: DataFrame, path: str) -> DataFrame:
    """Repartition by the first column when scanning a few small files would leave cores idle.

    A scan cannot split a row group. Tables with enough row groups are returned unchanged.
    """
    spark = table.sparkSession
    num_files, total_bytes = count_files_and_bytes(spark, path)
    num_tasks = min(spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES)
    needs_repartition = max(num_files, total_bytes // ROW_GROUP_BYTES) < num_tasks
    return (
        table.repartition(num_tasks, table.columns[0]) if needs_repartition else table
    )
