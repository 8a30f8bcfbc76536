"""Utilities for the cluster's shared file system and the temporary work tables stored on it."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskweir.session import defaulting, is_local

# Work table directories to delete when the innermost ``releasing_work_tables`` block exits.
_RELEASED_LATER: ContextVar[list[str]] = ContextVar("released_later")


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark would use."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names_descending(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Yield names matching a glob in descending order, or nothing if ``folder`` is missing."""
    fs, hadoop_path = _locate(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    for entry in reversed(fs.globStatus(hadoop_path) or []):
        yield entry.getPath().getName()


def count_files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under ``path`` and their total size in bytes."""
    fs, hadoop_path = _locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system."""
    fs, hadoop_path = _locate(spark, source)
    if not fs.rename(hadoop_path, _locate(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskweir-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str, keep: bool = False) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. Unless kept, it goes when Spark exits."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/riskweir-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    if not keep:
        fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a work table, which truncates lineage and survives executor loss."""
    spark = rows.sparkSession
    folder = create_work_folder(spark, "table")
    _RELEASED_LATER.get([]).append(folder)
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def releasing_work_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the work tables that this thread created inside the block."""
    folders: list[str] = []
    token = _RELEASED_LATER.set(folders)
    try:
        yield
    finally:
        _RELEASED_LATER.reset(token)
        for folder in folders:
            fs, hadoop_path = _locate(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def building_one_result(spark: SparkSession) -> Iterator[None]:
    """Clean up intermediate work tables after a block that ends by writing its result.

    Inside the block, Spark deletes each job's shuffle files as soon as the job ends, since only
    its output table is read again.
    """
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with releasing_work_tables(spark), defaulting(spark, cleanup_key, "true"):
        yield


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate work tables."""
    with building_one_result(spark):
        result = materialize(build())
        folder = _RELEASED_LATER.get().pop()
    _RELEASED_LATER.get([]).append(folder)
    return result


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)


def read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with ``schema``, returning no rows if the path is missing or empty."""
    if not exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small list of report rows, ignoring keys not in the schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
