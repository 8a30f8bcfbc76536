"""Read labelled training data from the starter table and the feedback directory."""

from pyspark.sql import DataFrame, SparkSession

from riskweir.schemas import DOUBLE, FIELD_TYPES, INT, LABELLED, layout
from riskweir.sources import storage
from riskweir.sources.commits import CommitTable, is_commit_folder

RELABELLED = layout(**FIELD_TYPES, old_label=DOUBLE, label=DOUBLE, hour=INT)


def relabelled_feedback(spark: SparkSession, path: str) -> CommitTable:
    """Return the feedback table that backfills overwrite in full."""
    return CommitTable(spark, path, RELABELLED, partition_by=["hour"])


def read_labelled(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the seven transaction fields and ``label`` from plain, streamed or backfilled Parquet.

    Return an empty DataFrame if ``path`` is None, does not exist or contains no data.
    """
    if path is None:
        return storage.empty_dataframe(spark, LABELLED)
    if is_commit_folder(spark, path):
        return relabelled_feedback(spark, path).read().select(*LABELLED.names)
    return storage.read_if_exists(spark, path, LABELLED).select(*LABELLED.names)
