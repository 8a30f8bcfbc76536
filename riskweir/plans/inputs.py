"""Input DataFrames and model loaders shared across queries."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskweir.models.forest import Forest, iter_forest_batches
from riskweir.models.store import load_live_forest
from riskweir.operators.decisions import decide
from riskweir.operators.scoring import score
from riskweir.session import configure
from riskweir.sources.storage import materialize
from riskweir.sources.tables import read_table, table_path


def saved_models_path(folder: str) -> str:
    """Return the path to the saved forests."""
    return table_path(folder, "forest_nodes")


def load_live_model(spark: SparkSession, folder: str) -> Forest:
    """Load the latest saved forest."""
    return load_live_forest(configure(spark), saved_models_path(folder))


def report_all_models(
    spark: SparkSession,
    folder: str,
    report_fn: Callable[[dict[str, Forest]], DataFrame],
) -> DataFrame:
    """Call ``report_fn`` on each batch of saved forests, keyed by version, and union the results."""
    results: list[DataFrame] = []
    for batch in iter_forest_batches(read_table(spark, folder, "forest_nodes")):
        if results:
            # Materialize the previous result so its query plan doesn't keep its forests in memory.
            results[-1] = materialize(results[-1])
        results.append(report_fn({forest.version: forest for forest in batch}))
    return reduce(DataFrame.union, results)


def scored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions with their rule points and the live model's score."""
    return score(read_table(spark, folder, "txns"), load_live_model(spark, folder))


def decided_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions with rules-only decisions."""
    return decide(read_table(spark, folder, "txns"))


def decided_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions with hybrid decisions from the rules and the live model."""
    return decide(read_table(spark, folder, "txns"), load_live_model(spark, folder))
