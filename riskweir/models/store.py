"""Versioned model storage with a single live model."""

import logging

from pyspark.sql import SparkSession

from riskweir.models.forest import Forest, load_forests
from riskweir.models.forest_training import import_pipeline
from riskweir.models.network import Network
from riskweir.schemas import FOREST_NODE
from riskweir.sources import storage
from riskweir.sources.commits import CommitFolder, is_commit_folder

log = logging.getLogger(__name__)

# Minimum weighted F1 required to publish a model.
MIN_F1 = 0.70


class ModelStore:
    """A store of immutable model versions. The most recently committed version is live."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._folder = CommitFolder(spark, path)

    def versions(self) -> list[str]:
        """Return the versions in publication order, oldest first."""
        return [commit.label for commit in self._folder.commits()][::-1]

    def live_version(self) -> str | None:
        """Return the version used for scoring, or None if the store is empty."""
        return self._folder.last_label()

    def publish(self, model: Forest | Network) -> None:
        """Save a model and then make it live. Publishing an earlier version rolls back to it."""
        with self._folder.commit(model.version) as path:
            model.save(self.spark, path)

    def offer(
        self, model: Forest | Network, weighted_f1: float, min_f1: float = MIN_F1
    ) -> bool:
        """Publish a model if it passes the quality gate. It is not compared with the live model."""
        meets_threshold = weighted_f1 >= min_f1
        if meets_threshold:
            self.publish(model)
        return meets_threshold

    def load(self, version: str | None = None) -> Forest | Network | None:
        """Load the given version, defaulting to the live model. Return None if not found."""
        for commit in self._folder.commits():
            if version in (None, commit.label):
                if storage.exists(self.spark, f"{commit.path}/perceptron"):
                    return Network.load(self.spark, commit.path, commit.label)
                return _load_latest_forest(self.spark, commit.path)
        return None


def find_model(spark: SparkSession, path: str | None) -> Forest | Network | None:
    """Load the live model from a store, node table or MLlib pipeline. Return None if not found."""
    if path is None or not storage.exists(spark, path):
        log.info("there is no model at %s", path)
        return None
    if is_commit_folder(spark, path):
        return ModelStore(spark, path).load()
    if storage.exists(spark, f"{path}/stages"):
        return import_pipeline(spark, path)
    return _load_latest_forest(spark, path)


def load_live_forest(spark: SparkSession, path: str) -> Forest:
    """Load the live forest, for jobs that score transactions without user history."""
    model = find_model(spark, path)
    if not isinstance(model, Forest):
        raise ValueError(f"there is no live forest at {path}")
    return model


def _load_latest_forest(spark: SparkSession, path: str) -> Forest | None:
    return next(
        iter(load_forests(spark.read.schema(FOREST_NODE).parquet(path), newest=1)), None
    )
