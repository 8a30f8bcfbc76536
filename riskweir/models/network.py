"""Neural network classifier: an MLlib multilayer perceptron over five standardised features."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    stddev_samp,
    when,
)

from riskweir.functions.draws import SEED, KeyedRandom
from riskweir.functions.features import derived_features, type_code
from riskweir.models.forest_training import new_version
from riskweir.operators.training_sets import class_counts, class_weight
from riskweir.schemas import DOUBLE, LABELS, PROBABILITIES, TEXT, layout
from riskweir.sources import storage

_SCALING_SCHEMA = layout(feature=TEXT, mean=DOUBLE, deviation=DOUBLE)


def network_inputs() -> dict[str, Column]:
    """Return the five feature columns, in order, for scorable rows with a ``recent_tx_count``."""
    return {
        "amount": col("amount"),
        "type_code": type_code(),
        **derived_features(),
        "recent_tx_count": col("recent_tx_count"),
    }


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and sample standard deviation. A zero deviation scales its feature to 0."""

    moments: dict[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaling":
        """Compute the scaling statistics from training data."""
        aggregates = [
            array(avg(x), when(F.min(x) < F.max(x), stddev_samp(x))).alias(name)
            for name, x in network_inputs().items()
        ]
        stats = df.agg(*aggregates).first().asDict()
        return cls(
            {
                name: (mean, stddev) if stddev and math.isfinite(stddev) else (0.0, 0.0)
                for name, (mean, stddev) in stats.items()
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        """Load the scaling statistics written by ``save``."""
        rows = (
            spark.read.schema(_SCALING_SCHEMA).parquet(path).take(len(network_inputs()))
        )
        return cls({name: (mean, stddev) for name, mean, stddev in rows})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling statistics as Parquet, one row per feature."""
        rows = [
            dict(zip(_SCALING_SCHEMA.names, (name, *stats)))
            for name, stats in self.moments.items()
        ]
        storage.create_local_dataframe(spark, rows, _SCALING_SCHEMA).coalesce(
            1
        ).write.parquet(path)

    def standardised(self) -> dict[str, Column]:
        """Return each feature's z-score, keyed by ``z_<name>``."""
        z_scores = {}
        for name, value in network_inputs().items():
            mean, stddev = self.moments[name]
            z_scores[f"z_{name}"] = (value - mean) / stddev if stddev else lit(0.0)
        return z_scores

    def vector(self) -> Column:
        """Return the standardised feature vector."""
        return array_to_vector(array(*self.standardised().values()))


@dataclass(frozen=True)
class Network:
    """A fitted multilayer perceptron and its feature scaling."""

    version: str
    scaling: Scaling
    perceptron: MultilayerPerceptronClassificationModel

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: str) -> "Network":
        """Load a network written by ``save``."""
        perceptron = MultilayerPerceptronClassificationModel.load(f"{path}/perceptron")
        return cls(version, Scaling.load(spark, f"{path}/scaling"), perceptron)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model weights and scaling statistics under ``path``."""
        self.perceptron.save(f"{path}/perceptron")
        self.scaling.save(spark, f"{path}/scaling")

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add the three class probabilities to scorable rows that have a ``recent_tx_count``."""
        scored_df = self.perceptron.transform(
            rows.withColumn("_features", self.scaling.vector())
        )
        probabilities_df = scored_df.withColumn(
            "_shares", vector_to_array("_probability")
        )
        columns = [
            col("_shares")[label].alias(name)
            for label, name in enumerate(PROBABILITIES)
        ]
        return probabilities_df.select(*rows.columns, *columns)


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Each L-BFGS iteration is a full pass over its data. Early iterations need only an approximate
    gradient, so they run on a sample of about ``warm_up_rows`` rows. Training then continues on the
    full dataset for ``steps`` iterations.
    """

    hidden_layers: tuple[int, ...] = (32, 16)
    warm_up_rows: int = 6_000
    warm_up_steps: int = 60
    steps: int = 8
    seed: int = SEED


STANDARD_NETWORK = NetworkSettings()


def fit_network(
    labelled: DataFrame, settings: NetworkSettings = STANDARD_NETWORK
) -> Network:
    """Fit a class-balanced network on rows with ``tx_id``, ``recent_tx_count`` and ``label``.

    MLlib's perceptron does not support sample weights, so minority classes are oversampled instead.
    """
    counts = class_counts(labelled)
    if not sum(counts):
        raise ValueError("there are no rows to train on")
    scaling = Scaling.fit(labelled)
    rng = KeyedRandom(["tx_id"], settings.seed)
    balanced_size = max(counts) * sum(count > 0 for count in counts)
    repeats = floor(
        class_weight(counts) * (balanced_size / sum(counts)) + rng.uniform("repeats")
    )
    copy_no = explode(sequence(lit(1), greatest(repeats, lit(1))))
    train_df = labelled.withColumn("copy_no", copy_no).withColumn(
        "_features", scaling.vector()
    )
    rand = KeyedRandom(["tx_id", "copy_no"], settings.seed).uniform("warm up")
    sample_df = train_df.filter(
        rand < settings.warm_up_rows / balanced_size
    ).repartition(4, "tx_id")
    classifier = MultilayerPerceptronClassifier(
        layers=[len(scaling.moments), *settings.hidden_layers, len(LABELS)],
        seed=settings.seed,
        featuresCol="_features",
        probabilityCol="_probability",
        predictionCol="_prediction",
        rawPredictionCol="",
    )
    warm_up = classifier.setMaxIter(settings.warm_up_steps).fit(sample_df)
    model = (
        classifier.setMaxIter(settings.steps)
        .setInitialWeights(warm_up.weights)
        .fit(train_df)
    )
    return Network(new_version(), scaling, model)
