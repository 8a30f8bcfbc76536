"""Train random forest models and promote them to production."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, when

from riskweir.functions.draws import SEED
from riskweir.functions.features import is_scorable
from riskweir.functions.times import utc_hour
from riskweir.models.forest import Forest
from riskweir.models.forest_training import STANDARD_FOREST, ForestSettings, fit_forest
from riskweir.models.starter import STARTER_ROWS, generate_starter_rows
from riskweir.models.store import MIN_F1, ModelStore, load_live_forest
from riskweir.operators.model_reports import evaluate
from riskweir.operators.scoring import filter_scorable, with_model_score
from riskweir.operators.training_sets import (
    HOLDOUT,
    choose_training_set,
    class_counts,
    with_split,
)
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.sources.labelled import read_labelled, relabelled_feedback
from riskweir.sources.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingReport:
    """A trained forest with its training data summary, validation metrics and promotion status."""

    model: Forest
    source: str
    label_counts: list[int]
    usable_rows: int
    train_rows: int
    validation_rows: int
    confusion: list[int]
    accuracy: float
    weighted_precision: float
    weighted_recall: float
    weighted_f1: float
    promoted: bool


def train_and_promote(
    feedback_df: DataFrame,
    starter_df: DataFrame,
    store: ModelStore,
    settings: ForestSettings = STANDARD_FOREST,
    min_f1: float = MIN_F1,
) -> TrainingReport:
    """Select a dataset, fit a forest on 80% of it, and validate on the remaining 20%.

    The model is promoted only if its weighted F1 passes the ``min_f1`` threshold.
    """
    source, df = _prepare_training_data(feedback_df, starter_df, settings.seed)
    label_counts = class_counts(df)
    log.info("training on %s; rows per label: %s", source, label_counts)
    model = fit_forest(df.filter("split = 'train'"), settings)
    metrics_df = evaluate(df.filter("split = 'validation'"), {model.version: model})
    metrics = (
        metrics_df.drop("model").withColumnRenamed("n_rows", "validation_rows").first()
    )
    promoted = store.offer(model, metrics.weighted_f1, min_f1)
    log.info(
        "model %s: weighted F1 %.4f, live: %s",
        model.version,
        metrics.weighted_f1,
        promoted,
    )
    return TrainingReport(
        model=model,
        source=source,
        label_counts=label_counts,
        usable_rows=sum(label_counts),
        train_rows=sum(label_counts) - metrics.validation_rows,
        promoted=promoted,
        **metrics.asDict(),
    )


def retrain(
    spark: SparkSession,
    feedback_path: str | None,
    starter_path: str,
    models_path: str,
    settings: ForestSettings = STANDARD_FOREST,
    min_f1: float = MIN_F1,
) -> TrainingReport:
    """Run the nightly retraining job. A missing feedback directory is treated as empty."""
    datasets = read_labelled(spark, feedback_path), read_labelled(spark, starter_path)
    return train_and_promote(
        *datasets, ModelStore(spark, models_path), settings, min_f1
    )


def ensure_live_model(
    spark: SparkSession,
    starter_path: str,
    models_path: str,
    settings: ForestSettings = STANDARD_FOREST,
) -> TrainingReport | None:
    """Train on the starter data if no model is live. Otherwise return None without reading it."""
    if ModelStore(spark, models_path).live_version() is not None:
        return None
    return retrain(spark, None, starter_path, models_path, settings)


def train_on_full_dataset(
    spark: SparkSession,
    input_path: str,
    models_path: str,
    settings: ForestSettings = STANDARD_FOREST,
) -> None:
    """Fit a forest on an entire labelled table and publish it without a holdout or F1 check."""
    ModelStore(spark, models_path).publish(
        fit_forest(read_labelled(spark, input_path), settings)
    )


def export_forest(
    spark: SparkSession,
    feedback_path: str | None,
    starter_path: str,
    export_path: str,
    settings: ForestSettings = STANDARD_FOREST,
) -> Forest:
    """Train as in ``retrain`` and save an MLlib pipeline to ``export_path`` with no F1 check."""
    datasets = read_labelled(spark, feedback_path), read_labelled(spark, starter_path)
    _, df = _prepare_training_data(*datasets, settings.seed)
    return fit_forest(df.filter("split = 'train'"), settings, export=export_path)


def write_holdout(
    labelled_df: DataFrame, output_path: str, seed: int = SEED
) -> dict[str, int]:
    """Write labelled rows with the ``split`` used in retraining and return row counts per split."""
    observation = Observation()
    counts = [count_if(col("split") == s).alias(s) for s in HOLDOUT]
    with_split(labelled_df, seed=seed).observe(observation, *counts).write.parquet(
        output_path
    )
    log.info("rows per side: %s", observation.get)
    return observation.get


def build_starter_table(
    spark: SparkSession, output_path: str, rows: int = STARTER_ROWS, seed: int = SEED
) -> None:
    """Generate a starter table and write it to ``output_path``."""
    generate_starter_rows(spark, rows, seed).write.parquet(output_path)


def relabel_feedback(
    spark: SparkSession,
    feedback_path: str,
    models_path: str,
    output_path: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Relabel scorable feedback rows with the live model and overwrite ``output_path``."""
    feedback_df = read_labelled(spark, feedback_path).withColumnRenamed(
        "label", "old_label"
    )
    label = when(is_scorable(), col("pseudo_label")).otherwise(col("old_label"))
    scored_df = with_model_score(
        feedback_df, load_live_forest(spark, models_path), policy
    )
    relabelled_df = scored_df.withColumns(
        {"label": label, "hour": utc_hour("created_at")}
    )
    relabelled_feedback(spark, output_path).replace(relabelled_df, "relabel")


def _prepare_training_data(
    feedback_df: DataFrame, starter_df: DataFrame, seed: int
) -> tuple[str, DataFrame]:
    """Return the selected source's name and its scorable rows, split and materialized for reuse."""
    source, source_df = choose_training_set(feedback_df, starter_df)
    split_df = with_split(filter_scorable(source_df), seed=seed)
    return source, materialize(split_df.drop("currency", "ip_address", "origin"))
