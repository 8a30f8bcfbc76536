"""Queries that train, evaluate and publish models."""

from datetime import UTC, datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when, zeroifnull
from pyspark.sql.types import ArrayType

from riskweir.functions.features import derived_features
from riskweir.functions.rules import model_score
from riskweir.jobs import experiments, retraining
from riskweir.jobs.network_training import train_network
from riskweir.models.forest import FEATURES, iter_forest_batches
from riskweir.models.forest_training import fit_forest
from riskweir.models.store import ModelStore, load_live_forest
from riskweir.operators import model_reports
from riskweir.operators.decisions import with_verdict
from riskweir.operators.scoring import filter_scorable, score, with_model_score
from riskweir.operators.training_sets import class_counts, class_weight, with_split
from riskweir.operators.windows import user_windows
from riskweir.plans import inputs
from riskweir.schemas import (
    DOUBLE,
    FLAG,
    INT,
    LABELLED,
    LONG,
    PROBABILITIES,
    TEXT,
    DECISION_COLUMNS,
    layout,
)
from riskweir.session import configure
from riskweir.sources.audit import AuditTable, to_audit_rows
from riskweir.sources.storage import create_local_dataframe, create_work_folder
from riskweir.sources.tables import read_table, table_path

# Default cutoff dates for out-of-time evaluation and backtesting.
TEST_FROM = datetime(2025, 3, 17, tzinfo=UTC)
PAST_RETRAININGS = tuple(datetime(2025, 3, day, 2, tzinfo=UTC) for day in (3, 10, 17))

_QUALITY = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
_RETRAINING = layout(
    source=TEXT,
    usable_rows=LONG,
    train_rows=LONG,
    validation_rows=LONG,
    confusion=ArrayType(LONG),
    **dict.fromkeys(_QUALITY, DOUBLE),
    promoted=FLAG,
)
_START = layout(
    start_no=INT, trained=FLAG, input_rows=LONG, weighted_f1=DOUBLE, live_version=TEXT
)
_OFFER = layout(
    model_version=TEXT,
    weighted_f1=DOUBLE,
    promoted=FLAG,
    live_version=TEXT,
    live_nodes=LONG,
    stored_versions=INT,
)


def model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each saved model's accuracy and weighted precision, recall and F1 on the feedback."""
    return _evaluate_saved_models(spark, folder).select(
        "model_version", "n_rows", *_QUALITY
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-class confusion counts and metrics for each saved model."""
    return model_reports.per_class_report(
        _evaluate_saved_models(spark, folder), "model_version"
    )


def score_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the live model's precision and recall on the feedback at each score threshold."""
    scored_df = with_model_score(
        _read_scorable_feedback(spark, folder), inputs.load_live_model(spark, folder)
    )
    return model_reports.threshold_sweep(scored_df)


def model_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Submit saved models for promotion to a new store and report its state after each attempt."""
    store = _create_model_store(spark)
    feedback_df = _read_scorable_feedback(spark, folder)
    attempts = []
    for batch in iter_forest_batches(read_table(spark, folder, "forest_nodes")):
        models = {forest.version: forest for forest in batch}
        for metrics in model_reports.evaluate(feedback_df, models).collect():
            promoted = store.offer(models[metrics.model], metrics.weighted_f1)
            live_model = store.load()
            attempts.append(
                {
                    "model_version": metrics.model,
                    "weighted_f1": metrics.weighted_f1,
                    "promoted": promoted,
                    "live_version": store.live_version(),
                    "live_nodes": len(live_model.nodes) if live_model else None,
                    "stored_versions": len(store.versions()),
                }
            )
    return create_local_dataframe(spark, attempts, _OFFER)


def nightly_retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly retraining job and return its report."""
    report = retraining.retrain(
        spark, *_training_paths(folder), _create_model_store(spark).path
    )
    return create_local_dataframe(spark, [vars(report)], _RETRAINING)


def first_start_training(spark: SparkSession, folder: str) -> DataFrame:
    """Run startup twice against an initially empty store. Only the first run should train."""
    store = _create_model_store(spark)
    starter_path = table_path(folder, "starter_txns")
    runs = []
    for start_no in (1, 2):
        report = retraining.ensure_live_model(spark, starter_path, store.path)
        runs.append(
            {
                "start_no": start_no,
                "trained": report is not None,
                "input_rows": (
                    read_table(spark, folder, "starter_txns").count() if report else 0
                ),
                "weighted_f1": report.weighted_f1 if report else None,
                "live_version": store.live_version(),
            }
        )
    return create_local_dataframe(spark, runs, _START)


def one_shot_forest_training(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on all feedback, save and reload the model, then score the same rows."""
    store = _create_model_store(spark)
    retraining.train_on_full_dataset(
        spark, table_path(folder, "feedback_txns"), store.path
    )
    scored_df = with_model_score(
        read_table(spark, folder, "feedback_txns"), store.load()
    )
    return scored_df.select(*LABELLED.names, *PROBABILITIES, "prediction")


def forest_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on 80% of the feedback and score all of it for holdout error analysis."""
    feedback_df = with_split(_read_scorable_feedback(spark, folder))
    scored_df = with_model_score(
        feedback_df, fit_forest(feedback_df.filter("split = 'train'"))
    )
    return scored_df.select(
        *feedback_df.columns, *PROBABILITIES, "prediction", "ml_score"
    )


def weighted_forest_training(
    spark: SparkSession, folder: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Fit with inverse class weights on feedback before ``test_from``, then score all feedback."""
    feedback_df = _read_scorable_feedback(spark, folder)
    is_training = col("created_at") < test_from
    weight = class_weight(class_counts(feedback_df.filter(is_training)))
    model = fit_forest(feedback_df.filter(is_training), weight=weight)
    _create_model_store(spark).publish(model)
    return with_model_score(feedback_df, model).select(
        *LABELLED.names,
        when(is_training, "train").otherwise("test").alias("split"),
        when(is_training, weight).alias("weight"),
        "prediction",
    )


def forest_parameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run a grid search over tree count and depth with three-fold cross-validation."""
    return experiments.grid_search_forest(read_table(spark, folder, "feedback_txns"))


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return ranked feature importances for a forest fitted on all feedback."""
    feedback_df = _read_scorable_feedback(spark, folder)
    importance_df = model_reports.feature_importance(
        fit_forest(feedback_df).node_table(spark), FEATURES
    )
    row_count = lit(feedback_df.count()).cast("long").alias("n_rows")
    return importance_df.select("feature", row_count, "importance", "rank_no")


def retrain_backtest(
    spark: SparkSession, folder: str, cutoffs: tuple[datetime, ...] = PAST_RETRAININGS
) -> DataFrame:
    """Retrain at each historical cutoff and evaluate the model on the following week."""
    feedback_df = read_table(spark, folder, "feedback_txns")
    return experiments.backtest(
        feedback_df, read_table(spark, folder, "starter_txns"), cutoffs
    )


def self_training_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure class drift or collapse when each model trains on its predecessor's pseudo-labels."""
    starter_df = read_table(spark, folder, "starter_txns")
    return experiments.simulate_self_training(
        starter_df, read_table(spark, folder, "txns")
    )


def trained_forest_risk_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all user risk windows with a retrained forest, regardless of its F1 score."""
    store = _create_model_store(spark)
    retraining.retrain(spark, *_training_paths(folder), store.path, min_f1=0.0)
    return user_windows(score(read_table(spark, folder, "txns"), store.load()))


def forest_model_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export a retrained forest and score transactions with both MLlib and the scoring job."""
    store = _create_model_store(spark)
    export_path = f"{create_work_folder(spark, 'export')}/pipeline"
    retraining.export_forest(spark, *_training_paths(folder), export_path)
    store.publish(load_live_forest(spark, export_path))
    scored_df = score(read_table(spark, folder, "txns"), store.load())
    features_df = scored_df.withColumns(derived_features()).select(
        "tx_id", *FEATURES, "ml_score"
    )
    probabilities = vector_to_array("probability")
    probability_columns = {
        name: zeroifnull(get(probabilities, i)) for i, name in enumerate(PROBABILITIES)
    }
    predictions_df = (
        PipelineModel.load(export_path)
        .transform(features_df)
        .withColumns(probability_columns)
    )
    exported_score = model_score().alias("exported_score")
    return predictions_df.select("tx_id", *PROBABILITIES, exported_score, "ml_score")


def network_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train and evaluate the neural network, and return its prediction for each transaction."""
    transactions_df = read_table(spark, folder, "txns")
    work_dir = create_work_folder(spark, "network")
    training_result = train_network(
        transactions_df, f"{work_dir}/models", report=f"{work_dir}/report"
    )
    return with_model_score(training_result.rows, training_result.model).select(
        "tx_id", "rule_label", "label", "split", *PROBABILITIES, "prediction"
    )


def network_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Train a neural network and return its per-class metrics on the test split."""
    return train_network(
        read_table(spark, folder, "txns"), _create_model_store(spark).path
    ).report()


def network_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and audit transaction decisions using the rules and a newly trained network."""
    store = _create_model_store(spark)
    audit_table = AuditTable(spark, create_work_folder(spark, "audit"))
    transactions_df = train_network(read_table(spark, folder, "txns"), store.path).rows
    audit_table.add(
        to_audit_rows(with_verdict(transactions_df, store.load())), "delivery"
    )
    return audit_table.read().select("tx_id", *DECISION_COLUMNS)


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(configure(spark), create_work_folder(spark, "models"))


def _training_paths(folder: str) -> tuple[str, str]:
    return table_path(folder, "feedback_txns"), table_path(folder, "starter_txns")


def _read_scorable_feedback(spark: SparkSession, folder: str) -> DataFrame:
    return filter_scorable(read_table(spark, folder, "feedback_txns"))


def _evaluate_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    evaluate = partial(model_reports.evaluate, _read_scorable_feedback(spark, folder))
    metrics_df = inputs.report_all_models(spark, folder, evaluate)
    return metrics_df.withColumnRenamed("model", "model_version")
