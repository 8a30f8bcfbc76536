"""Queries that prepare and profile model training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskweir.jobs.retraining import (
    build_starter_table,
    relabel_feedback,
    write_holdout,
)
from riskweir.models.network import Scaling, network_inputs
from riskweir.operators import model_reports, training_sets
from riskweir.operators.activity import with_recent_counts
from riskweir.operators.projection import alias_columns
from riskweir.operators.scoring import filter_scorable
from riskweir.plans import inputs
from riskweir.session import configure
from riskweir.sources.labelled import read_labelled, relabelled_feedback
from riskweir.sources.storage import create_work_folder
from riskweir.sources.tables import read_table, table_path


def starter_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build a starter table with the same row count as the transactions table."""
    output_path = f"{create_work_folder(spark, 'starter')}/rows"
    build_starter_table(
        spark, output_path, rows=read_table(spark, folder, "txns").count()
    )
    return read_labelled(spark, output_path)


def training_set_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows the next retraining run would use, tagged with their origin."""
    _, training_df = training_sets.choose_training_set(
        *_read_feedback_and_starter(spark, folder)
    )
    return training_df


def class_balance_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute class distributions and balanced class weights for the feedback and starter data."""
    feedback, starter = _read_feedback_and_starter(spark, folder)
    combined_df = training_sets.union_with_origin(feedback=feedback, starter=starter)
    return training_sets.class_balance(combined_df, "origin")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feedback 80/20, deterministically across runs and clusters."""
    output_path = f"{create_work_folder(spark, 'holdout')}/rows"
    write_holdout(read_table(spark, folder, "feedback_txns"), output_path)
    return spark.read.parquet(output_path)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feedback 60/20/20, stratified by class."""
    feedback = read_table(spark, folder, "feedback_txns")
    return training_sets.with_split(feedback, training_sets.THREE_WAY)


def noisy_rule_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Generate rule-based training labels for the transactions, with 5% label noise."""
    labelled_df = training_sets.with_noisy_labels(
        inputs.decided_by_rules(spark, folder)
    )
    return labelled_df.select("tx_id", "rule_label", "label")


def forest_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build forest features for the transactions, with the type index fitted on the feedback."""
    transactions = filter_scorable(read_table(spark, folder, "txns"))
    feedback = read_table(spark, folder, "feedback_txns")
    features_df = training_sets.with_forest_features(transactions, feedback)
    return features_df.select("tx_id", "amount", "tx_type_idx", "dest_external", "hour")


def network_features_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Build neural network features for the transactions, standardised using feedback statistics."""
    # Feedback has no ID column, so use the file row index to distinguish exact duplicates.
    feedback = read_table(spark, folder, "feedback_txns").select(
        "*", col("_metadata.row_index")
    )
    scaler = Scaling.fit(
        with_recent_counts(filter_scorable(feedback), identity=["row_index"])
    )
    scaler.save(spark, f"{create_work_folder(spark, 'network')}/scaling")
    transactions = with_recent_counts(
        filter_scorable(read_table(spark, folder, "txns"))
    )
    return transactions.select(
        "tx_id", *alias_columns(network_inputs()), *alias_columns(scaler.standardised())
    )


def feedback_relabel_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel the feedback with the live model, write it to a new folder and return the result."""
    output_path = create_work_folder(spark, "feedback")
    feedback_path = table_path(folder, "feedback_txns")
    relabel_feedback(
        configure(spark), feedback_path, inputs.saved_models_path(folder), output_path
    )
    return relabelled_feedback(spark, output_path).read()


def rule_combination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each combination of rules triggered in the feedback and its label distribution."""
    return model_reports.rule_combinations(read_table(spark, folder, "feedback_txns"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the daily drift of each transaction feature against the starter data."""
    transactions = read_table(spark, folder, "txns")
    starter = read_table(spark, folder, "starter_txns")
    return model_reports.feature_drift(transactions, starter)


def _read_feedback_and_starter(spark: SparkSession, folder: str) -> list[DataFrame]:
    paths = table_path(folder, "feedback_txns"), table_path(folder, "starter_txns")
    return [read_labelled(configure(spark), path) for path in paths]
