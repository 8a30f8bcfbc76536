"""Tests for training forests from aggregated cell counts, the path used for large tables."""

import math
from unittest.mock import patch

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, lit, when

from riskweir.functions.features import derived_features
from riskweir.jobs import experiments
from riskweir.models import forest_training
from riskweir.models.cell_training import candidate_thresholds
from riskweir.models.forest_training import ForestSettings, fit_forest
from riskweir.models.starter import generate_starter_rows
from riskweir.operators.model_reports import evaluate
from riskweir.operators.scoring import filter_scorable
from riskweir.operators.training_sets import with_split
from riskweir.plans import models, streams
from riskweir.schemas import PROBABILITIES
from riskweir.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.samples import transactions


@pytest.fixture(autouse=True)
def only_cells(monkeypatch):
    """Force cell-count training for every table, and fail if the row-level path is used."""
    monkeypatch.setattr(forest_training, "COUNTED_FROM_ROWS", 0)
    monkeypatch.setattr(forest_training, "_in_fixed_order", None)


def test_candidate_thresholds_match_mllib_on_full_dataset(spark, tmp_path):
    amount = when(col("id") % 3 == 0, 400.0).otherwise(col("id") * col("id") % 997)
    df = spark.range(900).select(amount.alias("amount"))
    thresholds = candidate_thresholds(df, "amount", lit(1.0), 8)
    labelled_df = df.withColumn(
        "label", sum((df.amount > t).cast("double") for t in thresholds)
    )
    train_df = VectorAssembler(inputCols=["amount"], outputCol="features").transform(
        labelled_df
    )
    DecisionTreeClassifier(maxBins=8, maxDepth=7).fit(train_df).save(f"{tmp_path}/tree")
    splits = (
        spark.read.parquet(f"{tmp_path}/tree/data").where("leftChild >= 0").collect()
    )
    assert len(thresholds) == 7
    assert (
        sorted(row.split.leftCategoriesOrThreshold[0] for row in splits) == thresholds
    )


def test_bootstrap_samples_individual_rows_and_respects_weights(spark):
    df = transactions(
        spark, *[{"amount": amount} for amount in [9_999.0, 10_000.0] * 200]
    )
    labelled_df = df.withColumn("label", df.amount - 9_998)
    model = fit_forest(labelled_df, weight=labelled_df.label)
    root_counts = model.nodes.to_pandas().query("node_no == 0").class_counts
    for label in (1, 2):
        sample_counts = root_counts.str[label] / label
        assert sample_counts.mean() == pytest.approx(200, rel=0.03)
        assert sample_counts.std() == pytest.approx(math.sqrt(200), rel=0.25)
    assert evaluate(labelled_df, {"new": model}).first().accuracy == 1


def test_fit_learns_high_cardinality_transaction_types(spark):
    df = transactions(
        spark, *[{"transaction_type": f"T{i % 200}"} for i in range(4_100)]
    )
    labelled_df = df.withColumn("label", df.tx_id % 2 * 1.0)
    model = fit_forest(labelled_df, ForestSettings(trees=20))
    assert evaluate(labelled_df, {"new": model}).first().accuracy == 1


def test_exported_pipeline_matches_model_regardless_of_partitioning(
    spark, small_tables, tmp_path
):
    feedback_df = read_table(spark, small_tables, "feedback_txns")
    settings = ForestSettings(8, 7)
    model = fit_forest(feedback_df, settings)
    fit_forest(
        feedback_df.repartition(7, "amount"), settings, export=f"{tmp_path}/pipeline"
    )
    df = filter_scorable(read_table(spark, small_tables, "txns")).withColumns(
        derived_features()
    )
    prob_cols = [
        vector_to_array("probability")[i].alias(p) for i, p in enumerate(PROBABILITIES)
    ]
    mllib_df = (
        PipelineModel.load(f"{tmp_path}/pipeline")
        .transform(df)
        .select("tx_id", *prob_cols)
    )
    assert_same_rows(model.with_probabilities(df).select(*mllib_df.columns), mllib_df)


def test_self_training_reproduces_previous_generation_labels(spark, small_tables):
    tables = [
        read_table(spark, small_tables, name) for name in ("starter_txns", "txns")
    ]
    _, next_generation = experiments.simulate_self_training(
        *tables, generations=1
    ).collect()
    assert min(next_generation.flagged_rows, next_generation.blocked_rows) > 0
    assert next_generation.changed_rows < 0.05 * next_generation.n_rows


def test_window_ml_scores_reflect_risk(spark, medium_tables):
    pdf = models.trained_forest_risk_windows(spark, medium_tables).toArrow().to_pandas()
    assert pdf.ml_score_avg[pdf.map_score_sum == 0].mean() < 15
    assert pdf.ml_score_avg[pdf.map_score_sum >= 50 * pdf.tx_count].mean() > 60


def test_grid_search_fits_folds_concurrently(spark, medium_tables):
    feedback_df = read_table(spark, medium_tables, "feedback_txns")
    (result,) = experiments.grid_search_forest(feedback_df, [20], [5]).collect()
    assert result.n_rows == feedback_df.count() and min(result.fold_f1) >= 0.85


def test_grid_search_prepares_examples_once_per_fold(spark):
    labelled_df = generate_starter_rows(spark, 900)
    with patch.object(
        forest_training, "_examples", wraps=forest_training._examples
    ) as spy:
        results = experiments.grid_search_forest(
            labelled_df, [3], [1, 4], folds=2
        ).collect()
    assert spy.call_count == 2
    split_df = with_split(labelled_df, {0: 0.5, 1: 0.5})
    for result in results:
        baseline = fit_forest(
            split_df.where("split = 0"), ForestSettings(3, result.max_depth)
        )
        metrics = evaluate(split_df.where("split = 1"), {"alone": baseline}).first()
        assert result.fold_f1[1] == metrics.weighted_f1


def test_fit_rejects_weight_and_bin_overrides_for_prepared_examples(spark):
    examples = forest_training.prepare_examples(generate_starter_rows(spark, 20))
    for override in ({"settings": ForestSettings(bins=8)}, {"weight": lit(2.0)}):
        with pytest.raises(ValueError, match="weights and bins"):
            fit_forest(examples, **override)


def test_cold_start_produces_retrained_model(spark, small_tables):
    (cycle,) = streams.cold_start_to_retrain_cycle(spark, small_tables).collect()
    assert cycle.replaced and min(cycle.first_f1, cycle.second_f1) >= 0.85
    assert cycle.feedback_rows == cycle.rows_after_restart
