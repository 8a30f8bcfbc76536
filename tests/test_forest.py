"""Tests for random forest scoring, training and persistence."""

import math
from unittest.mock import MagicMock

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod

from riskweir.cli import QUERIES
from riskweir.functions.features import dest_external
from riskweir.functions.times import utc_hour
from riskweir.jobs import retraining
from riskweir.models import forest
from riskweir.models.forest import FEATURES, load_forests
from riskweir.models.forest_training import ForestSettings, fit_forest
from riskweir.models.store import ModelStore, find_model, load_live_forest
from riskweir.operators.model_reports import evaluate, feature_importance
from riskweir.operators.scoring import score
from riskweir.operators.training_sets import with_forest_features
from riskweir.schemas import FOREST_NODE, PROBABILITIES
from riskweir.sources.labelled import read_labelled
from riskweir.sources.storage import create_local_dataframe
from riskweir.sources.tables import read_table, table_path
from tests import samples
from tests.comparison import assert_same_rows
from tests.samples import transactions

SMALL_FOREST_SETTINGS = ForestSettings(trees=5, depth=4)
SINGLE_TREE_SETTINGS = ForestSettings(trees=1)


def sample_forest(spark, version, **kwargs):
    return load_forests(
        create_local_dataframe(spark, samples.forest(version, **kwargs), FOREST_NODE)
    )[0]


def shares(model, df):
    return (
        model.with_probabilities(df).orderBy("tx_id").select(*PROBABILITIES).collect()
    )


def test_probabilities_match_hand_computed_values(spark):
    large_transfer = {"amount": 5_000.01, "transaction_type": "TRANSFER"}
    df = transactions(
        spark, {"amount": 5_000.0, "transaction_type": None}, large_transfer
    )
    assert shares(sample_forest(spark, "v"), df) == [
        (7 / 8, 1 / 8, 0),
        (0, 5 / 16, 11 / 16),
    ]
    assert shares(sample_forest(spark, "v", classes=2), df)[1] == (0, 1, 0)


@pytest.mark.parametrize("max_cells", [0, 1_000])
def test_feature_contributions_match_hand_computed_values(
    spark, monkeypatch, max_cells
):
    monkeypatch.setattr(forest, "MAX_CELLS", max_cells)
    large = {"amount": 5_000.01, "transaction_type": "TRANSFER"}
    df = transactions(spark, {"amount": 5_000.0, "transaction_type": None}, large)
    contributions_df = sample_forest(spark, "v").with_score_parts(df).orderBy("tx_id")
    # The root nodes score 37.5 and 50. Averaged over two trees, each feature contributes half
    # of the score change at the one split that uses it.
    small, large = map(tuple, contributions_df.drop(*df.columns).collect())
    assert small == pytest.approx(
        (43.75, (12.5 - 37.5) / 2, (12.5 - 50) / 2, 0, (0 - 12.5) / 2)
    )
    assert large == pytest.approx(
        (43.75, (93.75 - 37.5) / 2, (68.75 - 50) / 2, 6.25 / 2, 0)
    )


def test_contributions_sum_to_saved_model_score(spark, small_tables):
    for _, ml_score, *terms in QUERIES["forest_score_explanations"](
        spark, small_tables
    ).collect():
        assert sum(terms) == pytest.approx(ml_score, abs=1e-9)


@pytest.mark.parametrize(
    "name", ["model_evaluation", "model_publication", "model_change_impact"]
)
def test_versions_are_batched_when_node_limit_is_exceeded(
    spark, odd_tables, monkeypatch, name
):
    unbatched_result = QUERIES[name](spark, odd_tables).toArrow()
    monkeypatch.setattr(forest, "MAX_NODES", 25)
    batches = forest.iter_forest_batches(read_table(spark, odd_tables, "forest_nodes"))
    assert list(map(len, batches)) == [2, 1]
    assert_same_rows(QUERIES[name](spark, odd_tables), unbatched_result)


def test_tree_traversal_matches_cell_table_lookup(spark, small_tables, monkeypatch):
    df = read_table(spark, small_tables, "txns")
    model = load_live_forest(spark, table_path(small_tables, "forest_nodes"))
    lookup_result = score(df, model).toArrow()
    monkeypatch.setattr(forest, "MAX_CELLS", 0)
    assert_same_rows(score(df, model), lookup_result)
    assert model.with_probabilities(df).agg(count("p_approved")).first()[0] >= len(
        lookup_result
    )


def test_imported_pipeline_matches_mllib(spark, medium_tables, tmp_path):
    def read_with_features(name):
        df = read_table(spark, medium_tables, name).dropna(
            subset=["amount", "created_at"]
        )
        return df.withColumns(
            {"external": dest_external(), "hour": utc_hour("created_at")}
        )

    stages = [
        StringIndexer(
            inputCol="transaction_type", outputCol="type", handleInvalid="keep"
        ),
        VectorAssembler(
            inputCols=["amount", "type", "external", "hour"], outputCol="features"
        ),
        RandomForestClassifier(numTrees=8, maxDepth=7, seed=1),
    ]
    train_df = read_with_features("feedback_txns")
    test_df = read_with_features("txns")
    pipeline = Pipeline(stages=stages).fit(train_df)
    pipeline.save(f"{tmp_path}/pipeline")
    model = find_model(spark, f"{tmp_path}/pipeline")

    prob_cols = [
        vector_to_array("probability")[i].alias(p) for i, p in enumerate(PROBABILITIES)
    ]
    expected_df = pipeline.transform(test_df).select("tx_id", *prob_cols)
    assert_same_rows(
        model.with_probabilities(test_df).select(*expected_df.columns), expected_df
    )

    metrics = evaluate(train_df, {"imported": model}).first()
    for metric, mllib_metric in (
        ("weighted_f1", "f1"),
        ("weighted_precision", "weightedPrecision"),
    ):
        evaluator = MulticlassClassificationEvaluator(metricName=mllib_metric)
        assert metrics[metric] == pytest.approx(
            evaluator.evaluate(pipeline.transform(train_df))
        )

    importance = (
        feature_importance(model.node_table(spark), FEATURES).drop("rank_no").collect()
    )
    mllib_importance = dict(zip(FEATURES, pipeline.stages[2].featureImportances))
    assert dict(importance) == pytest.approx(mllib_importance)


def test_fit_is_independent_of_partitioning(spark, small_tables):
    train_df = read_table(spark, small_tables, "feedback_txns")
    first, second = (
        fit_forest(df, SMALL_FOREST_SETTINGS)
        for df in (train_df, train_df.repartition(7, "amount"))
    )
    assert sorted(map(str, first.nodes.to_pylist())) == sorted(
        map(str, second.nodes.to_pylist())
    )


def test_fit_learns_null_transaction_types_and_respects_weights(spark):
    df = transactions(
        spark, *[{"transaction_type": tx_type} for tx_type in [None, "PAYMENT"] * 20]
    )
    type_model = fit_forest(
        df.withColumn("label", 2 - 2.0 * (df.tx_id % 2)), SINGLE_TREE_SETTINGS
    )
    assert shares(type_model, df)[:2] == [(0, 0, 1), (1, 0, 0)]
    imbalanced_df = df.withColumn("label", (df.tx_id < 8).cast("double"))
    assert (
        shares(
            fit_forest(
                imbalanced_df,
                SMALL_FOREST_SETTINGS,
                weight=imbalanced_df.label * 99 + 1,
            ),
            df,
        )[0].p_flagged
        > 0.5
    )


def test_fit_separates_adjacent_amounts(spark):
    df = transactions(
        spark, *[{"amount": amount} for amount in [9_999.0, 10_000.0] * 50]
    )
    labelled_df = df.withColumn("label", df.amount - 9_998)
    assert (
        evaluate(labelled_df, {"new": fit_forest(labelled_df, SMALL_FOREST_SETTINGS)})
        .first()
        .accuracy
        == 1
    )


def test_fit_learns_high_cardinality_transaction_types_with_consistent_index(
    spark, tmp_path
):
    df = transactions(
        spark, *[{"transaction_type": f"T{i % 200}"} for i in range(4_100)]
    )
    labelled_df = df.withColumn("label", df.tx_id % 2 * 1.0)
    model = fit_forest(
        labelled_df, ForestSettings(trees=20), export=f"{tmp_path}/pipeline"
    )
    assert evaluate(labelled_df, {"new": model}).first().accuracy == 1
    indexed_df = PipelineModel.load(f"{tmp_path}/pipeline").stages[0].transform(df)
    columns = "tx_id", "tx_type_idx"
    assert_same_rows(
        indexed_df.select(*columns), with_forest_features(df, df).select(*columns)
    )


def test_fit_on_single_row_produces_no_splits(spark):
    model = fit_forest(
        transactions(spark, {}).withColumn("label", lit(1.0)), SMALL_FOREST_SETTINGS
    )
    assert shares(model, transactions(spark, {"amount": 1e9})) == [(0, 1, 0)]
    importance = feature_importance(model.node_table(spark), FEATURES).collect()
    assert importance == [
        (name, 0, rank) for rank, name in enumerate(sorted(FEATURES), 1)
    ]


def test_fit_handles_infinite_amounts(spark):
    df = transactions(
        spark, *[{"amount": amount} for amount in [-math.inf, math.inf] * 20]
    )
    model = fit_forest(df.withColumn("label", df.tx_id % 2 * 2.0), SINGLE_TREE_SETTINGS)
    assert shares(model, df)[:2] == [(1, 0, 0), (0, 0, 1)]


@pytest.mark.parametrize(
    "fault", [{"amount": None}, {"amount": math.nan}, {"created_at": None}]
)
def test_fit_raises_on_invalid_rows(spark, fault):
    with pytest.raises(ValueError, match="1 row"):
        fit_forest(transactions(spark, {}, fault).withColumn("label", lit(0.0)))


def test_store_enforces_quality_gate_and_supports_rollback(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    assert not store.offer(sample_forest(spark, "v1"), 0.6999)
    assert store.load() is None and not list(tmp_path.iterdir())
    assert store.offer(sample_forest(spark, "v2"), 0.99)
    assert store.offer(sample_forest(spark, "v3"), 0.7)
    with pytest.raises(OSError):
        store.publish(MagicMock(version="v4", **{"save.side_effect": OSError}))
    assert load_live_forest(spark, store.path).version == "v3"
    store.publish(store.load("v2"))
    assert (store.versions(), store.load().version) == (["v2", "v3", "v2"], "v2")


def test_retrain_falls_back_to_starter_and_enforces_quality_gate(
    spark, small_tables, tmp_path
):
    starter_path = table_path(small_tables, "starter_txns")
    store = ModelStore(spark, f"{tmp_path}/store")
    first = retraining.retrain(
        spark, f"{tmp_path}/missing", starter_path, store.path, SMALL_FOREST_SETTINGS
    )
    assert first.promoted and (first.source, first.label_counts) == (
        "starter",
        [7000, 2000, 1000],
    )

    noise = pmod(F.hash("created_at"), lit(3)).cast("double")
    read_labelled(spark, starter_path).withColumn("label", noise).write.parquet(
        f"{tmp_path}/noise"
    )
    second = retraining.retrain(
        spark, f"{tmp_path}/noise", starter_path, store.path, SMALL_FOREST_SETTINGS
    )
    assert (second.source, second.promoted) == ("feedback", False)
    assert store.versions() == [first.model.version]
    assert (
        retraining.ensure_live_model(spark, "unreadable://starter", store.path) is None
    )


def test_relabel_overwrites_output_on_rerun(spark, odd_tables, saved_forests, tmp_path):
    feedback_path = table_path(odd_tables, "feedback_txns")
    for source_path in (feedback_path, feedback_path, str(tmp_path)):
        retraining.relabel_feedback(spark, source_path, saved_forests, str(tmp_path))
        assert (
            read_labelled(spark, str(tmp_path)).count()
            == read_labelled(spark, feedback_path).count()
        )
