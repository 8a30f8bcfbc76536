"""Tests for the training queries, covering holdout metrics and output invariants."""

from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from riskweir.jobs import experiments
from riskweir.plans import decisions_sql, models, streams, windows_sql
from riskweir.plans.streams_sql import STREAM_FEEDBACK_SINK
from riskweir.schemas import LABELLED, PROBABILITIES, STATUSES
from riskweir.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.samples import as_dicts, read_rows


def f1_from_confusion_matrix(confusion) -> float:
    counts = np.reshape(confusion, (3, 3))
    support = counts.sum(axis=1)
    predicted = counts.sum(axis=0)
    return np.average(
        2 * counts.diagonal() / np.maximum(support + predicted, 1), weights=support
    )


def f1_from_predictions(pdf: pd.DataFrame) -> float:
    return f1_from_confusion_matrix(
        np.bincount((3 * pdf.label + pdf.prediction).astype(int), minlength=9)
    )


def assert_prediction_is_argmax(pdf: pd.DataFrame) -> None:
    probabilities = pdf[list(PROBABILITIES)].to_numpy()
    assert (probabilities >= 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == pdf.prediction).all()


@pytest.fixture(scope="module")
def feedback(medium_tables) -> pd.DataFrame:
    return pd.DataFrame(read_rows(medium_tables, "feedback_txns"))


def test_nightly_retrain(spark, medium_tables, feedback):
    (report,) = models.nightly_retrain(spark, medium_tables).collect()
    assert (report.source, report.usable_rows, report.promoted) == (
        "feedback",
        len(feedback),
        True,
    )
    assert (
        report.validation_rows
        == sum(report.confusion)
        == len(feedback) - report.train_rows
    )
    assert report.train_rows / len(feedback) == pytest.approx(
        0.8, abs=2 / len(feedback) ** 0.5
    )
    assert (
        0.85
        <= report.weighted_f1
        == pytest.approx(f1_from_confusion_matrix(report.confusion))
    )


def test_trains_only_on_first_start(spark, small_tables):
    first_run, second_run = models.first_start_training(spark, small_tables).collect()
    assert (
        first_run.trained and first_run.weighted_f1 >= 0.85 and first_run.live_version
    )
    assert first_run.input_rows == len(read_rows(small_tables, "starter_txns"))
    assert second_run == (2, False, 0, None, first_run.live_version)


def test_one_shot_training(spark, small_tables):
    predictions = models.one_shot_forest_training(spark, small_tables).toArrow()
    input_df = read_table(spark, small_tables, "feedback_txns")
    assert_same_rows(predictions.select(LABELLED.names), input_df)
    assert_prediction_is_argmax(predictions.to_pandas())
    assert f1_from_predictions(predictions.to_pandas()) >= 0.85


def test_holdout_predictions(spark, medium_tables, feedback):
    pdf = models.forest_holdout_predictions(spark, medium_tables).toArrow().to_pandas()
    assert_prediction_is_argmax(pdf)
    assert (
        len(pdf) == len(feedback)
        and f1_from_predictions(pdf[pdf.split == "validation"]) >= 0.88
    )
    assert np.allclose(pdf.ml_score, 50 * pdf.p_flagged + 100 * pdf.p_blocked)


def test_weighted_training(spark, medium_tables):
    pdf = models.weighted_forest_training(spark, medium_tables).toArrow().to_pandas()
    train_pdf = pdf[pdf.split == "train"]
    test_pdf = pdf[pdf.split == "test"]
    assert train_pdf.created_at.max() < models.TEST_FROM <= test_pdf.created_at.min()
    assert np.allclose(train_pdf.groupby("label").weight.sum(), len(train_pdf) / 3)
    assert test_pdf.weight.isna().all()
    assert (test_pdf.label == test_pdf.prediction).groupby(
        test_pdf.label
    ).mean().mean() >= 0.85


def test_hyperparameter_search(spark, medium_tables, feedback):
    with patch.object(
        experiments, "fit_forest", wraps=experiments.fit_forest
    ) as fit_spy:
        results = models.forest_parameter_search(spark, medium_tables).collect()
    param_grid = [(20, 5), (20, 10), (100, 5), (100, 10)]
    fitted_params = [
        (call.args[1].trees, call.args[1].depth) for call in fit_spy.call_args_list
    ]
    assert [row[:2] for row in results] == param_grid and sorted(
        fitted_params
    ) == sorted(param_grid * 3)
    for row in results:
        assert (row.n_rows, len(row.fold_f1)) == (len(feedback), 3)
        assert 0.80 <= row.mean_f1 == pytest.approx(np.mean(row.fold_f1))
    assert [row.mean_f1 for row in results if row.is_best] == [
        max(r.mean_f1 for r in results)
    ]


def test_feature_importance(spark, small_tables):
    ranked = as_dicts(models.forest_feature_importance(spark, small_tables), "rank_no")
    importances = [row["importance"] for row in ranked]
    assert (
        ranked[0]["feature"] == "amount"
        and importances[0] >= 0.4
        and importances[3] > 0
    )
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)


def test_backtest(spark, medium_tables, feedback):
    results = as_dicts(models.retrain_backtest(spark, medium_tables))
    assert tuple(row["cutoff"] for row in results) == models.PAST_RETRAININGS
    for row in results:
        in_test_week = feedback.created_at.between(
            row["cutoff"], row["cutoff"] + timedelta(days=7), "left"
        )
        assert row["train_rows"] == (feedback.created_at < row["cutoff"]).sum()
        assert row["test_rows"] == sum(row["confusion"]) == in_test_week.sum()
        assert (
            0.72
            <= row["weighted_f1"]
            == pytest.approx(f1_from_confusion_matrix(row["confusion"]))
        )


def test_self_training(spark, small_tables):
    pdf = models.self_training_drift(spark, small_tables).toArrow().to_pandas()
    assert list(pdf.generation) == [0, 1, 2, 3]
    assert (pdf.n_rows == len(run_sql(small_tables, decisions_sql.RULE_POINTS))).all()
    assert (pdf.approved_rows + pdf.flagged_rows + pdf.blocked_rows == pdf.n_rows).all()
    assert (pdf.drifted_rows <= pdf.changed_rows.cumsum()).all()
    assert (pdf.changed_rows < 0.05 * pdf.n_rows).all()


def test_risk_windows_with_newly_trained_forest(spark, medium_tables):
    actual = models.trained_forest_risk_windows(spark, medium_tables).toArrow()
    expected = run_sql(medium_tables, windows_sql.USER_RISK_WINDOWS)
    model_columns = ["ml_score_avg", "total_score", "risk_level"]
    assert_same_rows(
        actual.drop_columns(model_columns), expected.drop_columns(model_columns)
    )
    pdf = actual.to_pandas()
    assert pdf.ml_score_avg[pdf.map_score_sum == 0].mean() < 15
    assert pdf.ml_score_avg[pdf.map_score_sum >= 50 * pdf.tx_count].mean() > 60


def test_exported_forest_matches_scoring_job(spark, small_tables):
    pdf = (
        models.forest_model_export(spark, small_tables)
        .toArrow()
        .sort_by("tx_id")
        .to_pandas()
    )
    rules_pdf = (
        run_sql(small_tables, decisions_sql.RULE_POINTS).sort_by("tx_id").to_pandas()
    )
    assert pdf.tx_id.equals(rules_pdf.tx_id) and np.allclose(
        pdf[list(PROBABILITIES)].sum(axis=1), 1
    )
    assert np.allclose(pdf.exported_score, 50 * pdf.p_flagged + 100 * pdf.p_blocked)
    assert (pdf.exported_score - pdf.ml_score).abs().max() < 1e-6
    assert pdf.exported_score[rules_pdf.map_score == 0].mean() < 15
    assert pdf.exported_score[rules_pdf.map_score >= 50].mean() > 60


def test_cold_start_to_retrain_end_to_end(spark, small_tables):
    (report,) = streams.cold_start_to_retrain_cycle(spark, small_tables).collect()
    expected_count = len(run_sql(small_tables, STREAM_FEEDBACK_SINK))
    assert (
        report.feedback_rows
        == report.rows_after_restart
        == sum(report.label_counts)
        == expected_count
    )
    assert report.retrain_rows == expected_count + len(
        read_rows(small_tables, "starter_txns")
    )
    assert report.source == "both" and report.replaced
    assert min(report.first_f1, report.second_f1) >= 0.85


def test_network_training(spark, small_tables):
    pdf = models.network_training(spark, small_tables).toArrow().to_pandas()
    assert_prediction_is_argmax(pdf)
    test_pdf = pdf[pdf.split == "test"]
    assert f1_from_predictions(test_pdf) >= max(
        0.72, f1_from_predictions(test_pdf.assign(prediction=test_pdf.label.mode()[0]))
    )


def test_network_test_report(spark, small_tables):
    report_pdf = models.network_test_report(spark, small_tables).toArrow().to_pandas()
    confusion = report_pdf[["as_approved", "as_flagged", "as_blocked"]].to_numpy()
    assert (
        list(report_pdf.label) == [0, 1, 2]
        and (confusion.sum(axis=1) == report_pdf.support).all()
    )
    weighted_f1 = np.average(report_pdf.class_f1, weights=report_pdf.support)
    assert 0.72 <= weighted_f1 == pytest.approx(f1_from_confusion_matrix(confusion))


def test_network_decisions(spark, small_tables):
    actual = models.network_decisions(spark, small_tables).toArrow().sort_by("tx_id")
    rule_decisions = run_sql(small_tables, decisions_sql.RULES_ONLY_DECISIONS).sort_by(
        "tx_id"
    )
    common_columns = ["tx_id", "rules_score", "risk_reasons"]
    assert_same_rows(
        actual.select(common_columns), rule_decisions.select(common_columns)
    )
    pdf = actual.to_pandas()
    assert np.allclose(pdf.final_score, (pdf.rules_score + pdf.ml_score) / 2)
    mean_scores = pdf.ml_score.groupby(rule_decisions["status"].to_pandas()).mean()
    assert (np.diff(mean_scores[list(STATUSES)]) >= 10).all()
