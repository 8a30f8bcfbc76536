"""Offline experiments for tuning random forest training. None of them affects the live model."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import batched, product
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.types import ArrayType

from riskweir.functions.metrics import label_counts
from riskweir.models.forest_training import (
    STANDARD_FOREST,
    ForestSettings,
    fit_forest,
    prepare_examples,
)
from riskweir.operators.model_reports import evaluate
from riskweir.operators.projection import aggregate_to_rows
from riskweir.operators.scoring import (
    filter_scorable,
    with_model_score,
    with_model_outputs,
)
from riskweir.operators.training_sets import choose_training_set, with_split
from riskweir.schemas import DOUBLE, FLAG, INT, LONG, TEXT, TIME, layout
from riskweir.session import run_concurrently
from riskweir.sources.storage import (
    create_local_dataframe,
    materialize,
    releasing_work_tables,
)

_SEARCH = layout(
    num_trees=INT,
    max_depth=INT,
    n_rows=LONG,
    fold_f1=ArrayType(DOUBLE),
    mean_f1=DOUBLE,
    is_best=FLAG,
)
_BACKTEST = layout(
    cutoff=TIME,
    source=TEXT,
    train_rows=LONG,
    test_rows=LONG,
    confusion=ArrayType(LONG),
    weighted_f1=DOUBLE,
)


def grid_search_forest(
    labelled_df: DataFrame,
    tree_counts: Sequence[int] = (20, 100),
    depths: Sequence[int] = (5, 10),
    folds: int = 3,
) -> DataFrame:
    """Cross-validate each (tree count, depth) pair on the same folds, fitting it once per fold.

    Each fold's training data is prepared once and reused across the parameter grid.
    """
    spark = labelled_df.sparkSession
    param_grid = sorted(product(tree_counts, depths))
    settings = [
        replace(STANDARD_FOREST, trees=trees, depth=depth)
        for trees, depth in param_grid
    ]

    def evaluate_fold(fold: int) -> list[Row]:
        is_held_out = col("split") == fold
        return _compare_forests(
            folds_df.filter(~is_held_out), folds_df.filter(is_held_out), settings
        )

    with releasing_work_tables(spark):
        folds_df = materialize(
            with_split(
                filter_scorable(labelled_df), dict.fromkeys(range(folds), 1 / folds)
            )
        )
        metrics_by_params = zip(
            *run_concurrently(spark, evaluate_fold, range(folds), threads=3)
        )
    results = [
        {
            "num_trees": trees,
            "max_depth": depth,
            "n_rows": sum(fold.n_rows for fold in fold_metrics),
            "fold_f1": [fold.weighted_f1 for fold in fold_metrics],
            "mean_f1": fmean(fold.weighted_f1 for fold in fold_metrics),
            "is_best": False,
        }
        for (trees, depth), fold_metrics in zip(param_grid, metrics_by_params)
    ]
    max(results, key=lambda result: result["mean_f1"])["is_best"] = True
    return create_local_dataframe(spark, results, _SEARCH)


def _compare_forests(
    training: DataFrame, validation_df: DataFrame, candidates: Sequence[ForestSettings]
) -> list[Row]:
    """Fit one forest per candidate and return the validation metrics in candidate order."""

    def fit_and_evaluate(settings: ForestSettings) -> Row:
        forest = fit_forest(examples, settings)
        return evaluate(validation_df, {forest.version: forest}).first()

    with releasing_work_tables(training.sparkSession):
        examples = prepare_examples(training)
        return run_concurrently(
            training.sparkSession, fit_and_evaluate, candidates, threads=2
        )


def backtest(
    feedback: DataFrame,
    starter: DataFrame,
    cutoffs: Sequence[datetime],
    horizon: timedelta = timedelta(days=7),
    settings: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Train on the data available at each cutoff and test on feedback in the next ``horizon``."""
    feedback, starter, event_time = (
        filter_scorable(feedback),
        filter_scorable(starter),
        col("created_at"),
    )

    def evaluate_cutoff(cutoff: datetime) -> dict:
        source, train_df = choose_training_set(
            feedback.filter(event_time < cutoff), starter
        )
        test_df = feedback.filter(
            (event_time >= cutoff) & (event_time < cutoff + horizon)
        )
        metrics = evaluate(test_df, {source: fit_forest(train_df, settings)}).first()
        row_counts = {"train_rows": train_df.count(), "test_rows": metrics.n_rows}
        return {"cutoff": cutoff, "source": source, **row_counts, **metrics.asDict()}

    spark = feedback.sparkSession
    return create_local_dataframe(
        spark, run_concurrently(spark, evaluate_cutoff, cutoffs), _BACKTEST
    )


def simulate_self_training(
    starter: DataFrame,
    transactions_df: DataFrame,
    generations: int = 3,
    settings: ForestSettings = STANDARD_FOREST,
) -> DataFrame:
    """Simulate retraining on feedback by fitting each forest on the previous one's pseudo-labels.

    Return one row per generation (0 is the starter model) with its label counts and how many labels
    differ from the previous generation (``changed_rows``) and from generation 0 (``drifted_rows``).
    """
    transactions_df = filter_scorable(transactions_df)
    forests = [fit_forest(filter_scorable(starter), settings)]
    if not transactions_df.isEmpty():
        for _ in range(generations):
            scored_df = with_model_score(transactions_df, forests[-1])
            forests.append(
                fit_forest(
                    scored_df.withColumn("label", scored_df.pseudo_label), settings
                )
            )

    label_cols = [f"label_{generation}" for generation in range(len(forests))]
    labelled_df = with_model_outputs(
        transactions_df, dict(zip(label_cols, forests)), "pseudo_label"
    )
    summaries = [
        struct(
            lit(generation).alias("generation"),
            count("*").alias("n_rows"),
            *label_counts(label_col),
            count_if(col(label_col) != col(label_cols[max(generation - 1, 0)])).alias(
                "changed_rows"
            ),
            count_if(col(label_col) != col(label_cols[0])).alias("drifted_rows"),
        )
        for generation, label_col in enumerate(label_cols)
    ]
    return aggregate_to_rows(labelled_df, summaries)
