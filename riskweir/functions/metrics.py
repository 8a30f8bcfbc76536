"""Classification metrics derived from a single 3x3 confusion matrix aggregate."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    get,
    lit,
    struct,
    transform,
    try_divide,
)

from riskweir.schemas import LABELS, STATUSES


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def label_counts(label_col: str = "label") -> list[Column]:
    """Return the ``approved_rows``, ``flagged_rows`` and ``blocked_rows`` aggregates."""
    return [
        count_if(col(label_col) == label).alias(f"{status.lower()}_rows")
        for label, status in zip(LABELS, STATUSES)
    ]


def confusion_counts(prediction_col: str = "prediction") -> Column:
    """Aggregate rows into a flattened confusion matrix, indexed by 3 * label + prediction."""
    cell_index = col("label") * len(LABELS) + col(prediction_col)
    return array(*[count_if(cell_index == index) for index in range(len(LABELS) ** 2)])


def per_class_metrics(confusion: Column) -> Column:
    """Return one struct per label with its support, prediction counts, precision, recall and F1."""

    def get_count(label: Column | int, prediction: Column | int) -> Column:
        return get(confusion, label * len(LABELS) + prediction)

    def compute_metrics(label: Column) -> Column:
        true_positives = get_count(label, label)
        support = sum(get_count(label, other) for other in LABELS)
        predicted_positives = sum(get_count(other, label) for other in LABELS)
        return struct(
            label.cast("double").alias("label"),
            support.alias("support"),
            *[
                get_count(label, other).alias(f"as_{STATUSES[other].lower()}")
                for other in LABELS
            ],
            safe_divide(true_positives, predicted_positives).alias("class_precision"),
            safe_divide(true_positives, support).alias("class_recall"),
            safe_divide(2 * true_positives, predicted_positives + support).alias(
                "class_f1"
            ),
        )

    return transform(lit(list(LABELS)), compute_metrics)


def overall_metrics(confusion: Column) -> dict[str, Column]:
    """Return the row count, accuracy, and support-weighted precision, recall and F1."""
    class_metrics = per_class_metrics(confusion)
    row_count = aggregate(
        confusion, lit(0).cast("long"), lambda acc, count: acc + count
    )
    accuracy = safe_divide(
        sum(confusion[label * len(LABELS) + label] for label in LABELS), row_count
    )

    def weighted_average(metric: str) -> Column:
        total = aggregate(
            class_metrics, lit(0.0), lambda acc, x: acc + x[metric] * x["support"]
        )
        return safe_divide(total, row_count)

    return {
        "n_rows": row_count,
        "accuracy": accuracy,
        "weighted_precision": weighted_average("class_precision"),
        "weighted_recall": accuracy,
        "weighted_f1": weighted_average("class_f1"),
    }
