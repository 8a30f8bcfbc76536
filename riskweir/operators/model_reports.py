"""Model evaluation, feature importance and feature drift reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
)

from riskweir.functions.features import amount_bin, dest_external, type_code
from riskweir.functions.metrics import (
    per_class_metrics,
    confusion_counts,
    label_counts,
    overall_metrics,
    safe_divide,
)
from riskweir.functions.rules import rule_points
from riskweir.functions.times import utc_date, utc_hour
from riskweir.operators.scoring import (
    Model,
    filter_scorable,
    with_model_outputs,
    with_rule_points,
)
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.schemas import TRANSACTION_TYPES

# Upper bounds of the amount bins used to measure drift.
DRIFT_AMOUNT_EDGES = [1_000, 5_000, 10_000]


def evaluate(labelled: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute the ``confusion`` matrix and overall metrics for each ``model`` in a single scan."""
    outputs = {
        f"_prediction_{index}": model for index, model in enumerate(models.values())
    }
    predictions = with_model_outputs(filter_scorable(labelled), outputs, "prediction")
    results = [
        struct(lit(name), confusion_counts(col)) for name, col in zip(models, outputs)
    ]
    results_array = array(*results).cast(
        "array<struct<model: string, confusion: array<bigint>>>"
    )
    confusion_matrices = predictions.agg(results_array.alias("results")).select(
        inline("results")
    )
    return confusion_matrices.withColumns(overall_metrics(F.col("confusion")))


def per_class_report(confusion_matrices: DataFrame, *keys: str) -> DataFrame:
    """Expand each ``confusion`` matrix into three rows of metrics, one per class."""
    return confusion_matrices.select(
        *keys, inline(per_class_metrics(F.col("confusion")))
    )


def threshold_sweep(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Compute precision and recall per integer ``ml_score`` cutoff, for labels >= 1 and >= 2."""
    counts = scored.groupBy(
        floor("ml_score").cast("int").alias("cutoff"), "label"
    ).count()
    cutoffs = scored.sparkSession.range(1, policy.max_score, numPartitions=1)
    padded_counts = counts.union(
        cutoffs.select(F.col("id").cast("int"), lit(0.0), lit(0))
    )
    is_positive = F.col("label") >= F.col("min_label")
    count = F.col("count")
    histogram = (
        padded_counts.withColumn("min_label", explode(lit([1, 2])))
        .groupBy("min_label", "cutoff")
        .agg(
            F.sum(when(is_positive, count).otherwise(0)).alias("positives"),
            F.sum(when(is_positive, 0).otherwise(count)).alias("others"),
        )
    )
    total_window = Window.partitionBy("min_label")
    running_window = total_window.orderBy(desc("cutoff"))
    true_pos = F.sum("positives").over(running_window)
    false_pos = F.sum("others").over(running_window)
    positives = F.sum("positives").over(total_window)
    negatives = F.sum("others").over(total_window)
    return histogram.select(
        "min_label",
        "cutoff",
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        (positives - true_pos).alias("false_neg"),
        (negatives - false_pos).alias("true_neg"),
        safe_divide(true_pos, true_pos + false_pos).alias("cut_precision"),
        safe_divide(true_pos, positives).alias("cut_recall"),
    ).filter(F.col("cutoff").between(1, policy.max_score - 1))


def rule_combinations(
    labelled: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the frequency and label distribution of each combination of rule points."""
    counts = (
        with_rule_points(filter_scorable(labelled), policy)
        .groupBy(*rule_points(policy), "map_score")
        .agg(F.count("*").alias("n_rows"), *label_counts())
    )
    # The four rules produce at most 24 combinations, so an unpartitioned window is safe.
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        *counts.columns[:-3], share.alias("share"), *counts.columns[-3:]
    )


def feature_drift(transactions: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the population stability index against a baseline, per arrival date and feature."""
    daily = _histograms(
        transactions.withColumn("arrival_date", utc_date("received_at")), "arrival_date"
    )
    expected = _histograms(baseline).select(
        "feature",
        F.col("n_rows").alias("base_rows"),
        F.col("counts").alias("base_counts"),
    )

    def smoothed_share(counts_col: str, total_col: str, bin_index: Column) -> Column:
        bin_count = coalesce(try_element_at(counts_col, bin_index), lit(0))
        return (bin_count + 1) / (coalesce(total_col, lit(0)) + F.col("bins"))

    def add_psi_term(acc: Column, bin_index: Column) -> Column:
        share = smoothed_share("counts", "n_rows", bin_index)
        base_share = smoothed_share("base_counts", "base_rows", bin_index)
        return acc + (share - base_share) * log(share / base_share)

    psi = aggregate(sequence(lit(0), F.col("bins") - 1), lit(0.0), add_psi_term)
    # Broadcast the baseline, which has only one row per feature.
    joined = daily.join(broadcast(expected), "feature", "left")
    return joined.select("arrival_date", "feature", "n_rows", psi.alias("psi"))


def feature_importance(nodes: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Compute each feature's share of Gini impurity decrease per tree, averaged over one forest."""
    counts = F.col("class_counts")
    num_samples = aggregate(counts, lit(0.0), lambda acc, count: acc + count)
    sum_squares = aggregate(counts, lit(0.0), lambda acc, count: acc + count * count)
    impurities = nodes.withColumn("impurity", num_samples - sum_squares / num_samples)
    child_no = explode(array("left_no", "right_no")).alias("node_no")
    branches = impurities.select(
        "tree_no", "feature", F.col("impurity").alias("parent"), child_no
    )
    decrease = greatest(F.sum(F.col("parent") / 2 - F.col("impurity")), lit(0.0))
    per_tree = (
        branches.join(
            impurities.select("tree_no", "node_no", "impurity"), ["tree_no", "node_no"]
        )
        .groupBy("tree_no", "feature")
        .agg(decrease.alias("decrease"))
    )
    share = safe_divide(
        F.col("decrease"), F.sum("decrease").over(Window.partitionBy("tree_no"))
    )
    zero_shares = nodes.sparkSession.range(1).select(
        explode(lit(list(features))), lit(0.0)
    )
    shares = per_tree.select("feature", share.alias("share")).union(zero_shares)
    totals = shares.groupBy("feature").agg(F.sum("share").alias("total"))
    return totals.select(
        "feature",
        safe_divide(F.col("total"), F.sum("total").over(Window.partitionBy())).alias(
            "importance"
        ),
        row_number().over(Window.orderBy(desc("total"), "feature")).alias("rank_no"),
    )


def _histograms(transactions: DataFrame, *keys: str) -> DataFrame:
    bin_specs = {
        "amount": (len(DRIFT_AMOUNT_EDGES) + 1, amount_bin(DRIFT_AMOUNT_EDGES)),
        "transaction_type": (len(TRANSACTION_TYPES) + 1, type_code()),
        "dest_external": (2, dest_external().cast("int")),
        "hour": (24, utc_hour("created_at")),
    }
    binned_features = [
        struct(
            lit(name).alias("feature"),
            lit(num_bins).alias("bins"),
            bin_index.alias("bin"),
        )
        for name, (num_bins, bin_index) in bin_specs.items()
    ]
    return (
        filter_scorable(transactions)
        .select(*keys, inline(array(*binned_features)))
        .groupBy(*keys, "feature", "bins", "bin")
        .count()
        .groupBy(*keys, "feature", "bins")
        .agg(
            F.sum("count").alias("n_rows"),
            map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
        )
    )
