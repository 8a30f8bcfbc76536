"""Training data selection, labelling, weighting, encoding and splitting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, when

from riskweir.functions.draws import SEED, KeyedRandom
from riskweir.functions.features import forest_inputs
from riskweir.functions.metrics import label_counts
from riskweir.functions.rules import status_to_label
from riskweir.operators.skew import Lookup, with_duplicate_index, with_row_number
from riskweir.schemas import FIELDS, LABELLED, LABELS
from riskweir.sources.storage import materialize

# Minimum number of feedback rows needed to train without the starter data.
MIN_FEEDBACK_ROWS = 1_000
LABEL_NOISE = 0.05

HOLDOUT = {"train": 0.8, "validation": 0.2}
THREE_WAY = {"train": 0.6, "validation": 0.2, "test": 0.2}


def union_with_origin(**tables: DataFrame) -> DataFrame:
    """Union labelled tables, tagging each row with its source table's name as ``origin``."""
    combined, *remaining = (
        df.select(*LABELLED.names, lit(name).alias("origin"))
        for name, df in tables.items()
    )
    for other in remaining:
        combined = combined.unionByName(other)
    return combined


def choose_training_set(
    feedback: DataFrame, starter: DataFrame, min_rows: int = MIN_FEEDBACK_ROWS
) -> tuple[str, DataFrame]:
    """Return the source name and rows: ``feedback``, ``starter``, or ``both`` if feedback is scarce."""
    feedback_count = len(feedback.select(lit(1)).take(min_rows))
    if feedback_count >= min_rows:
        return "feedback", union_with_origin(feedback=feedback)
    if feedback_count:
        return "both", union_with_origin(feedback=feedback, starter=starter)
    return "starter", union_with_origin(starter=starter)


def with_split(
    df: DataFrame,
    fractions: Mapping[object, float] = HOLDOUT,
    identity: Sequence[str] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, sampled per row so ``fractions`` apply equally to every class, day and user.

    Assignment is keyed on the row's unique ``identity`` columns. By default it uses the transaction
    fields plus a duplicate index, so a retry storm is split in the same proportions.
    """
    if identity is None:
        indexed = with_duplicate_index(df, "_copy")
        return with_split(indexed, fractions, [*FIELDS, "_copy"], seed).drop("_copy")
    return df.withColumn(
        "split", KeyedRandom(identity, seed).weighted("split", fractions)
    )


def class_balance(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_rows``, ``share`` and the inverse-frequency ``weight`` per group and label."""
    group_window = Window.partitionBy(*group_cols)
    count = col("n_rows")
    total = F.sum(count).over(group_window)
    num_classes = F.count("*").over(group_window)
    counts = df.groupBy(*group_cols, "label").agg(F.count("*").alias("n_rows"))
    return counts.withColumns(
        {"share": count / total, "weight": total / (num_classes * count)}
    )


def class_counts(df: DataFrame) -> list[int]:
    """Return the row count for each label."""
    return list(df.agg(*label_counts()).first())


def class_weight(counts: Sequence[int]) -> Column:
    """Return a per-row class weight that gives every non-empty class the same total weight."""
    num_classes = sum(count > 0 for count in counts)
    weights = [
        lit(sum(counts) / (num_classes * count) if count else None) for count in counts
    ]
    return get(array(*weights), col("label").cast("int")).cast("double")


def with_noisy_labels(
    decisions: DataFrame, noise_rate: float = LABEL_NOISE, seed: int = SEED
) -> DataFrame:
    """Add the status as ``rule_label``, and a ``label`` flipped to another class at ``noise_rate``."""
    rng = KeyedRandom(["tx_id"], seed)
    rule_label = status_to_label(col("status"))
    offset = when(
        rng.uniform("noise") < noise_rate, rng.integer("other class", 1, 2)
    ).otherwise(0)
    return decisions.withColumns(
        {"rule_label": rule_label, "label": (rule_label + offset) % len(LABELS)}
    )


def with_forest_features(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the random forest features, indexing transaction types by frequency in ``train_df``.

    The indices match the forest's type indexer, but use a lookup table that scales to any cardinality.
    """
    non_null_df = train_df.filter("transaction_type IS NOT NULL")
    counts = materialize(
        non_null_df.groupBy("transaction_type").agg(F.count("*").alias("n_rows"))
    )
    ranked = with_row_number(
        counts, "type_rank", [], [-col("n_rows"), col("transaction_type")]
    )
    type_lookup = Lookup(ranked.drop("n_rows"), ["transaction_type"])
    type_index = coalesce(col("type_rank") - 1, lit(type_lookup.rows))
    return (
        type_lookup.join(df, "left")
        .withColumns(forest_inputs(type_index))
        .drop("type_rank")
    )
