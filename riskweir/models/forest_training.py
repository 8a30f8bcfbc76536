"""Random forest training, and conversion of saved MLlib forests to node tables."""

import sys
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_repeat,
    col,
    count_if,
    get,
    greatest,
    isnan,
    least,
    lit,
    size,
    when,
)

from riskweir.functions.draws import SEED
from riskweir.functions.features import amount_bin, derived_features, forest_inputs
from riskweir.models.cell_training import CODES, CellTreeBuilder, candidate_thresholds
from riskweir.models.forest import FEATURES, LEAF, MAX_NODES, Forest
from riskweir.operators.skew import with_duplicate_index
from riskweir.schemas import LABELS
from riskweir.sources import storage

# Every training task emits statistics for every node, so small datasets use only a few partitions.
SMALL_FIT_TASKS = 4
TASK_ROWS = (5_000, 250_000)
# MLlib scans every row for every tree and level. Above this row count, train on per-cell counts
# instead, unless high-cardinality types or weights produce more cells than one task should hold.
COUNTED_FROM_ROWS = 200_000
MAX_COUNTED_CELLS = 1_000_000

# MLlib splits at the midpoint of two amounts, so their sum must not overflow.
_LARGEST_AMOUNT = sys.float_info.max / 2


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``bins`` limits the candidate splits per numeric feature."""

    trees: int = 100
    depth: int = 10
    seed: int = SEED
    bins: int = 32


STANDARD_FOREST = ForestSettings()


@dataclass(frozen=True)
class _CellCounts:
    """Row counts per grid cell, and the bin edges that define the cells."""

    counts: DataFrame
    amount_edges: list[float]
    hour_edges: list[float]
    classes: int
    bins: int


@dataclass(frozen=True)
class TrainingExamples:
    """Training features with their fitted type indexer and, for large datasets, cell counts."""

    rows: DataFrame
    count: int
    bins: int
    indexer: StringIndexerModel
    cells: _CellCounts | None


def new_version() -> str:
    """Return a timestamp-based model version that sorts chronologically."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S_%f")


def prepare_examples(
    labelled: DataFrame, bins: int = STANDARD_FOREST.bins, weight: Column | None = None
) -> TrainingExamples:
    """Preprocess the training data once, for reuse across forest sizes and seeds.

    The result is backed by work tables. Raises ``ValueError`` as ``fit_forest`` does.
    """
    df, row_count = _examples(labelled, lit(1.0) if weight is None else weight)
    indexer = StringIndexer(
        inputCol="transaction_type", outputCol="tx_type_idx", handleInvalid="keep"
    ).fit(df)
    cells = _count_cells(df, indexer, bins) if row_count > COUNTED_FROM_ROWS else None
    return TrainingExamples(df, row_count, bins, indexer, cells)


def fit_forest(
    labelled: DataFrame | TrainingExamples,
    settings: ForestSettings = STANDARD_FOREST,
    weight: Column | None = None,
    export: str | None = None,
) -> Forest:
    """Fit a forest on all rows. Raises ``ValueError`` if the input is empty or has invalid rows.

    Multiple fits on the same data can reuse the result of ``prepare_examples``.

    If ``export`` is set, the model is also saved to that path as an MLlib pipeline, which any Spark
    job can apply to the columns ``amount``, ``transaction_type``, ``dest_external`` and ``hour``.
    """
    if isinstance(labelled, TrainingExamples):
        if weight is not None or settings.bins != labelled.bins:
            raise ValueError("prepared examples already have their weights and bins")
        return _fit(labelled, settings, export)
    with storage.releasing_work_tables(labelled.sparkSession):
        return _fit(prepare_examples(labelled, settings.bins, weight), settings, export)


def import_pipeline(
    spark: SparkSession, path: str, version: str | None = None
) -> Forest:
    """Load a saved MLlib pipeline (type indexer, assembler and forest) over the four features."""
    forest_path, _, indexer_path = (
        f"{path}/stages/{s}"
        for s in storage.list_names_descending(spark, f"{path}/stages")
    )
    (types,) = spark.read.parquet(f"{indexer_path}/data").first()["labelsArray"]
    return _from_mllib(
        spark.read.parquet(f"{forest_path}/data"), version or new_version(), types
    )


def _fit(
    examples: TrainingExamples, settings: ForestSettings, export: str | None
) -> Forest:
    spark = examples.rows.sparkSession
    indexer = examples.indexer
    with storage.releasing_work_tables(spark):
        if examples.cells is None:
            forest = _fit_on_rows(examples.rows, examples.count, indexer, settings)
        else:
            nodes = _grow_on_cells(examples.cells, indexer, settings)
            if not export:
                return _from_mllib(nodes, new_version(), list(indexer.labelsArray[0]))
            forest = _to_mllib(nodes, _classifier(indexer, settings))
        # MLlib exposes tree nodes to Python only through the saved model.
        path = export or f"{storage.create_work_folder(spark, 'forest')}/pipeline"
        PipelineModel([indexer, _assembler(), forest]).save(path)
    return import_pipeline(spark, path)


def _examples(labelled: DataFrame, weight: Column) -> tuple[DataFrame, int]:
    """Materialize and validate the features, labels and weights; return them with the row count."""
    has_amount = col("amount").isNotNull() & ~isnan("amount")
    is_valid = has_amount & col("created_at").isNotNull() & col("label").isin(*LABELS)
    amount = greatest(lit(-_LARGEST_AMOUNT), least("amount", lit(_LARGEST_AMOUNT)))
    columns = {**derived_features(), "amount": when(is_valid, amount), "weight": weight}
    examples, metrics = storage.materialize_with_metrics(
        labelled.withColumns(columns).select(*FEATURES, "label", "weight"),
        rows=F.count("*"),
        usable=F.count("amount"),
    )
    if invalid_count := metrics["rows"] - metrics["usable"]:
        raise ValueError(
            f"{invalid_count} row(s) lack an amount, a time or a valid label"
        )
    if not metrics["rows"]:
        raise ValueError("there are no rows to train on")
    return examples, metrics["rows"]


def _num_categories(indexer: StringIndexerModel) -> int:
    return len(indexer.labelsArray[0]) + 1


def _assembler() -> VectorAssembler:
    input_cols = list(forest_inputs(col("tx_type_idx")))
    return VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="skip"
    )


def _classifier(
    indexer: StringIndexerModel, settings: ForestSettings
) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=max(settings.bins, _num_categories(indexer)),
        seed=settings.seed,
        weightCol="weight",
    )


def _fit_on_rows(
    examples: DataFrame,
    rows: int,
    indexer: StringIndexerModel,
    settings: ForestSettings,
) -> RandomForestClassificationModel:
    if _num_categories(indexer) > rows:
        # MLlib rejects more categories than rows, and unseen types count as one extra category.
        examples = examples.union(examples)
    sorted_df = _in_fixed_order(examples, rows).persist()
    try:
        features_df = _assembler().transform(indexer.transform(sorted_df))
        return _classifier(indexer, settings).fit(features_df)
    finally:
        sorted_df.unpersist()


def _count_cells(
    examples: DataFrame, indexer: StringIndexerModel, bins: int
) -> _CellCounts | None:
    """Count the examples per grid cell. Return None above ``MAX_COUNTED_CELLS`` cells."""
    bins = max(bins, _num_categories(indexer))
    weight = col("weight").cast("double")
    amount_edges = candidate_thresholds(examples, "amount", weight, bins)
    binned_df = examples.withColumns(
        {"amount_bin": amount_bin(amount_edges), "weight": weight}
    )
    cells, metrics = storage.materialize_with_metrics(
        binned_df.groupBy("amount_bin", *FEATURES[1:], "label", "weight").count(),
        cells=F.count("*"),
        weighable=count_if(weight.between(0, sys.float_info.max)),
        label=F.max("label"),
    )
    if metrics["weighable"] < metrics["cells"]:
        raise ValueError("weights must be finite and not negative")
    if metrics["cells"] > MAX_COUNTED_CELLS:
        return None
    hour_edges = candidate_thresholds(cells, "hour", weight * col("count"), bins)
    edges_below = F.filter(
        lit(hour_edges).cast("array<double>"), lambda x: x < col("hour")
    )
    encoded_df = indexer.transform(cells).withColumn("hour_bin", size(edges_below))
    counts_df = encoded_df.select(*CODES, "label", "weight", "count")
    return _CellCounts(
        counts_df, amount_edges, hour_edges, int(metrics["label"]) + 1, bins
    )


def _grow_on_cells(
    cells: _CellCounts, indexer: StringIndexerModel, settings: ForestSettings
) -> DataFrame:
    """Train a forest on the cell counts and return its nodes in MLlib's saved format."""
    space = (
        cells.amount_edges,
        cells.hour_edges,
        _num_categories(indexer),
        cells.classes,
    )
    builder = CellTreeBuilder(
        *space, settings.trees, settings.depth, cells.bins, settings.seed
    )
    return storage.materialize(builder.grow(cells.counts))


def _to_mllib(
    nodes: DataFrame, classifier: RandomForestClassifier
) -> RandomForestClassificationModel:
    """Build an MLlib model from tree nodes.

    MLlib only loads nodes from a saved model, so a placeholder forest supplies the metadata.
    """
    spark = nodes.sparkSession
    folder = storage.create_work_folder(spark, "forest")
    (num_classes,) = nodes.select(size("nodeData.impurityStats")).first()
    placeholder_df = spark.range(2, numPartitions=1).select(
        array_to_vector(array_repeat(col("id") * 1.0, len(FEATURES))).alias("features"),
        lit(num_classes - 1.0).alias("label"),
        lit(1.0).alias("weight"),
    )
    classifier.fit(placeholder_df).save(f"{folder}/blank")
    nodes.write.parquet(f"{folder}/grown/data")
    for subdir in ("metadata", "treesMetadata"):
        storage.rename(spark, f"{folder}/blank/{subdir}", f"{folder}/grown/{subdir}")
    return RandomForestClassificationModel.load(f"{folder}/grown")


def _in_fixed_order(examples: DataFrame, rows: int) -> DataFrame:
    """Repartition and sort deterministically, since bootstrap sampling depends on row position."""
    min_rows, max_rows = TASK_ROWS
    num_partitions = max(min(1 + rows // min_rows, SMALL_FIT_TASKS), rows // max_rows)
    df = with_duplicate_index(examples, "copy")
    return df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)


def _from_mllib(saved_nodes: DataFrame, version: str, types: list[str]) -> Forest:
    nodes = saved_nodes.select("treeID", "nodeData.*")
    is_leaf = col("leftChild") < 0
    split = col("split.leftCategoriesOrThreshold")
    feature = when(is_leaf, LEAF).otherwise(
        get(lit(list(FEATURES)), "split.featureIndex")
    )
    is_type = feature == "transaction_type"
    # Unseen types always go right in the node table. Swap the children if MLlib sends them left.
    swap = is_type & array_contains(split, float(len(types)))
    names = lit(types).cast("array<string>")
    left_types = F.filter(
        names, lambda _, code: is_type & (array_contains(split, code) != swap)
    )
    threshold = when(is_leaf | is_type, 0.0).otherwise(get(split, 0))
    left = col("leftChild")
    right = col("rightChild")
    converted_df = nodes.select(
        col("treeID").alias("tree_no"),
        col("id").alias("node_no"),
        feature.alias("feature"),
        threshold.alias("threshold"),
        left_types.alias("left_types"),
        when(swap, right).otherwise(left).alias("left_no"),
        when(swap, left).otherwise(right).alias("right_no"),
        col("impurityStats").alias("class_counts"),
    )
    # Drop trees whose bootstrap sample was empty, which can happen on very small datasets.
    table = (
        converted_df.filter(array_max("class_counts") > 0)
        .limit(MAX_NODES + 1)
        .toArrow()
    )
    if len(table) > MAX_NODES:
        raise ValueError(f"the forest has more than {MAX_NODES} nodes")
    return Forest(version, table)
