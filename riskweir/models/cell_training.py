"""Random forest training from row counts aggregated per cell of the binned feature space.

Rows between the same candidate thresholds are indistinguishable to a tree. Bootstrap sampling draws
each row Poisson(1) times, so a cell of n rows is drawn Poisson(n) times in total. Aggregating the
counts once is therefore equivalent to row-level bootstrapping, without a pass per tree and level.

Thresholds, feature subsets, category ordering and pruning follow MLlib's random forest.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, get, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from riskweir.schemas import DOUBLE, INT, LONG, layout
from riskweir.sources.storage import materialize, materialize_with_metrics

# Columns holding a cell's bin index for each feature, in feature vector order.
CODES = ("amount_bin", "tx_type_idx", "dest_external", "hour_bin")
_TYPE = CODES.index("tx_type_idx")

# The schema MLlib uses to persist random forest nodes.
_SAVED_NODE = layout(
    treeID=INT,
    nodeData=layout(
        id=INT,
        prediction=DOUBLE,
        impurity=DOUBLE,
        impurityStats=ArrayType(DOUBLE),
        rawCount=LONG,
        gain=DOUBLE,
        leftChild=INT,
        rightChild=INT,
        split=layout(
            featureIndex=INT,
            leftCategoriesOrThreshold=ArrayType(DOUBLE),
            numCategories=INT,
        ),
    ),
)


def candidate_thresholds(
    df: DataFrame, feature: str, weight: Column, num_bins: int
) -> list[float]:
    """Return midpoints between adjacent values that form ``num_bins`` roughly equal-weight bins."""
    values, metrics = materialize_with_metrics(
        df.groupBy(col(feature).alias("value")).agg(F.sum(weight).alias("mass")),
        distinct=F.count("*"),
        mass=F.sum("mass"),
    )
    if metrics["distinct"] <= num_bins:
        return [
            (low.value + high.value) / 2
            for low, high in pairwise(sorted(values.collect()))
        ]
    ranked = materialize(_with_ranks(values))
    bin_col = ceil(col("middle") * num_bins / metrics["mass"]) - 1
    bin_min_ranks = ranked.groupBy(bin_col).agg(F.min("rank")).collect()
    splits = [1]
    for target_bin in range(1, num_bins):
        # If one value spans several bins, shift their split points to the following values.
        if candidate_ranks := [
            rank for bin_index, rank in bin_min_ranks if bin_index >= target_bin
        ]:
            splits.append(max(min(candidate_ranks), splits[-1] + 1))
    boundary_values = ranked.where(
        col("rank").isin([r - offset for r in splits for offset in (0, 1)])
    )
    value_by_rank = dict(boundary_values.select("rank", "value").collect())
    return [
        (value_by_rank[r - 1] + value_by_rank[r]) / 2
        for r in splits[1:]
        if r in value_by_rank
    ]


def _with_ranks(values: DataFrame) -> DataFrame:
    """Return each value with its 1-based ``rank`` and midpoint cumulative weight (``middle``)."""
    num_partitions = 4 * values.sparkSession.sparkContext.defaultParallelism
    partitioned = values.repartitionByRange(num_partitions, "value")
    with_partition_id = materialize(
        partitioned.withColumn("piece", spark_partition_id())
    )
    stats = (
        with_partition_id.groupBy("piece").agg(F.count("*"), F.sum("mass")).collect()
    )
    rank_offsets = [
        sum(count for pid, count, _ in stats if pid < i) for i in range(num_partitions)
    ]
    weight_offsets = [
        math.fsum(w for pid, _, w in stats if pid < i) for i in range(num_partitions)
    ]
    window = Window.partitionBy("piece").orderBy("value")
    rank = get(lit(rank_offsets), "piece") + F.count("*").over(window)
    cum_weight = get(lit(weight_offsets), "piece") + F.sum("mass").over(window)
    return with_partition_id.select(
        "value", rank.alias("rank"), (cum_weight - col("mass") / 2).alias("middle")
    )


@dataclass(frozen=True)
class CellTreeBuilder:
    """Trains trees from cells with the ``CODES``, ``label``, ``weight`` and ``count`` columns."""

    amount_edges: list[float]
    hour_edges: list[float]
    categories: int
    classes: int
    trees: int
    depth: int
    bins: int
    seed: int

    def grow(self, cells: DataFrame) -> DataFrame:
        """Train the trees, distributed across tasks, and return their nodes in MLlib's format."""
        num_tasks = min(self.trees, cells.sparkSession.sparkContext.defaultParallelism)

        def build_trees(table: pa.Table) -> pa.Table:
            table = table.sort_by([(name, "ascending") for name in table.column_names])
            tree_ids = range(table["task"][0].as_py(), self.trees, num_tasks)
            nodes = [
                {"treeID": i, "nodeData": n}
                for i in tree_ids
                for n in self._tree(table, i)
            ]
            return pa.Table.from_pylist(nodes, to_arrow_schema(_SAVED_NODE))

        replicated_cells = cells.withColumn(
            "task", explode(lit(list(range(num_tasks))))
        )
        cells_by_task = replicated_cells.repartitionByRange(num_tasks, "task").groupBy(
            "task"
        )
        return cells_by_task.applyInArrow(build_trees, _SAVED_NODE)

    def _tree(self, cells: pa.Table, tree_id: int) -> list[dict]:
        rng = np.random.default_rng([self.seed % 2**64, tree_id])
        feature_bins = [cells[name].to_numpy().astype(np.int64) for name in CODES]
        labels = cells["label"].to_numpy().astype(np.int64)
        bootstrap_counts = rng.poisson(cells["count"].to_numpy())
        weights = bootstrap_counts * cells["weight"].to_numpy()
        edges = [self.amount_edges, range(self.categories - 1), [0.5], self.hour_edges]
        max_features = (
            len(CODES) if self.trees == 1 else math.ceil(math.sqrt(len(CODES)))
        )
        nodes: list[dict] = []

        def find_best_split(
            indices: np.ndarray, feature: int
        ) -> tuple[float, np.ndarray, int]:
            flat_bins = feature_bins[feature][indices] * self.classes + labels[indices]
            counts = np.bincount(
                flat_bins, weights[indices], (len(edges[feature]) + 1) * self.classes
            )
            return (
                *self._best_side(counts.reshape(-1, self.classes), feature == _TYPE),
                feature,
            )

        def add_node(indices: np.ndarray, depth: int) -> dict:
            counts = np.bincount(labels[indices], weights[indices], self.classes)
            nodes.append(
                node := _leaf(len(nodes), counts, int(bootstrap_counts[indices].sum()))
            )
            if depth == self.depth or np.count_nonzero(counts) < 2:
                return node
            features = rng.permutation(len(CODES))[:max_features].tolist()
            gain, left_bins, feature = max(
                (find_best_split(indices, f) for f in features), key=itemgetter(0)
            )
            if gain <= 0:
                return node
            left_mask = np.isin(feature_bins[feature][indices], left_bins)
            left, right = (
                add_node(indices[mask], depth + 1) for mask in (left_mask, ~left_mask)
            )
            if (
                len(nodes) == node["id"] + 3
                and left["prediction"] == right["prediction"]
            ):
                del nodes[-2:]
                return node
            split_values = (
                np.sort(left_bins)
                if feature == _TYPE
                else [edges[feature][left_bins[-1]]]
            )
            node.update(gain=gain, leftChild=left["id"], rightChild=right["id"])
            node["split"] = {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": list(map(float, split_values)),
                "numCategories": self.categories if feature == _TYPE else -1,
            }
            return node

        add_node(np.flatnonzero(weights), 0)
        return nodes

    def _best_side(
        self, counts: np.ndarray, is_categorical: bool
    ) -> tuple[float, np.ndarray]:
        """Return the best split's gain and left bins, given a feature's class counts per bin."""
        num_bins = len(counts)
        if num_bins < 2:
            return 0.0, np.arange(0)
        if is_categorical and self.classes > 2 and 2**num_bins - 2 <= self.bins:
            subsets = (
                np.arange(1, 2 ** (num_bins - 1))[:, None] >> np.arange(num_bins) & 1
            )
            gains = _gains(subsets @ counts, (1 - subsets) @ counts)
            return float(gains.max()), np.flatnonzero(subsets[gains.argmax()])
        order = np.arange(num_bins)
        if is_categorical:
            sort_keys = _gini(counts) if self.classes > 2 else counts[:, 1]
            order = np.argsort(
                np.where(counts.any(axis=1), sort_keys, np.inf), kind="stable"
            )
        cum_counts = counts[order].cumsum(axis=0)
        gains = _gains(cum_counts[:-1], cum_counts[-1] - cum_counts[:-1])
        return float(gains.max()), order[: gains.argmax() + 1]


def _gini(counts: np.ndarray) -> np.ndarray:
    total = counts.sum(axis=-1, keepdims=True)
    proportions = counts / np.where(total > 0, total, 1)
    return (proportions * (1 - proportions)).sum(axis=-1)


def _gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_left = left.sum(axis=1)
    n_right = right.sum(axis=1)
    child_impurity = (n_left * _gini(left) + n_right * _gini(right)) / (
        n_left + n_right
    )
    return np.where(
        (n_left > 0) & (n_right > 0), _gini(left[0] + right[0]) - child_impurity, 0.0
    )


def _leaf(node_id: int, counts: np.ndarray, raw_count: int) -> dict:
    return {
        "id": node_id,
        "prediction": float(counts.argmax()),
        "impurity": float(_gini(counts)),
        "impurityStats": counts.tolist(),
        "rawCount": raw_count,
        "gain": -1.0,
        "leftChild": -1,
        "rightChild": -1,
        "split": {
            "featureIndex": -1,
            "leftCategoriesOrThreshold": [],
            "numCategories": -1,
        },
    }
