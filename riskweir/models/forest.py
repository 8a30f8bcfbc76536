"""A random forest stored as one row per tree node, and transaction scoring with it.

The split thresholds partition the feature space into grid cells, and all points in a cell get the
same prediction. The trees are therefore traversed once per cell rather than once per transaction,
and scoring is a broadcast join to that lookup table: it stays in generated JVM code, needs no
shuffle and works on streaming DataFrames.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, lit

from riskweir.functions.features import amount_bin, forest_inputs, type_code
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.schemas import DOUBLE, FOREST_NODE, LABELS, PROBABILITIES, layout

# Features a node can split on, in feature vector order.
FEATURES = ("amount", "transaction_type", "dest_external", "hour")
LEAF = "leaf"
# Columns holding each feature's contribution to the score.
SCORE_PARTS = ("amount_part", "type_part", "external_part", "hour_part")

# Limits on nodes and forests in driver memory. 100 trees of depth 10 have at most 204,700 nodes.
MAX_NODES = 4_000_000
MAX_FORESTS = 8
# Above this many cells, scoring traverses the trees in a UDF instead of using a broadcast join.
MAX_CELLS = 250_000

_TYPE = FEATURES.index("transaction_type")


@dataclass(frozen=True, eq=False)
class Forest:
    """A versioned random forest. ``nodes`` has the ``FOREST_NODE`` columns except the version."""

    version: str
    nodes: pa.Table

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add the three class probabilities to scorable rows."""
        return self._probabilities.add_to(rows)

    def with_score_parts(
        self, rows: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> DataFrame:
        """Add ``base_score`` and the ``SCORE_PARTS``, which sum to a scorable row's model score.

        The score change at each split on the decision path is attributed to the split feature.
        """
        trees = self._trees
        scores = trees.shares @ [0, policy.flagged_points, policy.blocked_points]
        base_df = rows.withColumn("base_score", lit(float(scores[trees.roots].mean())))
        return _Answers(trees, SCORE_PARTS, partial(trees.credits, scores)).add_to(
            base_df
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the forest as a DataFrame with the ``FOREST_NODE`` schema."""
        nodes = spark.createDataFrame(self.nodes).withColumn(
            "model_version", lit(self.version)
        )
        return nodes.select(*FOREST_NODE.names)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table. Transaction types are stored by name, so no indexer is needed."""
        self.node_table(spark).coalesce(1).write.parquet(path)

    @cached_property
    def _trees(self) -> "_Trees":
        return _Trees(self.nodes)

    @cached_property
    def _probabilities(self) -> "_Answers":
        return _Answers(self._trees, PROBABILITIES, self._trees.walk)


def load_forests(nodes: DataFrame, newest: int = 1) -> list[Forest]:
    """Load up to ``newest`` of the latest forests from a node table, in ascending version order."""
    sizes = (
        nodes.groupBy("model_version")
        .count()
        .orderBy(desc("model_version"))
        .take(newest)
    )
    return _load(nodes, dict(reversed(sizes)))


def iter_forest_batches(nodes: DataFrame) -> Iterator[list[Forest]]:
    """Yield all forests in ascending version order, in one or more batches that fit in memory."""
    batch: dict[str, int] = {}
    for version, size in sorted(nodes.groupBy("model_version").count().collect()):
        if batch and (
            len(batch) == MAX_FORESTS or sum(batch.values()) + size > MAX_NODES
        ):
            yield _load(nodes, batch)
            batch = {}
        batch[version] = size
    yield _load(nodes, batch)


def _load(nodes: DataFrame, node_counts: dict[str, int]) -> list[Forest]:
    for version, size in node_counts.items():
        if size > MAX_NODES:
            raise ValueError(f"forest {version} has more than {MAX_NODES} nodes")
    table = nodes.filter(col("model_version").isin(list(node_counts))).toArrow()
    columns = FOREST_NODE.names[1:]
    return [
        Forest(
            version,
            table.filter(pc.equal(table["model_version"], version)).select(columns),
        )
        for version in node_counts
    ]


class _Trees:
    """Tree nodes as NumPy arrays, with children stored as indices. A leaf points to itself."""

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        tree_offset = nodes["tree_no"].to_numpy().astype(np.int64) << 32
        node_no = nodes["node_no"].to_numpy()
        is_leaf = pc.equal(nodes["feature"], LEAF).to_numpy()

        def get_child_indices(child_col: str) -> np.ndarray:
            child_no = np.where(is_leaf, node_no, nodes[child_col].to_numpy())
            return np.searchsorted(tree_offset + node_no, tree_offset + child_no)

        self.roots = np.flatnonzero(node_no == 0)
        self.left = get_child_indices("left_no")
        self.right = get_child_indices("right_no")
        self.feature = (
            pc.index_in(nodes["feature"], pa.array(FEATURES)).fill_null(0).to_numpy()
        )
        self.threshold = nodes["threshold"].to_numpy()

        type_names = pc.list_flatten(nodes["left_types"])
        self.types = tuple(sorted(pc.unique(type_names).to_pylist()))
        codes = pc.index_in(
            type_names, pa.array(self.types, type_names.type)
        ).to_numpy()
        self.type_goes_left = np.zeros((len(nodes), len(self.types) + 1), bool)
        self.type_goes_left[
            pc.list_parent_indices(nodes["left_types"]).to_numpy(), codes
        ] = True

        counts = np.zeros((len(nodes), len(LABELS)))
        num_classes = pc.list_value_length(nodes["class_counts"]).to_numpy()
        counts[np.array(LABELS) < num_classes[:, None]] = pc.list_flatten(
            nodes["class_counts"]
        )
        self.shares = counts / counts.sum(axis=1, keepdims=True)

        self.amount_edges = np.unique(
            self.threshold[(self.feature == 0) & ~is_leaf]
        ).tolist()
        self.grid = (len(self.amount_edges) + 1, len(self.types) + 1, 2, 24)

    def walk(self, features: np.ndarray) -> np.ndarray:
        """Return class probabilities averaged over all trees, for ``features`` of shape (4, n)."""
        total = np.zeros((features.shape[1], len(LABELS)))
        for root in self.roots:
            leaf_indices = np.empty(len(total), np.int64)
            for samples, _, children in self._steps(root, features):
                leaf_indices[samples] = children
            total += self.shares[leaf_indices]
        return total / len(self.roots)

    def credits(self, scores: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return per-sample feature contributions to the node ``scores``, averaged over trees."""
        total = np.zeros(features.shape).T
        for root in self.roots:
            for samples, parents, children in self._steps(root, features):
                total[samples, self.feature[parents]] += (
                    scores[children] - scores[parents]
                )
        return total / len(self.roots)

    def _steps(
        self, root: int, features: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the active sample indices and their current and next nodes at each tree level."""
        codes = features[_TYPE].astype(np.int64)
        samples = np.arange(len(codes))
        current = np.full(len(codes), root)
        while len(samples):
            split_feature = self.feature[current]
            goes_left = np.where(
                split_feature == _TYPE,
                self.type_goes_left[current, codes[samples]],
                features[split_feature, samples] <= self.threshold[current],
            )
            children = np.where(goes_left, self.left[current], self.right[current])
            yield samples, current, children
            samples = samples[children != current]
            current = children[children != current]


@dataclass(frozen=True)
class _Answers:
    """Model output columns produced by ``compute``, which are constant within a grid cell."""

    trees: _Trees
    names: Sequence[str]
    compute: Callable[[np.ndarray], np.ndarray]

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add the outputs with a broadcast join, falling back to a UDF above ``MAX_CELLS``."""
        inputs = forest_inputs(type_code(self.trees.types))
        if math.prod(self.trees.grid) > MAX_CELLS:
            outputs = _traverse_trees_with_udf(
                self.names, self.compute, list(inputs.values())
            )
            return rows.withColumn("_walked", outputs).select(
                *rows.columns, "_walked.*"
            )
        cell_id = amount_bin(self.trees.amount_edges)
        for size, name in zip(
            self.trees.grid[1:], ("tx_type_idx", "dest_external", "hour")
        ):
            cell_id = cell_id * size + inputs[name].cast("int")
        lookup_df = broadcast(rows.sparkSession.createDataFrame(self._per_cell))
        joined_df = rows.withColumn("_cell", cell_id).join(lookup_df, "_cell", "left")
        return joined_df.select(*rows.columns, *self.names)

    @cached_property
    def _per_cell(self) -> pa.Table:
        cells = np.indices(self.trees.grid).reshape(len(FEATURES), -1)
        amounts = np.append(self.trees.amount_edges, np.inf)[cells[0]]
        outputs = self.compute(np.vstack([amounts, cells[1:]]))
        cell_ids = np.arange(len(amounts), dtype=np.int32)
        return pa.table({"_cell": cell_ids, **dict(zip(self.names, outputs.T))})


def _traverse_trees_with_udf(
    names: Sequence[str], compute: Callable, inputs: list[Column]
) -> Column:
    @arrow_udf(layout(**dict.fromkeys(names, DOUBLE)))
    def walk_trees(*features: pa.Array) -> pa.Array:
        outputs = compute(np.vstack([np.asarray(feature) for feature in features]))
        return pa.StructArray.from_arrays(list(outputs.T), names)

    return walk_trees(*inputs)
