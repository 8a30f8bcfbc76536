"""2D dominance sums: totals over points that are earlier on two axes, e.g. event and arrival time.

A window frame cannot express this, and a self-join would be quadratic. Non-skewed keys are each
summed within a single task. Skewed keys are partitioned into a grid, where a point's predecessors
lie in its own column, in its own row, or in whole cells to the lower left. Each of these three
cases is the same problem on a group of bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from riskweir.operators.skew import Cuts, null_safe_join

# Split points per axis. Bounds the number of grid cells, which are summed in one group per key.
GRID_CUTS = 1_024
# Small groups are hashed into buckets of roughly this many points and processed together.
POINTS_PER_BUNDLE = 50_000


def sum_dominated(points: DataFrame, key: str) -> DataFrame:
    """For each point, sum ``weight`` over same-key points with smaller ``x`` and ``(y, id)``.

    Returns partial sums with columns ``id``, ``weight`` and ``total``. Each point has up to three
    rows, whose totals add up to its dominance sum.
    """
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(4 * parallelism, points.count() // POINTS_PER_BUNDLE)
    x_order = [col("x")]
    y_order = [col("y"), col("id")]
    x_splits = Cuts.find(points, [key], x_order, GRID_CUTS)
    if not x_splits.points:
        single_strip = points.withColumn("strip", lit(0))
        return _sum_in_strips(single_strip, key, num_buckets).select(
            "id", "weight", "total"
        )

    grid_col, grid_row = col("column"), col("row")
    binned = x_splits.with_piece(points, "column", x_order)
    y_splits = Cuts.find(points.filter(x_splits.is_heavy()), [key], y_order, GRID_CUTS)
    skewed = y_splits.with_piece(binned.filter(x_splits.is_heavy()), "row", y_order)

    # Points on a split boundary have the same x, so none of them dominates another.
    column_strips = _assign_strips(
        binned.filter(grid_col % 2 == 0), key, strip=grid_col, x=col("x")
    )
    row_strips = _assign_strips(skewed, key, strip=-1 - grid_row, x=grid_col)
    strip_sums = _sum_in_strips(column_strips.unionByName(row_strips), key, num_buckets)

    cells = skewed.groupBy(key, "column", "row").agg(F.sum("weight").alias("weight"))
    cells = cells.withColumns(
        {"strip": lit(0), "x": grid_col, "y": grid_row, "id": lit(0)}
    )
    lower_left = _sum_in_strips(cells, key, num_buckets).select(
        key, "column", "row", "total"
    )
    cell_sums = null_safe_join(skewed, lower_left, [key, "column", "row"], "inner")
    return strip_sums.select("id", "weight", "total").unionByName(
        cell_sums.select("id", "weight", "total")
    )


def _assign_strips(points: DataFrame, key: str, strip: Column, x: Column) -> DataFrame:
    return points.select(
        key, strip.alias("strip"), x.cast("long").alias("x"), "y", "id", "weight"
    )


def _sum_in_strips(points: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Add each point's dominance sum within its key and ``strip`` as ``total``, dropping zeros."""

    def sum_bucket(table: pa.Table) -> pa.Table:
        key_indices = (
            table[key]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices
        )
        strip, x, y, ids, weight = (
            table[name].to_numpy() for name in ("strip", "x", "y", "id", "weight")
        )
        group = _dense_rank(key_indices.to_numpy(), strip)
        # Rank groups ascending on x and descending on y, so no point dominates across groups.
        total = _sum_lower_left(
            _dense_rank(group, x), _dense_rank(-group, y, ids), weight
        )
        return table.append_column("total", pa.array(total)).filter(total != 0)

    bucketed = points.withColumn(
        "bundle", pmod(xxhash64(key, "strip"), lit(num_buckets))
    )
    schema = StructType(list(bucketed.schema)).add("total", "long")
    return bucketed.groupBy("bundle").applyInArrow(sum_bucket, schema)


def _dense_rank(*columns: np.ndarray) -> np.ndarray:
    order = np.lexsort(columns[::-1])
    is_new_rank = np.any([np.diff(column[order]) != 0 for column in columns], axis=0)
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(is_new_rank)
    return ranks


def _sum_lower_left(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Compute dominance sums by sorting on ``y`` and radix-partitioning on the bits of ``x``.

    At each bit, points in the upper half of a range add the prefix sum of its lower half.
    """
    total = np.zeros(len(x), np.int64)
    order = np.lexsort((-x, y))
    for bit in reversed(range(int(x.max()).bit_length())):
        high_bits = x[order] >> bit
        is_upper = (high_bits & 1).astype(bool)
        lower_weights = np.where(is_upper, 0, weight[order])
        prefix_sum = np.cumsum(lower_weights) - lower_weights
        is_range_start = np.diff(high_bits >> 1, prepend=-1) != 0
        range_start = np.maximum.accumulate(
            np.where(is_range_start, np.arange(len(x)), 0)
        )
        total[order[is_upper]] += (prefix_sum - prefix_sum[range_start])[is_upper]
        order = np.concatenate([order[~is_upper], order[is_upper]])
    return total
