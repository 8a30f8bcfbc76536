"""A multi-index Hamming join on signatures of 8-bit symbols.

A signature is split into chunks. By the pigeonhole principle, two signatures that differ in fewer
than ``chunks * (errors + 1)`` symbols have a chunk that differs in at most ``errors``. Masking each
combination of that many symbols gives a few probe keys per chunk, and such a pair shares a key.

Items have a unique ``id`` and a packed ``signature``. Inputs to joins on skewed keys are
materialized first, because adaptive execution splits a skewed join only between plain shuffles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    signum,
    when,
    xxhash64,
    zip_with,
)

from riskweir.llm.batches import run_bounds, align_batches_to_groups
from riskweir.sources.storage import materialize

# Larger buckets are split into blocks of about this many items and compared in tiles (block pairs).
BLOCK_ITEMS = 512

# Bit offsets for packed keys. A cell holds a chunk's symbols with the chunk index above them.
# A bucket holds a masked cell with the mask index above it.
_CHUNK_SHIFT, _MASK_SHIFT = 48, 56

# Takes a batch of items and both row indices of each pair; returns a mask of the pairs to keep.
PairFilter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SignatureLayout:
    """The number of chunks per signature, symbols per chunk, and mismatches allowed per chunk."""

    chunks: int = 32
    symbols: int = 6
    errors: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.chunks <= 256 and 0 <= self.errors < self.symbols <= 6):
            raise ValueError(
                "a layout has up to 256 chunks of up to 6 symbols, and fewer errors"
            )

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which every pair is guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def masks(self) -> list[int]:
        """Bitmasks that each clear one combination of ``errors`` symbol positions."""
        position_sets = combinations(range(self.symbols), self.errors)
        return [
            ~sum(0xFF << 8 * pos for pos in positions) for positions in position_sets
        ]

    def pack(self, symbols: np.ndarray) -> np.ndarray:
        """Pack a signature into one integer per chunk."""
        padded = np.zeros((self.chunks, 8), np.uint8)
        padded[:, : self.symbols] = symbols.reshape(self.chunks, self.symbols)
        return padded.view("<i8").ravel()


def find_star_pairs(items: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return pairs ``(a, b)`` within the radius where ``a`` is the minimum id for a chunk of ``b``.

    This gives at most one pair per item and chunk, yet connects nearly all of a dense cluster.
    """
    cells = _explode_cells(items, "id")
    cell_stats = cells.groupBy("cell").agg(
        F.min("id").alias("a"), count("*").alias("size")
    )
    shared_cells = materialize(cell_stats.filter("size > 1").drop("size"))
    pairs = (
        cells.join(shared_cells, "cell")
        .select("a", col("id").alias("b"))
        .filter("a != b")
    )
    with_signatures = join_pair_column(pairs.distinct(), items, "signature")
    errors = zip_with(
        "a_signature", "b_signature", lambda a, b: _hamming_distance(layout, a, b)
    )
    distance = aggregate(errors, lit(0), lambda acc, x: acc + x)
    return with_signatures.filter(distance <= layout.radius).select("a", "b")


def find_pairs_within_radius(
    items: DataFrame, layout: SignatureLayout, screen: PairFilter | None = None
) -> DataFrame:
    """Return each pair ``a < b`` within the radius whose items differ in ``group``, exactly once.

    Items in a bucket's largest group are not compared with each other, so a large cluster that is
    already grouped costs linear time. No task holds more than a few tiles of a bucket. The optional
    ``screen`` filter receives all item columns and drops pairs before the task emits them.
    """
    cells = _explode_cells(items, "id", "group")
    members = materialize(
        cells.join(_filter_multi_group_buckets(cells, layout), "cell").drop("cell")
    )
    tiles = _assign_tiles(members).join(items.drop("group"), "id")
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        partial(_compare_tiles, layout, screen), "a long, b long"
    )


def join_pair_column(pairs: DataFrame, items: DataFrame, name: str) -> DataFrame:
    """Join a column of ``items`` onto both sides of each pair, as ``a_<name>`` and ``b_<name>``."""
    for side in "ba":
        pairs = pairs.join(items.select("id", name).toDF(side, f"{side}_{name}"), side)
    return pairs


def _hamming_distance(layout: SignatureLayout, a: Column, b: Column) -> Column:
    symbol_diffs = (
        a.bitwiseXOR(b).bitwiseAND(0xFF << 8 * i) for i in range(layout.symbols)
    )
    return sum((diff != 0).cast("int") for diff in symbol_diffs)


def _pack_index(value: Column, index_col: str, shift: int) -> Column:
    return value.bitwiseOR(shiftleft(col(index_col).cast("long"), shift))


def _explode_cells(items: DataFrame, *kept: str) -> DataFrame:
    chunks = items.select(*kept, posexplode("signature").alias("number", "chunk"))
    return chunks.select(
        *kept, _pack_index(col("chunk"), "number", _CHUNK_SHIFT).alias("cell")
    )


def _filter_multi_group_buckets(cells: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return the cells of buckets that span multiple groups, at most 256 ** errors per bucket."""
    probes = (
        cells.groupBy("cell")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"))
        .select("*", posexplode(lit(layout.masks)).alias("number", "mask"))
    )
    bucket = _pack_index(col("cell").bitwiseAND(col("mask")), "number", _MASK_SHIFT)
    bucket_window = Window.partitionBy("bucket")
    is_multi_group = F.min("low").over(bucket_window) != F.max("high").over(
        bucket_window
    )
    flagged = probes.withColumn("bucket", bucket).withColumn("is_mixed", is_multi_group)
    return materialize(flagged.filter("is_mixed").select("cell", "bucket"))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign bucket members to tiles, with ``side`` 0 within one block and -1 or 1 across two.

    The largest group of an oversized bucket takes the last blocks, which are paired only with the
    blocks that hold the other groups.
    """
    group_size = col("count")
    is_oversized = F.sum("count") > BLOCK_ITEMS
    isolated_size = when(is_oversized, F.max(group_size)).otherwise(0)
    bucket_plans = materialize(
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            when(is_oversized, max_by("group", group_size)).alias("largest"),
            ceil((F.sum(group_size) - isolated_size) / BLOCK_ITEMS).alias("mixed"),
            ceil(isolated_size / BLOCK_ITEMS).alias("pure"),
        )
    )
    n_mixed = col("mixed")
    n_pure = col("pure")
    id_hash = xxhash64("id")
    in_largest = col("group") == col("largest")
    other_block = col("other")
    block = when(in_largest, n_mixed + pmod(id_hash, n_pure)).otherwise(
        pmod(id_hash, n_mixed)
    )
    other_blocks = sequence(
        lit(0), when(in_largest, n_mixed).otherwise(n_mixed + n_pure) - 1
    )
    tile = xxhash64(
        "bucket", least(block, other_block), greatest(block, other_block)
    ).alias("tile")
    exploded = members.join(bucket_plans, "bucket").withColumn(
        "other", explode(other_blocks)
    )
    return exploded.select(
        tile, "bucket", "id", "group", signum(block - other_block).alias("side")
    )


def _compare_tiles(
    layout: SignatureLayout,
    screen: PairFilter | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    masks = np.array(layout.masks)
    for batch in align_batches_to_groups(batches, "tile"):
        bucket, ids, group, side = (
            batch[c].to_numpy() for c in ("bucket", "id", "group", "side")
        )
        signatures = (
            batch["signature"].flatten().to_numpy().reshape(len(batch), layout.chunks)
        )
        probe_index = (bucket >> _CHUNK_SHIFT & 0xFF) * len(masks) + (
            bucket >> _MASK_SHIFT
        )
        for a, b in _row_pairs(batch["tile"].to_numpy()):
            is_candidate = (side[a] + side[b] == 0) & (group[a] != group[b])
            a, b = a[is_candidate], b[is_candidate]
            diffs = signatures[a] ^ signatures[b]
            errors = np.bitwise_count((diffs.view(np.uint8) != 0).view(np.uint64))
            matches = np.flatnonzero(errors.sum(axis=1) <= layout.radius)
            matches = (
                matches[screen(batch, a[matches], b[matches])] if screen else matches
            )
            if not len(matches):
                continue
            a, b = a[matches], b[matches]
            # A matching pair can share many probes. Emit it only for the first to avoid duplicates.
            is_shared = (diffs[matches, :, None] & masks) == 0
            is_first_probe = (
                is_shared.reshape(len(a), -1).argmax(axis=1) == probe_index[a]
            )
            pair_ids = ids[a[is_first_probe]], ids[b[is_first_probe]]
            yield pa.record_batch(
                {"a": np.minimum(*pair_ids), "b": np.maximum(*pair_ids)}
            )


def _row_pairs(tile_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs within each tile, at offset 1, then offset 2, and so on."""
    bounds = run_bounds(tile_ids)
    indices = np.arange(len(tile_ids))
    tile_ends = np.repeat(bounds[1:], np.diff(bounds))
    for offset in range(1, np.diff(bounds).max()):
        indices = indices[indices + offset < tile_ends[indices]]
        yield indices, indices + offset
