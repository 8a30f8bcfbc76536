"""Skew-resistant running sums, row numbers and joins.

A window function sends all rows of a key to one task. These operators use a bounded sample to
detect hot keys and split each into range buckets on its sort order. The window runs per bucket,
offset by the total of the preceding buckets. Sampling affects only the cut points, never the result.
Building a plan triggers the sampling job and rescans the input, so materialize costly inputs first.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    is_valid_utf8,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rand,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from riskweir.operators.projection import alias_columns, with_expensive_columns
from riskweir.schemas import LONG, TEXT, layout
from riskweir.sources.storage import create_local_dataframe, materialize_with_metrics

# A key is hot at about 32,000 rows or more, with about 8,000 rows per bucket. If that would exceed
# MAX_CUTS cut points, bucket size scales with the table, and any key larger than one bucket is hot.
SAMPLE_RATE = 1 / 1024
HEAVY_SAMPLES = 32
SAMPLES_PER_PIECE = 8
MAX_CUTS = 16_384
# Hot key ids are pushed down as a scan filter only within these count and length limits.
MAX_IDS, MAX_ID_BYTES = 100, 128

BROADCAST_BYTES = 32 * 2**20
# Maximum number of duplicates of a row that one task explodes at a time.
COPIES_PER_CHUNK = 100_000


def key_hash(*keys: str | Column) -> Column:
    """Return a 64-bit hash of zero or more columns."""
    return xxhash64(lit(0), *keys)


def partitioned_by(*keys: str | Column) -> WindowSpec:
    """Return a ``Window.partitionBy`` spec optimized for keys with a common prefix.

    Spark compares the first eight bytes of the first key before falling back to full row
    comparison, so a leading hash makes the window's sort much cheaper.
    """
    return Window.partitionBy(key_hash(*keys), *keys)


@dataclass(frozen=True)
class Cuts:
    """Range bucket boundaries for hot keys: ``points`` maps each key hash to ascending cut points.

    ``ids`` holds the hot keys' values in the first key column, if they are a few short strings.
    """

    keys: Sequence[str]
    points: dict[int, list[tuple]]
    ids: Sequence[str] = ()

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column],
        limit: int = MAX_CUTS,
    ) -> "Cuts":
        """Sample up to ``limit`` cut points. ``order`` must be non-null integers or strings."""
        # Downsample on every core, regardless of the number of input partitions.
        max_samples = limit * SAMPLES_PER_PIECE
        num_tasks = rows.sparkSession.sparkContext.defaultParallelism
        index_in_partition = monotonically_increasing_id() % 2**33
        sample = (
            rows.select(key_hash(*keys), _literal_safe_key(rows, keys), *order)
            .sample(SAMPLE_RATE, seed=0)
            .repartition(num_tasks)
            .sortWithinPartitions(rand(0))
            .filter(index_in_partition <= max_samples // num_tasks)
            .collect()[:max_samples]
        )
        points = {}
        is_downsampled = len(sample) == max_samples
        for hash_value, group in groupby(
            sorted(sample, key=itemgetter(0)), key=itemgetter(0)
        ):
            order_values = sorted(row[2:] for row in group)
            if len(order_values) > (
                SAMPLES_PER_PIECE if is_downsampled else HEAVY_SAMPLES
            ):
                points[hash_value] = sorted(
                    set(order_values[SAMPLES_PER_PIECE::SAMPLES_PER_PIECE])
                )
        ids = {row[1] for row in sample if row[0] in points}
        return cls(
            keys, points, () if None in ids or len(ids) > MAX_IDS else sorted(ids)
        )

    def is_heavy(self) -> Column:
        """Return a predicate matching hot keys. It lets a scan skip row groups of other ids."""
        return self._is_listed() & key_hash(*self.keys).isin(list(self.points))

    def with_piece(
        self, rows: DataFrame, name: str, order: Sequence[Column]
    ) -> DataFrame:
        """Add a bucket id as ``name``: increasing with ``order`` for hot keys, otherwise 0.

        Rows equal to a cut point get their own odd-numbered bucket. They are all tied, so they
        can be spread across tasks.
        """
        if not self.points:
            return rows.withColumn(name, lit(0))
        order_types = [field.dataType for field in rows.select(*order).schema]
        cut_fields = {
            f"_axis_{i}": ArrayType(data_type)
            for i, data_type in enumerate(order_types)
        }
        cut_rows = [
            {"_hash": h, **dict(zip(cut_fields, zip(*cuts)))}
            for h, cuts in self.points.items()
        ]
        cuts_df = create_local_dataframe(
            rows.sparkSession, cut_rows, layout(_hash=LONG, **cut_fields)
        )
        join_condition = (key_hash(*self.keys) == col("_hash")) & self._is_listed()
        joined = rows.join(broadcast(cuts_df), join_condition, "left")

        def compare_cut_point(index: Column) -> tuple[Column, Column]:
            is_below, is_equal = lit(False), lit(True)
            for cut_col, value in zip(cut_fields, order):
                is_below |= is_equal & (get(cut_col, index) < value)
                is_equal &= get(cut_col, index) == value
            return is_below, is_equal

        # Binary search, unrolled into projections because they support codegen and lambdas do not.
        joined = joined.withColumn("_passed", lit(0))
        cut_index = col("_passed")
        for bit in reversed(range(max(map(len, self.points.values())).bit_length())):
            is_below, _ = compare_cut_point(cut_index + (2**bit - 1))
            joined = joined.withColumn(
                "_passed", cut_index + when(is_below, 2**bit).otherwise(0)
            )
        _, is_on_cut = compare_cut_point(cut_index)
        bucket_id = 2 * cut_index + when(is_on_cut, 3).when(
            col("_hash").isNull(), 0
        ).otherwise(2)
        return with_expensive_columns(joined, {name: bucket_id}).select(
            *rows.columns, name
        )

    def _is_listed(self) -> Column:
        if not self.ids:
            return lit(True)
        first_key = col(self.keys[0])
        is_hot_id = first_key.isin(self.ids)
        return (
            first_key.isNull() | is_hot_id
            if "" in self.ids
            else first_key.isNotNull() & is_hot_id
        )


def with_preceding_sum(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    order: Column,
    weight: Column,
    identity: Sequence[str],
    within: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over rows with the same keys and a smaller ``order``.

    ``within`` limits the lookback to that distance in ``order``, inclusive. ``identity`` lists
    the columns that distinguish tied rows.
    """
    order_col = col("_at")
    sign = col("_sign")
    bucket_id = col("_piece")
    events = rows.withColumns({"_at": order, "_weight": weight, "_sign": lit(1)})
    cuts = Cuts.find(events, keys, [order_col])
    if within and cuts.points:
        events, cuts = _with_expiry_events(
            events, cuts, within, kept=[*keys, *identity]
        )
    tie_salt = when(bucket_id % 2 == 1, xxhash64(*identity))
    window_spec = partitioned_by(*keys, bucket_id, tie_salt).orderBy(order_col)

    def sum_up_to(offset: int) -> Column:
        frame = window_spec.rangeBetween(Window.unboundedPreceding, offset)
        return zeroifnull(F.sum("_weight").over(frame))

    total = col("_carried") + sum_up_to(-1)
    if within:
        # Two cumulative frames take linear time, whereas Spark recomputes a sliding frame per row.
        total -= when(bucket_id == 0, sum_up_to(-1 - within)).otherwise(0)
    summed = _with_range_buckets(events, cuts, [order_col], col("_weight")).withColumn(
        name, total
    )
    return summed.filter(sign == 1).select(*rows.columns, name)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column,
    identity: Sequence[str],
    aggregates: Mapping[str, Column],
    combine: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add two structs of partial aggregates over rows with the same keys and a smaller ``order``.

    ``near`` holds the ``aggregates`` within the row's own bucket. ``far`` holds those of preceding
    buckets, merged by ``combine`` over the window passed to it, and is null unless the key is hot.
    The caller merges the two. No subtraction is used, so sums of doubles keep their precision.
    """
    order_col = col("_at")
    bucket_id = col("_piece")
    events = rows.withColumn("_at", order)
    cuts = Cuts.find(events, keys, [order_col])
    bucketed = cuts.with_piece(events, "_piece", [order_col])
    tie_salt = when(bucket_id % 2 == 1, xxhash64(*identity))
    prior_rows = partitioned_by(*keys, bucket_id, tie_salt).orderBy(order_col)
    prior_rows = prior_rows.rangeBetween(Window.unboundedPreceding, -1)
    local_aggs = struct(
        *(value.over(prior_rows).alias(name) for name, value in aggregates.items())
    )
    prior_buckets = (
        Window.partitionBy(*keys)
        .orderBy(bucket_id)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # There are at most three buckets per cut point, so MAX_CUTS bounds this table at any input size.
    prior_aggs = (
        cuts.with_piece(events.filter(cuts.is_heavy()), "_piece", [order_col])
        .groupBy(*keys, bucket_id)
        .agg(*alias_columns(aggregates))
        .select(
            *keys,
            bucket_id,
            struct(*alias_columns(combine(prior_buckets))).alias("far"),
        )
    )
    joined = null_safe_join(
        bucketed.withColumn("near", local_aggs),
        broadcast(prior_aggs),
        [*keys, "_piece"],
        "left",
    )
    return joined.select(*rows.columns, "near", "far")


def with_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add ``name``: the 1-based row number per key. ``order`` must have no ties."""
    bucketed = _with_range_buckets(rows, Cuts.find(rows, keys, order), order, lit(1))
    local_row_number = row_number().over(
        partitioned_by(*keys, "_piece").orderBy(*order)
    )
    return bucketed.select(
        *rows.columns, (col("_carried") + local_row_number).alias(name)
    )


def with_duplicate_index(rows: DataFrame, name: str) -> DataFrame:
    """Add ``name``: a 0-based index within each group of duplicate rows.

    Duplicates are counted before the shuffle. Large groups are repartitioned in chunks, then exploded.
    """
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("_copies"))
    num_copies = col("_copies")
    chunk_start = col("_first")
    chunk_size = lit(COPIES_PER_CHUNK)
    overflow_chunks = (
        counts.filter(num_copies > chunk_size)
        .withColumn("_first", explode(sequence(chunk_size, num_copies - 1, chunk_size)))
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *rows.columns, "_first"
        )
    )
    chunks = counts.withColumn("_first", lit(0)).union(overflow_chunks)
    indices = sequence(chunk_start, least(chunk_start + chunk_size, num_copies) - 1)
    return chunks.select(*rows.columns, explode(indices).alias(name))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on shared key columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


class Lookup:
    """A materialized lookup table with one row per key and a size estimate, for skewed joins."""

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        string_cols = [field.name for field in table.schema if field.dataType == TEXT]
        row_bytes = octet_length(concat_ws("", *string_cols)) + 16 * len(table.columns)
        self.keys = keys
        self.table, metrics = materialize_with_metrics(
            table, rows=count("*"), size=F.sum(row_bytes)
        )
        self.rows = metrics["rows"]
        self.size = metrics["size"] or 0

    def join(self, rows: DataFrame, how: str = "inner", **aliases: str) -> DataFrame:
        """Join the lookup to ``rows`` on its keys, after renaming its columns per ``aliases``.

        A small lookup is broadcast. Otherwise hot keys are salted, and only their lookup rows
        are replicated.
        """
        table = self.table.toDF(
            *[aliases.get(name, name) for name in self.table.columns]
        )
        keys = [aliases.get(key, key) for key in self.keys]
        if self.size <= BROADCAST_BYTES:
            return null_safe_join(rows, broadcast(table), keys, how)
        salt_factor = 4 * rows.sparkSession.sparkContext.defaultParallelism
        num_salts = when(Cuts.find(rows, keys, []).is_heavy(), salt_factor).otherwise(1)
        salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), num_salts))
        replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _literal_safe_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the first key (null as empty) if it is safe to use as a string literal, else null."""
    if not keys or rows.schema[keys[0]].dataType != TEXT:
        return lit(None).cast(TEXT)
    first_key = coalesce(keys[0], lit(""))
    return when(
        (octet_length(first_key) <= MAX_ID_BYTES) & is_valid_utf8(first_key), first_key
    )


def _with_expiry_events(
    events: DataFrame, cuts: Cuts, within: int, kept: Sequence[str]
) -> tuple[DataFrame, Cuts]:
    """Add an offsetting expiry event per hot key row, since window frames cannot cross buckets."""
    sign = col("_sign")
    signs = when(cuts.is_heavy(), lit([1, -1])).otherwise(lit([1]))
    # Null out the payload of expiry events to reduce shuffle size.
    columns = {
        n: when(sign == 1, col(n)) for n in events.columns if n not in (*kept, "_sign")
    }
    columns["_at"] = col("_at") + when(sign == 1, 0).otherwise(within)
    columns["_weight"] = col("_weight") * sign
    cut_points = {
        h: sorted({*p, *((value + within,) for (value,) in p)})
        for h, p in cuts.points.items()
    }
    signed_events = events.withColumn("_sign", explode(signs)).withColumns(columns)
    return signed_events, replace(cuts, points=cut_points)


def _with_range_buckets(
    rows: DataFrame, cuts: Cuts, order: Sequence[Column], weight: Column
) -> DataFrame:
    """Add ``_piece`` (bucket id) and ``_carried`` (total weight of the key's preceding buckets)."""
    bucketed = cuts.with_piece(rows, "_piece", order)
    keys = cuts.keys
    if not cuts.points:
        return bucketed.withColumn("_carried", lit(0).cast("long"))
    prior_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # There are at most three buckets per cut point, so MAX_CUTS bounds this table at any input size.
    bucket_offsets = (
        cuts.with_piece(rows.filter(cuts.is_heavy()), "_piece", order)
        .groupBy(*keys, "_piece")
        .agg(F.sum(weight).alias("_total"))
        .select(*keys, "_piece", F.sum("_total").over(prior_buckets).alias("_carried"))
    )
    joined = null_safe_join(
        bucketed, broadcast(bucket_offsets), [*keys, "_piece"], "left"
    )
    return joined.fillna(0, ["_carried"])
