"""Running Python over texts inside tasks, a bounded block at a time."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 2**20


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Where consecutive items of these sizes start, followed by their total."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, concatenated."""
    offsets = sizes_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def block_bounds(
    sizes: ArrayLike, limit: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive blocks that exceed ``limit`` by their last item at most."""
    return pairwise(run_bounds(sizes_to_offsets(sizes)[:-1] // limit).tolist())


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The values of a binary array."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def map_text_blocks(
    function: Callable[..., Iterable],
    returns: str,
    text: Column,
    *others: Column,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """The values that ``function`` gives for a list of texts as bytes, and lists of the others.

    ``text`` must not be null. Structs are returned as tuples.
    """
    kind = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(kind)

    def over_texts(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start, end in block_bounds(pc.binary_length(texts), block_bytes):
            lists = [column[start:end].to_pylist() for column in columns]
            results.append(
                pa.array(function(as_bytes(texts[start:end]), *lists), arrow_type)
            )
        return pa.concat_arrays(results)

    return arrow_udf(over_texts, kind)(text.cast("binary"), *others)


def map_texts(
    function: Callable, returns: str, text: Column, *others: Column
) -> Column:
    """Like ``per_block``, for a function of one row."""
    return map_text_blocks(partial(map, function), returns, text, *others)


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that none ends within a group."""
    unfinished = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        last = int(run_bounds(rows[key].to_numpy())[-2])
        if last:
            yield rows[:last]
        unfinished = [rows[last:]]
    yield from unfinished


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The maximal runs that half-open spans cover, in order."""
    runs = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def split_around_spans(text: str | bytes, runs: list[tuple[int, int]]) -> list:
    """The parts of a text before, between and after disjoint runs."""
    edges = [(0, 0), *runs, (len(text), len(text))]
    return [text[start:end] for (_, start), (end, _) in pairwise(edges)]
