"""Exact substring deduplication across a corpus using distributed suffix arrays.

Only suffixes with the same first ``width`` bytes need to be co-located. Those bytes contain the
same *anchor* (minimizer), the shorter substring with the minimum hash, so suffixes are partitioned
by anchor. Consecutive suffixes usually share an anchor and are shuffled as one chunk, or *piece*.
Each task builds suffix arrays over its pieces with the difference-cover algorithm and compares the
prefixes of adjacent suffixes.

Three lossless optimizations reduce shuffle size and skew. Pieces whose anchor occurs only once are
filtered out. At most two copies of each piece are sorted, and the result applies to all copies.
Pieces whose anchor is too frequent for one suffix array are re-chunked with longer anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from riskweir.llm.batches import (
    as_bytes,
    block_bounds,
    merge_spans,
    sizes_to_offsets,
    split_around_spans,
    map_texts,
    concat_ranges,
    run_bounds,
    align_batches_to_groups,
)
from riskweir.llm.columns import ColumnBuilder, keyed_texts, text_key, text_or_empty
from riskweir.llm.suffix_array import build_suffix_array
from riskweir.sources.storage import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

WIDTH, MAX_WIDTH = 400, 2048
# Target suffix array size. Pieces from multiple anchors are batched into one array.
ARRAY_BYTES = 2**15
# An anchor is re-chunked if its deduplicated pieces exceed this size.
MAX_ANCHOR_BYTES = 2**18

_SUFFIXES_AT_ONCE = 2**15
# Approximate number of suffixes per piece in periodic text, where the same anchor keeps recurring.
_PERIODIC_SUFFIXES = 256
_PLACE_MASK = np.uint64(2**17 - 1)
_BASE = 0x9E3779B97F4A7C15
_PIECES = "array<struct<offset: long, size: long, anchor: long, recurs: boolean, piece: binary>>"


def remove_repeated_spans(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Add ``removed`` (maximal spans of repeated bytes) and ``kept_bytes`` (the remaining bytes).

    A byte is repeated if it lies in a substring of ``width`` UTF-8 bytes that also occurs at
    another position in any text. All occurrences are removed, so duplicate rows lose all their
    bytes. Nothing is removed from null or empty texts, or those shorter than ``width``. Long texts
    are searched in full. A span may end mid-character. Only the ``text`` column is read.
    """
    builder = ColumnBuilder(documents)
    spans = _look_up_spans(builder, width)
    return_type = "removed array<struct<start: long, end: long>>, kept_bytes binary"
    result = builder.once(map_texts(_remove_spans, return_type, text_or_empty(), spans))
    return builder.finish(removed=result["removed"], kept_bytes=result["kept_bytes"])


def trim_repeated_spans(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Strip the spans found by ``remove_repeated_spans`` from ``text``.

    Nulls and texts without repeats are unchanged. Partially removed characters are dropped
    entirely, so the result is valid UTF-8.
    """
    builder = ColumnBuilder(documents)
    spans = _look_up_spans(builder, width)
    text_to_trim = when(spans.isNotNull(), text_or_empty()).otherwise("")
    trimmed = builder.once(map_texts(_trim_text, "string", text_to_trim, spans))
    return builder.finish(text=coalesce(trimmed, col("text").cast("string")))


def _look_up_spans(builder: ColumnBuilder, width: int) -> Column:
    """Return the spans covering each row's repeated bytes, or null if there are none."""
    if not 0 < width <= MAX_WIDTH:
        raise ValueError(f"width must be from 1 to {MAX_WIDTH}")

    def compute_spans_per_text() -> DataFrame:
        spans = _repeated_spans(
            keyed_texts(builder.rows), _AnchorChunker(width, slack=width * 3 // 4)
        )
        return spans.groupBy("key").agg(
            collect_set(array("start", "end")).alias("spans")
        )

    spans_by_key = materialize_result(builder.rows.sparkSession, compute_spans_per_text)
    return builder.look_up(spans_by_key, builder.add(text_key()))["spans"]


@dataclass(frozen=True)
class _AnchorChunker:
    """Splits texts into pieces using anchors of ``width - slack`` bytes."""

    width: int
    slack: int

    def __call__(self, text: bytes) -> list[tuple[int, int, int, bool, bytes]]:
        """Return each piece's offset, size, anchor, whether the anchor recurs in it, and digest."""
        pieces, overlap = [], self.width - 1
        for offset in range(0, len(text) - overlap, _SUFFIXES_AT_ONCE):
            bounds, anchors, recurs = self._runs(
                text[offset : offset + _SUFFIXES_AT_ONCE + overlap]
            )
            for (start, end), *anchor_info in zip(
                pairwise((offset + bounds).tolist()), anchors, recurs
            ):
                piece = text[start : end + overlap]
                pieces.append((start, len(piece), *anchor_info, xxh3_128_digest(piece)))
        return pieces

    def _runs(self, text: bytes) -> tuple[np.ndarray, list[int], list[bool]]:
        """Group consecutive suffixes by anchor and return bounds, anchors and recurrence flags."""
        hashes = self._hashes(text)
        positions = self._least_places(hashes)
        bounds = run_bounds(positions)
        anchors = hashes[positions[bounds[:-1]]].view(np.int64)
        segment_ids = bounds[:-1] // _PERIODIC_SUFFIXES
        is_boundary = np.ones(len(bounds), bool)
        is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
            segment_ids[1:] != segment_ids[:-1]
        )
        splits = np.flatnonzero(is_boundary)
        return (
            bounds[splits],
            anchors[splits[:-1]].tolist(),
            (np.diff(splits) > 1).tolist(),
        )

    def _hashes(self, text: bytes) -> np.ndarray:
        """Compute the polynomial rolling hash of every anchor-length substring."""
        (powers, inverses), length = self._powers, self.width - self.slack
        prefix_sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(text, np.uint8) * powers[1 : len(text) + 1],
            out=prefix_sums[1:],
        )
        return (prefix_sums[length:] - prefix_sums[:-length]) * inverses[
            : len(prefix_sums) - length
        ]

    def _least_places(self, hashes: np.ndarray) -> np.ndarray:
        """Locate the leftmost minimum hash within the first ``width`` bytes of each suffix."""
        minima = hashes & ~_PLACE_MASK | np.arange(len(hashes), dtype=np.uint64)
        window_size = 1
        while window_size <= self.slack:
            step = min(window_size, self.slack + 1 - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        return minima & _PLACE_MASK

    @cached_property
    def _powers(self) -> list[np.ndarray]:
        size = _SUFFIXES_AT_ONCE + self.width
        return [
            np.full(size, base, np.uint64).cumprod()
            for base in (_BASE, pow(_BASE, -1, 2**64))
        ]


def _repeated_spans(texts: DataFrame, chunker: _AnchorChunker) -> DataFrame:
    """Return possibly overlapping ``(key, start, end)`` spans covering all repeated bytes."""
    pieces = materialize(
        texts.select("key", inline(map_texts(chunker, _PIECES, col("text"))))
    )
    capped_count = least("count", lit(2))
    is_shared = (F.sum("count") > 1) | bool_or("recurs")
    # With no slack the anchor is the full prefix, so its few distinct pieces differ only in length.
    is_heavy = lit(chunker.slack > 0) & (
        F.sum(capped_count * col("size")) > MAX_ANCHOR_BYTES
    )
    shared_anchors, metrics = materialize_with_metrics(
        pieces.groupBy("anchor", "size", xxhash64("piece"))
        .agg(count("*").alias("count"), bool_or("recurs").alias("recurs"))
        .groupBy("anchor")
        .agg(is_shared.alias("is_shared"), is_heavy.alias("is_heavy"))
        .filter("is_shared"),
        heavy=count_if("is_heavy"),
    )
    candidates = materialize(
        _fetch_piece_texts(pieces.join(shared_anchors, "anchor"), texts)
    )
    spans = (
        candidates.filter("NOT is_heavy")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_repeats_in_batches, chunker.width),
            "key binary, start long, end long",
        )
    )
    if metrics["heavy"]:
        finer_chunker = _AnchorChunker(chunker.width, chunker.slack // 16)
        spans = spans.union(
            _repeated_spans(
                candidates.filter("is_heavy").select("key", "text"), finer_chunker
            )
        )
    piece_spans = materialize(
        _merge_piece_spans(spans).withColumnRenamed("key", "piece")
    )
    absolute_bounds = [
        (col("offset") + col(name)).alias(name) for name in ("start", "end")
    ]
    return pieces.join(piece_spans, "piece").select("key", *absolute_bounds)


def _merge_piece_spans(spans: DataFrame) -> DataFrame:
    """Merge each piece's overlapping or adjacent spans before the join fans them out to its copies.

    Pieces are short, so the window partitions stay small.
    """
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _fetch_piece_texts(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Return up to two copies of each piece, with its bytes as ``text`` and digest as ``key``."""
    # Spark also applies this limit before the shuffle, so frequent pieces do not cause skew.
    copy_number = row_number().over(
        Window.partitionBy("piece").orderBy("key", "offset")
    )
    request = struct("offset", "size", "anchor", "is_heavy", col("piece").alias("key"))
    requests = (
        pieces.withColumn("copy", copy_number)
        .filter("copy <= 2")
        .groupBy("key")
        .agg(collect_list(request).alias("requests"))
    )

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_requests = pa.RecordBatch.from_struct_array(
                batch["requests"].flatten()
            )
            parent_indices = pc.list_parent_indices(batch["requests"]).to_numpy()
            source_texts = batch["text"].to_numpy(zero_copy_only=False)[parent_indices]
            offsets = flat_requests["offset"].to_numpy()
            sizes = flat_requests["size"].to_numpy()
            for start, end in block_bounds(sizes):
                block = zip(
                    source_texts[start:end], offsets[start:end], sizes[start:end]
                )
                piece_texts = pa.array(
                    [text[pos : pos + size] for text, pos, size in block], pa.binary()
                )
                metadata = flat_requests[start:end].select(
                    ["anchor", "is_heavy", "key"]
                )
                yield metadata.append_column("text", piece_texts)

    requested_texts = texts.dropDuplicates(["key"]).join(requests, "key").drop("key")
    return requested_texts.mapInArrow(
        extract_pieces, "anchor long, is_heavy boolean, key binary, text binary"
    )


def _find_repeats_in_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "anchor"):
        bounds = run_bounds(batch["anchor"].to_numpy())
        pieces = as_bytes(batch["text"])
        bytes_per_anchor = np.diff(
            sizes_to_offsets(pc.binary_length(batch["text"]))[bounds]
        )
        matches = []
        for lo, hi in block_bounds(bytes_per_anchor, ARRAY_BYTES):
            piece_indices, starts, ends = _adjacent_matches(
                pieces[bounds[lo] : bounds[hi]], width
            )
            matches.append((bounds[lo] + piece_indices, starts, ends))
        piece_indices, starts, ends = map(np.concatenate, zip(*matches))
        yield pa.record_batch(
            {"key": batch["key"].take(piece_indices), "start": starts, "end": ends}
        )


def _adjacent_matches(pieces: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Compare adjacent sorted suffixes and return each repeated span's piece index, start and end."""
    data = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8)
    offsets = sizes_to_offsets([len(piece) + 1 for piece in pieces])
    # End each piece with a unique sentinel so that common prefixes cannot cross piece boundaries.
    symbols = data.astype(np.int64) + 1
    symbols[offsets[1:] - 1] = 257 + np.arange(len(pieces))
    has_full_prefix = np.zeros(len(data), bool)
    has_full_prefix[concat_ranges(offsets[:-1], offsets[1:] - width)] = True

    suffix_array = build_suffix_array(symbols)
    suffix_array = np.compress(has_full_prefix[suffix_array], suffix_array)
    prefixes = sliding_window_view(data, width)[suffix_array]
    matches = np.flatnonzero((prefixes[1:] == prefixes[:-1]).all(axis=1))

    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_array[matches]] = is_repeated[suffix_array[matches + 1]] = True
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    piece_indices = np.searchsorted(offsets, starts, "right") - 1
    return (
        piece_indices,
        starts - offsets[piece_indices],
        ends - offsets[piece_indices] + width - 1,
    )


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    merged_spans = merge_spans(spans or [])
    return merged_spans, b"".join(split_around_spans(text, merged_spans))


def _trim_text(text: bytes, spans: list[list[int]] | None) -> str | None:
    if spans is None:
        return None
    return "".join(
        part.decode(errors="ignore")
        for part in split_around_spans(text, merge_spans(spans))
    )
