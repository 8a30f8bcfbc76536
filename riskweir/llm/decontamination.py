"""Detect benchmark contamination in documents using word-level Wu-Manber search.

The benchmark is shipped to the executors, so documents are neither shuffled nor exploded into
n-grams. A benchmark too large to ship at once is partitioned by size, with one scan per partition.
"""

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from riskweir.llm.batches import sizes_to_offsets, map_text_blocks, concat_ranges
from riskweir.llm.columns import ColumnBuilder, text_key, text_or_empty
from riskweir.llm.wu_manber import PatternSet
from riskweir.sources.storage import materialize

WINDOW_WORDS = 10
# Target bytes of benchmark text per scan. The lookup tables use about 15x as much memory.
PART_BYTES = 4 * 2**20

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_FOLDED = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_FOUND = "n_words long, hit_words array<long>, item_ids array<string>"
_LISTS = ("hit_words", "item_ids")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (word indices), sorted ``item_ids``, and ``contaminated``.

    Each benchmark item has an ``item_id`` and a ``text``, which is split into n-grams of
    ``ngram_size`` words. A shorter item forms a single n-gram. A document word is a hit if it is
    part of a matching n-gram. Tokenization splits on non-alphanumeric ASCII and lowercases A-Z.

    Texts are searched in full, and null text has no words. Item IDs are deduplicated; an item with
    a null ID produces hits but is omitted from ``item_ids``. Duplicate rows get identical results.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    ).distinct()
    row_bytes = octet_length("text") + zeroifnull(octet_length("item_id"))
    num_partitions = 1 + (items_df.agg(F.sum(row_bytes)).first()[0] or 0) // PART_BYTES

    def build_match_column(partition_id: int) -> Column:
        partition_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_partitions) == partition_id
        )
        return map_text_blocks(
            _BenchmarkMatcher(partition_df.collect(), ngram_size),
            _FOUND,
            text_or_empty(),
        )

    builder = ColumnBuilder(documents)
    matches = builder.once(build_match_column(0))
    array_cols = {name: matches[name] for name in _LISTS}
    if num_partitions > 1:
        remaining_df = _aggregate_matches(
            documents, map(build_match_column, range(1, num_partitions))
        )
        remaining_matches = builder.look_up(remaining_df, builder.add(text_key()))
        array_cols = {
            c: coalesce(array_union(matches[c], remaining_matches[c]), matches[c])
            for c in _LISTS
        }
    return builder.finish(
        n_words=matches["n_words"],
        **{name: sort_array(values) for name, values in array_cols.items()},
        contaminated=size(array_cols["hit_words"]) > 0,
    )


def _aggregate_matches(documents: DataFrame, match_cols: Iterable[Column]) -> DataFrame:
    """Evaluate the match columns sequentially and aggregate their hits by text ``key``."""

    def materialize_matches(match_col: Column) -> DataFrame:
        matches_df = documents.select(text_key().alias("key"), inline(array(match_col)))
        return materialize(matches_df.filter(size("hit_words") > 0))

    agg_exprs = [flatten(collect_set(name)).alias(name) for name in _LISTS]
    return materialize(
        reduce(DataFrame.union, map(materialize_matches, match_cols))
        .groupBy("key")
        .agg(*agg_exprs)
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_FOLDED).split()


class _NgramIndex:
    """Inverted index from distinct n-grams of one length to the items that contain them."""

    def __init__(self, ngrams_by_item: dict[int, np.ndarray]) -> None:
        ngrams = np.concatenate(list(ngrams_by_item.values()))
        unique_ngrams, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
        self.patterns = PatternSet(unique_ngrams)
        item_indices = np.repeat(
            list(ngrams_by_item), list(map(len, ngrams_by_item.values()))
        )
        self._owners = item_indices[np.argsort(pattern_ids.ravel())]
        self._offsets = sizes_to_offsets(np.bincount(pattern_ids.ravel()))

    def items(self, rows: np.ndarray) -> list[int]:
        """Return the indices of items containing any of the patterns indexed by ``rows``."""
        rows = np.unique(rows)
        return self._owners[
            concat_ranges(self._offsets[rows], self._offsets[rows + 1])
        ].tolist()


class _BenchmarkMatcher:
    """Match batches of texts against benchmark n-grams.

    Benchmark words get token IDs starting at 1. Out-of-vocabulary words and text separators are 0.
    Each n-gram length has its own index, so a short item does not reduce every Wu-Manber shift.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], ngram_size: int) -> None:
        self._ids = [item_id for item_id, _ in items]
        self._numbers = {}
        ngrams_by_length = defaultdict(dict)
        for item_idx, (_, text) in enumerate(items):
            token_ids = [
                self._numbers.setdefault(word, len(self._numbers) + 1)
                for word in _words(text)
            ]
            if length := min(ngram_size, len(token_ids)):
                ngrams_by_length[length][item_idx] = sliding_window_view(
                    np.array(token_ids, np.uint32), length
                )
        self._windows = list(map(_NgramIndex, ngrams_by_length.values()))

    def __call__(
        self, texts: list[bytes]
    ) -> Iterator[tuple[int, np.ndarray, list[str]]]:
        tokenized_docs = [[*_words(text), b""] for text in texts]
        offsets = sizes_to_offsets(list(map(len, tokenized_docs)))
        token_ids = np.fromiter(
            map(self._numbers.get, chain(*tokenized_docs), repeat(0)),
            np.uint32,
            offsets[-1],
        )
        is_hit = np.zeros(len(token_ids), bool)
        item_ids_by_doc = defaultdict(set)
        for ngram_index in self._windows:
            starts, pattern_ids = ngram_index.patterns.find(token_ids)
            is_hit[concat_ranges(starts, starts + ngram_index.patterns.length)] = True
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            for doc_idx in np.unique(doc_indices).tolist():
                item_ids_by_doc[doc_idx].update(
                    self._ids[i]
                    for i in ngram_index.items(pattern_ids[doc_indices == doc_idx])
                )
        for doc_idx, tokens in enumerate(tokenized_docs):
            hit_positions = np.flatnonzero(
                is_hit[offsets[doc_idx] : offsets[doc_idx + 1]]
            )
            yield len(tokens) - 1, hit_positions, list(
                item_ids_by_doc[doc_idx] - {None}
            )
