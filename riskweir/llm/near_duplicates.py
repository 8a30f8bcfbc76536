"""Cluster near-duplicates using b-bit MinHash signatures and a multi-index Hamming join.

Documents with identical shingle sets are collapsed into one item. Items are first linked to the
lowest-id item sharing each chunk, which builds large clusters without enumerating their pairs. The
Hamming join then finds all remaining candidate pairs across clusters, except those pruned by an
exact bound. Every link is verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    inline,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from riskweir.llm.batches import as_bytes, map_texts, run_bounds
from riskweir.llm.columns import ColumnBuilder, keyed_texts, text_key
from riskweir.llm.hamming import (
    SignatureLayout,
    find_pairs_within_radius,
    find_star_pairs,
    join_pair_column,
)
from riskweir.operators.graph import connected_components
from riskweir.sources.storage import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

# The maximum fraction of pairs at the similarity threshold that a layout may miss.
MAX_FALSE_NEGATIVE_RATE = 1e-3

_SHINGLE_BATCH_SIZE = 1024
_PARITY_BITS = 11
# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Links texts whose ``words``-word shingle sets reach a Jaccard similarity of ``percent``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words is one
    shingle. With the default layout, a pair at exactly 80% has signatures outside the radius, and
    is missed, about once in 100,000 times. Lower thresholds need a layout with a larger radius;
    one that would exceed ``MAX_FALSE_NEGATIVE_RATE`` raises ``ValueError``.
    """

    words: int = 5
    percent: int = 80
    layout: SignatureLayout = SignatureLayout()
    seed: int = 42

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the percentage is from 1 to 100"
            )
        if self.miss_chance > MAX_FALSE_NEGATIVE_RATE:
            raise ValueError(
                f"{self.miss_chance:.1%} of the links at {self.percent}% would be missed; "
                "choose a layout of larger radius"
            )

    @property
    def miss_chance(self) -> float:
        """The probability that a pair at exactly ``percent`` has signatures outside the radius."""
        # The 8-bit values of two different MinHashes still collide with probability 1/256.
        p_diff = (1 - self.percent / 100) * 255 / 256
        distance_pmf = reduce(
            np.convolve, [[1 - p_diff, p_diff]] * self.layout.length, [1.0]
        )
        return float(distance_pmf[self.layout.radius + 1 :].sum())

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        n_shingles = max(len(word_hashes) - self.words + 1, 1)
        hashes = word_hashes[:n_shingles]
        for offset in range(1, min(self.words, len(word_hashes))):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
            )
        hashes = np.sort(hashes)
        return hashes[run_bounds(hashes)[:-1]]

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray, np.ndarray]:
        """Return the size, digest, 8-bit MinHash signature and parity bitmap of a text's shingles.

        The bitmap records whether each hash range contains an odd number of shingles.
        """
        shingles = self.shingles(text)
        values = shingles.astype(np.uint32)
        minhashes = np.full(self.layout.length, 2**32 - 1, "u4")
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = self._multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
            minhashes = np.minimum(minhashes, permuted.min(axis=1))
        signature = self.layout.pack(minhashes * _HASH_MULTIPLIER >> 56)
        bins = (shingles >> (64 - _PARITY_BITS)).view(np.int64)
        parities = np.packbits(np.bincount(bins, minlength=2**_PARITY_BITS) & 1 == 1)
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            signature,
            parities.view(np.int64),
        )

    def may_be_linked(
        self, items: pa.RecordBatch, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that could reach the threshold, with no false negatives.

        Each differing parity bit implies a shingle that is in only one set. Without this prefilter,
        documents that are all just below the threshold would need every pair verified.
        """
        sizes = items["n_shingles"].to_numpy()
        parities = (
            items["parities"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(items), -1)
        )
        min_diff = np.bitwise_count(parities[a] ^ parities[b]).sum(
            axis=1, dtype=np.int64
        )
        return (100 + self.percent) * min_diff <= (100 - self.percent) * (
            sizes[a] + sizes[b]
        )

    def is_linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two shingle sets meets the threshold."""
        n_common = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * n_common >= self.percent * (len(a) + len(b) - n_common)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        samples = np.random.default_rng(self.seed).integers(
            2**32, size=(self.layout.length, 1)
        )
        return samples.astype(np.uint32) | 1


def group_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``) and ``kept``.

    Texts are never truncated. Null texts and texts without words match nothing. A row is kept if
    its id equals its component id, so duplicate rows get the same flag. Rows with a null id are
    matched like any other, but the component id is null only if the component has no other id.
    """
    builder = ColumnBuilder(documents)
    return builder.finish(
        **_dedup_columns(
            _look_up_component(builder, builder.add(text_key()), similarity)
        )
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the row with the minimum ``doc_id`` from each near-duplicate group, unchanged.

    If several rows share that id, or all ids are null, the smallest text digest breaks the tie.
    Rows without words belong to no group and are deduplicated by id and text.
    """
    builder = ColumnBuilder(documents)
    key_col = builder.add(text_key())
    label = _look_up_component(builder, key_col, similarity)
    is_kept = label.isNull() | (_dedup_columns(label)["kept"] & label["is_first"])
    builder.rows = builder.rows.filter(is_kept).dropDuplicates([key_col, "doc_id"])
    return builder.finish()


def _look_up_component(
    builder: ColumnBuilder, key_col: str, similarity: Similarity
) -> Column:
    labels = materialize_result(
        builder.rows.sparkSession, partial(_label_components, builder.rows, similarity)
    )
    return builder.look_up(labels, key_col)


def _dedup_columns(label: Column) -> dict[str, Column]:
    doc_id = col("doc_id")
    component_id = coalesce(label["component_id"], doc_id)
    return {
        "n_shingles": zeroifnull(label["n_shingles"]),
        "component_id": component_id,
        "kept": doc_id.eqNullSafe(component_id),
    }


def _label_components(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` for the ``key`` of each distinct non-blank text.

    In each component, ``is_first`` flags exactly one text whose ``doc_id`` is the component id.
    """
    texts = keyed_texts(documents, "doc_id")
    sketch_schema = (
        "n_shingles long, digest binary, signature array<long>, parities array<long>"
    )
    sketch_cols = inline(
        array(map_texts(similarity.sketch, sketch_schema, col("text")))
    )
    sketches = materialize(
        texts.select("doc_id", "key", sketch_cols).filter("n_shingles > 0")
    )
    comparison_cols = ["n_shingles", "signature", "parities"]
    min_doc_id = F.min("doc_id").alias("doc_id")
    first_key = min_by("key", struct(isnull("doc_id"), "doc_id", "key")).alias("key")
    items = materialize(
        sketches.groupBy("digest")
        .agg(
            min_doc_id,
            first_key,
            *(first(name).alias(name) for name in comparison_cols),
        )
        .withColumn("id", monotonically_increasing_id())
    ).withColumn("group", col("id"))

    def verify_and_merge(items: DataFrame, pairs: DataFrame) -> DataFrame:
        pairs, metrics = materialize_with_metrics(pairs, pairs=count("*"))
        if not metrics["pairs"]:
            return items
        return _merge_groups(
            items, _verify_candidate_pairs(pairs, items, texts, similarity)
        )

    items = verify_and_merge(items, find_star_pairs(items, similarity.layout))
    grouped = items.select("id", "group", *comparison_cols)
    items = verify_and_merge(
        items,
        find_pairs_within_radius(grouped, similarity.layout, similarity.may_be_linked),
    )
    representatives = materialize(items.groupBy("group").agg(min_doc_id, first_key))
    labels = representatives.toDF("group", "component_id", "first_key")
    labelled = items.join(labels, "group").select("digest", "component_id", "first_key")
    text_keys = sketches.select("key", "n_shingles", "digest").distinct()
    is_first = (col("key") == col("first_key")).alias("is_first")
    return text_keys.join(labelled, "digest").select(
        "key", "n_shingles", "component_id", is_first
    )


def _verify_candidate_pairs(
    pairs: DataFrame, items: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the groups ``(a, b)`` of pairs whose exact Jaccard similarity meets the threshold."""
    candidates = items.join(
        pairs.select(explode(array("a", "b")).alias("id")).distinct(), "id"
    )
    item = struct("group", "text").alias("item")
    item_texts = materialize(
        candidates.join(texts.dropDuplicates(["key"]), "key").select("id", item)
    )

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pairs arrive ordered by their first item, so caching builds its shingle set only once.
        get_shingles = lru_cache(2)(similarity.shingles)
        for batch in batches:
            shingle_sets = [
                map(get_shingles, as_bytes(batch[f"{side}_text"])) for side in "ab"
            ]
            yield batch.select(["a", "b"]).filter(
                pa.array(map(similarity.is_linked, *shingle_sets))
            )

    pair_cols = [f"{side}_item.{field}" for field in ("group", "text") for side in "ab"]
    text_pairs = (
        join_pair_column(pairs, item_texts, "item")
        .select(*pair_cols)
        .toDF("a", "b", "a_text", "b_text")
    )
    return text_pairs.mapInArrow(verify_partition, "a long, b long")


def _merge_groups(items: DataFrame, edges: DataFrame) -> DataFrame:
    roots = connected_components(edges).withColumnRenamed("node", "group")
    regrouped = items.join(roots, "group", "left").withColumn(
        "group", coalesce("root", "group")
    )
    return materialize(regrouped.drop("root"))
