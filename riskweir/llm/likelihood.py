"""Count tokens over a corpus and sum their log probabilities per document.

A model is a table of any size. A bounded set of its most frequent tokens is shipped with the tasks
and scored during the scan. All other tokens are scored with a join, so none is approximated.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from riskweir.llm.batches import (
    as_bytes,
    block_bounds,
    sizes_to_offsets,
    map_text_blocks,
)
from riskweir.llm.columns import text_or_empty
from riskweir.schemas import BYTES, LONG, layout
from riskweir.sources.storage import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

# Limits on the lookup table shipped with the tasks: number of tokens, and bytes per token.
COMMON_TOKENS = 2**18
COMMON_TOKEN_BYTES = 32


@dataclass(frozen=True)
class LanguageModel:
    """A tokenizer and the log probability of each token.

    ``seen`` has the ``token``, ``count`` and ``log10`` of the training vocabulary. ``price_unseen``
    adds ``log10`` to a DataFrame of distinct out-of-vocabulary tokens.
    """

    tokenize: Callable[[bytes], np.ndarray]
    seen: DataFrame
    price_unseen: Callable[[DataFrame], DataFrame]
    train_tokens: int


def count_tokens(
    documents: DataFrame, tokenize: Callable[[bytes], np.ndarray], kind: DataType
) -> DataFrame:
    """Return each distinct ``token`` and its ``count``, pre-aggregating before the shuffle."""
    arrow_type = to_arrow_type(kind)

    def count_block(texts: pa.Array) -> pa.RecordBatch:
        tokens = np.concatenate(list(map(tokenize, as_bytes(texts))))
        return pa.RecordBatch.from_struct_array(
            pa.array(tokens, arrow_type).value_counts()
        )

    def count_batch(texts: pa.Array) -> pa.Table:
        blocks = [
            count_block(texts[a:b]) for a, b in block_bounds(pc.binary_length(texts))
        ]
        grouped = pa.Table.from_batches(blocks).group_by("values", use_threads=False)
        totals = grouped.aggregate([("counts", "sum")]).select(["values", "counts_sum"])
        return totals.rename_columns(["token", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from count_batch(batch["text"]).to_batches()
            # Arrow would otherwise hold the hash tables' memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()

    texts = documents.select(text_or_empty().cast("binary").alias("text"))
    partial_counts = texts.mapInArrow(count_partition, layout(token=kind, count=LONG))
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def word_tokens(text: bytes) -> np.ndarray:
    """Lowercase A to Z, split on ASCII whitespace, and append an empty end-of-text token."""
    return np.fromiter([*text.lower().split(), b""], object)


def fit_unigrams(documents: DataFrame) -> LanguageModel:
    """Fit a baseline unigram model with add-one (Laplace) smoothing, covering unseen words."""
    counts, metrics = materialize_with_metrics(
        count_tokens(documents, word_tokens, BYTES),
        kinds=F.count("*"),
        tokens=F.sum("count"),
    )
    n_tokens = metrics["tokens"] or 0

    def add_log_prob(df: DataFrame, count: Column) -> DataFrame:
        return df.withColumn(
            "log10", log10((count + 1) / (n_tokens + metrics["kinds"] + 1))
        )

    seen = add_log_prob(counts, col("count"))
    return LanguageModel(
        word_tokens, seen, lambda unseen: add_log_prob(unseen, lit(0)), n_tokens
    )


def score_texts(
    documents: DataFrame, kept: Sequence[str] = ("doc_id",), **models: LanguageModel
) -> DataFrame:
    """Score all rows in one scan, returning the ``kept`` columns and a struct named for each model.

    Each struct has ``n_tokens``, ``n_known`` (tokens seen in training) and ``log10``, the log
    probability of the whole text. Null text is treated as empty, leaving only the end-of-text
    token. Duplicate rows and rows with null ids are scored like any other row.
    """
    return materialize_result(
        documents.sparkSession, lambda: _score(documents, kept, models)
    )


def _score(
    documents: DataFrame, kept: Sequence[str], models: dict[str, LanguageModel]
) -> DataFrame:
    scores = [
        _score_common_tokens(model).alias(f"model_{i}")
        for i, model in enumerate(models.values())
    ]
    row_id = monotonically_increasing_id().alias("row")
    scanned = materialize(
        documents.select(struct(*kept).alias("kept"), *scores).select("*", row_id)
    )
    joined, totals = scanned, []
    for i, (name, model) in enumerate(models.items()):
        common, rare = col(f"model_{i}"), col(f"rare_{i}")
        tokens = scanned.select("row", explode(common["rare"]).alias("token"))
        joined = joined.join(
            _score_rare_tokens(tokens, model).toDF("row", f"rare_{i}"), "row", "left"
        )
        combined = [
            (common[c] + zeroifnull(rare[c])).alias(c) for c in ("n_known", "log10")
        ]
        totals.append(
            struct(common["n_tokens"].alias("n_tokens"), *combined).alias(name)
        )
    return joined.select("kept.*", *totals)


@dataclass(frozen=True)
class _CommonTokens:
    tokenize: Callable[[bytes], np.ndarray]
    table: pa.Table

    def __call__(
        self, texts: list[bytes]
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        tokenized = list(map(self.tokenize, texts))
        tokens = np.concatenate(tokenized)
        log_probs = self.table["log10"].to_numpy()
        indices = self._index.get_indexer(tokens)
        for start, end in pairwise(
            sizes_to_offsets(list(map(len, tokenized))).tolist()
        ):
            is_rare = indices[start:end] < 0
            known_scores = log_probs[indices[start:end][~is_rare]]
            yield end - start, len(known_scores), known_scores.sum(), tokens[start:end][
                is_rare
            ]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.table["token"].to_numpy())


def _score_common_tokens(model: LanguageModel) -> Column:
    """Sum the scores of a text's common tokens, and collect the remaining tokens in ``rare``."""
    eligible = model.seen.where(
        octet_length(col("token").cast("string")) <= COMMON_TOKEN_BYTES
    )
    freq_bin = floor(log2("count"))
    histogram = sorted(eligible.groupBy(freq_bin).count().collect(), reverse=True)
    totals = np.cumsum([size for _, size in histogram])
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, totals)
        if total <= COMMON_TOKENS
    ]
    lookup = (
        eligible.where(freq_bin.isin(top_bins))
        .select("token", "log10")
        .toArrow()
        .combine_chunks()
    )
    token_type = model.seen.schema["token"].dataType.simpleString()
    schema = f"n_tokens long, n_known long, log10 double, rare array<{token_type}>"
    return map_text_blocks(
        _CommonTokens(model.tokenize, lookup), schema, text_or_empty()
    )


def _score_rare_tokens(tokens: DataFrame, model: LanguageModel) -> DataFrame:
    # Use a left join: Spark would push an anti-join below the pre-aggregation of ``distinct``.
    with_counts = tokens.select("token").distinct().join(model.seen, "token", "left")
    unseen = materialize(
        model.price_unseen(with_counts.where("count IS NULL").select("token"))
    )
    log_probs = model.seen.unionByName(unseen, allowMissingColumns=True)
    totals = struct(F.count("count").alias("n_known"), F.sum("log10").alias("log10"))
    return tokens.join(log_probs, "token").groupBy("row").agg(totals)
