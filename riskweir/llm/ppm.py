"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion.

The model is a trie of byte contexts, stored as a table with one row per node. A node's parent is
its context without the oldest byte. A byte is coded in the longest context that has seen it, after
escaping from each longer one. Symbols seen in an escaped context are excluded from shorter ones.
An n-gram is a byte plus its full context, packed into an integer in big-endian order.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from riskweir.llm.likelihood import LanguageModel, count_tokens
from riskweir.schemas import LONG
from riskweir.sources.storage import materialize, materialize_with_metrics

ORDER = 4
ALPHABET_SIZE = 256
# Start- and end-of-text sentinels. These bytes never occur in valid UTF-8.
START, END = b"\xfe", b"\xff"

_NODE = ["depth", "context"]


def fit_ppm(documents: DataFrame, order: int = ORDER) -> LanguageModel:
    """Fit a PPM model on ASCII-lowercased text, using contexts of up to ``order`` bytes.

    Counts are not pruned, rows are not deduplicated, and null text is treated as empty. An empty
    corpus gives a uniform distribution over bytes. Use ``likelihood.score_texts`` to score texts.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    tokenize = partial(byte_grams, order)
    trie, metrics = materialize_with_metrics(
        _build_trie(count_tokens(documents, tokenize, LONG), order),
        tokens=F.max("total"),
    )
    known_grams = (
        trie.filter(col("depth") == order)
        .select("*", explode("counts").alias("symbol", "count"))
        .select(
            (col("context") * ALPHABET_SIZE + col("symbol")).alias("token"),
            "count",
            F.log10(col("count") / (col("total") + col("kinds"))).alias("log10"),
        )
    )
    return LanguageModel(
        tokenize,
        known_grams,
        partial(_score_ngrams, trie, order),
        metrics["tokens"] or 0,
    )


def byte_grams(order: int, text: bytes) -> np.ndarray:
    """Return the packed n-gram for each byte of a text and for the end sentinel."""
    padded = START * 7 + text.lower() + END
    windows = np.ndarray(len(text) + 1, ">i8", padded, strides=(1,))
    return windows & (ALPHABET_SIZE ** (order + 1) - 1)


def _newest(context: Column, depth: Column) -> Column:
    """Return the last ``depth`` bytes of a context."""
    return context % F.pow(lit(ALPHABET_SIZE), depth).cast("long")


def _explode_contexts(grams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per trie depth, adding ``context`` and ``symbol``."""
    exploded = grams.withColumn("depth", explode(sequence(lit(0), lit(order))))
    context = _newest(shiftright("token", 8), col("depth"))
    return exploded.withColumns(
        {"context": context, "symbol": col("token") % ALPHABET_SIZE}
    )


def _build_trie(grams: DataFrame, order: int) -> DataFrame:
    """Aggregate n-gram counts into one row per trie node.

    ``counts`` maps each byte to its count, ``total`` is their sum, and ``kinds`` is the number of
    distinct bytes. ``excludes`` is the total count of the same bytes in the parent node. Skew is
    bounded: no join or grouping key has more than 256 edges.
    """
    edges = materialize(
        _explode_contexts(grams, order)
        .groupBy(*_NODE, "symbol")
        .agg(F.sum("count").alias("count"))
    )
    parent_edges = edges.toDF("parent_depth", "parent", "symbol", "parent_count")
    parent_depth = col("depth") - 1
    parent_context = when(parent_depth >= 0, _newest(col("context"), parent_depth))
    return (
        edges.withColumns({"parent_depth": parent_depth, "parent": parent_context})
        .join(parent_edges, ["parent_depth", "parent", "symbol"], "left")
        .groupBy(*_NODE)
        .agg(
            map_from_entries(collect_list(struct("symbol", "count"))).alias("counts"),
            F.sum("count").alias("total"),
            F.count("*").alias("kinds"),
            zeroifnull(F.sum("parent_count")).alias("excludes"),
        )
    )


def _score_ngrams(trie: DataFrame, order: int, grams: DataFrame) -> DataFrame:
    """Compute ``log10`` for distinct n-grams by backing off from the longest matching context."""
    grams = materialize(grams)
    contexts = _explode_contexts(grams, order)
    is_shallow = col("depth") <= 1
    # Broadcast the top two levels (at most 257 nodes) to avoid skew, as every n-gram looks them up.
    shallow_matches = contexts.filter(is_shallow).join(
        broadcast(trie.filter(is_shallow)), _NODE
    )
    matches = shallow_matches.union(contexts.filter(~is_shallow).join(trie, _NODE))
    count = col("counts")[col("symbol")].alias("count")
    nodes = collect_list(struct("depth", count, "total", "kinds", "excludes"))
    backoff_paths = matches.groupBy("token").agg(
        sort_array(nodes, asc=False).alias("nodes")
    )

    initial_state = _backoff_state(lit(0.0), lit(False), lit(0), lit(0))
    backoff_log10 = aggregate("nodes", initial_state, _backoff_step, _uniform_fallback)
    log10 = coalesce(backoff_log10, _uniform_fallback(initial_state)).alias("log10")
    return grams.join(backoff_paths, "token", "left").select("token", log10)


def _backoff_state(
    log10: Column, is_coded: Column, total: Column, n_distinct: Column
) -> Column:
    """Build the accumulator: log probability, coded flag, and excluded total and distinct counts."""
    excluded = total.cast("long").alias("total"), n_distinct.cast("long").alias("kinds")
    return struct(log10.alias("log10"), is_coded.alias("is_coded"), *excluded)


def _backoff_step(state: Column, node: Column) -> Column:
    total = node["total"] - state["total"]
    n_distinct = node["kinds"] - state["kinds"]
    # The escape count is the number of distinct bytes. If all are excluded, P(escape) is 1.
    prob = when(
        n_distinct > 0, coalesce(node["count"], n_distinct) / (total + n_distinct)
    ).otherwise(1.0)
    log10 = state["log10"] + F.log10(prob)
    next_state = _backoff_state(
        log10, node["count"].isNotNull(), node["excludes"], node["kinds"]
    )
    return when(state["is_coded"], state).otherwise(next_state)


def _uniform_fallback(state: Column) -> Column:
    """Return the final log probability, treating bytes unseen at the root as equally likely."""
    n_candidates = when(state["is_coded"], 1).otherwise(ALPHABET_SIZE - state["kinds"])
    return state["log10"] - F.log10(n_candidates)
