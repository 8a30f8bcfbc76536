"""URL filtering with allow/block rules, falling back to logistic regression if no rule matches.

The model's features are hashed character n-grams of the host and path. Parsing, rules, features,
gradients and scores all use built-in Spark expressions, and filtering requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    count,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from riskweir.llm.columns import (
    ColumnBuilder,
    ascii_lower,
    bounded_sample,
    text_or_empty,
)
from riskweir.llm.optimize import minimize
from riskweir.sources.storage import materialize_with_metrics, releasing_work_tables

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
BUCKETS = 2**16
MAX_LABELLED_URLS = 200_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_BIAS, _LOSS = 0, -1
_DECIMALS = 4
_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, on paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a parsed URL."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def fit_url_model(
    labelled_urls: DataFrame,
    max_rows: int = MAX_LABELLED_URLS,
    buckets: int = BUCKETS,
    l2_penalty: float = 1e-4,
    passes: int = 12,
) -> np.ndarray:
    """Fit one weight per hash bucket on at most ``max_rows`` rows of ``url`` and ``blocked``.

    Each pass computes the log loss gradient in a single aggregation. Rows with a null in either
    column are dropped, and duplicates are kept. With no training rows, every URL scores 0.5.
    """
    valid_urls = labelled_urls.select("url", col("blocked").cast("double")).dropna()
    builder = ColumnBuilder(bounded_sample(valid_urls, max_rows))
    examples = builder.finish(features=_features(*_parse_url(builder), buckets))
    with releasing_work_tables(labelled_urls.sparkSession):
        examples, metrics = materialize_with_metrics(examples, rows=count("*"))
        # Coalesce small samples to one partition to avoid a shuffle and replanning on every pass.
        examples = examples.coalesce(1 + metrics["rows"] // _ROWS_PER_TASK)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            means = np.zeros(buckets + 1)
            for bucket, total in _gradient_and_loss(examples, weights).collect():
                means[bucket] = total / metrics["rows"]
            return (
                means[_LOSS] + l2_penalty / 2 * weights @ weights,
                means[:-1] + l2_penalty * weights,
            )

        return minimize(objective, buckets, passes)


def judge_urls(
    pages: DataFrame,
    weights: np.ndarray,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability``.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule
    matches, a ``url`` of any length is blocked when its probability exceeds ``threshold``. Null
    URLs and URLs without ``://`` get an empty host and path and the model's prior. Rows are
    classified independently, so duplicates get identical results and other columns have no effect.
    """
    builder = ColumnBuilder(pages)
    host, path = _parse_url(builder)
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda r: -len(str(r))):
        rule_struct = struct(
            lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(rule.fits(host, path), rule_struct)
    probability = builder.once(
        _sigmoid(_margin(_features(host, path, len(weights)), weights))
    )
    model_verdict = when(probability > threshold, BLOCK).otherwise(ALLOW)
    return builder.finish(
        host=host,
        path=path,
        rule=matched_rule["name"],
        verdict=coalesce(matched_rule["verdict"], model_verdict),
        block_probability=probability,
    )


def _parse_url(builder: ColumnBuilder) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return builder.once(ascii_lower(host)), builder.once(path)


def _term(bucket: Column, value: Column) -> Column:
    return struct(bucket.cast("int").alias("bucket"), value.alias("value"))


def _features(host: Column, path: Column, buckets: int) -> Column:
    """Build hashed n-gram features for the host and path, plus a bias term.

    Host and path are normalized separately so that a long path cannot outweigh the host.
    """

    def hash_ngrams(namespace: str, text: Column) -> Column:
        padded = concat(lit("^"), ascii_lower(text), lit("$"))
        ngrams = [
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))")) for n in GRAM_SIZES
        ]
        value = 1 / sqrt((octet_length(text) + 2) * len(GRAM_SIZES))
        return transform(
            concat(*ngrams),
            lambda ngram: _term(
                1 + pmod(xxhash64(lit(namespace), ngram), buckets - 1), value
            ),
        )

    bias = array(_term(lit(_BIAS), lit(1.0)))
    return concat(bias, hash_ngrams("host", host), hash_ngrams("path", path))


def _margin(features: Column, weights: np.ndarray) -> Column:
    # A single string is much faster to send to the JVM than a list, and is constant-folded into an
    # array. Spark retains the text of every query plan, so round the weights to keep it short.
    weights_csv = ",".join(map(repr, weights.round(_DECIMALS).tolist()))
    weights_col = split(lit(weights_csv), ",").cast("array<double>")
    return aggregate(
        features,
        lit(0.0),
        lambda acc, term: acc + weights_col[term["bucket"]] * term["value"],
    )


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _gradient_and_loss(examples: DataFrame, weights: np.ndarray) -> DataFrame:
    """Sum the gradient per bucket, with the total loss stored in bucket ``_LOSS``."""
    builder = ColumnBuilder(examples)
    label = col("blocked")
    margin = builder.once(_margin(col("features"), weights))
    error = builder.once(_sigmoid(margin) - label)
    loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin
    gradient = transform(
        "features", lambda term: _term(term["bucket"], error * term["value"])
    )
    terms = builder.rows.select(inline(array_append(gradient, _term(lit(_LOSS), loss))))
    return terms.groupBy("bucket").sum("value")
