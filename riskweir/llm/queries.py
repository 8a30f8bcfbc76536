"""Named reports that each apply an operator to a full table in a corpus folder.

The folder contains ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``<name>.parquet``.
"""

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    log10,
    octet_length,
    sha2,
    size,
    transform,
)

from riskweir.llm.columns import text_or_empty
from riskweir.llm.crf import LinearChainCRF
from riskweir.llm.decontamination import find_contamination
from riskweir.llm.html_extraction import extract_text
from riskweir.llm.likelihood import fit_unigrams, score_texts
from riskweir.llm.near_duplicates import Similarity, group_near_duplicates
from riskweir.llm.packing import split_into_pieces, pack_pieces
from riskweir.llm.ppm import fit_ppm
from riskweir.llm.quality_classifier import (
    fit_discriminant,
    score_quality,
    with_statistics,
)
from riskweir.llm.quality_rules import judge_quality
from riskweir.llm.repeated_spans import remove_repeated_spans
from riskweir.llm.secret_scan import SHAPES, find_secrets
from riskweir.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from riskweir.session import configure, run_concurrently
from riskweir.sources.storage import materialize
from riskweir.sources.tables import repartition_if_small, table_path

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
GOOD_FROM = 0.7
END_ID = 1


def read_corpus(
    spark: SparkSession, folder: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a corpus table, or all columns if none are specified."""
    path = table_path(folder, name)
    return repartition_if_small(
        configure(spark).read.parquet(path).select(*columns or "*"), path
    )


def tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, folder: str, weights: np.ndarray) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a fitted URL model."""
    pages = read_corpus(spark, folder, "pages", "page_id", "url")
    return judge_urls(pages, weights, URL_RULES).drop("url")


def page_texts(spark: SparkSession, folder: str, model: LinearChainCRF) -> DataFrame:
    """Extract each page's main text with a fitted model and report its length in code points."""
    texts = extract_text(
        read_corpus(spark, folder, "pages", "page_id", "url", "html"), model
    )
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard threshold on word bigrams."""
    return group_near_duplicates(_documents(spark, folder), Similarity(words=2)).drop(
        "text"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality-rule counts and distances, and whether it passes."""
    return judge_quality(_documents(spark, folder)).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's repeated-span statistics and a digest of the remaining bytes."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_spans(_documents(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        _size(col("removed")).alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        (size("removed") > 0).alias("has_repeats"),
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document piece's training sequence, offset and token id checksum."""
    pieces = split_into_pieces(_documents(spark, folder), tokenizer_file(), END_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good, training on 75% of the labels."""
    features_df = materialize(with_statistics(_documents(spark, folder)).drop("text"))
    labels = read_corpus(spark, folder, "labels", "doc_id", "quality").filter(
        ~_is_held_out(4)
    )
    model = fit_discriminant(features_df.join(labels.distinct(), "doc_id"))
    return score_quality(features_df, model).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        (col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each text's log10 probability under unigram and PPM models trained on 6 of 7 folds."""
    documents = _documents(spark, folder)
    training_df = documents.filter(~_is_held_out(7))
    unigram_model, ppm_model = run_concurrently(
        spark, lambda fit: fit(training_df), [fit_unigrams, fit_ppm]
    )
    return score_texts(documents, words=unigram_model, ppm=ppm_model).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "words.n_tokens",
        "words.n_known",
        lit(unigram_model.train_tokens).cast("long").alias("train_tokens"),
        col("words.log10").alias("base_score"),
        col("ppm.log10").alias("score"),
        (-col("ppm.log10") / log10(lit(2)) / col("ppm.n_tokens")).alias(
            "bits_per_byte"
        ),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    benchmark = read_corpus(spark, folder, "benchmark", "item_id", "text")
    return find_contamination(_documents(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        _size(col("hit_words")).alias("n_hit"),
        _size(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report counts and a digest of each document's pattern-matched secrets, plus all spans."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    return find_secrets(_documents(spark, folder)).select(
        "doc_id",
        *(_size(filter_secrets(kind)).alias(f"n_{kind}") for kind in SHAPES),
        sha2(format_spans(filter_secrets(*SHAPES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(spark, folder, "documents", "doc_id", "text")


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _size(values: Column) -> Column:
    return size(values).cast("long")
