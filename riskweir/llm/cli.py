"""Run a corpus operator on a Parquet table and write the result to a new directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskweir.command_line import run_command
from riskweir.llm import (
    decontamination,
    html_extraction,
    likelihood,
    near_duplicates,
    packing,
    ppm,
    quality_classifier,
    quality_rules,
    repeated_spans,
    secret_scan,
    url_filter,
)
from riskweir.llm.languages import LANGUAGES
from riskweir.llm.near_duplicates import Similarity
from riskweir.sources.tables import repartition_if_small


def judge_urls(
    spark: SparkSession,
    pages: str,
    labelled_urls: str,
    output: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
) -> None:
    """Classify each page's URL by the longest matching rule, falling back to a trained model."""
    rules = [_parse_url_rule(url_filter.BLOCK, url_prefix) for url_prefix in block]
    rules += [_parse_url_rule(url_filter.ALLOW, url_prefix) for url_prefix in allow]
    weights = url_filter.fit_url_model(spark.read.parquet(labelled_urls))
    url_filter.judge_urls(_read(spark, pages), weights, rules).write.parquet(output)


def extract_text(
    spark: SparkSession, pages: str, labelled_pages: str, output: str
) -> None:
    """Replace each page's HTML with its main text, using a model trained on the labelled pages."""
    model = html_extraction.fit_extractor(spark.read.parquet(labelled_pages))
    html_extraction.extract_text(_read(spark, pages), model).drop("html").write.parquet(
        output
    )


def judge_quality(
    spark: SparkSession,
    documents: str,
    output: str,
    language: Sequence[Sequence[str]] = (),
) -> None:
    """Add quality rule metrics (counts and distances) and a keep/drop flag to each document."""
    profiles = {
        name: quality_rules.learn_language(_read(spark, path))
        for name, path in language
    }
    result_df = quality_rules.judge_quality(
        _read(spark, documents), languages=LANGUAGES | profiles
    )
    result_df.write.parquet(output)


def score_quality(
    spark: SparkSession, documents: str, labelled_texts: str, output: str
) -> None:
    """Train on the labelled texts and add each document's probability of being high quality."""
    labelled_df = quality_classifier.with_statistics(_read(spark, labelled_texts))
    model = quality_classifier.fit_discriminant(labelled_df)
    features_df = quality_classifier.with_statistics(_read(spark, documents))
    quality_classifier.score_quality(features_df, model).drop(
        "statistics"
    ).write.parquet(output)


def score_likelihood(
    spark: SparkSession,
    documents: str,
    training: str,
    output: str,
    order: int = ppm.ORDER,
) -> None:
    """Fit a PPM model on the training texts and write each document's ID and log10 probability."""
    model = ppm.fit_ppm(_read(spark, training), order)
    scores_df = likelihood.score_texts(_read(spark, documents), ppm=model)
    scores_df.select("doc_id", "ppm.*").write.parquet(output)


def drop_near_duplicates(
    spark: SparkSession, documents: str, output: str, words: int = Similarity.words
) -> None:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster."""
    deduped_df = near_duplicates.drop_near_duplicates(
        _read(spark, documents), Similarity(words)
    )
    deduped_df.write.parquet(output)


def trim_repeats(
    spark: SparkSession, documents: str, output: str, width: int = repeated_spans.WIDTH
) -> None:
    """Remove every text span that occurs more than once in the corpus."""
    repeated_spans.trim_repeated_spans(_read(spark, documents), width).write.parquet(
        output
    )


def find_contamination(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    words: int = decontamination.WINDOW_WORDS,
) -> None:
    """Annotate each document with the word positions and item IDs of its benchmark matches."""
    items = spark.read.parquet(benchmark)
    decontamination.find_contamination(
        _read(spark, documents), items, words
    ).write.parquet(output)


def redact_secrets(
    spark: SparkSession, documents: str, output: str, mask: str = secret_scan.MASK
) -> None:
    """Redact keys and hard-to-guess credentials in each document."""
    secret_scan.redact_secrets(_read(spark, documents), mask=mask).write.parquet(output)


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    end_id: int,
    pad_id: int,
    output: str,
    length: int = packing.SEQUENCE_TOKENS,
) -> None:
    """Tokenize and pack the documents, writing one row per training sequence."""
    chunks_df = packing.pack_documents(
        _read(spark, documents), tokenizer, end_id, length
    )
    packing.assemble_sequences(chunks_df, pad_id, length).write.parquet(output)


COMMANDS = (
    judge_urls,
    extract_text,
    judge_quality,
    score_quality,
    score_likelihood,
    drop_near_duplicates,
    trim_repeats,
    find_contamination,
    redact_secrets,
    pack,
)

OPTIONS = {
    "allow": {
        "nargs": "+",
        "metavar": "HOST/PATH",
        "help": "hosts and path prefixes to allow",
    },
    "benchmark": {"help": "Parquet location of item_id and text"},
    "block": {
        "nargs": "+",
        "metavar": "HOST/PATH",
        "help": "hosts and path prefixes to block",
    },
    "documents": {"help": "Parquet location of doc_id and text"},
    "end_id": {"type": int, "help": "token id that ends a document"},
    "labelled_pages": {"help": "Parquet location of html and main_text"},
    "labelled_texts": {"help": "Parquet location of text and quality, which is 0 or 1"},
    "labelled_urls": {"help": "Parquet location of url and blocked"},
    "language": {
        "nargs": "+",
        "type": lambda arg: arg.partition("=")[::2],
        "metavar": "NAME=LOCATION",
        "help": "further languages, each with trusted documents to measure",
    },
    "length": {"type": int, "help": "tokens in a sequence (default: %(default)s)"},
    "mask": {"help": "what replaces a secret (default: %(default)s)"},
    "order": {"type": int, "help": "bytes of context (default: %(default)s)"},
    "output": {"help": "folder to write to"},
    "pad_id": {"type": int, "help": "token id that fills a sequence"},
    "pages": {"help": "Parquet location of url and html"},
    "tokenizer": {"help": "definition file of a tokenizer"},
    "training": {"help": "Parquet location of the texts to learn from"},
    "width": {
        "type": int,
        "help": "least length of a passage in bytes (default: %(default)s)",
    },
    "words": {
        "type": int,
        "help": "consecutive words that are compared (default: %(default)s)",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected operator."""
    parser = argparse.ArgumentParser(prog="riskweir.llm", description=__doc__)
    run_command(parser, COMMANDS, OPTIONS, argv)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(path), path)


def _parse_url_rule(verdict: str, url_prefix: str) -> url_filter.Rule:
    host, _, path = url_prefix.partition("/")
    return url_filter.Rule(
        verdict, host.lower(), f"/{path}" if "/" in url_prefix else ""
    )
