"""Preprocess raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the input columns, regardless of their names. Every stage
accepts empty input, and nulls in columns other than ``text`` and ``doc_id`` have no effect.
"""

import argparse
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, struct, when

from riskweir.llm.decontamination import find_contamination
from riskweir.llm.near_duplicates import drop_near_duplicates
from riskweir.llm.packing import pack_documents
from riskweir.llm.quality_rules import judge_quality
from riskweir.llm.queries import END_ID, read_corpus, tokenizer_file
from riskweir.llm.secret_scan import redact_secrets
from riskweir.session import configure, start_session
from riskweir.sources import storage
from riskweir.sources.commits import CommitFolder
from riskweir.sources.tables import repartition_if_small, table_path


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty text. Duplicates are kept."""
    return judge_quality(_wrap_original_row(docs)).filter("kept").select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts with 80% overlap in five-word shingles, keeping the lowest ``doc_id``.

    One row per group is kept, even with duplicate rows or duplicate or null IDs. Null and empty
    texts never match, so they are always kept.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a passage from the corpus benchmark. Null and empty texts are kept."""
    checked_df = find_contamination(
        _wrap_original_row(docs), read_corpus(spark, sf_dir, "benchmark")
    )
    return checked_df.filter("NOT contaminated").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    configure(spark)
    text = col("text")
    document = col("document").withField("text", text)
    if "n_chars" in docs.columns:
        redacted_length = when(text != col("document.text"), length(text))
        document = document.withField(
            "n_chars", coalesce(redacted_length, "document.n_chars")
        )
    return (
        redact_secrets(_wrap_original_row(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents into sequences. Null text yields only the end token."""
    configure(spark)
    return pack_documents(docs, tokenizer_file(), END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_prose),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = storage.materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, str]:
    """Like ``run``, but checkpoint each stage under ``output`` and return the paths by stage name.

    Rerunning after a failure resumes after the last completed stage. The pipeline restarts if the
    path, size or file count of the documents or the benchmark has changed.
    """
    input_path = table_path(sf_dir, "documents")
    stage_paths = {}
    for name, stage in STAGES:
        checkpoint = CommitFolder(configure(spark), f"{output}/{name}")
        fingerprint = _fingerprint(spark, input_path, table_path(sf_dir, "benchmark"))
        if checkpoint.last_label() != fingerprint:
            docs = repartition_if_small(spark.read.parquet(input_path), input_path)
            with checkpoint.commit(
                fingerprint, base=0
            ) as path, storage.building_one_result(spark):
                stage(spark, docs, sf_dir).write.parquet(path)
        input_path = stage_paths[name] = next(checkpoint.commits()).path
    return stage_paths


def main() -> None:
    """Run the pipeline from the command line and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--corpus", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results of all stages"
    )
    args = parser.parse_args()
    spark = start_session("corpus pipeline")
    for name, path in run_with_checkpoints(spark, args.corpus, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


def _fingerprint(spark: SparkSession, *paths: str) -> str:
    path_stats = [
        (storage.qualify_path(spark, path), storage.count_files_and_bytes(spark, path))
        for path in paths
    ]
    return sha256(repr(path_stats).encode()).hexdigest()


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so added columns cannot overwrite the input."""
    return docs.select("text", struct("*").alias("document"))


if __name__ == "__main__":
    main()
