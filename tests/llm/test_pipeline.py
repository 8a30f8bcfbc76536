"""Tests for pipeline stages, end-to-end runs, and report parity with SQL. The secret is fake."""

from unittest.mock import Mock

import duckdb
import pytest
from pyspark.sql.functions import length, lit, raise_error

import corpus_pipeline
from riskweir.llm import queries, queries_sql
from riskweir.sources.storage import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    collect_checking_passthrough,
    with_extra_columns,
    replace_words,
    make_df,
    generate_text,
    table,
    write_corpus,
)

BENCHMARK_ITEM = generate_text(500, 20)
ROWS = [
    (1, generate_text(1)),
    (2, replace_words(generate_text(1), 60)),
    (3, generate_text(1)),
    (4, generate_text(4).replace(" ", "$$$ ")),
    (5, f"{generate_text(5)} {BENCHMARK_ITEM}"),
    (6, f"{generate_text(6)} password=k7Vq2xT9kq2Lm"),
    # A near duplicate of document 1 with 2-word shingles, but not with 5-word shingles.
    (7, replace_words(generate_text(1), 20, 50, 80, 110)),
    *EDGE_CASE_ROWS,
]
REDACTED_ROW = 6, f"{generate_text(6)} [REDACTED]"
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": [row for row in ROWS if row[0] not in (4, 900, 901, 902, 904)],
    "near_dedup": [row for row in dict.fromkeys(ROWS) if row[0] not in (2, 3)],
    "decontamination": [row for row in ROWS if row[0] != 5],
    "secret_scan": [REDACTED_ROW if row[0] == 6 else row for row in ROWS],
}


def corpus(corpus_dir, rows):
    benchmark = table([(0, BENCHMARK_ITEM)], item_id="int64", text="string")
    return write_corpus(corpus_dir, documents=table(rows), benchmark=benchmark)


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_stage_returns_expected_rows_and_preserves_schema(spark, tmp_path, name):
    extra_cols = "kept", "n_words", "component_id", "contaminated", "secrets"
    docs_df = with_extra_columns(make_df(spark, ROWS), *extra_cols).withColumn(
        "n_chars", length("text").cast("long")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, materialize(docs_df), corpus(tmp_path, [])
    )
    rows = collect_checking_passthrough(result_df)
    assert result_df.dtypes == docs_df.dtypes and all(
        row[col] == col for row in rows for col in extra_cols
    )
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in EXPECTED_ROWS_BY_STAGE[name]
    ]
    assert_rows(rows, "doc_id text n_chars", expected)


def test_packs_only_documents_that_pass_all_stages(spark, tmp_path):
    packed = (
        corpus_pipeline.run(spark, corpus(tmp_path, ROWS)).filter("start = 0").collect()
    )
    assert_rows(packed, "doc_id", [(1,), (6,), (7,), (903,), (None,), (906,)])


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    def failing_stage(spark, docs_df, corpus_dir):
        return docs_df.withColumn(
            "text", raise_error(lit("made to fail")).cast("string")
        )

    def run_pipeline(last_stage):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("first", first_stage), ("last", last_stage)]
        )
        stage_paths = corpus_pipeline.run_with_checkpoints(
            spark, corpus_dir, str(tmp_path / "stages")
        )
        return spark.read.parquet(stage_paths["last"])

    first_stage = Mock(wraps=corpus_pipeline.drop_contaminated)
    corpus_dir = corpus(tmp_path, ROWS[4:6])
    with pytest.raises(Exception, match="made to fail"):
        run_pipeline(failing_stage)
    assert run_pipeline(corpus_pipeline.mask_secrets).collect() == [REDACTED_ROW]
    assert (
        run_pipeline(failing_stage).collect() == [REDACTED_ROW]
        and first_stage.call_count == 1
    )
    corpus(tmp_path, [])
    assert (
        run_pipeline(corpus_pipeline.mask_secrets).collect() == []
        and first_stage.call_count == 2
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("name", ["near_duplicate_groups", "benchmark_overlap"])
def test_reports_match_reference_sql(spark, small_tables, name):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{small_tables}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, small_tables), expected)
