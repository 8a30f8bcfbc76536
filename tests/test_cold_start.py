"""Tests that the cold start uses all cores regardless of the topic's file count."""

from unittest.mock import patch

from pyspark.sql.functions import regexp_extract

from riskweir.models.starter import generate_starter_rows
from riskweir.operators.messages import encode_messages
from riskweir.plans import streams
from riskweir.sources import tables
from riskweir.streaming import scoring
from tests.samples import MONDAY, as_dicts, write_tables


def test_single_file_topic_is_parsed_on_all_cores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_BYTES", 1)
    messages = as_dicts(encode_messages(generate_starter_rows(spark, 1_200, seed=1)))
    topic_rows = [
        {**row, "message_id": i, "published_at": MONDAY}
        for i, row in enumerate(messages)
    ]
    starter_rows = as_dicts(generate_starter_rows(spark, 600))
    tables_dir = write_tables(
        tmp_path, starter_txns=starter_rows, topic_messages=topic_rows
    )
    with patch.object(scoring, "start_feedback", wraps=scoring.start_feedback) as spy:
        (cycle,) = streams.cold_start_to_retrain_cycle(spark, tables_dir).collect()
    assert (
        cycle.feedback_rows == cycle.retrain_rows == cycle.rows_after_restart == 1_200
    )
    feedback_df = spark.read.parquet(spy.call_args.args[2])
    partition_ids = feedback_df.select(
        regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    ).distinct()
    assert partition_ids.count() == spark.sparkContext.defaultParallelism
