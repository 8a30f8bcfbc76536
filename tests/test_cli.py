"""End-to-end tests that run CLI commands in the order an operator would."""

import json

import pytest

from riskweir.cli import main
from riskweir.models.store import ModelStore
from riskweir.sources.labelled import read_labelled
from riskweir.streaming.windows import current_risk_table


@pytest.fixture
def run(spark, odd_tables, tmp_path):
    """Return a CLI runner that expands ``@`` to the tables directory and ``~`` to ``tmp_path``."""

    def run_command(line: str) -> None:
        main(
            [
                arg.replace("@", odd_tables).replace("~", str(tmp_path))
                for arg in line.split()
            ]
        )

    return run_command


def test_pipeline_from_cold_start_to_feedback(spark, run, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "till.csv").write_text(
        "amount,created_at\n5,2025-03-03T10:00:00\n"
    )
    run("build-starter --output ~/starter --rows 300")
    run("first-start --starter ~/starter --store ~/models")
    run(
        "publish-requests --requests @/api_requests.parquet --quarantine ~/aside --topic ~/topic"
    )
    for _ in range(2):
        run("publish-files --files ~/files --output ~/uploads --topic ~/topic")
    run(
        "stream-topic --topic ~/topic --from-start --model ~/models"
        " --output ~/out --checkpoint ~/run"
    )
    run("replay-topic --topic ~/topic --output ~/replayed")
    run("relabel --feedback ~/out/feedback --model ~/models --output ~/relabelled")
    assert len(ModelStore(spark, f"{tmp_path}/models").versions()) == 1
    messages_df = spark.read.parquet(f"{tmp_path}/replayed")
    assert (
        read_labelled(spark, f"{tmp_path}/relabelled").count()
        == messages_df.count()
        > 1
    )
    assert messages_df.filter("user_id IS NULL").count() == 1


def test_decide_applies_custom_policy(spark, run, tmp_path):
    (tmp_path / "strict.json").write_text(json.dumps({"critical_from": 0}))
    run(
        "decide --transactions @/txns.parquet --audit-table ~/audit --policy ~/strict.json"
    )
    run("show-audit --audit-table ~/audit --user hub --output ~/history")
    history_df = spark.read.parquet(f"{tmp_path}/history")
    assert history_df.select("user_id", "status").distinct().collect() == [
        ("hub", "BLOCKED")
    ]


def test_streams_transactions_from_directory(spark, run, odd_tables, tmp_path):
    spark.read.parquet(f"{odd_tables}/txns.parquet").write.parquet(f"{tmp_path}/inbox")
    run(
        "stream-transactions --transactions ~/inbox --job users --model @/forest_nodes.parquet"
        " --output ~/users --checkpoint ~/run"
    )
    users_df = current_risk_table(spark, f"{tmp_path}/users").read()
    assert users_df.filter("user_id = 'hub'").count() == 1


def test_query_prints_to_stdout_without_output_path(run, capsys):
    run("query --name class_balance_weights --tables @")
    assert "starter" in capsys.readouterr().out
