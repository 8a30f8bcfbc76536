"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from riskweir.cli import QUERIES
from riskweir.jobs.audit import upsert_audit_batch
from riskweir.operators.activity import with_recent_counts
from riskweir.operators.messages import encode_messages
from riskweir.operators.validation import accepted_rows, validate
from riskweir.sources.audit import AuditTable
from riskweir.sources.storage import materialize
from riskweir.sources.tables import read_table
from riskweir.sources.uploads import parse_uploads
from tests.samples import transactions


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("rule_points", 0),
        ("forest_scores", 0),
        ("topic_replay", 0),
        ("load_csv_uploads", 0),
        ("forest_score_explanations", 0),
        ("model_evaluation", 1),
        ("user_risk_windows", 2),
        ("user_peak_risk", 2),
        ("risk_episodes", 2),
    ],
)
def test_single_scan_expected_shuffles_no_python_udfs(
    spark, small_tables, plan_of, name, shuffles
):
    plan = plan_of(QUERIES[name](spark, small_tables))
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (1, shuffles)
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_user_risk_windows_sorts_once_before_exploding(spark, small_tables, plan_of):
    plan = plan_of(QUERIES["user_risk_windows"](spark, small_tables))
    operators = re.findall(r"^\(\d+\) (Sort|Generate)\b", plan, re.MULTILINE)
    assert operators == ["Sort", "Generate", "Generate"]


def test_stratified_split_counts_duplicates_in_one_reused_shuffle(
    spark, small_tables, plan_of
):
    split_df = QUERIES["stratified_split"](spark, small_tables)
    split_df.collect()
    plan = plan_of(split_df)
    assert "partial_count" in plan and not re.search("Python|Window|Join", plan)
    assert plan.split("== Initial Plan ==")[0].count("Scan parquet") == 1


def test_scans_prune_columns_and_push_down_filters(spark, small_tables, plan_of):
    decisions_plan = plan_of(QUERIES["hybrid_decisions"](spark, small_tables))
    assert (
        "ip_address" not in decisions_plan and "IsNotNull(created_at)" in decisions_plan
    )
    assert "file_bytes" not in plan_of(QUERIES["screen_uploads"](spark, small_tables))


def test_carryover_totals_scan_only_skewed_users(spark, as_if_large, plan_of):
    df = materialize(
        transactions(spark, *[{"user_id": "hub"}] * 200, {"user_id": "other"})
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(user_id,hub\)", plan_of(with_recent_counts(df))
    )


def test_text_is_parsed_once_despite_downstream_filter(spark, small_tables, plan_of):
    assert (
        plan_of(QUERIES["repeated_submissions"](spark, small_tables)).count(
            "from_json("
        )
        == 1
    )
    accepted_df = accepted_rows(
        validate(read_table(spark, small_tables, "api_requests"))
    )
    assert plan_of(encode_messages(accepted_df)).count("regexp_extract(") == 1
    uploads_plan = plan_of(parse_uploads(read_table(spark, small_tables, "uploads")))
    assert (
        steps(uploads_plan, "Scan parquet"),
        steps(uploads_plan, "ArrowEvalPython"),
    ) == (1, 1)


def test_daily_top_n_applies_partial_limit_before_shuffle(spark, small_tables, plan_of):
    assert "20, Partial" in plan_of(
        QUERIES["daily_riskiest_users"](spark, small_tables)
    )


def test_audit_lookups_push_filters_down_to_scan(spark, tmp_path, plan_of):
    audit = AuditTable(spark, str(tmp_path))
    for first_id in (1, 2):
        upsert_audit_batch(audit, transactions(spark, {}, first_id=first_id), None)
    assert "EqualTo(tx_id,2)" in plan_of(audit.lookup([2]))
    assert "EqualTo(user_id,u1)" in plan_of(audit.history("u1"))
    assert "PartitionFilters: [" in plan_of(
        audit.near(transactions(spark, {}), shifts=[0])
    )
