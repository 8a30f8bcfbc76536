"""Boundary tests on both sides of each rule, score and risk level threshold."""

import pytest
from pyspark.sql.functions import col, lit

from riskweir.functions import rules
from riskweir.operators.decisions import decide
from riskweir.operators.scoring import with_rule_points
from riskweir.operators.windows import streaming_user_windows, user_windows
from riskweir.policy import Policy
from riskweir.schemas import DOUBLE, PROBABILITIES, USER_WINDOW, layout
from riskweir.sources.storage import create_local_dataframe
from tests.comparison import assert_same_rows
from tests.samples import (
    HOUR,
    MINUTE,
    MONDAY,
    as_dicts,
    make_edge_case_transactions,
    transactions,
)

RULE_CASES = [
    (989.99, "PAYMENT", None, [0, 0, 0, 0]),
    (990, "PAYMENT", None, [0, 15, 0, 0]),
    (999.5, "PAYMENT", "d1", [0, 15, 0, 0]),
    (5_000, "DEPOSIT", None, [0, 0, 0, 0]),
    (5_000.01, "TRANSFER", "d1", [20, 0, 0, 10]),
    (9_999, "TRANSFER", "", [20, 15, 0, 10]),
    (10_000, "WITHDRAWAL", None, [20, 0, 15, 0]),
    (10_000.01, "TRANSFER", "u1", [40, 0, 0, 0]),
    (20_000, "TRANSFER", "d1", [40, 0, 15, 10]),
    (49_999, "WITHDRAWAL", "d1", [40, 15, 0, 10]),
    (-5, "PAYMENT", None, [0, 0, 0, 0]),
    (100, "transfer", "d1", [0, 0, 0, 0]),
]


def apply_to_literals(spark, column_fn, values):
    return list(
        spark.range(1).select(*[column_fn(lit(value)) for value in values]).first()
    )


def test_rule_points(spark):
    columns = ("amount", "transaction_type", "destination_id")
    scored_df = with_rule_points(
        transactions(spark, *[dict(zip(columns, c)) for c in RULE_CASES])
    )
    for row, (*_, expected_points) in zip(
        as_dicts(scored_df, "tx_id"), RULE_CASES, strict=True
    ):
        assert [row[name] for name in rules.rule_points()] == expected_points
        assert row["map_score"] == sum(expected_points)


def test_levels_and_labels_use_unrounded_score(spark):
    levels = apply_to_literals(
        spark, rules.risk_level, [25.99, 26, 50.99, 51, 75.99, 76]
    )
    assert levels == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL"]
    assert apply_to_literals(spark, rules.pseudo_label, [39.99, 40, 69.99, 70]) == [
        0,
        1,
        1,
        2,
    ]
    assert apply_to_literals(spark, rules.frequency_points, [2, 3, 4, 5]) == [
        0,
        15,
        15,
        30,
    ]


def test_model_score_and_class_tie_breaking(spark):
    probabilities = [
        (1, 0, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0.5, 0.5, 0),
        (0, 0.5, 0.5),
        (0.5, 0, 0.5),
    ]
    schema = layout(**dict.fromkeys(PROBABILITIES, DOUBLE))
    df = create_local_dataframe(
        spark, [dict(zip(PROBABILITIES, row)) for row in probabilities], schema
    )
    actual = df.select(rules.model_score(), rules.predicted_class()).collect()
    assert actual == [(0, 0), (50, 1), (100, 2), (25, 0), (75, 1), (50, 0)]


def test_rules_block_without_model_and_report_reasons(spark):
    large_transfer = {"amount": 20_000.0, "transaction_type": "TRANSFER"}
    rows = [
        {"created_at": MONDAY + i * MINUTE, **(large_transfer if i == 5 else {})}
        for i in range(6)
    ]
    decisions = as_dicts(decide(transactions(spark, *rows)), "tx_id")
    assert [row["risk_reasons"] for row in decisions[2:4]] == [
        "[]",
        '["elevated_frequency"]',
    ]
    assert (decisions[5]["final_score"], decisions[5]["status"]) == (95, "BLOCKED")
    assert decisions[5]["risk_reasons"] == (
        '["very_large_amount","round_amount","external_transfer","high_frequency"]'
    )


def test_user_windows_match_hand_calculated_values(spark):
    minutes = [0, 10, 20, 30, 59.99, 60]
    df = transactions(
        spark, *[{"created_at": MONDAY + 10 * HOUR + m * MINUTE} for m in minutes]
    )
    scores = {
        "map_score": [0, 15, 45, 65, 0, 0],
        "ml_score": [0.0, 50.0, 100.0, 100.0, 50.0, 0.0],
    }
    scored_df = df.withColumns(
        {name: lit(v)[col("tx_id")] for name, v in scores.items()}
    )
    windows = {
        f"{row['window_start']:%H:%M}": tuple(row.values())[3:]
        for row in as_dicts(user_windows(scored_df))
    }
    assert (len(windows), min(windows), max(windows)) == (24, "09:05", "11:00")
    assert windows["09:15"] == (2, 15, 25, 0, 15, 20, "LOW")
    assert windows["09:25"] == (3, 60, 50, 15, 75, 62.5, "HIGH")
    assert windows["10:00"] == (5, 125, 60, 30, 100, 80, "CRITICAL")
    assert windows["10:35"] == (2, 0, 25, 0, 0, 12.5, "LOW")


@pytest.mark.parametrize("window, slide", [(3_600, 300), (600, 600), (7_200, 60)])
def test_user_windows_match_spark_builtin_windowing(spark, window, slide):
    policy = Policy(window_seconds=window, slide_seconds=slide)
    df = transactions(spark, *make_edge_case_transactions(300)).filter(
        "created_at IS NOT NULL"
    )
    scored_df = with_rule_points(df).withColumn("ml_score", col("tx_id") % 101 * 1.0)
    expected_df = streaming_user_windows(scored_df, policy).select(*USER_WINDOW.names)
    assert_same_rows(user_windows(scored_df, policy), expected_df)


@pytest.mark.parametrize(
    "values", [{"slide_seconds": 7}, {"slide_seconds": 0}, {"rules_weight": 2}]
)
def test_invalid_policy_raises_value_error(values):
    with pytest.raises(ValueError):
        Policy(**values)
