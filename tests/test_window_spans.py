"""Tests that span-based windows match a direct sliding-window aggregation of the transactions."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from riskweir.operators import windows
from riskweir.policy import DEFAULT_POLICY
from riskweir.schemas import USER_WINDOW
from tests.comparison import assert_same_rows
from tests.samples import MINUTE, MONDAY, transactions


@pytest.mark.parametrize("width", [1, 2, 12])
def test_spans_handle_arbitrary_gaps_and_multiple_rows_per_slot(spark, width):
    policy = replace(
        DEFAULT_POLICY, window_seconds=width * DEFAULT_POLICY.slide_seconds
    )
    rng = random.Random(width)
    user_ids = [None] * 20 + [f"u{i}" for i in range(30)]
    timestamps = [MONDAY + rng.randrange(40 * width) * MINUTE for _ in range(400)]
    df = transactions(
        spark,
        *[{"user_id": rng.choice(user_ids), "created_at": ts} for ts in timestamps],
    )
    scored_df = df.withColumns(
        {"map_score": df.tx_id % 7, "ml_score": df.tx_id % 100 * 1.0}
    )
    even_df, odd_df = (
        windows.slot_totals(scored_df.filter(col("tx_id") % 2 == n), policy)
        for n in (0, 1)
    )
    actual_df = windows.explode_spans(
        windows.spans_from_slots(even_df.union(odd_df), policy), policy
    )
    expected_df = windows.streaming_user_windows(scored_df, policy).select(
        *USER_WINDOW.names
    )
    assert_same_rows(actual_df.select(*USER_WINDOW.names), expected_df)
    assert_same_rows(windows.user_windows(scored_df, policy), expected_df)
