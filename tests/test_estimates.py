"""Tests that sketch estimates match exact results within their error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from riskweir.operators.sketches import heavy_hitters
from riskweir.plans import accounts, windows
from riskweir.plans.windows_sql import USER_RISK_WINDOWS
from tests.comparison import run_sql
from tests.samples import as_dicts, read_rows


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(row: dict, values) -> None:
    values, rank_tolerance = np.sort(values), 0.001 * len(values) + 1
    for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        ranks = np.flatnonzero(np.isclose(values, row[name], rtol=1e-12)) + 1
        assert (abs(ranks - quantile * len(values)) <= rank_tolerance).any()


def test_approx_amount_quantiles(spark, tables):
    groups = defaultdict(list)
    for row in read_rows(tables, "txns"):
        if 0 < (row["amount"] or 0) < math.inf:
            codes = [
                "USD" if row["currency"] is None else row["currency"],
                row["transaction_type"],
            ]
            groups[tuple(code and code.upper().strip() for code in codes)].append(
                row["amount"]
            )
    for row in as_dicts(accounts.approx_amount_quantiles(spark, tables)):
        amounts = np.array(groups.pop((row["currency"], row["transaction_type"])))
        exact_counts = len(amounts), (amounts > 5_000).sum(), (amounts > 10_000).sum()
        assert (row["n_rows"], row["over_5000"], row["over_10000"]) == exact_counts
        assert_quantiles(row, amounts)
    assert not groups


def test_approx_window_score_quantiles(spark, tables):
    exact = run_sql(tables, USER_RISK_WINDOWS).to_pandas()
    scores_by_date = dict(list(exact.total_score.groupby(exact.window_start.dt.date)))
    for row in as_dicts(windows.approx_window_score_quantiles(spark, tables)):
        scores = scores_by_date.pop(row["risk_date"])
        assert row["n_windows"] == len(scores)
        assert_quantiles(row, scores)
    assert not scores_by_date


def test_approx_users_by_risk_level(spark, tables):
    exact = run_sql(tables, USER_RISK_WINDOWS).to_pandas().dropna(subset="user_id")
    window_start = exact.window_start
    week_start = (
        window_start - pd.to_timedelta(window_start.dt.weekday, unit="D")
    ).dt.date
    groups = {
        ("all", None, level): users
        for level, users in exact.groupby("risk_level").user_id
    }
    for grain, period in (("day", window_start.dt.date), ("week", week_start)):
        for key, users in exact.groupby([period, "risk_level"]).user_id:
            groups[grain, *key] = users
    for *key, count, estimate in windows.approx_users_by_risk_level(
        spark, tables
    ).collect():
        users = groups.pop(tuple(key))
        assert count == len(users) and estimate >= 1
        assert abs(estimate - users.nunique()) <= max(2, 0.05 * users.nunique())
    assert not groups


def test_approx_heavy_accounts(spark, tables):
    rows = read_rows(tables, "txns")
    results = accounts.approx_heavy_accounts(spark, tables).collect()
    for field in ("user_id", "destination_id", "ip_address"):
        exact = Counter(row[field] for row in rows if row[field] is not None)
        estimates = {value: count for name, value, count in results if name == field}
        assert all(
            value in estimates
            for value in exact
            if exact[value] >= 0.01 * exact.total()
        )
        for value, count in estimates.items():
            assert abs(count - exact[value]) <= 0.005 * exact.total() <= exact[value]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    value = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
    df = spark.range(400_000).selectExpr(f"{value} AS user_id")
    ((_, value, count),) = heavy_hitters(df, ("user_id",)).collect()
    assert (value, count) == ("", pytest.approx(4_000, abs=400))
