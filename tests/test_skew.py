"""Check that skewed keys are split across tasks without changing the results."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from riskweir.operators import graph
from riskweir.operators.activity import with_counts_on_arrival, with_recent_counts
from riskweir.operators.dominance import sum_dominated
from riskweir.operators.scoring import filter_scorable
from riskweir.operators.skew import Cuts, Lookup, with_row_number, with_preceding_sum
from riskweir.schemas import LONG, TEXT, layout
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


def make_skewed_data(spark, num_rows):
    """Build a DataFrame where a third of the rows have a null key, half of them tied on ``at``."""
    key_expr = "if(id % 3 = 0, NULL, id % 5000) AS key"
    order_expr = "if(id % 6 = 0, 7L, hash(id)) AS at"
    return spark.range(num_rows).selectExpr("id", key_expr, order_expr)


def is_recent(other, row):
    is_in_window = row["created_at"] - HOUR <= other["created_at"] < row["created_at"]
    return is_in_window and other["user_id"] == row["user_id"]


def test_skewed_key_and_tied_rows_are_split_across_partitions(spark):
    df = make_skewed_data(spark, 1_200_000)
    totals_df = with_preceding_sum(
        df, "total", ["key"], col("at"), lit(1), ["id"], within=100
    )
    partition_stats = (
        totals_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.max("total"))
        .collect()
    )
    assert max(count for _, count, _ in partition_stats) < 0.17 * 1_200_000


def test_split_point_count_is_bounded(spark):
    (split_points,) = Cuts.find(
        spark.range(2_000_000), [], [col("id")], limit=10
    ).points.values()
    assert 0 < len(split_points) <= 10


@pytest.mark.parametrize(
    "heavy", ["'hub'", "''", "NULL", "repeat('x', 500)", "string(X'C328')"]
)
def test_skew_handling_supports_arbitrary_string_keys(spark, as_if_large, heavy):
    unskewed_key = "CASE id WHEN 1 THEN '' WHEN 2 THEN NULL ELSE string(id) END"
    df = spark.range(600).selectExpr(
        "id", f"if(id % 3 = 0, {heavy}, {unskewed_key}) AS key"
    )
    is_skewed = Cuts.find(df, ["key"], [col("id")]).is_heavy()
    keys, skew_flags = zip(*df.select(F.hex("key"), is_skewed).collect())
    assert list(skew_flags) == [key == keys[0] for key in keys]
    row_numbers = dict(
        with_row_number(df, "number", ["key"], [col("id")]).drop("key").collect()
    )
    assert row_numbers == {i: keys[: i + 1].count(key) for i, key in enumerate(keys)}


def test_row_numbers_match_builtin_window_function(spark, as_if_large):
    df = make_skewed_data(spark, 3_000)
    order_by = [col("at"), col("id").cast("string")]
    expected = (
        row_number().over(Window.partitionBy("key").orderBy(*order_by)).cast("long")
    )
    assert_same_rows(
        with_row_number(df, "number", ["key"], order_by),
        df.withColumn("number", expected),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_broadcast_join(spark, request, how):
    df = make_skewed_data(spark, 600)
    lookup = Lookup(df.filter("id < 300").groupBy("key").count(), ["key"])
    broadcast_result = lookup.join(df, how).toArrow()
    request.getfixturevalue("as_if_large")
    assert_same_rows(lookup.join(df, how), broadcast_result)


def test_recent_counts_match_brute_force(spark, as_if_large):
    rows = as_dicts(
        with_recent_counts(
            filter_scorable(transactions(spark, *make_edge_case_transactions(seed=5)))
        )
    )
    for row in rows:
        assert row["recent_tx_count"] == sum(is_recent(other, row) for other in rows)


def test_counts_on_arrival_match_brute_force(spark, as_if_large):
    def arrival_key(row):
        return row["received_at"], row["tx_id"]

    df = filter_scorable(transactions(spark, *make_edge_case_transactions(seed=6)))
    rows = as_dicts(df)
    is_stored = col("received_at") < MONDAY + 168 * HOUR
    actual = as_dicts(
        with_counts_on_arrival(df.filter(~is_stored), df.filter(is_stored))
    )
    assert len(actual) == df.filter(~is_stored).count()
    for row in actual:
        earlier_rows = [
            other for other in rows if arrival_key(other) < arrival_key(row)
        ]
        assert row["recent_tx_count"] == sum(
            is_recent(other, row) for other in earlier_rows
        )


def test_dominated_sums_match_brute_force(spark, as_if_large):
    rng = random.Random(7)
    points = [
        {
            "key": rng.choice([None, None, "", "a", "a", f"light {i % 40}"]),
            "id": i,
            "x": rng.choice([0, rng.randint(-50, 50)]),
            "y": rng.randint(-20, 20),
            "weight": rng.randint(-3, 3),
        }
        for i in range(700)
    ]
    df = create_local_dataframe(
        spark, points, layout(key=TEXT, id=LONG, x=LONG, y=LONG, weight=LONG)
    )
    totals = dict(sum_dominated(df, "key").groupBy("id").sum("total").collect())
    for p in points:
        dominated = [
            q
            for q in points
            if q["x"] < p["x"] and (q["y"], q["id"]) < (p["y"], p["id"])
        ]
        assert totals.get(p["id"], 0) == sum(
            q["weight"] for q in dominated if q["key"] == p["key"]
        )


def test_connected_components_handles_chain_and_star_graphs(spark, as_if_large):
    chain = [{"a": f"chain {i:03}", "b": f"chain {i + 1:03}"} for i in range(200)]
    star = [{"a": f"star {i}", "b": "star hub"} for i in range(100)]
    edges_df = create_local_dataframe(
        spark, random.Random(8).sample(chain + star, 300), layout(a=TEXT, b=TEXT)
    )
    members = graph.connected_components(edges_df).collect()
    assert len(members) == 302
    assert len({root for _, root in members}) == 2
    assert all(node.split()[0] == root.split()[0] for node, root in members)


def test_exposure_propagates_along_long_chains_only_forward_in_time(spark, as_if_large):
    def make_transfer(sender, receiver, minute):
        accounts = {"user_id": f"a{sender}", "destination_id": f"a{receiver}"}
        return {
            **accounts,
            "transaction_type": "TRANSFER",
            "created_at": MONDAY + minute * MINUTE,
        }

    chain = [make_transfer(i, i + 1, i // 2) for i in range(100)]
    df = transactions(
        spark, *chain, chain[5], make_transfer(50, 200, 23), make_transfer(100, 0, 60)
    )
    critical_df = spark.range(1).select(
        lit("a0").alias("user_id"), lit(MONDAY).alias("since")
    )
    exposed = {
        row["account_id"]: row
        for row in as_dicts(graph.exposed_accounts(df, critical_df))
    }
    assert set(exposed) == {f"a{i}" for i in range(101)}
    assert tuple(exposed["a0"].values()) == ("a0", MONDAY, True, 1)
    assert tuple(exposed["a6"].values()) == ("a6", MONDAY + 2 * MINUTE, False, 2)
    assert exposed["a100"]["exposed_from"] == MONDAY + 49 * MINUTE


def test_long_chain_takes_one_pass_per_chunk(spark, monkeypatch):
    monkeypatch.setattr(graph, "CHUNK_ROWS", 70_000)
    chain_df = spark.range(200_000).selectExpr(
        "string(id) AS user_id",
        "string(id + 1) AS destination_id",
        "'TRANSFER' AS transaction_type",
        "1d AS amount",
        "timestamp_seconds(id div 3) AS created_at",
    )
    critical_df = spark.sql("SELECT '0' AS user_id, timestamp_seconds(0) AS since")
    with patch.object(graph, "Lookup", wraps=graph.Lookup) as lookup_spy:
        assert graph.exposed_accounts(chain_df, critical_df).count() == 200_001
    assert 2 <= lookup_spy.call_count <= 5
