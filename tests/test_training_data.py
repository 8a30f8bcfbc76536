"""Tests for the distributions and determinism of splits, noisy labels and the starter table."""

import ipaddress
import math

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from riskweir.jobs.retraining import write_holdout
from riskweir.models.starter import generate_starter_rows
from riskweir.operators import skew
from riskweir.operators.training_sets import choose_training_set, with_split
from riskweir.plans import training_data
from riskweir.plans.decisions_sql import RULES_ONLY_DECISIONS
from riskweir.sources.labelled import read_labelled
from riskweir.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql

HOLDOUT_SPLIT = {"train": 0.8, "validation": 0.2}
THREE_WAY_SPLIT = {"train": 0.6, "validation": 0.2, "test": 0.2}
STATUSES = ("APPROVED", "FLAGGED", "BLOCKED")
NIGHT_HOURS = [22, 23, *range(6)]

# Per label: typical amounts, their proportion, and the range and log median of all other amounts.
SEED_AMOUNT_PROFILES = [
    ([], 0, (1, 4_999), 6.0),
    (
        [999, 1_999, 2_999, 4_999, 9_999, 14_999, 19_999, 49_999],
        0.5,
        (1_000, 9_999),
        7.5,
    ),
    ([10_000, 20_000, 30_000, 50_000, 75_000, 100_000], 0.6, (10_000, 200_000), 10.5),
]
# Per label: self-transfer rate, active hours and transaction type proportions.
SEED_ACTIVITY_PROFILES = [
    (
        0.6,
        range(8, 22),
        {"TRANSFER": 0.25, "PAYMENT": 0.45, "WITHDRAWAL": 0.2, "DEPOSIT": 0.1},
    ),
    (
        0,
        NIGHT_HOURS,
        {"TRANSFER": 0.5, "PAYMENT": 0.2, "WITHDRAWAL": 0.25, "DEPOSIT": 0.05},
    ),
    (0, range(5), {"TRANSFER": 0.6, "PAYMENT": 0.05, "WITHDRAWAL": 0.35, "DEPOSIT": 0}),
]


def assert_proportion(mask, expected, tolerance_factor):
    assert abs(mask.mean() - expected) <= tolerance_factor / math.sqrt(len(mask))


@pytest.mark.parametrize(
    "feedback_rows, source, rows",
    [(0, "starter", 50), (999, "both", 1_049), (1_000, "feedback", 1_000)],
)
def test_starter_data_supplements_insufficient_feedback(
    spark, feedback_rows, source, rows
):
    selected = choose_training_set(
        generate_starter_rows(spark, feedback_rows), generate_starter_rows(spark, 50)
    )
    assert (selected[0], selected[1].count()) == (source, rows)


def test_reads_missing_empty_and_partitioned_feedback_folders(spark, tmp_path):
    assert read_labelled(spark, f"{tmp_path}/missing").isEmpty()
    assert read_labelled(spark, str(tmp_path)).isEmpty()
    df = generate_starter_rows(spark, 10)
    df.withColumn("hour", lit(3)).write.parquet(
        f"{tmp_path}/feedback", partitionBy="hour"
    )
    assert_same_rows(read_labelled(spark, f"{tmp_path}/feedback"), df)


@pytest.mark.parametrize(
    "query, shares",
    [
        (training_data.holdout_split, HOLDOUT_SPLIT),
        (training_data.stratified_split, THREE_WAY_SPLIT),
    ],
)
def test_splits_preserve_proportions_in_every_group(
    spark, medium_tables, query, shares
):
    split_df = query(spark, medium_tables)
    shuffled_df = read_table(spark, medium_tables, "feedback_txns").repartition(
        5, "amount"
    )
    assert_same_rows(split_df, with_split(shuffled_df, shares))
    pdf = split_df.toArrow().to_pandas()
    groups = [pdf, pdf[pdf.user_id == pdf.user_id.mode()[0]]]
    for key in (pdf.label, pdf.created_at.dt.date):
        groups += [group for _, group in pdf.groupby(key)]
    for group in groups:
        for split_name, proportion in shares.items():
            assert_proportion(group.split == split_name, proportion, 2)


def test_skewed_duplicates_are_split_proportionally_and_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "COPIES_PER_CHUNK", 100)
    duplicates_df = generate_starter_rows(spark, 1).withColumn(
        "no", explode(sequence(lit(1), lit(3_000)))
    )
    input_df = generate_starter_rows(spark, 6_000, seed=1).union(
        duplicates_df.drop("no")
    )
    split_df = with_split(input_df, THREE_WAY_SPLIT)
    assert_same_rows(split_df.drop("split"), input_df)
    assert_same_rows(split_df, with_split(input_df.repartition(5), THREE_WAY_SPLIT))
    pdf = split_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    duplicates_pdf = pdf[pdf.ip_address == pdf.ip_address.mode()[0]]
    assert (
        len(duplicates_pdf) == 3_000
        and duplicates_pdf.task.value_counts().max() < 2_000
    )
    for group in (pdf, duplicates_pdf, pdf[pdf.label == 2]):
        for split_name, proportion in THREE_WAY_SPLIT.items():
            assert_proportion(group.split == split_name, proportion, 2)


def test_write_holdout_returns_row_count_per_split(spark, tmp_path):
    split_sizes = write_holdout(generate_starter_rows(spark, 100), f"{tmp_path}/split")
    assert split_sizes == dict(
        spark.read.parquet(f"{tmp_path}/split").groupBy("split").count().collect()
    )


def test_label_noise_flips_five_percent_of_labels(spark, medium_tables):
    pdf = training_data.noisy_rule_labels(spark, medium_tables).toArrow().to_pandas()
    decisions_pdf = run_sql(medium_tables, RULES_ONLY_DECISIONS).to_pandas()
    expected = dict(zip(decisions_pdf.tx_id, decisions_pdf.status.map(STATUSES.index)))
    assert dict(zip(pdf.tx_id, pdf.rule_label)) == expected
    for rule_label, group in pdf.groupby("rule_label"):
        for label in (0, 1, 2):
            assert_proportion(
                group.label == label, 0.95 if label == rule_label else 0.025, 1
            )


def test_starter_table_matches_class_profiles(spark, medium_tables):
    pdf = training_data.starter_table_build(spark, medium_tables).toArrow().to_pandas()
    assert len(pdf) == read_table(spark, medium_tables, "txns").count()
    assert pdf.notna().all(axis=None) and (pdf.amount == pdf.amount.round(2)).all()
    assert (pdf.user_id.min(), pdf.user_id.max()) == ("user_00001", "user_00500")
    assert set(pdf.currency) == {"USD", "EUR", "COP", "MXN", "BRL"}
    assert (
        set(pdf.created_at.dt.year) == {2024}
        and pdf.created_at.dt.dayofyear.max() == 365
    )
    assert all(ipaddress.IPv4Address(address) for address in pdf.ip_address)
    for label, (typical_amounts, typical_rate, bounds, log_median) in enumerate(
        SEED_AMOUNT_PROFILES
    ):
        amounts = pdf.amount[pdf.label == label]
        other_amounts = amounts[~amounts.isin(typical_amounts)]
        assert other_amounts.between(*bounds).all()
        assert np.log(other_amounts).median() == pytest.approx(log_median, abs=0.15)
        assert_proportion(amounts.isin(typical_amounts), typical_rate, 2.5)
    for label, (self_transfer_rate, hours, type_proportions) in enumerate(
        SEED_ACTIVITY_PROFILES
    ):
        group = pdf[pdf.label == label]
        assert_proportion(
            group.user_id == group.destination_id, self_transfer_rate, 2.5
        )
        assert set(group.created_at.dt.hour) == set(hours)
        for transaction_type, proportion in type_proportions.items():
            assert_proportion(
                group.transaction_type == transaction_type, proportion, 2.5
            )


def test_starter_rows_have_exact_class_counts_and_are_deterministic_per_seed(spark):
    assert dict(
        generate_starter_rows(spark, 19).groupBy("label").count().collect()
    ) == {0: 13, 1: 3, 2: 3}
    assert (
        generate_starter_rows(spark, 19).collect()
        == generate_starter_rows(spark, 19).collect()
    )
    assert (
        generate_starter_rows(spark, 19).collect()
        != generate_starter_rows(spark, 19, seed=1).collect()
    )
