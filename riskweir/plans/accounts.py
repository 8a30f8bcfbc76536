"""Queries for investigating accounts, IP addresses and the money flows between them."""

from pyspark.sql import DataFrame, SparkSession

from riskweir.operators import amounts, decision_reports, graph, patterns, sketches
from riskweir.operators.user_reports import first_critical_times
from riskweir.plans import inputs
from riskweir.sources.tables import read_table


def structuring_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find large sums that a user split into rapid, just-under-threshold transactions."""
    return patterns.structuring_runs(read_table(spark, folder, "txns"))


def new_destination_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find transfers and withdrawals to destinations that the user had not used before."""
    return patterns.transfers_to_new_destinations(read_table(spark, folder, "txns"))


def user_amount_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each amount with the user's history to find outliers that fixed thresholds miss."""
    return amounts.amount_baselines(read_table(spark, folder, "txns"))


def pass_through_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outflows from an account within an hour of an incoming transfer."""
    return amounts.find_pass_throughs(read_table(spark, folder, "txns"))


def destination_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize senders and transaction risk for each destination account."""
    return decision_reports.destination_profiles(
        inputs.decided_with_model(spark, folder)
    )


def shared_address_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Find IP addresses shared by multiple users on the same day, with their rule alert counts."""
    return decision_reports.shared_addresses(inputs.decided_by_rules(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate where the thresholds fall in the amount distribution of each currency and type."""
    return sketches.amount_quantiles(read_table(spark, folder, "txns"))


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find approximate heavy hitters among users, destinations and IP addresses."""
    return sketches.heavy_hitters(read_table(spark, folder, "txns"))


def transfer_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into connected components of the transfer graph."""
    return graph.account_groups(inputs.decided_by_rules(spark, folder))


def critical_user_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts reachable by funds from critical-risk users, with the earliest exposure time."""
    critical_users = first_critical_times(inputs.scored_transactions(spark, folder))
    return graph.exposed_accounts(read_table(spark, folder, "txns"), critical_users)
