"""Queries for per-user risk over sliding one-hour windows."""

from pyspark.sql import DataFrame, SparkSession

from riskweir.models.forest import Forest
from riskweir.operators import sketches, user_reports
from riskweir.operators.decisions import decide
from riskweir.operators.scoring import score
from riskweir.operators.windows import user_windows
from riskweir.plans import inputs
from riskweir.sources.tables import read_table


def user_risk_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's risk score and level per sliding one-hour window."""
    return user_windows(inputs.scored_transactions(spark, folder))


def user_peak_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's highest-risk window and counts of high and critical windows."""
    return user_reports.peak_risk(inputs.scored_transactions(spark, folder))


def risk_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each user's overlapping or adjacent high and critical windows into episodes."""
    return user_reports.episodes(inputs.scored_transactions(spark, folder))


def daily_riskiest_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 users per day by peak risk score."""
    return user_reports.top_users_per_day(inputs.scored_transactions(spark, folder))


def critical_window_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transactions in critical windows with their transaction-level decisions."""
    transactions = read_table(spark, folder, "txns")
    model = inputs.load_live_model(spark, folder)
    return user_reports.critical_evidence(
        score(transactions, model), decide(transactions, model)
    )


def model_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report risk level transitions from each previous saved model to the live model."""
    transactions = read_table(spark, folder, "txns")
    live_model = inputs.load_live_model(spark, folder)

    def compute_transitions(models: dict[str, Forest]) -> DataFrame:
        previous_models = [
            model for version, model in models.items() if version != live_model.version
        ]
        return user_reports.risk_level_transitions(
            transactions, previous_models, live_model
        )

    return inputs.report_all_models(spark, folder, compute_transitions)


def approx_window_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate daily quantiles of window scores for tuning risk level thresholds."""
    return sketches.daily_score_quantiles(user_risk_windows(spark, folder))


def approx_users_by_risk_level(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct user count for each risk level per day, per week and overall."""
    return sketches.users_by_risk_level(user_risk_windows(spark, folder))
