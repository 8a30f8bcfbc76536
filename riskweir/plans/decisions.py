"""Transaction-level scoring, decision and audit queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from riskweir.functions.features import is_scorable
from riskweir.functions.rules import frequency_points
from riskweir.jobs.audit import audit_requests, upsert_audit_batch
from riskweir.models.forest import SCORE_PARTS
from riskweir.models.store import find_model
from riskweir.operators import decision_reports
from riskweir.operators.activity import with_recent_counts
from riskweir.operators.decisions import decide
from riskweir.operators.scoring import filter_scorable, score, with_rule_points
from riskweir.plans import inputs
from riskweir.schemas import FIELDS, PROBABILITIES, DECISION_COLUMNS
from riskweir.sources.audit import AuditTable
from riskweir.sources.replay import Replay
from riskweir.sources.storage import create_work_folder
from riskweir.sources.tables import read_for_parsing, read_table


def rule_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's points for the four rules and their total."""
    return with_rule_points(filter_scorable(read_table(spark, folder, "txns"))).select(
        "tx_id",
        "high_amount",
        "round_sus",
        "struct_sus",
        "external_transfer",
        "map_score",
    )


def forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live model's class probabilities, prediction and score for each transaction."""
    scored_df = inputs.scored_transactions(spark, folder)
    return scored_df.select(
        "tx_id", *PROBABILITIES, "prediction", "ml_score", "pseudo_label"
    )


def forest_score_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Break each transaction's model score into a base score and four feature contributions."""
    model = inputs.load_live_model(spark, folder)
    contributions_df = model.with_score_parts(
        score(read_table(spark, folder, "txns"), model)
    )
    return contributions_df.select("tx_id", "ml_score", "base_score", *SCORE_PARTS)


def recent_tx_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user's prior-hour transaction count and frequency points for each transaction."""
    counts_df = with_recent_counts(filter_scorable(read_table(spark, folder, "txns")))
    points = frequency_points(col("recent_tx_count")).alias("score_frequency")
    return counts_df.select("tx_id", "recent_tx_count", points)


def rules_only_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rules-only decision for each transaction, using an empty model store."""
    model = find_model(spark, f"{create_work_folder(spark, 'models')}/store")
    return decide(read_table(spark, folder, "txns"), model).select(
        "tx_id",
        "rules_score",
        "risk_level",
        "status",
        "blocked",
        "alert",
        "risk_reasons",
    )


def hybrid_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's decision based on the blended rule and live model scores."""
    return inputs.decided_with_model(spark, folder).select("tx_id", *DECISION_COLUMNS)


def request_decision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all requests, write decisions for the valid ones and return the audit table."""
    work_dir = create_work_folder(spark, "audit")
    models_path = inputs.saved_models_path(folder)
    requests_df = read_for_parsing(spark, folder, "api_requests")
    audit_table = audit_requests(
        requests_df, models_path, f"{work_dir}/audit", f"{work_dir}/quarantine"
    )
    return audit_table.read().select("tx_id", *FIELDS, *DECISION_COLUMNS)


def audit_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert transactions in weekly batches, replay the last batch and flag revised rows."""
    audit_table = AuditTable(spark, create_work_folder(spark, "audit"))
    model = inputs.load_live_model(spark, folder)
    weekly_batches = list(
        Replay.weekly(read_table(spark, folder, "txns"), "received_at").deliveries()
    )
    for batch_df in weekly_batches + weekly_batches[-1:]:
        upsert_audit_batch(audit_table, batch_df, model)
    is_revised = (col("recent_tx_count") > col("first_recent_tx_count")).alias(
        "revised"
    )
    score_columns = ["recent_tx_count", "rules_score", "final_score", "risk_level"]
    return audit_table.read().select(
        "tx_id", *score_columns, "status", "first_status", is_revised
    )


def audit_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the first and last audited transactions, plus one that was never audited."""
    arrival_key = when(is_scorable(), struct("received_at", "tx_id"))
    unaudited_id = F.min(when(~is_scorable(), col("tx_id")))
    transactions_df = read_table(spark, folder, "txns")
    tx_ids = transactions_df.agg(
        F.min(arrival_key)["tx_id"], F.max(arrival_key)["tx_id"], unaudited_id
    ).first()
    matched_df = _build_audit_table(spark, folder).lookup(set(tx_ids) - {None})
    return matched_df.select("tx_id", *FIELDS, *DECISION_COLUMNS)


def user_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's audited transactions, numbered from newest to oldest."""
    outcome_columns = ["final_score", "risk_level", "status", "risk_reasons"]
    histories_df = _build_audit_table(spark, folder).histories()
    return histories_df.select("tx_id", "history_no", *FIELDS, *outcome_columns)


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each day's flagged transactions by review priority."""
    return decision_reports.review_queue(inputs.decided_with_model(spark, folder))


def daily_decision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate approved, flagged and blocked transactions by day and currency."""
    return decision_reports.daily_summary(inputs.decided_with_model(spark, folder))


def rules_model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate the rules-only, model-only and hybrid decisions."""
    return decision_reports.verdict_agreement(inputs.decided_with_model(spark, folder))


def rule_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts and blocks that depend on each rule, to assess relaxing or removing it."""
    return decision_reports.rule_contributions(inputs.decided_with_model(spark, folder))


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the transactions and alerts that would be dropped at each lateness threshold."""
    return decision_reports.late_arrival_summary(inputs.decided_by_rules(spark, folder))


def _build_audit_table(spark: SparkSession, folder: str) -> AuditTable:
    audit_table = AuditTable(spark, create_work_folder(spark, "audit"))
    upsert_audit_batch(
        audit_table,
        read_table(spark, folder, "txns"),
        inputs.load_live_model(spark, folder),
    )
    return audit_table
