"""Aggregate reports on transaction decisions.

Reports with multiple distinct user counts pre-aggregate by user. This distributes a skewed
destination or IP address across its users and avoids expanding the rows once per distinct count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from riskweir.functions.features import is_external
from riskweir.functions.metrics import safe_divide
from riskweir.functions.rules import (
    blend_scores,
    cap_score,
    risk_level,
    rule_points,
    label_to_status,
    risk_level_to_status,
)
from riskweir.functions.text import normalize_currency
from riskweir.functions.times import MICROS_PER_SECOND, delay_micros, utc_date
from riskweir.operators.projection import aggregate_to_rows
from riskweir.operators.skew import with_row_number, with_preceding_sum
from riskweir.operators.user_reports import SCORE_DECIMALS
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.sources.storage import materialize

LATENESS_LIMITS_MINUTES = (1, 5, 15, 60, 360, 1_440, 10_080)


def review_queue(decisions: DataFrame) -> DataFrame:
    """Rank flagged transactions by risk per arrival date, with each user's prior block count."""
    detail_cols = ["user_id", "final_score", "risk_level", "risk_reasons"]
    day = utc_date("received_at").alias("review_date")
    arrival_micros = unix_micros("received_at")
    alerts = decisions.filter("alert").select(
        "tx_id", day, "received_at", "blocked", *detail_cols
    )
    is_user_blocked = (col("blocked") & col("user_id").isNotNull()).cast("int")
    with_prior_blocks = with_preceding_sum(
        materialize(alerts),
        "earlier_blocked",
        ["user_id"],
        arrival_micros,
        is_user_blocked,
        ["tx_id"],
    )
    score = F.round(F.round("final_score", SCORE_DECIMALS) * 10**SCORE_DECIMALS).cast(
        "long"
    )
    sort_keys = [-score, arrival_micros, col("tx_id")]
    flagged = materialize(with_prior_blocks.filter("NOT blocked"))
    queue = with_row_number(flagged, "queue_no", ["review_date"], sort_keys)
    return queue.select(
        "tx_id", "review_date", "queue_no", *detail_cols, "earlier_blocked"
    )


def daily_summary(decisions: DataFrame) -> DataFrame:
    """Aggregate counts, amounts and scores by date, normalised currency and status."""
    currency = normalize_currency(col("currency")).alias("currency")
    return decisions.groupBy(
        utc_date("created_at").alias("tx_date"), currency, "status"
    ).agg(
        count("*").alias("tx_count"),
        count_distinct("user_id").alias("n_users"),
        F.sum(greatest("amount", lit(0.0))).alias("amount_sum"),
        avg("final_score").alias("mean_score"),
    )


def destination_profiles(decisions: DataFrame) -> DataFrame:
    """Aggregate sender counts and decision outcomes for each destination account."""
    sender_stats = (
        decisions.filter(is_external())
        .groupBy("destination_id", "user_id")
        .agg(
            count("*").alias("sent"),
            count_if(col("status") == "FLAGGED").alias("flagged"),
            count_if("blocked").alias("blocked"),
            F.sum("final_score").alias("score"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
    )
    return sender_stats.groupBy("destination_id").agg(
        F.sum("sent").alias("tx_count"),
        count("*").alias("n_senders"),
        F.sum("flagged").alias("flagged_count"),
        F.sum("blocked").alias("blocked_count"),
        count_if(col("blocked") > 0).alias("blocked_senders"),
        (F.sum("score") / F.sum("sent")).alias("mean_score"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def shared_addresses(decisions: DataFrame) -> DataFrame:
    """Return IP addresses shared by multiple users on the same day, with their alert counts."""
    user_stats = (
        decisions.filter("user_id IS NOT NULL AND ip_address != ''")
        .groupBy("ip_address", utc_date("created_at").alias("tx_date"), "user_id")
        .agg(
            count("*").alias("made"),
            count_if("alert").alias("alerts"),
            F.max("rules_score").alias("score"),
        )
    )
    address_stats = user_stats.groupBy("ip_address", "tx_date").agg(
        count("*").alias("n_users"),
        F.sum("made").alias("tx_count"),
        F.sum("alerts").alias("alert_count"),
        count_if(col("alerts") > 0).alias("alerted_users"),
        F.max("score").alias("top_score"),
    )
    return address_stats.filter("n_users > 1")


def verdict_agreement(
    decisions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Cross-tabulate the rules-only, model-only and hybrid statuses of the same transactions."""
    return decisions.groupBy(
        risk_level_to_status(risk_level(col("rules_score"), policy)).alias(
            "rules_status"
        ),
        label_to_status(col("pseudo_label")).alias("model_status"),
        col("status").alias("hybrid_status"),
    ).agg(
        count("*").alias("tx_count"),
        count_distinct("user_id").alias("n_users"),
        avg("rules_score").alias("mean_rules_score"),
        avg("ml_score").alias("mean_ml_score"),
    )


def rule_contributions(
    decisions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count how often each rule fires and how many alerts and blocks would be lost without it.

    Requires decisions that were made with a model.
    """
    rule_aggs = []
    for rule in [*rule_points(policy), "score_frequency"]:
        ablated_score = cap_score(
            col("map_score") + col("score_frequency") - col(rule), policy
        )
        score = blend_scores(ablated_score, col("ml_score"), policy)
        rule_aggs.append(
            struct(
                lit(rule).alias("rule"),
                count_if(col(rule) > 0).alias("fired"),
                count_if(col("alert") & (score < policy.medium_from)).alias(
                    "alerts_lost"
                ),
                count_if(col("blocked") & (score < policy.critical_from)).alias(
                    "blocks_lost"
                ),
            )
        )
    return aggregate_to_rows(decisions, rule_aggs)


def late_arrival_summary(
    decisions: DataFrame, limits: Sequence[int] = LATENESS_LIMITS_MINUTES
) -> DataFrame:
    """Count late transactions, their users and their alerts for each lateness limit in minutes."""
    user_aggs = [count("*").alias("made")]
    limit_aggs = []
    for minutes in limits:
        is_late = delay_micros() > minutes * 60 * MICROS_PER_SECOND
        late_col = f"late_{minutes}"
        alerts_col = f"alerts_{minutes}"
        user_aggs.append(count_if(is_late).alias(late_col))
        user_aggs.append(count_if(is_late & col("alert")).alias(alerts_col))
        limit_aggs.append(
            struct(
                lit(minutes).alias("limit_minutes"),
                zeroifnull(F.sum(late_col)).alias("late_rows"),
                safe_divide(F.sum(late_col), F.sum("made")).alias("late_share"),
                count(when(col(late_col) > 0, col("user_id"))).alias("late_users"),
                zeroifnull(F.sum(alerts_col)).alias("late_alerts"),
            )
        )
    user_stats = decisions.groupBy("user_id").agg(*user_aggs)
    return aggregate_to_rows(user_stats, limit_aggs)
