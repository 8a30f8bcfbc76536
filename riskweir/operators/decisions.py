"""Approve, flag or block individual transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskweir.functions import rules
from riskweir.operators.activity import with_recent_counts
from riskweir.operators.projection import with_expensive_columns
from riskweir.operators.scoring import (
    Model,
    filter_scorable,
    with_model_score,
    with_rule_points,
)
from riskweir.policy import DEFAULT_POLICY, Policy


def decide(
    transactions: DataFrame, model: Model | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return a decision per scorable transaction, deriving recent activity from the same input."""
    return with_verdict(
        with_recent_counts(filter_scorable(transactions), policy), model, policy
    )


def with_verdict(
    df: DataFrame, model: Model | None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add scores, risk level, status, reasons and model version to rows with ``recent_tx_count``.

    Without a model, the rules score is used as the final score, because blending it with a missing
    model score could never reach the blocking threshold.
    """
    frequency_score = rules.frequency_points(col("recent_tx_count"), policy)
    rules_score = rules.cap_score(col("map_score") + frequency_score, policy)
    scored = with_rule_points(df, policy)
    if model is None:
        scored = scored.withColumn("ml_score", lit(None).cast("double"))
        final_score = rules_score.cast("double")
    else:
        scored = with_model_score(scored, model, policy)
        final_score = rules.blend_scores(rules_score, col("ml_score"), policy)
    scored = scored.withColumns(
        {"score_frequency": frequency_score, "rules_score": rules_score}
    )
    level = rules.risk_level(col("final_score"), policy)
    status = col("status")
    return (
        with_expensive_columns(scored, {"final_score": final_score})
        .withColumns({"risk_level": level, "status": rules.risk_level_to_status(level)})
        .withColumns(
            {
                "blocked": status == "BLOCKED",
                "alert": status != "APPROVED",
                "risk_reasons": rules.risk_reasons(policy),
                "model_version": lit(None if model is None else model.version).cast(
                    "string"
                ),
            }
        )
    )
