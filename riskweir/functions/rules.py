"""Column expressions for rule points, scores, risk levels and reason codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    when,
)

from riskweir.functions.features import is_external
from riskweir.policy import DEFAULT_POLICY, Policy
from riskweir.schemas import PROBABILITIES, STATUSES

# Transaction types that score points when the destination is another account.
OUTGOING_TYPES = ("TRANSFER", "WITHDRAWAL")


def is_near_threshold(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether the amount is just below a multiple of ``amount_step``; false if negative."""
    return col("amount") % policy.amount_step >= policy.near_threshold_remainder


def rule_points(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Return the points for each per-transaction rule; 0 if the rule does not fire."""
    amount = col("amount")
    is_round_amount = (amount >= policy.round_amount_from) & (
        amount % policy.amount_step == 0
    )
    is_external_transfer = col("transaction_type").isin(*OUTGOING_TYPES) & is_external()
    return {
        "high_amount": _first_match(
            (amount > policy.very_large_amount, policy.very_large_amount_points),
            (amount > policy.large_amount, policy.large_amount_points),
        ),
        "round_sus": _first_match(
            (is_near_threshold(policy), policy.near_threshold_points)
        ),
        "struct_sus": _first_match((is_round_amount, policy.round_amount_points)),
        "external_transfer": _first_match(
            (is_external_transfer, policy.external_points)
        ),
    }


def frequency_points(count: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the points for ``count`` transactions within a window."""
    return _first_match(
        (count >= policy.high_frequency, policy.high_frequency_points),
        (count >= policy.elevated_frequency, policy.elevated_frequency_points),
    )


def cap_score(score: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Cap a score at ``policy.max_score``."""
    return least(score, lit(policy.max_score))


def model_score(policy: Policy = DEFAULT_POLICY) -> Column:
    """Compute the expected score from the class probabilities."""
    p_flagged = col("p_flagged")
    p_blocked = col("p_blocked")
    return cap_score(
        p_flagged * policy.flagged_points + p_blocked * policy.blocked_points, policy
    )


def predicted_class() -> Column:
    """Return the most probable label, breaking ties by the lowest label."""
    p_approved, p_flagged, p_blocked = map(col, PROBABILITIES)
    return _first_match(
        (p_approved >= greatest(p_flagged, p_blocked), 0.0),
        (p_flagged >= p_blocked, 1.0),
        otherwise=2.0,
    )


def pseudo_label(score: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Map a model score to a pseudo-label for training."""
    return _first_match(
        (score >= policy.blocked_label_from, 2.0),
        (score >= policy.flagged_label_from, 1.0),
    )


def blend_scores(
    rules_score: Column, ml_score: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Compute the weighted average of the rule and model scores."""
    return cap_score(
        rules_score * policy.rules_weight + ml_score * (1 - policy.rules_weight), policy
    )


def risk_level(score: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Map an unrounded score to a risk level."""
    return _first_match(
        (score >= policy.critical_from, "CRITICAL"),
        (score >= policy.high_from, "HIGH"),
        (score >= policy.medium_from, "MEDIUM"),
        otherwise="LOW",
    )


def risk_level_to_status(level: Column) -> Column:
    """Map a risk level to a transaction status."""
    return _first_match(
        (level == "LOW", "APPROVED"),
        (level == "CRITICAL", "BLOCKED"),
        otherwise="FLAGGED",
    )


def label_to_status(label: Column) -> Column:
    """Map a class label to a transaction status."""
    return get(lit(list(STATUSES)), label.cast("int"))


def status_to_label(status: Column) -> Column:
    """Map a transaction status to a class label."""
    return array_position(lit(list(STATUSES)), status) - 1.0


def risk_reasons(policy: Policy = DEFAULT_POLICY) -> Column:
    """Build a JSON array of reason codes for the rules that scored points, in rule order."""
    is_very_large = col("amount") > policy.very_large_amount
    is_high_frequency = col("recent_tx_count") >= policy.high_frequency
    reasons = {
        "high_amount": when(is_very_large, "very_large_amount").otherwise(
            "large_amount"
        ),
        "round_sus": "near_threshold",
        "struct_sus": "round_amount",
        "external_transfer": "external_transfer",
        "score_frequency": when(is_high_frequency, "high_frequency").otherwise(
            "elevated_frequency"
        ),
    }
    quote = lit('"')
    triggered_reasons = [
        when(col(rule) > 0, concat(quote, lit(reason), quote))
        for rule, reason in reasons.items()
    ]
    return concat(lit("["), concat_ws(",", *triggered_reasons), lit("]"))


def _first_match(*cases: tuple[Column, object], otherwise: object = 0) -> Column:
    case_expr = when(*cases[0])
    for case in cases[1:]:
        case_expr = case_expr.when(*case)
    return case_expr.otherwise(otherwise)
