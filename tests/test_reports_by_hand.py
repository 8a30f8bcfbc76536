"""Check reports against hand-calculated results on small synthetic datasets.

For daytime transactions, the sample forest scores a small payment 6.25, a small transfer 37.5,
a large payment 53.125 and a large transfer 84.375. Large means above 5,000 for the live model,
and above 100 for ``v1``.
"""

import json
import math

import pytest

from riskweir.cli import QUERIES
from tests import samples
from tests.samples import HOUR, MESSAGE, MICRO, MINUTE, MONDAY, PAYMENT, REQUEST

A, F, B = "APPROVED", "FLAGGED", "BLOCKED"


def at(minute):
    return MONDAY + 10 * HOUR + minute * MINUTE


def make_payment(user, amount, minute=0, to="x", delay=0 * MINUTE, **overrides):
    times = {"created_at": at(minute), "received_at": at(minute) + delay}
    return {
        **PAYMENT,
        "user_id": user,
        "amount": amount,
        "destination_id": to,
        **times,
        **overrides,
    }


def sent(*args, **overrides):
    return make_payment(*args, **{"transaction_type": "TRANSFER", **overrides})


OTHER_ADDRESS = {"ip_address": "192.0.2.9"}
DOLLARS = {"currency": "USD"}
# IDs start at 1. The final scores are 64.6875, 31.25, 74.6875, 3.125, 36.5625, 74.6875, 74.6875,
# 3.125, 82.1875 and 36.5625.
DAILY_TRANSACTIONS = [
    sent("a", 9_999, **OTHER_ADDRESS),
    sent("a", 4_999, 60, "y", MINUTE, currency=" eur", **OTHER_ADDRESS),
    sent("b", 20_000, delay=MINUTE + MICRO, currency=None, **OTHER_ADDRESS),
    make_payment("c", 25),
    make_payment("c", 6_000),
    sent("d", 20_000, **DOLLARS),
    sent("d", 20_000, to="z", **DOLLARS),
    make_payment("d", -25, **DOLLARS),
    sent("d", 20_000, 1, **DOLLARS),
    make_payment("d", 6_000, 200, **DOLLARS),
]
FEEDBACK_ROWS = [
    *[make_payment("a", 25, label=0)] * 2,
    sent("a", 20_000, transaction_type="WITHDRAWAL", label=2),
    sent("a", 4_999, label=1),
]


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a query and returns the selected columns as sorted tuples.

    The input tables default to ``DAILY_TRANSACTIONS`` and ``FEEDBACK_ROWS``.
    """

    def run_query(
        name,
        columns=None,
        txns=DAILY_TRANSACTIONS,
        feedback_txns=FEEDBACK_ROWS,
        **tables,
    ):
        tables["txns"] = [{"tx_id": tx_id, **row} for tx_id, row in enumerate(txns, 1)]
        tables["forest_nodes"] = samples.forest("v1", large_from=100) + samples.forest(
            "v2"
        )
        data_dir = samples.write_tables(tmp_path, feedback_txns=feedback_txns, **tables)
        rows = samples.as_dicts(
            QUERIES[name](spark, data_dir).select(*(columns or "*").split())
        )
        return sorted(tuple(row.values()) for row in rows)

    return run_query


def test_review_queue_breaks_ties_by_arrival_and_id(report):
    queue = report("review_queue", "queue_no tx_id earlier_blocked")
    assert queue == [
        (1, 6, 0),
        (2, 7, 0),
        (3, 3, 0),
        (4, 1, 0),
        (5, 5, 0),
        (6, 10, 1),
        (7, 2, 0),
    ]


def test_daily_summary_normalises_currencies_and_sums_positive_amounts(report):
    columns = "currency status tx_count n_users amount_sum mean_score"
    assert report("daily_decision_summary", columns) == [
        ("EUR", A, 1, 1, 25, 3.125),
        ("EUR", F, 3, 2, 20_998, 132.5 / 3),
        ("USD", A, 1, 1, 0, 3.125),
        ("USD", B, 1, 1, 20_000, 82.1875),
        ("USD", F, 4, 2, 66_000, 65.15625),
    ]


def test_destination_profiles(report):
    assert report("destination_risk_profile") == [
        ("x", 8, 4, 5, 1, 1, 375.625 / 8, at(0), at(200)),
        ("y", 1, 1, 1, 0, 0, 31.25, at(60), at(60)),
        ("z", 1, 1, 1, 0, 0, 74.6875, at(0), at(0)),
    ]


def test_shared_addresses_require_two_users_and_alerts_require_26_points(report):
    txns = [*DAILY_TRANSACTIONS, sent("e", 20_000, ip_address="192.0.2.7")]
    columns = "ip_address n_users tx_count alert_count alerted_users top_score"
    expected = [("192.0.2.1", 2, 7, 3, 1, 80), ("192.0.2.9", 2, 3, 2, 2, 65)]
    assert report("shared_address_risk", columns, txns) == expected


def test_rules_model_agreement(report):
    assert report("rules_model_agreement") == [
        (A, A, A, 2, 2, 0, 6.25),
        (A, A, F, 1, 1, 25, 37.5),
        (A, F, F, 2, 2, 20, 53.125),
        (B, B, B, 1, 1, 80, 84.375),
        (F, B, F, 4, 3, 60, 84.375),
    ]


def test_rule_contributions(report):
    assert report("rule_contributions") == [
        ("external_transfer", 6, 0, 0),
        ("high_amount", 7, 0, 1),
        ("round_sus", 2, 1, 0),
        ("score_frequency", 1, 0, 1),
        ("struct_sus", 4, 0, 1),
    ]


def test_arrival_exactly_at_threshold_is_not_late(report):
    assert report("arrival_lateness")[:2] == [(1, 1, 0.1, 1, 1), (5, 0, 0, 0, 0)]


def test_peak_risk_breaks_ties_by_earliest_window(report):
    assert report("user_peak_risk") == [
        ("a", 24, 12, 0, 64.6875, at(-55), "HIGH", 1),
        ("b", 12, 12, 0, 74.6875, at(-55), "HIGH", 1),
        ("c", 12, 0, 0, 24.84375, at(-55), "LOW", 2),
        ("d", 24, 0, 12, 82.421875, at(-55), "CRITICAL", 4),
    ]


def test_adjacent_windows_merge_into_one_episode(report):
    txns = [sent("e", 20_000, minute) for minute in (0, 115, 235)]
    episodes = report(
        "risk_episodes", "episode_start episode_end n_windows tx_count", txns
    )
    assert episodes == [(at(-55), at(175), 24, 2), (at(180), at(295), 12, 1)]


def test_riskiest_users_breaks_ties_by_id_and_keeps_top_20(report):
    txns = DAILY_TRANSACTIONS + [sent(f"b{i:02}", 20_000) for i in reversed(range(25))]
    ranked = report("daily_riskiest_users", "rank_no user_id", txns)
    assert ranked == list(enumerate(["d", "b", *(f"b{i:02}" for i in range(18))], 1))


def test_critical_window_evidence_includes_approved_transactions(report):
    evidence = report("critical_window_evidence", "tx_id critical_windows own_status")
    assert evidence == [(6, 12, F), (7, 12, F), (8, 12, A), (9, 12, B)]


def test_model_change_affects_only_windows_with_amount_between_thresholds(report):
    assert report(
        "model_change_impact", "old_level new_level n_windows old_mean_score"
    ) == [
        ("CRITICAL", "CRITICAL", 12, 82.421875),
        ("HIGH", "HIGH", 24, 69.6875),
        ("HIGH", "MEDIUM", 12, 54.6875),
        ("LOW", "LOW", 12, 24.84375),
        ("MEDIUM", "MEDIUM", 12, 36.5625),
    ]


def test_structuring_run_allows_gap_of_at_most_one_hour(report):
    txns = [
        *DAILY_TRANSACTIONS,
        sent("e", 9_999),
        sent("e", 9_999, created_at=at(60) + MICRO),
    ]
    assert report("structuring_runs", txns=txns) == [("a", at(0), at(60), 2, 14_998, 2)]


def test_new_destination_transfers_break_timestamp_ties_by_id(report):
    txns = [*DAILY_TRANSACTIONS, sent("c", 25, 5)]
    actual = report("new_destination_transfers", "tx_id known_destinations", txns)
    assert actual == [(1, 0), (2, 1), (3, 0), (6, 0), (7, 1)]


def test_baseline_uses_only_strictly_earlier_amounts_in_same_currency(report):
    txns = [
        make_payment("a", 0.1),
        make_payment("a", 0.1),
        make_payment("a", 3.1, 1),
        make_payment("a", 11, 2),
    ]
    txns += [make_payment("a", 7, 3, currency=None), make_payment("a", 0, -1)]
    columns = "tx_id prior_count prior_mean prior_stddev prior_max times_mean"
    assert report("user_amount_baselines", columns, txns) == [
        (1, 0, None, None, None, None),
        (2, 0, None, None, None, None),
        (3, 2, 0.1, 0, 0.1, 31),
        pytest.approx((4, 3, 1.1, math.sqrt(3), 3.1, 10)),
        (5, 0, None, None, None, None),
    ]


def test_inflow_lookback_starts_exactly_one_hour_before_outflow(report):
    inflows = [sent("a", 2**i, minute) for i, minute in enumerate((-30, 10, 10, 30))]
    excluded = [
        sent("a", 99, created_at=at(-30) - MICRO),
        sent("a", 99, **DOLLARS),
        make_payment("a", 99),
    ]
    outflow = sent("x", 14, 30, None, transaction_type="WITHDRAWAL")
    columns = "inflow_count inflow_sum passed_share last_inflow_id"
    assert report(
        "pass_through_transfers", columns, [*inflows, *excluded, outflow]
    ) == [(3, 7, 2, 3)]


def test_scores_at_or_above_cutoff_are_predicted_positive(report):
    rows = report(
        "score_threshold_sweep",
        "min_label cutoff true_pos false_pos false_neg true_neg",
    )
    assert {
        (1, 6, 2, 2, 0, 0),
        (1, 7, 2, 0, 0, 2),
        (1, 38, 1, 0, 1, 2),
        (2, 37, 1, 1, 0, 2),
        (2, 85, 0, 0, 1, 3),
    } <= set(rows) and len(rows) == 2 * 99


def test_rule_combinations(report):
    assert report("rule_combination_report") == [
        (0, 0, 0, 0, 0, 2, 0.5, 2, 0, 0),
        (0, 15, 0, 10, 25, 1, 0.25, 0, 1, 0),
        (40, 0, 15, 10, 65, 1, 0.25, 0, 0, 1),
    ]


def test_class_weights_count_only_present_classes(report):
    assert report("class_balance_weights", starter_txns=FEEDBACK_ROWS[:3]) == [
        ("feedback", 0, 2, 1 / 2, 2 / 3),
        ("feedback", 1, 1, 1 / 4, 4 / 3),
        ("feedback", 2, 1, 1 / 4, 4 / 3),
        ("starter", 0, 2, 2 / 3, 3 / 4),
        ("starter", 2, 1, 1 / 3, 3 / 2),
    ]


def test_equally_frequent_types_are_indexed_by_name(report):
    tx_types = "PAYMENT", "TRANSFER", "WITHDRAWAL", "payment", None
    txns = [make_payment("a", 1, transaction_type=tx_type) for tx_type in tx_types]
    indexes = report("forest_features", "tx_id tx_type_idx", txns)
    assert indexes == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 3)]


def test_scaling_uses_sample_stddev_and_zeroes_constant_features(report):
    feedback = [make_payment("a", amount, label=0) for amount in (10, 20, 30)]
    scaled = report("network_features_scaled", None, [sent("a", 45, 60)], feedback)
    assert scaled == [(1, 45, 0, 1, 11, 0, 2.5, 0, 0, 0, 0)]


def test_feature_drift_across_amount_bin_boundary(report):
    starter = [make_payment("a", 1_000.01, label=0)]
    drift = dict(
        report(
            "feature_drift",
            "feature psi",
            [make_payment("a", 1_000)],
            starter_txns=starter,
        )
    )
    zero_drift = dict.fromkeys(["transaction_type", "dest_external", "hour"], 0)
    assert drift == pytest.approx({"amount": 0.4 * math.log(2), **zero_drift})


def test_request_is_counted_once_per_validation_error(report):
    variants = {}, {"amount": "0", "currency": "JPY"}, {"amount": "x", "user_id": "u2"}
    requests = [
        {**REQUEST, "received_at": MONDAY, **overrides} for overrides in variants
    ]
    rows = report(
        "intake_error_report", "outcome n_requests n_users share", api_requests=requests
    )
    assert rows == [
        ("accepted", 1, 1, 1 / 3),
        ("amount", 2, 2, 2 / 3),
        ("currency", 1, 1, 1 / 3),
    ]


def test_duplicate_submissions_are_detected_across_value_formats(report):
    variants = {}, {"amount": 25, "created_at": 1_740_996_000}, {"user_id": "U1"}
    values = [json.dumps({**MESSAGE, **overrides}).encode() for overrides in variants]
    messages = [
        {"value": value, "published_at": at(i)} for i, value in enumerate(values)
    ]
    columns = "user_id n_copies first_published last_published"
    rows = report("repeated_submissions", columns, topic_messages=messages)
    assert rows == [("u1", 2, at(0), at(1))]
