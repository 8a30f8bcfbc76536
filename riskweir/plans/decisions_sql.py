"""DuckDB SQL equivalents of the transaction-level queries."""

from riskweir.plans.inputs_sql import (
    BLENDED_SCORE,
    DECIDED_BY_RULES,
    DECIDED_WITH_MODEL,
    FIELDS,
    DECISION_COLUMNS,
    frequency_points,
    status,
    strip_whitespace,
    utc,
    with_decisions,
    with_points,
    with_scores,
)
from riskweir.plans.intake_sql import VALIDATED

RULE_POINTS = f"""
WITH {with_points("txns")}
SELECT tx_id, high_amount, round_sus, struct_sus, external_transfer, map_score FROM pointed
"""

FOREST_SCORES = f"""
WITH RECURSIVE {with_scores("txns")}
SELECT tx_id, p_approved, p_flagged, p_blocked, prediction, ml_score, pseudo_label FROM scored
"""

RECENT_TX_COUNTS = f"""
WITH {DECIDED_BY_RULES} SELECT tx_id, recent_tx_count, score_frequency FROM decided
"""

RULES_ONLY_DECISIONS = f"""
WITH {DECIDED_BY_RULES}
SELECT tx_id, rules_score, risk_level, status, blocked, alert, risk_reasons FROM decided
"""

HYBRID_DECISIONS = (
    f"WITH RECURSIVE {DECIDED_WITH_MODEL} SELECT tx_id, {DECISION_COLUMNS} FROM decided"
)

REQUEST_DECISION_AUDIT = f"""
WITH RECURSIVE {VALIDATED},
{with_scores("(SELECT * FROM checked WHERE accepted)")},
{with_decisions("scored", BLENDED_SCORE)}
SELECT request_id AS tx_id, {FIELDS}, {DECISION_COLUMNS} FROM decided
"""

AUDIT_INCREMENTAL_MERGE = f"""
WITH RECURSIVE {DECIDED_WITH_MODEL},
weekly AS (SELECT *, date_trunc('week', {utc("received_at")}) AS week FROM decided),
at_first AS (
    SELECT *, (
        SELECT count(*) FROM weekly e
        WHERE e.user_id IS NOT DISTINCT FROM w.user_id AND e.week <= w.week
          AND e.created_at >= w.created_at - INTERVAL 1 HOUR AND e.created_at < w.created_at
    ) AS first_count
    FROM weekly w
),
rescored AS (
    SELECT *, (least(map_score + {frequency_points("first_count")}, 100) + ml_score) / 2 AS first_score
    FROM at_first
)
SELECT tx_id, recent_tx_count, rules_score, final_score, risk_level, status,
       {status("first_score")} AS first_status, recent_tx_count > first_count AS revised
FROM rescored
"""

AUDIT_LOOKUP = f"""
WITH RECURSIVE {DECIDED_WITH_MODEL}
SELECT tx_id, {FIELDS}, {DECISION_COLUMNS} FROM decided
QUALIFY row_number() OVER (ORDER BY received_at, tx_id) IN (1, count(*) OVER ())
"""

USER_HISTORIES = f"""
WITH RECURSIVE {DECIDED_WITH_MODEL}
SELECT tx_id,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, tx_id DESC) AS history_no,
       {FIELDS}, final_score, risk_level, status, risk_reasons
FROM decided WHERE user_id IS NOT NULL
"""

REVIEW_QUEUE = f"""
WITH RECURSIVE {DECIDED_WITH_MODEL}
SELECT tx_id, {utc("received_at")}::DATE AS review_date,
       row_number() OVER (PARTITION BY review_date
                          ORDER BY round(final_score, 6) DESC, received_at, tx_id) AS queue_no,
       user_id, final_score, risk_level, risk_reasons,
       (SELECT count(*) FROM decided e
        WHERE e.blocked AND e.user_id = d.user_id AND e.received_at < d.received_at
       ) AS earlier_blocked
FROM decided d WHERE status = 'FLAGGED'
"""

DAILY_DECISION_SUMMARY = f"""
WITH RECURSIVE {DECIDED_WITH_MODEL}
SELECT {utc("created_at")}::DATE AS tx_date,
       coalesce({strip_whitespace("upper(currency)")}, 'USD') AS currency, status,
       count(*) AS tx_count, count(DISTINCT user_id) AS n_users,
       sum(if(amount > 0, amount, 0)) AS amount_sum, avg(final_score) AS mean_score
FROM decided GROUP BY ALL
"""

RULES_MODEL_AGREEMENT = f"""
WITH RECURSIVE {DECIDED_WITH_MODEL}
SELECT {status("rules_score")} AS rules_status,
       ['APPROVED', 'FLAGGED', 'BLOCKED'][pseudo_label::INT + 1] AS model_status,
       status AS hybrid_status, count(*) AS tx_count, count(DISTINCT user_id) AS n_users,
       avg(rules_score) AS mean_rules_score, avg(ml_score) AS mean_ml_score
FROM decided GROUP BY ALL
"""

RULE_CONTRIBUTIONS = f"""
WITH RECURSIVE {DECIDED_WITH_MODEL},
per_rule AS (
    UNPIVOT (SELECT *, map_score + score_frequency AS all_points FROM decided)
    ON high_amount, round_sus, struct_sus, external_transfer, score_frequency
    INTO NAME rule VALUE points
),
rules AS (
    SELECT unnest(['high_amount', 'round_sus', 'struct_sus', 'external_transfer',
                   'score_frequency']) AS rule
),
rescored AS (SELECT *, (least(all_points - points, 100) + ml_score) / 2 AS score FROM per_rule)
SELECT rule, count(*) FILTER (points > 0) AS fired,
       count(*) FILTER (alert AND score < 26) AS alerts_lost,
       count(*) FILTER (blocked AND score < 76) AS blocks_lost
FROM rules LEFT JOIN rescored USING (rule) GROUP BY rule
"""

ARRIVAL_LATENESS = f"""
WITH {DECIDED_BY_RULES},
limits AS (SELECT unnest([1, 5, 15, 60, 360, 1440, 10080]) AS limit_minutes)
SELECT limit_minutes, count(tx_id) AS late_rows,
       count(tx_id) / (SELECT greatest(count(*), 1) FROM decided) AS late_share,
       count(DISTINCT user_id) AS late_users, count(*) FILTER (alert) AS late_alerts
FROM limits LEFT JOIN decided
  ON epoch_us(received_at) - epoch_us(created_at) > limit_minutes::BIGINT * 60000000
GROUP BY limit_minutes
"""
