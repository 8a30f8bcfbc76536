"""DuckDB batch SQL that computes the expected results of the streaming queries."""

from riskweir.plans.inputs_sql import (
    BLENDED_SCORE,
    FIELDS,
    USER_WINDOWS,
    DECISION_COLUMNS,
    WINDOW_COLUMNS,
    WINDOW_RISK,
    WINDOWS,
    utc,
    with_decisions,
    with_scores,
)
from riskweir.plans.intake_sql import VALIDATED, DECODED

_SWITCH_AT = "TIMESTAMPTZ '2025-03-10 00:00:00+00'"
_NOT_FUTURE = "created_at <= received_at + INTERVAL 5 MINUTE"
_ON_TIME_TXNS = (
    f"(FROM txns WHERE created_at >= received_at - INTERVAL 1 HOUR AND {_NOT_FUTURE})"
)


def _hour_start(timestamp_col: str) -> str:
    return f"timezone('UTC', date_trunc('hour', {utc(timestamp_col)}))"


STREAM_RISK_SCORING = f"""
WITH RECURSIVE {DECODED}, {with_scores("decoded")}, {WINDOWS}
SELECT {WINDOW_COLUMNS} FROM windows
"""

STREAM_FEEDBACK_SINK = f"""
WITH RECURSIVE {DECODED}, {with_scores("decoded")}
SELECT {FIELDS}, pseudo_label AS label, hour FROM scored
"""

STREAM_LABEL_MONITOR = f"""
WITH RECURSIVE {DECODED}, {with_scores("decoded")}
SELECT {_hour_start("m.published_at")} AS hour_start, count(*) AS n_messages,
       count(*) FILTER (ml_score IS NULL) AS dropped,
       count(*) FILTER (pseudo_label = 0) AS approved_rows,
       count(*) FILTER (pseudo_label = 1) AS flagged_rows,
       count(*) FILTER (pseudo_label = 2) AS blocked_rows,
       avg(ml_score) AS mean_ml_score
FROM topic_messages m LEFT JOIN scored USING (message_id) GROUP BY ALL
"""

LIVE_TOPIC_SUBSCRIPTION = f"""
WITH RECURSIVE {DECODED},
{with_scores(f"(FROM decoded WHERE published_at >= {_SWITCH_AT})")}, {WINDOWS}
SELECT {WINDOW_COLUMNS} FROM windows
"""

STREAM_RESTART_MODEL_SWITCH = f"""
WITH RECURSIVE {DECODED}, {with_scores("decoded", all_versions=True)},
last_two AS (SELECT DISTINCT model_version AS version FROM forest_nodes ORDER BY 1 DESC LIMIT 2)
SELECT message_id, model_version, ml_score, pseudo_label AS label FROM scored
WHERE model_version = if(published_at < {_SWITCH_AT},
                         (SELECT min(version) FROM last_two), (SELECT max(version) FROM last_two))
"""

REQUESTS_TO_RISK_WINDOWS = f"""
WITH RECURSIVE {VALIDATED}, {with_scores("(FROM checked WHERE accepted)")}, {WINDOWS}
SELECT {WINDOW_COLUMNS} FROM windows
"""

STREAM_WINDOW_CHANGELOG = f"""
WITH RECURSIVE {USER_WINDOWS},
batches AS (
    SELECT date_trunc('week', {utc("received_at")})::DATE AS batch_week, user_id, window_start,
           count(*) AS made, sum(map_score) AS points, sum(ml_score) AS score
    FROM placed GROUP BY ALL
),
so_far AS (
    SELECT batch_week, user_id, window_start, (sum(made) OVER earlier)::BIGINT AS tx_count,
           (sum(points) OVER earlier)::BIGINT AS map_score_sum,
           sum(score) OVER earlier / sum(made) OVER earlier AS ml_score_avg
    FROM batches WINDOW earlier AS (PARTITION BY user_id, window_start ORDER BY batch_week)
)
SELECT batch_week, {WINDOW_COLUMNS} FROM (SELECT *, {WINDOW_RISK} FROM so_far)
"""

STREAM_WINDOWS_BOUNDED_STATE = f"""
WITH RECURSIVE {with_scores(_ON_TIME_TXNS)}, {WINDOWS} SELECT {WINDOW_COLUMNS} FROM windows
"""

STREAM_CLOSED_WINDOWS = f"""
{STREAM_WINDOWS_BOUNDED_STATE}
WHERE risk_level IN ('HIGH', 'CRITICAL')
  AND window_end + INTERVAL 65 MINUTE <= (SELECT max(created_at) FROM pointed)
"""

STREAM_CURRENT_USER_RISK = f"""
WITH RECURSIVE {with_scores(f"(FROM txns WHERE {_NOT_FUTURE})")}, {WINDOWS},
users AS (SELECT user_id, max(created_at) AS last_seen FROM pointed GROUP BY user_id)
SELECT user_id, last_seen, window_start, window_end, tx_count, rules_score, total_score, risk_level
FROM users JOIN windows USING (user_id)
WHERE window_end > last_seen AND window_end <= last_seen + INTERVAL 5 MINUTE
"""

_PRIOR_ARRIVAL_COUNT = """(
    SELECT count(*) FROM pointed e
    WHERE e.user_id IS NOT DISTINCT FROM scored.user_id
      AND e.created_at >= scored.created_at - INTERVAL 1 HOUR AND e.created_at < scored.created_at
      AND (e.received_at, e.tx_id) < (scored.received_at, scored.tx_id)
)"""

STREAM_DECISIONS = f"""
WITH RECURSIVE {with_scores("txns")}, {with_decisions("scored", BLENDED_SCORE, _PRIOR_ARRIVAL_COUNT)}
SELECT tx_id, {DECISION_COLUMNS} FROM decided
"""

STREAM_REQUEST_VALIDATION = f"""
WITH {VALIDATED}
SELECT {_hour_start("received_at")} AS hour_start, count(*) AS n_requests,
       count(*) FILTER (accepted) AS queued, count(*) FILTER (NOT accepted) AS rejected,
       count(*) FILTER (errors IN ('transfer_needs_destination', 'self_destination'))
           AS rule_rejected
FROM checked GROUP BY ALL
"""

STREAM_REQUEST_DECISIONS = f"""
WITH RECURSIVE {VALIDATED},
{with_scores("(SELECT *, request_id AS tx_id FROM checked WHERE accepted)")},
{with_decisions("scored", BLENDED_SCORE, _PRIOR_ARRIVAL_COUNT)}
SELECT request_id, errors, {FIELDS}, {DECISION_COLUMNS},
       (SELECT max(model_version) FROM forest_nodes) AS model_version
FROM decided
UNION ALL BY NAME
SELECT request_id, errors FROM checked WHERE NOT accepted
"""
