"""DuckDB SQL equivalents of the user window queries."""

from riskweir.plans.inputs_sql import (
    DECIDED_WITH_MODEL,
    USER_WINDOWS,
    WINDOW_COLUMNS,
    WINDOWS,
    utc,
    with_scores,
)

USER_RISK_WINDOWS = (
    f"WITH RECURSIVE {USER_WINDOWS} SELECT {WINDOW_COLUMNS} FROM windows"
)

USER_PEAK_RISK = f"""
WITH RECURSIVE {USER_WINDOWS},
totals AS (
    SELECT *, count(*) OVER per_user AS n_windows,
           count(*) FILTER (risk_level = 'HIGH') OVER per_user AS high_windows,
           count(*) FILTER (risk_level = 'CRITICAL') OVER per_user AS critical_windows,
           max(total_score) OVER per_user AS peak_score
    FROM windows WINDOW per_user AS (PARTITION BY user_id)
)
SELECT user_id, n_windows, high_windows, critical_windows, peak_score,
       window_start AS peak_start, risk_level AS peak_level, tx_count AS peak_tx_count
FROM totals WHERE peak_score - total_score <= 0.000001
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY window_start) = 1
"""

RISK_EPISODES = f"""
WITH RECURSIVE {USER_WINDOWS},
alerts AS (
    SELECT *,
           window_start > lag(window_end) OVER (PARTITION BY user_id ORDER BY window_start) AS opens
    FROM windows WHERE risk_level IN ('HIGH', 'CRITICAL')
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY window_start) AS episode
    FROM alerts
),
episodes AS (
    SELECT user_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
           count(*) AS n_windows, max(total_score) AS peak_score,
           if(bool_or(risk_level = 'CRITICAL'), 'CRITICAL', 'HIGH') AS peak_level
    FROM numbered GROUP BY user_id, episode
)
SELECT *, (
    SELECT count(*) FROM pointed p
    WHERE p.user_id IS NOT DISTINCT FROM e.user_id
      AND p.created_at >= episode_start AND p.created_at < episode_end
) AS tx_count
FROM episodes e
"""

DAILY_RISKIEST_USERS = f"""
WITH RECURSIVE {USER_WINDOWS},
days AS (
    SELECT {utc("window_start")}::DATE AS risk_date, user_id, max(total_score) AS peak_score,
           count(*) FILTER (risk_level = 'CRITICAL') AS critical_windows
    FROM windows WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT risk_date,
       row_number() OVER (
           PARTITION BY risk_date ORDER BY round(peak_score, 6) DESC, critical_windows DESC, user_id
       )::INT AS rank_no,
       user_id, peak_score, critical_windows
FROM days QUALIFY rank_no <= 20
"""

CRITICAL_WINDOW_EVIDENCE = f"""
WITH RECURSIVE {DECIDED_WITH_MODEL}, {WINDOWS}
SELECT tx_id, d.user_id, created_at, count(*)::INT AS critical_windows,
       min(window_start) AS first_window_start, max(total_score) AS peak_score, status AS own_status
FROM decided d JOIN windows w ON d.user_id IS NOT DISTINCT FROM w.user_id
                             AND created_at >= window_start AND created_at < window_end
WHERE w.risk_level = 'CRITICAL' GROUP BY ALL
"""

MODEL_CHANGE_IMPACT = f"""
WITH RECURSIVE {with_scores("txns", all_versions=True)}, {WINDOWS}
SELECT o.model_version AS old_version, o.risk_level AS old_level, n.risk_level AS new_level,
       count(*) AS n_windows, count(DISTINCT o.user_id) AS n_users,
       avg(o.total_score) AS old_mean_score, avg(n.total_score) AS new_mean_score
FROM windows o JOIN windows n ON o.user_id IS NOT DISTINCT FROM n.user_id
                             AND o.window_start = n.window_start
WHERE n.model_version = (SELECT max(model_version) FROM forest_nodes)
  AND o.model_version < n.model_version
GROUP BY ALL
"""
