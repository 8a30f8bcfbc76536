"""DuckDB SQL equivalents of the account and money flow queries."""

from riskweir.plans.inputs_sql import (
    DECIDED_BY_RULES,
    DECIDED_WITH_MODEL,
    IS_SCORABLE,
    USER_WINDOWS,
    strip_whitespace,
    utc,
    with_points,
)

_IS_LINK = """transaction_type = 'TRANSFER' AND user_id != destination_id
              AND user_id NOT IN ('', 'NaN') AND destination_id NOT IN ('', 'NaN')"""

STRUCTURING_RUNS = """
WITH parts AS (
    SELECT *, epoch_us(created_at)
              - lag(epoch_us(created_at)) OVER (PARTITION BY user_id ORDER BY created_at) AS gap
    FROM txns
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
      AND amount BETWEEN 0 AND 10000 AND amount % 1000 >= 990
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > 3600000000) OVER (PARTITION BY user_id ORDER BY created_at) AS run
    FROM parts
)
SELECT user_id, min(created_at) AS run_start, max(created_at) AS run_end, count(*) AS tx_count,
       sum(amount) AS amount_sum, count(DISTINCT destination_id) AS n_destinations
FROM numbered GROUP BY user_id, run HAVING amount_sum > 10000
"""

NEW_DESTINATION_TRANSFERS = f"""
WITH {with_points("txns")},
contacts AS (
    SELECT * FROM pointed WHERE user_id != destination_id
    QUALIFY row_number() OVER (PARTITION BY user_id, destination_id ORDER BY created_at, tx_id) = 1
)
SELECT tx_id, user_id, destination_id, amount, created_at,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at, tx_id) - 1
           AS known_destinations,
       map_score
FROM contacts QUALIFY transaction_type IN ('TRANSFER', 'WITHDRAWAL')
"""

DESTINATION_RISK_PROFILE = f"""
WITH RECURSIVE {DECIDED_WITH_MODEL}
SELECT destination_id, count(*) AS tx_count, count(DISTINCT user_id) AS n_senders,
       count(*) FILTER (status = 'FLAGGED') AS flagged_count,
       count(*) FILTER (blocked) AS blocked_count,
       count(DISTINCT user_id) FILTER (blocked) AS blocked_senders,
       avg(final_score) AS mean_score, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM decided WHERE user_id != destination_id GROUP BY destination_id
"""

SHARED_ADDRESS_RISK = f"""
WITH {DECIDED_BY_RULES}
SELECT ip_address, {utc("created_at")}::DATE AS tx_date, count(DISTINCT user_id) AS n_users,
       count(*) AS tx_count, count(*) FILTER (alert) AS alert_count,
       count(DISTINCT user_id) FILTER (alert) AS alerted_users, max(rules_score) AS top_score
FROM decided WHERE user_id IS NOT NULL AND ip_address != '' GROUP BY ALL HAVING n_users >= 2
"""

TRANSFER_ACCOUNT_GROUPS = f"""
WITH RECURSIVE {DECIDED_BY_RULES},
links AS (SELECT * FROM decided WHERE {_IS_LINK}),
edges AS MATERIALIZED (
    SELECT user_id AS a, destination_id AS b FROM links
    UNION SELECT destination_id, user_id FROM links
),
reachable AS (
    SELECT a AS account_id, a AS origin FROM edges GROUP BY a HAVING a < min(b)
    UNION SELECT b, origin FROM reachable JOIN edges ON a = account_id WHERE origin < b
),
members AS (SELECT account_id, min(origin) AS group_id FROM reachable GROUP BY ALL),
totals AS (
    SELECT group_id, count(*) AS group_transfers, count(*) FILTER (blocked) AS group_blocked
    FROM links JOIN members ON user_id = account_id GROUP BY ALL
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       group_transfers, group_blocked
FROM members JOIN totals USING (group_id)
"""

CRITICAL_USER_REACH = f"""
WITH RECURSIVE {USER_WINDOWS},
transfers AS MATERIALIZED (SELECT * FROM pointed WHERE amount > 0 AND {_IS_LINK}),
exposures AS (
    SELECT user_id AS account_id, min(window_start) AS since, true AS own FROM windows
    WHERE risk_level = 'CRITICAL' AND user_id NOT IN ('', 'NaN') GROUP BY user_id
    UNION
    SELECT destination_id, created_at, false
    FROM exposures JOIN transfers ON user_id = account_id AND created_at >= since
),
exposed AS (
    SELECT account_id, min(since) AS exposed_from, bool_or(own) AS is_critical
    FROM exposures GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM transfers JOIN exposed s ON user_id = s.account_id
    WHERE destination_id = e.account_id AND created_at >= s.exposed_from
) AS exposed_transfers
FROM exposed e
"""

_POSITIVE_AMOUNTS_CTE = f"""positive AS (
    SELECT * REPLACE (coalesce({strip_whitespace("upper(currency)")}, 'USD') AS currency)
    FROM txns WHERE {IS_SCORABLE} AND amount > 0
)"""

USER_AMOUNT_BASELINES = f"""
WITH {_POSITIVE_AMOUNTS_CTE}
SELECT tx_id, user_id, currency, amount, count(*) OVER history AS prior_count,
       avg(amount) OVER history AS prior_mean,
       CASE WHEN prior_count > 1 AND min(amount) OVER history = max(amount) OVER history THEN 0
            ELSE stddev_samp(amount) OVER history END AS prior_stddev,
       max(amount) OVER history AS prior_max, amount / prior_mean AS times_mean
FROM positive WHERE user_id IS NOT NULL
WINDOW history AS (PARTITION BY user_id, currency ORDER BY epoch_us(created_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

PASS_THROUGH_TRANSFERS = f"""
WITH {_POSITIVE_AMOUNTS_CTE},
used AS (
    FROM positive WHERE user_id NOT IN ('', 'NaN') AND user_id IS DISTINCT FROM destination_id
)
SELECT o.tx_id, o.user_id, o.currency, o.amount, o.created_at, count(*) AS inflow_count,
       sum(i.amount) AS inflow_sum, o.amount / sum(i.amount) AS passed_share,
       last(i.tx_id ORDER BY i.created_at, i.tx_id) AS last_inflow_id
FROM used o JOIN used i ON i.destination_id = o.user_id AND i.currency = o.currency
WHERE o.transaction_type IN ('TRANSFER', 'WITHDRAWAL') AND i.transaction_type = 'TRANSFER'
  AND epoch_us(o.created_at) - epoch_us(i.created_at) BETWEEN 1 AND 3600000000
GROUP BY o.tx_id, o.user_id, o.currency, o.amount, o.created_at
"""
