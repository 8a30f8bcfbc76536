"""DuckDB SQL equivalents of the training data queries."""

from riskweir.plans.inputs_sql import (
    FIELDS,
    recent_count,
    utc,
    with_points,
    with_scores,
)

_TYPE_CODE = """coalesce(
    list_position(['TRANSFER', 'PAYMENT', 'WITHDRAWAL', 'DEPOSIT'], transaction_type) - 1, 4)"""
_NETWORK_FEATURES = ("amount", "type_code", "dest_external", "hour", "recent_tx_count")

_LABELLED_CTE = f"""
labelled AS (
    SELECT {FIELDS}, label, 'feedback' AS origin FROM feedback_txns
    UNION ALL SELECT {FIELDS}, label, 'starter' FROM starter_txns
)"""

TRAINING_SET_CHOICE = f"""
WITH {_LABELLED_CTE}
SELECT * FROM labelled WHERE origin = 'feedback' OR (SELECT count(*) FROM feedback_txns) < 1000
"""

CLASS_BALANCE_WEIGHTS = f"""
WITH {_LABELLED_CTE},
counts AS (SELECT origin, label, count(*) AS n_rows FROM labelled GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER one_table AS share,
       sum(n_rows) OVER one_table / (count(*) OVER one_table * n_rows) AS weight
FROM counts WINDOW one_table AS (PARTITION BY origin)
"""

FOREST_FEATURES = f"""
WITH {with_points("txns")},
ranked AS (
    SELECT transaction_type,
           row_number() OVER (ORDER BY count(*) DESC, transaction_type) - 1 AS place
    FROM feedback_txns WHERE transaction_type IS NOT NULL GROUP BY transaction_type
)
SELECT tx_id, amount, coalesce(place, (SELECT count(*) FROM ranked))::DOUBLE AS tx_type_idx,
       dest_external, hour
FROM pointed LEFT JOIN ranked USING (transaction_type)
"""


def _standardised(name: str) -> str:
    training_from_clause = "FROM featured WHERE tx_id IS NULL"
    return f"""coalesce(({name} - (SELECT avg({name}) {training_from_clause}))
                        / (SELECT nullif(stddev_samp({name}), 0) {training_from_clause}), 0) AS z_{name}"""


NETWORK_FEATURES_SCALED = f"""
WITH
of_traffic AS (WITH {with_points("txns")} SELECT *, {recent_count()} AS recent FROM pointed),
of_feedback AS (
    WITH {with_points("feedback_txns")} SELECT *, {recent_count()} AS recent FROM pointed
),
featured AS (
    SELECT tx_id, amount, {_TYPE_CODE} AS type_code, dest_external, hour, recent AS recent_tx_count
    FROM (FROM of_traffic UNION ALL BY NAME FROM of_feedback)
)
SELECT *, {", ".join(map(_standardised, _NETWORK_FEATURES))} FROM featured WHERE tx_id IS NOT NULL
"""

FEEDBACK_RELABEL_BACKFILL = f"""
WITH RECURSIVE {with_scores("feedback_txns")}
SELECT {FIELDS}, label AS old_label, pseudo_label AS label, hour FROM scored
UNION ALL
SELECT {FIELDS}, label, label, hour({utc("created_at")})::INT
FROM feedback_txns WHERE NOT isfinite(amount)
"""

RULE_COMBINATION_REPORT = f"""
WITH {with_points("feedback_txns")}
SELECT high_amount, round_sus, struct_sus, external_transfer, map_score, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM pointed) AS share,
       count(*) FILTER (label = 0) AS approved_rows, count(*) FILTER (label = 1) AS flagged_rows,
       count(*) FILTER (label = 2) AS blocked_rows
FROM pointed GROUP BY 1, 2, 3, 4, 5
"""

FEATURE_DRIFT = f"""
WITH {with_points("(FROM txns UNION ALL BY NAME FROM starter_txns)")},
binned AS (
    SELECT {utc("received_at")}::DATE AS arrival_date,
           unnest(['amount', 'transaction_type', 'dest_external', 'hour']) AS feature,
           unnest([4, 5, 2, 24]) AS bins,
           unnest([(amount > 1000)::INT + (amount > 5000)::INT + (amount > 10000)::INT,
                   {_TYPE_CODE}, dest_external::INT, hour]) AS bin
    FROM pointed
),
counts AS (SELECT *, count(*) AS n FROM binned GROUP BY ALL),
days AS (
    SELECT arrival_date, feature, bins, count(*) AS n_rows
    FROM binned WHERE arrival_date IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT d.arrival_date, d.feature, n_rows, (coalesce(now.n, 0) + 1) / (n_rows + d.bins) AS p,
           (coalesce(base.n, 0) + 1)
               / ((SELECT count(*) FROM pointed WHERE tx_id IS NULL) + d.bins) AS q
    FROM (SELECT *, unnest(range(bins)) AS bin FROM days) d
    LEFT JOIN counts now USING (arrival_date, feature, bin)
    LEFT JOIN counts base ON base.arrival_date IS NULL AND base.feature = d.feature
                         AND base.bin = d.bin
)
SELECT arrival_date, feature, n_rows, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
"""
