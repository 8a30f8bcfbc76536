"""DuckDB SQL equivalents of the queries that evaluate and publish saved models."""

from riskweir.plans.inputs_sql import with_scores

_METRICS_CTES = f"""{with_scores("feedback_txns", all_versions=True)},
classes AS (
    SELECT model_version, unnest([0, 1, 2])::DOUBLE AS class
    FROM (SELECT DISTINCT model_version FROM forest_nodes)
),
per_class AS (
    SELECT model_version, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (label = class AND prediction = 0) AS as_approved,
           count(*) FILTER (label = class AND prediction = 1) AS as_flagged,
           count(*) FILTER (label = class AND prediction = 2) AS as_blocked,
           count(*) FILTER (label = class AND prediction = class) AS correct,
           correct / greatest(count(*) FILTER (prediction = class), 1) AS class_precision,
           correct / greatest(support, 1) AS class_recall,
           if(correct = 0, 0,
              2 * class_precision * class_recall / (class_precision + class_recall)) AS class_f1
    FROM classes LEFT JOIN scored USING (model_version) GROUP BY model_version, class
),
overall AS (
    SELECT model_version, sum(support)::BIGINT AS n_rows,
           sum(correct) / greatest(n_rows, 1) AS accuracy,
           sum(class_precision * support) / greatest(n_rows, 1) AS weighted_precision,
           sum(class_recall * support) / greatest(n_rows, 1) AS weighted_recall,
           sum(class_f1 * support) / greatest(n_rows, 1) AS weighted_f1
    FROM per_class GROUP BY model_version
)"""

MODEL_EVALUATION = f"WITH RECURSIVE {_METRICS_CTES} SELECT * FROM overall"

CLASSIFICATION_REPORT = f"""
WITH RECURSIVE {_METRICS_CTES}
SELECT model_version, class AS label, support, as_approved, as_flagged, as_blocked,
       class_precision, class_recall, class_f1
FROM per_class
"""

MODEL_PUBLICATION = f"""
WITH RECURSIVE {_METRICS_CTES},
offers AS (
    SELECT model_version, weighted_f1, weighted_f1 >= 0.70 AS promoted,
           max(model_version) FILTER (weighted_f1 >= 0.70) OVER so_far AS live_version,
           count(*) FILTER (weighted_f1 >= 0.70) OVER so_far AS stored
    FROM overall WINDOW so_far AS (ORDER BY model_version)
)
SELECT model_version, weighted_f1, promoted, live_version,
       (SELECT nullif(count(*), 0) FROM forest_nodes n WHERE n.model_version = live_version
       ) AS live_nodes,
       stored::INT AS stored_versions
FROM offers
"""

SCORE_THRESHOLD_SWEEP = f"""
WITH RECURSIVE {with_scores("feedback_txns")},
cuts AS (
    SELECT min_label, unnest(range(1, 100))::INT AS cutoff FROM (SELECT unnest([1, 2]) AS min_label)
)
SELECT min_label, cutoff,
       count(*) FILTER (label >= min_label AND ml_score >= cutoff) AS true_pos,
       count(*) FILTER (label < min_label AND ml_score >= cutoff) AS false_pos,
       count(*) FILTER (label >= min_label AND ml_score < cutoff) AS false_neg,
       count(*) FILTER (label < min_label AND ml_score < cutoff) AS true_neg,
       true_pos / greatest(true_pos + false_pos, 1) AS cut_precision,
       true_pos / greatest(true_pos + false_neg, 1) AS cut_recall
FROM cuts LEFT JOIN scored ON true GROUP BY min_label, cutoff
"""
