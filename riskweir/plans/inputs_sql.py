"""Shared DuckDB CTEs and SQL expressions, written for clarity rather than performance."""

IS_SCORABLE = "isfinite(amount) AND created_at IS NOT NULL"
WHITE_SPACE = r"[\t\n\v\f\r\x{85}\p{Z}]"
REQUEST_PADDING = r"[\t\n\v\f\r\x1C-\x1F\x{85}\p{Z}]"


def utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def strip_whitespace(text: str, char_class: str = WHITE_SPACE) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{char_class}+|{char_class}+$', '', 'g')"


def frequency_points(count: str) -> str:
    """Return SQL that maps a transaction count to frequency points."""
    return f"CASE WHEN {count} >= 5 THEN 30 WHEN {count} >= 3 THEN 15 ELSE 0 END"


def level(score: str) -> str:
    """Return SQL that maps a score to a risk level."""
    return f"""CASE WHEN {score} >= 76 THEN 'CRITICAL' WHEN {score} >= 51 THEN 'HIGH'
                    WHEN {score} >= 26 THEN 'MEDIUM' ELSE 'LOW' END"""


def status(score: str) -> str:
    """Return SQL that maps a score to a decision status."""
    return f"""CASE WHEN {score} >= 76 THEN 'BLOCKED' WHEN {score} >= 26 THEN 'FLAGGED'
                    ELSE 'APPROVED' END"""


def parse_iso_time(text: str) -> str:
    """Return SQL that parses an ISO 8601 date with optional time and offset into a timestamp."""
    hh_mm = r"([01]\d|2[0-3]):[0-5]\d"
    pattern = rf"\d{{4}}-\d\d-\d\d([T ]{hh_mm}(:[0-5]\d(\.\d+)?)?(Z|[+-]{hh_mm})?)?"
    local_timestamp = (
        rf"try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    offset = (
        rf"try_cast(ltrim(regexp_extract({text}, '[+-]\d\d:\d\d$'), '+') AS INTERVAL)"
    )
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND left({text}, 4) != '0000'
               THEN timezone('UTC', {local_timestamp} - coalesce({offset}, INTERVAL 0 HOUR)) END"""


def with_points(source: str) -> str:
    """Build the ``pointed`` CTE: scorable rows of ``source`` with features and rule points."""
    return f"""
pointed AS (
    SELECT *,
           hour({utc("created_at")})::INT AS hour,
           coalesce(destination_id != user_id, false)::DOUBLE AS dest_external,
           CASE WHEN amount > 10000 THEN 40 WHEN amount > 5000 THEN 20 ELSE 0 END AS high_amount,
           CASE WHEN amount > 0 AND amount % 1000 >= 990 THEN 15 ELSE 0 END AS round_sus,
           CASE WHEN amount >= 10000 AND amount % 1000 = 0 THEN 15 ELSE 0 END AS struct_sus,
           CASE WHEN transaction_type IN ('TRANSFER', 'WITHDRAWAL') AND dest_external = 1
                THEN 10 ELSE 0 END AS external_transfer,
           high_amount + round_sus + struct_sus + external_transfer AS map_score
    FROM {source} WHERE {IS_SCORABLE}
)"""


def with_scores(source: str, all_versions: bool = False) -> str:
    """Build the ``scored`` CTE: ``pointed`` with predictions from the latest or all forests."""
    latest_filter = "AND model_version = (SELECT max(model_version) FROM forest_nodes)"
    return f"""{with_points(source)},
points AS MATERIALIZED (
    SELECT row_number() OVER () AS point_no, *
    FROM (SELECT DISTINCT amount, transaction_type, dest_external, hour FROM pointed)
),
paths AS (
    SELECT point_no, model_version, tree_no, node_no
    FROM points, forest_nodes WHERE node_no = 0 {"" if all_versions else latest_filter}
    UNION ALL
    SELECT point_no, model_version, tree_no,
           CASE WHEN CASE feature WHEN 'amount' THEN amount <= threshold
                                  WHEN 'hour' THEN hour <= threshold
                                  WHEN 'dest_external' THEN dest_external <= threshold
                                  ELSE list_contains(left_types, transaction_type) END
                THEN left_no ELSE right_no END
    FROM paths JOIN forest_nodes USING (model_version, tree_no, node_no)
               JOIN points USING (point_no)
    WHERE feature != 'leaf'
),
leaves AS (
    SELECT model_version, tree_no, node_no,
           class_counts[1] / list_sum(class_counts) AS approved,
           coalesce(class_counts[2], 0) / list_sum(class_counts) AS flagged,
           coalesce(class_counts[3], 0) / list_sum(class_counts) AS blocked
    FROM forest_nodes WHERE feature = 'leaf'
),
votes AS (
    SELECT point_no, model_version,
           avg(approved) AS p_approved, avg(flagged) AS p_flagged, avg(blocked) AS p_blocked
    FROM paths JOIN leaves USING (model_version, tree_no, node_no) GROUP BY ALL
),
scored AS (
    SELECT r.*, model_version, p_approved, p_flagged, p_blocked,
           CASE WHEN p_approved >= greatest(p_flagged, p_blocked) THEN 0
                WHEN p_flagged >= p_blocked THEN 1 ELSE 2 END::DOUBLE AS prediction,
           least(50 * p_flagged + 100 * p_blocked, 100) AS ml_score,
           CASE WHEN ml_score >= 70 THEN 2 WHEN ml_score >= 40 THEN 1
                ELSE 0 END::DOUBLE AS pseudo_label
    FROM pointed r
    JOIN points p ON r.amount = p.amount AND r.hour = p.hour AND r.dest_external = p.dest_external
                 AND r.transaction_type IS NOT DISTINCT FROM p.transaction_type
    JOIN votes USING (point_no)
)"""


def recent_count() -> str:
    """Return a window expression that counts the user's rows in the hour before each row."""
    return """count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(created_at)
                             RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)"""


def with_decisions(source: str, final_score: str, count: str = recent_count()) -> str:
    """Build the ``decided`` CTE, adding recent counts and decisions to rows with rule points."""
    return f"""
counted AS (SELECT *, {count} AS recent_tx_count FROM {source}),
decided AS (
    SELECT *,
           {frequency_points("recent_tx_count")} AS score_frequency,
           least(map_score + score_frequency, 100) AS rules_score,
           {final_score} AS final_score,
           {level("final_score")} AS risk_level,
           {status("final_score")} AS status,
           status = 'BLOCKED' AS blocked,
           status != 'APPROVED' AS alert,
           '[' || concat_ws(',',
               CASE high_amount WHEN 40 THEN '"very_large_amount"'
                                WHEN 20 THEN '"large_amount"' END,
               CASE round_sus WHEN 15 THEN '"near_threshold"' END,
               CASE struct_sus WHEN 15 THEN '"round_amount"' END,
               CASE external_transfer WHEN 10 THEN '"external_transfer"' END,
               CASE score_frequency WHEN 30 THEN '"high_frequency"'
                                    WHEN 15 THEN '"elevated_frequency"' END
           ) || ']' AS risk_reasons
    FROM counted
)"""


BLENDED_SCORE = "(rules_score + ml_score) / 2"
FIELDS = "user_id, amount, transaction_type, currency, destination_id, ip_address, created_at"
DECISION_COLUMNS = """recent_tx_count, rules_score, ml_score, final_score, risk_level, status, blocked,
             alert, risk_reasons"""

WINDOW_COLUMNS = """user_id, window_start, window_end, tx_count, map_score_sum, ml_score_avg,
                    score_frequency, rules_score, total_score, risk_level"""
WINDOW_RISK = f"""
    window_start + INTERVAL 1 HOUR AS window_end,
    {frequency_points("tx_count")} AS score_frequency,
    least(map_score_sum + score_frequency, 100) AS rules_score,
    (rules_score + ml_score_avg) / 2 AS total_score,
    {level("total_score")} AS risk_level"""
WINDOWS = f"""
placed AS (
    SELECT *,
           to_timestamp((floor(epoch(created_at) / 300) - unnest(range(12))) * 300) AS window_start
    FROM scored
),
windows AS (
    SELECT model_version, user_id, window_start, count(*) AS tx_count,
           sum(map_score)::BIGINT AS map_score_sum, avg(ml_score) AS ml_score_avg, {WINDOW_RISK}
    FROM placed GROUP BY model_version, user_id, window_start
)"""

DECIDED_BY_RULES = f"{with_points('txns')}, {with_decisions('pointed', 'rules_score')}"
DECIDED_WITH_MODEL = f"{with_scores('txns')}, {with_decisions('scored', BLENDED_SCORE)}"
USER_WINDOWS = f"{with_scores('txns')}, {WINDOWS}"
