"""DuckDB SQL equivalents of the request, message and upload ingestion queries."""

from riskweir.plans.inputs_sql import (
    FIELDS,
    REQUEST_PADDING,
    IS_SCORABLE,
    parse_iso_time,
    strip_whitespace,
    utc,
)


def _is_valid_account(column: str) -> str:
    return (
        f"length(r.{column}) <= 64 AND regexp_full_match(c.{column}, '[A-Za-z0-9_-]+')"
    )


VALIDATED = rf"""
cleaned AS (
    SELECT request_id, received_at,
           {strip_whitespace("r.user_id", REQUEST_PADDING)} AS user_id,
           CASE WHEN regexp_full_match({strip_whitespace("r.amount")},
                                       '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast({strip_whitespace("r.amount")} AS DOUBLE) END AS amount,
           {strip_whitespace("upper(r.transaction_type)", REQUEST_PADDING)} AS transaction_type,
           coalesce({strip_whitespace("upper(r.currency)", REQUEST_PADDING)}, 'USD') AS currency,
           {strip_whitespace("r.destination_id", REQUEST_PADDING)} AS destination_id,
           ip_address,
           CASE WHEN regexp_full_match(r.created_at, '\d{{10}}')
                THEN to_timestamp(r.created_at::BIGINT)
                ELSE {parse_iso_time("r.created_at")} END AS created_at
    FROM api_requests r
),
checked AS (
    SELECT c.*, r.user_id AS submitted_user,
           concat_ws(',',
               if(isfinite(c.amount) AND c.amount > 0, NULL, 'amount'),
               if(c.created_at IS NOT NULL, NULL, 'created_at'),
               if(c.currency IN ('USD', 'EUR', 'COP', 'GBP', 'MXN', 'BRL'), NULL, 'currency'),
               if(r.destination_id IS NULL OR {_is_valid_account("destination_id")}, NULL, 'destination_id'),
               if(c.transaction_type IN ('TRANSFER', 'PAYMENT', 'WITHDRAWAL', 'DEPOSIT'),
                  NULL, 'transaction_type'),
               if({_is_valid_account("user_id")}, NULL, 'user_id')
           ) AS field_errors,
           CASE WHEN field_errors != '' THEN field_errors
                WHEN c.transaction_type = 'TRANSFER' AND c.destination_id IS NULL
                    THEN 'transfer_needs_destination'
                WHEN c.destination_id = c.user_id THEN 'self_destination' ELSE '' END AS errors,
           errors = '' AS accepted
    FROM cleaned c JOIN api_requests r USING (request_id)
)"""

_JSON_FIELDS = f"""
    body ->> 'user_id' AS user_id,
    CASE WHEN json_type(body, 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN (body ->> 'amount')::DOUBLE END AS amount,
    body ->> 'transaction_type' AS transaction_type,
    body ->> 'currency' AS currency,
    body ->> 'destination_id' AS destination_id,
    body ->> 'ip_address' AS ip_address,
    CASE WHEN json_type(body, 'created_at') IN ('BIGINT', 'UBIGINT')
         THEN to_timestamp((body ->> 'created_at')::BIGINT)
         ELSE {parse_iso_time("(body ->> 'created_at')")} END AS created_at"""

DECODED = f"""
parsed AS (SELECT *, try_cast(try(decode(value)) AS JSON) AS document FROM topic_messages),
bodies AS (SELECT *, if(json_type(document) = 'OBJECT', document, NULL) AS body FROM parsed),
decoded AS (
    SELECT message_id, value, published_at, body IS NULL AS malformed, {_JSON_FIELDS} FROM bodies
)"""

_SCREENED = r"""
screened AS (
    SELECT *,
           lower(regexp_extract(coalesce(original_filename, ''), '[^/]\.([^./]*)$', 1))
               AS extension,
           CASE WHEN extension NOT IN ('pdf', 'docx', 'txt', 'xlsx', 'json', 'csv')
                    THEN 'bad_extension'
                WHEN content_type NOT IN (
                    '', 'application/pdf', 'text/plain', 'application/json', 'text/csv',
                    'application/vnd.openxmlformats-officedocument.wordprocessingml.document',
                    'application/vnd.openxmlformats-officedocument.spreadsheetml.sheet'
                ) THEN 'bad_content_type' END AS reject_reason,
           reject_reason IS NULL AS accepted
    FROM uploads
)"""

VALIDATE_REQUESTS = f"""
WITH {VALIDATED}
SELECT request_id, accepted, errors, {FIELDS} FROM checked WHERE accepted
UNION ALL BY NAME
SELECT request_id, accepted, errors FROM checked WHERE NOT accepted
"""

REQUEST_INTAKE_PUBLISH = f"WITH {VALIDATED} SELECT {FIELDS} FROM checked WHERE accepted"

INTAKE_ERROR_REPORT = f"""
WITH {VALIDATED},
dated AS (
    SELECT *, {utc("received_at")}::DATE AS arrival_date,
           count(*) OVER (PARTITION BY arrival_date) AS of_day
    FROM checked
),
named AS (SELECT *, unnest(split(if(accepted, 'accepted', errors), ',')) AS outcome FROM dated)
SELECT arrival_date, outcome, count(*) AS n_requests, count(DISTINCT submitted_user) AS n_users,
       count(*) / max(of_day) AS share
FROM named GROUP BY ALL
"""

TOPIC_REPLAY = f"WITH {DECODED} SELECT message_id, malformed, {FIELDS} FROM decoded"

UNSCORABLE_MESSAGES = f"""
WITH {DECODED}
SELECT message_id,
       CASE WHEN malformed THEN 'malformed' WHEN isfinite(amount) THEN 'no_time'
            ELSE 'no_amount' END AS reason,
       value, published_at
FROM decoded WHERE NOT coalesce({IS_SCORABLE}, false)
"""

REPEATED_SUBMISSIONS = f"""
WITH {DECODED}
SELECT {FIELDS}, count(*) AS n_copies,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM decoded WHERE {IS_SCORABLE} GROUP BY ALL HAVING n_copies > 1
"""

SCREEN_UPLOADS = f"""
WITH {_SCREENED} SELECT upload_id, extension, accepted, reject_reason FROM screened
"""

LOAD_JSON_UPLOADS = f"""
WITH {_SCREENED},
parsed AS (
    SELECT upload_id, try_cast(try(decode(file_bytes)) AS JSON) AS document
    FROM screened WHERE accepted AND extension = 'json'
),
elements AS (
    SELECT upload_id, unnest(json_extract(document, '$[*]')) AS body
    FROM parsed WHERE json_type(document) = 'ARRAY'
)
SELECT upload_id, {_JSON_FIELDS} FROM elements
"""
