"""Tests for request validation, message serialization and topics."""

import json
import math
from datetime import datetime
from unittest.mock import MagicMock, Mock, call

import pytest

from riskweir import schemas
from riskweir.jobs.intake import publish_requests
from riskweir.operators.messages import decode_messages, encode_messages
from riskweir.operators.validation import validate
from riskweir.plans import intake
from riskweir.schemas import FIELDS
from riskweir.sources.storage import create_local_dataframe
from riskweir.sources.topic import BROKERS_ENV_VAR, FolderTopic, KafkaTopic, open_topic
from tests.comparison import assert_same_rows
from tests.samples import (
    MALFORMED_MESSAGES,
    MESSAGE,
    MICRO,
    MONDAY,
    PAYMENT,
    REQUEST,
    as_dicts,
    read_rows,
    transactions,
)

VALIDATION_ERROR_CASES = [
    ({"created_at": None}, "created_at"),
    ({"created_at": "2025-02-30"}, "created_at"),
    ({"created_at": " 2025-03-03"}, "created_at"),
    *[
        ({"amount": text}, "amount")
        for text in ("abc", "0", "-1", "NaN", "inf", "25d", "1e999")
    ],
    *[({"currency": text}, "currency") for text in ("JPY", "")],
    ({"amount": "\x1c25"}, "amount"),
    ({"transaction_type": "REFUND"}, "transaction_type"),
    *[
        ({"user_id": text}, "user_id")
        for text in (None, "", "  ", "a b", "josé", "a" * 64 + " ")
    ],
    *[({"destination_id": text}, "destination_id") for text in ("", "a@b", "a" * 65)],
    (
        {"transaction_type": "transfer", "destination_id": None},
        "transfer_needs_destination",
    ),
    ({"destination_id": " u1 "}, "self_destination"),
    ({"amount": "0", "currency": "JPY", "destination_id": "u1"}, "amount,currency"),
]
NORMALIZATION_CASES = [
    ({"currency": " eur ", "transaction_type": "payment", "user_id": "\tu1\u3000"}, {}),
    (
        {
            "currency": "eur\x1c",
            "transaction_type": "\x1dPAYMENT",
            "user_id": "\x1e u1\x1f",
        },
        {},
    ),
    ({"currency": None}, {"currency": "USD"}),
    ({"amount": " +2.5e3 "}, {"amount": 2_500}),
    (
        {"destination_id": "U1", "ip_address": " x "},
        {"destination_id": "U1", "ip_address": " x "},
    ),
    ({"created_at": "1740996000"}, {}),
    ({"created_at": "2025-03-03 15:30+05:30"}, {}),
    ({"created_at": "2025-03-03"}, {"created_at": MONDAY}),
    ({"created_at": "2025-03-03T00:00:00.0000019"}, {"created_at": MONDAY + MICRO}),
]


def requests(spark, overrides):
    rows = [
        {**REQUEST, "request_id": i, **override} for i, override in enumerate(overrides)
    ]
    return create_local_dataframe(spark, rows, schemas.REQUEST)


def decode(spark, payloads):
    rows = [{"message_id": i, "value": payload} for i, payload in enumerate(payloads)]
    return as_dicts(
        decode_messages(create_local_dataframe(spark, rows, schemas.MESSAGE)),
        "message_id",
    )


def fields(row):
    return {name: row[name] for name in FIELDS}


def test_validation_reports_each_error(spark):
    validated = as_dicts(
        validate(requests(spark, [raw for raw, _ in VALIDATION_ERROR_CASES])),
        "request_id",
    )
    assert [row["errors"] for row in validated] == [
        errors for _, errors in VALIDATION_ERROR_CASES
    ]


def test_valid_requests_are_normalized(spark):
    validated = as_dicts(
        validate(requests(spark, [raw for raw, _ in NORMALIZATION_CASES])), "request_id"
    )
    assert all(row["accepted"] for row in validated)
    assert list(map(fields, validated)) == [
        {**PAYMENT, **expected} for _, expected in NORMALIZATION_CASES
    ]


def test_validation_applies_to_typed_rows(spark):
    df = transactions(
        spark, {}, {"amount": math.nan}, {"amount": math.inf, "created_at": None}
    )
    errors = [row["errors"] for row in as_dicts(validate(df), "tx_id")]
    assert errors == ["", "amount", "amount,created_at"]


def test_rejected_requests_are_quarantined_unmodified(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    invalid = {"amount": "ten", "user_id": " u2 "}
    publish_requests(
        requests(spark, [{}, invalid, {}]), topic, f"{tmp_path}/quarantine"
    )
    (quarantined,) = as_dicts(spark.read.parquet(f"{tmp_path}/quarantine"))
    assert (fields(quarantined), quarantined["errors"]) == (
        {**REQUEST, **invalid},
        "amount",
    )
    assert [json.loads(row["value"]) for row in as_dicts(topic.replay(spark))] == [
        MESSAGE
    ] * 2


def test_malformed_messages_decode_to_nulls(spark):
    for row in decode(spark, MALFORMED_MESSAGES):
        assert row["malformed"] and set(fields(row).values()) == {None}, row


def test_invalid_field_does_not_affect_other_fields(spark):
    cases = [
        ("amount", "25.0", None),
        ("amount", [1], None),
        ("created_at", "1740996000", None),
        ("created_at", 10**17, None),
        ("created_at", 1_740_996_000, PAYMENT["created_at"]),
        ("user_id", 17, "17"),
        *[
            ("user_id", number, str(number))
            for number in (10**37 + 1, 10**38 + 1, -(7**1_500))
        ],
        ("amount", 10**1_200, math.inf),
        ("created_at", 10**1_200, None),
        ("ip_address", json_fragment := f'"user_id": {10**1_200},', json_fragment),
        ("destination_id", math.nan, "NaN"),
        ("destination_id", '"NaN"', '"NaN"'),
    ]
    payloads = [json.dumps({**MESSAGE, name: raw}).encode() for name, raw, _ in cases]
    decoded = decode(spark, payloads)
    assert list(map(fields, decoded)) == [
        {**PAYMENT, name: value} for name, _, value in cases
    ]


def test_messages_round_trip_through_json(spark):
    df = transactions(
        spark,
        dict.fromkeys(FIELDS),
        {"user_id": 'a"\\\t\n口😀', "amount": 0.1 + 0.2, "created_at": MONDAY + MICRO},
        {
            "amount": 1.7976931348623157e308,
            "created_at": MONDAY.replace(year=1969) - MICRO,
        },
        {"amount": 5e-324, "created_at": MONDAY.replace(year=1)},
    )
    decoded_df = decode_messages(encode_messages(df))
    assert as_dicts(decoded_df.select(*FIELDS)) == as_dicts(df.select(*FIELDS))


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_bulk_encoded_messages_match_source_rows(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    messages = dict(intake.encode_messages(spark, tables_dir).collect())
    for row in read_rows(tables_dir, "txns"):
        message = json.loads(messages.pop(row["tx_id"]), parse_constant=pytest.fail)
        assert tuple(message) == FIELDS
        if row["created_at"]:
            assert message["created_at"].endswith("Z")
            message["created_at"] = datetime.fromisoformat(message["created_at"])
        amount = row["amount"] if math.isfinite(row["amount"] or 0) else None
        assert message == {**fields(row), "amount": amount}
    assert not messages


def test_open_topic_resolves_uri_or_env_var(monkeypatch):
    rate_limited_topic = KafkaTopic(
        "a:1,b:2", "payments", {"maxOffsetsPerTrigger": "9"}
    )
    assert (
        open_topic("kafka://a:1,b:2/payments?maxOffsetsPerTrigger=9")
        == rate_limited_topic
    )
    assert open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")
    monkeypatch.setenv(BROKERS_ENV_VAR, "broker:9092")
    assert open_topic() == KafkaTopic("broker:9092", "transactions")
    monkeypatch.delenv(BROKERS_ENV_VAR)
    with pytest.raises(ValueError, match=BROKERS_ENV_VAR):
        open_topic()


@pytest.mark.parametrize(
    "read, reader, offset",
    [
        (
            lambda topic, spark: topic.subscribe_at_latest(spark, "unused"),
            "readStream",
            "latest",
        ),
        (KafkaTopic.subscribe, "readStream", "earliest"),
        (KafkaTopic.replay, "read", "earliest"),
    ],
)
def test_kafka_source_uses_expected_starting_offsets(spark, read, reader, offset):
    """No broker is available, so verify the options passed to Spark's Kafka connector."""
    records_df = spark.sql(
        "SELECT 1 partition, 2L offset, binary('{}') value, now() timestamp"
    )
    mock_spark = MagicMock()
    mock_format = getattr(mock_spark, reader).format
    mock_format.return_value.options.return_value.load.return_value = records_df
    messages_df = read(KafkaTopic("broker:9092"), mock_spark)
    mock_format.assert_called_once_with("kafka")
    assert mock_format.return_value.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "transactions",
        "startingOffsets": offset,
    }
    assert_same_rows(
        messages_df.limit(0), create_local_dataframe(spark, [], schemas.MESSAGE)
    )
    assert messages_df.first().message_id == 2**47 + 2


def test_kafka_sink_writes_values_without_keys():
    topic = KafkaTopic("broker:9092", "t", {"kafka.acks": "all"})
    batch = Mock()
    stream = Mock()
    options = {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "t",
        "kafka.acks": "all",
    }
    topic.publish(batch)
    topic.sink(stream)
    batch_call = (
        call.select("value")
        .write.format("kafka")
        .options(**options)
        .mode("append")
        .save()
    )
    assert batch.mock_calls == batch_call.call_list()
    stream_call = call.select("value").writeStream.format("kafka").options(**options)
    assert stream.mock_calls == stream_call.call_list()
