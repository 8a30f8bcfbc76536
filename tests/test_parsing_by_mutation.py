"""Fuzz tests that compare the parsers with Python reference implementations on mutated input."""

import csv
import io
import json
import math
import random
import re
from datetime import UTC, datetime

from pyspark.sql.functions import col, unix_micros

from riskweir import schemas
from riskweir.functions.text import decimal_number
from riskweir.functions.times import parse_iso_time
from riskweir.operators.messages import decode_messages
from riskweir.schemas import TEXT, layout
from riskweir.sources.csv_files import with_csv_records
from riskweir.sources.storage import create_local_dataframe
from riskweir.sources.workbooks import read_records
from tests.samples import MESSAGE, MICRO, as_dicts, build_text_row, build_workbook

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def generate_mutations(
    seed_texts: list[str], alphabet: str, count: int = 5_000
) -> list[str]:
    """Return variants of the seed texts with up to two characters inserted, replaced or removed."""
    rng, texts = random.Random(9), []
    for text in rng.choices(seed_texts, k=count):
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts


def apply_parser(spark, parser, texts):
    df = create_local_dataframe(
        spark, [{"text": text} for text in texts], layout(text=TEXT)
    )
    return df.select("text", parser(col("text"))).collect()


def parse_epoch_micros(text: str) -> int | None:
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    try:
        timestamp = datetime.fromisoformat(
            text if re.fullmatch(pattern, text, re.ASCII) else ""
        )
    except ValueError:
        return None
    return (timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - EPOCH) // MICRO


def test_timestamp_parsing_matches_python(spark):
    seed_texts = ["2024-02-29", "1582-10-10 23:59", "2025-03-09T02:30:59.1234567-09:30"]
    seed_texts += [
        "1969-12-31T23:59:59.5Z",
        "0001-01-01T00:00+19:00",
        "2025-11-02T04:00+01:00",
    ]
    texts = generate_mutations(seed_texts, "0123456789-+:.TZ \n٣")
    for text, micros in apply_parser(
        spark, lambda text: unix_micros(parse_iso_time(text)), texts
    ):
        assert micros == parse_epoch_micros(text), text


def test_decimal_parsing_matches_python(spark):
    texts = generate_mutations(
        ["1", "-0.25", "+12.5e-3", "9007199254740993", "inf"], "019.eE+-,_ dx٣\n"
    )
    for text, actual in apply_parser(spark, decimal_number, texts):
        try:
            expected = float(text if set(text) <= set("0123456789.eE+-") else "")
        except ValueError:
            expected = None
        assert actual == expected, text


def test_message_decoding_matches_python(spark):
    edge_case = {
        "amount": math.nan,
        "created_at": 1_740_996_000,
        "user_id": 7,
        "extra": [{}],
    }
    texts = generate_mutations(
        [json.dumps(MESSAGE), json.dumps(edge_case), "{}"], "{}[]\",:\\ 01e-.'\n"
    )
    rows = [{"message_id": i, "value": text.encode()} for i, text in enumerate(texts)]
    decoded_df = decode_messages(create_local_dataframe(spark, rows, schemas.MESSAGE))
    for row in as_dicts(decoded_df.withColumn("created_at", unix_micros("created_at"))):
        try:
            payload = json.loads(row["value"])
        except ValueError:
            payload = None
        assert row["malformed"] != isinstance(payload, dict), row
        if not row["malformed"]:
            amount = payload.get("amount")
            created_at = payload.get("created_at")
            is_number = isinstance(amount, int | float)
            assert str(row["amount"]) == str(amount + 0.0 if is_number else None), row
            assert row["currency"] == payload.get("currency"), row
            if not isinstance(created_at, int):
                assert row["created_at"] == parse_epoch_micros(str(created_at)), row


def test_csv_parsing_matches_python(spark):
    seed_texts = [
        'amount,"user_id",x\r\n1,"a,""b""\nc",\n\n,é',
        "user_id\na\n",
        '""',
        "",
    ]
    file_rows = [
        {"text": text} for text in generate_mutations(seed_texts, '",\n\r\\a ')
    ]
    files_df = create_local_dataframe(spark, file_rows, layout(text=TEXT))
    for text, records in with_csv_records(files_df, "records", col("text")).collect():
        # Append a sentinel line to detect unclosed quotes, which make it part of the quoted field.
        *lines, last_line = filter(
            None, csv.reader(io.StringIO(f"{text}\nend", newline=""))
        )
        if last_line != ["end"] or not lines or max(map(len, lines)) > len(lines[0]):
            assert records is None, text
        else:
            parsed_rows = [dict(zip(lines[0], line)) for line in lines[1:]]
            expected = [
                [row.get(name) or None for name in schemas.FIELDS]
                for row in parsed_rows
            ]
            assert records == expected, text


def test_corrupt_workbook_is_parsed_correctly_or_rejected():
    workbook = build_workbook(build_text_row("user_id") + build_text_row("u1"))
    allowed_results = [None, read_records(workbook)]
    for offset in range(len(workbook)):
        for value in (0, 1, 12, 14, 255):
            corrupted = workbook[:offset] + bytes([value]) + workbook[offset + 1 :]
            assert read_records(corrupted) in allowed_results, (offset, value)


def test_edge_case_cell_values_do_not_raise():
    for value in ("NaN", "sNaN", "-Infinity", "1e999999999", "1e-999999999", "-1", "x"):
        for cell_type in ("n", "s", "b", "e"):
            row = "<row>" + f'<c t="{cell_type}"><v>{value}</v></c>' * 3 + "</row>"
            for header in ("", build_text_row("user_id", "amount", "created_at")):
                read_records(build_workbook(header + row))
