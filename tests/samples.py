"""Builders for small test inputs. All accounts, addresses and malformed files are synthetic."""

import io
import json
import math
import random
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskweir.schemas import FIELDS, FOREST_NODE, TRANSACTION
from riskweir.sources.storage import create_local_dataframe
from riskweir.sources.tables import TABLES, table_path

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)
HOUR = timedelta(hours=1)
MINUTE = timedelta(minutes=1)
MICRO = timedelta(microseconds=1)

PAYMENT = {
    "user_id": "u1",
    "amount": 25.0,
    "transaction_type": "PAYMENT",
    "currency": "EUR",
    "destination_id": "d1",
    "ip_address": "192.0.2.1",
    "created_at": MONDAY + 10 * HOUR,
}
REQUEST = {**PAYMENT, "amount": "25.0", "created_at": "2025-03-03T10:00:00Z"}
MESSAGE = {**REQUEST, "amount": 25.0}


def transactions(spark: SparkSession, *overrides: dict, first_id: int = 0) -> DataFrame:
    """Build one payment per dict of overrides. ``received_at`` defaults to ``created_at``."""
    rows = [
        {**PAYMENT, "tx_id": i, **override}
        for i, override in enumerate(overrides, first_id)
    ]
    rows = [{"received_at": row["created_at"] or MONDAY, **row} for row in rows]
    return create_local_dataframe(spark, rows, TRANSACTION)


def as_dicts(rows: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts, sorted by the given columns, with timestamps in UTC."""
    table = rows.toArrow()
    return (
        table.sort_by([(c, "ascending") for c in sort_cols]) if sort_cols else table
    ).to_pylist()


def read_rows(directory: str, name: str) -> list[dict]:
    return pq.read_table(table_path(directory, name)).to_pylist()


def write_tables(directory: Path, **rows: list[dict]) -> str:
    """Write every table to a directory as Parquet; omitted tables are written empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(rows.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, table_path(str(directory), name))
    return str(directory)


def forest(version: str, classes: int = 3, large_from: float = 5_000) -> list[dict]:
    """Build the node rows of a two-tree forest.

    Class probabilities are sums of powers of two, so scores are exact in any summation order.
    """
    nodes = [
        (0, 0, "amount", large_from, [], 7, 3, [8, 4, 4]),
        (0, 7, "hour", 5, [], 8, 9, [6, 2, 0]),
        (0, 8, "leaf", 0, [], -1, -1, [2, 2, 0]),
        (0, 9, "leaf", 0, [], -1, -1, [4, 0, 0]),
        (0, 3, "leaf", 0, [], -1, -1, [0, 1, 7]),
        (5, 0, "transaction_type", 0, ["TRANSFER", "WITHDRAWAL"], 1, 2, [4, 4, 4]),
        (5, 1, "dest_external", 0.5, [], 3, 4, [1, 3, 4]),
        (5, 2, "leaf", 0, [], -1, -1, [3, 1, 0]),
        (5, 3, "leaf", 0, [], -1, -1, [1, 1, 0]),
        (5, 4, "leaf", 0, [], -1, -1, [0, 2, 2]),
    ]
    return [
        dict(zip(FOREST_NODE.names, (version, *n[:-1], n[-1][:classes]))) for n in nodes
    ]


def build_workbook(
    rows: str, shared_strings: tuple[str, ...] = (), without: str = ""
) -> bytes:
    """Build an XLSX workbook whose first sheet holds the XML rows but is stored second."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships(*targets: tuple[str, str]) -> str:
        items = "".join(
            f'<Relationship Id="r{i}" Type="{rel_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{items}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook {xmlns} xmlns:r="{rel_ns}"><sheets>
            <sheet name="Export" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {xmlns}><sheetData>{rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {xmlns}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name in [name for name in parts if name != without]:
            package.writestr(name, parts[name])
    return buffer.getvalue()


def build_text_row(*texts: str) -> str:
    """Build a worksheet row of inline strings without cell references."""
    return f"""<row>{"".join(f'<c t="inlineStr"><is><t>{t}</t></is></c>' for t in texts)}</row>"""


def uploads(*files: tuple) -> list[dict]:
    """Build one upload per ``(name, content[, content type])`` tuple, one day apart."""
    columns = ("original_filename", "file_bytes", "content_type")
    return [
        {
            "upload_id": i,
            "uploaded_at": MONDAY + 24 * i * HOUR,
            **dict(zip(columns, file)),
        }
        for i, file in enumerate(files)
    ]


def make_edge_case_transactions(count: int = 900, seed: int = 1) -> list[dict]:
    """Generate skewed transactions that cover boundary values.

    One user accounts for a third of the rows, and half of those share a single timestamp.
    """
    choice = random.Random(seed).choice
    accounts = [
        None,
        "",
        "NaN",
        "U1",
        " u1",
        "ñ",
        "x" * 300,
        *(f"u{i}" for i in range(40)),
    ]
    amounts = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0,
        -5,
        989.99,
        990,
        999.5,
        4_999,
        5_000,
    ]
    amounts += [5_000.01, 9_999, 10_000, 10_000.01, 20_000, 49_999, *[12.5] * 8]
    types = [
        None,
        "transfer",
        "REFUND",
        "DEPOSIT",
        "WITHDRAWAL",
        "PAYMENT",
        *["TRANSFER"] * 3,
    ]
    delays = [
        0 * HOUR,
        MINUTE,
        HOUR,
        HOUR + MICRO,
        -5 * MINUTE,
        -5 * MINUTE - MICRO,
        130 * HOUR,
    ]
    bad_timestamps = [
        None,
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(2035, 1, 1, tzinfo=UTC),
    ]
    bad_timestamps.append(datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC))
    week_end = MONDAY + timedelta(days=7)
    rows = []
    for i in range(count):
        event_time = (
            week_end
            + choice([0, 0, -1, 7]) * 24 * HOUR
            + choice(range(-30, 30)) * 5 * MINUTE
        )
        event_time = (
            week_end if i % 6 == 0 else event_time + choice([0, 0, -1, 1]) * MICRO
        )
        rows.append(
            {
                "tx_id": i * 7_919 % 10_007,
                "user_id": "hub" if i % 3 == 0 else choice(accounts),
                "amount": choice(amounts),
                "transaction_type": choice(types),
                "currency": choice([None, "USD", "\xa0usd\t", "EUR", "JPY"]),
                "destination_id": choice([*accounts, *(f"d{i}" for i in range(60))]),
                "ip_address": choice([None, "", "unknown", "192.0.2.1", "2001:db8::1"]),
                "created_at": choice(bad_timestamps) if i % 20 == 1 else event_time,
                "received_at": event_time + choice(delays),
            }
        )
    return rows


EDGE_CASE_REQUEST_VALUES = {
    "user_id": [
        None,
        "",
        "  ",
        "\tu1\u2003",
        "a b",
        "josé",
        "a" * 64,
        "a" * 64 + " ",
        "u٣",
        "d1",
    ],
    "amount": [
        *(None, "", "0", "-1", "NaN", "inf", "1e999", "25d", "1,250.00"),
        *(" +2.5e4\n", ".5", "5."),
    ],
    "transaction_type": [None, "\xa0transfer\n", "REFUND", "Withdrawal"],
    "currency": [None, "", " eur ", "JPY", "US D"],
    "destination_id": [None, "", "a@b", "a" * 65, " u1 ", "U1"],
    "ip_address": [None, "", ' "junk"\t'],
    "created_at": [
        *(
            None,
            "",
            "soon",
            "2025-03",
            "03/03/2025 10:00",
            " 2025-03-03",
            "2025-03-03\n",
        ),
        *(
            "2025-02-30",
            "2025-03-03T24:00:00",
            "2025-03-03Z",
            "174099600",
            "1740996000",
        ),
        *(
            "2025-03-03",
            "2025-03-03 10:20",
            "2025-03-03T10:30Z",
            "2025-03-03T10:00-00:30",
        ),
        *("2025-03-03T16:00:00.1234569+05:30", "2025-03-09T02:30:00"),
    ],
}

EDGE_CASE_MESSAGE_VALUES = {
    "user_id": [None, "", 12_345, ' "NaN" ', "ñ\t"],
    "amount": [None, math.nan, "25.0", "n/a", True, 20_000, -1, 1e22],
    "transaction_type": [None, "transfer", "TRANSFER"],
    "destination_id": [None, math.nan, '"NaN"', "u1"],
    "created_at": [
        *(None, "soon", "2025-02-30T00:00:00", "1740996000", 1_740_996_000, 0),
        *("2025-03-03 10:00:00.25", "2025-03-03T15:30:00+05:30"),
    ],
}
MALFORMED_MESSAGES = [
    *(None, b"", b"ping", b'"user_id"', b"null", b"[{}]", b'{"amount": '),
    *(
        b"\xff\xfe{}",
        b'{"user_id": "\xf1"}',
        b'{"amount": 1} tail',
        b'{"amount": 1},{"amount": 2}',
    ),
    *(
        b'{"amount": 1}],"x":[1',
        b'{"amount": 1}],"closed":true} junk',
        b'{"amount": 1},{}]} junk',
    ),
    *(b'{}],"items":[{"amount": 1}', b'{"amount": 1},{"user_id":[1'),
]


def generate_variations(record: dict, values: dict[str, list]) -> list[dict]:
    """Return copies of the record with each edge-case value applied singly and in random pairs."""
    singles = [{name: value} for name in values for value in values[name]]
    choice = random.Random(2).choice
    pairs = [{**choice(singles), **choice(singles)} for _ in range(100)]
    return [{**record, **override} for override in [{}, {}, *singles, *pairs]]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    requests = generate_variations(REQUEST, EDGE_CASE_REQUEST_VALUES)
    requests.append({**REQUEST, "transaction_type": "TRANSFER", "destination_id": None})
    messages = generate_variations(MESSAGE, EDGE_CASE_MESSAGE_VALUES) + [
        {},
        {"Amount": 1, "extra": {"a": [1]}},
    ]
    payloads = [
        json.dumps(message).encode() for message in messages
    ] + MALFORMED_MESSAGES
    labelled_rows = [
        {**{name: row[name] for name in FIELDS}, "label": float(row["tx_id"] % 3)}
        for row in make_edge_case_transactions(300, seed=3)
        if row["created_at"]
        and row["amount"] is not None
        and not math.isnan(row["amount"])
    ]
    return {
        "txns": make_edge_case_transactions(),
        "api_requests": [
            {"request_id": i, "received_at": MONDAY + i // 3 * HOUR, **request}
            for i, request in enumerate(requests)
        ],
        "topic_messages": [
            {
                "message_id": i,
                "value": payload,
                "published_at": MONDAY + i // 2 * 4 * HOUR,
            }
            for i, payload in enumerate(payloads)
        ],
        "uploads": uploads(
            (
                "a.JSON",
                json.dumps([*messages, None, 7, '{"amount": 1}'], indent=1).encode(),
            ),
            ("cut.json", b'[{"amount": 1}, {"amo'),
            ("object.json", b'{"amount": 1}'),
            ("none.json", b"[]"),
            ("a.json", b"[{}]", "application/json; charset=utf-8"),
            ("a.csv", b"amount,user_id\n1,u1\n"),
            ("out.json/.json", b"[{}]"),
            (None, b""),
        ),
        "feedback_txns": labelled_rows + labelled_rows[:1] * 100,
        "starter_txns": [
            {**PAYMENT, "amount": 10.0**i, "label": i % 2.0} for i in range(6)
        ],
        "forest_nodes": forest("v1", large_from=100)
        + forest("v2", classes=2)
        + forest("v3"),
    }
