"""Tests for screening, storing and parsing uploaded files. The corrupt files are synthetic."""

import io
import re
import zipfile
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

from riskweir.jobs.intake import ingest_uploads
from riskweir.plans import intake, streams, windows_sql
from riskweir.plans.intake_sql import VALIDATE_REQUESTS
from riskweir.schemas import FIELDS, UPLOAD
from riskweir.sources.storage import create_local_dataframe
from riskweir.sources.topic import FolderTopic
from riskweir.sources.uploads import (
    loaded_rows,
    parse_uploads,
    read_csv_export,
    read_files,
    screen_upload_metadata,
)
from tests import samples
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    HOUR,
    MONDAY,
    as_dicts,
    read_rows,
    build_text_row,
    build_workbook,
)

SHEET_XML = build_text_row("user_id") + build_text_row("u1")


def table(spark, *files):
    return create_local_dataframe(spark, samples.uploads(*files), UPLOAD)


def read(spark, filename, content):
    """Parse a single file and return the non-null fields of each row."""
    rows = as_dicts(
        loaded_rows(parse_uploads(table(spark, (filename, content)))).select(*FIELDS)
    )
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def test_screening_validates_extension_and_content_type(spark):
    cases = [
        ("a.b.CSV", "text/csv", "csv", None),
        ("a.json", "", "json", None),
        ("a.csv", "application/pdf", "csv", None),
        ("..pdf", None, "pdf", None),
        ("a.csv", "text/csv; charset=utf-8", "csv", "bad_content_type"),
        ("a.csv ", "TEXT/CSV", "csv ", "bad_extension"),
        *[
            (name, None, "", "bad_extension")
            for name in (None, "a", ".csv", "a.", "old.csv/a")
        ],
    ]
    screened_df = screen_upload_metadata(
        table(spark, *[(name, b"", mime_type) for name, mime_type, *_ in cases])
    )
    actual = [
        (row["extension"], row["reject_reason"])
        for row in as_dicts(screened_df, "upload_id")
    ]
    assert actual == [case[2:] for case in cases]


def test_csv_columns_are_matched_by_name(spark):
    content = (
        "\ufeff\r\nnote,amount,user_id,created_at,amount\r\n"
        '"two\r\nlines",2.5e1," a,""b"" ",2025-03-03 11:00:00+01:00,9\r\n'
        "\r\n"
        "C:\\out\\,25d,NaN,2025-02-30T00:00:00\n"
        ",-1\n"
        '""'
    )
    assert read(spark, "a.csv", content.encode()) == [
        {"user_id": ' a,"b" ', "amount": 25, "created_at": MONDAY + 10 * HOUR},
        {"user_id": "NaN"},
        {"amount": -1},
        {},
    ]


def test_long_csv_field_is_not_truncated(spark):
    assert read(spark, "a.csv", b"ip_address\n" + b"x" * 300_000) == [
        {"ip_address": "x" * 300_000}
    ]


def test_large_and_corrupt_files_do_not_affect_other_uploads(spark):
    uploads_df = table(
        spark,
        ("large.csv", b"amount,user_id\n" + b'1,"a""b"\n' * 100_000),
        ("large.xlsx", build_workbook(build_text_row("user_id") * 12_001)),
        ("escaping.json", b'[{"amount": 1}]],"x":[1'),
        ("quoted.csv", b'user_id\n"' + b'""' * 200_000),
        ("small.xlsx", build_workbook(SHEET_XML)),
    )
    counts_df = (
        loaded_rows(parse_uploads(uploads_df.coalesce(1))).groupBy("upload_id").count()
    )
    assert dict(counts_df.collect()) == {0: 100_000, 1: 12_000, 4: 1}


def test_non_object_json_elements_produce_null_rows(spark):
    content = b'[{"user_id": 7, "amount": "1", "x": 1, "x": 2}, null, [1], "{\\"amount\\": 1}"]'
    assert read(spark, "a.json", content) == [{"user_id": "7"}, {}, {}, {}]


def test_parses_workbook_cells(spark):
    rows_xml = (
        build_text_row("created_at", "note", "user_id", "amount", "user_id") + """
        <row r="2"><c r="A2"><v>45719.41666999</v></c><c r="C2" t="s"><v>1</v></c>
            <c r="D2"><v>1.5E-3</v></c><c r="E2" t="s"><v>0</v></c></row>
        <row r="3"><c r="A3"/><c r="C3" t="s"><v>2</v></c></row>
        <row r="5"><c r="C5"><v>1.2E4</v></c><c r="AA5"><v>1</v></c></row>
        <row r="6"><c r="B6" t="s"><v>0</v></c></row>
        <row r="7"><c r="A7"><v>1e300</v></c></row>
    """ + build_text_row("2025-03-03T10:00:00", "", "", "ten")
    )
    shared_strings = (
        "<t>other</t>",
        "<r><t> u</t></r><r><t>1</t></r><rPh><t>sound</t></rPh>",
        "<t/>",
    )
    assert read(spark, "a.xlsx", build_workbook(rows_xml, shared_strings)) == [
        {"user_id": " u1", "amount": 0.0015, "created_at": MONDAY + 10 * HOUR},
        {"user_id": "12000"},
        {},
        {},
        {"created_at": MONDAY + 10 * HOUR},
    ]


def test_ingestion_reports_every_file_and_isolates_parse_failures(spark, tmp_path):
    cases = [
        ("a.csv", b"amount\n1\n1\n", "loaded", 2),
        ("a.csv", b"amount", "loaded", 0),
        ("a.csv", b"\n\n", "unreadable", 0),
        ("a.csv", b"user_id\nu1\n\xf1\n", "unreadable", 0),
        ("a.csv", b'user_id\nu1\n"u2\n', "unreadable", 0),
        ("a.csv", b"user_id\nu1\nu2,\n", "unreadable", 0),
        ("a.json", b"[{}]", "loaded", 1),
        ("a.json", b" [ ]\n", "loaded", 0),
        *[
            ("a.json", payload, "unreadable", 0)
            for payload in (b"", b"{}", b"[{},", b"[{}][{}]", b"null")
        ],
        ("a.xlsx", build_workbook(SHEET_XML), "loaded", 1),
        ("a.xlsx", build_workbook(""), "loaded", 0),
        ("a.xlsx", build_workbook(SHEET_XML)[:-30], "unreadable", 0),
        ("a.xlsx", build_workbook(SHEET_XML + "<row>"), "unreadable", 0),
        (
            "a.xlsx",
            build_workbook(SHEET_XML, without="xl/workbook.xml"),
            "unreadable",
            0,
        ),
        ("../../a.pdf", b"%PDF", "unsupported", 0),
        ("a.xls", b"amount\n1\n", "bad_extension", 0),
    ]
    topic = FolderTopic(f"{tmp_path}/topic")
    ingest_uploads(table(spark, *[case[:2] for case in cases]), topic, str(tmp_path))
    report = as_dicts(spark.read.parquet(f"{tmp_path}/report"), "upload_id")
    assert [(row["status"], row["n_rows"]) for row in report] == [
        case[2:] for case in cases
    ]
    assert topic.replay(spark).count() == 4
    stored_files = {
        path.name: path.read_bytes() for path in (tmp_path / "files").iterdir()
    }
    assert stored_files == {
        f"{i}{Path(case[0]).suffix}": case[1] for i, case in enumerate(cases[:-1])
    }


def test_files_are_read_in_place(spark, tmp_path):
    (tmp_path / "till 1").mkdir()
    (tmp_path / "till 1" / "día.CSV").write_bytes(b"amount\n1\n2\n")
    (tmp_path / "b.xlsx").write_bytes(build_workbook(SHEET_XML))
    formats = sorted(
        row.file_format for row in read_files(spark, str(tmp_path)).collect()
    )
    assert formats == ["csv", "csv", "xlsx"]


def test_splittable_csv_reader_matches_upload_parser(spark, tmp_path):
    lines = [
        "note,created_at,amount,user_id",
        'C:\\,2025-03-03T10:00:00Z,1e3," a,""b"""',
        ",x,2d,",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    expected_df = read_files(spark, str(tmp_path)).select(*FIELDS)
    assert_same_rows(read_csv_export(spark, str(tmp_path)), expected_df)


@pytest.fixture(scope="module")
def accepted(spark, medium_tables):
    """Return the sample uploads that pass screening, keyed by upload ID."""
    accepted_rows = (
        intake.screen_uploads(spark, medium_tables).where("accepted").collect()
    )
    uploads_by_id = {
        row["upload_id"]: row for row in read_rows(medium_tables, "uploads")
    }
    return {
        row.upload_id: {**uploads_by_id[row.upload_id], "format": row.extension}
        for row in accepted_rows
    }


@pytest.fixture(scope="module")
def loaded(spark, medium_tables):
    """Return the rows parsed from the sample CSV, JSON and XLSX uploads, in that order."""
    queries = (
        intake.load_csv_uploads,
        intake.load_json_uploads,
        intake.load_xlsx_uploads,
    )
    return [row for query in queries for row in as_dicts(query(spark, medium_tables))]


def test_sample_csv_parsing_matches_pandas(accepted, loaded):
    for upload_id, upload in accepted.items():
        if upload["format"] != "csv":
            continue
        actual = [row for row in loaded if row["upload_id"] == upload_id]
        try:
            content = io.BytesIO(upload["file_bytes"])
            header, *records = pd.read_csv(
                content, header=None, dtype=str, na_filter=False
            ).values
        except ValueError:
            assert not actual
            continue
        for row, record in zip(actual, records, strict=True):
            cells = dict.fromkeys(FIELDS, "") | dict(zip(header, record))
            cells["amount"] = pd.to_numeric(cells["amount"], errors="coerce")
            created_at = pd.to_datetime(
                cells["created_at"], errors="coerce", format="ISO8601", utc=True
            )
            for name, value in (cells | {"created_at": created_at}).items():
                if name in FIELDS:
                    assert row[name] == (
                        None if pd.isna(value) or value == "" else value
                    )


def test_sample_workbook_row_counts_match_sheet_xml(accepted, loaded):
    row_counts = Counter(row["upload_id"] for row in loaded)
    for upload_id, upload in accepted.items():
        content = io.BytesIO(upload["file_bytes"])
        if upload["format"] == "xlsx" and zipfile.is_zipfile(content):
            with zipfile.ZipFile(content) as archive:
                rel_id = re.search(rb'r:id="(\w+)"', archive.read("xl/workbook.xml"))[1]
                rels_xml = archive.read("xl/_rels/workbook.xml.rels")
                sheet_path = re.search(
                    rb'Id="%s"[^>]*Target="([^"]+)"' % rel_id, rels_xml
                )[1].decode()
                assert (
                    row_counts[upload_id]
                    == archive.read(f"xl/{sheet_path}").count(b"</c></row>") - 1
                )
        elif upload["format"] == "xlsx":
            assert row_counts[upload_id] == 0


def test_manifest_matches_stored_files(spark, medium_tables, accepted):
    manifest = as_dicts(intake.upload_manifest(spark, medium_tables), "upload_id")
    assert [row["upload_id"] for row in manifest] == sorted(accepted)
    for row in manifest:
        upload = accepted[row["upload_id"]]
        stored_path = Path(row["storage_path"])
        assert (
            stored_path.name
            == row["filename"]
            == f"{row['upload_id']}.{upload['format']}"
        )
        assert stored_path.read_bytes() == upload["file_bytes"]
        assert row["file_size_bytes"] == len(upload["file_bytes"])
        assert row["loadable"] == (upload["format"] in ("csv", "json", "xlsx"))


def test_published_and_streamed_rows_match_batch_load(spark, medium_tables, loaded):
    report = intake.upload_intake_publish(spark, medium_tables).collect()
    assert len(report) == len(read_rows(medium_tables, "uploads"))
    published_counts = {
        row.upload_id: row.rows_published for row in report if row.rows_published
    }
    assert published_counts == Counter(row["upload_id"] for row in loaded)
    streamed_rows = as_dicts(
        streams.stream_upload_folder(spark, medium_tables).drop("file_format")
    )
    assert Counter(map(repr, streamed_rows)) == Counter(map(repr, loaded))


def test_upload_scoring_matches_table_scoring(spark, medium_tables, loaded, tmp_path):
    nodes = read_rows(medium_tables, "forest_nodes")
    tables = samples.write_tables(tmp_path, txns=loaded, forest_nodes=nodes)
    expected = run_sql(tables, windows_sql.USER_RISK_WINDOWS)
    assert_same_rows(streams.uploads_to_risk_windows(spark, medium_tables), expected)


def test_upload_row_validation_matches_request_validation(
    spark, medium_tables, loaded, tmp_path
):
    string_rows = [
        {name: str(row[name]) for name in FIELDS if row[name] is not None}
        for row in loaded
    ]
    requests = [{"request_id": i, **row} for i, row in enumerate(string_rows)]
    validated = run_sql(
        samples.write_tables(tmp_path, api_requests=requests), VALIDATE_REQUESTS
    )
    expected = Counter(
        (loaded[row["request_id"]]["upload_id"], row["errors"])
        for row in validated.to_pylist()
    )
    actual = intake.validate_upload_rows(spark, medium_tables).collect()
    assert {
        (upload_id, errors): count for upload_id, errors, count in actual
    } == expected
