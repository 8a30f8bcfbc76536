"""Parse an XLSX workbook into string cells for Spark to cast, since Spark has no XLSX reader."""

import io
import lzma
import math
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree

from riskweir.schemas import FIELDS

Record = list[str | None]

# Epoch for Excel serial dates.
_SERIAL_EPOCH = datetime(1899, 12, 30)

_CORRUPT_FILE_ERRORS = (
    ArithmeticError,
    EOFError,
    LookupError,
    MemoryError,
    OSError,
    RuntimeError,
    ValueError,
    ElementTree.ParseError,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)


def read_records(content: bytes) -> list[Record] | None:
    """Return each record's seven fields, matched by header name, or None for an unreadable file."""
    try:
        return _workbook_records(content)
    except _CORRUPT_FILE_ERRORS:
        return None


def _workbook_records(content: bytes) -> list[Record]:
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        rows = filter(None, _first_sheet_rows(package))
        reversed_header = sorted(next(rows, {}).items(), reverse=True)
        indices = {str(name): index for index, name in reversed_header}
        return [
            [_as_text(name, row.get(indices.get(name))) for name in FIELDS]
            for row in rows
        ]


def _first_sheet_rows(package: zipfile.ZipFile) -> Iterator[dict[int, str | Decimal]]:
    """Yield each row's non-empty cells as strings or numbers, keyed by column number."""
    workbook_path = dict(_read_relationships(package, "").values())["officeDocument"]
    rels = _read_relationships(package, workbook_path)
    sheet = ElementTree.fromstring(package.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    ns = sheet.tag.removesuffix("sheet")
    (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
    shared_strings = []
    if part := dict(rels.values()).get("sharedStrings"):
        shared_strings = [
            _rich_text(item, ns) for item in ElementTree.fromstring(package.read(part))
        ]
    with package.open(rels[rel_id][1]) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == f"{ns}row":
                yield _non_empty_cells(element, shared_strings, ns)
                element.clear()


def _read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by its ID."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in rels
    }


def _non_empty_cells(
    row: ElementTree.Element, shared_strings: list[str], ns: str
) -> dict:
    cells, column_number = {}, 0
    for cell in row.findall(f"{ns}c"):
        column_letters = cell.get("r", "").rstrip("0123456789")
        column_number = 0 if column_letters else column_number + 1
        for letter in column_letters:
            column_number = 26 * column_number + ord(letter) - ord("A") + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{ns}v", "")
        if cell_type == "inlineStr":
            value = "".join(_rich_text(item, ns) for item in cell.findall(f"{ns}is"))
        elif value and cell_type == "s":
            value = shared_strings[int(value)]
        elif value and cell_type == "n":
            value = Decimal(value)
        if value != "":
            cells[column_number] = value
    return cells


def _rich_text(item: ElementTree.Element, ns: str) -> str:
    return "".join(
        run.findtext(f"{ns}t", "") for run in (item, *item.findall(f"{ns}r"))
    )


def _as_text(field: str, value: str | Decimal | None) -> str | None:
    if not isinstance(value, Decimal):
        return value
    if not math.isfinite(value):
        return None
    if field != "created_at":
        return str(int(value) if value == value.to_integral_value() else value)
    try:
        seconds = math.floor(value * 86_400 + Decimal("0.5"))
        return (_SERIAL_EPOCH + timedelta(seconds=seconds)).isoformat()
    except OverflowError:
        return None
