"""Parse whole CSV files into string cells using built-in Spark expressions.

Spark's CSV reader binds columns by position across files, and cannot reject a file as a whole.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    get,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

from riskweir.operators.projection import with_expensive_columns
from riskweir.schemas import FIELDS

# Quotes are special only at the start of a cell. Nothing backtracks, so matching takes linear time.
_QUOTED = r'(?:[^"]++|"")*+'
_CELL = rf'(?:(?:"{_QUOTED}"|[^",\r\n])[^,\r\n]*+)?+'
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"
_FILE = rf"\A{_CELL}(?:[,\r\n]{_CELL})*+\z"


def with_csv_records(df: DataFrame, output_col: str, content: Column) -> DataFrame:
    """Parse ``content`` into a column of records, matching the seven fields by header name.

    The column is null for a file with no header, invalid UTF-8, an unclosed quote, or a record that
    is longer than its header. Empty lines are skipped, and empty or missing cells are null.
    """
    text = content.cast("string")
    value = col(output_col)
    indices = col("_places")
    without_bom = when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)
    df = with_expensive_columns(
        df, {output_col: when(is_valid_utf8(text), without_bom)}
    )
    records = when(value.rlike(_FILE), regexp_extract_all(value, lit(_RECORD), 0))
    df = with_expensive_columns(df, {output_col: transform(records, _split_cells)})

    header = get(value, 0)
    header_indices = array(
        *[array_position(header, field).cast("int") - 1 for field in FIELDS]
    )
    fits_header = array_max(transform(value, lambda cells: size(cells))) == size(header)
    projected = transform(
        F.slice(value, 2, size(value)),
        lambda cells: transform(
            indices, lambda index: _null_if_empty(get(cells, index))
        ),
    )
    indexed_df = with_expensive_columns(df, {"_places": header_indices})
    return with_expensive_columns(
        indexed_df, {output_col: when(fits_header, projected)}
    ).drop("_places")


def _split_cells(record: Column) -> Column:
    cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"))
    return transform(cells, _unquote)


def _unquote(cell: Column) -> Column:
    quoted, suffix = (
        regexp_extract(cell, f'(?s)"({_QUOTED})"(.*)', group) for group in (1, 2)
    )
    unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def _null_if_empty(cell: Column) -> Column:
    return when(cell != "", cell)
