"""JSON encoding and decoding of transactions, for topic messages and JSON array files."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_variant_get,
    when,
)

from riskweir.functions.features import has_amount
from riskweir.functions.times import format_iso_time, from_epoch_seconds, parse_iso_time
from riskweir.operators.projection import alias_columns, with_expensive_columns
from riskweir.schemas import FIELD_TYPES, FIELDS, TEXT

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}

_TEXT_KEYS = "|".join(
    name for name, data_type in FIELD_TYPES.items() if data_type == TEXT
)
_LONG_INTEGER = rf'("(?:{_TEXT_KEYS})"\s*+:\s*+)(-?[1-9]\d{{38,}}+)(?=\s*+[,}}])'
_OVERLONG_NUMBER = r'("\w++"\s*+:\s*+-?[\d.]{400})\d++'


def message_text() -> Column:
    """Serialize the seven fields to JSON, keeping nulls. NaN is invalid JSON, so becomes null."""
    fields = {name: col(name) for name in FIELDS}
    fields["amount"] = when(has_amount(), col("amount"))
    fields["created_at"] = format_iso_time("created_at")
    return to_json(struct(*alias_columns(fields)), {"ignoreNullFields": "false"})


def encode_messages(transactions: DataFrame) -> DataFrame:
    """Encode each transaction as a UTF-8 message ``value`` with no key."""
    return transactions.select(message_text().cast("binary").alias("value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse ``value`` into the seven typed fields and add a ``malformed`` flag.

    An invalid field becomes null without affecting the other fields.
    """
    schema = f"struct<{', '.join(f'{name}: variant' for name in FIELDS)}>"
    parsed = with_json(messages, "_object", col("value"), schema)
    payload = col("_object")
    decoded_cols = {"malformed": payload.isNull(), **_typed_fields(payload.getField)}
    return with_expensive_columns(parsed, decoded_cols).drop("_object")


def unscorable_reason() -> Column:
    """Return the reason a decoded message cannot be scored, or null if it is scorable."""
    return (
        when(col("malformed"), "malformed")
        .when(~has_amount(), "no_amount")
        .when(col("created_at").isNull(), "no_time")
    )


def element_fields(element: Column) -> dict[str, Column]:
    """Extract the seven typed fields from a variant. All are null if it is not an object."""
    return _typed_fields(lambda name: try_variant_get(element, f"$.{name}", "variant"))


def with_json(
    df: DataFrame, output_col: str, content: Column, json_type: str
) -> DataFrame:
    """Parse ``content`` into ``output_col``; null unless it is one UTF-8 JSON value of the type."""
    text = content.cast("string")
    # from_json ignores trailing content, so parse the text as the first of two array elements. The
    # key and second element use a random sentinel that input escaping the array cannot forge.
    sentinel = f"_{secrets.token_hex(8)}"
    sentinel_json = (
        f'["{sentinel}"]'
        if json_type.startswith("array")
        else f'{{"{FIELDS[0]}":"{sentinel}"}}'
    )
    envelope = concat(
        lit(f'{{"{sentinel}":['),
        _sanitize_long_numbers(text),
        lit(f",{sentinel_json}]}}"),
    )
    schema = f"{sentinel} array<{json_type}>, broken string"
    parsed = from_json(when(is_valid_utf8(text), envelope), schema, _JSON_OPTIONS)
    items = col(output_col)[sentinel]
    has_sentinel = (size(items) == 2) & get(items, 1).cast("string").contains(sentinel)
    value = when(col(output_col)["broken"].isNull() & has_sentinel, get(items, 0))
    return with_expensive_columns(df, {output_col: parsed}).withColumn(
        output_col, value
    )


def _sanitize_long_numbers(text: Column) -> Column:
    """Quote long integers in string fields and truncate oversized numbers before parsing.

    The parser rounds integers over 38 digits and fails on numbers over 1,000 digits. Truncation
    only drops digits beyond double precision.
    """
    quoted = regexp_replace(text, _LONG_INTEGER, '$1"$2"')
    truncated = regexp_replace(quoted, _OVERLONG_NUMBER, "$1")
    return when(text.rlike("[0-9]{39}"), truncated).otherwise(text)


def _typed_fields(get_variant: Callable[[str], Column]) -> dict[str, Column]:
    """Cast variant fields to their schema types.

    Variants preserve the JSON type, which distinguishes numbers from numeric strings.
    """
    fields = {name: get_variant(name).try_cast("string") for name in FIELDS}
    amount = get_variant("amount")
    created_at = get_variant("created_at")
    may_be_numeric = ~schema_of_variant(amount).isin("STRING", "BOOLEAN")
    fields["amount"] = when(may_be_numeric, amount.try_cast("double"))
    epoch_seconds = when(
        schema_of_variant(created_at) == "BIGINT", created_at.try_cast("long")
    )
    fields["created_at"] = coalesce(
        parse_iso_time(fields["created_at"]), from_epoch_seconds(epoch_seconds)
    )
    return fields
