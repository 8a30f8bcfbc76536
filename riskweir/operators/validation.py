"""Normalisation and validation of submitted transactions, for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    nullif,
    struct,
    timestamp_seconds,
    when,
)

from riskweir.functions.features import has_amount
from riskweir.functions.text import (
    REQUEST_PADDING,
    decimal_number,
    normalize_code,
    normalize_currency,
    strip,
)
from riskweir.functions.times import parse_iso_time
from riskweir.operators.projection import with_expensive_columns
from riskweir.schemas import CURRENCIES, FIELDS, TEXT, TRANSACTION_TYPES

# Valid account id format. The length is checked before stripping.
ACCOUNT_PATTERN = r"\A[a-zA-Z0-9_-]+\z"
ACCOUNT_MAX_LENGTH = 64

# Cross-field errors, checked only when every field is individually valid.
TRANSFER_NEEDS_DESTINATION = "transfer_needs_destination"
SELF_DESTINATION = "self_destination"


def validate(df: DataFrame) -> DataFrame:
    """Normalise the seven fields and add ``errors``, ``accepted`` and the ``raw`` values.

    ``amount`` and ``created_at`` may be strings or already typed. ``errors`` lists the invalid
    columns, comma-separated in alphabetical order. Other columns pass through.
    """
    normalised_cols = {
        "user_id": strip(col("user_id"), REQUEST_PADDING),
        "transaction_type": normalize_code(col("transaction_type"), REQUEST_PADDING),
        "currency": normalize_currency(col("currency"), REQUEST_PADDING),
        "destination_id": strip(col("destination_id"), REQUEST_PADDING),
    }
    if df.schema["amount"].dataType == TEXT:
        normalised_cols["amount"] = decimal_number(strip(col("amount")))
    if df.schema["created_at"].dataType == TEXT:
        normalised_cols["created_at"] = _parse_submitted_time(col("created_at"))
    normalised = with_expensive_columns(
        df.withColumn("raw", struct(*FIELDS)), normalised_cols
    )
    validated = with_expensive_columns(normalised, {"errors": _validation_errors()})
    return validated.select(
        *df.columns, "raw", "errors", (col("errors") == "").alias("accepted")
    )


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed ``validate``, typed and normalised."""
    return validated.filter("accepted").drop("raw", "errors", "accepted")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed ``validate``, with their raw values and ``errors``."""
    raw_cols = {name: col("raw")[name] for name in FIELDS}
    return (
        validated.filter("NOT accepted").withColumns(raw_cols).drop("raw", "accepted")
    )


def _parse_submitted_time(text: Column) -> Column:
    epoch_seconds = when(text.rlike(r"\A\d{10}\z"), text.try_cast("long"))
    return coalesce(parse_iso_time(text), timestamp_seconds(epoch_seconds))


def _is_valid_account(name: str) -> Column:
    return (length(col("raw")[name]) <= ACCOUNT_MAX_LENGTH) & col(name).rlike(
        ACCOUNT_PATTERN
    )


def _validation_errors() -> Column:
    tx_type = col("transaction_type")
    destination = col("destination_id")
    field_checks = {
        "amount": has_amount() & (col("amount") > 0),
        "created_at": col("created_at").isNotNull(),
        "currency": col("currency").isin(*CURRENCIES),
        "destination_id": destination.isNull() | _is_valid_account("destination_id"),
        "transaction_type": tx_type.isin(*TRANSACTION_TYPES),
        "user_id": _is_valid_account("user_id"),
    }
    field_errors = [
        when(~is_valid.eqNullSafe(True), name)
        for name, is_valid in field_checks.items()
    ]
    return coalesce(
        nullif(concat_ws(",", *field_errors), lit("")),
        when(
            (tx_type == "TRANSFER") & destination.isNull(), TRANSFER_NEEDS_DESTINATION
        ),
        when(destination == col("user_id"), SELF_DESTINATION),
        lit(""),
    )
