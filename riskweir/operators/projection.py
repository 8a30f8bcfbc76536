"""Helpers for adding, aliasing and aggregating columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Return the column expressions in a mapping, each aliased by its key."""
    return [column.alias(name) for name, column in columns.items()]


def with_expensive_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating costly expressions such as parsers.

    Predicate pushdown inlines a projected expression everywhere the filter references it.
    Producing the columns from a single-row generator prevents this.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(struct(*alias_columns(columns)))))


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Aggregate in a single pass and return one row per struct, even if the input is empty."""
    return df.agg(array(*agg_structs).alias("_rows")).select(inline("_rows"))
