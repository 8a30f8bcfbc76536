"""Column expressions on texts, and intermediate columns that cannot clash with a caller's."""

from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """A column as a string, with null as the empty one."""
    return coalesce(col(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def text_key() -> Column:
    """128 bits that stand for a document's text in joins, whatever its ``doc_id``."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def keyed_texts(documents: DataFrame, *kept: str) -> DataFrame:
    """Each document's ``key``, the UTF-8 bytes of its ``text``, and the ``kept`` columns."""
    text = text_or_empty().cast("binary")
    return documents.select(text_key().alias("key"), text.alias("text"), *kept)


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows, drawn by their content so that the layout does not matter."""
    return rows.orderBy(xxhash64(*rows.columns)).limit(size)


class ColumnBuilder:
    """Adds columns to ``rows`` by way of intermediate ones, which get names that are not in use."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows, self._names = rows, []

    def add(self, value: Column) -> str:
        """Store a value and give its name."""
        name = self._new_name()
        self.rows = self.rows.withColumn(name, value)
        return name

    def once(self, value: Column) -> Column:
        """Store a costly value behind a generator, so that no filter or lambda computes it anew."""
        return col(self.add(explode(array(value))))

    def look_up(self, table: DataFrame, key: str) -> Column:
        """The row of ``table`` whose ``key`` equals the stored value of that name, or null.

        Adaptive execution splits a frequent value over tasks if ``table`` is a plain scan.
        """
        name = self._new_name()
        others = [column for column in table.columns if column != "key"]
        entries = table.select(col("key").alias(key), struct(*others).alias(name))
        self.rows = self.rows.join(entries, key, "left")
        return col(name)

    def finish(self, **columns: Column) -> DataFrame:
        """The rows with ``columns`` and without the intermediate ones."""
        return self.rows.withColumns(columns).drop(*self._names)

    def _new_name(self) -> str:
        taken = {name.lower() for name in self.rows.columns}
        self._names.append(
            next(name for no in count() if (name := f"_step_{no}") not in taken)
        )
        return self._names[-1]
