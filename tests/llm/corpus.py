"""Helpers for building and checking small tables of synthetic documents."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

FUNCTION_WORDS = (
    "the the the the of of and and to to a in that is it for was on with as".split()
)

# Names that could collide with operators' intermediate columns, or that need quoting.
PASSTHROUGH_COLUMNS = (
    "key",
    "id",
    "group",
    "spans",
    "document",
    "_step_0",
    "_STEP_1",
    "a.b",
)


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences and lines of random words mixed with English function words."""
    rng = random.Random(seed)

    def generate_word(index: int) -> str:
        random_word = "".join(rng.choices("aeioubcdfghlmnprst", k=rng.randint(4, 8)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else random_word
        separator = ".\n" if index % 48 == 47 else ". " if index % 12 == 11 else " "
        return (word.capitalize() if index % 12 == 0 else word) + separator

    return "".join(map(generate_word, range(num_words))).strip()


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(text.split())
    )


# Null, empty, blank, very long and non-ASCII texts, a null ID, and a duplicate row.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, generate_text(903, 30_000)),
    (904, "Ünï CÖDE İ\u00a0😀 x\x00y\u2003z \u212a"),
    (None, generate_text(905)),
    (906, generate_text(906)),
    (906, generate_text(906)),
]


def table(rows: list[tuple], **kinds: str) -> pa.Table:
    """Build an Arrow table from rows, using the document schema by default."""
    schema = pa.schema(kinds or {"doc_id": "int64", "text": "string"})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, rows: list[tuple], **kinds: str) -> DataFrame:
    """Build a DataFrame from rows, using the document schema by default."""
    return spark.createDataFrame(table(rows, **kinds)).coalesce(3)


def with_extra_columns(rows: DataFrame, *overwritten_columns: str) -> DataFrame:
    """Add passthrough columns, a null column, and columns the operator should overwrite."""
    literal_columns = {
        name: lit(name) for name in (*PASSTHROUGH_COLUMNS, *overwritten_columns)
    }
    return rows.withColumns({**literal_columns, "lang": lit(None).cast("string")})


def collect_checking_passthrough(result: DataFrame) -> list[dict]:
    """Collect rows, asserting that column names are unique and passthrough columns are unchanged."""
    rows = result.toArrow().to_pylist()
    assert len(set(result.columns)) == len(result.columns)
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)
    return rows


def assert_rows(rows: list[dict], columns: str, expected) -> None:
    """Assert that the space-separated ``columns`` hold the expected tuples, ignoring row order."""
    assert Counter(
        tuple(row[name] for name in columns.split()) for row in rows
    ) == Counter(expected)


def write_corpus(corpus_dir: Path, **tables: pa.Table) -> str:
    """Write each table as a Parquet file in ``corpus_dir`` and return the directory path."""
    for name, content in tables.items():
        pq.write_table(content, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
