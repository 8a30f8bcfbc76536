"""Validate and store uploaded files, and parse their transactions.

Each upload is one row holding a whole file, so processing is parallel across files.
"""

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode_outer,
    lit,
    lower,
    shiftrightunsigned,
    substr,
    substring_index,
    when,
    xxhash64,
)

from riskweir.functions.text import decimal_number
from riskweir.functions.times import parse_iso_time
from riskweir.operators.messages import element_fields, with_json
from riskweir.operators.projection import alias_columns, with_expensive_columns
from riskweir.schemas import BYTES, FIELD_TYPES, FIELDS, FLAG, LONG, TEXT, TIME, layout
from riskweir.sources import storage
from riskweir.sources.csv_files import with_csv_records
from riskweir.sources.workbooks import read_records

# Allowed file extensions and content types. An upload's extension need not match its content type.
ACCEPTED_FORMATS = ("pdf", "docx", "txt", "xlsx", "json", "csv")
ACCEPTED_CONTENT_TYPES = (
    "application/pdf",
    "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
    "text/plain",
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    "application/json",
    "text/csv",
)
LOADABLE_FORMATS = ("csv", "json", "xlsx")
# The workbook UDF flushes a batch once the buffered workbooks total this many records.
BATCH_RECORDS = 10_000

UPLOAD_CONTENT = layout(
    upload_id=LONG, file_format=TEXT, status=TEXT, has_row=FLAG, **FIELD_TYPES
)

_BINARY_FILE = layout(path=TEXT, modificationTime=TIME, length=LONG, content=BYTES)


def read_files_as_uploads(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read the files under ``folder`` as uploads. IDs are path hashes, stable across reruns."""
    reader = spark.readStream if streaming else spark.read
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE)
        .load(folder, recursiveFileLookup=True)
    )
    return files.select(
        shiftrightunsigned(xxhash64("path"), 1).alias("upload_id"),
        substring_index("path", "/", -1).alias("original_filename"),
        lit(None).cast("string").alias("content_type"),
        col("content").alias("file_bytes"),
        col("modificationTime").alias("uploaded_at"),
    )


def screen_upload_metadata(uploads: DataFrame) -> DataFrame:
    """Add ``extension``, ``accepted`` and ``reject_reason`` without inspecting file contents."""
    name = substring_index(coalesce("original_filename", lit("")), "/", -1)
    has_extension = substr(name, lit(2)).contains(".")
    extension = when(has_extension, lower(substring_index(name, ".", -1))).otherwise("")
    reason = when(~extension.isin(*ACCEPTED_FORMATS), "bad_extension").when(
        ~col("content_type").isin("", *ACCEPTED_CONTENT_TYPES), "bad_content_type"
    )
    return uploads.withColumns(
        {"extension": extension, "accepted": reason.isNull(), "reject_reason": reason}
    )


def store_files(uploads: DataFrame, folder: str, manifest_path: str) -> None:
    """Write accepted files to ``folder`` and append their entries to the manifest."""
    write_files_lazily(uploads, folder).write.mode("append").parquet(manifest_path)


def write_files_lazily(uploads: DataFrame, folder: str) -> DataFrame:
    """Return the manifest of accepted files.

    Evaluating a row writes its file to ``<id>.<extension>`` as a side effect.
    """
    folder = storage.qualify_path(uploads.sparkSession, folder)
    storage.make_folder(uploads.sparkSession, folder)
    filename = concat_ws(".", "upload_id", "extension")
    return (
        screen_upload_metadata(uploads)
        .filter("accepted")
        .select(
            "upload_id",
            filename.alias("filename"),
            "original_filename",
            col("extension").alias("file_format"),
            _write_file(folder, filename, col("file_bytes")).alias("file_size_bytes"),
            col("extension").isin(*LOADABLE_FORMATS).alias("loadable"),
            concat(lit(f"{folder.removeprefix('file:')}/"), filename).alias(
                "storage_path"
            ),
            "uploaded_at",
        )
    )


def parse_uploads(
    uploads: DataFrame, formats: Sequence[str] = LOADABLE_FORMATS
) -> DataFrame:
    """Parse all files in a single scan into the ``UPLOAD_CONTENT`` schema.

    Each transaction produces a row with ``has_row`` true. A file without transactions produces one
    row with ``has_row`` false and the reason in ``status``. A corrupt file yields no transactions.
    """
    extension = col("extension")
    accepted = col("accepted")

    def bytes_for(file_format: str) -> Column:
        should_parse = (
            accepted & (extension == file_format) & lit(file_format in formats)
        )
        return when(should_parse, col("file_bytes"))

    sheet = _split_workbook(bytes_for("xlsx")) if "xlsx" in formats else lit(None)
    files = with_csv_records(
        screen_upload_metadata(uploads).withColumn("sheet", sheet),
        "csv",
        bytes_for("csv"),
    )
    files = with_json(files, "elements", bytes_for("json"), "array<variant>")
    files = files.withColumn("records", coalesce("csv", "sheet"))
    status = (
        when(~accepted, col("reject_reason"))
        .when(~extension.isin(*formats), "unsupported")
        .when(col("records").isNull() & col("elements").isNull(), "unreadable")
        .otherwise("loaded")
    )
    item_arrays = [
        coalesce(name, array()).alias(name) for name in ("records", "elements")
    ]
    exploded_df = files.select(
        "upload_id",
        when(accepted, extension).alias("file_format"),
        status.alias("status"),
        arrays_zip(*item_arrays).alias("item"),
    ).withColumn("item", explode_outer("item"))

    # Casting both item types in one step would generate a method too large for the JVM to compile.
    typed_df = with_expensive_columns(exploded_df, element_fields(col("item.elements")))
    cells = {
        name: coalesce(name, cell)
        for name, cell in _cast_fields(col("item.records")).items()
    }
    return with_expensive_columns(
        typed_df, {"has_row": col("item").isNotNull(), **cells}
    ).drop("item")


def loaded_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the transactions from parsed uploads, with their upload ID and file format."""
    return parsed_df.filter("has_row").select("upload_id", "file_format", *FIELDS)


def file_report(parsed_df: DataFrame) -> DataFrame:
    """Return the ``status`` and transaction count of each parsed upload."""
    by_upload = parsed_df.groupBy("upload_id", "file_format", "status")
    return by_upload.agg(count_if("has_row").alias("n_rows"))


def read_files(
    spark: SparkSession, folder: str, formats: Sequence[str] = LOADABLE_FORMATS
) -> DataFrame:
    """Read transactions from all readable files of the given formats under ``folder``."""
    return loaded_rows(parse_uploads(read_files_as_uploads(spark, folder), formats))


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size, splitting each across tasks.

    The files must share the same header and have no line breaks within cells.
    """
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    df = spark.read.csv(path, **options)
    cells = [
        df[name] if name in df.columns else lit(None).cast(TEXT) for name in FIELDS
    ]
    return df.select(*alias_columns(_cast_fields(cells)))


def _cast_fields(record: Column | Sequence[Column]) -> dict[str, Column]:
    cells = {name: record[index] for index, name in enumerate(FIELDS)}
    cells["amount"] = decimal_number(cells["amount"])
    cells["created_at"] = parse_iso_time(cells["created_at"])
    return cells


def _split_workbook(content: Column) -> Column:
    @arrow_udf("array<array<string>>")
    def split_workbooks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            workbooks, record_count = [], 0
            for position, data in enumerate(batch, 1):
                workbooks.append(read_records(data.as_py()) if data.is_valid else None)
                record_count += len(workbooks[-1] or ())
                if record_count >= BATCH_RECORDS or position == len(batch):
                    yield pa.array(workbooks, pa.list_(pa.list_(pa.string())))
                    workbooks, record_count = [], 0

    return split_workbooks(content)


def _write_file(folder: str, filename: Column, content: Column) -> Column:
    @arrow_udf("long")
    def write_file(names: pa.Array, contents: pa.Array) -> pa.Array:
        fs, root = FileSystem.from_uri(
            folder.removeprefix("file:").replace("s3a://", "s3://")
        )
        # Object store writes are atomic. Elsewhere, write to a temporary file and rename it, so
        # that a lost or duplicate task attempt cannot leave a partial file.
        needs_rename = fs.type_name in ("local", "hdfs")
        sizes = []
        for name, data in zip(names.to_pylist(), contents):
            write_path = (
                f"{root}/.{uuid.uuid4().hex}" if needs_rename else f"{root}/{name}"
            )
            with fs.open_output_stream(write_path, compression=None) as stream:
                sizes.append(stream.write(data.as_py()))
            if needs_rename:
                fs.move(write_path, f"{root}/{name}")
        return pa.array(sizes, pa.int64())

    return write_file.asNondeterministic()(filename, content)
