"""Read ledger lines from a collection of spreadsheet files.

Workbooks aren't splittable, so reads are parallelised by file: each task parses its own files, and
Spark casts the cell values. A workbooks DataFrame has ``workbook_id``, ``file_name`` and
``xlsx_bytes`` columns.
"""

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.files import SharedPath, list_input_files
from patronage.functions.dates import between
from patronage.operators.skew import with_group_aggregate
from patronage.session import materialize, ship_to_executors, spread
from patronage.sources.ledger import LEDGER_COLUMNS, LEDGER_HEADERS, LEDGER_TYPES
from patronage.sources.xlsx import CORRUPT_FILE_ERRORS, read_sheets

ship_to_executors(__name__)

FIRST_SHEET = 1

_SCAN_ARROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "problem": pa.string(),
        "ledger_rows": pa.int64(),
        "first_day": pa.timestamp("us"),
        "row_no": pa.int32(),
        "texts": pa.list_(pa.string()),
        "numbers": pa.list_(pa.string()),
    }
)
_BATCH_ROWS = 10_000
_SECONDS_PER_DAY = 86_400
# Valid timestamps span years 1 to 9999. Serial dates at or beyond the limit are always out of range.
_TIMESTAMP_RANGE = ("0001-01-01 00:00:00", "9999-12-31 23:59:59")
_SERIAL_DATE_LIMIT = 4_000_000


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load all files under a folder into a workbooks DataFrame, with IDs hashed from their paths.

    Workbooks are recognised by content rather than file name. Empty files also get a row, as do
    hidden files and folders that Spark skips by name, whose ``xlsx_bytes`` is null.
    """
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    file_name = F.regexp_replace("path", ":///", ":/").alias("file_name")
    non_empty = files.withColumn("path", F.col("_metadata.file_path")).select(
        file_name, "content"
    )
    # Spark lists empty files but returns no rows for them.
    empty = (
        list_input_files(files)
        .select(file_name)
        .join(non_empty, "file_name", "left_anti")
        .withColumn("content", F.lit(b""))
    )
    hidden = SharedPath(spark, folder).hidden_entries().select(file_name)
    uploads = non_empty.unionByName(empty).unionByName(hidden, allowMissingColumns=True)
    return uploads.select(
        F.xxhash64("file_name").alias("workbook_id"),
        "file_name",
        F.col("content").alias("xlsx_bytes"),
    )


def scan_workbooks(
    workbooks: DataFrame,
    sheets: Collection[int | str] | None = None,
    with_lines: bool = True,
) -> DataFrame:
    """Parse each workbook once, returning its lines and a status row per sheet or corrupt file.

    ``sheets`` selects sheets by 1-based position or name; by default all sheets are read. Split the
    result with :func:`extract_ledger_lines`, :func:`extract_sheet_statuses` and
    :func:`skipped_inputs`.
    """

    def sheet_filter(sheet_no: int, sheet_name: str) -> bool:
        return sheets is None or sheet_no in sheets or sheet_name in sheets

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for batch in batches:
            for row in zip(*batch.columns):
                records += _iter_workbook_records(
                    *(value.as_py() for value in row), sheet_filter, with_lines
                )
                if len(records) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(records, _SCAN_ARROW_SCHEMA)
                    records = []
        yield pa.RecordBatch.from_pylist(records, _SCAN_ARROW_SCHEMA)

    files = workbooks.select(
        F.col("workbook_id").cast("long"), "file_name", "xlsx_bytes"
    )
    schema = from_arrow_schema(_SCAN_ARROW_SCHEMA, prefer_timestamp_ntz=True)
    parsed_df = spread(files, "workbook_id").mapInArrow(parse_batches, schema)
    casts = {
        name: _typed(F.col("texts")[i], F.col("numbers")[i], dtype)
        for i, (name, dtype) in enumerate(LEDGER_TYPES.items())
    }
    valid_ts = F.when(between("invoice_ts", *_TIMESTAMP_RANGE), F.col("invoice_ts"))
    return (
        parsed_df.withColumns(casts)
        .withColumn("invoice_ts", valid_ts)
        .drop("first_day", "texts", "numbers")
    )


def is_ledger_line() -> Column:
    """Return a predicate that matches a scan's ledger lines and excludes its status rows."""
    return F.col("row_no").isNotNull()


def extract_ledger_lines(scan_df: DataFrame) -> DataFrame:
    """Return the scanned lines with their source location and the eight ledger columns."""
    return scan_df.where(is_ledger_line()).select(
        "workbook_id", "sheet_no", "sheet_name", "row_no", *LEDGER_COLUMNS
    )


def extract_sheet_statuses(scan_df: DataFrame) -> DataFrame:
    """Return one row per scanned sheet, plus one with null sheet columns per unreadable file."""
    return scan_df.where(~is_ledger_line()).select(
        "workbook_id", "file_name", "sheet_no", "sheet_name", "ledger_rows", "problem"
    )


def skipped_inputs(scan_df: DataFrame) -> DataFrame:
    """Return the skipped files and sheets, each with the reason it was skipped."""
    return (
        extract_sheet_statuses(scan_df)
        .where(F.col("problem").isNotNull())
        .drop("ledger_rows")
    )


def audit_workbooks(workbooks: DataFrame) -> DataFrame:
    """Report each file's status, its sheet and row counts, and the upload it duplicates, if any."""
    file_stats = (
        extract_sheet_statuses(scan_workbooks(workbooks, with_lines=False))
        .groupBy("workbook_id", "file_name")
        .agg(
            F.count("sheet_no").cast("int").alias("sheets"),
            F.count("ledger_rows").cast("int").alias("ledger_sheets"),
            F.coalesce(F.sum("ledger_rows"), F.lit(0)).alias("ledger_rows"),
            F.bool_or(F.col("problem").startswith("unreadable")).alias("unreadable"),
        )
    )
    status = (
        F.when(F.col("unreadable"), "unreadable")
        .when(F.col("ledger_sheets") == 0, "no_ledger")
        .otherwise("ok")
    )
    return file_stats.join(
        _find_duplicate_uploads(workbooks), "workbook_id", "left"
    ).select(
        "workbook_id",
        "file_name",
        status.alias("status"),
        "sheets",
        "ledger_sheets",
        "ledger_rows",
        "duplicate_of",
    )


def _find_duplicate_uploads(workbooks: DataFrame) -> DataFrame:
    """Map each duplicate file to the lowest workbook ID with identical content.

    Only digests are shuffled. They may be skewed, for example when many files are empty.
    """
    digests = materialize(
        workbooks.select("workbook_id", F.sha2("xlsx_bytes", 256).alias("digest"))
    )
    return (
        with_group_aggregate(
            digests, "digest", "duplicate_of", F.min("workbook_id"), "workbook_id"
        )
        .where(F.col("workbook_id") != F.col("duplicate_of"))
        .drop("digest")
    )


def _iter_workbook_records(
    workbook_id, file_name, content, sheet_filter, with_lines
) -> Iterator[dict]:
    file_fields = {"workbook_id": workbook_id, "file_name": file_name}
    if content is None:
        yield {
            **file_fields,
            "problem": "unreadable: no content; Spark can't open names that start with _ or .",
        }
        return
    try:
        sheets = read_sheets(content, LEDGER_HEADERS, sheet_filter)
    except CORRUPT_FILE_ERRORS as error:
        yield {**file_fields, "problem": f"unreadable: {type(error).__name__}: {error}"}
        return
    if not sheets:
        yield {**file_fields, "problem": "has none of the chosen sheets"}
    for sheet in sheets:
        sheet_fields = {
            "workbook_id": workbook_id,
            "sheet_no": sheet.number,
            "sheet_name": sheet.name,
        }
        row_count = None if sheet.problem else len(sheet.rows)
        yield {
            **file_fields,
            **sheet_fields,
            "problem": sheet.problem,
            "ledger_rows": row_count,
        }
        if with_lines:
            sheet_fields["first_day"] = sheet.first_day
            for row_no, texts, numbers in sheet.rows:
                yield {
                    **sheet_fields,
                    "row_no": row_no,
                    "texts": texts,
                    "numbers": numbers,
                }


def _typed(text: Column, raw_number: Column, dtype: str) -> Column:
    """Cast a cell to a ledger type, returning null if it can't be converted."""
    number = raw_number.try_cast("double")
    if dtype == "double":
        return number
    if dtype == "timestamp_ntz":
        seconds = F.when(
            F.abs(number) < _SERIAL_DATE_LIMIT, F.floor(number * _SECONDS_PER_DAY + 0.5)
        )
        return F.col("first_day") + F.make_dt_interval(secs=seconds)
    integer_value = F.when(
        number == F.rint(number), raw_number.try_cast("decimal(38,0)")
    )
    if dtype == "bigint":
        return integer_value.try_cast("bigint")
    return F.coalesce(text, integer_value.cast("string"), raw_number)
