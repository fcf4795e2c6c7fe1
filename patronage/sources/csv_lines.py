"""Strict line-by-line parsing of CSV ledgers.

Spark's CSV reader coerces or drops malformed records. To account for every line, a load needs to
know which lines are malformed and why, so fields are validated with regular expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.session import materialize
from patronage.sources.ledger import LEDGER_COLUMNS, LEDGER_HEADERS, LEDGER_TYPES

HEADER_LINE = ",".join(LEDGER_HEADERS)

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long text.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Accepted format for each data type. The first capture group is the part that is cast.
_VALUE_PATTERNS = {
    "double": r"(-?[0-9]+(?:\.[0-9]+)?)",
    "timestamp_ntz": r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})",
    "bigint": r"([0-9]+)(?:\.0)?",
}


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of files as text lines: ``record_id, file_name, line_no, raw_line``.

    Large files are read in multiple splits. Lines are numbered within each split and offset by the
    line counts of the preceding splits, so no file has to pass through a single task.
    """
    lines = materialize(
        spark.read.text(folder).select(
            F.monotonically_increasing_id().alias("record_id"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("raw_line"),
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("length"), F.max("record_id").alias("last_id")
    )
    last_line_no = F.sum("length").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = splits.select(
        "file_name", "split", (last_line_no - F.col("last_id")).alias("shift")
    )
    line_no = (F.col("record_id") + F.col("shift")).alias("line_no")
    return lines.join(offsets, ["file_name", "split"]).select(
        "record_id", "file_name", line_no, "raw_line"
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding ``status``, ``reason`` and the eight typed ledger columns.

    The status is ``blank``, ``header``, ``bad_shape``, ``bad_value`` or ``ok``, and the ledger
    columns are null unless it is ``ok``. An empty field is treated as null, not as a parse error.
    """
    raw_line = F.col("raw_line")
    text_columns = {name: F.col(f"{name}_text") for name in LEDGER_COLUMNS}
    parsed = (
        lines.withColumn("fields", _fields(raw_line))
        .withColumns(
            {
                f"{name}_text": _unquote(F.get("fields", i))
                for i, name in enumerate(LEDGER_COLUMNS)
            }
        )
        .withColumns(
            {
                name: _parse_value(text_columns[name], dtype)
                for name, dtype in LEDGER_TYPES.items()
            }
        )
    )
    parse_error = F.coalesce(
        *(
            F.when(
                text_columns[name].isNotNull() & F.col(name).isNull(),
                f"{name} can't be read",
            )
            for name, dtype in LEDGER_TYPES.items()
            if dtype in _VALUE_PATTERNS
        )
    )
    status = (
        F.when(raw_line == "", "blank")
        .when(raw_line == HEADER_LINE, "header")
        .when(F.size("fields") != len(LEDGER_COLUMNS), "bad_shape")
        .when(parse_error.isNotNull(), "bad_value")
        .otherwise("ok")
    )
    reason = (
        F.when(F.col("status") == "blank", "the line is empty")
        .when(F.col("status") == "bad_shape", "broken quoting, or not eight fields")
        .when(F.col("status") == "bad_value", parse_error)
    )
    is_ok = F.col("status") == "ok"
    return parsed.withColumn("status", status).select(
        *lines.columns,
        "status",
        reason.alias("reason"),
        *(F.when(is_ok, F.col(name)).alias(name) for name in LEDGER_COLUMNS),
    )


def _fields(raw_line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return an empty array if quoting is malformed."""
    matches = F.regexp_extract_all(
        F.concat(raw_line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return (
        F.when(~raw_line.contains('"'), F.split(raw_line, ","))
        .when(raw_line.rlike(_RECORD_PATTERN), matches)
        .otherwise(F.array())
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_value(text: Column, dtype: str) -> Column:
    if dtype not in _VALUE_PATTERNS:
        return text
    return F.regexp_extract(text, rf"\A{_VALUE_PATTERNS[dtype]}\z", 1).try_cast(dtype)
