"""Read and write RFC 4180 CSV folders: UTF-8, a header in every file and no index column."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.files import SharedPath

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Multiline CSV files are not splittable, so limit their size.
_MAX_RECORDS_PER_FILE = 1_000_000


def csv_writer(table: DataFrame) -> DataFrameWriter:
    """Return a CSV writer in overwrite mode. Nulls, NaNs and empty strings become empty fields."""
    null_double = F.lit(None).cast("double")
    nan_to_null = {
        name: F.nanvl(name, null_double)
        for name, dtype in table.dtypes
        if dtype == "double"
    }
    return (
        table.withColumns(nan_to_null)
        .write.format("csv")
        .mode("overwrite")
        .options(**_CSV_OPTIONS, emptyValue="", timestampNTZFormat=_TIMESTAMP_FORMAT)
        .options(
            maxRecordsPerFile=_MAX_RECORDS_PER_FILE, partitionOverwriteMode="static"
        )
    )


def write_csv(table: DataFrame, folder: str, folder_per: str | None = None) -> None:
    """Write a table as CSV, optionally partitioned by the ``folder_per`` column."""
    SharedPath(table.sparkSession, folder).require_only(
        f"{folder_per}=*" if folder_per else "part-*.csv"
    )
    csv_writer(table).save(folder, partitionBy=folder_per)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing if a header or value doesn't match the schema."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")
