"""Ledger schema and reader. One row per invoice line, no primary key, all columns nullable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.errors import LedgerSchemaError
from patronage.functions.amounts import finite

LEDGER_TYPES = {
    "invoice_id": "string",
    "product_id": "string",
    "description": "string",
    "quantity": "double",
    "invoice_ts": "timestamp_ntz",
    "unit_price": "double",
    "customer_id": "bigint",
    "country": "string",
}
LEDGER_COLUMNS = tuple(LEDGER_TYPES)
LEDGER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LEDGER_TYPES.items())

# Header names for the same eight columns in workbooks and CSV files.
LEDGER_HEADERS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)


def conform_to_ledger_schema(df: DataFrame) -> DataFrame:
    """Validate that all eight ledger columns are present and cast them to the ledger types.

    Spreadsheet headers are also accepted as column names, and extra columns are preserved. Raises
    :class:`LedgerSchemaError` listing any missing columns.
    """
    if not set(LEDGER_COLUMNS) <= set(df.columns):
        df = df.withColumnsRenamed(dict(zip(LEDGER_HEADERS, LEDGER_COLUMNS)))
    actual_types = dict(df.dtypes)
    if missing := [name for name in LEDGER_COLUMNS if name not in actual_types]:
        raise LedgerSchemaError(
            f"The ledger lacks these columns: {', '.join(missing)}."
        )
    if actual_types["customer_id"] == "double":
        # pandas stores integer columns with missing values as doubles with NaN.
        df = df.withColumn("customer_id", finite("customer_id"))
    casts = {
        name: F.col(name).cast(dtype)
        for name, dtype in LEDGER_TYPES.items()
        if actual_types[name] != dtype
    }
    return df.withColumns(casts) if casts else df


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the eight ledger columns from a Parquet file or folder."""
    return conform_to_ledger_schema(spark.read.parquet(path)).select(*LEDGER_COLUMNS)
