"""Helpers for creating and collecting small, bounded DataFrames such as parameters and bin edges."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def iter_row_batches(df: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield a parameter table's rows in batches of ``batch_size`` to limit the data a job sends to its tasks.

    Empty input yields one empty batch, so callers always build a result with a schema.
    """
    head = df.limit(batch_size + 1).collect()
    if len(head) <= batch_size:
        yield head
        return
    rows = df.toLocalIterator()
    while batch := list(islice(rows, batch_size)):
        yield batch


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)
