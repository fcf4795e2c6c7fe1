"""Running Python over whole texts, in Arrow batches of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Send Python a few megabytes at a time, unless the session has chosen a size itself.

    Texts take several times their size as Python objects, outside the memory that Spark manages.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def make_batch_udf(
    spark: SparkSession, function: Callable, result_type: str
) -> Callable[..., Column]:
    """A column function that applies ``function`` to the values of each Arrow batch.

    Every task gets its own copy of the function, so what it caches lasts as long as the task.
    """
    limit_arrow_batch_size(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(column.to_pylist() for column in columns))), arrow_type
        )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, spark_type)
