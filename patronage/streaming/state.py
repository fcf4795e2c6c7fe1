"""Stateful streaming operators that never drop late data.

There is no watermark, so state holds every key ever seen. The jobs keep it on disk in RocksDB,
and each micro-batch accesses only its own keys.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    A streaming ``dropDuplicates`` shuffles every row, sending all duplicates of a key to one task.
    To limit skew, each Arrow batch is deduplicated map-side before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def aggregate_with_distinct_counts(
    stream_df: DataFrame,
    keys: Sequence[str],
    distinct_columns: Mapping[str, str],
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate deduplicated lines with exact distinct counts, which Structured Streaming lacks.

    ``distinct_columns`` maps output names to the columns to count. Each input row is exploded into
    one row for its line ID and one per counted column, such as invoice or customer. These rows are
    deduplicated within each group, so a plain count gives the distinct count. Each value has its
    own state entry, which spreads a large group across all tasks. ``measures`` must ignore nulls.
    """
    counted_columns = list(distinct_columns.values())
    dedup_values = F.array(
        *(F.col(name).cast("string") for name in ["line_id", *counted_columns])
    )
    is_line = F.col("kind") == 0
    measure_columns = [
        name
        for name in stream_df.columns
        if name not in ("line_id", *keys, *counted_columns)
    ]
    exploded_df = stream_df.select(
        "*", F.posexplode(dedup_values).alias("kind", "fact")
    ).select(
        *keys,
        "kind",
        "fact",
        *(F.when(is_line, F.col(name)).alias(name) for name in measure_columns)
    )
    counts = [
        F.count(F.when(F.col("kind") == position, F.col("fact"))).alias(name)
        for position, name in enumerate(distinct_columns, 1)
    ]
    return (
        deduplicate_stream(exploded_df, [*keys, "kind", "fact"])
        .groupBy(*keys)
        .agg(*counts, *measures)
    )
