"""Exact maximum inner product search using tiled matrix multiplication.

Each partition of the candidates is a shard. Queries are broadcast to the shards in blocks of
bounded size, one block per job. A task multiplies the block by its shard tile by tile, selects each
tile's top k, and emits one match list per query. The lists are merged by tree aggregation, and the
block's result is written to storage. Memory use and shuffle size therefore depend on the block
size, not the number of blocks, and losing an executor only recomputes part of one block.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from patronage.llm.batches import limit_arrow_batch_size
from patronage.operators.ranking import with_rank
from patronage.session import (
    materialize,
    create_scratch_folder,
    ship_to_executors,
    spread,
)

ship_to_executors(__name__)

_MAX_MATRIX_ELEMENTS = 2**21
_MAX_SAFE_INTEGER = 2.0**53
_MAX_LONG = 2**63 - 1


class _Matches(NamedTuple):
    """Parallel arrays holding each match's query row index within the block, cost and candidate id.

    A cost is a negated score, so the best matches sort first.
    """

    rows: np.ndarray
    costs: np.ndarray
    ids: np.ndarray


def quantize_vector(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or return null for an invalid vector."""
    return F.when(
        _is_valid_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = 2**21,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact longs,
    clamped to the long range, if both hold integers, and doubles otherwise. Ties go to the smaller
    id, and a query never matches its own id. A block's broadcast vectors and its match lists each
    hold at most ``block_components`` numbers, unless a single query needs more. ``fan_in`` lists
    are merged at a time. The result remains available until the application ends.

    Rows with a null id or vector, or a null or non-finite component, are skipped. Shorter vectors
    are zero-padded. Duplicates are kept: each candidate row can match separately, and each query
    row gets its own list. The result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError(
            "A search needs k of 1 or more and must merge at least two lists at a time."
        )
    spark = queries.sparkSession
    limit_arrow_batch_size(spark)
    input_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    element_type = (
        "long"
        if all(isinstance(data_type, IntegralType) for data_type in input_types)
        else "double"
    )
    valid_candidates = spread(_select_valid_vectors(candidates, element_type))
    num_shards = valid_candidates.rdd.getNumPartitions()
    folder = create_scratch_folder(spark, "matches")
    for index, block in enumerate(
        _iter_query_blocks(
            _select_valid_vectors(queries, element_type), k, block_components
        )
    ):
        broadcast_block = spark.sparkContext.broadcast(block)
        shard_matches = _top_k_per_shard(
            broadcast_block, valid_candidates, k, element_type
        )
        _merge_shard_matches(shard_matches, num_shards, k, fan_in).write.parquet(
            f"{folder}/block={index}"
        )
        broadcast_block.destroy()
    return spark.read.parquet(folder).drop("block")


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def _select_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    valid_rows = df.filter(
        F.col("vec_id").isNotNull() & _is_valid_vector(F.col("embedding"))
    )
    return valid_rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    )


def _iter_query_blocks(
    queries: DataFrame, k: int, block_components: int
) -> Iterator[pa.Table]:
    """Collect the queries one bounded block at a time. Empty input yields one empty block."""
    ranked = materialize(with_rank(queries, ["vec_id"]))
    num_queries, max_dim = ranked.agg(F.count("*"), F.max(F.size("embedding"))).first()
    block_size = max(1, block_components // max(max_dim or 0, 2 * k))
    for offset in range(0, max(num_queries, 1), block_size):
        yield ranked.filter(
            F.col("rank").between(offset + 1, offset + block_size)
        ).drop("rank").toArrow()


def _top_k_per_shard(
    broadcast_block: Broadcast, candidates: DataFrame, k: int, element_type: str
) -> DataFrame:
    """Return the top ``k`` matches as ``best`` for each ``shard`` and query ``row`` of the broadcast block."""

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids = broadcast_block.value["vec_id"].to_numpy()
        queries = _to_padded_matrix(broadcast_block.value["embedding"].combine_chunks())
        top_k = _Matches(
            np.empty(0, np.int64), np.empty(0, queries.dtype), np.empty(0, np.int64)
        )
        for batch in _split_batches_for_padding(batches):
            top_k = _merge_top_k(
                [top_k, *_top_k_per_tile(query_ids, queries, batch, k)], k
            )
        if len(top_k.rows):
            rows, offsets = np.unique(top_k.rows, return_index=True)
            matches = pa.StructArray.from_arrays(
                [top_k.costs, top_k.ids], ["cost", "vec_id"]
            )
            match_lists = pa.ListArray.from_arrays(
                np.r_[offsets, len(matches)].astype(np.int32), matches
            )
            yield pa.record_batch(
                {"row": rows, "query_id": query_ids[rows], "best": match_lists}
            )

    shard_matches = candidates.mapInArrow(
        search_shard,
        f"row long, query_id long, best array<struct<cost: {element_type}, vec_id: long>>",
    )
    return shard_matches.withColumn("shard", F.spark_partition_id())


def _merge_shard_matches(
    shard_matches: DataFrame, num_shards: int, k: int, fan_in: int
) -> DataFrame:
    """Merge each query's match lists by tree aggregation, then explode them to one row per match."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
    while num_shards > fan_in:
        shard_matches = shard_matches.groupBy(
            "row", "query_id", F.floor(F.col("shard") / fan_in).alias("shard")
        ).agg(top_k)
        num_shards = math.ceil(num_shards / fan_in)
    matches = (
        shard_matches.groupBy("row", "query_id")
        .agg(top_k)
        .select("query_id", F.posexplode("best"))
    )
    rank = F.col("pos") + 1
    score = 0 - F.col("col.cost")
    return matches.select(
        "query_id", rank.alias("rank"), "col.vec_id", score.alias("score")
    )


def _split_batches_for_padding(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches whose matrix would be too large once padded to the longest vector."""
    for batch in batches:
        max_rows = max(
            1,
            _MAX_MATRIX_ELEMENTS
            // batch["embedding"].value_lengths().to_numpy().max(initial=1),
        )
        yield from (
            batch.slice(offset, max_rows) for offset in range(0, len(batch), max_rows)
        )


def _top_k_per_tile(
    query_ids: np.ndarray, queries: np.ndarray, batch: pa.RecordBatch, k: int
) -> Iterator[_Matches]:
    """Yield the top matches per tile, where a tile scores a slice of the queries against this batch."""
    batch = batch.sort_by("vec_id")
    candidate_ids = batch["vec_id"].to_numpy()
    candidates = _to_padded_matrix(batch["embedding"])
    dtype = queries.dtype
    dim = min(queries.shape[1], candidates.shape[1])
    queries, candidates = _cast_to_exact_dtype(queries[:, :dim], candidates[:, :dim])
    tile_rows = max(1, _MAX_MATRIX_ELEMENTS // len(candidate_ids))
    for offset in range(0, len(query_ids), tile_rows):
        costs = -queries[offset : offset + tile_rows] @ candidates.T
        if costs.dtype == object:
            costs = costs.clip(-_MAX_LONG, _MAX_LONG).astype(dtype)
        rows, columns = _lowest_k_indices(
            costs, query_ids[offset : offset + tile_rows, None] == candidate_ids, k
        )
        yield _Matches(
            offset + rows, costs[rows, columns].astype(dtype), candidate_ids[columns]
        )


def _merge_top_k(matches: list[_Matches], k: int) -> _Matches:
    """Merge the matches and return each query's top ``k`` in sorted order."""
    rows, costs, ids = map(np.concatenate, zip(*matches))
    order = np.lexsort((ids, costs, rows))
    top_k_indices = order[_first_k_mask(rows[order], k)]
    return _Matches(rows[top_k_indices], costs[top_k_indices], ids[top_k_indices])


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _cast_to_exact_dtype(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Cast both matrices to doubles for speed, or to Python ints if doubles could round an integer product."""
    doubles = [matrix.astype(np.float64) for matrix in (left, right)]
    dot_product_bound = left.shape[1] * math.prod(
        float(np.abs(matrix).max(initial=0)) for matrix in doubles
    )
    if left.dtype.kind == "i" and dot_product_bound >= _MAX_SAFE_INTEGER:
        return [left.astype(object), right.astype(object)]
    return doubles


def _lowest_k_indices(
    costs: np.ndarray, exclude_mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` lowest costs, sorted by row, cost and column."""
    costs[exclude_mask] = np.inf if costs.dtype.kind == "f" else _MAX_LONG
    kth = min(k, costs.shape[1]) - 1
    rows, columns = np.nonzero(
        (costs <= np.partition(costs, kth, axis=1)[:, [kth]]) & ~exclude_mask
    )
    columns = columns[np.lexsort((costs[rows, columns], rows))]
    top_k_mask = _first_k_mask(rows, k)
    return rows[top_k_mask], columns[top_k_mask]


def _first_k_mask(rows: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting the first ``k`` occurrences of each value in the sorted ``rows``."""
    return np.arange(len(rows)) - np.searchsorted(rows, rows) < k
