"""Quantile (equal-frequency) binning.

Edges are linearly interpolated quantiles, and a value's bin is 1 plus the number of inner edges
strictly below it. Equal values therefore share a bin. Results differ from ``ntile`` even without ties.

No value falls between an edge and its lower interpolation point, so values are compared with that
point instead. This prevents interpolation rounding errors from affecting the result.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import CoincidingEdgesError
from patronage.frames import iter_row_batches, create_small_dataframe, union_all
from patronage.functions.labels import TIERS, tier_name
from patronage.operators.quantiles import (
    Quantile,
    unpivot_to_series,
    evenly_spaced_probabilities,
    compute_quantiles,
    compute_series_quantiles,
)

_GROUPS_PER_JOB = 512


def quantile_bins(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int,
    tie_breakers: Mapping[str, str] | None = None,
    strict: bool = True,
    rank_error: float = 0.0,
) -> dict[str, Column]:
    """Return a 1-based bin number expression for each given column of a materialized DataFrame.

    Edges are inlined as literals, so assigning bins needs no shuffle. A column with a tie-breaker
    is binned by ordinal rank. If there are duplicate edges, including the minimum and maximum,
    ``strict`` raises :class:`CoincidingEdgesError`; otherwise some bins stay empty.
    """
    tie_breakers = tie_breakers or {}
    quantiles = compute_quantiles(
        df, columns, evenly_spaced_probabilities(num_bins), tie_breakers, rank_error
    )
    bin_exprs = {}
    for name in columns:
        edges = quantiles.get(name, [])
        if strict:
            _require_distinct_edges(name, edges)
        bin_exprs[name] = _bin_number(
            name, tie_breakers.get(name), (e.lower for e in edges[1:-1])
        )
    return bin_exprs


def with_bins_by_group(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    num_bins: int,
    tie_breakers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``<column>_bin`` to a materialized DataFrame, with bin edges computed per group.

    Groups can be any size, since a group's rows are never moved to a single partition. Groups are
    processed in bounded batches that share scans. Duplicate edges are allowed, as expected in small groups.
    """
    tie_breakers = tie_breakers or {}
    spark = df.sparkSession
    key_schema = f"group_key {dict(df.dtypes)[group_col]}, first_series int"
    edge_schema = ", ".join(
        f"{c}_edges array<struct<value: double, tie: bigint>>" for c in columns
    )

    def join_group_lookup(rows: list[tuple], schema: str) -> DataFrame:
        lookup_df = F.broadcast(create_small_dataframe(spark, rows, schema))
        return df.join(lookup_df, F.col(group_col).eqNullSafe(F.col("group_key")))

    def with_edges(batch: list) -> DataFrame:
        group_offsets = [
            (row[group_col], index * len(columns)) for index, row in enumerate(batch)
        ]
        values = unpivot_to_series(
            join_group_lookup(group_offsets, key_schema),
            columns,
            tie_breakers,
            ["first_series"],
        )
        values = values.withColumn("series", F.col("first_series") + F.col("series"))
        quantiles = compute_series_quantiles(
            values, evenly_spaced_probabilities(num_bins)[1:-1]
        )
        edges = {
            series: [edge.lower for edge in points]
            for series, points in quantiles.items()
        }
        rows = [
            (key, n, *map(edges.get, range(n, n + len(columns))))
            for key, n in group_offsets
        ]
        return join_group_lookup(rows, f"{key_schema}, {edge_schema}")

    def build_bin_column(name: str) -> Column:
        edges = (F.col(f"{name}_edges")[i] for i in range(num_bins - 1))
        return _bin_number(name, tie_breakers.get(name), edges).alias(f"{name}_bin")

    batches = iter_row_batches(df.select(group_col).distinct(), _GROUPS_PER_JOB)
    return union_all(map(with_edges, batches)).select(
        *df.columns, *map(build_bin_column, columns)
    )


def with_tiers(
    df: DataFrame, column: str, strict: bool = True, rank_error: float = 0.0
) -> DataFrame:
    """Add ``segment``, the tier (D to A) of ``column``, to a materialized DataFrame. Nulls are preserved."""
    bin_exprs = quantile_bins(
        df, [column], len(TIERS), strict=strict, rank_error=rank_error
    )
    return df.withColumn("segment", tier_name(bin_exprs[column]))


def _require_distinct_edges(name: str, edges: list[Quantile]) -> None:
    if any(edge.lower == next_edge.upper for edge, next_edge in pairwise(edges)):
        raise CoincidingEdgesError(
            f"Can't cut {name} into {len(edges) - 1} bins: some of its edges coincide "
            f"({', '.join(f'{edge.value:g}' for edge in edges)})."
        )


def _bin_number(name: str, tie_breaker: str | None, edges: Iterable) -> Column:
    """Return 1 plus the number of edges below a row. Edges are sort keys or structs with the same fields."""
    value, bin_number = F.col(name), F.lit(1)
    for edge in edges:
        is_above = value > edge.value
        if tie_breaker:
            is_above |= (value == edge.value) & (F.col(tie_breaker) > edge.tie)
        bin_number += is_above.cast("int")
    return F.when(value.isNotNull() & ~F.isnan(value), bin_number)
