"""Exact quantiles without sorting the data or moving it to a single partition.

Spark's ``percentile`` merges every distinct value in a single task. This module uses iterative
histogram refinement instead. The first pass counts the values in narrow logarithmic cells (bins),
and cumulative counts identify the cells containing the target positions. Each later pass splits only
those cells, until the position is at a known cell boundary or in a cell of equal values.

Each pass is one aggregation with map-side combining, so repeated values add no shuffle cost, and only
the few cells around the target positions are collected. Integers usually take one pass, ten
million distinct amounts two, and a hundred billion three.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.frames import create_small_dataframe
from patronage.functions.amounts import is_finite
from patronage.session import materialize

_CELLS_PER_LOG_UNIT = 512
_CELLS_PER_SPLIT = 16_384
# A cell with at most this many rows is split into its individual keys.
_FINAL_SPLIT_MAX_ROWS = 65_536


class SortKey(NamedTuple):
    """A row's sort key: its value, then an integer tie-breaker."""

    value: float
    tie: int


class Quantile(NamedTuple):
    """A quantile of ``rows`` sorted rows, linearly interpolated by ``fraction`` between adjacent rows."""

    lower: SortKey
    upper: SortKey
    fraction: float
    rows: int

    @property
    def value(self) -> float:
        return self.lower.value + (self.upper.value - self.lower.value) * self.fraction


class _HistogramCell(NamedTuple):
    """A contiguous range of a series' sorted rows, with the bounds of their values and tie-breakers."""

    series: int
    series_rows: int
    start: int
    cell_rows: int
    low: float
    high: float
    low_tie: int
    high_tie: int

    def holds(self, position: int) -> bool:
        return self.start <= position < self.start + self.cell_rows

    def key_at(self, position: int, rank_error: float) -> SortKey | None:
        """Return the key at ``position``, within ``rank_error``, or None if the bounds don't determine it."""
        if self.low != self.high and self.low_tie != self.high_tie:
            return None
        first = SortKey(self.low, self.low_tie)
        last = SortKey(self.high, self.high_tie)
        distance, nearest = min(
            (position - self.start, first),
            (self.start + self.cell_rows - 1 - position, last),
        )
        return (
            nearest
            if first == last or distance <= rank_error * self.series_rows
            else None
        )


_CELL_SCHEMA = (
    "series int, series_rows bigint, start bigint, cell_rows bigint, "
    "low double, high double, low_tie bigint, high_tie bigint"
)

# Cell index that is monotonic in the value. No positive double has a logarithm below -745.
_LOG_CELL_SQL = f"""
    CASE WHEN value = 0 THEN 0
    ELSE floor(signum(value) * (ln(abs(value)) + 746) * {_CELLS_PER_LOG_UNIT}) END"""

# Cell index within a parent cell: by value if its values differ, otherwise by tie-breaker.
_SPLIT_COUNT_SQL = (
    f"if(cell_rows <= {_FINAL_SPLIT_MAX_ROWS}, {2**62}, {_CELLS_PER_SPLIT})"
)
_LINEAR_CELL_SQL = f"""
    CASE WHEN low < high THEN floor((value - low) / (high - low) * {_SPLIT_COUNT_SQL})
    ELSE tie div greatest(1, high_tie div {_SPLIT_COUNT_SQL} - low_tie div {_SPLIT_COUNT_SQL}) END"""

# One pass: count the values per cell, derive each cell's start from the cumulative count within its
# parent, and keep the cells at or adjacent to a target position.
_HISTOGRAM_PASS_SQL = """
    WITH counted AS (
        SELECT series, series_rows, start, {cell} AS cell, sum(weight) AS cell_rows,
            min(value) AS low, max(value) AS high, min(tie) AS low_tie, max(tie) AS high_tie
        FROM {{values}} GROUP BY ALL
    ), placed AS (
        SELECT series, coalesce(series_rows, sum(cell_rows) OVER siblings) AS series_rows,
            start - cell_rows + sum(cell_rows) OVER so_far AS start,
            cell_rows, low, high, low_tie, high_tie
        FROM counted
        WINDOW so_far AS (PARTITION BY series, start ORDER BY cell ROWS UNBOUNDED PRECEDING),
            siblings AS (PARTITION BY series, start ORDER BY cell
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    )
    SELECT * FROM placed WHERE {near}"""


def evenly_spaced_probabilities(num_intervals: int) -> list[Fraction]:
    """Return ``num_intervals + 1`` evenly spaced probabilities from 0 to 1 inclusive."""
    return [Fraction(i, num_intervals) for i in range(num_intervals + 1)]


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Fraction],
    tie_breakers: Mapping[str, str] | None = None,
    rank_error: float = 0.0,
) -> dict[str, list[Quantile]]:
    """Compute each column's quantiles, at position ``(n - 1) * probability`` of its finite values.

    ``df`` is read once per pass, so it should be materialized. ``tie_breakers`` optionally maps a column
    to an integer column that orders its equal values. ``rank_error`` allows a position to be off by
    that fraction of the rows, which saves passes. Columns without finite values are omitted.
    """
    quantiles_by_series = compute_series_quantiles(
        unpivot_to_series(df, columns, tie_breakers), probabilities, rank_error
    )
    return {
        columns[series]: quantiles for series, quantiles in quantiles_by_series.items()
    }


def unpivot_to_series(
    df: DataFrame,
    columns: Sequence[str],
    tie_breakers: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot the columns' finite values into rows of ``series`` (the column index), ``value, tie, weight``."""
    tie_columns = {name: f"`{tie}`" for name, tie in (tie_breakers or {}).items()}
    structs_sql = ", ".join(
        f"struct({series} AS series, double(`{name}`) AS value, bigint({tie_columns.get(name, 0)}) AS tie)"
        for series, name in enumerate(columns)
    )
    return df.selectExpr(*keep, f"inline(array({structs_sql}))", "1 AS weight").filter(
        is_finite("value")
    )


def compute_value_counts(
    df: DataFrame, columns: Sequence[str], *group_columns: str
) -> DataFrame:
    """Materialize one weighted row per distinct value, in the format of :func:`unpivot_to_series`.

    Quantities and prices have low cardinality, so one scan of the ledger produces a small table for
    all later passes.
    """
    grouped = unpivot_to_series(df, columns, keep=group_columns).groupBy(
        *group_columns, "series", "value", "tie"
    )
    return materialize(grouped.agg(F.sum("weight").alias("weight")))


def compute_series_quantiles(
    values: DataFrame, probabilities: Sequence[Fraction], rank_error: float = 0.0
) -> dict[int, list[Quantile]]:
    """Compute the quantiles of each series from rows in the format of :func:`unpivot_to_series`.

    A few cells per series and probability are collected and broadcast, so callers must limit the series count.
    """
    initial_values = values.selectExpr("*", "0 AS start", "bigint(NULL) AS series_rows")
    cells = _collect_candidate_cells(initial_values, _LOG_CELL_SQL, probabilities)
    row_counts = {cell.series: cell.series_rows for cell in cells}
    targets = {
        series: [(row_count - 1) * p for p in probabilities]
        for series, row_count in row_counts.items()
    }
    keys_by_series = defaultdict(dict)
    while cells:
        unresolved_cells = set()
        for cell in cells:
            target_positions = {
                round_fn(t)
                for t in targets[cell.series]
                for round_fn in (math.floor, math.ceil)
            }
            for position in filter(cell.holds, target_positions):
                if key := cell.key_at(position, rank_error):
                    keys_by_series[cell.series][position] = key
                else:
                    unresolved_cells.add(cell)
        cells = (
            _collect_candidate_cells(
                _filter_to_cells(values, unresolved_cells),
                _LINEAR_CELL_SQL,
                probabilities,
            )
            if unresolved_cells
            else []
        )
    return {
        series: [
            Quantile(
                keys[math.floor(t)],
                keys[math.ceil(t)],
                float(t % 1),
                row_counts[series],
            )
            for t in targets[series]
        ]
        for series, keys in keys_by_series.items()
    }


def _filter_to_cells(values: DataFrame, cells: set[_HistogramCell]) -> DataFrame:
    bounds = F.broadcast(
        create_small_dataframe(values.sparkSession, cells, _CELL_SCHEMA)
    )
    in_bounds_sql = "value BETWEEN low AND high AND tie BETWEEN low_tie AND high_tie"
    return values.join(bounds, "series").filter(in_bounds_sql)


def _collect_candidate_cells(
    values: DataFrame, cell_sql: str, probabilities: Sequence[Fraction]
) -> list[_HistogramCell]:
    near_target_sql = " OR ".join(
        f"(series_rows - 1) * {float(p)!r}D BETWEEN start - 1 AND start + cell_rows"
        for p in probabilities
    )
    cells = values.sparkSession.sql(
        _HISTOGRAM_PASS_SQL.format(cell=cell_sql, near=near_target_sql), values=values
    )
    return [_HistogramCell(*row) for row in cells.collect()]
