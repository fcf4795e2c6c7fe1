"""Jobs that backfill segmentation snapshots and maintain the segment history table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import rfm
from patronage.operators.history import (
    HISTORY_SCHEMA,
    merge_run_into_history,
    build_segment_history,
    compute_trailing_segments,
)
from patronage.plans.segmentation import get_segment_run_table
from patronage.sinks.run_table import RunTable, sequence_label

_RUNS_PER_JOB = 24


def backfill_segments(
    ledger: DataFrame, dates: Sequence[date], folder: str, rerun: bool = False
) -> DataFrame:
    """Store a segmentation of the trailing year for each date, and return those runs.

    Dates that are already stored are skipped, so an interrupted backfill resumes where it left off.
    With ``rerun`` the given dates are overwritten; other dates are never modified.
    """
    runs = get_segment_run_table(ledger.sparkSession, folder)
    completed_labels = [] if rerun else runs.finished()
    pending_dates = sorted(
        {day for day in dates if day.isoformat() not in completed_labels}
    )
    for offset in range(0, len(pending_dates), _RUNS_PER_JOB):
        batch = pending_dates[offset : offset + _RUNS_PER_JOB]
        runs.write_runs(_to_run_labels(batch), compute_trailing_segments(ledger, batch))
    return _read_dated_runs(runs, _to_run_labels(dates))


def update_history(
    spark: SparkSession, folder: str, rebuild: bool = False
) -> DataFrame:
    """Merge the folder's latest segmentation run into its history table, and return the history.

    The history of the earlier runs is built first, in one pass, unless a previous call already
    stored it. Calling this again without a new run is a no-op. Pass ``rebuild`` after overwriting
    a run that was already merged.
    """
    runs = get_segment_run_table(spark, folder)
    history = RunTable(spark, f"{folder}/history", HISTORY_SCHEMA, "version")
    labels = runs.finished()
    if not labels:
        return history.rows([])
    earlier, latest = labels[:-1], labels[-1]
    stored_versions = [] if rebuild else history.finished()
    old_version = _history_version(earlier)
    new_version = _history_version(labels)
    if new_version not in stored_versions:
        if earlier and old_version not in stored_versions:
            dates = [date.fromisoformat(label) for label in earlier]
            history.write(
                old_version,
                build_segment_history(_read_dated_runs(runs, earlier), dates),
            )
        old_history = history.rows([old_version] if earlier else [])
        history.write(
            new_version,
            merge_run_into_history(
                old_history, runs.rows([latest]), date.fromisoformat(latest)
            ),
        )
    return history.rows([new_version])


def _history_version(labels: Sequence[str]) -> str:
    """Build a version label from the latest run and the run count, so later backfills are detected."""
    return f"{max(labels, default='')}_{sequence_label(len(labels))}"


def _to_run_labels(dates: Sequence[date]) -> list[str]:
    return sorted({day.isoformat() for day in dates})


def _read_dated_runs(runs: RunTable, labels: Sequence[str]) -> DataFrame:
    as_of = F.col("as_of").cast("date")
    return runs.read(labels).select(as_of, "customer_id", *rfm.METRICS, "segment")
