"""The full refresh job: read uploaded workbooks, run all three analyses and export them as CSV."""

import hashlib
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.frames import union_all
from patronage.models.parameters import Horizon, Penalties
from patronage.models.prediction import predict_value
from patronage.models.scoring import PREDICTIONS
from patronage.operators import historical, rfm
from patronage.operators.lifetime import SUMMARY_COLUMNS
from patronage.session import materialize, run_concurrently
from patronage.sinks.exports import ExportFolder
from patronage.sources.workbooks import (
    FIRST_SHEET,
    extract_ledger_lines,
    scan_workbooks,
    skipped_inputs,
)


@dataclass(frozen=True)
class RefreshSettings:
    """Analysis dates, input sheets and valuation parameters for a refresh."""

    segmentation_date: date
    prediction_date: date
    historical_sheet: str = "Year 2009-2010"
    prediction_sheet: str = "Year 2010-2011"
    profit_rate: float = historical.PROFIT_RATE
    horizon: Horizon = Horizon()
    penalties: Penalties = Penalties()


def run_full_refresh(
    workbooks: DataFrame, settings: RefreshSettings, output: str
) -> DataFrame:
    """Run all analyses and return the customer count and total value of each segment and tier.

    Each export records a fingerprint of its workbooks and settings, so a restarted run builds only
    the missing exports, while new uploads invalidate all of them. A failed analysis doesn't block
    the others. The summary is computed from the exported files.
    """
    spark = workbooks.sparkSession
    exports = ExportFolder(spark, output, _fingerprint_inputs(workbooks, settings))
    exports_by_step = {
        _report_skipped_inputs: ["skipped_inputs"],
        _refresh_segments: ["rfm_scores", "rfm_segments", "new_customers"],
        _refresh_historical_value: ["historical_value"],
        _refresh_predicted_value: ["predicted_value"],
    }
    if pending := [
        step
        for step, names in exports_by_step.items()
        if not exports.is_current(*names)
    ]:
        sheets = [FIRST_SHEET, settings.historical_sheet, settings.prediction_sheet]
        scan = materialize(scan_workbooks(workbooks, sheets))
        run_concurrently(
            spark, *(partial(step, scan, settings, exports) for step in pending)
        )

    values = [
        _read_exported_values(exports, "rfm", "rfm_segments", rfm.METRICS),
        _read_exported_values(
            exports, "historical", "historical_value", historical.MEASURES
        ),
        _read_exported_values(
            exports, "predicted", "predicted_value", (*SUMMARY_COLUMNS, *PREDICTIONS)
        ),
    ]
    return (
        union_all(values)
        .filter(F.col("segment").isNotNull())
        .groupBy("analysis", "segment")
        .agg(F.count("*").alias("customers"), F.sum("value").alias("total_value"))
    )


def _report_skipped_inputs(
    scan: DataFrame, settings: RefreshSettings, exports: ExportFolder
) -> None:
    exports.publish("skipped_inputs", skipped_inputs(scan))


def _refresh_segments(
    scan: DataFrame, settings: RefreshSettings, exports: ExportFolder
) -> None:
    ledger = extract_ledger_lines(scan).filter(F.col("sheet_no") == FIRST_SHEET)
    scored = rfm.score_customers(ledger, settings.segmentation_date)
    exports.publish("rfm_scores", scored)
    exports.publish(
        "rfm_segments", scored.select("customer_id", *rfm.METRICS, "segment")
    )
    exports.publish("new_customers", rfm.get_new_customer_ids(scored))


def _refresh_historical_value(
    scan: DataFrame, settings: RefreshSettings, exports: ExportFolder
) -> None:
    ledger = extract_ledger_lines(scan).filter(
        F.col("sheet_name") == settings.historical_sheet
    )
    exports.publish(
        "historical_value", historical.historical_value(ledger, settings.profit_rate)
    )


def _refresh_predicted_value(
    scan: DataFrame, settings: RefreshSettings, exports: ExportFolder
) -> None:
    ledger = extract_ledger_lines(scan).filter(
        F.col("sheet_name") == settings.prediction_sheet
    )
    predicted = predict_value(
        ledger, settings.prediction_date, settings.horizon, penalties=settings.penalties
    )
    exports.publish("predicted_value", predicted)


def _fingerprint_inputs(workbooks: DataFrame, settings: RefreshSettings) -> str:
    """Return a short hash of the settings and workbooks that is independent of workbook order."""
    file_hash = F.xxhash64("workbook_id", "file_name", "xlsx_bytes")
    checksum = tuple(workbooks.agg(F.count("*"), F.bit_xor(file_hash)).first())
    return hashlib.sha256(repr((checksum, settings)).encode()).hexdigest()[:16]


def _read_exported_values(
    exports: ExportFolder, analysis: str, name: str, measures: tuple[str, ...]
) -> DataFrame:
    """Read each customer's segment and value from an export, using the last measure as the value."""
    schema = ", ".join(
        ["customer_id bigint", *(f"{m} double" for m in measures), "segment string"]
    )
    value = F.col(measures[-1]).alias("value")
    return exports.read(name, schema).select(
        F.lit(analysis).alias("analysis"), "segment", value
    )
