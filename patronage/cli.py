"""Command-line interface with one subcommand per job. ``python -m patronage --help`` lists them."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.commands import build_command_parser, to_cli_flag, run_command
from patronage.errors import PatronageError
from patronage.files import SharedPath
from patronage.functions.dates import monthly_dates
from patronage.models.parameters import Horizon, Penalties, PurchaseModel, ValueModels
from patronage.models.storage import load_models
from patronage.operators.historical import PROFIT_RATE
from patronage.plans import ingestion, segmentation, snapshots, training, valuation
from patronage.plans.refresh import RefreshSettings, run_full_refresh
from patronage.queries import (
    fits,
    forecasts,
    ledgers,
    live,
    loads,
    segments,
    trends,
    values,
)
from patronage.sinks.csv_files import write_csv
from patronage.sources.feed import read_feed, stream_feed
from patronage.sources.ledger import read_ledger
from patronage.sources.workbooks import audit_workbooks, read_workbook_folder
from patronage.streaming import lines, rescoring, totals
from patronage.streaming.job import FeedJob


def segment(spark: SparkSession, ledger: str, as_of: date, output: str) -> None:
    """Export each customer's metrics and marketing segment as CSV."""
    segmentation.export_segments(read_ledger(spark, ledger), as_of, output)


def score(spark: SparkSession, ledger: str, as_of: date, output: str) -> None:
    """Export each customer's metrics, RFM scores, score code and segment as CSV."""
    segmentation.export_scores(read_ledger(spark, ledger), as_of, output)


def new_customers(spark: SparkSession, ledger: str, as_of: date, output: str) -> None:
    """Export the customer ids in the new_customers segment as CSV."""
    segmentation.export_new_customers(read_ledger(spark, ledger), as_of, output)


def segment_changes(
    spark: SparkSession,
    old_ledger: str,
    old_as_of: date,
    ledger: str,
    as_of: date,
    output: str,
) -> None:
    """Export the customers who changed segment, in one CSV folder per new segment."""
    old_df = read_ledger(spark, old_ledger)
    new_df = read_ledger(spark, ledger)
    segmentation.report_segment_changes(old_df, old_as_of, new_df, as_of, output)


def backfill(
    spark: SparkSession,
    ledger: str,
    as_of: date,
    output: str,
    runs: int = 1,
    rerun: bool = False,
) -> None:
    """Backfill monthly segment snapshots, each over its trailing year, and merge them into a history table."""
    ledger_df = read_ledger(spark, ledger)
    snapshots.backfill_segments(ledger_df, monthly_dates(as_of, runs), output, rerun)
    snapshots.update_history(spark, output, rebuild=rerun)


def historical_value(
    spark: SparkSession, ledger: str, output: str, profit_rate: float = PROFIT_RATE
) -> None:
    """Export each customer's historical lifetime value and tier as CSV."""
    valuation.export_historical_value(read_ledger(spark, ledger), output, profit_rate)


def predicted_value(
    spark: SparkSession,
    ledger: str,
    as_of: date,
    output: str,
    months: int = Horizon.months,
    discount_rate: float = Horizon.discount_rate,
    models: str = "",
    purchase_penalty: float = Penalties.purchases,
    spend_penalty: float = Penalties.spend,
) -> None:
    """Export each repeat customer's predicted value and tier. Fits both models unless --models is set."""
    saved_models = _load_saved_models(spark, models) if models else None
    horizon = Horizon(months, discount_rate)
    penalties = Penalties(purchase_penalty, spend_penalty)
    valuation.export_predicted_value(
        read_ledger(spark, ledger), as_of, output, horizon, saved_models, penalties
    )


def value_reports(
    spark: SparkSession,
    ledger: str,
    as_of: date,
    output: str,
    months: int = Horizon.months,
    discount_rate: float = Horizon.discount_rate,
    purchase_penalty: float = Penalties.purchases,
    spend_penalty: float = Penalties.spend,
) -> None:
    """Fit and save both models, and export the tier profile and the top customers as CSV."""
    horizon = Horizon(months, discount_rate)
    penalties = Penalties(purchase_penalty, spend_penalty)
    valuation.publish_fitted_reports(
        read_ledger(spark, ledger), as_of, output, penalties, horizon
    )


def overview(
    spark: SparkSession, ledger: str, as_of: date, models: str, output: str
) -> None:
    """Write one Parquet table of each customer's segment, historical and predicted value."""
    valuation.publish_overview(
        read_ledger(spark, ledger), as_of, _load_saved_models(spark, models), output
    )


def train(
    spark: SparkSession,
    ledger: str,
    as_of: date,
    output: str,
    purchase_penalty: float = Penalties.purchases,
    spend_penalty: float = Penalties.spend,
) -> None:
    """Fit the purchase and spend models and save them for use with --models."""
    penalties = Penalties(purchase_penalty, spend_penalty)
    for fit in training.train_models(
        read_ledger(spark, ledger), as_of, output, penalties=penalties
    ):
        print(fit)


def refit(
    spark: SparkSession,
    ledger: str,
    feed: str,
    as_of: date,
    output: str,
    runs: int = 1,
    rerun: bool = False,
    purchase_penalty: float = Penalties.purchases,
    spend_penalty: float = Penalties.spend,
) -> None:
    """Save monthly versions of both models, each fitted on the invoice lines available as of its date."""
    input_dfs = read_ledger(spark, ledger), read_feed(spark, feed)
    penalties = Penalties(purchase_penalty, spend_penalty)
    training.refit_versions(
        *input_dfs, monthly_dates(as_of, runs), output, rerun, penalties
    ).show()


def refresh(
    spark: SparkSession,
    workbooks: str,
    as_of: date,
    prediction_as_of: date,
    output: str,
    profit_rate: float = PROFIT_RATE,
    months: int = Horizon.months,
    discount_rate: float = Horizon.discount_rate,
    purchase_penalty: float = Penalties.purchases,
    spend_penalty: float = Penalties.spend,
) -> None:
    """Run all three analyses on a folder of workbooks and export the results as CSV."""
    horizon = Horizon(months, discount_rate)
    penalties = Penalties(purchase_penalty, spend_penalty)
    settings = RefreshSettings(
        as_of,
        prediction_as_of,
        profit_rate=profit_rate,
        horizon=horizon,
        penalties=penalties,
    )
    run_full_refresh(read_workbook_folder(spark, workbooks), settings, output).show()


def segment_workbooks(
    spark: SparkSession, workbooks: str, as_of: date, output: str
) -> None:
    """Segment and export the customers from the first sheet of each workbook in a folder."""
    segmentation.export_workbook_segments(
        read_workbook_folder(spark, workbooks), as_of, output
    )


def check_workbooks(spark: SparkSession, workbooks: str, output: str) -> None:
    """Export an audit of workbooks that are unreadable, missing ledger sheets or duplicated."""
    write_csv(audit_workbooks(read_workbook_folder(spark, workbooks)), output)


def load_workbooks(
    spark: SparkSession,
    workbooks: str,
    output: str,
    sheets: Sequence[int | str] | None = None,
) -> None:
    """Load a folder of workbooks into a Parquet ledger, and list what was skipped."""
    ingestion.ingest_workbooks(spark, workbooks, output, sheets).set_aside.show(
        truncate=False
    )


def load_csv(spark: SparkSession, csv: str, output: str) -> None:
    """Load a folder of CSV files into a Parquet ledger, and quarantine malformed records."""
    ingestion.ingest_csv(spark, csv, output).set_aside.groupBy("status").count().show()


def export_ledger(spark: SparkSession, ledger: str, output: str) -> None:
    """Export a ledger as CSV."""
    ingestion.export_ledger(read_ledger(spark, ledger), output)


def merge_sheet(spark: SparkSession, ledger: str, output: str) -> None:
    """Merge a sheet into the stored ledger at --output without duplicating overlapping lines."""
    ingestion.merge_into_ledger(read_ledger(spark, ledger), output)


def net_sales(spark: SparkSession, ledger: str, output: str) -> None:
    """Match cancellations to sales; store the sales net of returns and the unmatched cancellations."""
    ingestion.write_net_sales(read_ledger(spark, ledger), output)


def update_totals(spark: SparkSession, ledger: str, feed: str, output: str) -> None:
    """Update the stored customer totals table from the feed's monthly loads."""
    ingestion.update_customer_totals(
        read_ledger(spark, ledger), read_feed(spark, feed), output
    )


def stream(
    spark: SparkSession,
    job: str,
    feed: str,
    output: str,
    ledger: str = "",
    as_of: date | None = None,
    models: str = "",
    every: str | None = None,
) -> None:
    """Start or resume a streaming job. Without --every, it stops after processing all available data."""
    job_args = {
        "spark": spark,
        "folder": output,
        "as_of": as_of,
        "ledger": read_ledger(spark, ledger) if ledger else None,
        "models": _load_saved_models(spark, models) if models else None,
    }
    required_params = [
        name
        for name in inspect.signature(_FEED_JOBS[job]).parameters
        if name in job_args
    ]
    if missing_flags := [
        to_cli_flag(name) for name in required_params if job_args[name] is None
    ]:
        raise PatronageError(f"The {job} job also needs {' and '.join(missing_flags)}.")
    feed_job = _FEED_JOBS[job](**{name: job_args[name] for name in required_params})
    if every:
        feed_job.start(stream_feed(spark, feed), every).awaitTermination()
    else:
        feed_job.catch_up(stream_feed(spark, feed))


def report(spark: SparkSession, name: str, data: str, output: str = "") -> None:
    """Run a built-in report on a data folder. Prints the first rows unless --output is set."""
    report_df = _REPORTS[name](spark, data)
    if output:
        write_csv(report_df, output)
    else:
        report_df.show()


_COMMANDS = (
    segment,
    score,
    new_customers,
    segment_changes,
    backfill,
    historical_value,
    predicted_value,
    value_reports,
    overview,
    train,
    refit,
    refresh,
    segment_workbooks,
    check_workbooks,
    load_workbooks,
    load_csv,
    export_ledger,
    merge_sheet,
    net_sales,
    update_totals,
    stream,
    report,
)

_FEED_JOBS: dict[str, type[FeedJob]] = {
    "ingest": lines.LedgerIngest,
    "capping": lines.OutlierCapping,
    "invoice-totals": totals.InvoiceTotals,
    "daily-figures": totals.DailyFigures,
    "customer-metrics": totals.CustomerMetrics,
    "winback": totals.WinbackAlerts,
    "segments": rescoring.SegmentRefresh,
    "values": rescoring.ValueRefresh,
}

_REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: func
    for module in (ledgers, segments, values, forecasts, fits, trends, loads, live)
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}

# argparse settings for each command parameter. Parameters without a default become required options.
_OPTIONS = {
    "ledger": {"help": "Parquet file or folder of invoice lines"},
    "old_ledger": {"help": "the ledger of the earlier period"},
    "feed": {"help": "Parquet folder of the live feed"},
    "workbooks": {"help": "folder of xlsx files"},
    "csv": {"help": "folder of CSV files"},
    "data": {"help": "folder with one Parquet table per name"},
    "models": {"help": "folder written by train, or by refit for its newest version"},
    "output": {"help": "folder for the results"},
    "as_of": {"type": date.fromisoformat, "help": "analysis date, as YYYY-MM-DD"},
    "old_as_of": {
        "type": date.fromisoformat,
        "help": "analysis date of the earlier period",
    },
    "prediction_as_of": {
        "type": date.fromisoformat,
        "help": "analysis date of the prediction",
    },
    "profit_rate": {
        "type": float,
        "help": "share of spend that is profit (%(default)s)",
    },
    "months": {"type": int, "help": "months of future value (%(default)s)"},
    "discount_rate": {
        "type": float,
        "help": "monthly discount on future value (%(default)s)",
    },
    "purchase_penalty": {
        "type": float,
        "help": "penalty on the purchase model's parameters (%(default)s)",
    },
    "spend_penalty": {
        "type": float,
        "help": "penalty on the spend model's parameters (%(default)s)",
    },
    "runs": {
        "type": int,
        "help": "number of monthly runs, from --as-of on (%(default)s)",
    },
    "rerun": {
        "action": "store_true",
        "help": "replace the runs that are already stored",
    },
    "sheets": {
        "nargs": "+",
        "type": lambda text: int(text) if text.isdigit() else text,
        "help": "tab positions from 1, or sheet names (all sheets)",
    },
    "job": {"choices": _FEED_JOBS},
    "every": {"help": 'time between batches, such as "5 minutes"'},
    "name": {"choices": _REPORTS, "metavar": "NAME", "help": "one of %(choices)s"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    description = "Customer segmentation and lifetime value on Spark."
    return run_command(
        build_command_parser("patronage", description, _COMMANDS, _OPTIONS), argv
    )


def _load_saved_models(spark: SparkSession, folder: str) -> ValueModels:
    if SharedPath(spark, folder).holds(PurchaseModel.name):
        return load_models(spark, folder)
    return training.load_version(spark, folder)
