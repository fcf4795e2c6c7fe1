"""Jobs that compute historical and predicted customer lifetime value."""

from dataclasses import astuple
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.files import replace_table
from patronage.frames import create_small_dataframe, union_all
from patronage.models.fitting import BOTH_MODELS, fit_models
from patronage.models.parameters import Horizon, Penalties, ValueModels
from patronage.models.prediction import predict_value
from patronage.models.reports import REPORT_SCHEMA, value_reports
from patronage.models.scoring import score_summary
from patronage.models.storage import save_fit
from patronage.operators import historical
from patronage.operators.lifetime import summarize_lifetimes
from patronage.operators.shared import SharedScanAnalyses
from patronage.session import materialize, run_concurrently
from patronage.sinks.csv_files import read_csv, write_csv

_SETTINGS_SCHEMA = "as_of date, purchase_penalty double, spend_penalty double, months int, discount_rate double"


def export_historical_value(
    ledger: DataFrame, output: str, profit_rate: float = historical.PROFIT_RATE
) -> DataFrame:
    """Export each customer's historical value measures and tier."""
    values = historical.historical_value(ledger, profit_rate)
    write_csv(values, output)
    return values


def export_predicted_value(
    ledger: DataFrame,
    as_of: date,
    output: str,
    horizon: Horizon = Horizon(),
    models: ValueModels | None = None,
    penalties: Penalties = Penalties(),
) -> DataFrame:
    """Export each repeat customer's forecasts, value over the ``horizon`` and tier.

    Both models are fitted to the ledger using ``penalties``, unless ``models`` is provided.
    """
    predicted = predict_value(ledger, as_of, horizon, models, penalties=penalties)
    write_csv(predicted, output)
    return predicted


def publish_fitted_reports(
    ledger: DataFrame,
    as_of: date,
    output: str,
    penalties: Penalties = Penalties(),
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Fit both models once, then export and return the tier profile and top customer reports.

    Each report overwrites the CSV folder of the same name. The fitted models and their settings are
    saved to ``<output>/models``. Nothing is written if a fit fails or tier edges are not distinct.
    """
    spark = ledger.sparkSession
    summary = materialize(summarize_lifetimes(ledger, as_of))
    fits = fit_models(summary, BOTH_MODELS, penalties)
    reports = value_reports(
        score_summary(summary, ValueModels(*(fit.model for fit in fits)), horizon)
    )
    settings = create_small_dataframe(
        spark, [(as_of, *astuple(penalties), *astuple(horizon))], _SETTINGS_SCHEMA
    )
    run_concurrently(
        spark,
        partial(replace_table, settings, f"{output}/models/settings", "json"),
        *(partial(save_fit, spark, fit, f"{output}/models") for fit in fits),
        *(
            partial(write_csv, report, f"{output}/{name}")
            for name, report in reports.items()
        ),
    )
    exported = {
        name: read_csv(spark, f"{output}/{name}", REPORT_SCHEMA) for name in reports
    }
    return union_all(
        report.select(F.lit(name).alias("report"), "*")
        for name, report in exported.items()
    )


def publish_overview(
    ledger: DataFrame, as_of: date, models: ValueModels, output: str
) -> DataFrame:
    """Write one Parquet table with each customer's segment, historical value and predicted value.

    Overwrites ``<output>/customer_overview``. If a customer is missing from an analysis, that
    analysis's columns are null.
    """
    analyses = SharedScanAnalyses(ledger, as_of, with_summary=True)
    segments, historical_values, predicted_values = run_concurrently(
        ledger.sparkSession,
        analyses.segments,
        analyses.historical_values,
        lambda: score_summary(analyses.lifetime_summary(), models),
    )
    segments = segments.withColumnRenamed("segment", "rfm_segment")
    historical_values = historical_values.select(
        "customer_id", "cltv", F.col("segment").alias("cltv_tier")
    )
    predicted_values = predicted_values.select(
        "customer_id", "clv", F.col("segment").alias("clv_tier")
    )
    # A left join is enough: every customer with a predicted value also has a historical value.
    values = historical_values.join(predicted_values, "customer_id", "left")
    overview = segments.join(values, "customer_id", "full")
    table_path = f"{output}/customer_overview"
    replace_table(overview, table_path, "parquet")
    return ledger.sparkSession.read.schema(overview.schema).parquet(table_path)
