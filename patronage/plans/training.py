"""Jobs that fit the predictive models and save them for scoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.errors import ModelParameterError
from patronage.frames import create_small_dataframe
from patronage.models.fitting import (
    BOTH_MODELS,
    Fit,
    FitRequest,
    fit_all,
    fit_models,
    require_converged,
)
from patronage.models.parameters import (
    Model,
    Penalties,
    PurchaseModel,
    SpendModel,
    ValueModels,
)
from patronage.models.passes import Sample
from patronage.models.storage import save_fit
from patronage.operators.lifetime import (
    purchase_histories,
    build_point_in_time_summaries,
    summarize_lifetimes,
)
from patronage.session import materialize
from patronage.sinks.run_table import RunTable

_VERSION_SCHEMA = f"customers bigint, {PurchaseModel.schema()}, {SpendModel.schema()}"
_VERSIONS_PER_JOB = 6


def train_models(
    ledger: DataFrame,
    as_of: date,
    folder: str,
    model_types: Sequence[type[Model]] = BOTH_MODELS,
    penalties: Penalties = Penalties(),
) -> Sequence[Fit]:
    """Fit models to a ledger's repeat customers and save them. Nothing is saved if any fit fails."""
    summarize = summarize_lifetimes if SpendModel in model_types else purchase_histories
    fits = fit_models(materialize(summarize(ledger, as_of)), model_types, penalties)
    for fit in fits:
        save_fit(ledger.sparkSession, fit, folder)
    return fits


def refit_versions(
    ledger: DataFrame,
    feed: DataFrame,
    dates: Sequence[date],
    folder: str,
    rerun: bool = False,
    penalties: Penalties = Penalties(),
) -> DataFrame:
    """Fit and store both models for each date, using the ledger and the feed lines posted by then.

    Dates that are already stored are skipped, so an interrupted job can resume. With ``rerun`` the
    given dates are overwritten; other versions are never modified. Returns the versions for ``dates``.
    """
    spark = ledger.sparkSession
    versions = _get_version_table(spark, folder)
    completed_labels = [] if rerun else versions.finished()
    pending_dates = sorted(
        {day for day in dates if day.isoformat() not in completed_labels}
    )
    for offset in range(0, len(pending_dates), _VERSIONS_PER_JOB):
        batch = pending_dates[offset : offset + _VERSIONS_PER_JOB]
        rows = _fit_versions(
            build_point_in_time_summaries(ledger, feed, batch), batch, penalties
        )
        new_versions = create_small_dataframe(
            spark, rows, f"as_of date, {_VERSION_SCHEMA}"
        )
        versions.write_runs([day.isoformat() for day in batch], new_versions)
    stored = versions.read(sorted({day.isoformat() for day in dates}))
    return stored.select(F.col("as_of").cast("date"), *stored.drop("as_of").columns)


def load_version(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> ValueModels:
    """Load the models that :func:`refit_versions` stored for ``as_of``, or the latest version by default."""
    versions = _get_version_table(spark, folder)
    labels = [
        label
        for label in versions.finished()
        if as_of is None or label == as_of.isoformat()
    ]
    if not labels:
        raise ModelParameterError(
            f"{folder} holds no models for {as_of or 'any date'}."
        )
    parameters = versions.rows(labels[-1:]).first().asDict()
    return ValueModels(
        *(model_type.from_mapping(parameters) for model_type in BOTH_MODELS)
    )


def _get_version_table(spark: SparkSession, folder: str) -> RunTable:
    return RunTable(spark, folder, _VERSION_SCHEMA, "as_of")


def _fit_versions(
    summaries: DataFrame, dates: Sequence[date], penalties: Penalties
) -> list[tuple]:
    group = F.array_position(F.lit(list(dates)), F.col("as_of")) - 1
    requests = [
        FitRequest(model_type, penalties.of(model_type), Sample(only=group_index))
        for group_index in range(len(dates))
        for model_type in BOTH_MODELS
    ]
    fits = require_converged(
        fit_all(materialize(summaries.withColumn("group", group)), requests)
    )
    return [
        (
            day,
            purchase_fit.customers,
            *purchase_fit.model.values(),
            *spend_fit.model.values(),
        )
        for day, purchase_fit, spend_fit in zip(dates, fits[::2], fits[1::2])
    ]
