"""Fit a separate purchase model for each country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.errors import FitError
from patronage.frames import iter_row_batches, create_small_dataframe, union_all
from patronage.models.fitting import FitRequest, fit_all
from patronage.models.parameters import PurchaseModel
from patronage.models.passes import Sample

_SCHEMA = (
    f"country string, customers bigint, {PurchaseModel.schema()}, objective double"
)
_COUNTRIES_PER_JOB = 256


def fit_by_country(
    summary: DataFrame,
    min_customers: int = 30,
    penalty: float = PurchaseModel.default_penalty,
) -> DataFrame:
    """Return fitted parameters for each country with enough customers in a materialized summary.

    Customers are not repartitioned and all countries share each pass, so a dominant home market
    doesn't cause task skew. Raises :class:`FitError` if a country's fit doesn't converge from any
    starting point.
    """
    eligible_countries = (
        summary.groupBy("country")
        .agg(F.count("*").alias("customers"), F.max("t_weeks").alias("oldest"))
        .filter((F.col("customers") >= min_customers) & (F.col("oldest") > 0))
    )
    return union_all(
        _fit_countries(summary, [row.country for row in batch], penalty)
        for batch in iter_row_batches(eligible_countries, _COUNTRIES_PER_JOB)
    )


def _fit_countries(
    summary: DataFrame, countries: list[str], penalty: float
) -> DataFrame:
    group_id = (
        F.array_position(F.lit(countries).cast("array<string>"), F.col("country")) - 1
    )
    requests = [
        FitRequest(PurchaseModel, penalty, Sample(only=i))
        for i in range(len(countries))
    ]
    rows = []
    for country, fit in zip(
        countries, fit_all(summary.withColumn("group", group_id), requests)
    ):
        if not fit.converged:
            raise FitError(
                f"The fit for {country!r} didn't converge: it stopped at {fit.model}."
            )
        rows.append((country, fit.customers, *fit.model.values(), fit.objective))
    return create_small_dataframe(summary.sparkSession, rows, _SCHEMA)
