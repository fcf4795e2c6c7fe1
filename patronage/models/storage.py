"""Save fitted models as small JSON tables and load them for scoring."""

from pyspark.sql import DataFrame, SparkSession

from patronage.errors import ModelParameterError
from patronage.files import SharedPath, replace_table
from patronage.frames import create_small_dataframe
from patronage.models.fitting import Fit
from patronage.models.parameters import Model, PurchaseModel, SpendModel, ValueModels

_REPORT_SCHEMA = "objective double, customers bigint, iterations int, converged boolean"


def fit_to_dataframe(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return a single row with the fitted parameters, objective value and fit diagnostics."""
    row = (
        *fit.model.values(),
        fit.objective,
        fit.customers,
        fit.iterations,
        fit.converged,
    )
    return create_small_dataframe(
        spark, [row], f"{fit.model.schema()}, {_REPORT_SCHEMA}"
    )


def save_fit(spark: SparkSession, fit: Fit, folder: str) -> None:
    """Save a fit under its model's name, overwriting any previous fit of that model."""
    replace_table(fit_to_dataframe(spark, fit), f"{folder}/{fit.model.name}", "json")


def load_model(spark: SparkSession, model_cls: type[Model], folder: str) -> Model:
    """Load a saved model. Missing or invalid parameters raise :class:`ModelParameterError`."""
    if not SharedPath(spark, folder).holds(model_cls.name):
        raise ModelParameterError(
            f"There is no saved {model_cls.name} model in {folder}."
        )
    rows = spark.read.json(f"{folder}/{model_cls.name}", model_cls.schema()).take(2)
    if len(rows) != 1:
        raise ModelParameterError(
            f"{folder}/{model_cls.name} must hold exactly one parameter set."
        )
    return model_cls.from_mapping(rows[0].asDict())


def load_models(spark: SparkSession, folder: str) -> ValueModels:
    """Load the purchase and spend models saved in ``folder``."""
    return ValueModels(
        *(
            load_model(spark, model_cls, folder)
            for model_cls in (PurchaseModel, SpendModel)
        )
    )
