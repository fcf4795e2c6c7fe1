"""Compare manually specified parameter sets on the same customers.

The candidates table has ``model_id``, ``model_name`` and the parameters of both models. A candidate
with missing or invalid parameters is reported with nulls instead of raising an error.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from patronage.errors import ModelParameterError
from patronage.frames import iter_row_batches, create_small_dataframe, union_all
from patronage.models.parameters import Horizon, Model, PurchaseModel, SpendModel
from patronage.models.passes import Sample, Trial, forecast_sums, likelihood_sums

_MODEL_TYPES = (PurchaseModel, SpendModel)
_CANDIDATES_PER_JOB = 256


def candidate_likelihoods(summary: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each candidate's mean log-likelihood per model on a materialized lifetime summary."""
    spark = summary.sparkSession

    def evaluate_batch(batch: list[Row]) -> DataFrame:
        models = [(row.model_id, m) for row in batch for m in _build_valid_models(row)]
        trials = [Trial(model.name, Sample(), model.values()) for _, model in models]
        trial_lookup = [
            (index, model_id, model.name)
            for index, (model_id, model) in enumerate(models)
        ]
        return likelihood_sums(summary, trials, derivatives=False).join(
            create_small_dataframe(
                spark, trial_lookup, "number bigint, model_id bigint, kind string"
            ),
            "number",
        )

    mean_loglik = F.try_divide("loglik", "customers")
    score_columns = {
        f"{kind.name}_mean_loglik": F.max(
            F.when(F.col("kind") == kind.name, mean_loglik)
        )
        for kind in _MODEL_TYPES
    }
    scores = (
        _evaluate_in_batches(candidates, evaluate_batch)
        .groupBy("model_id")
        .agg(*(column.alias(name) for name, column in score_columns.items()))
    )
    customer_count = F.lit(summary.count()).cast("long").alias("customers")
    return candidates.join(scores, "model_id", "left").select(
        "model_id", "model_name", customer_count, *score_columns
    )


def candidate_forecasts(
    summary: DataFrame,
    candidates: DataFrame,
    purchase_weeks: float = 12,
    horizon: Horizon = Horizon(),
) -> DataFrame:
    """Forecast total purchases and total discounted value for each valid candidate."""
    spark = summary.sparkSession

    def evaluate_batch(batch: list[Row]) -> DataFrame:
        models_by_id = {row.model_id: _build_valid_models(row) for row in batch}
        valid_pairs = {
            model_id: pair
            for model_id, pair in models_by_id.items()
            if len(pair) == len(_MODEL_TYPES)
        }
        parameter_sets = [
            purchases.values() + spend.values()
            for purchases, spend in valid_pairs.values()
        ]
        id_lookup = create_small_dataframe(
            spark, enumerate(valid_pairs), "number bigint, model_id bigint"
        )
        sums = forecast_sums(summary, parameter_sets, purchase_weeks, horizon.weights())
        totals = {
            name: F.coalesce(name, F.lit(0.0))
            for name in ("total_purchases", "total_clv")
        }
        return id_lookup.join(sums, "number", "left").withColumns(totals)

    return candidates.join(
        _evaluate_in_batches(candidates, evaluate_batch), "model_id", "left"
    ).select(
        "model_id",
        F.col("number").isNotNull().alias("usable"),
        "total_purchases",
        "total_clv",
    )


def _evaluate_in_batches(
    candidates: DataFrame, evaluate_batch: Callable[[list[Row]], DataFrame]
) -> DataFrame:
    return union_all(
        map(evaluate_batch, iter_row_batches(candidates, _CANDIDATES_PER_JOB))
    )


def _build_valid_models(candidate: Row) -> list[Model]:
    models = []
    for kind in _MODEL_TYPES:
        try:
            models.append(kind.from_mapping(candidate.asDict()))
        except ModelParameterError:
            continue
    return models
