"""Evaluate many parameter sets in a single pass over a lifetime summary.

The parameter sets are serialised in the task closure, so callers must limit their number. Each task
reduces its partition to one row of partial sums per set, and Spark aggregates those, so customer
rows are never shuffled or collected.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.models.likelihood import (
    CustomerBlock,
    purchase_likelihood,
    spend_likelihood,
)
from patronage.models.purchase_curve import purchases_if_active
from patronage.operators.lifetime import SUMMARY_COLUMNS
from patronage.session import ship_to_executors

ship_to_executors(__name__)

Columns = dict[str, np.ndarray]

_BLOCK_ROWS = 30_000
_LIKELIHOODS = {"bgnbd": purchase_likelihood, "gamma_gamma": spend_likelihood}
# Enough columns for the gradient and Hessian of a model with up to four parameters.
_DERIVATIVES = [f"derivative_{i}" for i in range(4 + 4 * 4)]
# The Poisson(1) CDF, used to draw how many times a customer appears in a bootstrap resample.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))


class Sample(NamedTuple):
    """The subset of customers that a model is evaluated on. Defaults to all customers.

    ``only`` and ``without`` filter on the summary's integer ``group`` column. ``resample`` is the
    seed of a bootstrap resample. Its weights are derived from ``customer_id``, so they are
    deterministic across passes and task retries.
    """

    only: int | None = None
    without: int | None = None
    resample: int | None = None

    def includes(self, group):
        """Return whether a group is in the sample, element-wise for an array of groups."""
        mask = True if self.only is None else group == self.only
        return mask if self.without is None else mask & (group != self.without)

    def weights(self, columns: Columns) -> np.ndarray:
        weight = np.ones(len(columns["frequency"])) * self.includes(
            columns.get("group")
        )
        if self.resample is not None:
            weight *= np.searchsorted(
                _POISSON_CDF, _hash_to_uniform(columns["customer_id"], self.resample)
            )
        return weight


class Trial(NamedTuple):
    """A model's parameter set and the sample to evaluate it on."""

    model_name: str
    sample: Sample
    parameters: tuple[float, ...]


def likelihood_sums(
    summary: DataFrame, trials: Sequence[Trial], derivatives: bool = True
) -> DataFrame:
    """Return ``customers``, ``loglik`` and the derivatives per trial, with its index as ``number``.

    The derivative columns hold the gradient, then the Hessian in row-major order. The spend model
    excludes customers with zero frequency. Derivatives overflow long before the log-likelihood
    does, so disable ``derivatives`` to evaluate extreme parameters.
    """
    trials_by_sample = defaultdict(list)
    for index, trial in enumerate(trials):
        trials_by_sample[trial.sample].append((index, trial))

    def accumulate_block(columns: Columns, sums: np.ndarray) -> None:
        for sample, indexed_trials in trials_by_sample.items():
            weight = sample.weights(columns)
            if not weight.any():
                continue
            all_customers = buyers = CustomerBlock(columns, weight)
            if not all_customers.frequency.all():
                buyers = CustomerBlock(columns, weight * (columns["frequency"] > 0))
            for index, trial in indexed_trials:
                likelihood_fn = _LIKELIHOODS[trial.model_name]
                block = buyers if likelihood_fn is spend_likelihood else all_customers
                loglik, gradient, hessian = likelihood_fn(
                    trial.parameters, block, derivatives
                )
                row = [block.weight.sum(), loglik, *gradient, *hessian.ravel()]
                sums[index, : len(row)] += row

    input_columns = [
        name for name in summary.columns if name in (*SUMMARY_COLUMNS, "group")
    ]
    if any(trial.sample.resample is not None for trial in trials):
        input_columns.append("customer_id")
    output_columns = ["customers", "loglik", *(_DERIVATIVES if derivatives else [])]
    return _sum_over_blocks(
        summary.select(*input_columns), accumulate_block, len(trials), output_columns
    )


def forecast_sums(
    summary: DataFrame,
    parameter_sets: Sequence[Sequence[float]],
    purchase_weeks: float,
    value_weights: Mapping[float, float],
) -> DataFrame:
    """Return ``total_purchases`` and ``total_clv`` per parameter set, with its index as ``number``.

    Each set is (r, alpha, a, b, p, q, v). CLV is linear in spend, so customers with the same
    purchase history are pre-aggregated. Histories have daily granularity, so their cardinality
    levels off as the number of customers grows.
    """
    weeks = [purchase_weeks, *value_weights]
    discounts = np.array(list(value_weights.values()))

    def accumulate_block(columns: Columns, sums: np.ndarray) -> None:
        x = columns["frequency"]
        recency = columns["recency"]
        age = columns["t_weeks"]
        customer_counts = columns["customers"]
        spend = x * columns["monetary"]
        for index, (r, alpha, a, b, p, q, v) in enumerate(parameter_sets):
            log_odds = np.log(a / (b + np.maximum(x - 1, 0)))
            log_odds += (r + x) * np.log1p((age - recency) / (alpha + recency))
            alive_prob = np.where(x > 0, np.exp(-np.logaddexp(0, log_odds)), 1)
            purchases = (
                purchases_if_active((r, alpha, a, b), x, age, weeks) * alive_prob
            )
            divisor = p * x + q - 1
            order_values = (
                p
                * (v * customer_counts + spend)
                / np.where(divisor > 0, divisor, np.inf)
            )
            sums[index] += (
                purchases[0] @ customer_counts,
                discounts @ purchases[1:] @ order_values,
            )

    histories = summary.groupBy("frequency", "t_weeks", "recency").agg(
        F.count("*").alias("customers"), F.sum("monetary").alias("monetary")
    )
    # Co-locate histories with the same frequency and age, which share the expensive part of the forecast.
    num_partitions = summary.sparkSession.sparkContext.defaultParallelism
    histories = histories.repartition(num_partitions, "frequency", "t_weeks")
    output_columns = ["total_purchases", "total_clv"]
    return _sum_over_blocks(
        histories, accumulate_block, len(parameter_sets), output_columns
    )


def _sum_over_blocks(
    df: DataFrame,
    accumulate_block: Callable[[Columns, np.ndarray], None],
    num_rows: int,
    output_columns: Sequence[str],
) -> DataFrame:
    """Reduce each partition to a small matrix with ``accumulate_block``, then sum the matrices."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_rows, len(output_columns)))
        for columns in _coalesce_batches(batches):
            accumulate_block(columns, sums)
        yield pa.record_batch(
            [np.arange(num_rows), *sums.T], ["number", *output_columns]
        )

    schema = ", ".join(
        ["number bigint", *(f"{name} double" for name in output_columns)]
    )
    totals = (
        df.mapInArrow(reduce_partition, schema).groupBy("number").sum(*output_columns)
    )
    return totals.toDF("number", *output_columns)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Concatenate Arrow batches into blocks large enough to amortise NumPy's per-call overhead."""
    for batch in batches:
        buffer = [batch]
        while (
            sum(map(len, buffer)) < _BLOCK_ROWS
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
        block = pa.Table.from_batches(buffer)
        yield {name: block[name].to_numpy() for name in block.column_names}


def _hash_to_uniform(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash each ID to a uniform value in [0, 1) with the SplitMix64 mixer, independently per seed."""
    bits = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits += np.random.SeedSequence(seed).generate_state(1, np.uint64)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (bits >> np.uint64(11)) * 2.0**-53
