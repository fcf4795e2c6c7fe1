"""Reports on customers scored with either fitted or user-supplied models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.labels import TIERS
from patronage.functions.rows import explode_records
from patronage.models.scoring import PREDICTIONS
from patronage.operators.lifetime import SUMMARY_COLUMNS
from patronage.operators.ranking import get_top_n

REPORT_SCHEMA = (
    "place int, measure string, segment string, customer_id bigint, customers bigint, "
    "mean_value double, sum_value double"
)


def value_reports(scored: DataFrame, top_n: int = 10) -> dict[str, DataFrame]:
    """Return the tier profile and two top-N customer reports, keyed by name, in ``REPORT_SCHEMA``."""
    return {
        "tier_profile": _summarise_tiers(scored),
        "top_buyers": _get_top_customers(scored, "expected_purc_1_week", top_n),
        "top_order_value": _get_top_customers(scored, "expected_average_profit", top_n),
    }


def _summarise_tiers(scored: DataFrame) -> DataFrame:
    """Compute the mean and sum of each input and prediction per tier. The top tier has ``place`` 1."""
    rows = [
        {
            "place": F.array_position(F.lit(list(reversed(TIERS))), F.col("tier")).cast(
                "int"
            ),
            "measure": measure,
            "segment": F.col("tier"),
            "customer_id": F.lit(None).cast("long"),
            "customers": F.count("*"),
            "mean_value": F.avg(measure),
            "sum_value": F.sum(measure).cast("double"),
        }
        for measure in (*SUMMARY_COLUMNS, *PREDICTIONS)
    ]
    tiered = scored.withColumnRenamed("segment", "tier").filter(
        F.col("tier").isNotNull()
    )
    return tiered.groupBy("tier").agg(explode_records(rows)).drop("tier")


def _get_top_customers(scored: DataFrame, measure: str, top_n: int) -> DataFrame:
    value = F.col(measure)
    return get_top_n(
        scored.filter(value.isNotNull()), top_n, [value.desc(), "customer_id"]
    ).select(
        "place",
        F.lit(measure).alias("measure"),
        "segment",
        "customer_id",
        F.lit(1).cast("long").alias("customers"),
        value.alias("mean_value"),
        value.alias("sum_value"),
    )
