"""Compare segments and tiers across periods and with each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.labels import NO_LABEL, tier_number

SUBTOTAL = "all"


def segment_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the customers whose segment changed between two runs, including those in only one run."""
    changed = _join_period_segments(old_df, new_df).filter(
        F.col("old_segment") != F.col("new_segment")
    )
    return changed.select(
        "customer_id", "old_segment", "new_segment", "old_monetary", "new_monetary"
    )


def compute_segment_transitions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the customer count for each segment transition and its share of the old segment."""
    transitions = (
        _join_period_segments(old_df, new_df)
        .groupBy("old_segment", "new_segment")
        .agg(F.count("*").alias("customers"))
    )
    old_segment_total = F.sum("customers").over(Window.partitionBy("old_segment"))
    return transitions.withColumn("share", F.col("customers") / old_segment_total)


def compute_tier_migration(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each customer's historical value and tier in two periods, and the direction of change."""
    tier_delta = tier_number(F.col("new_segment")) - tier_number(F.col("old_segment"))
    movement = (
        F.when(F.col("old_total_transaction").isNull(), "entered")
        .when(F.col("new_total_transaction").isNull(), "left")
        .when(tier_delta > 0, "up")
        .when(tier_delta < 0, "down")
        .when(tier_delta == 0, "same")
    )
    return (
        _join_periods(old_df, new_df, "total_transaction", "cltv", "segment")
        .withColumn("movement", movement)
        .drop("old_total_transaction", "new_total_transaction")
    )


def crosstab_segments_by_tier(segments: DataFrame, cltv_df: DataFrame) -> DataFrame:
    """Aggregate customer counts and historical value by segment and tier, with subtotals and a grand total."""
    dimensions = ["rfm_segment", "value_tier"]
    customers = segments.select(
        "customer_id", F.col("segment").alias("rfm_segment")
    ).join(
        cltv_df.select("customer_id", F.col("segment").alias("value_tier"), "cltv"),
        "customer_id",
        "full",
    )
    return (
        customers.fillna({"rfm_segment": NO_LABEL, "value_tier": NO_LABEL, "cltv": 0.0})
        .cube(*dimensions)
        .agg(F.count("*").alias("customers"), F.sum("cltv").alias("total_cltv"))
        .fillna(SUBTOTAL, dimensions)
    )


def _join_period_segments(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return _join_periods(old_df, new_df, "segment", "monetary").fillna(
        NO_LABEL, ["old_segment", "new_segment"]
    )


def _join_periods(old_df: DataFrame, new_df: DataFrame, *columns: str) -> DataFrame:
    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "customer_id", *(F.col(c).alias(f"{prefix}_{c}") for c in columns)
        )

    return prefix_columns(old_df, "old").join(
        prefix_columns(new_df, "new"), "customer_id", "full"
    )
