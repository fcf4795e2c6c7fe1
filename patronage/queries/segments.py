"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import profiling, rfm
from patronage.operators.clustering import cluster_customers
from patronage.plans import segmentation
from patronage.queries.retailer import END_OF_2010, END_OF_WAREHOUSE, ledger_2010, table
from patronage.session import materialize, create_scratch_folder
from patronage.sources.warehouse import build_warehouse_ledger


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paying customer to one of ten marketing segments and export the result."""
    output_dir = create_scratch_folder(spark, "segments")
    return segmentation.export_segments(
        ledger_2010(spark, data_dir), END_OF_2010, output_dir
    )


def rfm_scored_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each customer's metrics with all three scores, the score code and the segment."""
    output_dir = create_scratch_folder(spark, "scores")
    return segmentation.export_scores(
        ledger_2010(spark, data_dir), END_OF_2010, output_dir
    )


def new_customer_campaign_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the IDs of the most recent one-time buyers as a campaign list."""
    output_dir = create_scratch_folder(spark, "campaign")
    return segmentation.export_new_customers(
        ledger_2010(spark, data_dir), END_OF_2010, output_dir
    )


def warehouse_rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger from the warehouse's order tables and segment its customers."""
    table_names = ("lineitem", "orders", "part", "customer", "nation")
    ledger = build_warehouse_ledger(
        *(table(spark, data_dir, name) for name in table_names)
    )
    return rfm.segment_customers(ledger, END_OF_WAREHOUSE)


def rfm_best_and_worst_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with the best (55) or worst (11) score code."""
    return rfm.filter_by_score_codes(
        _materialize_paying_metrics(spark, data_dir), ["55", "11"]
    )


def rfm_score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of recency, frequency or monetary values for each score."""
    return rfm.compute_score_ranges(
        rfm.score_customers(ledger_2010(spark, data_dir), END_OF_2010)
    )


def cant_loose_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lapsed frequent buyers for a win-back campaign."""
    return rfm.members(_compute_segments(spark, data_dir), "cant_loose")


def rfm_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's size and mean recency, frequency and monetary value."""
    return profiling.profile_segments(
        _compute_segments(spark, data_dir), rfm.METRICS, ("mean", "count")
    )


def rfm_metrics_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the RFM metrics across all customers, before scoring."""
    return profiling.describe(_compute_metrics(spark, data_dir), rfm.METRICS)


def first_customers_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the metrics table, ordered by customer ID."""
    return _compute_metrics(spark, data_dir).orderBy("customer_id").limit(5)


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal rank used for frequency scoring, which explains why ties can score differently."""
    return rfm.with_frequency_rank(_materialize_paying_metrics(spark, data_dir))


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top five products by net units, for planning targeted offers."""
    ledger = ledger_2010(spark, data_dir)
    return rfm.get_top_products_by_segment(
        ledger, rfm.segment_customers(ledger, END_OF_2010), 5
    )


def rfm_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers within each country so that markets are scored independently."""
    return rfm.segment_by_country(ledger_2010(spark, data_dir), END_OF_2010)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores using approximate quantiles with a relative rank error of up to 0.1%."""
    ledger = ledger_2010(spark, data_dir)
    return rfm.score_customers(
        ledger, END_OF_2010, strict=False, rank_error=0.001
    ).drop("rfm_score")


def rfm_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into ten clusters by recency, frequency and monetary value."""
    return cluster_customers(_compute_segments(spark, data_dir))


def _compute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_metrics(ledger_2010(spark, data_dir), END_OF_2010)


def _materialize_paying_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(rfm.filter_paying_customers(_compute_metrics(spark, data_dir)))


def _compute_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_customers(ledger_2010(spark, data_dir), END_OF_2010)
