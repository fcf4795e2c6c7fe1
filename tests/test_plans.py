"""Scalability tests for physical plans, partition skew and checkpointing."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from patronage import PatronageError
from patronage.operators import historical, rfm
from patronage.operators.customers import aggregate_customer_invoices
from patronage.operators.ranking import with_rank
from patronage.queries import forecasts, ledgers, retailer, segments, trends
from patronage.session import (
    default_settings,
    materialize,
    create_scratch_folder,
    get_shared_folder,
)
from patronage.sources.warehouse import build_warehouse_ledger
from tests.comparing import assert_same_rows
from tests.made_up import EDGE_CASES, write_ledger

UNCOALESCED = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_product_totals_prune_unused_columns(spark, small_dir, plan):
    plan_text = plan(ledgers.top_products_by_units(spark, small_dir))
    assert "ReadSchema: struct<description:string,quantity:double>" in plan_text
    assert "TakeOrderedAndProject" in plan_text


def test_lifetime_summary_pushes_down_filters_and_shuffles_twice(
    spark, small_dir, plan
):
    plan_text = plan(forecasts.lifetime_summary(spark, small_dir))
    pushed_filters = re.search("PushedFilters: .*", plan_text)[0]
    assert (
        "GreaterThan(quantity,0.0)" in pushed_filters
        and "IsNotNull(customer_id)" in pushed_filters
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == 2
    assert not re.search("Python|SortAggregate|Join", plan_text)


def test_rfm_scoring_only_projects_materialized_metrics(spark, small_dir, plan):
    plan_text = plan(
        rfm.score_customers(retailer.ledger_2010(spark, small_dir), date(2010, 12, 11))
    )
    assert not re.search("Exchange|Join|Window|Python|Scan parquet", plan_text)


def test_top_products_are_limited_before_shuffle(spark, small_dir, plan):
    assert re.search(
        "row_number.*5, Partial", plan(segments.segment_top_products(spark, small_dir))
    )


def test_merge_compares_only_overlapping_dates(spark, small_dir, plan):
    plan_text = plan(trends.monthly_kpis(spark, small_dir))
    assert re.search(r"invoice_ts#\d+ >= 2010-12-0\d 00:00:00", plan_text)


def test_hot_customer_key_does_not_skew_partitions(spark):
    lines_df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS customer_id",
        "string(id) AS invoice_id",
        "TIMESTAMP_NTZ '2010-01-01' AS invoice_ts",
        "1D AS quantity",
        "1D AS unit_price",
    )
    with default_settings(spark, UNCOALESCED):
        assert (
            max_partition_fraction(materialize(aggregate_customer_invoices(lines_df)))
            < 0.15
        )
        assert (
            max_partition_fraction(with_rank(lines_df, ["customer_id", "invoice_id"]))
            < 0.2
        )


def test_hot_order_and_part_keys_do_not_skew_warehouse_joins(spark, small_dir):
    lineitem_df = spark.range(40_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 7, id % 1500) AS l_orderkey",
        "if(id % 4 < 2, 5, id % 199) AS l_partkey",
        "1D AS l_quantity",
        "'N' AS l_returnflag",
    )
    dimension_dfs = [
        retailer.table(spark, small_dir, name)
        for name in ("orders", "part", "customer", "nation")
    ]
    with default_settings(
        spark, {**UNCOALESCED, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        ledger_df = materialize(build_warehouse_ledger(lineitem_df, *dimension_dfs))
    assert max_partition_fraction(ledger_df) < 0.3
    assert_same_rows(
        ledger_df.selectExpr("bigint(invoice_id)", "bigint(product_id)"),
        lineitem_df.select("l_orderkey", "l_partkey"),
    )


def test_lost_shuffle_output_does_not_trigger_ledger_rescan(spark, tmp_path):
    path = tmp_path / "ledger.parquet"
    write_ledger(EDGE_CASES, path)
    ranked_df = historical.rank_customers_by_value(
        historical.compute_customer_cltv(spark.read.parquet(str(path)))
    )
    expected = ranked_df.collect()
    write_ledger([], path)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(ranked_df, expected)


def test_correlation_does_not_use_frequency_as_join_key(spark, small_dir, plan):
    assert not re.search(
        r"Left keys.*frequency",
        plan(forecasts.frequency_monetary_correlation(spark, small_dir)),
    )


def test_scratch_and_checkpoint_dirs_use_configured_shared_folder(spark):
    assert create_scratch_folder(spark, "test").startswith(
        f"{get_shared_folder(spark)}/test-"
    )
    assert (
        get_shared_folder(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PatronageError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
