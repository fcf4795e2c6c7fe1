"""Tests for cancellation matching against a pure-Python LIFO reference implementation."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from patronage.operators.returns import (
    match_cancellations,
    compute_product_return_rates,
)
from patronage.plans.ingestion import write_net_sales
from patronage.queries import loads
from patronage.queries import shared_sql as sql
from patronage.session import default_settings
from tests.comparing import assert_same_rows, connect_duckdb
from tests.made_up import make_ledger, sale, write_ledger
from tests.measuring import shuffled_rows


def match_returns_lifo(data_dir, source_table=sql.MERGED_LEDGERS):
    entries = connect_duckdb(data_dir).sql(f"""
        SELECT customer_id, product_id, invoice_id, invoice_ts, contains(invoice_id, 'C') AS cancels,
            sum(abs(quantity)::DECIMAL(38, 6)), sum((abs(quantity) * unit_price)::DECIMAL(38, 6))::DOUBLE
        FROM {source_table} WHERE {sql.IS_COMPLETE} AND sign(quantity) = if(cancels, -1, 1)
        GROUP BY ALL ORDER BY invoice_ts, cancels, invoice_id""").fetchall()
    sale_stacks = defaultdict(list)
    open_units = [entry[5] for entry in entries]
    for idx, (customer, product, _, _, is_cancellation, *_) in enumerate(entries):
        for sale_idx in (
            reversed(sale_stacks[customer, product]) if is_cancellation else ()
        ):
            matched_units = min(open_units[sale_idx], open_units[idx])
            open_units[sale_idx] -= matched_units
            open_units[idx] -= matched_units
        if not is_cancellation:
            sale_stacks[customer, product].append(idx)
    rows = []
    for (*key, is_cancellation, units, amount), remaining in zip(entries, open_units):
        metrics = (
            units,
            amount,
            units - remaining,
            remaining,
            amount * float(remaining / units),
        )
        rows.append(
            (*key, "cancellation" if is_cancellation else "sale", *map(float, metrics))
        )
    return rows


def generate_sales_and_cancellations(customer_ids, num_lines, year=2011):
    """Generate four weeks of sales and cancellations for two products, with timestamp ties and fractional units."""
    rng, lines = random.Random(num_lines), []
    for _ in range(num_lines):
        invoice_id = rng.choice(["", "", "C"]) + str(rng.randint(1, 40))
        invoice_ts = f"{year}-02-{rng.randint(1, 28):02} 0{rng.randint(1, 2)}"
        units = rng.choice([0.1, 0.2, 1, 3, 8]) * (-2 if "C" in invoice_id else 1)
        customer = rng.choice(customer_ids)
        product = rng.choice("pP")
        price = rng.randint(-1, 9)
        lines.append(
            sale(customer, invoice_id, invoice_ts, units, price, product_id=product)
        )
    return lines


def test_matches_reference_with_timestamp_ties_and_fractional_units(spark, tmp_path):
    rng, lines = random.Random(0), []
    for _ in range(1500):
        invoice_id = rng.choice(["", "C", "a"]) + rng.choice("12Z")
        invoice_ts = f"2011-01-{rng.randint(10, 24)} 0{rng.randint(1, 3)}"
        units = rng.choice([0.1, 0.2, 1, 3, 8, 0, -2]) * (
            -2 if "C" in invoice_id else 1
        )
        customer = rng.randint(1, 4)
        product = rng.choice("pP")
        price = rng.randint(-1, 9)
        lines.append(
            sale(customer, invoice_id, invoice_ts, units, price, product_id=product)
        )
    write_ledger(lines, tmp_path / "busy.parquet")
    assert_same_rows(
        match_cancellations(make_ledger(spark, lines)),
        match_returns_lifo(tmp_path, "busy"),
    )


def test_matches_reference_on_edge_case_ledgers(spark, awkward_dir):
    assert_same_rows(
        loads.cancellation_matching(spark, awkward_dir), match_returns_lifo(awkward_dir)
    )


def test_product_return_rates_match_reference_on_sample_data(spark, small_dir):
    totals = defaultdict(lambda: np.zeros(5))
    for (
        _,
        product,
        _,
        _,
        kind,
        units,
        amount,
        matched_units,
        open_units,
        open_amount,
    ) in match_returns_lifo(small_dir):
        totals[product] += (
            (units, matched_units, 0, amount, open_amount)
            if kind == "sale"
            else (0, 0, open_units, 0, 0)
        )
    expected = [
        (key, *sums.tolist(), float(sums[1] / sums[0]) if sums[0] else None)
        for key, sums in totals.items()
    ]
    assert_same_rows(loads.product_return_rates(spark, small_dir), expected)


def test_net_sales_partitions_unmatched_cancellations_and_overwrites_on_rerun(
    spark, folder
):
    ledger = make_ledger(
        spark, [sale(1, "1", "2011-01-01", 2), sale(1, "C2", "2011-01-02", -5)]
    )
    write_net_sales(ledger, folder)
    assert spark.read.parquet(f"{folder}/area=unmatched").select(
        "invoice_id", "open_units"
    ).collect() == [("C2", 3)]
    assert write_net_sales(ledger.limit(0), folder).collect() == []


def test_write_net_sales_shuffles_non_skewed_customers_once(spark, tmp_path, folder):
    lines = generate_sales_and_cancellations(
        range(1, 250), 10_000
    ) + generate_sales_and_cancellations([0], 200)
    write_ledger(lines, tmp_path / "mixed.parquet")
    with shuffled_rows(spark) as shuffle_counts:
        net_sales_df = write_net_sales(
            spark.read.parquet(str(tmp_path / "mixed.parquet")), folder
        )
    assert_same_rows(net_sales_df, match_returns_lifo(tmp_path, "mixed"))
    assert sum(shuffle_counts) < 1.5 * len(lines)


def test_skewed_customer_is_spread_across_partitions(spark):
    ledger = make_ledger(
        spark,
        generate_sales_and_cancellations(range(1, 250), 2000)
        + generate_sales_and_cancellations([0], 6000),
    ).withColumn("product_id", F.lit("p"))
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = dict(
            match_cancellations(ledger)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ).values()
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_duplicate_lines_are_aggregated_before_shuffle(spark):
    ledger = make_ledger(
        spark, [sale(1, "1", "2011-01-01")] * 5000 + [sale(1, "C2", "2011-01-02", -7)]
    )
    with shuffled_rows(spark) as shuffle_counts:
        open_units = dict(
            match_cancellations(ledger).select("invoice_id", "open_units").collect()
        )
    assert open_units == {"1": 4993, "C2": 0}
    assert sum(shuffle_counts) < 1000


def test_return_rates_shuffle_both_yearly_ledgers_once(spark, tmp_path):
    lines_by_year = {
        2010: generate_sales_and_cancellations(range(250), 4000, 2010),
        2011: generate_sales_and_cancellations(range(250), 6000, 2011),
    }
    for year, lines in lines_by_year.items():
        write_ledger(lines, tmp_path / f"ledger_{year}.parquet")
    with shuffled_rows(spark) as shuffle_counts:
        rates = loads.product_return_rates(spark, str(tmp_path)).collect()
    returned_units = defaultdict(float)
    for _, product, _, _, kind, _, _, matched_units, *_ in match_returns_lifo(tmp_path):
        returned_units[product] += matched_units if kind == "sale" else 0
    assert_same_rows(
        [(row.product_id, row.returned_units) for row in rates],
        list(returned_units.items()),
    )
    assert sum(shuffle_counts) < 1.5 * sum(map(len, lines_by_year.values()))


def test_product_with_many_customers_is_aggregated_in_few_tasks(spark):
    products = [str(i) for i in range(300)]
    lines = [
        sale(customer, "1", "2011-01-01", 4, product_id=product)
        for product in products
        for customer in range(20)
    ]
    lines += [
        sale(7, "C2", "2011-01-02", -5, product_id=product) for product in products
    ]
    matched_df = match_cancellations(make_ledger(spark, lines))
    with shuffled_rows(spark) as shuffle_counts:
        rates = compute_product_return_rates(matched_df).collect()
    assert_same_rows(
        [row[:4] for row in rates], [(product, 80.0, 4.0, 1.0) for product in products]
    )
    num_tasks = spark.sparkContext.defaultParallelism
    assert sum(shuffle_counts) <= len(lines) + len(products) + 2 * num_tasks


def test_skewed_product_is_spread_across_partitions(spark, tmp_path):
    ledger = make_ledger(
        spark, generate_sales_and_cancellations(range(1000), 6000)
    ).withColumn("product_id", F.lit("p"))
    ledger.toPandas().to_parquet(tmp_path / "popular.parquet")
    matched_df = match_cancellations(ledger)
    assert_same_rows(matched_df, match_returns_lifo(tmp_path, "popular"))
    partition_sizes = dict(
        matched_df.groupBy(F.spark_partition_id()).count().collect()
    ).values()
    assert (
        max(partition_sizes)
        < 2 * sum(partition_sizes) / spark.sparkContext.defaultParallelism
    )
