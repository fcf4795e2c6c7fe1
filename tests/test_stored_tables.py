"""Tests for persisted tables and for batch job failure recovery and idempotency."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from patronage import segment_customers
from patronage.files import SharedPath
from patronage.frames import create_small_dataframe
from patronage.functions.dates import add_months, monthly_dates, is_in_period
from patronage.operators import history, merging
from patronage.plans import ingestion, snapshots
from patronage.queries import retailer
from patronage.queries.loads_sql import CUSTOMER_TOTALS_UPSERT
from patronage.session import default_settings
from patronage.sinks.run_table import RunTable, sequence_label
from patronage.sinks.totals_table import CustomerTotalsTable
from patronage.sinks.upsert_table import UpsertTable
from patronage.sources.feed import read_feed
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    Line,
    generate_edge_case_deliveries,
    make_ledger,
    sale,
    write_deliveries,
)
from tests.measuring import shuffled_rows
from tests.stopping import Stopped, stopped_before_marker


def test_read_skips_run_without_commit_marker(spark, folder):
    table = RunTable(spark, folder, "id bigint")
    table.write("a", spark.range(2))
    with pytest.raises(Stopped), stopped_before_marker("run=b"):
        table.write("b", spark.range(5))
    assert_same_rows(table.read(), [(0, "a"), (1, "a")])


def test_write_runs_overwrites_only_given_partitions_even_when_empty(spark, folder):
    table = RunTable(spark, folder, "id bigint")
    for label in "abc":
        table.write(label, spark.range(1))
    table.write_runs(
        ["b", "c", "d"],
        create_small_dataframe(spark, [(7, "b")], "id bigint, run string"),
    )
    assert table.finished() == ["a", "b", "c", "d"]
    assert_same_rows(table.read(), [(0, "a"), (7, "b")])


def test_upsert_keeps_latest_version_per_key_across_snapshots(spark, folder):
    table = UpsertTable(spark, folder, "k int, v int", ["k"], snapshot_every=2)
    expected = {}
    for version, updates in enumerate(
        [{1: 1, 2: 1}, {2: 2}, {}, {3: 4, 1: None}, {2: 5}]
    ):
        for _ in range(2):
            table.upsert(
                sequence_label(version),
                create_small_dataframe(spark, updates.items(), "k int, v int"),
            )
        expected |= updates
        assert dict(table.read().collect()) == expected


def test_merge_keeps_max_duplicate_count(spark, folder):
    dated = Line(invoice_id="a")
    undated = Line(invoice_ts=None, unit_price=float("nan"))
    early = sale(1, "early", "2010-01-01")
    late = sale(1, "late", "2011-01-01")
    first_df = make_ledger(spark, [dated, dated, undated, early])
    second_df = make_ledger(spark, [dated, undated, undated, undated, late, late])
    expected = [dated, dated, undated, undated, undated, early, late, late]
    assert_same_rows(merging.merge_sheets(second_df, first_df), expected)

    ingestion.merge_into_ledger(first_df, folder)
    with pytest.raises(Stopped), stopped_before_marker("part="):
        ingestion.merge_into_ledger(second_df, folder)
    for sheet_df in (second_df, second_df, first_df):
        assert_same_rows(ingestion.merge_into_ledger(sheet_df, folder), expected)


def test_merge_is_exact_with_many_duplicates_and_long_overlap(spark):
    def make_sheet(num_duplicates, num_days):
        day_offset = F.make_dt_interval(
            F.greatest(F.col("id") - num_duplicates + 1, F.lit(0)).cast("int")
        )
        base_df = make_ledger(spark, [Line()])
        exploded_df = base_df.withColumn(
            "id", F.explode(F.sequence(F.lit(0), F.lit(num_duplicates + num_days - 1)))
        )
        return exploded_df.withColumn("invoice_ts", F.col("invoice_ts") + day_offset)

    assert (
        merging.merge_sheets(make_sheet(7, 1500), make_sheet(30_007, 1200)).count()
        == 30_007 + 1500
    )


def test_invoice_split_across_loads_is_counted_once(spark, folder):
    table = CustomerTotalsTable(spark, folder, snapshot_every=2)
    loads = {
        "may": [sale(1, "a", "2010-05-05"), sale(2, "a", "2010-05-06")],
        "april": [sale(1, "a", "2010-04-04"), sale(1, "b", "2010-04-05")],
        "june": [sale(1, "a", "2010-06-06"), sale(3, "c", "2010-06-07")],
    }
    assert all(
        table.apply(load_id, make_ledger(spark, lines))
        for load_id, lines in enumerate(loads.values())
    )
    assert not table.apply(1, make_ledger(spark, loads["april"]))
    assert_same_rows(
        table.read().withColumn("total_price", F.col("total_price").cast("double")),
        [
            (1, datetime(2010, 4, 4), datetime(2010, 6, 6), 2, 4.0, 20.0),
            (2, datetime(2010, 5, 6), datetime(2010, 5, 6), 1, 1.0, 5.0),
            (3, datetime(2010, 6, 7), datetime(2010, 6, 7), 1, 1.0, 5.0),
        ],
    )


def test_totals_resume_after_failure_and_partial_month(spark, awkward_dir, folder):
    ledger = retailer.ledger_2011(spark, awkward_dir)
    feed = retailer.feed(spark, awkward_dir)
    ingestion.update_customer_totals(
        ledger, feed.filter("posted_at < '2011-12-20'"), folder
    )
    with pytest.raises(Stopped), stopped_before_marker("version=0000000003"):
        ingestion.update_customer_totals(ledger, feed, folder)
    for _ in range(2):
        totals_df = ingestion.update_customer_totals(ledger, feed, folder)
        assert_matches_sql(totals_df, CUSTOMER_TOTALS_UPSERT, awkward_dir)
    assert CustomerTotalsTable(spark, folder).loads() == 6


def test_totals_include_late_arriving_lines(spark, awkward_dir, tmp_path, folder):
    """Every batch has the same two posting timestamps and duplicates some lines from the previous batch."""
    posting_times = datetime(2011, 12, 31, 23, 59), datetime(2012, 1, 1)
    rows = [
        (line_id, posting_times[line_id % 2], *line)
        for line_id, _, *line in generate_edge_case_deliveries()
    ]

    def load_batch(batch_id):
        write_deliveries(
            rows[batch_id::3] + rows[:40], tmp_path / f"{batch_id}.parquet"
        )
        feed = read_feed(spark, str(tmp_path / f"{batch_id}.parquet"))
        return ingestion.update_customer_totals(
            retailer.ledger_2011(spark, awkward_dir), feed, folder
        )

    load_batch(0)
    with pytest.raises(Stopped), stopped_before_marker("version=0000000004"):
        load_batch(1)
    load_batch(2)
    assert_matches_sql(load_batch(1), CUSTOMER_TOTALS_UPSERT, awkward_dir)


def test_incremental_load_shuffle_does_not_grow_with_history(spark, tmp_path):
    def make_lines(id_range):
        default_cols = {name: F.lit(value) for name, value in Line()._asdict().items()}
        key_cols = {
            name: F.col("id") for name in ("line_id", "customer_id", "invoice_id")
        }
        return spark.range(id_range.start, id_range.stop).withColumns(
            default_cols | key_cols
        )

    def measure_load_shuffle(history_size):
        table = CustomerTotalsTable(spark, f"{tmp_path}/{history_size}")
        table.add_deliveries(make_lines(range(history_size)))
        with shuffled_rows(spark) as shuffle_counts:
            table.add_deliveries(make_lines(range(-100, 100)))
            assert table.read().count() == history_size + 100
        return sum(shuffle_counts)

    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_load_shuffle(100_000) == pytest.approx(
            measure_load_shuffle(10_000), rel=0.05
        )


def test_versions_are_discovered_without_directory_listing(spark, folder, monkeypatch):
    monkeypatch.delattr(SharedPath, "folders_holding")
    table = RunTable(spark, folder, "id bigint")
    for version in range(40):
        assert table.count() == version
        SharedPath(spark, folder).touch(f"run={sequence_label(version)}/_FINISHED")
    totals_table = CustomerTotalsTable(spark, f"{folder}/totals")
    assert all(
        totals_table.apply(load_id, make_ledger(spark, [Line()]))
        for load_id in range(2)
    )
    assert totals_table.read().first().total_unit == 2


def test_merge_handles_max_date(spark):
    max_date_line = sale(1, "a", "9999-12-31 23:59")
    default_line = Line()
    merged_df = merging.merge_sheets(
        make_ledger(spark, [max_date_line, default_line]),
        make_ledger(spark, [max_date_line, max_date_line, default_line]),
    )
    assert dict(merged_df.groupBy("invoice_id").count().collect()) == {
        "a": 2,
        default_line.invoice_id: 1,
    }


def test_trailing_segments_exclude_lines_between_windows(spark, awkward_dir):
    ledger = retailer.ledger_2010(spark, awkward_dir)
    dates = [date(2010, 3, 31), date(2010, 9, 1), date(2010, 10, 15)]
    expected = [
        (as_of, *row)
        for as_of in dates
        for row in segment_customers(
            ledger.filter(is_in_period("invoice_ts", add_months(as_of, -3), as_of)),
            as_of,
            strict=False,
        ).collect()
    ]
    assert_same_rows(
        history.compute_trailing_segments(ledger, dates, months=3), expected
    )


def test_backfill_resumes_after_failure_and_history_stays_consistent(
    spark, small_dir, tmp_path
):
    ledger = retailer.ledger_2011(spark, small_dir)
    output_dir = str(tmp_path)
    dates = monthly_dates(date(2011, 6, 11), 4)

    def list_files(pattern):
        return set(tmp_path.glob(f"{pattern}/*.parquet"))

    with pytest.raises(Stopped), stopped_before_marker("as_of=2011-09-11"):
        snapshots.backfill_segments(ledger, dates[1:], output_dir)
    committed_files = list_files("runs/as_of=2011-0[78]-11")
    snapshots.update_history(spark, output_dir)
    runs_df = snapshots.backfill_segments(ledger, dates, output_dir)
    assert list_files("runs/as_of=2011-0[78]-11") == committed_files
    assert_same_rows(runs_df, history.compute_trailing_segments(ledger, dates))

    assert_same_rows(
        snapshots.update_history(spark, output_dir),
        history.build_segment_history(runs_df, dates),
    )
    history_files = list_files("history/*")
    snapshots.update_history(spark, output_dir)
    assert list_files("history/*") == history_files

    files_before_rerun = list_files("runs/*")
    snapshots.backfill_segments(ledger, dates[:1], output_dir, rerun=True)
    assert {path.parent.name for path in files_before_rerun ^ list_files("runs/*")} == {
        "as_of=2011-06-11"
    }


def test_missing_customer_closes_validity_interval_and_merge_is_idempotent(spark):
    dates = jan, feb, mar = monthly_dates(date(2011, 1, 1), 3)
    monthly_segments = {1: "aaa", 2: "a-a", 3: "abb", 4: "aa-", 5: "--a", 6: "aab"}
    rows = [
        (as_of, customer, s)
        for customer, segments in monthly_segments.items()
        for as_of, s in zip(dates, segments)
        if s != "-"
    ]
    runs_df = create_small_dataframe(
        spark, rows, "as_of date, customer_id bigint, segment string"
    )
    expected = [
        (1, "a", jan, None, True),
        (2, "a", jan, feb, False),
        (2, "a", mar, None, True),
        (3, "a", jan, feb, False),
        (3, "b", feb, None, True),
        (4, "a", jan, mar, False),
        (5, "a", mar, None, True),
        (6, "a", jan, mar, False),
        (6, "b", mar, None, True),
    ]
    assert_same_rows(history.build_segment_history(runs_df, dates), expected)
    history_df = history.build_segment_history(
        runs_df.filter(F.col("as_of") < mar), dates[:2]
    )
    for _ in range(2):
        history_df = history.merge_run_into_history(
            history_df, runs_df.filter(F.col("as_of") == mar), mar
        )
        assert_same_rows(history_df, expected)
