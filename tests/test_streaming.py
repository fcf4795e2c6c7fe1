"""Tests that streaming jobs produce the same output regardless of micro-batch boundaries and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from patronage import CoincidingEdgesError
from patronage.models.parameters import PUBLISHED_MODELS
from patronage.queries import live_sql
from patronage.queries.retailer import END_OF_2011, ledger_2011
from patronage.sinks.run_table import sequence_label
from patronage.sources.feed import stream_feed
from patronage.streaming.lines import LedgerIngest, OutlierCapping
from patronage.streaming.rescoring import SegmentRefresh, ValueRefresh
from patronage.streaming.totals import (
    CustomerMetrics,
    DailyFigures,
    InvoiceTotals,
    WinbackAlerts,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import (
    EDGE_CASES,
    generate_edge_case_deliveries,
    make_ledger,
    sale,
    write_deliveries,
)
from tests.stopping import stopped_before_marker

# Each entry holds a job factory taking the ledger and an output path, the reference SQL, and the
# partition column of the table where a failure is injected on the second micro-batch.
JOBS = {
    "ingest": (
        lambda df, path: LedgerIngest(df.sparkSession, path),
        live_sql.STREAM_LEDGER_INGEST,
        "batch",
    ),
    "capping": (OutlierCapping, live_sql.STREAM_OUTLIER_CAPPING, "batch"),
    "invoices": (
        lambda df, path: InvoiceTotals(df.sparkSession, path),
        live_sql.STREAM_INVOICE_TOTALS,
        "version",
    ),
    "days": (
        lambda df, path: DailyFigures(df.sparkSession, path),
        live_sql.STREAM_DAILY_KPIS,
        "version",
    ),
    "metrics": (
        lambda df, path: CustomerMetrics(df.sparkSession, path),
        live_sql.STREAM_RFM_METRICS,
        "version",
    ),
    "winback": (
        lambda df, path: WinbackAlerts(df, END_OF_2011, path),
        live_sql.STREAM_WINBACK_ALERTS,
        "version",
    ),
    "segments": (SegmentRefresh, live_sql.STREAM_SEGMENT_REFRESH, "batch"),
    "values": (
        lambda df, path: ValueRefresh(df, PUBLISHED_MODELS, path),
        live_sql.STREAM_CLV_SCORING,
        "load",
    ),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.mark.parametrize(("make_job", "sql", "column"), JOBS.values(), ids=JOBS)
def test_output_is_unaffected_by_batching_and_restart(
    spark, awkward_dir, inbox, folder, make_job, sql, column
):
    ledger = ledger_2011(spark, awkward_dir)
    rows = generate_edge_case_deliveries()[::-1]
    stream_df = stream_feed(spark, str(inbox), files_per_batch=1)
    write_deliveries(rows[0::3], inbox / "0.parquet")
    write_deliveries(rows[1::3], inbox / "1.parquet")
    injected_failure = stopped_before_marker(f"{column}={sequence_label(1)}")
    with pytest.raises(StreamingQueryException, match="Stopped"), injected_failure:
        make_job(ledger, folder).catch_up(stream_df)

    write_deliveries(rows[2::3] + rows[:50], inbox / "2.parquet")
    # Jobs persist the state they derive from the ledger, so a restart no longer needs the ledger.
    assert_matches_sql(
        make_job(ledger.limit(0), folder).catch_up(stream_df), sql, awkward_dir
    )


def test_batch_emits_only_updated_customers(spark, inbox, folder):
    june_sale = sale(1, "a", "2010-06-01")
    may_sale = sale(1, "a", "2010-05-01")
    other_sale = sale(2, "b", "2010-05-01")
    job = CustomerMetrics(spark, folder)
    for batch_id, batch in enumerate(
        [{1: june_sale, 2: other_sale}, {3: may_sale, 2: other_sale}]
    ):
        rows = [
            (line_id, june_sale.invoice_ts, *line) for line_id, line in batch.items()
        ]
        write_deliveries(rows, inbox / f"{batch_id}.parquet")
        job.catch_up(stream_feed(spark, str(inbox)))
    assert_same_rows(job.table.changes.latest(), [(1, june_sale.invoice_ts, 1, 10.0)])


def test_running_query_processes_new_files(spark, inbox, folder):
    job = InvoiceTotals(spark, folder)
    line = sale(1, "a", "2012-01-01")
    query = job.start(stream_feed(spark, str(inbox)), every="1 second")
    try:
        for line_count in (1, 2):
            # Write to a temporary name and rename, so the running query never reads a partial file.
            write_deliveries(
                [(line_count, line.invoice_ts, *line)], inbox / "_unfinished"
            )
            (inbox / "_unfinished").rename(inbox / f"{line_count}.parquet")
            query.processAllAvailable()
            assert_same_rows(
                job.result(), [("a", line_count, 5.0 * line_count, line.invoice_ts)]
            )
    finally:
        query.stop()


def test_segments_are_published_initially_and_after_each_batch(spark, inbox, folder):
    job = SegmentRefresh(make_ledger(spark, EDGE_CASES), folder)

    def refresh_and_count_customers():
        segments_df = job.catch_up(stream_feed(spark, str(inbox)))
        return [
            (str(as_of), count)
            for as_of, count in segments_df.groupBy("as_of").count().collect()
        ]

    assert refresh_and_count_customers() == [("2011-01-01", 7)]
    for batch_id, line in enumerate(
        [sale(9, "a", "2011-02-01 23:00"), sale(9, "C1", "2011-03-01")]
    ):
        write_deliveries(
            [(batch_id, line.invoice_ts, *line)], inbox / f"{batch_id}.parquet"
        )
        assert refresh_and_count_customers() == [("2011-02-03", 8)]
    assert len(job.published.finished()) == 2


def test_empty_ledger_produces_no_capping_or_winback_alerts(spark, inbox, tmp_path):
    line = sale(1, "a", "2012-01-01", 1e6, 2)
    write_deliveries([(1, line.invoice_ts, *line)], inbox / "0.parquet")
    empty_ledger = make_ledger(spark, [])
    stream_df = stream_feed(spark, str(inbox))
    capped_df = OutlierCapping(empty_ledger, str(tmp_path / "caps")).catch_up(stream_df)
    assert_same_rows(capped_df, [(1, 1, 1e6, 2.0, 2e6, False)])
    assert (
        WinbackAlerts(empty_ledger, END_OF_2011, str(tmp_path / "alerts"))
        .catch_up(stream_df)
        .isEmpty()
    )


def test_duplicate_bin_edges_raise_only_for_final_result(spark, inbox, tmp_path):
    ledger = make_ledger(
        spark,
        [
            sale(n, f"old{n}", f"2011-{1 + n // 20:02}-{1 + n % 20:02}")
            for n in range(40)
        ],
    )

    def write_batch(batch_id, days):
        lines = [
            sale(n, f"new{batch_id}", f"2011-0{6 + batch_id}-{day:02}")
            for n, day in enumerate(days)
        ]
        rows = [
            (100 * batch_id + n, line.invoice_ts, *line) for n, line in enumerate(lines)
        ]
        write_deliveries(rows, inbox / f"{batch_id}.parquet")

    def refresh_segments(dir_name):
        return SegmentRefresh(ledger, str(tmp_path / dir_name)).catch_up(
            stream_feed(spark, str(inbox))
        )

    write_batch(0, [1] * 12)
    with pytest.raises(CoincidingEdgesError):
        refresh_segments("two batches")
    write_batch(1, range(1, 13))
    single_batch_rows = refresh_segments("one batch").collect()
    assert len(single_batch_rows) == 40
    assert_same_rows(refresh_segments("two batches"), single_batch_rows)


def test_sale_on_max_date_is_scored(spark, inbox, folder):
    job = SegmentRefresh(
        make_ledger(spark, [*EDGE_CASES, sale(9, "a", "9999-12-31")]), folder
    )
    segments_df = job.catch_up(stream_feed(spark, str(inbox))).filter("customer_id = 9")
    assert segments_df.selectExpr("year(as_of)", "recency").collect() == [(10_000, 2)]
