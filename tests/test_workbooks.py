"""Tests for Excel workbook ingestion, auditing and analysis. The corrupt files are synthetic."""

import html
import io
import math
import re
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from patronage import historical_value, predict_value, segment_customers
from patronage.plans import refresh
from patronage.plans.ingestion import ingest_workbooks
from patronage.plans.segmentation import export_workbook_segments
from patronage.queries import loads, retailer
from patronage.sources.ledger import LEDGER_COLUMNS, LEDGER_HEADERS, LEDGER_TYPES
from patronage.sources.workbooks import (
    audit_workbooks,
    extract_ledger_lines,
    scan_workbooks,
)
from tests.comparing import assert_same_rows, read_csv_rows
from tests.made_up import (
    EDGE_CASES,
    Line,
    RawCell,
    generate_edge_case_lines,
    make_ledger,
    make_sheet_rows,
    make_uploads,
    workbook,
    make_zip,
)
from tests.stopping import Stopped

NOTES_SHEET_ROWS = [["Outlet", "Remark"], ["North", "none"]]
VALID_WORKBOOK = workbook(
    {
        "Notes": NOTES_SHEET_ROWS,
        "Sales": make_sheet_rows(EDGE_CASES),
        "Later": make_sheet_rows([]),
    }
)
SETTINGS = refresh.RefreshSettings(retailer.END_OF_2010, retailer.END_OF_2011)


def modify_zip_part(content, part_name, transform):
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {part: archive.read(part) for part in archive.namelist()}
    parts[part_name] = transform(parts[part_name])
    return make_zip({part: data for part, data in parts.items() if data is not None})


CORRUPT_WORKBOOKS = [
    b"",
    b"Upload failed.",
    VALID_WORKBOOK[: len(VALID_WORKBOOK) // 2],
    make_zip({"readme.txt": "not a workbook"}),
    modify_zip_part(VALID_WORKBOOK, "xl/worksheets/sheet1.xml", lambda xml: xml[:-20]),
    modify_zip_part(VALID_WORKBOOK, "xl/worksheets/sheet1.xml", lambda xml: None),
    modify_zip_part(VALID_WORKBOOK, "xl/sharedStrings.xml", lambda xml: None),
]


def read_workbook_lines(spark, *contents):
    return extract_ledger_lines(scan_workbooks(make_uploads(spark, *contents)))


@pytest.mark.parametrize("inline", [False, True])
def test_ledger_lines_round_trip(spark, inline):
    def normalize(value):
        if isinstance(value, datetime):
            return (value + timedelta(seconds=0.5)).replace(microsecond=0)
        is_non_finite = isinstance(value, float) and not math.isfinite(value)
        return None if is_non_finite or value == "" else value

    lines = generate_edge_case_lines(7, datetime(2010, 1, 1), 300)
    expected = [
        (1, 1, "A & B", row_no, *map(normalize, line))
        for row_no, line in enumerate(lines, 2)
    ]
    assert_same_rows(
        read_workbook_lines(spark, workbook({"A & B": make_sheet_rows(lines)}, inline)),
        expected,
        0,
    )


def test_cells_are_cast_to_column_types(spark):
    error_cell = RawCell('t="e"><v>#N/A</v>')
    rich_text_cell = RawCell(
        't="inlineStr"><is><r><t>RED </t></r><r><t>MUG</t></r><rPh><t>x</t></rPh></is>'
    )
    formula_cell = RawCell('t="str"><f>A1</f><v>UK</v>')
    rows = [
        ["Remark", *LEDGER_HEADERS[::-1]],
        [
            None,
            formula_cell,
            17.0,
            2.5,
            40179.999999,
            3,
            rich_text_cell,
            12.5,
            RawCell("><v>1.4E7</v>"),
        ],
        [],
        [None, "", RawCell(">")],
        [None, 44, 17.5, "2.5", "2010-01-01", "three", error_cell, None, 489434.0],
        [None, None, 1e30, None, 1e30, error_cell],
        [None, None, None, None, RawCell('t="d"><v>2010-03-28T01:30:00</v>')],
    ]
    assert_same_rows(
        read_workbook_lines(spark, workbook({"Sales": rows})).select(
            "row_no", *LEDGER_COLUMNS
        ),
        [
            (
                2,
                "14000000",
                "12.5",
                "RED MUG",
                3.0,
                datetime(2010, 1, 2),
                2.5,
                17,
                "UK",
            ),
            (5, "489434", None, None, None, None, None, None, "44"),
            (6, *[None] * 8),
            (7, None, None, None, None, datetime(2010, 3, 28, 1, 30), None, None, None),
        ],
    )


def test_supports_1904_date_system(spark):
    content = workbook(
        {"S": make_sheet_rows([Line()])}, properties='<workbookPr date1904="1"/>'
    )
    assert read_workbook_lines(
        spark, content
    ).first().invoice_ts == Line().invoice_ts + timedelta(days=1462)


def test_missing_shared_strings_make_workbook_unreadable(spark):
    content = modify_zip_part(
        VALID_WORKBOOK, "xl/sharedStrings.xml", lambda xml: b"<sst/>"
    )
    assert audit_workbooks(make_uploads(spark, content)).first().status == "unreadable"


def test_audit_reports_status_counts_and_duplicates(spark):
    header, line = make_sheet_rows([Line()])
    invalid_sheets = {
        "misspelt": [["invoice", *header[1:]], line],
        "twice": [[*header, "Price"], line],
        "too low": [[], header, line],
        "blank": [],
    }
    audit_df = audit_workbooks(
        make_uploads(
            spark,
            VALID_WORKBOOK,
            workbook(invalid_sheets),
            VALID_WORKBOOK,
            b"",
            *CORRUPT_WORKBOOKS,
        )
    )
    assert_same_rows(
        audit_df.drop("file_name"),
        [
            (1, "ok", 3, 2, len(EDGE_CASES), None),
            (2, "no_ledger", 4, 0, 0, None),
            (3, "ok", 3, 2, len(EDGE_CASES), 1),
            *(
                (n, "unreadable", 0, 0, 0, 4 if n == 5 else None)
                for n in range(4, 5 + len(CORRUPT_WORKBOOKS))
            ),
        ],
    )


@pytest.mark.parametrize(
    ("sheets", "lines", "skipped"),
    [
        (None, 18, ["Notes"]),
        ([1], 0, ["Notes"]),
        (["Sales"], 18, []),
        (["Other"], 0, [None]),
    ],
)
def test_ingest_loads_selected_sheets_and_reports_skipped(
    spark, folder, sheets, lines, skipped
):
    result = ingest_workbooks(
        spark, make_uploads(spark, VALID_WORKBOOK, *CORRUPT_WORKBOOKS), folder, sheets
    )
    skip_records = result.set_aside.collect()
    assert result.ledger.count() == lines
    assert [row.sheet_name for row in skip_records if row.workbook_id == 1] == skipped
    assert sum(row.problem.startswith("unreadable") for row in skip_records) == len(
        CORRUPT_WORKBOOKS
    )


def test_directory_ingest_is_idempotent(spark, tmp_path, folder):
    (tmp_path / "in" / "north").mkdir(parents=True)
    (tmp_path / "in" / "north" / "sales.xlsx").write_bytes(VALID_WORKBOOK)
    (tmp_path / "in" / "cut.xlsx").write_bytes(CORRUPT_WORKBOOKS[2])
    (tmp_path / "in" / "empty.xlsx").write_bytes(b"")
    for _ in range(2):
        result = ingest_workbooks(spark, str(tmp_path / "in"), folder, ["Sales"])
        assert_same_rows(result.ledger.select(*LEDGER_COLUMNS), EDGE_CASES)
    skipped_files = sorted(
        row.file_name.rpartition("/")[2] for row in result.set_aside.collect()
    )
    assert skipped_files == ["cut.xlsx", "empty.xlsx"]


def test_every_input_file_is_loaded_or_reported_as_skipped(spark, tmp_path, folder):
    loaded_files = ["a.xlsx", "B.XLSX", "far north/f.xls", "plain", "_x=1.xlsx"]
    hidden_files = ["_c.xlsx", "far north/.d"]
    (tmp_path / "in" / "far north").mkdir(parents=True)
    for name in loaded_files + hidden_files:
        (tmp_path / "in" / name).write_bytes(VALID_WORKBOOK)
    (tmp_path / "in" / "notes.txt").write_text("no workbook")
    result = ingest_workbooks(spark, str(tmp_path / "in"), folder, ["Sales"])
    assert result.ledger.count() == len(loaded_files) * len(EDGE_CASES)
    skipped_files = [
        row.file_name.rpartition("/in/")[2] for row in result.set_aside.collect()
    ]
    assert sorted(skipped_files) == sorted([*hidden_files, "notes.txt"])


def test_serial_dates_are_parsed_up_to_max_date(spark):
    header, line = make_sheet_rows([Line()])
    rows = [
        header,
        *(
            [*line[:4], serial_date, *line[5:]]
            for serial_date in (2_958_465.5, 2_958_466, 1e300)
        ),
    ]
    timestamps_df = (
        read_workbook_lines(spark, workbook({"S": rows}))
        .orderBy("row_no")
        .selectExpr("string(invoice_ts)")
    )
    assert timestamps_df.collect() == [("9999-12-31 12:00:00",), (None,), (None,)]


def test_segmentation_unions_first_sheets(spark, folder):
    workbook_sheets = [
        {"S": make_sheet_rows(EDGE_CASES[i::2]), "Second": make_sheet_rows([Line()])}
        for i in (0, 1)
    ]
    as_of = date(2011, 1, 1)
    segments_df = export_workbook_segments(
        make_uploads(spark, *map(workbook, workbook_sheets), VALID_WORKBOOK, b""),
        as_of,
        folder,
    )
    assert_same_rows(
        segments_df, segment_customers(make_ledger(spark, EDGE_CASES), as_of)
    )
    assert len(read_csv_rows(f"{folder}/segments")) == 7
    assert sorted(row["workbook_id"] for row in read_csv_rows(f"{folder}/skipped")) == [
        "3",
        "4",
    ]


def parse_reference_rows(content):
    """Yield the ledger rows of a sample workbook by parsing its XML with regular expressions."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        "<t[^>]*>(.*?)</t>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    rel_targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )

    def parse_cell(attributes, xml):
        text = re.sub("<.*?>", "", xml)
        if " t=" not in attributes:
            return float(text)
        text = shared_strings[int(text)] if 't="s"' in attributes else text
        return None if 't="e"' in attributes else html.unescape(text) or None

    def cast_cell(cell, data_type):
        if not isinstance(cell, float):
            return cell if data_type == "string" else None
        if data_type == "timestamp_ntz":
            return datetime(1899, 12, 30) + timedelta(seconds=round(cell * 86_400))
        return {"string": f"{cell:.0f}", "bigint": int(cell), "double": cell}[data_type]

    sheets = re.findall(
        r'<sheet name="(.*?)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    )
    for sheet_no, (sheet_name, rel_id) in enumerate(sheets, 1):
        rows = defaultdict(dict)
        cells = re.findall(
            r'<c r="([A-Z])(\d+)"(.*?)>(.*?)</c>',
            parts[f"xl/{rel_targets[rel_id]}"],
            re.S,
        )
        for column, row_no, attributes, xml in cells:
            rows[int(row_no)][column] = parse_cell(attributes, xml)
        column_by_header = {
            header: column for column, header in rows.pop(1, {}).items()
        }
        if set(LEDGER_HEADERS) <= column_by_header.keys():
            for row_no, row in rows.items():
                ordered_cells = (
                    row.get(column_by_header[header]) for header in LEDGER_HEADERS
                )
                yield sheet_no, sheet_name, row_no, *map(
                    cast_cell, ordered_cells, LEDGER_TYPES.values()
                )


def test_workbook_ingest_matches_reference_parser(spark, medium_dir):
    expected = [
        (upload.workbook_id, *row)
        for upload in retailer.workbooks(spark, medium_dir).collect()
        if zipfile.is_zipfile(io.BytesIO(upload.xlsx_bytes))
        for row in parse_reference_rows(upload.xlsx_bytes)
    ]
    assert_same_rows(loads.workbook_ingest(spark, medium_dir), expected, 0)


def test_workbook_queries_match_results_from_ingested_lines(spark, medium_dir):
    lines_df = loads.workbook_ingest(spark, medium_dir)
    audit_df = loads.workbook_audit(spark, medium_dir).filter("ledger_rows > 0")
    assert_same_rows(
        audit_df.select("workbook_id", "ledger_rows"),
        lines_df.groupBy("workbook_id").count(),
    )

    segments_df = segment_customers(
        lines_df.filter("sheet_no = 1"), retailer.END_OF_2010
    )
    assert_same_rows(loads.workbook_rfm_segmentation(spark, medium_dir), segments_df)

    historical_df = historical_value(lines_df.filter("sheet_name = 'Year 2009-2010'"))
    predicted_df = predict_value(
        lines_df.filter("sheet_name = 'Year 2010-2011'"), retailer.END_OF_2011
    )
    analyses = [
        ("rfm", segments_df, "monetary"),
        ("historical", historical_df, "cltv"),
        ("predicted", predicted_df, "clv"),
    ]
    expected = [
        (name, *row)
        for name, df, value_col in analyses
        for row in df.groupBy("segment").agg(F.count("*"), F.sum(value_col)).collect()
    ]
    assert_same_rows(loads.workbook_full_refresh(spark, medium_dir), expected, 1e-6)


def test_full_refresh_resumes_after_failure_and_recomputes_on_input_change(
    spark, medium_dir, tmp_path, monkeypatch
):
    def list_files(export):
        return set(tmp_path.glob(f"export={export}/*.csv"))

    def raise_stopped(*_, **__):
        raise Stopped

    workbooks = retailer.workbooks(spark, medium_dir)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(refresh, "predict_value", raise_stopped)
        refresh.run_full_refresh(workbooks, SETTINGS, str(tmp_path))
    committed_files = list_files("*")
    assert (
        list_files("new_customers")
        and list_files("historical_value")
        and not list_files("predicted_value")
    )

    summary_df = refresh.run_full_refresh(workbooks, SETTINGS, str(tmp_path))
    assert list_files("*") == committed_files | list_files("predicted_value")
    counts = dict(summary_df.groupBy("analysis").sum("customers").collect())
    assert counts["rfm"] == len(read_csv_rows(tmp_path / "export=rfm_scores"))
    assert counts["predicted"] == len(
        read_csv_rows(tmp_path / "export=predicted_value")
    )

    committed_files = list_files("*")
    refresh.run_full_refresh(
        workbooks.filter("workbook_id != 2"), SETTINGS, str(tmp_path)
    )
    assert (
        list_files("*").isdisjoint(committed_files)
        and len({path.parent for path in list_files("*")}) == 6
    )
