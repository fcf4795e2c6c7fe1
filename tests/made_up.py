"""Synthetic ledgers, feeds and workbooks for tests, including deliberate edge cases."""

import io
import math
import random
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from patronage.frames import create_small_dataframe
from patronage.sources.ledger import LEDGER_HEADERS, LEDGER_SCHEMA

SUMMARY_SCHEMA = "customer_id bigint, recency double, t_weeks double, frequency bigint, monetary double"

EDGE_CASE_TEXTS = [
    "MUG",
    "mug",
    "MUG ",
    " MUG",
    "",
    "CAF\u00c9",
    "CAFE\u0301",
    'TRAY, 8" WIDE',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "old\rbreak",
    "dos\r\nbreak",
    "\n",
    "#not a comment",
    "\ttab",
    "null",
    "\U0001f381 gift",
    "\uff5e wave",
    "note " * 2000,
]

_LEDGER_ARROW_TYPES = [
    pa.string(),
    pa.string(),
    pa.string(),
    pa.float64(),
    pa.timestamp("us"),
    pa.float64(),
    pa.int64(),
    pa.string(),
]


class Line(NamedTuple):
    invoice_id: str | None = "1001"
    product_id: str | None = "P1"
    description: str | None = "MUG"
    quantity: float | None = 1.0
    invoice_ts: datetime | None = datetime(2010, 6, 1, 12)
    unit_price: float | None = 5.0
    customer_id: int | None = 1
    country: str | None = "UK"


def sale(
    customer_id, invoice_id, timestamp, quantity=1.0, price=5.0, **overrides
) -> Line:
    return Line(
        invoice_id=invoice_id,
        quantity=float(quantity),
        invoice_ts=datetime.fromisoformat(timestamp),
        unit_price=float(price),
        customer_id=customer_id,
        **overrides,
    )


# Each customer exercises one business rule. The as-of date is 2011-01-01.
EDGE_CASES = [
    sale(1, "1001", "2010-01-04 09:00", 2, 5),
    sale(1, "1001", "2010-01-04 09:00", 1, 20),
    sale(1, "1002", "2010-06-01 12:00", 4, 5),
    sale(1, "1003", "2010-12-30 20:01", 1, 50),
    sale(1, "C1004", "2010-12-31 08:00", -1, 50),
    sale(2, "1005", "2010-03-01 10:00", 2, 20),
    sale(2, "1005", "2010-03-01 10:00", 2, 20),
    sale(3, "1006", "2010-11-15 08:00", 1, 5),
    sale(3, "1007", "2010-11-15 17:00", 2, 5),
    sale(4, "c1008", "2010-12-20 00:00", 1, 50),
    sale(5, "1009", "2010-05-10 11:00", 3, 20),
    sale(5, "1010", "2010-07-10 11:00", -1, 20),
    sale(6, "1011", "2010-08-01 09:30", 1, 0),
    sale(7, "1012", "2010-02-01 15:00", 2, 50),
    sale(7, "1013", "2010-09-01 14:00", 4, 5),
    sale(8, "1014", "2010-10-01 10:00", 6, 5),
    sale(None, "1015", "2010-10-02 10:00", 1, 5),
    sale(8, "1016", "2010-12-01 10:00", 1, 20, description=None),
]


def make_ledger(spark, lines):
    return create_small_dataframe(spark, lines, LEDGER_SCHEMA)


def generate_edge_case_lines(
    seed: int, start: datetime, days: int, num_invoices: int = 420
) -> list[Line]:
    """Generate random lines with edge cases in every column, skewed so one customer has about a third."""
    rng = random.Random(seed)
    customer_ids = [-7, 0, 2**62 + 1, 2**62 + 2, *range(100, 210)]
    lines = []
    for invoice_index in range(num_invoices):
        customer_id = 1 if rng.random() < 1 / 3 else rng.choice(customer_ids)
        id_format = rng.choices(
            ["{}", "C{}", "{}C", "c{}", "{} ", "7"], [30, 2, 1, 1, 1, 2]
        )[0]
        timestamp = start + timedelta(days=rng.random() * days)
        for _ in range(rng.randint(1, 5)):
            line = Line(
                invoice_id=id_format.format(seed * 300 + invoice_index),
                product_id=rng.choice(["1", "2A", "SHIP", ""]),
                description=rng.choice(EDGE_CASE_TEXTS),
                quantity=rng.choices(
                    [
                        float(rng.randint(1, 24)),
                        0.25,
                        0.0,
                        -3.0,
                        9e4,
                        math.inf,
                        math.nan,
                    ],
                    [200, 5, 3, 8, 1, 1, 1],
                )[0],
                invoice_ts=timestamp
                + timedelta(days=rng.choices([0, 1, 45], [30, 1, 1])[0]),
                unit_price=rng.choices(
                    [
                        rng.randint(1, 2000) / 100,
                        1 / 3,
                        0.0,
                        -9.99,
                        7e5,
                        -math.inf,
                        math.nan,
                    ],
                    [200, 5, 3, 3, 1, 1, 1],
                )[0],
                customer_id=customer_id,
                country=rng.choices(["UK", "uk", "UK ", "Île", ""], [30, 4, 2, 6, 1])[
                    0
                ],
            )
            if rng.random() < 0.06:
                line = line._replace(**{rng.choice(Line._fields): None})
            lines += [line] * rng.choices([1, 2, 3], [40, 2, 1])[0]
    return lines


def generate_edge_case_deliveries(seed: int = 3) -> list[tuple]:
    """Generate feed rows in random order, so duplicate deliveries are scattered away from their originals."""
    rng = random.Random(seed)
    rows = [
        (line_id, datetime(2011, 12, 10) + timedelta(days=rng.random() * 93), *line)
        for line_id, line in enumerate(
            generate_edge_case_lines(seed, datetime(2011, 12, 1), 100, 200), -5
        )
    ]
    rows += rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    return rows


def write_ledger(lines, path) -> None:
    _write(lines, pa.schema(zip(Line._fields, _LEDGER_ARROW_TYPES)), path)


def write_deliveries(rows, path) -> None:
    fields = [("line_id", pa.int64()), ("posted_at", pa.timestamp("us"))]
    _write(rows, pa.schema([*fields, *zip(Line._fields, _LEDGER_ARROW_TYPES)]), path)


def write_edge_case_dataset(output_dir: Path) -> None:
    """Write two overlapping yearly ledgers and a feed. Some lines fall after the as-of dates."""
    lines_2010 = generate_edge_case_lines(1, datetime(2009, 12, 1), 374)
    overlap = [
        line
        for line in lines_2010
        if (line.invoice_ts or datetime.max) > datetime(2010, 11, 25)
    ]
    lines_2011 = (
        generate_edge_case_lines(2, datetime(2010, 12, 1), 374)
        + overlap[5:]
        + overlap[-9:]
        + lines_2010[:3]
    )
    write_ledger(lines_2010, output_dir / "ledger_2010.parquet")
    write_ledger(lines_2011, output_dir / "ledger_2011.parquet")
    write_deliveries(
        generate_edge_case_deliveries(), output_dir / "ledger_feed.parquet"
    )


def write_realistic_dataset(output_dir: Path) -> None:
    """Write a ledger and feed simulated with per-customer purchase and churn rates, plus edge-case lines."""
    rng = np.random.default_rng(4)
    start = datetime(2010, 12, 1)
    cutoff = datetime(2011, 12, 10)
    end = datetime(2012, 3, 20)
    lines = []
    for customer_id in range(-1150, -1000):
        timestamp = start + timedelta(days=rng.uniform(0, 370))
        rate = rng.gamma(1.5, 1 / 40)
        churn_prob = rng.beta(0.8, 4)
        mean_price = 30 / rng.gamma(4)
        country = rng.choice(["UK", "Île", "DE"], p=[0.4, 0.5, 0.1])
        while timestamp < end:
            price = round(rng.gamma(3, mean_price / 3), 2)
            lines.append(
                sale(
                    customer_id,
                    f"S{len(lines)}",
                    str(timestamp),
                    6,
                    price,
                    country=str(country),
                )
            )
            timestamp = (
                end
                if rng.random() < churn_prob
                else timestamp + timedelta(days=rng.exponential(1 / rate))
            )
    feed = [
        (10_000 + n, line.invoice_ts, *line)
        for n, line in enumerate(lines)
        if line.invoice_ts > cutoff
    ]
    ledger = [
        line for line in lines if line.invoice_ts <= cutoff
    ] + generate_edge_case_lines(2, start, 374, 120)
    write_ledger(ledger, output_dir / "ledger_2011.parquet")
    write_deliveries(
        feed + feed[::9] + generate_edge_case_deliveries(),
        output_dir / "ledger_feed.parquet",
    )


def simulate_customer_summary(num_customers: int, models, seed: int) -> list[tuple]:
    """Simulate customers from the BG/NBD and Gamma-Gamma models. Frequency counts repeat purchases only."""
    (r, alpha, a, b), (p, q, v) = (model.values() for model in models)
    rng = np.random.default_rng(seed)
    rows = []
    for customer_id in range(num_customers):
        age = rng.uniform(27, 39)
        rate = rng.gamma(r, 1 / alpha)
        churn_prob = rng.beta(a, b)
        recency, frequency = 0.0, 0
        while (purchase_time := recency + rng.exponential() / max(rate, 1e-300)) < age:
            recency, frequency = purchase_time, frequency + 1
            if rng.random() < churn_prob:
                break
        order_values = rng.gamma(p, 1 / rng.gamma(q, 1 / v), max(frequency, 1))
        rows.append((customer_id, recency, age, frequency, float(order_values.mean())))
    return rows


class RawCell(str):
    """Raw XML attributes and content for a cell that a plain value can't express."""


def make_sheet_rows(lines) -> list[list]:
    """Return the header and data rows of a ledger sheet, with timestamps as Excel serial dates."""

    def to_cell_value(value):
        if isinstance(value, datetime):
            return (value - datetime(1899, 12, 30)) / timedelta(days=1)
        return None if isinstance(value, float) and not math.isfinite(value) else value

    return [
        list(LEDGER_HEADERS),
        *([to_cell_value(value) for value in line] for line in lines),
    ]


def workbook(
    sheets: dict[str, list[list]], inline: bool = False, properties: str = ""
) -> bytes:
    """Build an XLSX file whose worksheet files are numbered in reverse tab order."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []

    def render_cell(value, cell_ref):
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}" {value}</c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value, {chr(13): "_x000D_"})}</t>'
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(values, row_number):
        cells = (
            render_cell(value, f"{chr(65 + column)}{row_number}")
            for column, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    def render_relationships(targets):
        items = (
            f'<Relationship Id="{i}" Type="{office_ns}/{k}" Target="{t}"/>'
            for i, k, t in targets
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{"".join(items)}</Relationships>'

    parts = {}
    tabs = ""
    targets = [("strings", "sharedStrings", "/xl/sharedStrings.xml")]
    for tab, (name, rows) in enumerate(sheets.items()):
        path = f"worksheets/sheet{len(sheets) - tab}.xml"
        data = "".join(
            render_row(values, row_number) for row_number, values in enumerate(rows, 1)
        )
        parts[f"xl/{path}"] = (
            f"<worksheet {main_xmlns}><sheetData>{data}</sheetData></worksheet>"
        )
        tabs += f'<sheet name={quoteattr(name)} sheetId="{tab + 1}" r:id="tab{tab}"/>'
        targets.append((f"tab{tab}", "worksheet", path))
    parts["_rels/.rels"] = render_relationships(
        [("book", "officeDocument", "xl/workbook.xml")]
    )
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(targets)
    parts["xl/sharedStrings.xml"] = f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{office_ns}">{properties}<sheets>{tabs}</sheets></workbook>'
    )
    return make_zip(parts)


def make_zip(parts: dict) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_uploads(spark, *contents: bytes):
    rows = [
        (workbook_id, f"outlet_{workbook_id}.xlsx", content)
        for workbook_id, content in enumerate(contents, 1)
    ]
    return create_small_dataframe(
        spark, rows, "workbook_id bigint, file_name string, xlsx_bytes binary"
    )


def _write(rows, schema: pa.Schema, path) -> None:
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )
