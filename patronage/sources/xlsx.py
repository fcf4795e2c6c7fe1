"""Parse the cells of a single xlsx file within a task. Type casting is left to Spark."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from typing import IO, NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

from patronage.session import ship_to_executors

ship_to_executors(__name__)

# Exceptions that can be raised when reading a corrupt, encrypted or non-xlsx file.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_MAX_ROWS = 2**31 - 1
_CHUNK_BYTES = 2**16
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")


class Sheet(NamedTuple):
    """A worksheet's data rows, or the reason it was skipped.

    Each row is a tuple of row number, text values and raw numeric values. Both lists follow the
    order of the requested headers.
    """

    number: int
    name: str
    first_day: datetime
    problem: str | None
    rows: list[tuple[int, list[str | None], list[str | None]]]


def read_sheets(
    content: bytes, headers: Sequence[str], sheet_filter: Callable[[int, str], bool]
) -> list[Sheet]:
    """Read the worksheets that match ``sheet_filter``, in tab order.

    Other sheets are checked for well-formed XML, but their cells aren't read. Raises one of
    ``CORRUPT_FILE_ERRORS`` if the file is corrupt.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    relationships = _read_relationships(archive, workbook_part)
    shared_strings = [
        _text(item)
        for rel_type, part in relationships.values()
        if rel_type == "sharedStrings"
        for item in ElementTree.fromstring(archive.read(part))
    ]
    uses_1904_epoch = any(
        e.get("date1904") in ("1", "true") for e in workbook.iterfind("{*}workbookPr")
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    sheet_elements = workbook.findall("{*}sheets/{*}sheet")
    if not sheet_elements:
        raise ValueError("the document has no sheets")

    sheets = []
    for sheet_no, sheet_element in enumerate(sheet_elements, 1):
        attributes = {
            key.rpartition("}")[2]: value for key, value in sheet_element.items()
        }
        rel_type, part = relationships[attributes["id"]]
        with archive.open(part) as xml:
            if rel_type == "worksheet" and sheet_filter(sheet_no, attributes["name"]):
                problem, rows = _select_columns(
                    _parse_rows(xml, shared_strings, epoch), headers
                )
                sheets.append(Sheet(sheet_no, attributes["name"], epoch, problem, rows))
            else:
                expat.ParserCreate().ParseFile(xml)
    return sheets


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: (
            posixpath.basename(rel.attrib["Type"]),
            posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                "/"
            ),
        )
        for rel in relationships
    }


def _text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string, ignoring phonetic runs."""
    if len(item) and item[0].tag.endswith("}t"):
        text = item[0].text or ""
    else:
        text = "".join(run.text or "" for run in item.iterfind("{*}r/{*}t"))
    return (
        _ESCAPED_CHARACTER.sub(lambda m: chr(int(m[1], 16)), text)
        if "_x" in text
        else text
    )


def _iter_row_elements(xml: IO[bytes]) -> Iterator[ElementTree.Element]:
    """Yield a sheet's row elements, parsing in chunks so the full tree is never held in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := xml.read(_CHUNK_BYTES):
        parser.feed(chunk)
        for sheet_data in document.iterfind("*/{*}sheetData"):
            # The last row may be only partially parsed.
            yield from sheet_data[:-1]
            del sheet_data[:-1]
    parser.close()
    yield from document.iterfind("*/{*}sheetData/*")


def _parse_rows(
    xml: IO[bytes], shared_strings: list[str], epoch: datetime
) -> Iterator[tuple]:
    """Yield ``(row_no, texts, numbers)`` for each non-empty row, with values keyed by column index."""
    row_no, column_indices = 0, {}
    for row in _iter_row_elements(xml):
        namespace = row.tag.removesuffix("row")
        value_tag = f"{namespace}v"
        inline_tag = f"{namespace}is"
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no <= _MAX_ROWS:
            raise ValueError(f"there is no row {row_no}")
        column, texts, numbers = 0, {}, {}
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            if letters not in column_indices:
                column_indices[letters] = sum(
                    (ord(c) - 64) * 26**i for i, c in enumerate(letters[::-1])
                )
            column = column_indices[letters] or column + 1
            cell_type = cell.get("t", "n")
            value = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                value = "".join(map(_text, cell.findall(inline_tag)))
            elif cell_type == "s" and value:
                value = shared_strings[int(value)]
            if not value:
                continue
            if cell_type == "n":
                numbers[column] = value
            elif cell_type == "d":
                timestamp = datetime.fromisoformat(value).replace(tzinfo=None)
                numbers[column] = repr((timestamp - epoch) / timedelta(days=1))
            else:
                texts[column] = None if cell_type == "e" else value
        if texts or numbers:
            yield row_no, texts, numbers


def _select_columns(
    rows: Iterator[tuple], headers: Sequence[str]
) -> tuple[str | None, list]:
    """Return ``(None, rows)`` with only the requested columns, or ``(error, [])`` for a bad header."""
    row_no, header_cells, _ = next(rows, (1, {}, {}))
    header_matches = [
        [c for c, text in header_cells.items() if row_no == 1 and text == h]
        for h in headers
    ]
    columns = [matches[0] for matches in header_matches if len(matches) == 1]
    projected_rows = [
        (row_no, list(map(texts.get, columns)), list(map(numbers.get, columns)))
        for row_no, texts, numbers in rows
    ]
    invalid_headers = [
        header for header, matches in zip(headers, header_matches) if len(matches) != 1
    ]
    if invalid_headers:
        return (
            f"row 1 doesn't hold exactly one of each: {', '.join(invalid_headers)}",
            [],
        )
    return None, projected_rows
