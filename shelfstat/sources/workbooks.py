"""Workbook (.xlsx) files as rows of one named sheet.

A workbook is a zip of XML parts. Each file is decoded whole by one Python
task (``mapInPandas``), so parallelism is per file and a task holds one file
at a time. A sheet is read through once to see that it is whole; then its rows
stream out in bounded chunks. Values come out as text, as the sheet stores
them, and typing is left to the cleaning expressions:

- shared and inline strings as written (rich-text runs joined);
- numbers as their stored literal; date-formatted numbers as yyyy-mm-dd in
  the file's date system (1900 or 1904); formulas as their cached value;
- error cells and omitted cells as null.

Files without the wanted sheet are reported as records of their own (path
and sheet names) from the same pass, so every file is read exactly once.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

DEFAULT_SHEET = "Raw Data_Cleaned"
# Columns of the sales sheet, as named after header normalisation.
SALES_SHEET_COLUMNS = ("week_end", "week", "franchise", "sku", "st_units", "st_retail_usd", "year")

# Built-in number formats that show dates or times (ECMA-376 18.8.30).
BUILTIN_DATE_FORMATS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 45, 46, 47, 50, 51, 52, 53, 54, 55, 56, 57, 58])

CHUNK_ROWS = 20000
KIND_ROW = "row"
KIND_MISSING_SHEET = "missing_sheet"
KIND_UNREADABLE = "unreadable"


def normalize_header(name: str | None) -> str | None:
    """'Week End' -> 'week_end', 'ST_Retail_$' -> 'st_retail_usd'."""
    if name is None:
        return None
    return name.strip().lower().replace(" ", "_").replace("$", "usd")


def decoded_schema(columns: tuple[str, ...] = SALES_SHEET_COLUMNS, rest: str | None = None) -> T.StructType:
    fields = [T.StructField("kind", T.StringType()), T.StructField("path", T.StringType()), T.StructField("row", T.IntegerType())]
    fields += [T.StructField(c, T.StringType()) for c in columns]
    if rest:
        fields.append(T.StructField(rest, T.MapType(T.StringType(), T.StringType())))
    fields += [T.StructField("sheets", T.ArrayType(T.StringType())), T.StructField("error", T.StringType())]
    return T.StructType(fields)


def _is_date_code(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", code)
    return re.search(r"[dmyhs]", stripped, flags=re.IGNORECASE) is not None


def _text_of(elem: ET.Element) -> str:
    """Text of a string item: its <t>, or its runs' <t>, without phonetics."""
    parts = []
    for child in elem:
        tag = child.tag
        if tag == MAIN_NS + "t":
            parts.append(child.text or "")
        elif tag == MAIN_NS + "r":
            for t in child.iter(MAIN_NS + "t"):
                parts.append(t.text or "")
    return "".join(parts)


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def serial_to_date(serial: float, date1904: bool) -> str | None:
    """A spreadsheet day serial as yyyy-mm-dd (time of day dropped)."""
    days = int(serial // 1)
    if date1904:
        base = dt.date(1904, 1, 1)
    elif days < 60:
        base = dt.date(1899, 12, 31)
    elif days == 60:
        return None  # 1900-02-29 exists only in the 1900 system's calendar
    else:
        base = dt.date(1899, 12, 30)
    try:
        return (base + dt.timedelta(days=days)).isoformat()
    except OverflowError:
        return None


class Workbook:
    """The parts of one workbook needed to read a sheet's values."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        wb = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = wb.find(MAIN_NS + "workbookPr")
        self.date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
        targets = {}
        rel_types = {}
        rels_name = "xl/_rels/workbook.xml.rels"
        if rels_name in self.zip.namelist():
            for rel in ET.fromstring(self.zip.read(rels_name)):
                target = rel.get("Target", "")
                path = target.lstrip("/") if target.startswith("/") else "xl/" + target
                targets[rel.get("Id")] = path
                rel_types[rel.get("Type", "").rsplit("/", 1)[-1]] = path
        self.sheets: list[tuple[str, str | None]] = []
        sheets = wb.find(MAIN_NS + "sheets")
        for s in sheets if sheets is not None else []:
            self.sheets.append((s.get("name"), targets.get(s.get(REL_NS + "id"))))
        self.shared = self._shared_strings(rel_types.get("sharedStrings", "xl/sharedStrings.xml"))
        self.date_styles = self._date_styles(rel_types.get("styles", "xl/styles.xml"))

    def sheet_names(self) -> list[str]:
        return [name for name, _ in self.sheets]

    def _shared_strings(self, part: str) -> list[str]:
        if part not in self.zip.namelist():
            return []
        out = []
        with self.zip.open(part) as f:
            for _, elem in ET.iterparse(f):
                if elem.tag == MAIN_NS + "si":
                    out.append(_text_of(elem))
                    elem.clear()
        return out

    def _date_styles(self, part: str) -> set[int]:
        if part not in self.zip.namelist():
            return set()
        root = ET.fromstring(self.zip.read(part))
        custom = {}
        fmts = root.find(MAIN_NS + "numFmts")
        for fmt in fmts if fmts is not None else []:
            custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode", "")
        dated = set()
        xfs = root.find(MAIN_NS + "cellXfs")
        for i, xf in enumerate(xfs if xfs is not None else []):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_code(custom[fid])):
                dated.add(i)
        return dated

    def _cell_value(self, c: ET.Element) -> str | None:
        kind = c.get("t", "n")
        v = c.find(MAIN_NS + "v")
        text = v.text if v is not None else None
        if kind == "s":
            return self.shared[int(text)] if text is not None else None
        if kind == "inlineStr":
            node = c.find(MAIN_NS + "is")
            return _text_of(node) if node is not None else None
        if kind == "e":
            return None
        if kind == "b":
            return None if text is None else ("TRUE" if text.strip() == "1" else "FALSE")
        if kind in ("str", "d"):
            return text
        if text is None:
            return None
        if int(c.get("s", "0")) in self.date_styles:
            try:
                return serial_to_date(float(text), self.date1904)
            except ValueError:
                return text
        return text

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str | None]]]:
        """(sheet row number, {column index: value}) for every stored row."""
        part = dict(self.sheets)[sheet]
        with self.zip.open(part) as f:
            counter = 0
            for _, elem in ET.iterparse(f):
                if elem.tag != MAIN_NS + "row":
                    continue
                counter = int(elem.get("r", counter + 1))
                values = {}
                position = -1
                for c in elem.iter(MAIN_NS + "c"):
                    ref = c.get("r")
                    position = _column_index(ref) if ref else position + 1
                    values[position] = self._cell_value(c)
                yield counter, values
                elem.clear()


def decode_file(path: str, content: bytes, sheet: str, columns: tuple[str, ...], rest: str | None = None) -> Iterator[pd.DataFrame]:
    """Records of one file: its sheet rows, or one record saying why not.

    A file whose sheet breaks off is unreadable as a whole and gives no rows.
    """
    names = decoded_schema(columns, rest).names

    def problem(kind: str, sheets: list[str] | None, message: str) -> pd.DataFrame:
        record = dict.fromkeys(names) | {"kind": kind, "path": path, "sheets": sheets, "error": f"{path}: {message}"}
        return pd.DataFrame([[record[name] for name in names]], columns=names)

    try:
        book = Workbook(content)
        if sheet in book.sheet_names():
            for _ in book.rows(sheet):
                pass
    except (zipfile.BadZipFile, zlib.error, EOFError, KeyError, IndexError, ET.ParseError, ValueError) as exc:
        yield problem(KIND_UNREADABLE, None, str(exc))
        return
    if sheet not in book.sheet_names():
        message = f"no sheet named {sheet!r} (sheets: {', '.join(book.sheet_names())})"
        yield problem(KIND_MISSING_SHEET, book.sheet_names(), message)
        return
    yield from _sheet_frames(book, path, sheet, columns, rest, names)


def _sheet_frames(
    book: Workbook, path: str, sheet: str, columns: tuple[str, ...], rest: str | None, names: list[str]
) -> Iterator[pd.DataFrame]:
    positions: dict[str, int] | None = None
    others: dict[str, int] = {}
    batch = []
    for number, values in book.rows(sheet):
        if positions is None:
            positions = {}
            for idx, name in sorted(values.items()):
                key = normalize_header(name)
                if key is not None and key not in positions:
                    positions[key] = idx
            others = {key: idx for key, idx in positions.items() if key not in columns}
            continue
        cells = [values.get(positions[c]) if c in positions else None for c in columns]
        if rest:
            cells.append({key: values[idx] for key, idx in others.items() if values.get(idx) is not None})
        batch.append([KIND_ROW, path, number, *cells, None, None])
        if len(batch) >= CHUNK_ROWS:
            yield pd.DataFrame(batch, columns=names)
            batch = []
    if batch:
        yield pd.DataFrame(batch, columns=names)


def decode_workbooks(
    files: DataFrame,
    sheet: str = DEFAULT_SHEET,
    columns: tuple[str, ...] = SALES_SHEET_COLUMNS,
    path_col: str = "path",
    content_col: str = "content",
    rest: str | None = None,
) -> DataFrame:
    """One pass over workbook files: sheet rows plus one record per bad file.

    ``files`` has one row per file with its path and bytes, such as
    ``spark.read.format("binaryFile").load(folder)`` or a table of files.
    ``kind`` tells rows ('row') from files lacking the sheet ('missing_sheet')
    or unreadable ones ('unreadable'). With ``rest``, a map column of that name
    holds the cells of all further header columns; empty ones have no entry.
    """
    schema = decoded_schema(columns, rest)
    names = [f.name for f in schema.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf[path_col], pdf[content_col]):
                for out in decode_file(path, bytes(content), sheet, columns, rest):
                    yield out[names]

    return files.select(path_col, content_col).mapInPandas(decode, schema)


def sheet_rows(decoded: DataFrame, columns: tuple[str, ...] = SALES_SHEET_COLUMNS) -> DataFrame:
    """Sheet rows: path, row and the text columns."""
    return decoded.where(F.col("kind") == KIND_ROW).select("path", "row", *columns)


def missing_sheets(decoded: DataFrame) -> DataFrame:
    """Files whose workbook has no sheet of the wanted name: path, sheets."""
    return decoded.where(F.col("kind") == KIND_MISSING_SHEET).select("path", "sheets")


def file_errors(decoded: DataFrame) -> DataFrame:
    """One error per file that lacks the sheet or cannot be read."""
    return decoded.where(F.col("kind") != KIND_ROW).select("path", "kind", "error")


def typed_year(c: F.Column) -> F.Column:
    """A year cell's text as an integer when it is a whole plain number."""
    from shelfstat.functions.parsing import parse_number_text

    v = parse_number_text(c)
    return F.when(v == F.floor(v), v.try_cast(T.IntegerType())).otherwise(F.lit(None).cast(T.IntegerType()))


def sales_rows(rows: DataFrame, *keep: str) -> DataFrame:
    """Workbook rows as a raw sales feed: year as an integer, no row number, and no path unless it is to be kept."""
    return rows.select(
        *keep, "week_end", "week", "franchise", "sku", "st_units", "st_retail_usd", typed_year(F.col("year")).alias("year")
    )


def workbook_sheets(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """(path, sheets): every file's sheet names in workbook order.

    Reads each file's workbook part, shared strings and styles, not its sheets.
    """
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("sheets", T.ArrayType(T.StringType())), T.StructField("error", T.StringType())])

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content in zip(pdf[path_col], pdf[content_col]):
                try:
                    out.append((path, Workbook(bytes(content)).sheet_names(), None))
                except (zipfile.BadZipFile, KeyError, ET.ParseError, ValueError) as exc:
                    out.append((path, None, f"{path}: {exc}"))
            yield pd.DataFrame(out, columns=["path", "sheets", "error"])

    return files.select(path_col, content_col).mapInPandas(names, schema)
