"""Read classification workbooks (``.xlsx``) from a folder as a table.

Spark has no spreadsheet source, so each workbook is loaded whole as a
binary file and decoded on an executor by :func:`decode_workbook`, inside
``mapInArrow``: workbooks are decoded in parallel, one task per file, and
nothing passes through the driver.  A workbook is a zip of XML parts; only
its first sheet is read.  Cells come out as text and are cast in Spark to
the requested schema, so a number stored as ``3.0`` still becomes ``3``.

Covered: the first sheet as listed in the workbook, its header row, shared
and inline strings (rich-text runs joined), booleans, numbers, cached
formula results, error cells (null), and skipped cells (null).
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructField, StructType

from crosswalk.schemas import EXPORT_SCHEMA
from crosswalk.session import path_exists

_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)")
BATCH_ROWS = 8192


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _unescape(text: str) -> str:
    """Undo the ``_xHHHH_`` escapes spreadsheets use for characters XML cannot hold."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _text_of(elem) -> str:
    """Concatenated ``<t>`` texts of a string item (plain or rich-text runs)."""
    return _unescape("".join(t.text or "" for t in elem.iter() if _local(t.tag) == "t"))


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheet = next(e for e in workbook.iter() if _local(e.tag) == "sheet")
    rel_id = next(v for k, v in sheet.attrib.items() if _local(k) == "id")
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(e.get("Target") for e in rels.iter() if _local(e.tag) == "Relationship" and e.get("Id") == rel_id)
    return target.lstrip("/") if target.startswith("/") else "xl/" + target


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root if _local(si.tag) == "si"]


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = next((e for e in cell if _local(e.tag) == "is"), None)
        return None if inline is None else _text_of(inline)
    value = next((e.text for e in cell if _local(e.tag) == "v"), None)
    if value is None or kind == "e":
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return "TRUE" if value.strip() == "1" else "FALSE"
    if kind == "str":
        return _unescape(value)
    return value


def decode_workbook(content: bytes) -> Iterator[list[str | None]]:
    """Rows of the first sheet as lists of cell texts (header row included)."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(archive)
    with archive.open(_first_sheet_path(archive)) as sheet:
        for _, elem in ElementTree.iterparse(sheet, events=("end",)):
            if _local(elem.tag) != "row":
                continue
            values: list[str | None] = []
            for position, cell in enumerate(c for c in elem if _local(c.tag) == "c"):
                ref = cell.get("r")
                index = _column_index(ref) if ref else position
                if index >= len(values):
                    values.extend([None] * (index + 1 - len(values)))
                values[index] = _cell_value(cell, shared)
            elem.clear()
            yield values


# Headers of the published workbook that the export's columns name more simply.
HEADERS = {"Foundation URI": "FoundationURI", "Linearization (release) URI": "LinearizationURI"}


def _decode_batches(columns: list[str]):
    import pyarrow as pa

    def decode(batches):
        for batch in batches:
            for content in batch.column("content").to_pylist():
                rows = decode_workbook(content)
                header = next(rows, None)
                if header is None:
                    continue
                position = {HEADERS.get(name, name): i for i, name in enumerate(header) if name is not None}
                picks = [position.get(c) for c in columns]
                buffer: list[list[str | None]] = [[] for _ in columns]
                for row in rows:
                    if not any(v is not None for v in row):
                        continue
                    for out, pick in zip(buffer, picks):
                        out.append(row[pick] if pick is not None and pick < len(row) else None)
                    if len(buffer[0]) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(b, pa.string()) for b in buffer], names=columns)
                        buffer = [[] for _ in columns]
                if buffer[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(b, pa.string()) for b in buffer], names=columns)

    return decode


def _cast(name: str, dtype) -> F.Column:
    if isinstance(dtype, (LongType, IntegerType, ShortType)):
        # Spreadsheet numbers are floating point text ("3" or "3.0").
        return F.col(name).cast(DoubleType()).cast(dtype).alias(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.col(name).cast(dtype).alias(name)
    return F.col(name).cast(dtype).alias(name)


def read_workbooks(
    spark: SparkSession, folder: str, schema: StructType = EXPORT_SCHEMA, glob: str = "*.xlsx"
) -> DataFrame:
    """One row per data row of the first sheet of every workbook in ``folder``.

    Columns are matched to header names; a column missing from a workbook is
    null.  Text is neither trimmed nor re-cased.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("content")
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    decoded = files.mapInArrow(_decode_batches(schema.names), text_schema)
    return decoded.select(*[_cast(f.name, f.dataType) for f in schema.fields])


def read_workbook(spark: SparkSession, path: str, schema: StructType = EXPORT_SCHEMA) -> DataFrame:
    """The data rows of one workbook's first sheet; fails when the workbook is missing."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"missing workbook: {path}")
    folder, _, name = path.rpartition("/")
    return read_workbooks(spark, folder, schema, name)
