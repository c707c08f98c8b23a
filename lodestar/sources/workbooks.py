"""Spreadsheet workbooks (.xlsx): every sheet of every file as rows.

Files are listed with the binary file source and parsed on executors, one
workbook per row, with the standard library's zip and XML readers.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def parse_workbook(data: bytes) -> Iterator[tuple[str, list[list[str | None]]]]:
    """Yield (sheet name, rows of cell text) for each sheet of a workbook."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", NS)}
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        for sheet in book.find("m:sheets", NS).findall("m:sheet", NS):
            rid = sheet.get(f"{{{NS['r']}}}id")
            path = target[rid].lstrip("/")
            path = path if path.startswith("xl/") else f"xl/{path}"
            root = ElementTree.fromstring(zf.read(path))
            rows = []
            for row in root.iter(f"{{{NS['m']}}}row"):
                cells: dict[int, str | None] = {}
                for c in row.findall("m:c", NS):
                    kind = c.get("t")
                    if kind == "inlineStr":
                        value = _text(c.find("m:is", NS))
                    else:
                        v = c.find("m:v", NS)
                        value = None if v is None else v.text
                        if kind == "s" and value is not None:
                            value = shared[int(value)]
                    cells[_column_index(c.get("r"))] = value
                width = max(cells) + 1 if cells else 0
                rows.append([cells.get(i) for i in range(width)])
            yield sheet.get("name"), rows


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Rows of every sheet of every workbook under ``path``.

    The first row of a sheet is its header; ``columns`` are taken by header
    name as text. Each row is tagged with ``file_name`` and ``sheet_name``.
    """
    columns = list(columns)
    out_schema = ", ".join([f"`{c}` string" for c in columns] + ["file_name string", "sheet_name string"])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                name = file_path.rsplit("/", 1)[-1]
                for sheet, rows in parse_workbook(bytes(content)):
                    if not rows:
                        continue
                    header = rows[0]
                    pos = {h: i for i, h in enumerate(header)}
                    data = {c: [r[pos[c]] if c in pos and pos[c] < len(r) else None for r in rows[1:]]
                            for c in columns}
                    frame = pd.DataFrame(data, columns=columns, dtype="object")
                    frame["file_name"] = name
                    frame["sheet_name"] = sheet
                    yield frame

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option(
        "recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInPandas(parse, out_schema)
