"""Decoding uploaded ``.xlsx`` workbooks into sheet rows.

Files are listed and read with Spark's ``binaryFile`` source, so each
workbook is decoded on an executor (``mapInPandas``) with the standard
library's zip and XML readers; only the decoded rows leave the task.
The output has the ``sheet_rows`` layout: file_name (relative to the
folder), sheet, row_no (1 = first row), ledger_id and cells.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_ROWS_SCHEMA = "file_name string, sheet string, row_no int, ledger_id bigint, cells array<string>"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = {"p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_COL = re.compile(r"^([A-Z]+)")
#: The ledger id is the name of the file's folder.
LEDGER_PATTERN = r"(?:^|/)(\d+)/[^/]+$"


def _column_index(ref: str) -> int:
    letters = _COL.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def decode_workbook(data: bytes) -> list[tuple[str, int, list[str]]]:
    """(sheet, row number, cells) for every row of every sheet."""
    out = []
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.findall("m:si", _NS)]
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _PKG_REL)}
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.findall("m:sheets/m:sheet", _NS):
            target = targets[sheet.get(_REL_NS)].lstrip("/")
            path = target if target.startswith("xl/") else f"xl/{target}"
            root = ElementTree.fromstring(z.read(path))
            for row in root.findall("m:sheetData/m:row", _NS):
                values: dict[int, str] = {}
                for c in row.findall("m:c", _NS):
                    kind = c.get("t")
                    v = c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        text = shared[int(v.text)]
                    elif kind == "inlineStr":
                        text = _text_of(c.find("m:is", _NS))
                    else:
                        text = v.text if v is not None and v.text is not None else ""
                    values[_column_index(c.get("r"))] = text
                width = max(values) + 1 if values else 0
                out.append((sheet.get("name"), int(row.get("r")), [values.get(i, "") for i in range(width)]))
    return out


def _decode_batches(ledger_pattern: str):
    pattern = re.compile(ledger_pattern)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for rel, content in zip(batch["rel"], batch["content"]):
                m = pattern.search(rel)
                ledger = int(m.group(1)) if m else None
                for sheet, row_no, cells in decode_workbook(bytes(content)):
                    rows.append((rel, sheet, row_no, ledger, cells))
            yield pd.DataFrame(rows, columns=["file_name", "sheet", "row_no", "ledger_id", "cells"])

    return decode


def decode_workbooks(files: DataFrame, ledger_pattern: str = LEDGER_PATTERN) -> DataFrame:
    """Sheet rows of workbooks given as rows of ``path``, which becomes the file name, and ``content``, the file's bytes."""
    return files.select(F.col("path").alias("rel"), "content").mapInPandas(_decode_batches(ledger_pattern), SHEET_ROWS_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, ledger_pattern: str = LEDGER_PATTERN) -> DataFrame:
    """Sheet rows of every ``.xlsx`` under ``folder``.  The ledger id is
    the number in the file's parent folder name (``<ledger>/<file>``)."""
    root = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
        .load(root)
    )
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(root.split(":", 1)[-1]) + "/", "")
    return decode_workbooks(files.select(rel.alias("path"), "content"), ledger_pattern)
