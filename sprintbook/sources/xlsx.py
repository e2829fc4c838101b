"""A small Office Open XML workbook codec: one worksheet of text, number and boolean cells.

Plan sheets and booking exports need only that much, so the codec builds and reads the
zip parts directly with ``zipfile`` and ``xml.etree``. It runs inside Spark tasks, one
workbook at a time.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable
from itertools import chain
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Characters that XML cannot carry, or that a parser changes, and text that looks like their escape.
_HELD = re.compile("[\\x00-\\x08\\x0b-\\x1f\\ufffe\\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def column_letter(index: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    out = ""
    n = index + 1
    while n:
        n, rem = divmod(n - 1, 26)
        out = chr(65 + rem) + out
    return out


def column_index(ref: str) -> int:
    """Column part of a cell reference to a 0-based index: ``'C7'`` -> 2."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    text = escape(_HELD.sub(lambda m: f"_x{ord(m[0]):04X}_", str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def write_workbook(sheet_name: str, header: list[str], rows: Iterable[list]) -> bytes:
    """Bytes of a workbook whose only worksheet holds ``header`` then ``rows``; None is an empty cell.

    Rows are compressed one by one, so a long sheet is never held as text.
    """
    workbook = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                f'<workbook xmlns="{NS["m"]}" xmlns:r="{REL_NS}"><sheets>'
                f'<sheet name="{escape(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>')
    wb_rels = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
               f'<Relationships xmlns="{PKG_REL_NS}"><Relationship Id="rId1" '
               'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
               'Target="worksheets/sheet1.xml"/></Relationships>')
    root_rels = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                 f'<Relationships xmlns="{PKG_REL_NS}"><Relationship Id="rId1" '
                 'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
                 'Target="xl/workbook.xml"/></Relationships>')
    types = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
             '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
             '<Default Extension="xml" ContentType="application/xml"/>'
             '<Override PartName="/xl/workbook.xml" '
             'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
             '<Override PartName="/xl/worksheets/sheet1.xml" '
             'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
             '</Types>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", types)
        z.writestr("_rels/.rels", root_rels)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", wb_rels)
        with z.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                         f'<worksheet xmlns="{NS["m"]}"><sheetData>').encode())
            for r, values in enumerate(chain([header], rows), start=1):
                cells = "".join(_cell(f"{column_letter(c)}{r}", v) for c, v in enumerate(values))
                sheet.write(f'<row r="{r}">{cells}</row>'.encode())
            sheet.write(b"</sheetData></worksheet>")
    return buf.getvalue()


def _plain(text: str | None) -> str | None:
    """Cell text with ``_x001F_`` and the like turned back into characters."""
    return text and _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text)


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", NS)
    if first is None:
        raise ValueError("workbook has no worksheet")
    rid = first.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("first worksheet has no part")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_plain("".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t"))) for si in root.findall("m:si", NS)]


def _number_text(raw: str) -> str:
    """A stored number as text: integral values without a fraction."""
    if re.fullmatch(r"-?[0-9]+", raw):
        return raw
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value.is_integer() and "e" not in raw.lower():
        return str(int(value))
    return raw


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """Rows of the first worksheet as text: numbers as written, booleans TRUE/FALSE, empty cells None."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{NS['m']}}}row"):
        values: dict[int, str | None] = {}
        for pos, c in enumerate(row.findall("m:c", NS)):
            idx = column_index(c.get("r")) if c.get("r") else pos
            t = c.get("t")
            v = c.find("m:v", NS)
            if t == "inlineStr":
                text = _plain("".join(x.text or "" for x in c.iter(f"{{{NS['m']}}}t")))
            elif t == "s":
                text = shared[int(v.text)] if v is not None else None
            elif t == "b":
                text = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
            elif t in ("str", "e"):
                text = v.text if v is not None else None
            else:
                text = _number_text(v.text) if v is not None and v.text is not None else None
            values[idx] = text if text != "" else None
        r = int(row.get("r")) if row.get("r") else len(rows) + 1
        while len(rows) < r - 1:
            rows.append([])
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows
