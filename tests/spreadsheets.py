"""Helpers for building minimal ``.xlsx`` files in tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

from airtime.sources.workbooks import HEADERS

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

HEADER = list(HEADERS)

# Styles: 0 = general, 1/2 = built-in date/time, 3/4 = custom date/time, 5 = custom number.
_STYLES_XML = f"""<styleSheet xmlns="{_MAIN_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/><numFmt numFmtId="165" formatCode="[h]:mm"/>
<numFmt numFmtId="166" formatCode="[Red]0.0 &quot;thousand&quot;"/></numFmts><cellXfs>
<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="20"/>
<xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs></styleSheet>"""


def make_sheet_xml(rows: dict[int, list]) -> str:
    """Build worksheet XML from rows keyed by row number.

    Each cell is a string, an ``(attributes, inner XML)`` tuple, or ``None`` to omit it.
    """

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            value = (
                't="inlineStr"',
                f'<is><t xml:space="preserve">{escape(value)}</t></is>',
            )
        return f'<c r="{address}" {value[0]}>{value[1]}</c>'

    def render_row(row_num: int, cells: list) -> str:
        columns = zip("ABCDEFGHIJ", cells)
        elements = [
            render_cell(f"{col}{row_num}", cell)
            for col, cell in columns
            if cell is not None
        ]
        return f'<row r="{row_num}">{"".join(elements)}</row>'

    body = "".join(render_row(row_num, cells) for row_num, cells in rows.items())
    return f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{body}</sheetData></worksheet>'


def make_workbook(
    sheets: dict[str, str], shared_strings: str = "", options: str = ""
) -> bytes:
    """Build a workbook from named :func:`make_sheet_xml` sheets and optional shared strings XML."""

    def render_relationships(entries: list[tuple[str, str]]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(entries)
        )
        return (
            f'<Relationships xmlns="{_PACKAGE_NS}">{"".join(elements)}</Relationships>'
        )

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    targets = [("worksheet", f"worksheets/part{i}.xml") for i in range(len(sheets))]
    parts = {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{options}'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            [
                *targets,
                ("styles", "styles.xml"),
                ("sharedStrings", "/xl/sharedStrings.xml"),
            ]
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{shared_strings}</sst>',
        **{f"xl/worksheets/part{i}.xml": xml for i, xml in enumerate(sheets.values())},
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_ratings_workbook(*rows: list) -> bytes:
    """Build a valid ratings workbook with the given data rows."""
    return make_workbook(
        {"Sheet1": make_sheet_xml(dict(enumerate([HEADER, *rows], 1)))}
    )


def make_large_workbook(num_rows: int) -> bytes:
    """Build a ratings workbook in which each row has a unique ID stored as a shared string."""
    row_template = (
        '<row><c t="s"><v>{0}</v></c><c t="s"><v>0</v></c><c t="s"><v>1</v></c>'
        '<c r="F{1}"><v>{0}.5</v></c></row>'
    )
    templates = {"</sst>": "<si><t>record {0}</t></si>", "</sheetData>": row_template}
    base_archive = zipfile.ZipFile(io.BytesIO(make_ratings_workbook()))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name in base_archive.namelist():
            xml = base_archive.read(name).decode()
            with archive.open(name, "w") as part:
                for tag in filter(xml.__contains__, templates):
                    part.write(xml[: xml.index(tag)].encode())
                    for batch_start in range(0, num_rows, 1000):
                        batch = range(batch_start, min(batch_start + 1000, num_rows))
                        part.write(
                            "".join(
                                templates[tag].format(n, n + 2) for n in batch
                            ).encode()
                        )
                    xml = xml[xml.index(tag) :]
                part.write(xml.encode())
    return buffer.getvalue()
