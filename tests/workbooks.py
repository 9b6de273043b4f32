"""Helpers for building small Excel workbooks."""

import io
from xml.sax.saxutils import escape
from zipfile import ZipFile

MAIN_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def build_workbook_from_xml(sheets: dict[str, str], **parts: str) -> bytes:
    """Build a workbook from each sheet's row XML and any extra XML parts, such as ``styles``."""
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="r{i}" Target="s{i}.xml"/>' for i in range(len(sheets))
    )
    parts["workbook"] = f"<sheets>{sheets_xml}</sheets>"
    parts |= {
        f"s{i}": f"<sheetData>{rows}</sheetData>"
        for i, rows in enumerate(sheets.values())
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for name, body in parts.items():
            archive.writestr(
                f"xl/{name}.xml",
                f"<part {MAIN_NAMESPACE} {RELATIONSHIPS_NAMESPACE}>{body}</part>",
            )
    return buffer.getvalue()


def workbook(**sheets: str) -> bytes:
    """Build a workbook of text cells from pipe-delimited text, one line per row."""

    def render_cells(line: str) -> str:
        values = (escape(value.strip()) for value in line.split("|"))
        return "".join(
            f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values
        )

    def render_rows(text: str) -> str:
        return "".join(
            f"<row>{render_cells(line)}</row>" for line in text.strip().splitlines()
        )

    return build_workbook_from_xml(
        {name: render_rows(text) for name, text in sheets.items()}
    )
