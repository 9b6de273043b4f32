"""Read XML files with one element per record.

Spark's XML reader still returns the complete records of a truncated file. This module only
accepts files that are entirely well-formed, so it parses each file as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from ingot.functions.text import cell
from ingot.operators.expand import flat_map_column
from ingot.plans.definition import DeclaredColumn
from ingot.session import checkpoint
from ingot.sources.contents import FILE_COLUMNS


def parse_xml_records(
    xml_df: DataFrame, record_path: str, columns: Sequence[DeclaredColumn]
) -> tuple[DataFrame, DataFrame]:
    """Return the records at ``record_path`` under each file's root, and the malformed files.

    Each column holds the trimmed text of its attribute or first matching child element, or null if
    empty. Names are matched literally, including any prefix, without resolving namespaces.
    """
    paths = [column.source_xml_path or column.name for column in columns]

    def parse_file(text: str) -> Iterator[tuple[list[str | None] | None, str | None]]:
        try:
            root = _parse(text)
        except (expat.ExpatError, ValueError) as error:
            yield None, str(error)
        else:
            for record in _descendants(root, record_path):
                yield [_text(record, path) for path in paths], None

    files_df = xml_df.select(*FILE_COLUMNS, "_text")
    parsed_df = flat_map_column(
        files_df, "_text", parse_file, "_values array<string>, problem string"
    )
    # Checkpoint to avoid parsing twice, unless that would persist masked columns in plaintext.
    if not any(column.masked for column in columns):
        parsed_df = checkpoint(parsed_df)
    value_cols = [
        cell(get("_values", i)).alias(column.name) for i, column in enumerate(columns)
    ]
    return (
        parsed_df.where("problem IS NULL").select(*FILE_COLUMNS, *value_cols),
        parsed_df.where("problem IS NOT NULL").select("source_file_path", "problem"),
    )


def _parse(text: str) -> Element:
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler, parser.buffer_text = builder.data, True
    parser.Parse(text, True)
    return builder.close()


def _descendants(parent: Element, path: str) -> list[Element]:
    matches = [parent]
    for tag in path.split("/"):
        matches = [
            child for element in matches for child in element if child.tag == tag
        ]
    return matches


def _text(record: Element, path: str) -> str | None:
    if path.startswith("@"):
        return record.get(path[1:])
    return next(
        ("".join(child.itertext()) for child in _descendants(record, path)), None
    )
