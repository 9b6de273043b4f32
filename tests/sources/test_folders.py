"""Tests for file system sources. The corrupt files are synthetic test data."""

import csv
import io
import os
import random
import re
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest

from ingot import DropZone, FileFolder
from ingot.errors import SchemaError
from ingot.sources.delimited import Dialect
from tests.support import (
    assert_same_rows,
    make_definition,
    get_query_plan,
    collect_rows,
)
from tests.workbooks import build_workbook_from_xml, workbook

ID = {"id": {"type": "string", "nullable": False}}


@pytest.fixture
def load(loader, tmp_path):
    """Provide a helper that writes and ingests files, returning loaded rows and rejected file names."""

    def write_and_load(files, columns, schema_policy=None, **extraction):
        source_dir = tmp_path / "drop zone"
        source_dir.mkdir()
        for name, content in files.items():
            (source_dir / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        extraction = {"file_type": "csv", "path": str(source_dir)} | extraction
        definition = make_definition(
            extraction, columns, source_type="file", schema_policy=schema_policy
        )
        result = loader.run(
            definition, FileFolder(large_file_bytes=2000)
        ).require_success()
        report_df = loader.bronze(definition).report(
            "rejected_files", [result.manifest]
        )
        rejected_files = (
            {path.split("/")[-1] for path, _ in collect_rows(report_df)}
            if report_df
            else set()
        )
        return loader.landed(definition, result), rejected_files

    return write_and_load


def test_each_csv_file_is_parsed_with_its_own_header(load):
    files = {
        "a.csv": "\ufeffID,Created Date,Name\r\n"
        '007,2026-05-01,"Two\nLines, ""Ltd"""\r\n\r\nNA,x\r\n',
        "b.csv": "\nname,id,Id\nZoë,8,9,surplus\n",
        "c.csv": "name\nno id\n",
        "d.csv.tmp": "id\nunfinished",
    }
    columns = ID | {"created_date": {"type": "date"}}
    loaded_df, rejected_files = load(files, columns, expected_file_pattern="*.csv")
    assert_same_rows(
        loaded_df.select("source_file_name", "id", "created_date", "name", "id_2"),
        [
            ("a.csv", "007", date(2026, 5, 1), 'Two\nLines, "Ltd"', None),
            ("a.csv", None, None, None, None),
            ("b.csv", "8", None, "Zoë", "9"),
        ],
    )
    assert rejected_files == {"c.csv"}


@pytest.mark.parametrize(
    ("name", "is_split"), [('one;"line"', True), ("two\n7;lines", False)]
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    load, configure, name, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    rows = [(str(i), name if i == 900 else "é") for i in range(1000)]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows([("id", "name"), *rows])
    files = {"a.csv": buffer.getvalue().encode("latin-1")}
    loaded_df, _ = load(files, ID, delimiter=";", encoding="latin-1")
    assert_same_rows(loaded_df.select("id", "name"), rows)
    assert (len(loaded_df.inputFiles()) > 1) == is_split


@pytest.mark.parametrize("block_bytes", [23, 150])
def test_multiline_records_are_reassembled_per_block(
    spark, configure, tmp_path, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    long_field = '"' + 'a,""b""\n\n' * 25 + '"'
    values = [
        long_field,
        "plain",
        '"x\r\ny"',
        '",\n",",\n"',
        'stray"quote',
        long_field,
        '"\n"',
    ]
    records = ['id,"na\nme"\n', *(f"{n},{value}\n" for n, value in enumerate(values))]
    records += ['8,"unclosed\n', *(f"{n},after\n" for n in range(9, 30)), "30,last"]
    (path := tmp_path / "a.csv").write_bytes(("\r\n" * 30 + "".join(records)).encode())
    definition = make_definition(
        {"file_type": "csv", "path": str(path)}, ID, source_type="file"
    )
    run = SimpleNamespace(spark=spark, definition=definition)
    source = FileFolder()
    paths = [source.whole_files(spark, definition.extraction).first().file_path]
    records_df = source._pieced_records(run, Dialect(), paths)
    expected = [(text, n == 0) for n, text in enumerate(records)]
    assert_same_rows(records_df.select("_text", "_is_first"), expected)
    line_windows = re.findall(
        r"windowspecdefinition\(([^()]*)_place#", get_query_plan(records_df)
    )
    assert line_windows and all(
        "block#" in partition_keys for partition_keys in line_windows
    )


@pytest.mark.parametrize("dialect", [{}, {"header": False, "escape_char": "\\"}])
def test_csv_parsing_is_consistent_across_sources_and_size_thresholds(
    spark, loader, tmp_path, dialect
):
    file_contents = [
        "id,name\r\n1,a\n2,b\n3,c\r\n4,d\r\n",
        "id,name\n1,a\r\n2,b\r3\n4,c\r",
        '\ufeff\n"id","na\nme"\n1,"two\r\n\nlines"\n \n\ufeff2,"x""\n",",\n"\n',
        'id,name\n1,"unclosed\n2,b\n',
        'id,name\n1,"unclosed\n2,b\n3,""\n',
    ]
    rng = random.Random(0)
    for tokens in (['"', '""', "\\", "\r", " ", "#"], ['"q,""r"', '""', " b ", "#"]):
        for _ in range(60):
            fields = rng.choices([*tokens, "a", "é", ""], k=10)
            separators = rng.choices(
                [",", ",", "\n", "\r\n", *[""] * ('"' in tokens)], k=10
            )
            file_contents.append(
                "id,name\n" + "".join(map(str.__add__, fields, separators))
            )
    (source_dir := tmp_path / "drop").mkdir()
    for i, content in enumerate(file_contents):
        (source_dir / f"{i}.csv").write_bytes(content.encode())
    extraction = {"file_type": "csv", "path": str(source_dir)} | dialect
    columns = dict.fromkeys(["id", "name"], {"type": "string"})

    def load_rows(source, **overrides):
        definition = make_definition(
            extraction | overrides, columns, source_type="file"
        )
        loaded_df = loader.landed(definition, loader.run(definition, source))
        return loaded_df.select("source_file_name", "id", "name")

    expected = collect_rows(
        load_rows(DropZone(FileFolder().whole_files(spark, extraction)), path="*")
    )
    assert {("0.csv", "2", "b"), ("1.csv", "1", "a"), ("3.csv", "2", "b")} < set(
        expected
    )
    for large_file_bytes in (0, 1 << 20):
        assert_same_rows(
            load_rows(FileFolder(large_file_bytes=large_file_bytes)), expected
        )


def test_rejects_file_missing_masked_column(load):
    columns = {"tax_id": {"type": "string", "mask_policy": "redact"}}
    loaded_df, rejected_files = load(
        {"a.csv": "Tax ID\n1", "b.csv": "Tax No\n2"}, columns
    )
    assert (
        rejected_files == {"b.csv"}
        and loaded_df.count() == 1
        and "tax_no" not in loaded_df.columns
    )


def test_corrupt_json_line_is_redacted_if_any_column_is_masked(load):
    columns = {"name": {"type": "string", "mask_policy": "hash"}}
    loaded_df, _ = load(
        {"a.jsonl": '{"name": "Zoe Quill", "cut'}, columns, file_type="json"
    )
    assert_same_rows(loaded_df.select("corrupt_line"), [("***REDACTED***",)])


def test_xml_names_match_literally_including_namespace_prefix(load):
    files = {
        "a.xml": '<all xmlns="urn:x" xmlns:m="urn:m"><one><m:id>1</m:id></one></all>'
    }
    columns = {"id": {"type": "integer", "source_xml_path": "m:id"}}
    loaded_df, _ = load(files, columns, file_type="xml", record_element="one")
    assert_same_rows(loaded_df.select("id"), [(1,)])


def test_csv_without_header_or_schema_gets_positional_names_and_inferred_types(load):
    files = {"a.csv": "1,2026-01-01,x\n2.5,,y\n"}
    loaded_df, _ = load(files, None, {"infer_types": True}, header=False)
    assert_same_rows(
        loaded_df.select("0", "1", "2"),
        [(1.0, date(2026, 1, 1), "x"), (2.5, None, "y")],
    )


def test_full_load_fails_without_valid_files(load):
    with pytest.raises(SchemaError, match="Lacks the required column id"):
        load({"a.csv": "name\nx\n"}, ID)


def test_missing_path_fails_run(loader, tmp_path):
    definition = make_definition(
        {"file_type": "csv", "path": f"{tmp_path}/absent"}, source_type="file"
    )
    assert loader.run(definition).status == "FAILED"


def test_supports_file_modification_time_as_watermark(loader, tmp_path):
    extraction = {"file_type": "csv", "path": f"{tmp_path}/*.csv"}
    extraction["incremental_column"] = "source_file_modified_timestamp"
    definition = make_definition(
        extraction, ID, source_type="file", load_strategy="incremental"
    )
    for mtime in (1, 2, 3):
        (tmp_path / f"{mtime}.csv").write_text(f"id\n{mtime}")
        os.utime(tmp_path / f"{mtime}.csv", (mtime, mtime))
        result = loader.run(definition).require_success()
    bronze = loader.bronze(definition)
    assert_same_rows(bronze.read().select("id"), [("1",), ("2",), ("3",)])
    scanned_files_df = bronze.report("file_headers", [result.manifest]).select(
        "source_file_name"
    )
    assert_same_rows(scanned_files_df, [("2.csv",), ("3.csv",)])


def test_fixed_width_positions_count_characters(load):
    columns = {"id": {"type": "string", "positions": "1-3"}}
    columns |= {"amount": {"type": "decimal", "positions": "4-8"}}
    loaded_df, _ = load(
        {"a.dat": "éé -01.5 rest\r\n  \nx"}, columns, file_type="fixed_width"
    )
    assert_same_rows(loaded_df.select("id", "amount"), [("éé", -1.5), ("x", None)])


def test_corrupt_json_lines_are_preserved(load):
    columns = {"id": {"type": "integer", "source_json_path": "meter.id"}}
    loaded_df, _ = load(
        {"a.jsonl": '{"meter": {"id": "15"}}\n{"meter'}, columns, file_type="json"
    )
    assert_same_rows(
        loaded_df.select("id", "corrupt_line"), [(15, None), (None, '{"meter')]
    )


def test_rejects_entire_xml_file_when_truncated(load):
    files = {"a.xml": '<all><one id="1"/><one/></all>', "b.xml": '<all><one id="2"/>'}
    columns = {"id": {"type": "integer", "source_xml_path": "@id"}}
    loaded_df, rejected_files = load(
        files, columns, file_type="xml", record_element="one"
    )
    assert_same_rows(loaded_df.select("id"), [(1,), (None,)])
    assert rejected_files == {"b.xml"}


def test_excel_cells_are_parsed_by_type_and_style(load):
    rows_xml = """
        <row r="2"><c r="A2" t="s"><v>0</v></c><c t="s"><v>1</v></c>
            <c r="AA2" t="s"><v>2</v></c></row>
        <row r="3"><c><v>7</v></c><c s="1"><v>46143.5</v></c><c r="AA3" t="b"><v>1</v></c></row>
        <row r="4"><c r="B4"/></row>
        <row r="9"><c t="str"><f>1+1</f><v>two</v></c><c t="e"><v>#N/A</v></c></row>"""
    content = build_workbook_from_xml(
        {"Notes": "", "Data": rows_xml},
        sharedStrings="<si><t>ID</t></si><si><r><t>Seen </t></r><r><t>At</t></r></si>"
        "<si><t>Active?</t></si>",
        styles='<numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm"/></numFmts>'
        '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs>',
    )
    files = {
        "a.xlsx": content,
        "b.xlsx": content[:99],
        "c.xlsx": workbook(Data="name\nx"),
    }
    columns = ID | {"seen_at": {"type": "timestamp"}, "active": {"type": "boolean"}}
    loaded_df, rejected_files = load(
        files, columns, file_type="excel", sheet_name="Data"
    )
    assert_same_rows(
        loaded_df.select("source_record_no", "id", "seen_at", "active"),
        [(3, "7", datetime(2026, 5, 1, 12, tzinfo=UTC), True), (9, "two", None, None)],
    )
    assert rejected_files == {"b.xlsx", "c.xlsx"}
