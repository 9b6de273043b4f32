"""Reference implementations of the jobs that process landed files."""

import csv
import io
import re
from datetime import date, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force.values import (
    NOW,
    TYPES,
    base_name,
    cell,
    document,
    extract_fields,
    first_true_label,
    deduplicate_names,
    trim,
    typed,
)

NULL_MARKERS = ("NA", "N/A", "n/a", "null", "NULL", "NaN", "None", "")
CUSTOMER = {
    "customer_id": "string",
    "customer_name": "string",
    "created_date": "date",
    "updated_timestamp": "timestamp",
}


def feed(tables, name):
    return [file for file in tables["landed_files"] if file.feed == name]


def decode_file(file):
    encoding = "latin-1" if file.text_encoding == "latin-1" else "utf-8"
    return file.file_content.removeprefix(b"\xef\xbb\xbf").decode(encoding, "replace")


def get_delimiter(file):
    return file.field_delimiter if len(file.field_delimiter or "") == 1 else ","


def read_lines(file):
    return [line for line in re.split("\r?\n", decode_file(file)) if line]


def parse_csv(file):
    """Return a CSV file's normalized header and its records as dicts keyed by column name."""
    reader = csv.reader(
        io.StringIO(decode_file(file), newline=""), delimiter=get_delimiter(file)
    )
    raw_header, *rows = [row for row in reader if row] or [[]]
    header = deduplicate_names(map(base_name, raw_header))
    named_rows = (zip(header, row, strict=False) for row in rows)
    return header, [
        {name: text for name, text in row if text not in NULL_MARKERS}
        for row in named_rows
    ]


def customers(tables):
    for file in feed(tables, "customers"):
        header, records = parse_csv(file)
        if "customer_id" in header:
            for record_no, record in enumerate(records, 1):
                yield file, record_no, record


def ingest_csv_files(tables):
    run_metadata = (
        "run-0001",
        NOW.isoformat(),
        "drop_zone",
        "file",
        "customers",
        "full",
    )
    for file, _, record in customers(tables):
        name = file.file_path.split("/")[-1]
        lineage = (
            file.file_path,
            name,
            len(file.file_content),
            file.modified_at.isoformat(),
        )
        yield *extract_fields(record, CUSTOMER), *lineage, *run_metadata


def stream_csv_files(tables):
    schema = {
        name: data_type
        for name, data_type in CUSTOMER.items()
        if name != "created_date"
    }
    for file, record_no, record in customers(tables):
        yield file.file_path, record_no, *extract_fields(record, schema)


def bronze_read_evolved(tables):
    schema = {"annual_kwh": "decimal", "meter_count": "integer", "is_active": "boolean"}
    for file, _, record in customers(tables):
        if file.modified_at.year == 2026 and file.modified_at.month in (2, 3, 5, 6):
            month = f"{file.modified_at:%m}"
            yield month, file.file_path, record.get("customer_id"), *extract_fields(
                record, schema
            )


def csv_header_drift(tables):
    for file in feed(tables, "customers"):
        header, records = parse_csv(file)
        missing = sorted(CUSTOMER.keys() - header)
        added = sorted(header - CUSTOMER.keys())
        statuses = {
            "rejected": "customer_id" in missing,
            "evolved": added,
            "padded": missing,
        }
        status = first_true_label(statuses, "unchanged")
        yield file.file_path, len(header), ",".join(missing), ",".join(added), len(
            records
        ), status


def csv_infer_column_types(tables):
    for file in feed(tables, "customers"):
        header, records = parse_csv(file)
        for name in header:
            values = [record[name] for record in records if name in record]
            castable = {
                data_type: values
                and all(typed(value, data_type) is not None for value in values)
                for data_type in ("bigint", "float", "boolean", "date", "timestamp")
            }
            null_count = len(records) - len(values)
            yield file.file_path, name, first_true_label(castable, "string"), len(
                values
            ), null_count


def split_escaped_fields(line, delimiter):
    fields = [""]
    in_quotes = False
    at_field_start = True
    characters = iter(line)
    for character in characters:
        if in_quotes and character == "\\":
            next_character = next(characters, "")
            fields[-1] += (
                next_character
                if next_character in '"\\'
                else character + next_character
            )
        elif character == '"' and (in_quotes or at_field_start):
            in_quotes = not in_quotes
        elif character == delimiter and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
        at_field_start = character == delimiter and not in_quotes
    return fields


def scan_delimited_files(tables):
    data_types = (*TYPES, "string")
    for file in feed(tables, "readings"):
        for line in read_lines(file) if file.file_path.endswith(".txt") else ():
            padded = (split_escaped_fields(line, get_delimiter(file)) + [""] * 9)[:9]
            raw_values = [None if text in NULL_MARKERS else text for text in padded]
            values = list(map(typed, raw_values, data_types))
            yield file.file_path, *values, values.count(None) - raw_values.count(None)


def scan_fixed_width_files(tables):
    for file in feed(tables, "invoices"):
        for line in filter(trim, read_lines(file)):
            fields = cell(line[:12]), cell(line[12:23]), cell(line[23:47])
            yield file.file_path, *fields, typed(line[47:59], "decimal"), typed(
                line[59:69], "date"
            )


def scan_json_line_files(tables):
    schema = dict.fromkeys(("outageId", "meter.id", "meter.phase"), "string")
    schema |= {"startedAt": "timestamp", "minutes": "bigint", "planned": "boolean"}
    for file in feed(tables, "outages"):
        for line in filter(trim, read_lines(file)):
            record = document(line)
            yield file.file_path, *extract_fields(record, schema), (
                None if isinstance(record, dict) else line
            )


def inner_text(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(inner_text, node.childNodes))


def children(node, name):
    return [child for child in node.childNodes if child.nodeName == name]


def parse_xml_root(file):
    try:
        return minidom.parseString(decode_file(file)).documentElement
    except ExpatError:
        return None


def scan_xml_files(tables):
    schema = {
        "meter": "string",
        "opened": "timestamp",
        "hours": "float",
        "note": "string",
    }
    for file in feed(tables, "work_orders"):
        root = parse_xml_root(file)
        for order in children(root, "order") if root else ():
            record = {
                n: cell(inner_text(c)) for n in schema for c in children(order, n)[:1]
            }
            yield file.file_path, cell(order.getAttribute("id")), *extract_fields(
                record, schema
            )


def api_station_requests(tables):
    today = date(2026, 7, 1)
    date_ranges = {
        "forecast": (today, today + timedelta(15)),
        "archive": (today - timedelta(900), today),
    }
    for file in feed(tables, "stations"):
        set_name = file.file_path.split("/")[-1].removesuffix(".csv")
        for record_no, record in enumerate(parse_csv(file)[1], 1):
            coords = extract_fields(record, {"val_lat": "float", "val_lon": "float"})
            problem = first_true_label(
                {"val_lat": coords[0] is None, "val_lon": coords[1] is None}
            )
            for endpoint, (start, end) in date_ranges.items():
                url = (
                    f"https://weather.example.test/v1/{endpoint}?latitude={trim(record.get('val_lat'))}"
                    f"&longitude={trim(record.get('val_lon'))}&start_date={start}&end_date={end}"
                )
                url = None if problem else url
                yield file.file_path, record_no, endpoint, set_name, *coords, url, problem
