"""Small input tables of edge cases: nulls, duplicates, ties, padding and malformed text.

All data is synthetic, including the credentials, the personal data and the corrupted files.
Each column is sampled from a short list of values, so that keys collide often.
"""

import csv
import io
import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import yaml

NOW = datetime(2026, 7, 1, tzinfo=UTC)
TICK = timedelta(microseconds=1)
MONTHS = [datetime(2026, month, 1, tzinfo=UTC) for month in range(1, 8)]
INSTANTS = [
    month + offset
    for month in MONTHS
    for offset in (-TICK, 0 * TICK, TICK, timedelta(0.75))
]

FLAGS = [None, "", " ", "true", " YES\u00a0", "y", "1", "false", "No", "0", "maybe"]
COUNTS = [None, "", "0", " 7 ", "+3", "-2", "007", "2.0", "9" * 19, "ten"]
NUMBERS = """0 7 07 -3 +4 2.0 1e3 1.5 15E-1 .5 5. 1d 0x10 Infinity 1,5 ٣ 9223372036854775807
    9223372036854775808 -9223372036854775808 9007199254740993 1e-3 1e30""".split() + [
    " 12\u2003"
]
TIMES = """2026-02-03 2026-02-30 2026-2-3 2024-02-29 2026-02-03T04:05 2026-02-03T04:05Z
    2026-02-03T04:05:06 2026-02-03T04:05:06.5Z 2026-02-03T04:05:06.123456-05:00 2026-03-08T02:30
    2026-02-03T24:00 2026-02-03T04:05:60 2026-02-03T04 2026-02-03Z 0000-01-01 pending""".split()
TIMES += ["2026-02-03 04:05+05:30", " 2026-02-03\t"]
WORDS = [
    "",
    " ",
    "NA",
    "n/a",
    "null",
    "None",
    "plain",
    " padded ",
    "Zoë",
    "a;b|c,d",
    'say "hi"',
]
IDS = ["a", "b", "c", "d", "e", "f", "g", "A", "erp 1", "9lives"]
DIRTY_IDS = [*IDS, " a", "b\u00a0", "", None]
NAMES = [
    "A",
    "a",
    "A 2",
    "a_2",
    "a-2-2",
    "a 3",
    " Load TS ",
    "loadTs",
    "Größe",
    "!!!",
    "",
    "x__y",
]
TYPES = [None, "", "string", "integer", "date", "timestamp", "STRING", "blob"]
MASKS = [None, "", "none", "NONE", "hash", "Redact"]


def write_edge_case_tables(output_dir, seed=7):
    """Write all job input tables to ``output_dir`` as Parquet files."""
    generator = _TableGenerator(seed)
    table_names = """meter_profile customer_master meter_points landed_files api_responses sheet_rows
        sheet_columns source_columns template_rows definition_files run_log bronze_files"""
    tables = {
        name: getattr(generator, name)() for name in table_names.split()
    } | generator.erp()
    int32_columns = """p_mtrchn logchannels physicalchannel is_load_data_flag page_no page_size status_code
        ordinal""".split()
    for name, rows in tables.items():
        generator.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        fields = [
            f.with_type(pa.int32()) if f.name in int32_columns else f
            for f in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), f"{output_dir}/{name}.parquet")


class _TableGenerator(Random):
    def draw(self, **choices):
        return {name: self.choice(values) for name, values in choices.items()}

    def rows(self, number, key="row_id", **choices):
        return [{key: i} | self.draw(**choices) for i in range(-3, number)]

    def some(self, mapping, fraction=0.85):
        return {
            key: value for key, value in mapping.items() if self.random() < fraction
        }

    def several(self, factory, max_count=4):
        return [factory() for _ in range(self.randint(0, max_count))]

    def meter_profile(self):
        rows = self.rows(
            400,
            p_mtrid=["M1"] * 4 + ["M2", "m1", " M1", "M9", "", None],
            p_mtrchn=[1, 1, 1, 2, 0, -1, None],
            p_dtm=["202603080230"] * 6
            + [
                "202602300000",
                "202601012400",
                "20260101000",
                "202601010000\n",
                "",
                None,
            ],
            billing_period_dt=[MONTHS[0]] * 4 + [MONTHS[1], None],
            p_value=[1.5, 1.5, -2.0, 0.0, None],
            p_status=["ok", None],
            changetype=["I", "U", "U", "D", "d", "", None],
            etl_batch_nbr=[1, 2, None],
            load_ts=[0, 0, 0.5, 1, 2, 40, -0.25, None],
            visible_ts=INSTANTS,
        )
        for row in rows:
            if row["load_ts"] is not None:
                row["load_ts"] = row["visible_ts"] - timedelta(row["load_ts"])
        # SQL Server's default date, which is also the initial watermark value.
        rows[0] |= {
            "load_ts": datetime(1900, 1, 1, tzinfo=UTC),
            "visible_ts": MONTHS[0],
        }
        return rows + self.choices(rows, k=60)

    def customer_master(self):
        pii_values = [
            None,
            "",
            "1234",
            "12345",
            " Zoë Quill ",
            "555-0100",
            "a.c.e.",
            "𝒜𝒜𝒜𝒜𝒜𝒜𝒜𝒜",
        ]
        pii_columns = (
            "cust_name addr1 addr2 contact phone accountnum tax_id card_number".split()
        )
        return self.rows(
            120,
            customerid=DIRTY_IDS,
            **dict.fromkeys(pii_columns, pii_values),
            cycleday=[*NUMBERS, None],
            logchannels=[1, None],
            remarks=[
                None,
                "",
                "𝒜 calls Zoë Quill on 555-0100",
                "abcdef ZOË QUILL",
                "𝒜" * 9,
            ],
            changetype=["I", "U", "D", "d", None],
            etl_batch_nbr=[99, 999, 1000, 2000, 2001, 10000, None],
            load_tstz=[*INSTANTS, None],
        )

    def meter_points(self):
        return self.rows(
            25,
            meter_id=["M1", "M2", "M3", "", None],
            customerid=["a", "A", "b", "nobody", "", None],
            sdp_nbr=["S1", "", "\u2003", None],
            physicalchannel=[1, 0, -1, None],
            multiplier=[Decimal("1.2345"), Decimal("40.0000"), None],
            active_flag=["Y", "N", "y", "", None],
            is_load_data_flag=[0, 1, 2, None],
            password1=["made-up", "", None],
            date_entered=[date(2020, 2, 29), None],
            last_updated=[*TIMES, None],
        )

    def erp(self):
        primary_keys = {
            "region": "r_regionkey",
            "nation": "n_nationkey",
            "customer": "c_custkey",
        }
        primary_keys |= {
            "supplier": "s_suppkey",
            "part": "p_partkey",
            "orders": "o_orderkey",
        }
        lineitem_choices = {
            "l_orderkey": range(9),
            "l_linenumber": [1, 2, None],
            "l_note": ["x", "X", None],
        }
        tables = {
            name: self.rows(5, key, note=[*WORDS, None])
            for name, key in primary_keys.items()
        }
        return tables | {"lineitem": [self.draw(**lineitem_choices) for _ in range(60)]}

    def landed_files(self):
        feed_generators = {
            "customers": self.customer_file,
            "stations": self.station_file,
            "readings": self.reading_file,
            "invoices": self.invoice_file,
            "outages": self.outage_file,
            "work_orders": self.work_order_file,
        }
        files = self.rows(
            160,
            "file_path",
            feed=[*feed_generators, "customers", "customers"],
            modified_at=INSTANTS,
            field_delimiter=[",", ",", ";", "|", "\t", "^", "§", "||", "", None],
            text_encoding=["utf-8", "latin-1", "cp500", None],
        )
        for file in files:
            delimiter = (
                file["field_delimiter"]
                if len(file["field_delimiter"] or "") == 1
                else ","
            )
            lines = feed_generators[file["feed"]](delimiter)
            text = "".join(line + self.choice(["\n", "\r\n", "\n\n"]) for line in lines)
            text = text.rstrip("\r\n") if self.random() < 0.3 else text
            use_latin1 = file["text_encoding"] == "latin-1" or self.random() < 0.1
            bom = self.choice([b"", b"", b"\xef\xbb\xbf"])
            content = (
                text.encode("latin-1", "replace") if use_latin1 else bom + text.encode()
            )
            path_template = self.choice(
                ["in/{}.csv", "in/a b/{}.txt", "{}.txt", "in/{}.txt.tmp"]
            )
            file |= {
                "file_path": path_template.format(file["file_path"]),
                "file_content": content,
            }
        return files

    def csv_lines(self, delimiter, columns):
        def format_line(values):
            buffer = io.StringIO()
            quoting = self.choice([csv.QUOTE_MINIMAL] * 3 + [csv.QUOTE_ALL])
            csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerow(values)
            return buffer.getvalue().removesuffix("\r\n")

        def make_record():
            values = [*(self.choice(choices) for _, choices in columns), "surplus"]
            return format_line(
                values[: len(columns) + self.choice([0, 0, 0, 1, -1, -2])]
            )

        return [
            format_line(header for header, _ in columns),
            *self.several(make_record, 6),
        ]

    def customer_file(self, delimiter):
        columns = [
            (
                self.choice(["Customer ID", " customer-id ", "CUSTOMER  ID"]),
                ["007", " C1", "NA"],
            ),
            (
                "Customer Name",
                [*WORDS, "two\nlines", "two\r\n\r\nlines", '"', "back\\slash"],
            ),
            ("Created Date", self.choice([TIMES, ["2026-02-03", ""]])),
            (
                "Updated\nTimestamp",
                self.choice([TIMES, ["2026-02-03", "2026-02-03T04:05Z"]]),
            ),
            ("Annual (kWh)", self.choice([NUMBERS, ["1.5", "2"]])),
            ("Meter Count", self.choice([NUMBERS, ["2.0", "1e3", "NaN"], ["0", "1"]])),
            ("Is Active?", self.choice([FLAGS, ["yes", "0"]])),
            *(
                (self.choice([*NAMES, "Customer ID", "Source File Name"]), WORDS)
                for _ in range(3)
            ),
        ]
        sampled = self.sample(columns, self.choice([0, 1, 6, 8, 10, 10]))
        return self.csv_lines(
            delimiter,
            self.choice([sampled, sampled, sampled, columns[:4], columns[:2]]),
        )

    def station_file(self, delimiter):
        coordinates = [*NUMBERS, *["48.50", "-95.5"] * 10, "", "NA"]
        headers = ["id_station", "cat_place", "val_lat", "val_lon", "cat_grouping"]
        choices = [IDS, WORDS, coordinates, coordinates, IDS]
        return self.csv_lines(delimiter, list(zip(headers, choices, strict=True)))

    def reading_file(self, delimiter):
        notes = [
            '"NA"',
            '""',
            f'"a{delimiter}b"',
            r'"say \"hi\""',
            r'"c:\\ and \n"',
            r"c:\\x",
            " ",
        ]
        columns = [
            IDS,
            NUMBERS,
            NUMBERS,
            NUMBERS,
            NUMBERS,
            FLAGS[1:],
            TIMES,
            TIMES,
            notes,
            notes,
        ]
        field_counts = self.choices([1, 4, 9, 9, 9, 10], k=self.randint(0, 12))
        return [
            delimiter.join(map(self.choice, columns[:count])) for count in field_counts
        ]

    def invoice_file(self, _):
        def make_line():
            amount = self.choice([*NUMBERS, "-00012.50"])
            due_date = self.choice(TIMES)
            payee = self.choice([*WORDS, "𝒜𝒜 & Sons"])
            text = f"{'V1':12}{self.choice(IDS):>11}{payee:24}{amount:>12.12}{due_date}"
            return self.choice([text, text, text[:50], text[:5], " \u00a0 "])

        return self.several(make_line, 6)

    def json_value(self, *common_values):
        edge_cases = [
            None,
            True,
            7,
            7.0,
            2.5,
            "15",
            "",
            "[1]",
            "{}",
            "é\n",
            [],
            [1],
            {},
            {"a": 1},
        ]
        return self.choice(
            common_values if common_values and self.random() < 0.7 else edge_cases
        )

    def json_text(self, value, valid_fraction=0.85):
        text = json.dumps(value, ensure_ascii=self.random() < 0.5)
        corrupted = [
            text[:-3],
            text + " x",
            f"{text},{text}",
            f"[{text}]",
            "null",
            "{'a':1}",
            " ",
        ]
        return (
            text
            if self.random() < valid_fraction
            else self.choice([*corrupted, '{"a":NaN}'])
        )

    def outage_file(self, _):
        def make_outage():
            meter = self.some(
                {"id": self.json_value("M1"), "phase": self.json_value("A")}
            )
            fields = {
                "outageId": ["O1"],
                "OutageID": ["O2"],
                "meter": [meter],
                "startedAt": TIMES,
            }
            fields |= {
                "minutes": [15, 1e3, 2**63, *NUMBERS],
                "planned": [False, 1, *FLAGS],
            }
            record = self.some(
                {key: self.json_value(*values) for key, values in fields.items()}
            )
            return self.json_text(record, 0.7)

        return self.several(make_outage, 8)

    def work_order_file(self, _):
        def make_order():
            notes = [
                "a &amp; b",
                "<![CDATA[ <x> ]]>",
                " ",
                "Zoë&#160;",
                "a<!-- b -->c<i>d</i>",
            ]
            values = {
                "meter": IDS,
                "opened": TIMES,
                "hours": NUMBERS,
                "note": notes,
                "Note": IDS,
            }
            tags = self.choices(list(values), k=5)
            inner_xml = "".join(
                f"<{tag}>{self.choice(values[tag])}</{tag}>" for tag in tags
            )
            attribute = self.choice(["", ' id=" W&#49; "', ' id=""'])
            text = f"<order{attribute}>{inner_xml}</order>"
            return self.choice([text] * 4 + [f"<group>{text}</group>", "<order/>"])

        root = self.choice(["<orders>", '<orders xmlns="urn:x">'])
        lines = [
            '<?xml version="1.0" encoding="UTF-8"?>',
            root,
            *self.several(make_order),
        ]
        return lines + self.choice(
            [["</orders>"]] * 4 + [[], ["</orders>", "<orders/>"]]
        )

    def api_responses(self):
        feeds, rows = ["load_metered", "load_forecast", "load_realtime", "weather"], []
        for request_id in range(80):
            feed = feeds[request_id % 4]
            for page in [1, 2, 3, *self.choices(range(6), k=self.randint(0, 8))]:
                row = self.draw(
                    parameter_set=["north", None],
                    page_no=[page] * 15 + [None],
                    page_size=[1, 1, 2, 3, None],
                    status_code=[200] * 12 + [304, 404, 429, 500, 500, None],
                    fetched_at=[NOW + timedelta(seconds=i / 2) for i in range(-6, 6)],
                )
                body = (
                    self.weather_page()
                    if feed == "weather"
                    else self.record_page(feed, page)
                )
                row["body"] = (
                    self.json_text(body, 0.9) if self.random() < 0.97 else None
                )
                request = {
                    "request_id": request_id,
                    "feed": feed,
                    "request_url": str(page),
                }
                rows.append(request | row)
        rows += [rows[0] | {"request_url": "again", "status_code": 503}] * 6
        self.shuffle(rows)
        rows += [
            rows[0] | page for page in (*self.endless_pages(), *self.confusable_pages())
        ]
        return [{"response_id": i} | row for i, row in enumerate(rows)]

    def endless_pages(self):
        for request_id, feed in ((100, "load_forecast"), (101, "load_realtime")):
            for page in range(1, 1003):
                request = {
                    "request_id": request_id,
                    "feed": feed,
                    "request_url": str(page),
                }
                body = json.dumps({"data": [{}], "next": str(page + 1)})
                yield request | {"page_no": page, "status_code": 200, "body": body}

    def confusable_pages(self):
        """Yield pages with duplicate JSON keys or field names that collide after flattening."""
        bodies = {
            "load_metered": '{"items": [{"revision_no": 5}, {"revisionNo": 6, "revision_no": 7}]}',
            "load_forecast": """{"data": [
                {"modelRun": {"bandMw": {"low": 9.5}}, "confidence": {"value": 0.95}},
                {"twice": 1, "twice": 1, "Twice": 3}]}""",
        }
        for request_id, (feed, body) in enumerate(bodies.items(), 200):
            request = {"request_id": request_id, "feed": feed, "request_url": "1"}
            yield request | {
                "page_no": 1,
                "page_size": 9,
                "status_code": 200,
                "body": body,
            }

    def record_page(self, feed, page):
        hours = ["2026-02-03T04:00Z", "2026-02-03 04:00:00", *TIMES[:6]]
        zones = ["N", "n", " N", ""]

        def make_record():
            interval = {
                "start": hours,
                "end": TIMES,
                "resolution": ["hourly"],
                "value": ["9", 10],
            }
            interval = self.some(
                {key: self.json_value(*values) for key, values in interval.items()}
            )
            common_fields = {
                "timeInterval": [interval],
                "region": zones,
                "localResourceZone": zones,
            }
            common_fields |= {
                "loadForecast": [1.5, *NUMBERS],
                "load": [2.5],
                "init": TIMES,
            }
            rare_fields = {
                "modelRun": [
                    {"bandMW": {"low": self.json_value(0.5), "high": {}}, "ids": [1]}
                ]
            }
            rare_fields |= {
                "startUtc": TIMES,
                "Region": zones,
                "a.b": [1],
                "a": [{"b": None}],
            }
            rare_fields |= {"?": [1e-9]}
            if feed == "load_metered":
                common_fields = {
                    "datetime_beginning_utc": hours,
                    "datetime_beginning_ept": TIMES,
                }
                common_fields |= {
                    "mkt_region": zones,
                    "zone": zones,
                    "load_area": WORDS,
                }
                common_fields |= {
                    "mw": [1.5, 3, *NUMBERS],
                    "is_verified": [False, 0, *FLAGS],
                }
                rare_fields = {"revisionNo": [1, 2, 2**53 + 1], "MW": [9]}
            fields = self.some(common_fields, 0.95) | self.some(rare_fields, 0.25)
            return self.json_value(
                {key: self.json_value(*values) for key, values in fields.items()}
            )

        records = self.several(make_record, 7) if self.random() < 0.9 else make_record()
        next_link = self.choice(
            [str(page + 1)] * 6 + ["1", "2", "dead", page + 1, None]
        )
        return {
            "items" if feed == "load_metered" else "data": records,
            "next": next_link,
        }

    def weather_page(self):
        def make_series(*common_values):
            return self.json_value(
                self.several(lambda: self.json_value(*common_values), 8)
            )

        hourly = {
            "time": make_series(*TIMES),
            "temperature_2m": make_series(1.5, *NUMBERS),
        }
        hourly |= self.some(
            {"rain": make_series(0, 0.25), "surface_pressure": make_series(990.5, 1000)}
        )
        daily = {"time": make_series("2026-02-03", "2026-03-08", "pending")}
        daily["shortwave_radiation_sum"] = make_series(1.5, 2.5, 3.5, 4.5)
        page = {
            "latitude": 46.5,
            "longitude": "-93.25",
            "elevation": 145,
            "timezone": "GMT",
        }
        page |= {
            "current": {"apparent_temperature": self.json_value(8.5)},
            "daily": daily,
        }
        return {key: self.json_value(value) for key, value in page.items()} | {
            "hourly": hourly
        }

    def sheet_rows(self):
        sheets = "Objects Objects Source_System Load_Strategy Object_Security Object_Audit".split()
        security_flags = (
            "contains_pii contains_bcsi encryption_required masking_required".split()
        )
        rows = self.rows(
            150,
            sheet=sheets,
            object_id=[*DIRTY_IDS, *"hijklmnop"],
            source_system=["erp", " erp ", "ERP", "crm", "", None],
            source_type=[None, None, " ", "database", "file", "api", "Database"],
            object_name=[None, "", "T1"],
            table_name=[None, "T2", " T3 ", "T4"],
            connection_name=[None, "conn", "conn", "conn"],
            enabled=[None] * 10 + FLAGS,
            load_strategy=[None, None, "full", "incremental", "snapshot", "delta"],
            schema_mode=[None, "auto", "infer", "explicit", "AUTO"],
            fetch_size=COUNTS,
            storage_name=[None, "", "lake"],
            partition_by=[None, " , ", "a, b,,\u00a0c"],
            watermark_column=[None, "", "load_ts"],
            watermark_type=[None, "DATE", "integer", "BigInt", "text"],
            initial_value=[None, None, " 5 "],
            classification=[None, "", "restricted"],
            **dict.fromkeys(security_flags, FLAGS),
            retention_days=COUNTS,
            dq_check=[None, " ", "x_not_null", " y_unique "],
            depends_on=[None, "a"],
        )
        null_row = dict.fromkeys(rows[0])
        dependencies = {
            "b": "a",
            " c": "a, b,,a",
            "c": "nobody",
            "d": "c,A",
            "e": "e",
            "f": "g,a",
        }
        dependencies |= {
            "g": "f",
            "h": "g",
            "i": " , ",
            "j": "d",
            "nobody": "a",
            "": "a",
        }
        dependency_rows = [
            {"sheet": "Orchestration", "object_id": object_id, "depends_on": depends_on}
            for object_id, depends_on in dependencies.items()
        ]
        extra_rows = [
            *dependency_rows,
            {"sheet": "Objects"},
            {"sheet": "Objects", "enabled": "y"},
        ]
        return rows + [
            null_row | row | {"row_id": 900 + i} for i, row in enumerate(extra_rows)
        ]

    def sheet_columns(self):
        return self.rows(
            45,
            object_id=[*DIRTY_IDS, "unknown"],
            ordinal_position=COUNTS,
            source_column_name=[*NAMES, None],
            target_column_name=[None] * 6
            + ["", "a", "A_2", "load_ts", "renamed", "x__y"],
            data_type=TYPES,
            **dict.fromkeys(("is_nullable", "is_primary_key", "is_watermark"), FLAGS),
            mask_policy=MASKS,
            description=[
                None,
                None,
                None,
                "has PII",
                "BCSI",
                "Forecast",
                "format=x",
                "candidates",
            ],
        )

    def source_columns(self):
        types = """BIGINT int INTEGER serial point MONEY real_numeric bit boolean DATETIME2 date
            Date(1) date_x update text""".split()
        return self.rows(
            300,
            object_id=[*IDS, " a"],
            db_type=[
                "SQL Server",
                "mssql",
                "Postgres",
                "postgresql",
                "sqlite3",
                " sqlite",
                None,
            ],
            captured_at=MONTHS[:3],
            ordinal=range(6),
            column_name=NAMES,
            type_name=[*types, "time with time zone", "", None],
            is_nullable=[True, False, None],
        )

    def template_rows(self):
        name_templates = [
            "Load (v{})_template_revised.xlsx",
            "t{}_ARCHIVE.xlsx",
            "t{}_archive",
            "a.{}.xlsm",
        ]
        workbooks = [
            (self.choice(name_templates).format(i), self.template()) for i in range(40)
        ]
        rows = [
            {"workbook": name} | row
            for name, workbook_rows in workbooks
            for row in workbook_rows
        ]
        self.shuffle(rows)
        return [{"row_id": i * 1000 - 5000} | row for i, row in enumerate(rows)]

    def template(self):
        settings = {
            "Source": {
                "object_id": [*IDS, "x_archive", "?"],
                "source_system": ["erp"],
                "source_type": ["database", "database", "Database", "api"],
                "object_name": ["T"],
                "load_strategy": ["full", "Incremental"],
                "enabled": FLAGS,
                "description": [
                    "2 tables",
                    "1,0 TABLES, not 2 tables",
                    "no tables",
                    "0 tables",
                ],
            },
            " EXTRACTION ": {
                "db_type": ["SQL Server", "sqlite"],
                "connection_name": ["conn"],
                "database_name": ["DB", None],
                "table_name": ["T", None],
                "query": ["SELECT * FROM <TABLE_NAME> -- <TABLE_NAME>", " "],
                "incremental_column": ["NA", "N/A - full", "name", "load_ts"],
                self.choice(["API Key", "db_password", "owner", "owner"]): [
                    "made-up",
                    "",
                ],
            },
            "target": {
                "storage_name": ["lake"],
                "zone": ["bronze"],
                " format ": ["parquet"],
            },
            "Audit": {"dq_checks": [",", "a_not_null , b_unique,"]},
            "Security": {"classification": ["open"], "access_group": ["all"]}
            | {"masking_required": FLAGS, "raw_payload_retention_days": COUNTS},
        }
        rows = [
            (section, name, self.choice(values))
            for section, fields in settings.items()
            for name, values in [
                *self.some(fields, 0.97).items(),
                *self.some(fields, 0.1).items(),
            ]
        ]
        attributes = [
            "type=date; nullable=No",
            "type = blob;type=INTEGER; x",
            "Type=blob",
            None,
        ]
        attributes += [
            "mask_policy=hash;nullable=",
            "mask_policy= ;a=type=blob",
            "type=;",
        ]
        table_headers = [
            "TABLE: T",
            "table:t",
            "-- Table:\u00a0T 2",
            "TABLE: x TABLE: t-2",
            "TABLE: T_2$",
        ]
        columns = [*NAMES, None]
        rows += self.several(
            lambda: ("schema ", self.choice(columns), self.choice(attributes)), 6
        )
        rows += self.several(
            lambda: (self.choice(table_headers), None, None), self.choice([0, 2, 7])
        )
        notes = [None, None, "Primary Key", "(PK)", "pk_id", "épk", "the WATERMARK"]
        return [
            {"section_name": section, "field_name": name, "filled_value": value}
            | self.draw(field_path=[None, "a.watermark.b", "a.Watermark "], notes=notes)
            for section, name, value in [*rows, (None, None, None)]
        ]

    def definition_files(self):
        paths = [
            f"sources/{self.choice(['bulk', 'db', 'api'])}/{i}.yaml" for i in range(150)
        ]
        files = {path: yaml.safe_dump(self.definition()) for path in paths}
        files |= {
            f"storage/{i}.yaml": yaml.safe_dump(self.storages()) for i in range(3)
        }
        files |= {
            "other/ignored.yaml": "object_id: a",
            "sources/empty_mapping.yaml": "{}",
        }
        for i, text in enumerate(
            ["", "a: [1", "- a", "text", "a: 1\n---\nb: 2", "# only"]
        ):
            files |= {f"sources/broken{i}.yaml": text, f"storage/broken{i}.yaml": text}
        files["storage/odd.yaml"] = "storages: {s21: {type: adls, auth_method: magic}}"
        files["sources/escaped.yaml"] = (
            'source_type: "\\x61pi"\nobject_id: ~\nobject_name: "null"'
        )
        files["sources/merged.yaml"] = (
            "base: &b {zone: z, storage_name: s1}\ntarget: {<<: *b}"
        )
        return [
            {
                "file_path": path,
                "modified_at": self.choice(MONTHS),
                "file_content": text,
            }
            for path, text in files.items()
        ]

    def settings(self, **choices):
        """Generate a config mapping with some values missing, null, empty or of the wrong type."""
        config = self.some(self.draw(**choices), 0.93)
        return config | {
            key: self.choice([None, "", [], {}]) for key in self.some(config, 0.04)
        }

    def storages(self):
        secret_fields = (
            "access_key_ref secret_key_ref client_secret_ref account_key_ref".split()
        )
        non_secret_fields = (
            "bucket endpoint_url account_name filesystem tenant_id client_id".split()
        )

        def make_storage():
            return self.settings(
                type=[
                    "local",
                    "local",
                    "s3",
                    "s3_compatible",
                    "adls",
                    "adls_gen2",
                    "S3",
                ],
                base_path=["/lake//", "lake", "/"],
                base_prefix=["/raw/zone/", "/", None],
                auth_method=[None, "account_key", "service_principal", "magic"],
                encryption=[self.settings(supported=[True, False], mode=["sse_kms"])],
                **dict.fromkeys(non_secret_fields, ["x"]),
                **dict.fromkeys(secret_fields, ["vault:a#b", "made-up"]),
            )

        return {
            "storages": self.settings(**{f"s{i}": [make_storage()] for i in range(20)})
        }

    def definition(self):
        def make_column():
            return self.settings(type=["string"] * 6 + TYPES, mask_policy=MASKS)

        security_flags = ("contains_bcsi", "encryption_required", "masking_required")
        security = self.settings(
            classification=["open"],
            access_group=["all"],
            raw_payload_retention_days=[0, 30, 100, 2555, 5, 5],
            **dict.fromkeys(security_flags, [True, False]),
        )
        orchestration = self.settings(
            load_type=[
                None,
                None,
                " One-Off ",
                "once",
                "scheduled",
                "Manual",
                "weekly",
            ],
            schedule=[None, "@once", " @daily ", "NONE"],
            retries=[0, 3, 3, -1],
            max_active_runs=[1, 2, 2, 0],
            start_date=[None, None, " 2026-02-03", "2026-02-30"],
            catchup=[None, True, " No ", "maybe"],
            retry_delay_minutes=[None, None, 0, "2.0", -1],
            retry_delay=[None, 7, "soon"],
            pool=[None, " slow "],
            priority_weight=[None, 3, 3, 0, "high"],
            tags=[None, "a, ,b ,a", [" x", "", None, "y,z"]],
        )
        checks = [
            [],
            ["row_count_gt_zero"],
            [" Row_Count_GT_Zero", " ", None],
            ["a", "A", "b"],
        ]
        storages = [f"s{i}" for i in range(22)]
        return self.settings(
            object_id=[*IDS, "erp-1", *range(40)],
            source_system=["erp_core", "ERP", "2nd crm"],
            source_type=["database", "database", "api", "api", "file", "queue"],
            object_name=["T", "a b"],
            enabled=[True, True, None, False],
            load_strategy=["full", "incremental", "snapshot"],
            extraction=[self.database_extraction() | self.api_extraction()],
            schema_policy=[
                self.settings(mode=["infer", "hybrid"], allow_schema_evolution=[False])
            ],
            schema=[
                {
                    "columns": dict(
                        zip("abc", self.several(make_column, 3), strict=False)
                    )
                }
            ],
            target=[
                self.settings(
                    storage_name=storages, zone=["bronze"], format=["parquet"]
                )
            ],
            audit=[self.settings(dq_checks=checks, primary_key=[["b", "a"], "a"])],
            security=[security],
            orchestration=[orchestration],
        )

    def database_extraction(self):
        identifiers = ["T", "T", "_t9", "9t", "t; DROP", "t\n", "é"]
        watermark = self.settings(
            column=[*identifiers, None],
            initial_value=[None, None, 0, "7"],
            value_type=[None, "date"],
        )
        return self.settings(
            file_type=["csv"],
            path=["in"],
            db_type=["SQL Server", "mssql", "sqlite", "sqlite3", "postgresql"],
            connection_name=["conn", "conn", None],
            schema_name=["dbo", "dbo", None, "d b"],
            table_name=[*identifiers, None],
            query=[
                None,
                None,
                None,
                " ",
                " SELECT 1 \n; ",
                "SELECT 2;;",
                "SELECT 3; -- all",
            ],
            username_secret_ref=["vault:db#user", None],
            password_secret_ref=["made-up", " vault:db#password", None],
            incremental_column=["load_ts", None],
            watermark_type=["integer", "bigint", "DATE", None],
            watermark=[watermark, None],
        )

    def api_extraction(self):
        strategies = (
            "current_date days_ahead yesterday pagination_counter static".split()
        )
        templates = [
            "{day}",
            "{day}-{page}{other}",
            "{}",
            "{{day}}",
            "Yes",
            50,
            True,
            None,
        ]

        def make_runtime_parameter():
            return self.settings(
                name=["day", "page"],
                default_strategy=[*strategies, *strategies, "parameter_set_value"],
                default_value=["x y", 1, None],
                offset_days=[0, 15, -900, None],
                format=[None, "YYYYMMDD", "dd/MM/yyyy at HH"],
            )

        def make_parameter_set():
            paths = [None, "nowhere.csv", *(f"in/{i}.csv" for i in range(9))]
            columns = [[], [{"column_name": "val_lat", "maps_to": "runtime.day"}]]
            return self.settings(
                set_name=["north", "south"], path=paths, columns=columns
            )

        query_parameters = {
            name: self.settings(
                value_template=templates, type=["boolean", "date"], required=[True]
            )
            for name in self.sample(["b", "a", "B", "a1"], self.randint(0, 3))
        }
        return self.settings(
            base_url=["https://api.example.test//", "https://api.example.test"],
            endpoint=["//load/{day}", "{page}/{unknown}"],
            method=["GET"],
            auth_type=["none", "api_key_header"],
            api_key_secret_ref=["vault:api#key", "made-up", None],
            response_shape=[None, "timeseries_arrays"],
            **dict.fromkeys(
                ("response_record_path", "time_path", "array_parent_path"), ["$.x"]
            ),
            pagination=[self.settings(start=[0, 1, 101])],
            query_parameters=[query_parameters],
            runtime_parameters=[self.several(make_runtime_parameter, 3)],
            parameter_sets=[self.several(make_parameter_set, 2)],
        )

    def run_log(self):
        messages = [
            "PWD = abc;Token=\u00a0def mysecret=x'y",
            'password="two words" passwd=\'x\' secret="open token= ;',
            "POSTGRES://user:pw@host and xmssql://u:a:b@c@d, mssql+odbc://u:pw@h postgres://:pw@h",
            "token=***REDACTED***",
            "é" * 1990 + " token=" + "x" * 50,
            "token=" + "x" * 2500,
        ]
        rows = self.rows(
            500,
            "event_id",
            run_id=[f"r{i}" for i in range(14)],
            object_id=[*IDS, *"aaaaahijklmnop"],
            source_system=["erp", "crm", "", None],
            event_type=[
                "RUNNING",
                "RUNNING",
                "SUCCESS",
                "SUCCESS",
                "FAILED",
                "WATERMARK",
                "NOTE",
            ],
            event_at=[NOW - timedelta(minutes=30 * n) for n in range(-1, 7)]
            + [NOW - TICK],
            rows_extracted=[5, 5, 6, None],
            rows_written=[5, 5, 0, None],
            target_path=["p", "q", None],
            error_message=[*messages, "", None],
            watermark_value=["9", "10", "2026-01-01", " ", "", None],
        )
        for i, started_at in enumerate(
            [NOW - timedelta(hours=1), NOW - timedelta(hours=1) - TICK]
        ):
            unfinished_run = {
                "object_id": f"hanging {i}",
                "event_type": "RUNNING",
                "event_at": started_at,
            }
            rows.append(rows[0] | unfinished_run | {"event_id": 900 + i})
        return rows + self.choices(rows, k=60)

    def bronze_files(self):
        files = {
            "loose.parquet": None,
            "_manifest.json": "{}",
            "x/old_manifest.json": "{}",
        }
        for i in range(60):
            partition_choices = {
                "source_type": ["api"],
                "source_system": ["erp", "", "a=b"],
                "object": [i],
            }
            partition_choices |= {
                "ingest_year": [2026],
                "ingest_month": ["02", "12", "13"],
            }
            partition_choices |= {
                "ingest_day": ["01", "30"],
                "run_id": [f"r{n}" for n in range(4, 24)],
            }
            partition = self.some(self.draw(**partition_choices), 0.95)
            run_dir = "/".join(
                ["bronze/subobject=x", *(f"{k}={v}" for k, v in partition.items())]
            )
            run_dir += self.choice(["", "/object=late"])
            paths = [
                f"{run_dir}/{name}"
                for name in ("a.parquet", "b.parquet", "a.parquet.tmp")
            ]
            files |= dict.fromkeys(self.sample(paths, self.randint(0, 3)), "{}")
            if self.random() < 0.9:
                files[f"{run_dir}/_manifest.json"] = self.choice(
                    [self.manifest(paths)] * 9 + [None]
                )
        for i, object_id in enumerate(IDS * 2):
            run_dir = f"bronze/day={i % 4}/run_id=r{i}"
            files |= {f"{run_dir}/_manifest.json": json.dumps({"object_id": object_id})}
        auxiliary_paths = (
            "staging/run_id=r5/a",
            "x/reports/y/a",
            "reportsx/a",
            "x/staging",
        )
        files |= dict.fromkeys(auxiliary_paths)
        metadata_choices = {
            "size_bytes": [0, 10, 2**40],
            "modified_at": MONTHS,
            "row_count": [5, 5, 0, None],
        }
        return [
            {"file_path": path, **self.draw(**metadata_choices), "manifest": text}
            for path, text in files.items()
        ]

    def manifest(self, paths):
        security_flags = "contains_bcsi encryption_required masking_required masking_policy_applied".split()
        creation_times = [
            "2026-05-31T23:59:59+00:00",
            "2026-05-31T23:00-05:00",
            "2026-06-01",
            *TIMES[:4],
        ]
        fields = {
            "object_id": [*IDS, "undefined"],
            "classification": ["open"],
            "rows_written": [5, "5", 5.0],
            "target_files": [paths[:1], paths[:2] * 2, ["loose.parquet"]],
            "created_at_utc": creation_times,
            "storage_encryption_mode": ["none", "None", "sse_kms"],
            "runtime_schema_columns": range(6, 12),
            **dict.fromkeys(security_flags, [True, False, "yes"]),
        }
        return self.json_text(
            self.some({k: self.json_value(*values) for k, values in fields.items()})
        )
