"""Reference implementations of the jobs that process the catalog of YAML definitions."""

import re
from collections import Counter
from datetime import timedelta

import yaml

from tests.brute_force.values import (
    NOW,
    TYPES,
    true_labels,
    cell,
    get_nested,
    first_non_null,
    first_true_label,
    flag,
    group_by,
    trim,
    typed,
)
from tests.brute_force.workbook import enabled, initial_value

S3 = ("s3", "s3_compatible")
LAKE = ("adls", "adls_gen2")


class Settings:
    """A YAML mapping accessed by dotted path. Values of the wrong type are treated as missing."""

    def __init__(self, mapping):
        self.mapping = mapping

    def __getitem__(self, path):
        return text_of(get_nested(self.mapping, path))

    def flag(self, path, default=False):
        return first_non_null(typed(self[path], "boolean"), default)

    def number(self, path, default=None):
        return first_non_null(typed(self[path], "bigint"), default)

    def items(self, path):
        value = get_nested(self.mapping, path)
        return value if isinstance(value, list) else []

    def entries(self, path):
        value = get_nested(self.mapping, path)
        return (
            {str(k): Settings(v) for k, v in value.items()}
            if isinstance(value, dict)
            else {}
        )

    def lacks(self, paths, prefix=""):
        return [path for path in paths.split() if self[prefix + path] is None]


class ConfigFile(Settings):
    def __init__(self, row):
        try:
            super().__init__(yaml.load(row.file_content, yaml.CSafeLoader))
        except yaml.YAMLError:
            super().__init__(None)
        self.path = row.file_path
        self.modified_at = row.modified_at
        self.readable, self.enabled = isinstance(self.mapping, dict), self.flag(
            "enabled", True
        )
        self.extraction = Settings(get_nested(self.mapping, "extraction"))
        self.columns = list(self.entries("schema.columns").values())
        self.masked = [
            c for c in self.columns if (c["mask_policy"] or "none").lower() != "none"
        ]
        self.incremental = self["load_strategy"] == "incremental"
        watermark_col = self.extraction["watermark.column"]
        self.watermark = watermark_col or self.extraction["incremental_column"]
        self.runtime = list(map(Settings, self.items("extraction.runtime_parameters")))
        self.needs_sets = any(
            p["default_strategy"] == "parameter_set_value" for p in self.runtime
        )


def text_of(value):
    if value is None or value == "" or isinstance(value, list | dict):
        return None
    return str(value).lower() if isinstance(value, bool) else str(value)


def files(tables, path_prefix="sources/"):
    rows = sorted(tables["definition_files"], key=lambda row: row.file_path)
    return [ConfigFile(row) for row in rows if row.file_path.startswith(path_prefix)]


def definitions(tables, source_type=None):
    readable = (file for file in files(tables) if file.readable)
    return [file for file in readable if source_type in (None, file["source_type"])]


def storages(tables):
    return {
        k: v
        for file in files(tables, "storage/")
        for k, v in file.entries("storages").items()
    }


def definitions_with_storage(tables):
    by_name = storages(tables)
    return [
        (config, by_name.get(config["target.storage_name"]))
        for config in definitions(tables)
    ]


def scan_definition_files(tables):
    for file in files(tables):
        details = (
            *(
                file[key]
                for key in (
                    "object_id",
                    "source_system",
                    "source_type",
                    "load_strategy",
                )
            ),
            file.enabled,
            file["schema_policy.mode"] or "explicit",
            file["target.storage_name"],
            file["target.write_mode"] or "append",
            file["target.compression"] or "snappy",
            len(file.columns),
            ",".join(filter(None, map(text_of, file.items("audit.primary_key")))),
            file.number("security.raw_payload_retention_days"),
        )
        yield file.path, file.readable, *(
            value if file.readable else None for value in details
        )


def catalog_upsert(tables):
    entries = {}
    for config in sorted(
        definitions(tables), key=lambda config: (config.modified_at, config.path)
    ):
        audit_fields = config.modified_at, config.modified_at, "file_scan", "kept"
        entries[config["object_id"]] = (
            config["source_system"],
            config["object_name"],
            *audit_fields,
        )
    for object_id, row in {
        row.object_id: row for row in enabled(tables, "Objects")
    }.items():
        existing = entries.get(object_id)
        created_at, change = (existing[2], "updated") if existing else (NOW, "inserted")
        audit_fields = created_at, NOW, "workbook_import", change
        entries[object_id] = (
            row.source_system,
            row.object_name or row.table_name,
            *audit_fields,
        )
    return ((object_id, *entry) for object_id, entry in entries.items() if object_id)


def catalog_select_objects(tables):
    selected = [
        config
        for config in definitions(tables, "database") + definitions(tables, "api")
        if config.enabled
        and config["object_id"]
        and not config.path.startswith("sources/bulk/")
        if config["load_strategy"] in ("full", "incremental")
    ]
    selected.sort(key=lambda config: (config.modified_at, config.path), reverse=True)
    for position, config in enumerate(selected, 1):
        identifiers = (
            config["object_id"],
            config["source_system"],
            config["source_type"],
        )
        yield config.path, position, *identifiers, config.modified_at


def catalog_summary_report(tables):
    for system, group in group_by(
        definitions(tables), lambda config: config["source_system"]
    ).items():
        checks = [
            {trim(text_of(name)).lower() for name in config.items("audit.dq_checks")}
            - {""}
            for config in group
        ]
        yield (
            system,
            len(group),
            sum(config.enabled for config in group),
            sum(config.incremental for config in group),
            sum(config["schema_policy.mode"] == "infer" for config in group),
            sum(config.flag("security.masking_required") for config in group),
            sum(len(config.masked) for config in group),
            len(set().union(*checks)),
            sum(bool(names - {"row_count_gt_zero"}) for names in checks),
        )


def validate_source_definitions(tables):
    required = """object_id source_system source_type object_name load_strategy target.storage_name
        target.zone target.format security.classification security.raw_payload_retention_days
        security.access_group"""
    required_by_type = {
        "file": "file_type path",
        "database": "db_type connection_name",
        "api": "base_url endpoint",
    }
    id_counts = Counter(
        config["object_id"] for config in definitions(tables) if config["object_id"]
    )
    for file in files(tables):
        source_type = file["source_type"]
        find_missing = file.extraction.lacks
        no_relation = (
            source_type == "database" and len(find_missing("table_name query")) == 2
        )
        rules = {
            "missing_field": file.lacks(required),
            "unsupported_source_type": source_type
            and source_type not in required_by_type,
            "incomplete_extraction": no_relation
            or find_missing(required_by_type.get(source_type, "")),
            "unsupported_column_type": any(
                column["type"] not in TYPES for column in file.columns
            ),
            "no_watermark_column": source_type == "database"
            and file.incremental
            and not file.watermark,
            "duplicate_object_id": id_counts[file["object_id"]] > 1,
        }
        for rule in true_labels(rules) if file.readable else ["unreadable"]:
            yield file.path, rule, file["object_id"]


def validate_api_definitions(tables):
    landed_paths = {file.file_path for file in tables["landed_files"]} | {None}
    for config in definitions(tables, "api"):
        api, query = config.extraction, config.entries("extraction.query_parameters")
        sets = list(map(Settings, api.items("parameter_sets")))
        templates = (parameter["value_template"] or "" for parameter in query.values())
        placeholders = {
            name for text in templates for name in re.findall(r"\{([^{}]+)\}", text)
        }
        is_timeseries = api["response_shape"] == "timeseries_arrays"
        paths = (
            "time_path array_parent_path" if is_timeseries else "response_record_path"
        )
        missing_connection = not api["connection_name"] and api["auth_type"] != "none"
        errors = {
            "missing_field": api.lacks("base_url endpoint method auth_type"),
            "missing_path": api.lacks(paths),
            "auth_without_connection": [""] * missing_connection,
            "unresolved_placeholder": placeholders
            - {parameter["name"] for parameter in config.runtime},
            "no_parameter_sets": [""] * (config.needs_sets and not sets),
            "set_without_columns": [
                s["set_name"] for s in sets if not s.items("columns")
            ],
            "set_without_path": [s["set_name"] for s in sets if not s["path"]],
        }
        warnings = {
            "no_query_parameters": [""] * (not query),
            "set_file_not_found": [
                s["set_name"] for s in sets if s["path"] not in landed_paths
            ],
        }
        for rule, details in (errors | warnings).items():
            for detail in {detail or "" for detail in details}:
                yield config.path, rule, detail, (
                    "error" if rule in errors else "warning"
                )


def validate_storage_definitions(tables):
    required_by_type = {"local": "base_path"}
    required_by_type |= dict.fromkeys(
        S3, "bucket endpoint_url access_key_ref secret_key_ref"
    )
    required_by_type |= dict.fromkeys(LAKE, "account_name filesystem")
    required_by_auth = {
        None: "",
        "service_principal": "tenant_id client_id client_secret_ref",
        "account_key": "account_key_ref",
    }
    for name, storage in storages(tables).items():
        storage_type = storage["type"]
        auth = (
            (storage["auth_method"] or "service_principal")
            if storage_type in LAKE
            else None
        )
        missing = storage.lacks(
            f"{required_by_type.get(storage_type, '')} {required_by_auth.get(auth, '')}"
        )
        statuses = {
            "unsupported_type": storage_type not in required_by_type,
            "unsupported_auth": auth not in required_by_auth,
            "incomplete": missing,
        }
        encryption = (
            storage.flag("encryption.supported"),
            storage["encryption.mode"] or "none",
        )
        yield name, storage_type, first_true_label(statuses, "valid"), ",".join(
            missing
        ), *encryption


def security_policy_gate(tables):
    for config, storage in definitions_with_storage(tables):
        unencrypted = storage and not storage.flag("encryption.supported")
        bcsi_exposed = unencrypted and config.flag("security.contains_bcsi")
        statuses = {
            "skipped": not config.enabled,
            "unknown_storage": not storage,
            "bcsi_needs_encryption": bcsi_exposed
            and config.flag("security.encryption_required"),
            "bcsi_on_plain_local": bcsi_exposed and storage["type"] == "local",
            "mask_missing": config.flag("security.masking_required")
            and not config.masked,
        }
        status = first_true_label(statuses, "allowed")
        yield config.path, config["object_id"], config["target.storage_name"], status


def secret_preflight(tables):
    for config, storage in definitions_with_storage(tables):
        source = config.extraction
        storage = storage or Settings(None)
        required_refs = []
        db_type = (source["db_type"] or "").lower().replace(" ", "_")
        if config["source_type"] == "database" and db_type in ("sql_server", "mssql"):
            required_refs += [
                (source, "username_secret_ref"),
                (source, "password_secret_ref"),
            ]
        if config["source_type"] == "api" and source["auth_type"] == "api_key_header":
            required_refs += [(source, "api_key_secret_ref")]
        if storage["type"] in S3:
            required_refs += [(storage, "access_key_ref"), (storage, "secret_key_ref")]
        if storage["type"] in LAKE:
            uses_key = storage["auth_method"] == "account_key"
            required_refs += [
                (storage, "account_key_ref" if uses_key else "client_secret_ref")
            ]
        for settings, name in required_refs:
            statuses = {
                "reference": (settings[name] or "").startswith("vault:"),
                "not_a_reference": settings[name],
                "derived": settings is source and source["connection_name"],
            }
            secret_ref = settings[name] if statuses["reference"] else None
            yield config.path, name, first_true_label(statuses, "missing"), secret_ref


def address(storage, folder):
    key = "/".join(filter(None, [(storage["base_prefix"] or "").strip("/"), folder]))
    if storage["type"] == "local" and storage["base_path"]:
        return f"{storage['base_path'].rstrip('/')}/{folder}"
    if storage["type"] in S3 and storage["bucket"]:
        return f"s3://{storage['bucket']}/{key}"
    if storage["type"] in LAKE and not storage.lacks("filesystem account_name"):
        host = f"{storage['account_name']}.dfs.core.windows.net"
        return f"abfss://{storage['filesystem']}@{host}/{key}"
    return None


def bronze_target_paths(tables):
    for config, storage in definitions_with_storage(tables):
        if config.enabled and not config.lacks(
            "source_type source_system object_name target.zone"
        ):
            partition_path = (
                f"{config['target.zone']}/source_type={config['source_type']}"
                f"/source_system={config['source_system']}/object={config['object_name']}"
                "/ingest_year=2026/ingest_month=07/ingest_day=01/run_id=run-0001"
            )
            yield config.path, partition_path, storage and address(
                storage, partition_path
            )


def job_name(one):
    identifiers = one["source_system"], one["object_id"]
    parts = (
        re.sub("[^A-Za-z0-9_]+", "_", text).strip("_").lower() for text in identifiers
    )
    return "_".join(
        ["ingest", *(f"object_{p}" if p[:1].isdigit() else p for p in parts)]
    )


def load_type(one):
    value = trim(one["orchestration.load_type"] or "none").lower().replace("-", "_")
    if value in ("manual", "none", "null"):
        is_historical = one["load_strategy"] == "full" and one[
            "source_system"
        ].startswith("erp")
        return "one_time" if is_historical else "ongoing"
    if value in ("one_time", "once", "oneoff", "one_off", "historical_full"):
        return "one_time"
    return (
        "ongoing"
        if value in ("ongoing", "recurring", "scheduled", "continuous")
        else None
    )


def schedule_plan(tables):
    configs = [
        d
        for d in definitions(tables)
        if not d.lacks("object_id source_system source_type")
    ]
    name_counts = Counter(map(job_name, configs))
    for config in configs:
        schedule = trim(config["orchestration.schedule"] or "none")
        schedule = None if schedule.lower() in ("manual", "none", "null") else schedule
        retries = config.number("orchestration.retries", 1)
        max_active = config.number("orchestration.max_active_runs", 1)
        problems = {
            "bad_load_type": not load_type(config),
            "one_time_recurs": load_type(config) == "one_time"
            and schedule not in (None, "@once"),
            "bad_number": retries < 0 or max_active < 1,
            "duplicate_name": name_counts[job_name(config)] > 1,
        }
        problem = first_true_label(problems)
        yield config.path, job_name(config), load_type(
            config
        ), schedule, retries, max_active, problem


def schedule_settings(tables):
    by_path = {config.path: config for config in definitions(tables)}
    for path, name, job_load_type, schedule, _, _, problem in schedule_plan(tables):
        config, options = by_path[path], Settings(
            get_nested(by_path[path].mapping, "orchestration")
        )
        start = typed(cell(options["start_date"]) or "2024-01-01", "date")
        catchup = typed(cell(options["catchup"]) or "false", "boolean")
        delay = typed(
            cell(options["retry_delay_minutes"]) or cell(options["retry_delay"]) or "5",
            "bigint",
        )
        priority = options.number("priority_weight")
        raw_tags = map(
            text_of, options.items("tags") or (options["tags"] or "").split(",")
        )
        tags = [
            config["source_type"],
            config["source_system"],
            job_load_type,
            *filter(None, map(cell, raw_tags)),
        ]
        invalid_priority = cell(options["priority_weight"]) and (priority or 0) < 1
        problems = {
            "bad_start_date": start is None,
            "bad_catchup": catchup is None,
            "bad_number": delay is None or delay < 0 or invalid_priority,
        }
        if config.enabled and job_load_type == "ongoing":
            settings = (
                start,
                catchup,
                delay,
                cell(options["pool"]),
                priority,
                ",".join(tags),
            )
            yield path, name, schedule, *settings, problem or first_true_label(problems)


def stored_watermarks(tables):
    events = sorted(
        tables["run_log"], key=lambda event: (event.event_at, event.event_id)
    )
    status_events = (
        e for e in events if e.event_type in ("RUNNING", "SUCCESS", "FAILED")
    )
    status_by_run = {
        (event.object_id, event.run_id): event.event_type for event in status_events
    }
    return {
        event.object_id: event.watermark_value
        for event in events
        if event.event_type == "WATERMARK" and event.watermark_value
        if status_by_run.get((event.object_id, event.run_id)) == "SUCCESS"
    }


def extraction_statements(tables):
    watermarks = stored_watermarks(tables)
    for config in (
        config for config in definitions(tables, "database") if config.enabled
    ):
        source, query = config.extraction, cell(config["extraction.query"])
        schema = (
            None
            if source["db_type"] in ("sqlite", "sqlite3")
            else source["schema_name"]
        )
        table_parts = [name for name in (schema, source["table_name"]) if name]
        identifiers = (
            [*table_parts, config.watermark or ""]
            if config.incremental
            else table_parts
        )
        is_safe = all(name.isascii() and name.isidentifier() for name in identifiers)
        problems = {
            "no_watermark_column": config.incremental and not config.watermark,
            "no_table": not query and not source["table_name"],
            "unsafe_identifier": not query and not is_safe,
        }
        if problem := first_true_label(problems):
            yield config.path, config["object_id"], None, None, problem
            continue
        generated_sql = "SELECT * FROM " + ".".join(table_parts)
        watermark = None
        if config.incremental:
            generated_sql += f" WHERE {config.watermark} > :last_watermark"
            default = initial_value(
                source["watermark.value_type"] or source["watermark_type"]
            )
            watermark = (
                watermarks.get(config["object_id"])
                or source["watermark.initial_value"]
                or default
            )
        statement = trim(query.removesuffix(";")) if query else generated_sql
        yield config.path, config["object_id"], statement, watermark, None


def resolve_runtime_value(api, parameter):
    strategy = parameter["default_strategy"]
    if strategy == "pagination_counter":
        return str(api.number("pagination.start") or 1)
    if strategy not in ("current_date", "days_ahead", "yesterday"):
        return parameter["default_value"] or ""
    day = NOW + timedelta(parameter.number("offset_days") or -(strategy == "yesterday"))
    codes = {"y": "%Y", "m": "%m", "d": "%d"}
    date_fmt = parameter["format"] or "yyyy-MM-dd"
    return re.sub(
        "yyyy|YYYY|MM|dd|DD", lambda m: day.strftime(codes[m[0][0].lower()]), date_fmt
    )


def filled(template, one):
    values = {
        param["name"]: resolve_runtime_value(one.extraction, param)
        for param in one.runtime
    }
    return re.sub(
        r"\{([^{}]*)\}", lambda match: values.get(match[1], match[0]), template or ""
    )


def api_request_plan(tables):
    for config in definitions(tables, "api"):
        api = config.extraction
        pairs = []
        missing_required = False
        if not config.enabled or config.needs_sets or api.lacks("base_url endpoint"):
            continue
        for name, parameter in sorted(api.entries("query_parameters").items()):
            value = filled(parameter["value_template"], config)
            if (parameter["type"] or "").lower() == "boolean":
                value = text_of(flag(value, False))
            pairs.append(f"{name}={value}")
            missing_required |= parameter.flag("required") and not value
        url = f"{api['base_url'].rstrip('/')}/{filled(api['endpoint'], config).lstrip('/')}"
        yield config.path, url, "&".join(pairs), missing_required
