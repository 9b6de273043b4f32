"""Metadata-driven ingestion into a bronze layer, on Spark."""

import sys

from pyspark import cloudpickle

from ingot.plans.definition import Definition
from ingot.plans.loader import Loader
from ingot.plans.run import Resources, RunResult
from ingot.plans.storage import Storage, load_storages
from ingot.session import build_session
from ingot.sources.api.source import HttpApi, ResponseLog
from ingot.sources.database import SparkTables
from ingot.sources.files import DropZone
from ingot.sources.folders import FileFolder
from ingot.sources.jdbc import JdbcDatabase
from ingot.sources.tables import ParquetTables
from ingot.store.ledger import Ledger

__all__ = [
    "Definition",
    "DropZone",
    "FileFolder",
    "HttpApi",
    "JdbcDatabase",
    "Ledger",
    "Loader",
    "ParquetTables",
    "Resources",
    "ResponseLog",
    "RunResult",
    "SparkTables",
    "Storage",
    "build_session",
    "load_storages",
]

# Pickle the few helpers that run in Python workers by value, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
