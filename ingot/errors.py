"""Exceptions raised during ingestion."""


class IngestionError(Exception):
    """Base class for all errors raised by this library."""


class DefinitionError(IngestionError, ValueError):
    """A source or storage definition is incomplete or inconsistent."""


class PolicyViolation(DefinitionError):
    """A definition's security settings forbid running against its target storage."""


class SchemaError(IngestionError):
    """The source schema does not match its definition."""


class SourceError(IngestionError):
    """A source is missing or could not be read."""


class MissingTable(SourceError, KeyError):
    """The requested table was not found in the tables directory."""


class QualityError(IngestionError):
    """A data quality check with severity ``error`` failed."""


class ConcurrentWrite(IngestionError):
    """Another writer owns the object or table, or has taken over ownership."""
