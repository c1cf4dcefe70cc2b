"""Exceptions that abort a job before it publishes incorrect data."""


class CatalogError(Exception):
    """The catalog is missing data that the job requires."""


class SchemaMismatchError(CatalogError):
    """A declared column is missing from an input table or has the wrong type."""


class VerificationError(Exception):
    """The output failed the job's post-write verification."""


class ConcurrentWriteError(Exception):
    """Another job published to the same directory first."""


class BulkPushError(Exception):
    """The search cluster did not accept every bulk action."""
