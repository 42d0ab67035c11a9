"""Exceptions that jobs raise before modifying any table."""


class SpecError(ValueError):
    """The configuration or parameter catalog is invalid."""


class SchemaMismatch(ValueError):
    """The data does not match the schema expected by its reader or target table."""


class TableExists(RuntimeError):
    """A table with this name already exists."""


class TableMissing(RuntimeError):
    """A table has not been created yet."""
