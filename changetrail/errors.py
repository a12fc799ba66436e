"""Exceptions that abort a job without writing any output."""


class ChangeTrailError(Exception):
    """Base class for errors explicitly raised by this package."""


class MissingInputError(ChangeTrailError, FileNotFoundError):
    """An input path does not exist or contains no input of the expected type."""


class NoValidSnapshotError(ChangeTrailError):
    """No snapshot in the archive has the columns required to identify quotes and parts."""
