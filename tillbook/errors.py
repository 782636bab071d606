"""Exceptions for expected job failures, so a scheduler can distinguish them from crashes."""


class TillbookError(Exception):
    """Base class for all expected job failures."""


class MissingInputError(TillbookError):
    """Raised when a required job input does not exist."""


class VerificationError(TillbookError):
    """Raised when stored data fails a job's validation check."""


class UnsafeOutputError(TillbookError):
    """Raised when writing to a directory would overwrite anything but previous job output."""


class StatementRefusedError(TillbookError):
    """Raised when SQL text is not a single, valid, read-only query."""


class StatementFailedError(TillbookError):
    """Raised when a statement in a SQL script fails to execute."""
