"""Exceptions for data and deployment problems, as opposed to programming errors."""


class TillwiseError(Exception):
    """Base class for all expected job errors."""


class ConfigurationError(TillwiseError):
    """Raised when a required Spark session setting is missing."""


class MissingDataError(TillwiseError):
    """Raised when a table or saved result is missing or incomplete."""


class MalformedLinesError(TillwiseError):
    """Raised when a strict load encounters lines that cannot be parsed."""


class ConstraintError(TillwiseError):
    """Raised when rows violate a key, uniqueness or not-null constraint."""


class NotEnoughDataError(TillwiseError):
    """Raised when the input data is insufficient to fit the requested model."""
