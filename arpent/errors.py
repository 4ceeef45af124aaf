"""Exceptions raised by jobs."""


class ArpentError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class InvalidOptionError(ArpentError, ValueError):
    """An option is outside the range that the job accepts."""


class MissingInputError(ArpentError):
    """A required file, table, column or saved model is missing or unusable."""


class ConcurrentWriteError(ArpentError):
    """Another writer published to the store first. Nothing was changed; retry the job."""


class IncompleteErasureError(ArpentError):
    """Personal data was deleted from the current tables but remains in some store files."""


def require_positive(**options: float) -> None:
    """Raise ``InvalidOptionError`` unless every option is greater than zero."""
    for name, value in options.items():
        if not value > 0:
            raise InvalidOptionError(f"{name} must be above 0")
