"""Exceptions for user-actionable job failures."""


class PlatepickError(Exception):
    """Base class for errors raised explicitly by jobs."""


class InvalidArgumentError(PlatepickError, ValueError):
    """An argument or setting has an invalid value."""


class MissingInput(PlatepickError):
    """An input does not exist, or the upstream step that writes it has not finished."""


class OutputExists(PlatepickError):
    """An output already exists and overwrite was not requested."""


class ConcurrentWriteError(PlatepickError):
    """Another job published to the same dataset while this one was writing."""


class InsufficientDataError(PlatepickError):
    """There are too few rows for model training or selection."""
