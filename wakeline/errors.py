"""Exceptions that abort a job. Invalid data is reported in tables instead of raising."""


class WakelineError(Exception):
    """Base class of the library's errors."""


class SchemaMismatchError(WakelineError):
    """A declared column is missing from a stored table or has a different type."""


class MissingSharedDirectoryError(WakelineError):
    """The cluster has no shared directory configured that all executors can access."""


class UnmanagedDirectoryError(WakelineError):
    """A job would have to overwrite a directory that it did not create."""


class OutOfOrderBatchError(WakelineError):
    """A stream delivered events that precede those already processed for the same source."""


class PublishError(WakelineError):
    """Some sources are blocked by an unacknowledged message and confirm no progress from that message onward."""


class FaultInjectionError(WakelineError):
    """An injected failure did not occur, so the fault injection test is inconclusive."""
