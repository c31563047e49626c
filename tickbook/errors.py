"""Exception types that callers may want to handle separately."""


class ConstraintError(ValueError):
    """A column is missing or a constraint is violated. Not retryable; nothing was committed."""


class WriteFailedError(OSError):
    """A write failed after exhausting its retries. None of its data was committed."""


class ConcurrentWriteError(RuntimeError):
    """A concurrent job modified the table first. Nothing was committed; it is safe to retry."""


class StreamManagedRollupError(RuntimeError):
    """A refresh would discard rows that a streaming query merged directly into the rollup."""
