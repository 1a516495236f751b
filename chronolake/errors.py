"""Exceptions raised when a job rejects its input or a requested operation."""


class LakeError(Exception):
    """Base class for this package's exceptions."""


class ExtractFailed(LakeError):
    """A source could not deliver a complete, well-formed extract."""


class LandingRejectedError(LakeError):
    """A batch has an unsafe ID, is missing an entity or field, or differs from the data already landed under its ID."""


class BronzeCorruptedError(LakeError):
    """A landed batch has no manifest or no longer matches it."""


class BatchOutOfOrderError(LakeError):
    """An earlier batch is partially written and must be retried first."""


class DataTestsFailedError(LakeError):
    """A blocking data test found violations."""


class ConcurrentWriteError(LakeError):
    """Another writer committed first, or took over the run lock."""


class LockTimeoutError(LakeError):
    """The run lock could not be acquired before the timeout."""
