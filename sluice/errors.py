"""Exception classes, including one for each stage at which a job can reject its input."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class SluiceError(Exception):
    """Base class for this library's exceptions."""


class StageError(SluiceError):
    """A pipeline stage cannot process its input. Each stage has its own subclass."""


class ExtractionError(StageError):
    """An input is missing or cannot be read."""


class BodyExtractionError(ExtractionError):
    """An article has no readable body."""


class EntityExtractionError(ExtractionError):
    """The tagging service's response is missing, malformed or incomplete."""


class TransformationError(StageError):
    """The parsed stage cannot be read, or a record is missing data required by its table."""


class ValidationError(StageError):
    """The transformed stage cannot be read, or it has validation findings in strict mode."""


class StorageError(SluiceError):
    """A file cannot be read or written. This does not imply that its content is invalid."""


class MergeError(SluiceError):
    """A batch cannot be merged into a stored table."""


ERROR_CLASS_BY_STAGE = {
    "extract": ExtractionError,
    "body": BodyExtractionError,
    "entities": EntityExtractionError,
    "transform": TransformationError,
    "validate": ValidationError,
}


@contextmanager
def failing_as(error: type[StageError]) -> Iterator[None]:
    """Re-raise Spark failures and other stage errors as the given ``error`` type."""
    try:
        yield
    except error:
        raise
    except (StageError, PySparkException) as cause:
        raise error(str(cause).partition("\n\nJVM stacktrace")[0]) from cause
    except Py4JJavaError as cause:
        raise error(cause.java_exception.getMessage()) from cause
