"""Quarantine rejected inputs, with their stage and reason, instead of failing the job."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.errors import ERROR_CLASS_BY_STAGE
from sluice.session import run_concurrently
from sluice.storage import files

QUARANTINE = "quarantine"
MAX_EXAMPLES_IN_ERROR = 20

Result = TypeVar("Result")


def route_errors(df: DataFrame, stage: str) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows (null ``reason``) and rejected rows, which are tagged with ``stage``."""
    return filter_valid_rows(df), df.filter(F.isnotnull("reason")).withColumn(
        "stage", F.lit(stage)
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that have no rejection ``reason``."""
    return df.filter(F.isnull("reason")).drop("reason")


def quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Overwrite a quarantine table and read it back. Uses Parquet, as rows may hold binary data."""
    files.writer_with_success_marker(rejects).parquet(path)
    return files.read_parquet(rejects.sparkSession, path, rejects.schema)


def run_with_quarantine(
    process_valid: Callable[[], Result],
    rejects: DataFrame,
    path: str,
    id_col: str,
    strict: bool,
) -> Result:
    """Quarantine the rejected rows and run ``process_valid`` concurrently.

    In ``strict`` mode, write the rejected rows first and raise before processing if there are any.
    """
    if strict:
        fail_on_rejects(quarantine(rejects, path), id_col)
        return process_valid()
    return run_concurrently(
        rejects.sparkSession, process_valid, lambda: quarantine(rejects, path)
    )[0]


def fail_on_rejects(rejects: DataFrame, id_col: str) -> None:
    """If any rows were rejected, raise their stage's error with the first few as examples."""
    errors_df = rejects.select(id_col, "stage", "reason")
    examples = errors_df.orderBy("stage", id_col).take(MAX_EXAMPLES_IN_ERROR)
    if examples:
        details = "\n".join(f"{row[id_col]}: {row.reason}" for row in examples)
        raise ERROR_CLASS_BY_STAGE[examples[0].stage](
            f"Input was refused, starting with:\n{details}"
        )
