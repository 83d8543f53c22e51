"""Write rows partitioned by outcome in a single pass, so the routing logic runs only once."""

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sluice.functions.columns import with_optimizer_barrier
from sluice.operators.joins import union_all
from sluice.schemas import BINARY, STRING, TIMESTAMP
from sluice.session import no_rows
from sluice.storage import files
from sluice.storage.scratch import WIDE_ROW_WRITE_OPTIONS, temporary_folder

ACCEPTED = "kept"
_NULL_SENTINEL = "-"


class Routes:
    """Routes rows to one partition per ``outcome`` in a single write.

    Most rows are ``ACCEPTED``. Their partition is a complete Parquet table with only the ``kept``
    columns, so a rename can promote it to a stage. All files in a write share one schema, so every
    other row is serialized into one of the ``kept`` string columns. Nested types are not supported.

    Output goes to a new folder, in scratch space or ``beside`` the accepted rows' destination.
    """

    def __init__(self, rows: DataFrame, kept: Sequence[str], beside: str | None = None):
        self.spark = rows.sparkSession
        self._all = rows.schema.toNullable()
        self._kept = StructType([self._all[name] for name in kept])
        self._carrier = next(
            field.name for field in self._kept if field.dataType == STRING
        )
        self._root = temporary_folder(self.spark, "routes", beside)
        self.add(rows)

    def add(self, rows: DataFrame) -> None:
        """Append rows, filling missing columns with nulls."""
        if rows.columns != self._all.names:
            rows = union_all([no_rows(self.spark, self._all), rows])
        encoded_row_sql = (
            f"concat_ws(',', {', '.join(map(_encode_field_sql, self._all))})"
        )
        payload = F.expr(
            f"if(outcome = '{ACCEPTED}', `{self._carrier}`, {encoded_row_sql})"
        )
        routed_df = rows.withColumn(self._carrier, payload).select(
            *self._kept.names, "outcome"
        )
        routed_df.write.mode("append").options(**WIDE_ROW_WRITE_OPTIONS).partitionBy(
            "outcome"
        ).parquet(self._root)

    def folder(self, outcome: str) -> str:
        """Return the partition path for an outcome. The path exists only if it has rows."""
        return f"{self._root}/outcome={outcome}"

    def has(self, outcome: str) -> bool:
        """Return whether any row has the outcome, without triggering a Spark job."""
        return files.exists(self.spark, self.folder(outcome))

    def kept(self) -> DataFrame:
        """Read the ``kept`` columns of the accepted rows."""
        return self._read(ACCEPTED)

    def aside(self, outcome: str) -> DataFrame:
        """Read and deserialize all columns for an outcome other than ``ACCEPTED``."""
        encoded_df = self._read(outcome).select(
            F.split(self._carrier, ",").alias("texts")
        )
        return with_optimizer_barrier(encoded_df, ["texts"]).selectExpr(
            *starmap(_decode_field_sql, enumerate(self._all))
        )

    def _read(self, outcome: str) -> DataFrame:
        if not self.has(outcome):
            return no_rows(self.spark, self._kept)
        return files.read_parquet(self.spark, self.folder(outcome), self._kept)


def _encode_field_sql(field: StructField) -> str:
    value_sql = (
        f"unix_micros(`{field.name}`)"
        if field.dataType == TIMESTAMP
        else f"`{field.name}`"
    )
    binary_sql = (
        value_sql if field.dataType == BINARY else f"binary(string({value_sql}))"
    )
    return f"nvl(base64({binary_sql}), '{_NULL_SENTINEL}')"


def _decode_field_sql(place: int, field: StructField) -> str:
    value_sql = f"unbase64(nullif(texts[{place}], '{_NULL_SENTINEL}'))"
    if field.dataType == TIMESTAMP:
        value_sql = f"timestamp_micros(bigint(string({value_sql})))"
    elif field.dataType != BINARY:
        value_sql = f"CAST(string({value_sql}) AS {field.dataType.simpleString()})"
    return f"{value_sql} AS `{field.name}`"
