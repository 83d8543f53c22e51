"""Flat-map rows with a Python function, emitting Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sluice.schemas import record

# Pairs of (row dict, approximate size in bytes). Fields missing from the dict become null.
SizedRows = Iterator[tuple[dict, int]]

_BYTES_PER_BATCH = 1 << 20
_BYTES_PER_EMPTY_ROW = 256


def flat_map_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., SizedRows],
    fields: StructType,
) -> DataFrame:
    """Call ``func`` on each row's ``input_cols`` and replace them with the ``fields`` it yields.

    The other columns are repeated for each output row. Output is streamed back to Spark, so
    memory use does not grow with the number of rows generated from one input.
    """
    passthrough = StructType(
        [f for f in df.schema if f.name not in (*input_cols, *fields.names)]
    )
    schema = record(passthrough, fields)
    arrow_type = to_arrow_type(fields)

    def build_batch(
        source: pa.RecordBatch, source_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        repeated = [source[name].take(source_indices) for name in passthrough.names]
        return pa.RecordBatch.from_arrays(
            repeated + pa.array(rows, arrow_type).flatten(), schema.names
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, buffered_bytes = [], [], 0
            for source_index, values in enumerate(
                zip(*batch.select(input_cols).columns)
            ):
                for row, size in func(*(value.as_py() for value in values)):
                    source_indices.append(source_index)
                    rows.append(row)
                    buffered_bytes += size + _BYTES_PER_EMPTY_ROW
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield build_batch(batch, source_indices, rows)
                        source_indices, rows, buffered_bytes = [], [], 0
            if rows:
                yield build_batch(batch, source_indices, rows)

    return df.select(*passthrough.names, *input_cols).mapInArrow(expand_batches, schema)
