"""Parquet tables bucketed and sorted by key so that readers can avoid a shuffle.

Spark only supports bucketing for catalog tables. To stay independent of any one catalog, each
directory stores its bucket spec in a sidecar file, from which any session can recreate the table.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from sluice.storage import files

_LAYOUT_FILE = "_BUCKETS.json"
# Spark treats a table's location as a glob pattern unless this option is disabled.
_GLOB_PATHS_OPTION = "__globPaths__"


@dataclass(frozen=True)
class Buckets:
    """Bucket spec: ``count`` files, bucketed by ``keys`` and sorted by ``keys`` then ``order``."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    count: int

    @classmethod
    def for_session(
        cls,
        spark: SparkSession,
        keys: Sequence[str],
        order: Sequence[str],
        count: int = 0,
    ) -> "Buckets":
        """Create a bucket spec.

        ``count`` defaults to the number of shuffle partitions, capped at Spark's bucket limit.
        """
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        return cls(
            tuple(keys),
            tuple(order),
            count or min(int(spark.conf.get(k)) for k in conf_keys),
        )

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Buckets | None":
        """Load the bucket spec saved by a completed ``write``, or return None if there is none."""
        layout_path = f"{path}/{_LAYOUT_FILE}"
        if not files.exists(spark, layout_path):
            return None
        return cls.for_session(spark, **json.loads(files.read_text(spark, layout_path)))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a catalog table writer for this bucket spec that writes one file per bucket."""
        writer = files.writer_with_success_marker(
            df.repartition(self.count, *self.keys)
        ).format("parquet")
        return writer.bucketBy(self.count, *self.keys).sortBy(*self.keys, *self.order)

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Overwrite ``path`` with ``df`` as a bucketed table and read it back."""
        spark = df.sparkSession
        with _temporary_table_name(spark) as table_name:
            writer = self.writer(df).option(_GLOB_PATHS_OPTION, False)
            writer.saveAsTable(table_name, path=files.qualify_path(spark, path))
        files.write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(asdict(self)))
        return self.read(spark, path, df.schema)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed directory so that the planner knows it is partitioned by the keys."""
        with _temporary_table_name(spark) as table_name:
            self.declare(spark, table_name, path, schema)
            return spark.table(table_name)

    def declare(
        self, spark: SparkSession, table_name: str, path: str, schema: StructType
    ) -> None:
        """Create an external catalog table over ``path`` with this bucket spec."""
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        location = (
            files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(f"""
            CREATE TABLE {table_name} ({columns_ddl}) USING parquet OPTIONS ({_GLOB_PATHS_OPTION} 'false')
            CLUSTERED BY ({", ".join(self.keys)}) SORTED BY ({", ".join(self.keys + self.order)})
            INTO {self.count} BUCKETS LOCATION '{location}'
        """)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Its data files, and any query plans that already reference it, remain valid.
    """
    table_name = f"sluice_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
