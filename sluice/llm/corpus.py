"""Corpus table schemas, document join keys and helpers shared by the corpus operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import ColumnOrName, as_column, struct_of
from sluice.schemas import INT, LONG, STRING, record
from sluice.session import settings
from sluice.sources.tables import repartition_small_table
from sluice.storage.scratch import materialize, materialize_bucketed

CORPUS_TABLES = {
    "documents": record(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "labels": record(doc_id=LONG, quality=INT, toxic=INT),
    "benchmark": record(item_id=LONG, text=STRING),
    "pages": record(page_id=LONG, url=STRING, html=STRING),
}

# Corpus-sized tables justify a stronger compression codec. Shuffle files are never read again once
# a table is materialized, so they can be deleted without waiting for garbage collection. Small
# Arrow batches limit Python worker memory.
LOW_DISK_SPARK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    path = f"{data_dir}/{name}.parquet"
    return repartition_small_table(
        spark.read.schema(CORPUS_TABLES[name]).parquet(path), path
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def document_key(docs: DataFrame) -> Column:
    """Return the key for joining results back to ``docs``: a struct of ``doc_id`` and text hash.

    Struct fields are compared null-safely, so rows with a null id still join to their results, as
    do different texts with the same id. Only duplicates of both id and text share a key.
    """
    return struct_of(
        doc_id=docs["doc_id"].cast("long"), text_hash=F.xxhash64(docs["text"])
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``key`` and ``text`` of each row, replacing null text with empty."""
    return docs.select(
        document_key(docs).alias("key"), null_to_empty("text").alias("text")
    )


KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def store(df: DataFrame, label: str) -> DataFrame:
    """Run ``materialize`` with settings that reduce disk and memory usage."""
    with settings(df.sparkSession, LOW_DISK_SPARK_CONF):
        return materialize(df, label)


def store_bucketed(df: DataFrame, label: str, key: str) -> DataFrame:
    """Run ``materialize_bucketed`` with settings that reduce disk and memory usage."""
    with settings(df.sparkSession, LOW_DISK_SPARK_CONF):
        return materialize_bucketed(df, label, key)


def bounded_sample(
    df: DataFrame, size: int, *key_cols: ColumnOrName, n_rows: int | None = None
) -> DataFrame:
    """Return the ``size`` rows with the smallest key hashes, or all rows if there are fewer.

    Triggers a count unless ``n_rows`` is given. Prefiltering on the hash means only about
    ``2 * size`` rows are transferred, regardless of the number of partitions.
    """
    key_hash = F.xxhash64(*key_cols)
    fraction = (2 * size + 100) / max(df.count() if n_rows is None else n_rows, 1)
    candidates = (
        df.filter(key_hash < int((2 * fraction - 1) * 2**63)) if fraction < 1 else df
    )
    return candidates.orderBy(key_hash).limit(size)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages where input size does not predict cost."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
