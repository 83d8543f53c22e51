"""A sparse document-term matrix for a corpus, stored as CSR shards with one global dictionary.

The texts are read once. Each task splits them into shards of bounded size and dictionary-encodes
each shard with a local vocabulary. Only those vocabularies are shuffled and joined to the global
dictionary, so a word costs one row per shard regardless of its frequency, and no task ever holds
the whole dictionary.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sluice.functions.columns import alias_columns, struct_of
from sluice.llm.arrays import Batches, sizes_to_offsets, owners, rebatch, split_words
from sluice.llm.corpus import null_to_empty, store, store_bucketed
from sluice.operators.joins import lookup
from sluice.operators.ordering import with_row_number
from sluice.schemas import BINARY, LONG, STRING, record

SHARD_BYTES = 16 << 20
_BATCH_BYTES = 1 << 20
_ROW_BYTES = 64


@dataclass(frozen=True)
class Csr:
    """A compressed sparse row (CSR) matrix of term counts.

    Row ``i`` is the slice ``indptr[i]:indptr[i + 1]`` of ``terms`` (ascending) and ``counts``.
    """

    indptr: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpack(cls, indptr: bytes, terms: bytes, counts: bytes) -> "Csr":
        """Deserialize the matrix from one row of ``TermMatrix.shards``."""
        return cls(
            _decompress_array(indptr, "<i8"),
            _decompress_array(terms, "<i8"),
            _decompress_array(counts, "<i4"),
        )

    def pack(self) -> tuple[bytes, bytes, bytes]:
        """Serialize the arrays as compressed little-endian integers."""
        return (
            _compress_array(self.indptr, "<i8"),
            _compress_array(self.terms, "<i8"),
            _compress_array(self.counts, "<i4"),
        )

    def row_sums(self) -> np.ndarray:
        """Return the total word count of each row."""
        return np.diff(sizes_to_offsets(self.counts)[self.indptr])

    def row_nonzeros(self) -> np.ndarray:
        """Return the number of distinct words in each row."""
        return np.diff(self.indptr)


_CSR_SCHEMA = record(indptr=BINARY, terms=BINARY, counts=BINARY)


@dataclass(frozen=True)
class TermMatrix:
    """A sharded matrix of word counts per document.

    Attributes:
        dictionary: Maps each ``word`` to its ``term``, a zero-based column index in code-point order.
        shards: The packed ``Csr`` arrays of each shard, with per-document metadata in ``rows``.
    """

    dictionary: DataFrame
    shards: DataFrame

    def row_totals(self) -> DataFrame:
        """Return each row's metadata, sum (``n_words``) and nonzero count (``n_distinct_words``)."""
        metadata_schema = self.shards.schema["rows"].dataType.elementType
        output_schema = record(metadata_schema, n_words=LONG, n_distinct_words=LONG)
        return self.shards.mapInArrow(_compute_row_totals, output_schema)


def build_term_matrix(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES, **metadata_cols: Column
) -> TermMatrix:
    """Build a matrix with one row per row of ``docs``, retaining ``doc_id`` and ``metadata_cols``.

    Words are split on ASCII whitespace and compared exactly. A shard holds about ``shard_bytes``
    of text, or one longer text in full; this size affects only performance. A null or blank text
    gives a row of zeros. Duplicate rows are preserved, ids may be null or non-unique, and other
    columns are ignored. Empty input gives no shards and an empty dictionary.
    """
    row_metadata = struct_of(doc_id=F.col("doc_id"), **metadata_cols)
    texts = docs.select(*alias_columns(row=row_metadata, text=null_to_empty("text")))
    rows_schema = record(rows=ArrayType(texts.schema["row"].dataType.toNullable()))
    encoded_shards = record(
        rows_schema, shard=LONG, offsets=BINARY, tokens=BINARY, words=ArrayType(STRING)
    )
    encoded_shards = texts.mapInArrow(
        partial(_split_into_shards, size=shard_bytes), encoded_shards
    )
    # Bucket by shard so the cogroup shuffles only the term mappings, not the shard data.
    encoded_shards = store_bucketed(encoded_shards, "word-shards", "shard")

    shard_words = encoded_shards.selectExpr(
        "shard AS home", "posexplode(words) AS (place, word)"
    )
    dictionary = with_row_number(
        shard_words.select("word").distinct(), ["word"], "term"
    )
    dictionary = dictionary.selectExpr("word", "term - 1 AS term")
    shard_terms = store(
        lookup(shard_words, dictionary, ["word"], "inner").drop("word"), "shard-terms"
    )
    cogrouped = (
        encoded_shards.drop("words")
        .groupBy("shard")
        .cogroup(shard_terms.groupBy("home"))
    )
    return TermMatrix(
        dictionary,
        cogrouped.applyInArrow(_count_terms, record(rows_schema, _CSR_SCHEMA)),
    )


def _split_into_shards(batches: Batches, size: int) -> Batches:
    max_rows = max(size // _ROW_BYTES, 1)
    shards = (
        batch[start : start + max_rows]
        for batch in rebatch(batches, "text", size)
        for start in range(0, len(batch), max_rows)
    )
    for shard_id, batch in enumerate(
        shards, start=TaskContext.get().partitionId() << 32
    ):
        encoded_chunks, word_counts = [], []
        for chunk in rebatch([batch], "text", _BATCH_BYTES):
            words, offsets = split_words(chunk["text"])
            encoded_chunks.append(words.dictionary_encode())
            word_counts.append(np.diff(offsets))
        tokens = pa.chunked_array(encoded_chunks).unify_dictionaries().combine_chunks()
        yield pa.record_batch(
            {
                "rows": _wrap_as_list_array(batch["row"]),
                "shard": [shard_id],
                "offsets": [
                    _compress_array(
                        sizes_to_offsets(np.concatenate(word_counts)), "<i8"
                    )
                ],
                "tokens": [_compress_array(tokens.indices.to_numpy(), "<i4")],
                "words": _wrap_as_list_array(tokens.dictionary),
            }
        )


def _count_terms(draft: pa.Table, listed: pa.Table) -> pa.Table:
    term_ids = np.empty(len(listed), np.int64)
    term_ids[listed["place"].to_numpy()] = listed["term"].to_numpy()
    offsets = _decompress_array(draft["offsets"][0].as_py(), "<i8")
    n_cols = term_ids.max(initial=0) + 1
    flat_indices = owners(offsets) * n_cols
    flat_indices += term_ids[_decompress_array(draft["tokens"][0].as_py(), "<i4")]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    matrix = Csr(
        np.searchsorted(flat_indices, np.arange(len(offsets)) * n_cols),
        flat_indices % n_cols,
        counts,
    )
    return pa.table(
        [draft["rows"], *([packed] for packed in matrix.pack())],
        ["rows", *_CSR_SCHEMA.names],
    )


def _compute_row_totals(batches: Batches) -> Batches:
    for batch in batches:
        for rows, *arrays in zip(*batch.columns):
            matrix = Csr.unpack(*(array.as_py() for array in arrays))
            totals = pa.RecordBatch.from_struct_array(rows.values)
            totals = totals.append_column("n_words", pa.array(matrix.row_sums()))
            yield totals.append_column(
                "n_distinct_words", pa.array(matrix.row_nonzeros())
            )


def _wrap_as_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _compress_array(values: np.ndarray, dtype: str) -> bytes:
    return zstandard.compress(values.astype(dtype, copy=False).tobytes(), 1)


def _decompress_array(compressed: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), dtype)
