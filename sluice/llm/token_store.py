"""Compact binary storage for a corpus's token ids, with random access to individual tokens.

Directory layout::

    tokens-<n>.dac   one file per task, in ascending doc_id order, each a series of segments
    index/           Parquet, one row per segment: file, byte range, id range and token offset

A segment consists of little-endian 64-bit words::

    the magic bytes SLCDAC01, the document count, the number of leading documents with a null id
    the document ids; their token offsets, followed by the total token count
    the token ids as directly addressable codes, with chunk widths chosen per segment

Each task writes to a temporary file and renames it on completion, and the index is written last.
Retried or failed tasks are therefore safe, and a store is complete once its index is committed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm import direct_codes
from sluice.llm.arrays import Batches, rebatch, run_start_mask
from sluice.llm.byte_bpe import WordEncoder, WordCache, read_tokenizer
from sluice.llm.corpus import null_to_empty, store
from sluice.llm.direct_codes import DirectCodes
from sluice.llm.file_words import WORD_DTYPE, FileWords, find_floor_indices
from sluice.operators.joins import lookup
from sluice.storage import files
from sluice.storage.scratch import temporary_scratch

_MAGIC = int.from_bytes(b"SLCDAC01", "little")
_INDEX_SCHEMA = (
    "file string, offset long, length long, first_doc_id long, last_doc_id long, "
    "start long, n_tokens long"
)
_TOKENS_PER_TASK = 1 << 25
_TOKENS_PER_STRIPE = 1 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    segment_bytes: int = 4 << 20,
) -> "TokenStore":
    """Tokenize each full text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``folder`` may contain output from an interrupted write, but not a complete store. It must be
    accessible to PyArrow on every executor: a shared mount, HDFS, S3, GCS or Azure. A segment
    covers about ``segment_bytes`` of text, or a single longer text, which is never split.

    A null or empty text produces only the end id. Null ids sort first, rows with the same id are
    ordered by text, and duplicate rows are preserved. Other columns are ignored. Empty input
    produces an empty store.
    """
    spark = docs.sparkSession
    target = TokenStore(spark, folder)
    if files.is_finished(spark, target.index_path):
        raise FileExistsError(f"{folder} already holds a token store")
    write = partial(
        _write_file,
        folder=target.folder,
        tokenizer_json=read_tokenizer(tokenizer_path),
        end_id=end_id,
        segment_bytes=segment_bytes,
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with temporary_scratch():
        segments = store(
            sorted_texts.mapInArrow(write, _INDEX_SCHEMA), "token-segments"
        )
        file_sizes = segments.groupBy("file").agg(F.sum("n_tokens").alias("size"))
        # The unpartitioned window is safe: it processes only one row per file (one per task).
        token_offset = F.sum("size").over(Window.orderBy("file")) - F.col("size")
        with_offsets = segments.join(
            file_sizes.select("file", token_offset.alias("earlier")), "file"
        )
        index = with_offsets.withColumn(
            "start", F.col("start") + F.col("earlier")
        ).drop("earlier")
        files.writer_with_success_marker(index).parquet(target.index_path)
    return target


class TokenStore:
    """Reader for a token store directory."""

    def __init__(self, spark: SparkSession, folder: str):
        file_system, path = files.locate(spark, folder)
        self.spark = spark
        self.folder = file_system.makeQualified(path).toUri().toASCIIString()
        self.index_path = f"{folder}/index"

    def index(self) -> DataFrame:
        """Return one row per segment; ``start`` is the segment's global token offset."""
        if not files.is_finished(self.spark, self.index_path):
            raise FileNotFoundError(f"{self.folder} holds no whole token store")
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(
            files.escape_glob(self.index_path)
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens`` and ``ids`` (little-endian uint32) per document."""
        index = self.index()
        n_tokens = index.agg(F.sum("n_tokens")).first()[0] or 0
        n_tasks = max(
            n_tokens // _TOKENS_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        read = partial(_read_documents, folder=self.folder)
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return index.repartition(n_tasks).mapInArrow(read, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``doc_id`` and ``token_id`` at each zero-based ``position``.

        Out-of-range positions are dropped. Only the file pages that contain the token, its ranks
        and its document are read.
        """
        stripe_size = _TOKENS_PER_STRIPE
        stripes = F.expr(
            f"sequence(start div {stripe_size}, (start + n_tokens) div {stripe_size})"
        )
        segments = self.index().withColumn("stripe", F.explode(stripes))
        requests = positions.selectExpr(
            "bigint(position)", f"position div {stripe_size} AS stripe"
        )
        matched = lookup(requests, segments, ["stripe"], "inner")
        matched = matched.filter("position >= start AND position < start + n_tokens")
        read = partial(_read_tokens, folder=self.folder)
        schema = "position long, doc_id long, token_id long"
        return matched.sortWithinPartitions("position").mapInArrow(read, schema)


def _write_file(
    batches: Batches, folder: str, tokenizer_json: str, end_id: int, segment_bytes: int
) -> Batches:
    segments = rebatch(batches, "text", segment_bytes)
    if (first := next(segments, None)) is None:
        return
    tokenize = WordCache(WordEncoder(tokenizer_json))
    file_system, root = FileSystem.from_uri(folder)
    file_system.create_dir(root)
    name = f"tokens-{TaskContext.get().partitionId():010d}.dac"
    temp_name = f".{uuid4().hex}.partial"
    entries, start = [], 0
    with file_system.open_output_stream(f"{root}/{temp_name}") as out:
        for batch in chain([first], segments):
            doc_ids, ids, offset = batch["doc_id"], tokenize(batch["text"]), out.tell()
            out.write(_encode_segment(doc_ids, ids, end_id))
            id_range = doc_ids[0].as_py(), doc_ids[-1].as_py()
            n_tokens = len(ids.values) + len(ids)
            entries.append((offset, out.tell() - offset, *id_range, start, n_tokens))
            start += n_tokens
    file_system.move(f"{root}/{temp_name}", f"{root}/{name}")
    columns = [
        pa.array([name] * len(entries)),
        *(pa.array(c, pa.int64()) for c in zip(*entries)),
    ]
    yield pa.record_batch(
        columns, [field.split()[0] for field in _INDEX_SCHEMA.split(",")]
    )


def _encode_segment(doc_ids: pa.Array, ids: pa.ListArray, end_id: int) -> np.ndarray:
    offsets = ids.offsets.to_numpy()
    tokens = np.insert(ids.values.to_numpy().view(np.uint32), offsets[1:], end_id)
    header = np.array([_MAGIC, len(doc_ids), doc_ids.null_count])
    parts = header, doc_ids.fill_null(0).to_numpy(), offsets + np.arange(len(offsets))
    return np.concatenate(
        [*(part.astype(WORD_DTYPE) for part in parts), direct_codes.encode(tokens)]
    )


class _Segment:
    """A parsed segment whose sections are views over in-memory or file-backed 64-bit words."""

    def __init__(self, words: np.ndarray | FileWords, entry: dict):
        if len(words) * WORD_DTYPE.itemsize != entry["length"] or words[0] != _MAGIC:
            raise ValueError(
                f"{entry['file']} has no whole segment at byte {entry['offset']}"
            )
        n_docs = int(words[1])
        self._n_without_id = int(words[2])
        payload = words[3:]
        self._doc_ids = payload[:n_docs]
        self.offsets = payload[n_docs : 2 * n_docs + 1]
        self.tokens = DirectCodes(payload[2 * n_docs + 1 :])

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        return pa.array(
            self._doc_ids[indices].view(np.int64), mask=indices < self._n_without_id
        )


def _open_file(folder: str, entry: dict) -> pa.NativeFile:
    file_system, root = FileSystem.from_uri(folder)
    return file_system.open_input_file(f"{root}/{entry['file']}")


def _read_documents(batches: Batches, folder: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open_file(folder, entry) as source:
            content = source.read_at(entry["length"], entry["offset"])
        segment = _Segment(
            np.frombuffer(content, WORD_DTYPE, len(content) // WORD_DTYPE.itemsize),
            entry,
        )
        offsets = segment.offsets.view(np.int64)
        starts = entry["start"] + offsets[:-1]
        sizes = np.diff(offsets)
        buffers = (offsets * 4).astype(np.int32), segment.tokens.decode().astype(
            "<u4", copy=False
        )
        ids = pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
        )
        doc_ids = segment.doc_ids(np.arange(len(sizes)))
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": starts, "n_tokens": sizes, "ids": ids}
        )


def _read_tokens(batches: Batches, folder: str) -> Batches:
    for requests in _split_by_segment(batches):
        (entry,) = requests[:1].to_pylist()
        local_positions = requests["position"].to_numpy() - entry["start"]
        with _open_file(folder, entry) as source:
            words = FileWords(
                source.read_at, entry["offset"], entry["length"] // WORD_DTYPE.itemsize
            )
            segment = _Segment(words, entry)
            doc_ids = segment.doc_ids(
                find_floor_indices(segment.offsets, local_positions)
            )
            ids = segment.tokens.at(local_positions).astype(np.int64)
        yield pa.record_batch(
            {"position": requests["position"], "doc_id": doc_ids, "token_id": ids}
        )


def _split_by_segment(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(run_start_mask(batch["start"].to_numpy())).tolist()
        yield from (
            batch[start:stop] for start, stop in zip(starts, [*starts[1:], len(batch)])
        )
