"""SentencePiece encoding and decoding of full texts.

Texts are split into words between adjacent bytes that never occur together in a piece, so each
distinct word in the corpus is segmented only once. The texts themselves are never shuffled. They
are stored in dictionary-encoded blocks, and only each block's word dictionary is shuffled: first
for lattice segmentation, then back to its block with the resulting token ids.
"""

import zlib
from bisect import bisect
from collections.abc import Iterable
from functools import partial
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from sentencepiece import SentencePieceProcessor

from sluice.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    with_optimizer_barrier,
)
from sluice.llm.arrays import (
    Batches,
    slice_by_size,
    byte_sizes,
    concat_lists,
    strings_from_buffers,
    flatten_bytes,
    sizes_to_offsets,
    rebatch,
)
from sluice.llm.corpus import (
    LOW_DISK_SPARK_CONF,
    null_to_empty,
    get_shuffle_partitions,
    store,
)
from sluice.llm.piece_lattice import segment_words
from sluice.llm.piece_model import SPACE_MARK, PieceModel
from sluice.schemas import BINARY, BOOLEAN, INT, LONG, STRING, record
from sluice.session import settings
from sluice.storage.scratch import balanced_bucket_key, materialize_bucketed

# The Viterbi fold is quadratic in word length.
_MAX_WORD_BYTES = 128
_BATCH_BYTES = 1 << 20
_BATCH_IDS = 1 << 18
# A word's lattice edges are larger than the word itself, so words get extra partitions.
_LATTICE_SPREAD = 2

# Python escapes undecodable bytes as these surrogates; SentencePiece emits U+FFFD instead.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(
    docs: DataFrame, model: PieceModel, block_bytes: int = 48 << 20
) -> DataFrame:
    """Replace each row's ``text`` with the SentencePiece token ``ids`` for the full text.

    ``is_lossless`` flags whether the ids decode to the original text, since a model may normalize
    it. Existing ``ids`` and ``is_lossless`` columns are overwritten. All other columns pass through
    and are never used as join keys, so nulls and duplicates are safe. Each task holds the
    dictionary codes for about ``block_bytes`` of text at a time.

    Runs of over 128 bytes with no split point, such as one repeated letter, are first split at the
    library's own piece boundaries, which does not change the result. Texts may be of any length,
    and empty input produces empty output.
    """
    spark = docs.sparkSession
    blocks = _materialize_blocks(docs, model, block_bytes)

    # One row per word and block avoids skew. The barrier lets both consumers reuse the shuffle.
    block_words = blocks.selectExpr(
        "block", "posexplode(words) AS (code, word)"
    ).filter("word != ''")
    block_words = block_words.repartition(
        _LATTICE_SPREAD * get_shuffle_partitions(spark), "word"
    )
    block_words = with_optimizer_barrier(block_words, ["block", "code"])
    lexicon = segment_words(
        block_words.select("word").distinct(), model.pieces, model.first_byte_id
    )
    encoded_words = store(
        block_words.join(lexicon.hint("merge"), "word").drop("word"), "spelled-words"
    )

    row_type = blocks.selectExpr("steps[0].texts[0].row").schema[0].dataType
    schema = record(row=row_type, ids=ArrayType(INT), is_lossless=BOOLEAN)
    cogrouped = (
        blocks.drop("words").groupBy("block").cogroup(encoded_words.groupBy("block"))
    )
    decoder = _PieceDecoder(model)
    unpacked = cogrouped.applyInArrow(
        lambda block, words: _unpack_block(block, words, decoder), schema
    )
    row = (
        F.col("row")
        .withField("ids", F.col("ids"))
        .withField("is_lossless", F.col("is_lossless"))
    )
    return unpacked.select(row.alias("row")).select("row.*")


def decode_pieces(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of token ids to text, matching SentencePiece's output.

    Control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD. A null array is treated
    as empty, and a null or out-of-vocabulary id as the unknown piece.
    """
    decoder = _PieceDecoder(model)

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _BATCH_IDS
        )
        return pa.concat_arrays(
            [pa.array(decoder(id_lists[chunk]), pa.string()) for chunk in chunks]
        )

    return decode_batch(as_column(ids))


class _PieceDecoder:
    """Decodes lists of token ids to strings."""

    def __init__(self, model: PieceModel):
        processor = SentencePieceProcessor(model_proto=model.serialized)
        self._surfaces = model.surfaces
        self._unknown_id = processor.unk_id()
        self._is_silent = byte_sizes(model.surfaces) == 0
        # Encoding adds a dummy space prefix, which must be stripped from the first non-empty piece.
        self._sheds_space = np.zeros(len(model.surfaces), bool)
        if processor.normalize("a").startswith(SPACE_MARK):
            self._sheds_space[:] = pc.starts_with(model.surfaces, " ")
            self._sheds_space[[self._unknown_id, model.first_byte_id + ord(" ")]] = (
                False
            )

    def __call__(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        bounds = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        control_indices = np.flatnonzero(self._is_silent.take(ids))
        ids = np.delete(ids, control_indices)
        bounds = bounds - np.searchsorted(control_indices, bounds)
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        first_ids = np.append(ids, self._unknown_id)[bounds[:-1]]
        starts = offsets[bounds[:-1]] + self._sheds_space[first_ids]
        # Bytes separated by a control id must not be decoded as one character.
        breaks = offsets[control_indices - np.arange(len(control_indices))].tolist()
        texts = []
        for start, end in zip(starts.tolist(), offsets[bounds[1:]].tolist()):
            splits = [start, *breaks[bisect(breaks, start) : bisect(breaks, end)], end]
            texts.append(
                "".join(_decode_utf8(data[a:b].tobytes()) for a, b in pairwise(splits))
            )
        return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


class _PreTokenizer:
    """Applies the model's normalization and splits texts at boundaries that no piece can span."""

    def __init__(self, serialized: bytes, inner_pairs: np.ndarray, surfaces: pa.Array):
        self._library = SentencePieceProcessor(model_proto=serialized)
        self._is_cut = ~inner_pairs
        self._sizes = byte_sizes(surfaces)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts in order, and the word count of each text."""
        marked = map(self._library.normalize, texts.to_pylist())
        normalized = [text.replace(SPACE_MARK, " ") for text in marked]
        data, text_offsets = flatten_bytes(pa.array(normalized, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        if len(oversized := np.flatnonzero(np.diff(offsets) > _MAX_WORD_BYTES)):
            for start, end in zip(offsets[oversized], offsets[oversized + 1]):
                is_boundary[start + self._piece_boundaries(data[start:end])] = True
            offsets = np.flatnonzero(is_boundary)
        return strings_from_buffers(data, offsets), np.diff(
            np.searchsorted(offsets, text_offsets)
        )

    def _piece_boundaries(self, word: np.ndarray) -> np.ndarray:
        """Return enough piece boundaries to split a long word into short segments."""
        # Prepend a character that occurs in no piece to absorb the library's dummy space prefix.
        ids = self._library.encode("\U0010ffff" + word.tobytes().decode())
        starts = len(word) - np.cumsum(self._sizes[ids[::-1]])
        starts = starts[starts > 0]
        starts = starts[word[starts] & 0xC0 != 0x80]
        return starts[np.unique(starts // (_MAX_WORD_BYTES // 2), return_index=True)[1]]


def _materialize_blocks(
    docs: DataFrame, model: PieceModel, block_bytes: int
) -> DataFrame:
    """Materialize one row per ``block``: its distinct ``words`` and encoded batches (``steps``)."""
    text = null_to_empty("text")
    rows = docs.withColumn("ids", F.lit(False)).select(
        *alias_columns(
            row=F.struct("*").dropFields("text"), checksum=F.crc32(text), text=text
        )
    )
    metadata_type = record(rows.drop("text").schema, n_words=INT)
    batch_type = record(texts=ArrayType(metadata_type), codes=BINARY)
    schema = record(block=LONG, words=ArrayType(STRING), steps=ArrayType(batch_type))
    pre_tokenizer = _PreTokenizer(model.serialized, model.inner_pairs(), model.surfaces)
    blocks = rows.mapInArrow(
        partial(_pack_blocks, cutter=pre_tokenizer, block_bytes=block_bytes), schema
    )
    blocks = blocks.withColumn("block", balanced_bucket_key(docs.sparkSession, "block"))
    with settings(docs.sparkSession, LOW_DISK_SPARK_CONF):
        return materialize_bucketed(blocks, "word-blocks", "block")


def _pack_blocks(batches: Batches, cutter: _PreTokenizer, block_bytes: int) -> Batches:
    batch_bytes = min(_BATCH_BYTES, block_bytes)
    text_batches = rebatch(batches, "text", batch_bytes)
    for block_id in count():
        metadata, words = [], []
        for text_batch in islice(text_batches, block_bytes // batch_bytes):
            batch_words, n_words = cutter(text_batch["text"])
            words.append(batch_words.dictionary_encode())
            # Copy the rows, since a slice would keep the whole batch and its texts in memory.
            batch_metadata = text_batch.drop_columns("text").take(
                np.arange(len(text_batch))
            )
            metadata.append(
                batch_metadata.append_column("n_words", pa.array(n_words, pa.int32()))
            )
        if not metadata:
            return
        dictionary, codes = _unify_dictionaries(words)
        metadata = _lists(batch.to_struct_array() for batch in metadata)
        packed = pa.record_batch({"texts": metadata, "codes": codes}).to_struct_array()
        row = {
            "block": [block_id],
            "words": _lists([dictionary]),
            "steps": _lists([packed]),
        }
        yield pa.record_batch(row)
        pa.default_memory_pool().release_unused()


def _unify_dictionaries(
    words: list[pa.DictionaryArray],
) -> tuple[pa.Array, list[bytes]]:
    """Return a shared word dictionary and each chunk's codes as four compressed byte planes."""
    chunks = pa.chunked_array(words).unify_dictionaries().chunks
    words.clear()
    dictionary = chunks[0].dictionary
    codes = [chunk.indices.to_numpy() for chunk in chunks]
    # Assign small codes to frequent words so the high-order byte planes compress well.
    counts = sum(np.bincount(indices, minlength=len(dictionary)) for indices in codes)
    by_frequency = np.argsort(-counts, kind="stable")
    code_map = np.argsort(by_frequency).astype("<u4")
    planes = (
        code_map.take(indices).view(np.uint8).reshape(-1, 4).T.tobytes()
        for indices in codes
    )
    return dictionary.take(by_frequency), [
        zstandard.compress(data, 1) for data in planes
    ]


def _lists(arrays: Iterable[pa.Array]) -> pa.ListArray:
    arrays = list(arrays)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, arrays))), pa.concat_arrays(arrays)
    )


def _unpack_block(
    block: pa.Table, encoded_words: pa.Table, decoder: _PieceDecoder
) -> pa.Table:
    lexicon = encoded_words.sort_by("code")["ids"].combine_chunks()
    batches = []
    for packed_batch in block["steps"][0].values:
        rows, checksums, n_words = packed_batch["texts"].values.flatten()
        planes = np.frombuffer(
            zstandard.decompress(packed_batch["codes"].as_buffer()), np.uint8
        )
        codes = np.stack(planes.reshape(4, -1), axis=1).view("<u4").ravel()
        ids = concat_lists(lexicon, codes, sizes_to_offsets(n_words.to_numpy()))
        is_lossless = checksums.to_numpy() == [
            zlib.crc32(text.encode()) for text in decoder(ids)
        ]
        batches.append(
            pa.record_batch({"row": rows, "ids": ids, "is_lossless": is_lossless})
        )
        pa.default_memory_pool().release_unused()
    return pa.Table.from_batches(batches)
