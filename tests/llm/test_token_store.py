import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluice.llm import direct_codes
from sluice.llm.byte_bpe import WordEncoder, WordCache, read_tokenizer
from sluice.llm.corpus import get_tokenizer_path
from sluice.llm.file_words import FileWords, find_floor_indices
from sluice.llm.jobs import BYTE_BPE_FILE, stored_token_ids
from sluice.llm.token_store import TokenStore, write_token_store
from tests.helpers import assert_rows, make_df, table_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose

TOKENIZER_PATH = get_tokenizer_path(BYTE_BPE_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
WORD_ENCODER = WordEncoder(read_tokenizer(TOKENIZER_PATH))


def encode(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def stored(rows):
    """Tokenize each full text into an expected (doc ID, offset, length, little-endian IDs) row."""
    rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    token_ids = [np.array([*encode(text), 0], "<u4") for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]


@pytest.mark.parametrize("size", [0, 1, 63, 64, 513, 20_000])
@pytest.mark.parametrize("bits", [1, 9, 16, 32])
def test_direct_codes_support_sequential_and_random_access(size, bits):
    rng = np.random.default_rng(size + bits)
    values = rng.integers(0, 1 << bits, size) >> rng.integers(0, bits, size)
    codes = direct_codes.DirectCodes(direct_codes.encode(values.astype(np.uint32)))
    indices = rng.permutation(size)
    assert len(codes) == size
    assert np.array_equal(codes.decode(), values)
    assert np.array_equal(codes.at(indices), values[indices])


def test_point_lookup_reads_only_a_few_file_pages():
    rng = np.random.default_rng(0)
    values = (
        rng.integers(0, 50_000, 1_000_000) >> rng.integers(0, 12, 1_000_000)
    ).astype("<u4")
    content = b"other" + direct_codes.encode(values).tobytes()
    read_sizes = []

    def read_at(size, offset):
        read_sizes.append(size)
        return content[offset : offset + size]

    codes = direct_codes.DirectCodes(
        FileWords(read_at, len("other"), len(content) // 8)
    )
    max_value_index = values.argmax(keepdims=True)
    assert (
        codes.at(max_value_index) == values.max()
        and sum(read_sizes) < len(content) / 25
    )
    assert (
        np.array_equal(codes.at(np.arange(len(values))), values)
        and len(read_sizes) < 50
    )
    with pytest.raises(ValueError, match="ends before"):
        FileWords(read_at, len(content) - 8, 2)[1]


@given(st.lists(st.integers(1, 5), max_size=40))
def test_find_floor_indices_matches_numpy_searchsorted(sizes):
    offsets = np.cumsum([0, *sizes]).astype("<u8")
    positions = np.arange(sum(sizes) + 2)
    expected = offsets.searchsorted(positions, "right") - 1
    assert np.array_equal(find_floor_indices(offsets, positions), expected)


def test_chunk_widths_adapt_to_value_distribution():
    values = np.array([5] * 9_900 + [50_000] * 100, np.uint32)
    assert direct_codes.optimal_chunk_widths(values) == [3, 13]
    assert direct_codes.encode(values).nbytes * 8 < 4.5 * len(values)


@given(
    st.lists(
        st.text(" \n\t'sl,.1aZé\u00a0\u2003\u3000\x85日😀", max_size=24), max_size=4
    )
)
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(texts):
    cached_encoder = WordCache(WORD_ENCODER)
    for _ in range(2):
        assert cached_encoder(pa.array(texts, pa.string())).to_pylist() == list(
            map(encode, texts)
        )


def test_encoding_matches_reference_tokenizer_across_alphabets():
    texts = [f"{char}a s{char}{char}t {char}" for char in map(chr, range(0x500))]
    assert WordCache(WORD_ENCODER)(pa.array(texts)).to_pylist() == list(
        map(encode, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(get_tokenizer_path("word_bpe_49k.json"))


def test_edge_case_rows_round_trip_by_document_and_token_position(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *((-7 * n, generate_prose(40 + n, n)) for n in range(60)),
    ]
    store = write_token_store(
        documents(spark, rows), f"{tmp_path}/a b", TOKENIZER_PATH, segment_bytes=2_000
    )
    expected = stored(rows)
    assert store.index().count() > 10
    assert_rows(store.documents(), expected)

    token_rows = [
        (row[0], int(token))
        for row in expected
        for token in np.frombuffer(row[3], "<u4")
    ]
    valid_positions = [*range(0, len(token_rows), 97), len(token_rows) - 1, 0]
    positions = make_df(
        spark,
        [(n,) for n in (*valid_positions, -1, len(token_rows), None)],
        "position long",
    )
    assert_rows(
        store.tokens_at(positions), [(n, *token_rows[n]) for n in valid_positions]
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), f"{tmp_path}/a b", TOKENIZER_PATH)


def test_partially_written_store_is_unreadable_but_can_be_rewritten(spark, tmp_path):
    (tmp_path / "index" / "_temporary").mkdir(parents=True)
    (tmp_path / "tokens-0000000000.dac").write_bytes(b"cut off")
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path)).documents()
    store = write_token_store(
        documents(spark, [(1, "a b")]), str(tmp_path), TOKENIZER_PATH
    )
    assert_rows(store.documents(), stored([(1, "a b")]))


def test_job_writes_sample_data_to_multiple_files(
    spark, data_root, tmp_path, uncoalesced
):
    data_dir = str(data_root / "sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in table_rows(data_dir, "documents")]
    expected = [(*row[:3], zlib.crc32(row[3])) for row in stored(rows)]
    assert_rows(stored_token_ids(spark, data_dir, str(tmp_path)), expected)
    assert len(list(tmp_path.glob("*/tokens-*.dac"))) > 1
