import random

import pytest
from sentencepiece import SentencePieceProcessor

from sluice.llm.corpus import get_tokenizer_path
from sluice.llm.jobs import PIECE_MODEL_FILE, sentencepiece_ids
from sluice.llm.piece_codec import decode_pieces, encode_pieces
from sluice.llm.piece_lattice import segment_words
from sluice.llm.piece_model import PieceModel, build_piece_table
from tests.helpers import assert_rows, executed_plan, make_df, table_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, make_edge_case_rows

MODEL_PATH = get_tokenizer_path(PIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(MODEL_PATH)


def test_encode_matches_sentencepiece_on_edge_case_and_random_texts(spark, model):
    rng = random.Random(3)
    alphabets = ["    a", "==-*#", "ab", "thensiol ", " \n\r;{}é▁", "𐀀日本語ßа", "0.1 "]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 400)))
        for alphabet in alphabets * 25
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*random_texts, *(" " * n + "x" for n in range(70)), " " * 999]),
    ]
    encoded_df = encode_pieces(documents(spark, rows), model, block_bytes=20_000)
    assert sorted(encoded_df.columns) == sorted(
        ["doc_id", "is_lossless", *CONFLICTING_COLUMNS]
    )
    text_rows = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, "extra", REFERENCE_TOKENIZER.encode(text), "▁" not in text)
        for doc_id, text in text_rows
    ]
    assert_rows(encoded_df.select("doc_id", "row", "ids", "is_lossless"), expected)
    plan = executed_plan(encoded_df.select("doc_id"))
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model):
    rng = random.Random(4)
    id_pool = [
        0,
        1,
        2,
        28705,
        259,
        35,
        198,
        172,
        229,
        243,
        162,
        *rng.sample(range(32_000), 12),
    ]
    id_sequences = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(2_000)]
    expected = [
        (ids, REFERENCE_TOKENIZER.decode(ids) if ids else "") for ids in id_sequences
    ]
    expected += [
        (None, ""),
        ([None, -1, 32_000], REFERENCE_TOKENIZER.decode([0, 0, 0])),
    ]
    ids_df = make_df(spark, [row[:1] for row in expected], "ids array<int>").coalesce(1)
    assert_rows(ids_df.withColumn("text", decode_pieces("ids", model)), expected)


def test_unigram_model_selects_most_likely_segmentation(spark):
    rng = random.Random(6)
    pieces = {
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 4))) for _ in range(14)),
    }
    vocabulary = {
        piece: (piece_id, -rng.uniform(1, 9))
        for piece_id, piece in enumerate(sorted(pieces), 300)
    }

    def iter_segmentations(word):
        if not word:
            yield 0.0, []
        if word.startswith("é"):
            yield from (
                (score, [3 + 0xC3, 3 + 0xA9, *ids])
                for score, ids in iter_segmentations(word[1:])
            )
        for piece, (piece_id, piece_score) in vocabulary.items():
            if word.startswith(piece):
                yield from (
                    (piece_score + score, [piece_id, *ids])
                    for score, ids in iter_segmentations(word[len(piece) :])
                )

    words = {"".join(rng.choices("aaabbbé", k=rng.randint(1, 9))) for _ in range(150)}
    words_df = make_df(spark, [(word,) for word in words], "word string")
    result = segment_words(words_df, build_piece_table(vocabulary), 3).collect()
    assert len(result) == len(words)
    for word, ids in result:
        scores = {
            tuple(segmentation): score
            for score, segmentation in iter_segmentations(word)
        }
        assert scores[tuple(ids)] == pytest.approx(max(scores.values()))


def test_job_round_trips_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ids_by_doc = {
        row["doc_id"]: REFERENCE_TOKENIZER.encode(row["text"])
        for row in table_rows(data_dir, "documents")
    }
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()]
    assert_rows(sentencepiece_ids(spark, data_dir), expected)
