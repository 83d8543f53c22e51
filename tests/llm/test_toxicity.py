"""The insults in these tests are made-up words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import toxicity
from sluice.llm.corpus import CORPUS_TABLES, bounded_sample
from sluice.llm.jobs import toxicity_scores
from sluice.llm.text_cnn import TextCnnConfig, Encoded, TextCnn, train_cnn
from sluice.llm.toxicity import calibrate_thresholds, fit_toxicity, classify_toxicity
from tests.helpers import assert_rows, make_df, collect_rows, table_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    write_corpus,
)

INSULTS = ["glorbwit", "Snarvhead,", "zilchbrain!"]
FAST_TRAINING_CONFIG = TextCnnConfig(steps=40)


def make_labelled_texts(seeds):
    """Generate texts and labels, placing an insult in each text whose seed is divisible by 3."""
    texts = []
    for seed in seeds:
        words = generate_prose(60, seed).split()
        rng = random.Random(seed)
        words[rng.randrange(60)] = rng.choice(INSULTS if seed % 3 == 0 else ["kindly"])
        texts.append(" ".join(words))
    return texts, np.array([int(seed % 3 == 0) for seed in seeds])


def predict_scores(network, texts):
    return next(network.scores([pa.array(texts, pa.string())])).to_numpy()


def make_labels_df(spark, rows):
    return make_df(
        spark, [(doc_id, 1, toxic) for doc_id, toxic in rows], CORPUS_TABLES["labels"]
    )


@pytest.fixture(scope="module")
def network():
    texts, labels = make_labelled_texts(range(300))
    return train_cnn(pa.array(texts), labels, FAST_TRAINING_CONFIG)


def brute_force_score(network, text):
    """Run a reference forward pass on a single text, one convolution window at a time."""
    encoded = Encoded.of(pa.array([text], pa.string()), network.design)
    vectors = network.embeddings[
        network.slots()[encoded.table_rows[encoded.tokens]]
    ].sum(1)
    kernel_width = len(network.kernels)
    windows = [
        vectors[pos : pos + kernel_width]
        for pos in range(len(vectors) - kernel_width + 1)
    ]
    pooled = np.max(
        [np.einsum("pd,pfd->f", window, network.kernels) for window in windows], axis=0
    )
    logit = (
        np.maximum(pooled + network.kernel_biases, 0) @ network.weights
        + network.bias[0]
    )
    return float(1 / (1 + np.exp(-logit)))


def test_scores_match_brute_force(spark, network):
    long_toxic_text = (
        f"{generate_prose(20_000, 1)} glorbwit {generate_prose(20_000, 2)}"
    )
    rows = [
        *make_edge_case_rows(),
        *enumerate([long_toxic_text, *make_labelled_texts(range(400, 430))[0]]),
    ]
    docs = documents(spark, rows).selectExpr("*", "string(NULL) AS lang", "0 AS score")
    scores = [(doc_id, brute_force_score(network, text)) for doc_id, text in rows]
    expected = [(doc_id, score, 0.7, score >= 0.7) for doc_id, score in scores]
    assert_rows(
        classify_toxicity(docs, make_labels_df(spark, []), network), expected, rel=1e-4
    )
    assert dict(scores)[0] > 0.7 > dict(scores)[1000]


def test_gradients_match_finite_differences(network):
    texts, labels = make_labelled_texts(range(500, 508))
    labels = 1 - labels
    network_f64 = (values.astype(float) for values in network.parameters)
    network_f64 = TextCnn(network.design, network.known_rows, *network_f64)

    def compute_loss():
        scores = predict_scores(network_f64, texts)
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    gradients = network_f64.gradients(
        Encoded.of(pa.array(texts), FAST_TRAINING_CONFIG), network_f64.slots(), labels
    )
    for values, gradient in zip(network_f64.parameters, gradients):
        for index in np.argsort(-np.abs(gradient), axis=None)[:3]:
            base_loss = compute_loss()
            values.flat[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient.flat[index], rel=1e-2
            )
            values.flat[index] -= 1e-6


def test_wide_kernels_learn_word_order():
    def make_example(n):
        bigram = "blun dor" if n % 2 else "dor blun"
        return f"{generate_prose(4, n)} {bigram} {generate_prose(4, -n)}"

    texts = pa.array(map(make_example, range(400)))
    labels = np.arange(400) % 2
    accuracy = {}
    for widths in (1,), (1, 2, 3):
        network = train_cnn(
            texts[:300], labels[:300], TextCnnConfig(widths=widths, steps=500)
        )
        accuracy[widths] = np.mean(
            (predict_scores(network, texts[300:]) > 0.5) == labels[300:]
        )
    assert accuracy[1, 2, 3] > 0.95 and accuracy[1,] < 0.7


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {
        "en": (0.1, 0.3),
        "de": (0.6, 0.9),
        None: (0.5, 0.5),
        "rare": (0.1, 0.9),
    }
    languages = [*["en", "de", None] * 400, *["rare"] * 10]
    rows = [
        (n, lang, scores_by_lang[lang][n % 2] + 1e-9)
        for n, lang in enumerate(languages)
    ]
    scored = make_df(spark, rows, "doc_id long, lang string, score double")
    labels = make_labels_df(
        spark, [(n, n % 2) for n in range(len(rows))] * 2 + [(None, 1), (3, None)]
    )
    expected = [("en", 0.2005), ("de", 0.7505), ("", 0.25)]
    assert_rows(calibrate_thresholds(scored, labels), expected)


def test_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    ids = spark.range(5_000)
    hashes = sorted(collect_rows(ids.selectExpr("xxhash64(id)", "id")))
    assert collect_rows(bounded_sample(ids.repartition(7), 50, "id")) == [
        (n,) for _, n in hashes[:50]
    ]

    texts, labels = make_labelled_texts(range(300))
    docs, labels = documents(spark, enumerate(texts)), make_labels_df(
        spark, enumerate(labels.tolist())
    )
    monkeypatch.setattr(
        toxicity, "train_cnn", lambda texts, labels, _: (texts.to_pylist(), labels)
    )
    sample, sample_labels = fit_toxicity(docs, labels, max_examples=40)
    assert len(sample) == 40 and sum(sample_labels) == 20
    assert (
        fit_toxicity(docs.union(docs).repartition(5), labels, max_examples=40)[0]
        == sample
    )
    byte_limited_sample, _ = fit_toxicity(
        docs, labels, max_examples=40, max_bytes=4_000
    )
    assert 3_000 < len("".join(byte_limited_sample).encode()) <= 4_000


def test_scores_default_to_one_half_when_a_class_is_missing(spark):
    docs = documents(spark, make_edge_case_rows()).selectExpr("*", "'en' AS lang")
    for labels in [], [(doc_id, 1) for doc_id, _ in make_edge_case_rows()]:
        result = classify_toxicity(docs, make_labels_df(spark, labels))
        assert_rows(
            result, [(doc_id, 0.5, 0.7, False) for doc_id, _ in make_edge_case_rows()]
        )
    assert classify_toxicity(docs.limit(0), make_labels_df(spark, [(1, 1)])).isEmpty()


def test_job_does_not_leak_held_out_labels_or_metadata_into_training(spark, tmp_path):
    texts, labels = make_labelled_texts(range(200))

    def run_job(name, flip_held_out):
        (tmp_path / name).mkdir()
        is_flipped = [
            flip_held_out and zlib.crc32(str(n).encode()) % 3 == 1 for n in range(200)
        ]
        data_dir = write_corpus(
            tmp_path / name,
            documents=[(n, text, name, name, 0) for n, text in enumerate(texts)],
            labels=[(n, 1, int(labels[n] != is_flipped[n])) for n in range(200)],
        )
        return collect_rows(
            toxicity_scores(spark, data_dir).select("doc_id", "held_out", "score")
        )

    assert_rows(run_job("first", False), run_job("second", True), rel=1e-5)


def test_job_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in table_rows(data_dir, "labels")
    }
    predictions = toxicity_scores(spark, data_dir).toArrow().to_pylist()
    assert len(predictions) == len(table_rows(data_dir, "documents"))
    assert len({row["threshold"] for row in predictions}) > 1
    for prediction_column in "predicted", "is_toxic":
        for label in 0, 1:
            rows = [
                row
                for row in predictions
                if row["held_out"] and true_labels.get(row["doc_id"]) == label
            ]
            assert np.mean([row[prediction_column] == label for row in rows]) > 0.9
