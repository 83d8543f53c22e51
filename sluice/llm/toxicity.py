"""Score documents for toxicity and flag them using per-language thresholds.

The model's only input is the text. Score reliability varies by language, so thresholds are
calibrated after training, on held-out labelled documents.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import ColumnOrName, alias_columns
from sluice.llm.corpus import bounded_sample, null_to_empty, store
from sluice.llm.text_cnn import TextCnnConfig, TextCnn, train_cnn
from sluice.operators.joins import lookup, union_all
from sluice.storage.scratch import temporary_scratch

DEFAULT_THRESHOLD = 0.7
_CALIBRATION_FOLDS = 5
_SCORE_BINS = 1000


@temporary_scratch()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_bytes: int = 32 << 20,
    design: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Train a model on full documents, joined to their ``toxic`` label on ``doc_id``.

    One fifth of the ids is held out for ``calibrate_thresholds``. The rest are sampled by hash, up
    to ``max_examples`` texts (half per class) and ``max_bytes`` in total.

    Null labels and ids are ignored, conflicting labels resolve to toxic, and rows are deduplicated.
    If either class has no examples, every text scores 0.5.
    """
    train_labels = (
        _aggregate_labels(labels)
        .filter(~_is_calibration_fold())
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    train_labels = store(train_labels, "toxicity-labels")
    classes = (train_labels.filter(F.col("toxic") == label) for label in (0, 1))
    sampled_labels = union_all(
        bounded_sample(class_df, max_examples // 2, "doc_id") for class_df in classes
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    sample = texts.join(F.broadcast(sampled_labels), "doc_id").filter(
        F.octet_length("text") <= max_bytes
    )
    hash_order_window = Window.orderBy(F.xxhash64("doc_id", "text"))
    examples = (
        sample.distinct()
        .withColumn("n_bytes", F.sum(F.octet_length("text")).over(hash_order_window))
        .filter(F.col("n_bytes") <= max_bytes)
        .limit(max_examples)
        .toArrow()
    )
    return train_cnn(
        examples["text"].combine_chunks(), examples["toxic"].to_numpy(), design
    )


def toxicity_score(text: ColumnOrName, model: TextCnn) -> Column:
    """Return the probability that the full text is toxic, assuming equal class priors.

    Null texts are treated as empty, and long texts are max-pooled in chunks.
    """

    @F.arrow_udf("double")
    def cnn_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return model.scores(batches)

    return cnn_scores(text)


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Return the ``threshold`` that maximizes F1 for each ``lang``, at a resolution of 0.001.

    Uses all labelled documents in the fold held out by ``fit_toxicity``. Ties resolve to the
    highest threshold, which is placed midway between the scores it separates. Languages with fewer
    than ``min_examples`` of either class are omitted.
    """
    holdout_labels = _aggregate_labels(labels).filter(_is_calibration_fold())
    score_bin = F.least(F.floor(F.col("score") * _SCORE_BINS), F.lit(_SCORE_BINS - 1))
    histogram = (
        scored.join(holdout_labels, "doc_id")
        .groupBy(*alias_columns(lang=null_to_empty("lang"), bin=score_bin))
        .agg(*alias_columns(n=F.count("*"), n_toxic=F.sum("toxic")))
    )
    # Each window partition has at most one row per bin, regardless of the language's size.
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("bin"))
    total_toxic = F.sum("n_toxic").over(lang_window)
    candidates = histogram.withColumns(
        {
            "f1": F.try_divide(
                2 * F.sum("n_toxic").over(desc_window),
                F.sum("n").over(desc_window) + total_toxic,
            ),
            "edge": (F.col("bin") + F.lead("bin", 1, -1).over(desc_window) + 1)
            / (2 * _SCORE_BINS),
            "n_rarer": F.least(total_toxic, F.sum("n").over(lang_window) - total_toxic),
        }
    )
    best_threshold = F.max_by("edge", F.struct("f1", "bin")).alias("threshold")
    return (
        candidates.filter(F.col("n_rarer") >= max(min_examples, 1))
        .groupBy("lang")
        .agg(best_threshold)
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, per-language ``threshold`` and ``is_toxic`` flag.

    If ``model`` is omitted, one is trained on the same labels. Each text is scored once, map-side,
    and is never shuffled. A null ``lang`` is treated as a separate language, and languages with too
    few labels use ``DEFAULT_THRESHOLD``. A score equal to its threshold is classified as toxic.

    Null, empty and very long texts are all scored. Duplicate rows are preserved, ids may be null or
    non-unique, other columns are ignored, and empty input produces an empty result.
    """
    score = toxicity_score("text", model or fit_toxicity(docs, labels))
    scored = store(
        docs.select("doc_id", *alias_columns(lang=null_to_empty("lang"), score=score)),
        "scores",
    )
    thresholds = store(calibrate_thresholds(scored, labels), "toxicity-thresholds")
    with_thresholds = lookup(scored, thresholds, ["lang"]).fillna(
        DEFAULT_THRESHOLD, "threshold"
    )
    return with_thresholds.selectExpr(
        "doc_id", "score", "threshold", "score >= threshold AS is_toxic"
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _is_calibration_fold() -> Column:
    return F.pmod(F.hash(F.col("doc_id").cast("long")), F.lit(_CALIBRATION_FOLDS)) == 0
