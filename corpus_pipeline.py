"""Pipeline that turns raw documents into training-ready token IDs.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``. ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. Every stage processes texts without truncation and returns no rows for empty
input. Null IDs and extra columns of any name pass through unless a stage documents otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.corpus import read_corpus_table, store, get_tokenizer_path
from sluice.llm.decontamination import drop_contaminated
from sluice.llm.jobs import PIECE_MODEL_FILE
from sluice.llm.piece_codec import encode_pieces
from sluice.llm.piece_model import PieceModel
from sluice.llm.pii import fit_span_classifier, mask_pii
from sluice.llm.quality_rules import drop_low_quality, learn_quality_rules
from sluice.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from the labels.

    Null and empty texts are dropped. Rows are evaluated independently, so duplicates are either
    all kept or all dropped.
    """
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group.

    Null, empty and blank texts form a single group. Ties on ID are broken by a hash of the text.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags.

    No rows are dropped, and null and empty texts are unchanged. The ``n_chars`` column is
    recomputed if present.
    """
    masked_df = docs.withColumn("text", mask_pii("text", fit_span_classifier(docs)))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids``, ``is_lossless`` and ``n_tokens``.

    Existing columns with those names are overwritten. Null and empty texts produce no token IDs,
    and duplicate rows are kept.
    """
    encoded_df = encode_pieces(
        docs, PieceModel.load(get_tokenizer_path(PIECE_MODEL_FILE))
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_masking", mask),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
