"""Corpus jobs, each applying one operator to a full table as it is used in production."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import alias_columns
from sluice.llm.corpus import read_corpus_table, get_tokenizer_path
from sluice.llm.decontamination import flag_contamination
from sluice.llm.filter_audit import audit_filters
from sluice.llm.periodic_runs import find_periodic_runs
from sluice.llm.piece_codec import encode_pieces
from sluice.llm.piece_model import PieceModel
from sluice.llm.pii import fit_span_classifier, build_masking_edits, detect_pii_spans
from sluice.llm.pii_labelers import PII_TYPES
from sluice.llm.quality_rules import evaluate_quality, learn_quality_rules
from sluice.llm.simhash import find_near_duplicate_groups
from sluice.llm.site_templates import extract_main_text
from sluice.llm.suffix_sort import remove_repeated_windows
from sluice.llm.token_store import write_token_store
from sluice.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from sluice.llm.tree_store import TreeStore
from sluice.llm.url_filter import classify_urls
from sluice.operators.joins import lookup
from sluice.storage.scratch import scratch_folder
from sluice.storage.stages import Stages

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = """
    VALUES ('net', '/', 'block'),
           ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow') AS rules (host, path, verdict)
"""


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to a token store and return each one's offset, token count and checksum."""
    store_dir = (
        f"{out_dir}/documents__tokens" if out_dir else scratch_folder(spark, "tokens")
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    token_store = write_token_store(
        docs, store_dir, get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    return token_store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with per-type counts and a hash of the base spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detections = docs.select(
        "doc_id", detect_pii_spans("text", fit_span_classifier(docs)).alias("found")
    )
    base_spans = F.filter("found", lambda span: span["is_base"])

    def count_base_spans(type_name: str) -> Column:
        return F.size(
            F.filter(base_spans, lambda span: span["kind"] == type_name)
        ).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            count_base_spans(name).alias(f"n_{name}")
            for name, pii_type in PII_TYPES.items()
            if pii_type.base
        ),
        *alias_columns(
            base_sha256=F.sha2(format_spans(base_spans), 256),
            spans=format_spans(F.col("found")),
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, defaulting to allow."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document using the base rules and rules learned from the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return evaluate_quality(docs, rules)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether the round trip is lossless."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_pieces(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "is_lossless"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal statistics."""
    return remove_repeated_windows(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "size(spans) > 0 AS has_repeats",
    )


def masked_token_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's tokens before and after PII masking.

    The trees are persisted in ``out_dir``, so later runs there only encode new texts and edits.
    """
    store_dir = (
        f"{out_dir}/documents__trees" if out_dir else scratch_folder(spark, "trees")
    )
    tree_store = TreeStore(
        spark, store_dir, get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = tree_store.count(docs)
    masked_counts = (
        tree_store.edit(docs, build_masking_edits("text", None))
        .drop("doc_id", "text")
        .distinct()
    )
    masked_counts = masked_counts.withColumnRenamed("n_tokens", "n_tokens_masked")
    return lookup(counts, masked_counts, ["text_hash"]).selectExpr(
        "doc_id",
        "n_tokens",
        "nvl(n_tokens_masked, n_tokens) AS n_tokens_masked",
        *(f"zeroifnull({name}) AS {name}" for name in ("n_edits", "n_reencoded")),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag whether each document contains a benchmark passage and identify the matching items.

    Items that share the passage are reported as one class. Class membership is written to
    ``out_dir`` if provided.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    flags, class_members = flag_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    if out_dir:
        Stages.under(spark, out_dir, "benchmark").write("classes", class_members)
    return flags


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its site's boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def collapsed_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with every run collapsed to one period."""
    return find_periodic_runs(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels as a test set."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return classify_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "is_toxic",
    )


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed by each of five filters, per language and filter order."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return audit_filters(docs, read_corpus_table(spark, data_dir, "labels"))
