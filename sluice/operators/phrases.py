"""Whole-word dictionary matching as an equi-join, for dictionaries of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import evaluate_once
from sluice.functions.text import words
from sluice.operators.joins import lookup

# Each phrase's first word is hashed into one of this many buckets. At three numbers per bucket, the
# index can always be broadcast. Collisions only add false positives, which the exact join drops.
_HEAD_SLOTS = 1 << 21


def phrase_dictionary(
    entries: DataFrame, text_col: str, label_cols: Sequence[str]
) -> DataFrame:
    """Return distinct rows of normalised ``phrase`` and labels, dropping entries with no words."""
    phrases = evaluate_once(
        entries.select(text_col, *label_cols), phrase=_normalize_phrase(words(text_col))
    )
    return phrases.filter("phrase != ''").select("phrase", *label_cols).distinct()


def find_phrases(
    documents: DataFrame,
    id_cols: Sequence[str],
    text_col: str,
    dictionary: DataFrame,
    kinds: Sequence[str] = (),
    words_after: int | None = None,
) -> DataFrame:
    """Find all case-insensitive dictionary matches in each document, with their labels.

    ``start`` is the 1-based position of the match's first word, and ``n_words`` is its length. A
    match nested in a longer one is dropped, unless they differ in the label columns named by
    ``kinds``. Matches from repeated documents are deduplicated. With ``words_after``, ``excerpt``
    holds the original matched words plus that many following words.

    The documents are never shuffled. Candidate n-grams are generated only at words that start a
    phrase, and only for the lengths of those phrases, before being joined to the dictionary.
    """
    first_word_index = (
        dictionary.withColumn("n_words", F.size(F.split("phrase", " ")))
        .groupBy(_slot(F.substring_index("phrase", " ", 1)).alias("_slot"))
        .agg(
            F.expr("bit_or(1L << n_words % 64) AS _lengths"),
            F.max("n_words").alias("_longest"),
        )
    )
    tokens = evaluate_once(
        documents.select(*id_cols, text_col), _words=words(text_col)
    ).select(*id_cols, "_words", F.posexplode("_words").alias("_offset", "_word"))
    spans = (
        tokens.withColumn("_slot", _slot(F.lower("_word")))
        .join(F.broadcast(first_word_index), "_slot")
        .selectExpr(
            "*",
            "explode(sequence(1, least(_longest, size(_words) - _offset))) AS n_words",
        )
        .filter("getbit(_lengths, n_words % 64) = 1")
        .selectExpr(*id_cols, "_words", "_offset + 1 AS start", "n_words")
    )
    derived_cols = {"phrase": _normalize_phrase(F.slice("_words", "start", "n_words"))}
    if words_after is not None:
        derived_cols["excerpt"] = F.slice(
            "_words", "start", F.col("n_words") + words_after
        )
    candidates = evaluate_once(spans, **derived_cols).drop("_words")
    matches = lookup(candidates, dictionary, ["phrase"], "inner").distinct()
    return _drop_nested(matches, [*id_cols, *kinds])


def _drop_nested(matches: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    by_start = Window.partitionBy(*partition_cols).orderBy("start")
    end = F.col("start") + F.col("n_words")
    previous_max_end = F.max(end).over(
        by_start.rangeBetween(Window.unboundedPreceding, -1)
    )
    running_max_end = F.max(end).over(
        by_start.rangeBetween(Window.unboundedPreceding, 0)
    )
    is_outermost = (F.zeroifnull(previous_max_end) < end) & (running_max_end == end)
    return matches.withColumn("_kept", is_outermost).filter("_kept").drop("_kept")


def _normalize_phrase(phrase_words: Column) -> Column:
    return F.lower(F.array_join(phrase_words, " "))


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), _HEAD_SLOTS)
