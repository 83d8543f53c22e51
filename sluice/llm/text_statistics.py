"""Language-agnostic text statistics, computed with built-in Spark expressions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.columns import ColumnOrName, let, struct_of
from sluice.llm.corpus import null_to_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3
_LOW_32_MASK = 0xFFFFFFFF

# Features available to rules in addition to n_words, as (numerator, denominator) pairs.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}

BASE_COUNTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""


def text_counts(text: ColumnOrName) -> Column:
    """Return a struct of counts over the full text. All counts are zero for a null text.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts
    lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that
    occurs more than once. Runs in O(n log n) in the number of words and requires no shuffle.
    """
    text = null_to_empty(text)

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(words, _count_repeated_words),
            "n_lines": F.size(lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
            "n_punctuation": count_chars(".,;:!?"),
        }
        return struct_of(**{name: count.cast("long") for name, count in fields.items()})

    all_words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(struct_of(words=all_words, lines=all_lines), build_counts)


def text_features(counts: Column) -> dict[str, Column]:
    """Return the word count and ``RATIOS`` from a ``text_counts`` struct, treating 0/0 as zero."""
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Candidates are found by sorting packed (hash, position) integers, then compared by text to rule
    out hash collisions.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [
            words[position],
            *(words[position + step] for step in range(1, _WINDOW_WORDS)),
        ]

    def pack_ngram(_: Column, position: Column) -> Column:
        return (
            F.xxhash64(*get_ngram(position))
            .bitwiseAND(~_LOW_32_MASK)
            .bitwiseOR(position)
        )

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(_LOW_32_MASK).cast("int")
        return struct_of(text=F.concat_ws(" ", *get_ngram(position)), place=position)

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    candidates = _keep_duplicates(
        F.transform(start_words, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _keep_duplicates(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    covered = F.transform(
        duplicates["place"], lambda i: F.sequence(i, i + (_WINDOW_WORDS - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _keep_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_duplicates)
