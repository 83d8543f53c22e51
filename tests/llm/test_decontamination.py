import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sluice.llm.decontamination import SpacedSeeds, drop_contaminated, find_overlaps
from sluice.llm.jobs import benchmark_contamination
from sluice.session import settings
from tests.helpers import assert_rows, make_df, table_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(r"[一-龥]|[^\W_]+", (text or "").lower())


def brute_force_overlaps(docs, items):
    """Yield the matching word positions for each document and benchmark item.

    An overlap requires 11 matching words in a 13-word window, or every word of a shorter item.
    """
    items = [(item_id, split_words(text)) for item_id, text in set(items)]
    inverted_index = defaultdict(list)
    for item_idx, (_, words) in enumerate(items):
        for item_pos, word in enumerate(words):
            inverted_index[word].append((item_idx, item_pos))
    for doc_id, text in set(docs):
        alignments = defaultdict(list)
        for pos, word in enumerate(split_words(text)):
            for item_idx, item_pos in inverted_index.get(word, ()):
                alignments[item_idx, pos - item_pos].append(pos)
        matches = defaultdict(set)
        for (item_idx, _), positions in alignments.items():
            item_id, words = items[item_idx]
            min_matches = min(len(words), 11)
            windows = (
                positions[i : i + min_matches]
                for i in range(len(positions) - min_matches + 1)
            )
            matches[item_id] |= {
                pos
                for window in windows
                if window[-1] - window[0] < 13
                for pos in window
            }
        yield from (
            (doc_id, item_id, sorted(positions))
            for item_id, positions in matches.items()
            if positions
        )


def links(overlaps):
    """Expand item classes into one row per document and item, with all matching word positions."""
    pairs_df = overlaps.matches.drop("item_id").join(overlaps.members, "class_id")
    positions = F.sort_array(F.array_distinct(F.flatten(F.collect_list("words"))))
    return pairs_df.groupBy("doc_id", "item_id").agg(positions)


def replaced(words, positions):
    return " ".join(
        "xxx" if pos in positions else word for pos, word in enumerate(words)
    )


def test_overlaps_allow_two_substitutions_at_any_position_but_not_three(spark):
    short_words = split_words(generate_prose(13, 1))
    long_text = generate_prose(40, 2)
    cjk_text = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    items = [
        (1, " ".join(short_words)),
        (2, long_text),
        (2, long_text),
        (None, generate_prose(20, 3)),
        (4, cjk_text),
    ]
    items += [
        (5, None),
        (6, ""),
        (7, "one"),
        (8, generate_prose(120, 902)[:200]),
        (9, generate_prose(100, 905)),
    ]
    position_pairs = enumerate(combinations(range(13), 2))
    contaminated_texts = [
        *(
            f"{generate_prose(n, 50 + n)} {replaced(short_words, pair)}"
            for n, pair in position_pairs
        ),
        "“" + " — ".join(split_words(long_text)).upper() + "”",
        replaced(split_words(long_text), range(0, 40, 7)) + " " + long_text,
        generate_prose(20, 3),
        f"前言{cjk_text[:6]}，错{cjk_text[7:]}。",
    ]
    clean_texts = [
        replaced(short_words, (2, 6, 10)),
        " ".join(split_words(long_text)[:10]),
        generate_prose(500, 4),
    ]
    item_halves = [" ".join(short_words[:7]), " ".join(short_words[7:])]
    rows = [
        *enumerate([*contaminated_texts, *clean_texts, *item_halves]),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = with_conflicting_columns(make_df(spark, items, ITEM_SCHEMA))

    expected = list(brute_force_overlaps(rows, items))
    assert {row[0] for row in expected} == {
        *range(len(contaminated_texts)),
        999,
        1004,
        None,
    }
    assert_rows(links(find_overlaps(docs_df, benchmark_df)), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    clean_rows = [row for row in rows if not any(brute_force_overlaps([row], items))]
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_short_items_of_any_length_require_full_match(spark):
    items = {size: [f"w{size}x{n}" for n in range(size)] for size in range(1, 12)}
    exact_rows = [
        (size, f"{generate_prose(20, 1)} {' '.join(words)} end")
        for size, words in items.items()
    ]
    modified_rows = [
        (100 + size, replaced(words, [size // 2]) + " end")
        for size, words in items.items()
    ]
    item_rows = [(size, " ".join(words)) for size, words in items.items()]
    docs_df = documents(spark, exact_rows + modified_rows)
    benchmark_df = make_df(spark, item_rows, ITEM_SCHEMA)
    expected = [(size, size, list(range(20, 20 + size))) for size in items]
    assert_rows(links(find_overlaps(docs_df, benchmark_df)), expected)
    assert_rows(brute_force_overlaps(exact_rows + modified_rows, item_rows), expected)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clean_df = drop_contaminated(docs_df, benchmark_df, min_words=8)
        assert_rows(clean_df.select("doc_id", "text"), exact_rows[:7] + modified_rows)


def test_shared_instruction_yields_one_row_per_document_and_preserves_overlaps(spark):
    def make_text(prefix, n):
        return f"{generate_prose(20, 0)} " + " ".join(
            f"{prefix}{n}x{pos}" for pos in range(15)
        )

    items = [(n, make_text("item", n)) for n in range(300)]
    rows = [(n, make_text("item" if n == 7 else "doc", n)) for n in range(300)]
    overlaps = find_overlaps(documents(spark, rows), make_df(spark, items, ITEM_SCHEMA))
    matches_df = overlaps.matches.select("doc_id", "item_id", "n_items")
    assert_rows(matches_df, [(7, 7, 1), *((n, 0, 300) for n in range(300))])
    assert overlaps.members.count() == 600
    assert_rows(links(overlaps), brute_force_overlaps(rows, items))


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("#####",))


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")]
    items = [
        (row["item_id"], row["text"]) for row in table_rows(sample_dir, "benchmark")
    ]
    items_by_doc = defaultdict(set)
    for doc_id, item_id, *_ in brute_force_overlaps(docs, items):
        items_by_doc[doc_id].add(item_id)
    assert items_by_doc
    expected = [
        (doc_id, bool(items_by_doc[doc_id]), sorted(items_by_doc[doc_id]))
        for doc_id, _ in docs
    ]
    result_df = benchmark_contamination(spark, sample_dir)
    assert_rows(result_df.select("doc_id", "contaminated", "item_ids"), expected)
