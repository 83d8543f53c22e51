import re
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.llm.corpus import read_corpus_table
from sluice.llm.decision_list import DecisionList, Threshold, learn_decision_list
from sluice.llm.jobs import quality_verdicts
from sluice.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from sluice.llm.text_statistics import BASE_COUNTS_SQL
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    executed_plan,
    make_df,
    collect_rows,
    table_rows,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose


def query_base_counts(table):
    with duckdb.connect() as connection:
        connection.register("documents", table)
        return connection.sql(BASE_COUNTS_SQL).to_arrow_table()


def brute_force_quality(text):
    """Compute the expected base counts and failure flag for a text in plain Python."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = len(words), len("".join(words)), sum(map(text.count, "#*$%&|<>"))
    has_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return *counts, len(lines) - len(set(lines)), len(repeated_positions), has_failed


def test_counts_and_verdicts_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(sample_dir, "documents")]
    rules = DecisionList(((Threshold("n_words", True, 900.0),),))
    expected = [
        (doc_id, *brute_force_quality(text))
        for doc_id, text in rows + make_edge_case_rows()
    ]
    result_df = evaluate_quality(
        documents(spark, rows + make_edge_case_rows()), rules
    ).drop("rule")
    assert_rows(result_df, [(*row, not row[-1] and row[1] <= 900) for row in expected])


def test_reports_counts_and_first_matching_rule(spark):
    rows = [
        (1, "a b c x a b c"),
        (2, "a a a a"),
        (3, "é# <\n\n \né# <\n \né# < "),
        (4, None),
    ]
    rules = DecisionList(
        (
            (
                Threshold("repeat_word_share", True, 0.5),
                Threshold("n_words", False, 4.0),
            ),
            (Threshold("n_words", True, 0.0),),
        )
    )
    expected = [
        (1, 7, 7, 0, 0, 6, True, False, "n_words > 0.0"),
        (2, 4, 4, 0, 0, 4, True, False, "repeat_word_share > 0.5 AND n_words <= 4.0"),
        (3, 6, 9, 6, 1, 6, True, False, "n_words > 0.0"),
        (4, 0, 0, 0, 0, 0, True, False, None),
    ]
    assert_rows(evaluate_quality(documents(spark, rows), rules), expected)


def test_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = {name: rng.random(6_000) for name in "abcd"}
    true_labels = (features["a"] > 0.8) & (features["b"] <= 0.5) | (
        features["c"] <= 0.05
    )
    noisy_labels = true_labels ^ (rng.random(6_000) < 0.03)
    model = learn_decision_list(features, noisy_labels, np.arange(6_000) % 3 == 0)
    learned_rules = [
        {(t.feature, t.is_above, round(t.value, 2)) for t in rule}
        for rule in model.rules
    ]
    assert sorted(learned_rules, key=len) == [
        {("c", False, 0.05)},
        {("a", True, 0.8), ("b", False, 0.5)},
    ]
    random_labels = rng.random(6_000) < 0.2
    assert not learn_decision_list(
        features, random_labels, np.arange(6_000) % 3 == 0
    ).rules


def test_handles_edge_case_rows_and_labels(spark):
    clean_rows = [(n, generate_prose(80 + n, n)) for n in range(40)]
    low_quality_rows = [
        (n, generate_prose(80, n).replace(" ", "### ")) for n in range(40, 60)
    ]
    rows = [*clean_rows, *low_quality_rows, *make_edge_case_rows()]
    labels = [
        *((n, int(n < 40)) for n in range(5, 55)),
        (None, 0),
        (1, None),
        (50, 1),
        (-5, 0),
    ]
    docs_df = documents(spark, rows)
    rules = learn_quality_rules(
        docs_df, make_df(spark, labels, "doc_id long, quality int")
    )

    expected_counts = query_base_counts(
        make_arrow_table(rows, StructType.fromDDL("doc_id long, text string"))
    )
    assert_rows(
        evaluate_quality(docs_df, rules).select(expected_counts.schema.names),
        collect_rows(expected_counts),
    )
    filtered_df = drop_low_quality(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    expected_rows = [
        row
        for row in rows
        if row not in low_quality_rows and len((row[1] or "").split()) >= 50
    ]
    assert_rows(filtered_df.select("doc_id", "text"), expected_rows)


def test_accuracy_on_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    evaluated_df = evaluate_quality(docs_df, rules).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates_df = (
        evaluated_df.where("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rate_by_label = dict(pass_rates_df.collect())
    assert pass_rate_by_label[1] >= 0.98 and pass_rate_by_label[0] <= 0.1


def test_job_runs_in_the_jvm_without_a_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = quality_verdicts(spark, data_dir)
    expected = query_base_counts(
        read_corpus_table(spark, data_dir, "documents").toArrow()
    )
    assert_rows(result_df.select(expected.schema.names), collect_rows(expected))
    assert not re.search("Python|Arrow|Pandas|Exchange", executed_plan(result_df))
