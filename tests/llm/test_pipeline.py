from concurrent.futures import ThreadPoolExecutor

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sluice.llm import jobs
from sluice.llm.corpus import store, get_tokenizer_path
from tests.helpers import assert_rows, assert_scalable_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    write_corpus,
)

REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=get_tokenizer_path(jobs.PIECE_MODEL_FILE)
)
JOBS = [
    jobs.stored_token_ids,
    jobs.personal_data_spans,
    jobs.url_verdicts,
    jobs.quality_verdicts,
    jobs.simhash_groups,
    jobs.sentencepiece_ids,
    jobs.repeated_passages,
    jobs.masked_token_counts,
    jobs.benchmark_contamination,
    jobs.page_main_texts,
    jobs.collapsed_loops,
    jobs.toxicity_scores,
    jobs.filter_order_audit,
    corpus_pipeline.run,
]


def test_pipeline_applies_all_stages_to_synthetic_and_edge_case_rows(spark, tmp_path):
    clean_rows = [(n, generate_prose(100 + n, n)) for n in range(30)] + [
        (30, generate_prose(3_000, 30))
    ]
    low_quality_rows = [
        (n, generate_prose(100, n).replace(" ", "$$$ ")) for n in range(40, 55)
    ]
    duplicate_rows = [
        (60, generate_prose(100, 0)),
        (61, generate_prose(3_000, 30) + " end"),
    ]
    contaminated_row = (
        70,
        f"{generate_prose(80, 70)} {generate_prose(25, 71).upper()} {generate_prose(80, 72)}",
    )
    # The email address inserted into this template is synthetic.
    pii_template = generate_prose(60, 80) + " {} " + generate_prose(60, 81)
    data_dir = write_corpus(
        tmp_path,
        labels=[
            (doc_id, int(doc_id < 40), 0)
            for doc_id, _ in clean_rows + low_quality_rows[:-2]
        ],
        benchmark=[(1, generate_prose(25, 71))],
    )
    rows = [
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
        contaminated_row,
        (80, pii_template.format("kim@mail.test")),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = store(stage(spark, docs_df, data_dir), name)

    valid_edge_case_rows = {
        row for row in make_edge_case_rows() if len((row[1] or "").split()) >= 50
    }
    retained_rows = [
        *clean_rows,
        (80, pii_template.format("<EMAIL>")),
        *valid_edge_case_rows,
    ]
    expected = [
        (doc_id, len(text), REFERENCE_TOKENIZER.encode(text))
        for doc_id, text in retained_rows
    ]
    assert_rows(docs_df.select("doc_id", "n_chars", "ids"), expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    rows = make_edge_case_rows()
    data_dir = write_corpus(tmp_path, benchmark=[(1, generate_prose(110, 903))])
    docs_df = documents(spark, rows).selectExpr("*", "-1L AS n_tokens")
    result_df = stage(spark, docs_df, data_dir)
    if name == "sentencepiece_encoding":
        expected = [
            (doc_id, len(REFERENCE_TOKENIZER.encode(text or "")), "extra")
            for doc_id, text in rows
        ]
        assert_rows(result_df.select("doc_id", "n_tokens", "key"), expected)
        return
    expected_by_stage = {
        "quality_rules": [row for row in rows if len((row[1] or "").split()) >= 50],
        "simhash_near_dedup": {row for row in rows if (row[1] or "").strip()}
        | {(1000, None)},
        "benchmark_decontamination": [
            row for row in rows if row[1] != generate_prose(110, 903)
        ],
        "pii_masking": rows,
    }
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df.select("doc_id", "text", "key"),
        [(*row, "extra") for row in expected_by_stage[name]],
    )


def test_jobs_return_empty_results_for_empty_tables(spark, tmp_path):
    data_dir = write_corpus(tmp_path)

    def run_job(job):
        result_df = job(spark.newSession(), data_dir)
        assert_scalable_plan(result_df)
        return result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(run_job, JOBS[::-1])) == [[]] * len(JOBS)
