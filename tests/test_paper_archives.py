"""Tests comparing the paper archive jobs with a sequential reference implementation."""

import json

import pytest

from sluice.plans.papers import loading
from sluice.plans.papers.duckdb_sql import COUNTRY_LINKS
from sluice.sources import zipped_json
from sluice.streaming.papers import stream_paper_countries
from tests.awkward_tables import make_paper, parsed
from tests.brute_force.archives import (
    PAPER_KEYS,
    archives,
    author_rows,
    read_paper_archive,
)
from tests.helpers import (
    assert_rows,
    at,
    read_report,
    collect_rows,
    run_sql,
    table_rows,
    write_tables,
    make_zip,
)


@pytest.fixture(scope="module")
def delivered(mixed_dir):
    return [
        read_paper_archive(archive) for archive in archives(mixed_dir, "paper_archives")
    ]


@pytest.fixture(scope="module")
def extracted(delivered):
    """Return (document, member ordinal, digest, filename) per extracted paper, in arrival order."""
    return [
        (document, ordinal, archive.digest, f"{archive.path}:{name}")
        for archive in delivered
        for ordinal, name, _, _, document in archive.members
        if document and not archive.reason
    ]


def test_load_matches_reference(spark, mixed_dir, delivered, extracted, tmp_path):
    expected = [
        (document["paper_id"], ordinal, *author, *lineage)
        for document, ordinal, *lineage in extracted
        for author in author_rows(document)
    ]
    loaded_df = loading.papers_load_archives(spark, mixed_dir, tmp_path)
    assert_rows(loaded_df.drop("meta_ingested_at"), expected)

    def read_stage(stage):
        return spark.read.parquet(*map(str, tmp_path.glob(f"load-*/papers__{stage}")))

    email_count = sum(row[4] is not None for row in expected)
    report = read_report(tmp_path, "transform")
    assert report == {"author_rows": len(expected), "email_pairs": email_count}
    accepted = [archive for archive in delivered if not archive.reason]
    assert_rows(
        read_stage("skipped_members").select("archive_path", "member_name"),
        [(a.path, m[1]) for a in accepted for m in a.members if m[2] == "id_mismatch"],
    )
    assert_rows(
        read_stage("unusable_quarantine").select("meta_filename", "stage"),
        [
            (name, "transform")
            for document, _, _, name in extracted
            if not author_rows(document)
        ],
    )


def test_stream_links_countries_to_latest_paper_version(
    spark, mixed_dir, extracted, tmp_path
):
    latest = {d["paper_id"]: (d, name) for d, _, _, name in extracted if author_rows(d)}
    data_dir = write_tables(
        tmp_path,
        parsed_papers=[
            parsed({key: d[key] for key in PAPER_KEYS}) for d, _ in latest.values()
        ],
        countries=[tuple(row.values()) for row in table_rows(mixed_dir, "countries")],
    )
    expected = [
        (paper_id, country, found_in, authors, latest[paper_id][1])
        for paper_id, country, _, found_in, authors in collect_rows(
            run_sql(data_dir, COUNTRY_LINKS)
        )
    ]
    assert_rows(stream_paper_countries(spark, mixed_dir), expected)


def test_load_preserves_large_paper_and_edge_case_json_values(
    spark, tmp_path, monkeypatch
):
    long_text = "word " * 4_200_000
    edge_case_json = '[1234567890123456789012345678901234567890123, 1e400, "\\ud800"]'
    members = {
        "small.json": json.dumps(make_paper("small", back_matter="?")).replace(
            '"?"', edge_case_json
        ),
        "long.json": json.dumps(make_paper("long", texts=[long_text])),
    }
    archive = "a.zip", at("2024-03-05T00:00"), make_zip(members)
    data_dir = write_tables(tmp_path, paper_archives=[archive])
    monkeypatch.setattr(zipped_json, "PART_BYTES", 1 << 20)
    loaded_df = loading.papers_load_archives(spark, data_dir, tmp_path / "out")
    assert_rows(
        loaded_df.select("paper_id", "full_text"),
        [("small", "Some text."), ("long", long_text)],
    )
    parsed_df = spark.read.parquet(
        *map(str, tmp_path.glob("out/load-*/papers__parsed"))
    )
    assert_rows(parsed_df.select("back_matter"), [(edge_case_json,), ("[]",)])
