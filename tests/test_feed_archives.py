"""Compare the feed archive jobs with a sequential reference implementation."""

import pytest

from sluice.plans.deliveries import archive_member_inventory
from sluice.plans.feed import extraction
from sluice.sources import zipped_csv
from sluice.sources.zipped_csv import REJECT_REASONS
from sluice.streaming.feed import stream_feed_archives
from tests.brute_force.archives import COLUMNS, archives, load_deliveries, read_delivery
from tests.helpers import assert_rows, collect_rows


@pytest.fixture(scope="module")
def deliveries(mixed_dir):
    return [read_delivery(archive) for archive in archives(mixed_dir, "feed_archives")]


@pytest.fixture(params=["whole", "split"])
def chunking(request, monkeypatch):
    if request.param == "split":
        monkeypatch.setattr(zipped_csv, "CHUNK_CHARS", 200)


def accepted_records(deliveries):
    return [
        record
        for archive in deliveries
        if not archive.reason
        for record in archive.records
    ]


def test_input_covers_every_reject_reason(deliveries):
    assert {archive.reason for archive in deliveries} == {None, *REJECT_REASONS}


def test_extraction(spark, mixed_dir, deliveries):
    rows = collect_rows(extraction.feed_extract_archives(spark, mixed_dir))
    assert_rows([row[:-1] for row in rows], accepted_records(deliveries))
    (ingested_at,) = {row[-1] for row in rows}
    assert ingested_at.microsecond % 1000 == 0


def test_rejects_are_quarantined_with_raw_content(
    spark, mixed_dir, deliveries, tmp_path
):
    rejected = [archive for archive in deliveries if archive.reason]
    rejects_df = extraction.feed_archive_rejects(spark, mixed_dir, tmp_path)
    assert_rows(rejects_df, [(archive.path, archive.reason) for archive in rejected])
    assert_rows(
        spark.read.parquet(str(tmp_path / "stock_loan__quarantine")),
        [(a.path, a.arrived_at, a.content, "extract", a.reason) for a in rejected],
    )


def test_type_violations(spark, mixed_dir, deliveries, chunking):
    rejected = [archive for archive in deliveries if archive.reason == "bad_value"]
    expected = [
        (archive.path, *error) for archive in rejected for error in archive.violations
    ]
    assert_rows(extraction.feed_type_violations(spark, mixed_dir), expected)


def test_schema_drift(spark, mixed_dir, deliveries, chunking):
    expected = []
    for archive in (archive for archive in deliveries if archive.header is not None):
        for name in {*archive.header, *COLUMNS}:
            n_invalid = sum(
                error[1:3] == (name, "wrong_type") for error in archive.violations
            )
            if name not in COLUMNS:
                expected.append((archive.path, name, "added", None, None))
            elif name not in archive.header:
                expected.append((archive.path, name, "missing", None, None))
            elif n_invalid:
                n_populated = sum(name in raw_values for raw_values in archive.texts)
                expected.append((archive.path, name, "retyped", n_invalid, n_populated))
    assert_rows(extraction.check_schema_drift(spark, mixed_dir), expected)


def test_quarantine_replay_is_idempotent(spark, mixed_dir, deliveries, tmp_path):
    retried = [
        read_delivery(archive, lenient=True) for archive in deliveries if archive.reason
    ]
    recovered_df = extraction.feed_replay_quarantine(spark, mixed_dir, tmp_path)
    assert_rows(recovered_df.drop("meta_ingested_at"), accepted_records(retried))

    assert extraction.feed_replay_quarantine(spark, mixed_dir, tmp_path).isEmpty()
    stage_df = spark.read.parquet(str(tmp_path / "stock_loan__parsed"))
    records_df = stage_df.drop("meta_ingested_at", "arrived_at", "is_recovered")
    assert_rows(records_df, accepted_records(deliveries + retried))
    quarantine_df = spark.read.parquet(str(tmp_path / "stock_loan__quarantine"))
    assert_rows(
        quarantine_df.select("archive_path", "content", "reason"),
        [
            (archive.path, archive.content, archive.reason)
            for archive in retried
            if archive.reason
        ],
    )


def test_stream_matches_batch_load(spark, mixed_dir, deliveries):
    streamed_df = stream_feed_archives(spark, mixed_dir).drop("meta_ingested_at")
    assert_rows(streamed_df, load_deliveries(deliveries)[0])


def test_member_inventory(spark, mixed_dir):
    families = [
        ("feed", "feed_archives", ".csv"),
        ("papers", "paper_archives", ".json"),
    ]
    expected = [
        (
            family,
            archive.path,
            n,
            e.filename,
            e.file_size,
            e.filename.lower().endswith(suffix),
        )
        for family, table, suffix in families
        for archive in archives(mixed_dir, table)
        for n, e, _ in archive.entries()
    ]
    assert_rows(archive_member_inventory(spark, mixed_dir), expected)
