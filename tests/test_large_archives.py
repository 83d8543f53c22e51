"""An archive's rows and validation result do not depend on task count or read order."""

import csv
import hashlib
import io
import json
import zipfile

import pytest

from sluice.errors import StorageError
from sluice.plans.feed import extraction as feed
from sluice.schemas import ARCHIVE_SCHEMA
from sluice.sources import zipped_csv
from sluice.sources.zip_parts import Archive, split_archive
from sluice.storage import blobs, listing
from sluice.storage.stages import Stages
from tests.awkward_tables import HEADER, RECORD, make_paper
from tests.brute_force.archives import archives, read_delivery
from tests.helpers import assert_rows, at, make_df, collect_rows, write_tables, make_zip

ARRIVED_AT = at("2024-03-05T00:00")


def make_paper_archive(n_papers, **overrides):
    members = {f"P{n}.json": json.dumps(make_paper(f"P{n}")) for n in range(n_papers)}
    return make_zip(
        members | {f"{name}.json": text for name, text in overrides.items()}
    )


def test_split_deliveries_match_brute_force(spark, mixed_dir, tmp_path, monkeypatch):
    # Deliberately corrupt the last record in a way that only the checksum detects.
    stored_zip = make_zip(
        {"a.csv": HEADER + RECORD * 999 + "77" + RECORD}, zipfile.ZIP_STORED
    )
    corrupt_archives = {
        "checksum.zip": stored_zip.replace(b"\n77", b"\n78"),
        "quote.zip": make_zip({"a.csv": HEADER + "x" + RECORD * 99 + '"'}),
        "graver.zip": make_zip({"a.csv": HEADER + "x" + RECORD * 99 + "1," + RECORD}),
    }
    extra_rows = [
        (name, ARRIVED_AT, content) for name, content in corrupt_archives.items()
    ]
    input_dir = write_tables(
        tmp_path / "data", base=mixed_dir, feed_archives=extra_rows
    )
    expected = [
        read_delivery(archive) for archive in archives(input_dir, "feed_archives")
    ]
    monkeypatch.setattr(zipped_csv, "CHUNK_CHARS", 200)

    df = feed.feed_extract_archives(spark, input_dir, tmp_path / "out").drop(
        "meta_ingested_at"
    )
    assert_rows(df, [row for a in expected if not a.reason for row in a.records])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "stock_loan__quarantine")),
        [
            (a.path, a.arrived_at, a.content, "extract", a.reason)
            for a in expected
            if a.reason
        ],
    )


def test_validation_covers_all_chunks_of_split_files(spark, tmp_path, monkeypatch):
    # Deliberately corrupt: an invalid id early on, and a more severe error at the end of two files.
    bad_ids = HEADER + RECORD * 40 + "x" + RECORD * 60 + "y" + RECORD
    csv_texts = {
        "ids": bad_ids,
        "quote": bad_ids + '"',
        "graver": bad_ids + "1," + RECORD,
    }
    for name, text in csv_texts.items():
        (tmp_path / f"{name}.zip").write_bytes(make_zip({"a.csv": text}))
    monkeypatch.setattr(listing, "ROW_BYTES", 10)
    monkeypatch.setattr(zipped_csv, "CHUNK_CHARS", 200)

    def run_job(job):
        return [
            (row[0].rpartition("/")[2], *row[1:])
            for row in collect_rows(job(spark, "", tmp_path))
        ]

    violations = [
        ("ids.zip", n, "id", "wrong_type", text)
        for n, text in ((41, "x1"), (101, "y1"))
    ]
    assert_rows(run_job(feed.feed_type_violations), violations)
    drifts = [
        ("ids.zip", "id", "retyped", 2, 101),
        ("graver.zip", "id", "retyped", 2, 102),
    ]
    assert_rows(
        [row for row in run_job(feed.check_schema_drift) if row[1] == "id"], drifts
    )


def test_single_archive_is_parsed_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(zipped_csv, "CHUNK_CHARS", 200)
    source_df = make_df(
        spark,
        [("a.zip", ARRIVED_AT, make_zip({"a.csv": HEADER + RECORD * 500}))],
        ARCHIVE_SCHEMA,
    )
    df = zipped_csv.read_zipped_csv(source_df, feed.DEFAULT_RULES)
    assert_rows(
        df.select("row_ordinal", "id", "id_text"), [(n + 1, 1, "1") for n in range(500)]
    )
    assert len(df.inputFiles()) > min(spark.sparkContext.defaultParallelism, 4)


def test_parts_contain_only_their_byte_range_regardless_of_directory_order():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as writer:
        for n in range(40):
            writer.writestr(f"{n}.json", bytes([n]) * 4_000)
        writer.filelist.sort(
            key=lambda entry: hashlib.md5(entry.filename.encode()).digest()
        )
    archive = Archive("a.zip", buffer.getvalue())
    parts = split_archive(archive, archive.directory(), ".json", 21_000)
    assert len(parts) == 10 and sum(len(p.archive.content) for p in parts) == len(
        archive.content
    )
    actual = sorted(
        (m.ordinal, m.name, m.read()) for part in parts for m in part.members()
    )
    entries = enumerate(archive.directory().namelist(), start=1)
    assert actual == [(n, name, bytes([int(name[:-5])]) * 4_000) for n, name in entries]


def test_file_over_row_size_limit_is_copied_to_quarantine(spark, tmp_path, monkeypatch):
    content = make_zip({"a.csv": HEADER.replace("measure_one", "rate") + RECORD * 50})
    (tmp_path / "renamed.zip").write_bytes(content)
    monkeypatch.setattr(listing, "ROW_BYTES", 10)
    monkeypatch.setattr(zipped_csv, "CHUNK_CHARS", 100)
    out_dir = tmp_path / "out"
    assert feed.feed_extract_archives(
        spark, "unused", out_dir, tmp_path / "renamed.zip"
    ).isEmpty()

    (copy_path,) = out_dir.glob("stock_loan__quarantine_files/*/*")
    quarantine_df = spark.read.parquet(str(out_dir / "stock_loan__quarantine"))
    expected = [(None, f"file:{copy_path}", "missing_column")]
    assert_rows(quarantine_df.select("content", "location", "reason"), expected)
    assert copy_path.read_bytes() == content
    (tmp_path / "renamed.zip").write_bytes(b"")
    assert (
        feed.replay_quarantine(Stages.under(spark, out_dir, "stock_loan")).count() == 50
    )


def test_storage_failure_is_not_treated_as_corrupt_archive(tmp_path):
    with pytest.raises(StorageError, match="gone.zip"):
        Archive("a.zip", None, f"file:{tmp_path}/gone.zip").directory()
    (tmp_path / "a").write_bytes(b"changed")
    with pytest.raises(StorageError, match="changed while"):
        blobs.copy_if_absent(
            f"file:{tmp_path}/a", f"file:{tmp_path}/copies/a", "0" * 40
        )
    assert not any((tmp_path / "copies").iterdir())
