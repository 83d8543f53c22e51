"""Test ingestion from a landing zone into a raw store."""

import hashlib
import io
import json
import zipfile
from collections import Counter
from unittest import mock

import pytest
from sluice.errors import ExtractionError
from sluice.plans import landing
from sluice.plans.landing import RawStore, ingest_landing_zone
from sluice.storage.incremental import KeyedTable
from tests.awkward_tables import HEADER, RECORD
from tests.helpers import assert_rows, read_report, table_rows, make_zip


def brute_force_manifest(files):
    """Yield expected manifest rows for a name-to-content mapping, reading each file in full."""

    def get_member_size(archive, entry):
        try:
            return len(archive.read(entry))
        except Exception:
            return None

    copy_counts = Counter(files.values())
    for name, content in files.items():
        metadata = (
            name,
            len(content),
            hashlib.sha1(content).hexdigest(),
            copy_counts[content],
        )
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except Exception:
            yield *metadata, None, None, None, "unreadable"
            continue
        sizes = [get_member_size(archive, entry) for entry in archive.infolist()]
        suffixes = Counter(
            entry.lower().rpartition(".")[2] for entry in archive.namelist()
        )
        rules = {
            "damaged": None in sizes,
            "feed": suffixes["csv"] == 1,
            "papers": suffixes["json"],
        }
        route = next(filter(rules.get, rules), "unknown")
        yield *metadata, len(sizes), sizes.count(None), sum(filter(None, sizes)), route


def write_landing_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return folder


def read_stored_objects(store_dir):
    return sorted(path.read_bytes() for path in store_dir.glob("raw__objects/*/*"))


@pytest.mark.parametrize("part_bytes", [landing.PART_BYTES, 1])
def test_manifest_matches_brute_force(
    spark, mixed_dir, tmp_path, monkeypatch, part_bytes
):
    files = {
        f"{table}/{row['archive_path']}": row["content"]
        for table in ("feed_archives", "paper_archives")
        for row in table_rows(mixed_dir, table)
    }
    files |= {"_SUCCESS": b"", ".a/_b/[c] %41:é": make_zip({"x/": "", "x/A.CSV": "1"})}
    files |= {"without members": make_zip({})}
    monkeypatch.setattr(landing, "PART_BYTES", part_bytes)
    expected = list(brute_force_manifest(files))
    store = tmp_path / "store[1]"
    assert len({row[-1] for row in expected}) == 5

    assert_rows(
        ingest_landing_zone(spark, write_landing_files(tmp_path / "in", files), store),
        expected,
    )
    assert read_stored_objects(store) == sorted(set(files.values()))
    rejected = [
        (row[0], row[-1]) for row in expected if row[-1] not in ("feed", "papers")
    ]
    assert_rows(
        RawStore(spark, store).quarantine().select("landing_path", "reason"), rejected
    )


def test_ingestion_is_incremental_and_recovers_from_failure(spark, tmp_path):
    valid_zip = make_zip({"a.csv": HEADER + RECORD})
    files = {"a.zip": valid_zip, "b.zip": valid_zip[:40]}
    folder = write_landing_files(tmp_path / "in", files)
    store = RawStore(spark, tmp_path / "store")
    with mock.patch.object(KeyedTable, "rewrite", side_effect=OSError), pytest.raises(
        OSError
    ):
        store.sweep(folder)
    assert store.manifest().isEmpty()
    store.sweep(folder)

    new_files = {"b.zip": valid_zip, "new/c.zip": make_zip({"a.txt": ""})}
    for _ in range(2):
        store.sweep(write_landing_files(folder, new_files))
        files, new_files = files | new_files, {}
    assert_rows(store.manifest(), brute_force_manifest(files))
    assert_rows(store.quarantine().select("landing_path"), [("new/c.zip",)])
    assert read_report(tmp_path, "sweep") == {"new_files": {"feed": 1, "unknown": 1}}
    assert len(read_stored_objects(tmp_path / "store")) == 3
    with pytest.raises(ExtractionError, match="gone"):
        store.sweep(tmp_path / "gone")
