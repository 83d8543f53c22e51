"""Tests for stages, targets, scratch storage and incremental tables."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from sluice.errors import ExtractionError, SluiceError, StageError
from sluice.schemas import DOUBLE, INT, STRING, TIMESTAMP, record
from sluice.session import run_concurrently, settings
from sluice.sources.archives import scan_archives
from sluice.storage import files
from sluice.storage.incremental import AppendTable, KeyedTable, next_batch_id
from sluice.storage.listing import list_files
from sluice.storage.routing import ACCEPTED, Routes
from sluice.storage.scratch import materialize, scratch_folder, temporary_scratch
from sluice.storage.stages import Stages, read_stage
from tests.helpers import assert_rows, at, executed_plan, make_df

KEY_VALUE_SCHEMA = record(k=STRING, v=INT)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_stage_round_trip_preserves_values(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " ",
        ' "a", b ',
        "a\\",
        '\\"',
        "a\r\nb\rc\n",
        "NA",
        "null",
        "#",
        "é🧪" * 9000,
    ]
    rows = [(text, 0.1 + 0.2, at("2024-03-10T02:30:00.000123"), text) for text in texts]
    df = make_df(spark, rows, record(first=STRING, x=DOUBLE, t=TIMESTAMP, last=STRING))
    assert_rows(
        Stages.under(spark, tmp_path, "s", file_format).write("parsed", df), rows
    )


def test_read_stage_rejects_wrong_stage_type(spark):
    with pytest.raises(StageError, match="__parsed"):
        read_stage(spark, "folder/s__transformed", "parsed", KEY_VALUE_SCHEMA)


def test_scan_archives_lists_files_regardless_of_name_or_size(spark, tmp_path):
    contents = {
        "a.ZIP": b"x",
        "deep er/b+c 100%.zip": b"y",
        "deep er/é +%41.zip": b"",
        "d": b"z",
    }
    contents |= {
        "_b.zip": b"b",
        "c[1].zip": b"c",
        "deep er/.e.zip": b"e",
        "_f/{g}*.zip": b"g",
    }
    (tmp_path / "deep er").mkdir()
    (tmp_path / "_f").mkdir()
    (tmp_path / "_SUCCESS").touch()
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    result = scan_archives(spark, tmp_path).select("archive_path", "content")
    assert_rows(
        result,
        [(f"file:{tmp_path / name}", content) for name, content in contents.items()],
    )
    selected_names = ["_b.zip", "c[1].zip", "deep er/é +%41.zip"]
    result = scan_archives(spark, [tmp_path / name for name in selected_names])
    assert_rows(
        result.select("content"), [(contents[name],) for name in selected_names]
    )
    with pytest.raises(ExtractionError, match="gone.zip"):
        scan_archives(spark, [tmp_path / "a.ZIP", tmp_path / "gone.zip"])


def test_list_files_avoids_per_file_driver_calls(spark, tmp_path):
    names = [f"{a}/{b}/{c}" for a in "ab_" for b in "cd" for c in ("x", ".y", "_z")]
    for size, name in enumerate(names):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    (tmp_path / "no files").mkdir()
    with mock.patch.object(files, "locate", wraps=files.locate) as locate_spy:
        result = list_files(spark, tmp_path).select("relative_path", "size_bytes")
    assert_rows(result, [(name, size) for size, name in enumerate(names)])
    assert {call.args[1] for call in locate_spy.call_args_list} == {str(tmp_path)}


def test_scan_archives_supports_hadoop_file_systems(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(b"x")
    with settings(
        spark, {"fs.viewfs.mounttable.test.link./mounted": f"file:{tmp_path}"}
    ):
        result = scan_archives(spark, "viewfs://test/mounted").select(
            "archive_path", "content"
        )
        assert_rows(result, [("viewfs://test/mounted/a.zip", b"x")])


def test_routing_preserves_all_values_of_rejected_rows(spark):
    schema = "k string, v int, data binary, t timestamp, x double, flag boolean, outcome string"
    rejected = [
        (
            "a,-\n",
            -1,
            bytes(range(256)),
            at("1500-03-10T02:30:00.000123"),
            0.1 + 0.2,
            True,
            "odd",
        ),
        ("", 0, b"", at("1970-01-01T00:00"), 1e300, False, "odd"),
        (*[None] * 6, "odd"),
    ]
    routes = Routes(
        make_df(spark, [*rejected, ("b", 2, *[None] * 4, ACCEPTED)], schema), ["v", "k"]
    )
    assert_rows(routes.aside("odd"), rejected, rel=0)
    assert_rows(spark.read.parquet(routes.folder(ACCEPTED)), [(2, "b")])
    assert not routes.has("other") and routes.aside("other").isEmpty()


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(0, make_df(spark, [("a", 0)], KEY_VALUE_SCHEMA))
    table.append(1, make_df(spark, [("half", 1)], KEY_VALUE_SCHEMA))
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert_rows(table.read(), [("a", 0)])
    table.append(next_batch_id(table), make_df(spark, [("b", 1)], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [("a", 0), ("b", 1)])


def test_append_table_read_filters_by_day(spark, tmp_path):
    schema = record(t=TIMESTAMP)
    rows = [(at(f"1970-01-0{day}T23:59"),) for day in (1, 2, 3)]
    table = AppendTable(spark, str(tmp_path), schema, dated_by="t")
    table.append(0, make_df(spark, rows, schema))
    assert_rows(table.read(days=[0, 2]), rows[::2])
    assert table.read(days=[]).isEmpty()


def test_day_filter_prunes_other_month_partitions(spark, tmp_path):
    schema = record(t=TIMESTAMP)
    rows = [(at(f"1970-0{month}-01T00:00"),) for month in (1, 2)]
    table = AppendTable(spark, str(tmp_path), schema, dated_by="t")
    table.append(0, make_df(spark, rows, schema).coalesce(1))
    (january_file,) = tmp_path.glob("batch=0/month=0/*.parquet")
    january_file.write_bytes(b"unreadable")
    assert_rows(table.read(days=[31]), rows[1:])


@pytest.mark.parametrize("snapshot_every", [2, 50])
def test_keyed_table_replaces_all_rows_for_a_key(spark, tmp_path, snapshot_every):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], snapshot_every=snapshot_every
    )
    table.upsert(
        0, make_df(spark, [("a", 1), ("a", 2), ("b", 1), (None, 1)], KEY_VALUE_SCHEMA)
    )
    table.upsert(
        1,
        make_df(spark, [("a", 3), ("c", 1)], KEY_VALUE_SCHEMA),
        replaces=F.col("k") == "a",
    )
    table.upsert(
        2, make_df(spark, [("c", -1), ("first attempt", -1)], KEY_VALUE_SCHEMA)
    )
    table.rewrite(
        2,
        make_df(spark, [("b", 0), (None, 0)], KEY_VALUE_SCHEMA),
        make_df(spark, [(None, 2)], KEY_VALUE_SCHEMA),
    )
    table.upsert(3, make_df(spark, [], KEY_VALUE_SCHEMA))
    assert_rows(table.read(before=1), [("a", 1), ("a", 2), ("b", 1), (None, 1)])
    assert_rows(table.read(before=2), [("a", 3), ("b", 1), ("c", 1), (None, 1)])
    for current_df in (table.read(before=3), table.read()):
        assert_rows(current_df, [("a", 3), ("c", 1), (None, 2)])
    uses_snapshot = any("snapshot=1" in path for path in table.read().inputFiles())
    assert uses_snapshot == (snapshot_every == 2)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_keyed_table_reads_only_requested_keys(spark, tmp_path, threshold):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], snapshot_every=2)
    keys_df = make_df(
        spark, [(key, 0) for key in ("b", "b", "d", "e", "ee", None)], KEY_VALUE_SCHEMA
    )
    assert table.read_keys(keys_df).isEmpty()
    table.upsert(
        0, make_df(spark, [(key, 1) for key in (*"abcdef", None)], KEY_VALUE_SCHEMA)
    )
    table.upsert(1, make_df(spark, [("b", 2), ("b", 3), ("c", 2)], KEY_VALUE_SCHEMA))
    table.rewrite(
        2,
        make_df(spark, [("a", 0), ("d", 0)], KEY_VALUE_SCHEMA),
        make_df(spark, [("a", 3)], KEY_VALUE_SCHEMA),
    )

    full_plan_settings = {"spark.sql.maxMetadataStringLength": "5000"}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold} | full_plan_settings
    ):
        assert_rows(table.read_keys(keys_df, before=1), [("b", 1), ("d", 1), ("e", 1)])
        assert table.read_keys(keys_df.limit(0)).isEmpty()
        result = table.read_keys(keys_df)
        assert_rows(result, [("b", 2), ("b", 3), ("e", 1)])
        scans = [
            line for line in executed_plan(result).splitlines() if "batch=" in line
        ]
    assert scans and all(
        "GreaterThanOrEqual(k,b), LessThanOrEqual(k,ee)" in s for s in scans
    )


def test_temporary_scratch_removes_only_files_created_in_its_scope(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(1), "rows").inputFiles()[0]).path)

    existing_path = write_scratch_file()
    with temporary_scratch():
        temp_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(path.exists() for path in temp_paths)
    assert existing_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert existing_path.exists() and not any(
        path.parent.exists() for path in temp_paths
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(SluiceError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "rows")
