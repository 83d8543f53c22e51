"""Test the entry points end to end: file ingestion, table output, strict mode and resuming."""

import os

import pytest

from sluice import cli, errors
from sluice.plans.feed import cleaning, extraction
from sluice.plans.news import lines, tagging
from sluice.plans.papers import loading as paper_loading
from sluice.schemas import (
    LOAN_RECORD_SCHEMA,
    PARSED_PAPER_SCHEMA,
    TRANSFORMED_FEED_SCHEMA,
)
from sluice.storage.stages import Stages
from sluice.streaming.feed import FeedStream
from tests.awkward_tables import HEADER, RECORD
from tests.helpers import (
    assert_rows,
    at,
    make_zip,
)

DELIVERY_CSV = (
    HEADER + "7,2024-3-4,A,1.0,1\n7,2024-3-4,A,,2\n7,2024-3-4,A,3,3\n7,2024-3-6,A,4,4\n"
)
EXPECTED_FINDINGS = [
    (
        1,
        "NULL_VALUE_ISSUE",
        "Null measure(s) measure_one found: stock_id=7, broker=A, "
        "trading_datetime=2024-03-04 00:00:00+00:00",
    ),
    (
        2,
        "MISSING_DATA_ISSUE",
        "Missing data for broker=A, stock_id=7 on date: 2024-03-05",
    ),
]


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "good.zip").write_bytes(make_zip({"a.csv": DELIVERY_CSV}))
    (input_dir / "bad.zip").write_bytes(b"")
    return input_dir


def test_watch_feed_loads_each_file_once(spark, inbox, tmp_path):
    command = ["watch-feed", str(inbox), str(tmp_path / "out")]
    cli.main(command, spark)
    (inbox / "next.zip").write_bytes(make_zip({"a.csv": DELIVERY_CSV + RECORD}))
    (inbox / "notes.txt").write_text("x")
    os.utime(inbox / "notes.txt", (1e9, 1e9))
    cli.main(command, spark)
    job = FeedStream(Stages.under(spark, tmp_path / "out", "stock_loan"))
    assert_rows(
        job.result().select("stock_id", "measure_two"), [(7, 2), (7, 4), (1, 10)]
    )
    rejected = [(b"", "unreadable_zip"), (b"x", "not_zip_name")]
    assert_rows(job.quarantine.read().select("content", "reason"), rejected)


def test_watch_feed_processes_empty_and_hidden_files_once(spark, tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    command = ["watch-feed", str(input_dir), str(tmp_path / "out")]
    (input_dir / "empty.zip").touch()
    (input_dir / "_SUCCESS").touch()
    cli.main(command, spark)
    (input_dir / "_hidden.zip").write_bytes(make_zip({"a.csv": DELIVERY_CSV + RECORD}))
    cli.main(command, spark)
    job = FeedStream(Stages.under(spark, tmp_path / "out", "stock_loan"))
    assert_rows(job.result().filter("stock_id = 1").select("measure_two"), [(10,)])
    assert_rows(
        job.quarantine.read().select("content", "reason"), [(b"", "unreadable_zip")]
    )


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "feed_cleaning_audit " in capsys.readouterr().out
    command = ["run", "check_deliveries", awkward_dir]
    output_path = str(tmp_path / "status")
    cli.main(
        [*command, "--set", "report_date=2024-04-15", "--save", output_path], spark
    )
    assert spark.read.parquet(output_path).count() == 2
    with pytest.raises(SystemExit, match="does not take strict"):
        cli.main([*command, "--strict"], spark)
    with pytest.raises(SystemExit, match="Cannot set report_date"):
        cli.main([*command, "--set", "report_date=soon"], spark)


@pytest.mark.parametrize(
    ("job", "error"),
    [
        (extraction.feed_extract_archives, errors.ExtractionError),
        (paper_loading.papers_transform, errors.TransformationError),
        (tagging.article_bodies, errors.BodyExtractionError),
        (tagging.tagger_companies, errors.EntityExtractionError),
        (lines.article_company_lines, errors.BodyExtractionError),
        (lines.article_company_lines_by_alias, errors.BodyExtractionError),
    ],
)
def test_strict_mode_raises_and_writes_only_quarantine(
    spark, awkward_dir, tmp_path, job, error
):
    with pytest.raises(error):
        job(spark, awkward_dir, tmp_path, strict=True)
    (output_path,) = tmp_path.iterdir()
    assert output_path.name.endswith("quarantine")


def test_external_csv_stage_columns_are_resolved_by_header(spark, tmp_path):
    stage_path = tmp_path / "s__parsed.csv"
    stage_path.write_text(
        "note,source,id,date,measure_two,measure_one,row_ordinal,"
        "meta_filename,meta_sha1_hash,meta_ingested_at\n"
        "x,B,7,2024-03-04,3,0.25,1,f.zip,ab,2024-03-05 00:00:00.000000+00:00\n"
    )
    feed_df = cleaning.feed_transform(spark, "unused", parsed_stage=stage_path)
    assert_rows(
        feed_df.select("stock_id", "measure_one", "measure_two"), [(7, 0.25, 3)]
    )


@pytest.mark.parametrize(
    ("job", "stage", "error"),
    [
        (cleaning.feed_transform, "parsed", errors.TransformationError),
        (paper_loading.papers_transform, "parsed", errors.TransformationError),
    ],
)
def test_unreadable_stage_raises_step_specific_error(
    spark, tmp_path, job, stage, error
):
    columns = dict.fromkeys(
        [
            *LOAN_RECORD_SCHEMA.names,
            *TRANSFORMED_FEED_SCHEMA.names,
            *PARSED_PAPER_SCHEMA.names,
        ]
    )
    # Deliberately corrupt stage files.
    contents = {
        f"a__{stage}.parquet": "not Parquet",
        f"b__{stage}.csv": "other,columns\n1,2\n",
        f"c__{stage}.csv": ",".join(columns)
        + "\n"
        + ",".join("?" * len(columns))
        + "\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    for name in [*contents, f"gone__{stage}", "misnamed"]:
        with pytest.raises(error):
            job(spark, "unused", **{f"{stage}_stage": str(tmp_path / name)})
