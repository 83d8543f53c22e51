"""Test that CSV stages limit rows per file, since each file is read in full by a single task."""

import pytest

from sluice.operators.ordering import with_file_row_number
from sluice.plans.papers.loading import papers_csv_export
from sluice.storage.stages import Stages
from tests.awkward_tables import parsed


def test_large_partition_is_split_into_files_preserving_row_order(spark, tmp_path):
    df = spark.range(1, 500_011, numPartitions=1)
    stored = Stages.under(spark, tmp_path, "s", "csv").write("parsed", df)
    texts = [file.read_text() for file in sorted(tmp_path.glob("s__parsed/*.csv"))]
    assert [text.count("\n") - 1 for text in texts] == [500_000, 10]
    assert all(text.startswith("id\n") for text in texts)
    assert (
        with_file_row_number(stored, "row_no").filter("row_no = id").count() == 500_010
    )


def test_single_large_document_does_not_cause_small_files(spark, tmp_path):
    length_expr = "if(id = 7, 5000000, 10)"
    df = spark.range(20_000, numPartitions=1).selectExpr(
        f"repeat('x', {length_expr}) AS text"
    )
    stored = (
        Stages.under(spark, tmp_path, "s", "csv").of_documents().write("parsed", df)
    )
    assert (len(stored.inputFiles()), stored.count()) == (1, 20_000)
