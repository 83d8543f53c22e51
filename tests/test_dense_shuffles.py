"""Test that sort tasks get smaller coalesced partitions, since shuffled records compress well."""

import pytest

from sluice import session
from sluice.plans.feed.cleaning import feed_transform
from sluice.session import dense_shuffles, settings
from tests.awkward_tables import record
from tests.helpers import business_days, write_tables

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
COALESCE_BY_SIZE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture
def dense_dir(spark, tmp_path, monkeypatch):
    """Write 400 records and lower the target partition size so they need multiple tasks."""
    monkeypatch.setattr(session, "_DENSE_SHUFFLE_TASK_BYTES", 1024)
    days = business_days("2024-01-01", 10)
    records = [record(n, day, "B", n / 64, n, n) for day in days for n in range(40)]
    with settings(spark, COALESCE_BY_SIZE_SETTINGS):
        yield write_tables(tmp_path / "data", loan_records=records)


@pytest.mark.parametrize(
    "given, within", [("64MB", "16777216"), ("1g", "16777216"), ("8m", "8m")]
)
def test_advisory_partition_size_is_capped_then_restored(spark, given, within):
    with settings(spark, {ADVISORY_PARTITION_SIZE_KEY: given}):
        with dense_shuffles(spark):
            assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == within
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == given


def test_cleaned_feed_is_sorted_by_multiple_tasks(spark, dense_dir):
    stored = feed_transform(spark, dense_dir)
    assert len(stored.inputFiles()) > 1
    assert stored.count() == 400
