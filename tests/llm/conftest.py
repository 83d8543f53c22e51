import pytest

from sluice.session import settings


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so that even small shuffles produce multiple partitions."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, conf_overrides):
        yield
