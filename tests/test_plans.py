"""Tests for the physical plan properties that jobs need to run at scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.operators.joins import lookup, sparse_lookup
from sluice.plans.deliveries import check_deliveries
from sluice.plans.feed.extraction import DEFAULT_RULES
from sluice.plans.news import tagging
from sluice.plans.papers import geography, releases
from sluice.session import settings
from sluice.sources.tables import read_table
from sluice.sources.zipped_csv import check_archive_contract
from sluice.sources.zipped_json import validate_archives
from sluice.storage.scratch import materialize
from tests.brute_force.news import NewsReference
from tests.helpers import assert_rows, executed_plan

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_lookup_splits_skewed_partition_between_aggregations(spark):
    df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    lookup_df = spark.range(300_000).groupBy(F.expr("id div 2 AS k")).count()
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCAST_SETTINGS | skew_settings):
        join_plan, lookup_plan = (
            executed_plan(
                joined.groupBy("k").agg(F.expr("sum(id + count) n")).filter("n < 0")
            )
            for joined in (
                df.join(lookup_df, "k", "left"),
                lookup(df, lookup_df, ["k"]),
            )
        )
    assert "skew=true" in lookup_plan and "skew=true" not in join_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_prefilters_only_when_it_cannot_broadcast(spark, how):
    df = spark.range(0, 300, numPartitions=2).selectExpr(
        "id", "nullif(id % 100, 7) AS k"
    )
    lookup_df = spark.range(0, 120, 7, 1).selectExpr(
        "nullif(id, 14) AS k", "-id AS value"
    )
    expected = [tuple(row) for row in lookup(df, lookup_df, ["k"], how).collect()]
    for overrides, is_filtered in ({}, False), (NO_BROADCAST_SETTINGS, True):
        with settings(spark, overrides):
            result = sparse_lookup(df, lookup_df, ["k"], how)
            assert ("bit_or" in executed_plan(result)) == is_filtered
            assert_rows(result, expected)


def test_delivery_checks_do_not_read_archive_content(spark, sample_dir):
    assert "content" not in executed_plan(check_deliveries(spark, sample_dir))


def test_each_json_column_is_parsed_once_and_only_if_needed(spark, sample_dir):
    plan = executed_plan(releases.paper_email_lists(spark, sample_dir))
    assert plan.count("parseJson") == 2
    assert "bib_entries" not in plan and "full_text" not in plan


@pytest.mark.parametrize(
    "job", [geography.paper_country_mentions, geography.author_email_countries]
)
def test_papers_are_shuffled_once(spark, sample_dir, job):
    assert executed_plan(job(spark, sample_dir)).count("hashpartitioning(paper_id") == 1


def test_entity_tags_match_reference_without_dictionary_broadcast(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_SETTINGS):
        tags = tagging.article_entity_tags(spark, awkward_dir)
        plan = executed_plan(tags)
        expected = NewsReference(awkward_dir).tags.items()
        assert_rows(
            tags, [(*tag, len(starts), min(starts)) for tag, starts in expected]
        )
    assert "SortMergeJoin" in plan and plan.count("ArrowEvalPython") == 1


def count_shuffled_rows(column: str, df) -> int:
    """Execute a DataFrame and count the rows written by shuffles that include the given column."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
    return total


def test_quarantine_shuffles_only_rejected_rows(spark, sample_dir):
    archives, articles, papers = (
        read_table(spark, sample_dir, name)
        for name in ("feed_archives", "news_articles", "paper_archives")
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        plan = executed_plan(check_archive_contract(archives, DEFAULT_RULES))
        assert "Exchange" not in plan and plan.count("FileScan") == 1

        validated = materialize(
            tagging.read_validated_articles(spark, sample_dir), "judged"
        )
        rejected = tagging.rejected_articles(validated, articles)
        assert (
            0
            < count_shuffled_rows("xml", rejected)
            < 3 * rejected.count()
            < articles.count()
        )
        assert "Exchange" not in executed_plan(
            validate_archives(papers, "paper_id", ["metadata"])
        )
