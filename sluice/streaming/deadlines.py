"""Detect expected events that did not arrive by their deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import alias_columns
from sluice.operators.batching import nearby_days
from sluice.operators.entities import HTTP_OK
from sluice.plans.news.tagging import STEM
from sluice.schemas import BOOLEAN, LONG, TIMESTAMP, record
from sluice.storage.incremental import AppendTable, KeyedTable, collect_distinct_days
from sluice.storage.scratch import materialize
from sluice.storage.stages import Stages
from sluice.streaming.runner import StreamSource, StreamJob, stream_tables

_CLOCK_SCHEMA = record(at=TIMESTAMP)
_EVENT_SCHEMA = record(
    _CLOCK_SCHEMA, article_id=LONG, is_article=BOOLEAN, is_answer=BOOLEAN
)
_UNANSWERED_SCHEMA = record(article_id=LONG, received_at=TIMESTAMP)


class RetryQueueStream(StreamJob):
    """Queues articles that get no successful tagging service response within ``timeout``.

    The clock is the maximum event time across both streams, so it advances even while the service
    is failing or unresponsive. Late data is never dropped: a late article is evaluated on arrival,
    and a delayed response whose event time meets the deadline dequeues its article. A batch reads
    only the days around its own rows and the previous clock value, which covers pending articles.
    """

    def __init__(self, stages: Stages, timeout: timedelta = timedelta(hours=1)):
        super().__init__(stages, "retry_queue")
        path, self.within = self.stages.path, timeout
        self.events = AppendTable(self.spark, path("events"), _EVENT_SCHEMA, "at")
        self.clock = AppendTable(self.spark, path("clock"), _CLOCK_SCHEMA)
        self.queue = KeyedTable(
            self.spark,
            path("retry_queue"),
            _UNANSWERED_SCHEMA,
            _UNANSWERED_SCHEMA.names,
            "received_at",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        event_cols = alias_columns(
            at=F.coalesce("received_at", "fetched_at"),
            is_article=F.isnotnull("received_at"),
            is_answer=F.col("status_code") == HTTP_OK,
        )
        new_events = self.events.append(
            batch_id, batch.select("article_id", *event_cols)
        )
        event_times = new_events.select("at").union(self.clock.batch(batch_id - 1))
        max_event_time = self.clock.append(
            batch_id, event_times.agg(F.max("at").alias("at"))
        ).scalar()

        days = nearby_days(collect_distinct_days(event_times, "at"), self.within)
        articles = self.events.read(batch_id + 1, days).filter("is_article")
        articles = articles.selectExpr("article_id", "at AS received_at").distinct()
        responses = self.events.read(
            batch_id + 1, nearby_days(days, self.within)
        ).filter("is_answer")
        responses = responses.selectExpr("article_id AS answered_id", "at").distinct()
        deadline = F.col("received_at") + self.within
        matches_article = F.col("answered_id") == F.col("article_id")
        is_on_time = matches_article & F.col("at").between(
            F.col("received_at"), deadline
        )
        overdue = articles.filter(deadline < max_event_time).join(
            responses, is_on_time, "left_anti"
        )
        overdue = materialize(overdue, "overdue")
        queued = self.queue.read(batch_id, days)
        self.queue.rewrite(batch_id, queued.subtract(overdue), overdue.subtract(queued))

    def result(self) -> DataFrame:
        return self.queue.read()


def stream_unanswered_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Stream articles and responses, queuing a retry if no response succeeds within an hour."""
    articles = StreamSource("news_articles", "received_at", unused=("xml",))
    responses = StreamSource("tagger_responses", "fetched_at", unused=("rdf",))
    job = RetryQueueStream(Stages.under(spark, out_dir, STEM))
    return stream_tables(job, data_dir, [articles, responses], batches)
