"""Streaming jobs that update company lines and mention counts from articles and tagger responses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sluice.operators import entities
from sluice.operators.batching import DEFAULT_BATCHES, nearby_days
from sluice.operators.joins import lookup, union_all
from sluice.plans.news.lines import LINES
from sluice.plans.news.tagging import STEM, parse_articles, parse_responses
from sluice.schemas import COMPANY_SCHEMA, INT, LONG, STRING, TIMESTAMP, record
from sluice.session import run_concurrently
from sluice.sources.tables import read_table
from sluice.storage.incremental import AppendTable, KeyedTable, collect_distinct_days
from sluice.storage.quarantine import QUARANTINE, filter_valid_rows
from sluice.storage.scratch import materialize
from sluice.storage.stages import Stages
from sluice.streaming.runner import StreamSource, StreamJob, stream_tables

ARTICLE_SOURCE = StreamSource("news_articles", "received_at", is_costly=True)
RESPONSE_SOURCE = StreamSource("tagger_responses", "fetched_at", is_costly=True)

_COMPANY_NODE_SCHEMA = record(
    record(org_perm_id=STRING, entity_pos=INT), COMPANY_SCHEMA[1:]
)
# Articles and responses share one log table. The stage column identifies the message type.
_MESSAGE_KEY_COLUMNS = ["stage", "message_id"]
_REJECT_SCHEMA = record(
    stage=STRING,
    message_id=LONG,
    article_id=LONG,
    at=TIMESTAMP,
    reason=STRING,
    document=STRING,
)
_MESSAGE_SCHEMA = record(_REJECT_SCHEMA, companies=ArrayType(_COMPANY_NODE_SCHEMA))
_LINE_SCHEMA = record(
    record(article_id=LONG, response_id=LONG, line_no=INT),
    COMPANY_SCHEMA,
    ipo_date=STRING,
    line=STRING,
)

_MENTION_SCHEMA = record(org_perm_id=STRING, article_id=LONG, fetched_at=TIMESTAMP)
_WINDOW_KEY_COLUMNS = ["window_start", "org_perm_id"]
_WINDOW_COUNT_SCHEMA = record(
    window_start=TIMESTAMP, window_end=TIMESTAMP, org_perm_id=STRING, articles=LONG
)


class CompanyLineStream(StreamJob):
    """Joins each article to the responses fetched in the ``within`` interval after it was received.

    Both sides of the join are persisted on arrival, and a match is emitted by the first batch in
    which both are available. No matches are dropped, however far one stream lags behind the other.
    """

    def __init__(
        self, stages: Stages, lookups: DataFrame, within: timedelta = timedelta(hours=1)
    ):
        super().__init__(stages, "company_lines")
        path = self.stages.path
        self.within = within
        self.ipo_dates = materialize(entities.ipo_dates(lookups), "ipo-dates")
        self.messages = AppendTable(self.spark, path("messages"), _MESSAGE_SCHEMA, "at")
        self.quarantine = AppendTable(self.spark, path(QUARANTINE), _REJECT_SCHEMA)
        self.lines = AppendTable(self.spark, path(LINES), _LINE_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("at", F.coalesce("received_at", "fetched_at"))
        days = (
            nearby_days(collect_distinct_days(batch_df, "at"), self.within)
            if batch_id
            else None
        )
        existing = self.messages.read(before=batch_id, days=days)
        incoming = _parse_messages(batch_df).dropDuplicates(_MESSAGE_KEY_COLUMNS)
        new_messages = self.messages.append(
            batch_id, incoming.join(existing, _MESSAGE_KEY_COLUMNS, "left_anti")
        )
        run_concurrently(
            self.spark,
            lambda: self.lines.append(batch_id, self._lines(new_messages, existing)),
            lambda: self.quarantine.append(
                batch_id, new_messages.filter(F.isnotnull("reason"))
            ),
        )

    def result(self) -> DataFrame:
        return self.lines.read()

    def _lines(self, new_messages: DataFrame, existing: DataFrame) -> DataFrame:
        messages = filter_valid_rows(_flag_new(new_messages, existing))
        articles = messages.filter("stage = 'body'").selectExpr(
            "article_id", "at AS received_at", "is_new AS is_new_article"
        )
        in_join_window = F.col("at").between(
            F.col("received_at"), F.col("received_at") + self.within
        )
        matches = (
            messages.filter("stage = 'entities'")
            .join(articles, "article_id")
            .filter(in_join_window & F.expr("is_new OR is_new_article"))
            .selectExpr("article_id", "message_id AS response_id", "companies")
        )
        companies = entities.enrich_ipo_date(
            entities.sort_entities(matches), self.ipo_dates
        )
        return entities.format_company_lines(companies)


def _parse_messages(batch_df: DataFrame) -> DataFrame:
    articles = parse_articles(batch_df.filter(F.isnull("response_id"))).selectExpr(
        "*", "'body' AS stage", "article_id AS message_id", "xml AS document"
    )
    responses = parse_responses(batch_df).selectExpr(
        "*", "'entities' AS stage", "response_id AS message_id", "rdf AS document"
    )
    return union_all([articles, responses]).select(_MESSAGE_SCHEMA.names)


class MentionWindowStream(StreamJob):
    """Maintains exact distinct article counts per company over sliding windows.

    Each batch increments a window's count only for articles not already counted from an earlier response.
    """

    def __init__(
        self,
        stages: Stages,
        length: timedelta = timedelta(hours=24),
        slide: timedelta = timedelta(hours=6),
    ):
        super().__init__(stages, "mentions")
        path = self.stages.path
        self.length, self.slide = length, slide
        self.mentions = AppendTable(
            self.spark, path("mentions"), _MENTION_SCHEMA, "fetched_at"
        )
        self.counts = KeyedTable(
            self.spark,
            path("windows"),
            _WINDOW_COUNT_SCHEMA,
            _WINDOW_KEY_COLUMNS,
            dated_by="window_start",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = entities.parse_rdf_companies(batch_df).select(
            "*", F.inline("companies")
        )
        new_mentions = self.mentions.append(batch_id, parsed)
        days = (
            nearby_days(collect_distinct_days(new_mentions, "fetched_at"), self.length)
            if batch_id
            else None
        )
        existing_mentions = self.mentions.read(before=batch_id, days=days)

        length, slide = (
            f"{int(d.total_seconds())} seconds" for d in (self.length, self.slide)
        )
        uncounted_articles = (
            _flag_new(new_mentions, existing_mentions)
            .groupBy(F.window("fetched_at", length, slide), "org_perm_id", "article_id")
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        )
        existing_counts = self.counts.read(before=batch_id, days=days)
        windows = (
            union_all([uncounted_articles, existing_counts])
            .groupBy(*_WINDOW_KEY_COLUMNS, "window_end")
            .agg(F.count("is_new").alias("added"), F.sum("articles").alias("stored"))
        )
        updated_counts = windows.filter("added > 0").selectExpr(
            "*", "added + zeroifnull(stored) AS articles"
        )
        self.counts.upsert(batch_id, updated_counts, F.isnotnull("stored"))

    def result(self) -> DataFrame:
        return self.counts.read()


def _flag_new(new_rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Union new rows with existing rows for the same articles, adding an ``is_new`` flag."""
    related = lookup(
        existing, new_rows.select("article_id").distinct(), ["article_id"], "left_semi"
    )
    return new_rows.withColumn("is_new", F.lit(True)).unionByName(
        related.withColumn("is_new", F.lit(False))
    )


def stream_article_company_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream articles and responses, and return lines for responses within an hour after their article."""
    lookups = read_table(spark, data_dir, "company_lookups")
    job = CompanyLineStream(Stages.under(spark, out_dir, STEM), lookups)
    return stream_tables(job, data_dir, [ARTICLE_SOURCE, RESPONSE_SOURCE], batches)


def stream_company_mention_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream tagger responses and return article counts per company in sliding 24-hour windows."""
    job = MentionWindowStream(Stages.under(spark, out_dir, "companies"))
    return stream_tables(job, data_dir, [RESPONSE_SOURCE], batches)
