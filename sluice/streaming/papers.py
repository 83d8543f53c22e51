"""Streaming job that updates the author table and paper-to-country mapping from paper archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.batching import DEFAULT_BATCHES
from sluice.operators.cleaning import select_upsert_rows
from sluice.operators.countries import link_countries
from sluice.operators.papers import explode_authors
from sluice.plans.papers.extraction import ID_KEY, STEM, SUBTREES
from sluice.plans.papers.loading import INVALID_PAPERS_STAGE, split_by_validity
from sluice.schemas import (
    EXTRACTED_AUTHOR_SCHEMA,
    EXTRACTED_PAPER_SCHEMA,
    LONG,
    QUARANTINED_FILE_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from sluice.session import run_concurrently
from sluice.sources.archives import build_quarantine_rows
from sluice.sources.tables import read_table
from sluice.sources.zipped_json import route_json
from sluice.storage.incremental import AppendTable, KeyedTable
from sluice.storage.quarantine import QUARANTINE
from sluice.storage.stages import Stages
from sluice.streaming.runner import StreamSource, StreamJob, stream_tables

_VERSION_ORDER = ("arrived_at", "archive_path", "member_ordinal")
_VERSIONED_AUTHOR_SCHEMA = record(
    EXTRACTED_AUTHOR_SCHEMA, arrived_at=TIMESTAMP, archive_path=STRING
)
_REJECTED_PAPER_SCHEMA = record(EXTRACTED_PAPER_SCHEMA, stage=STRING, reason=STRING)
_COUNTRY_LINK_SCHEMA = record(
    paper_id=STRING,
    country_code=STRING,
    mentioned_in=STRING,
    email_authors=LONG,
    meta_filename=STRING,
)


class PaperCountryStream(StreamJob):
    """Loads streamed archives, upserting the authors and country links of each paper's latest version."""

    def __init__(self, stages: Stages, countries: DataFrame):
        super().__init__(stages, "paper_countries")
        path = self.stages.path
        self.countries = countries
        self.authors = KeyedTable(
            self.spark, path("authors"), _VERSIONED_AUTHOR_SCHEMA, [ID_KEY]
        )
        self.links = KeyedTable(
            self.spark, path("countries"), _COUNTRY_LINK_SCHEMA, [ID_KEY]
        )
        self.quarantine = AppendTable(
            self.spark, path(QUARANTINE), QUARANTINED_FILE_SCHEMA
        )
        self.unusable = AppendTable(
            self.spark, path(INVALID_PAPERS_STAGE), _REJECTED_PAPER_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        output_columns = [*EXTRACTED_PAPER_SCHEMA.names, "arrived_at", "archive_path"]
        routes = route_json(batch_df, ID_KEY, SUBTREES, output_columns)
        quarantine_rows = build_quarantine_rows(
            routes, batch_df, self.quarantine.path
        ).to(QUARANTINED_FILE_SCHEMA)
        valid_papers, invalid_papers = split_by_validity(routes.kept())
        run_concurrently(
            self.spark,
            lambda: self._upsert(valid_papers, batch_id),
            lambda: self.quarantine.append(batch_id, quarantine_rows),
            lambda: self.unusable.append(batch_id, invalid_papers),
        )

    def result(self) -> DataFrame:
        return self.links.read()

    def _upsert(self, papers: DataFrame, batch_id: int) -> None:
        is_first_author = F.col("author_pos") == 1
        existing = self.authors.read_keys(papers, before=batch_id).filter(
            is_first_author
        )
        upserts = select_upsert_rows(
            papers, existing, [ID_KEY], _VERSION_ORDER, keep="last"
        )
        self.authors.upsert(
            batch_id, explode_authors(upserts), F.col("replaces") & is_first_author
        )

        authors = self.authors.inserted(batch_id)
        version_key = [ID_KEY, "meta_filename"]
        links = link_countries(
            authors.filter(is_first_author), authors, self.countries, version_key
        )
        self.links.rewrite(batch_id, self.authors.deleted(batch_id), links)


def stream_paper_countries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the paper archives and return the country links for each paper's latest version."""
    countries = read_table(spark, data_dir, "countries")
    job = PaperCountryStream(Stages.under(spark, out_dir, STEM), countries)
    source = StreamSource("paper_archives", "arrived_at", is_costly=True)
    return stream_tables(job, data_dir, [source], batches)
