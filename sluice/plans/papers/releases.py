"""Current papers (the latest valid version of each) and the datasets derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import papers as operators
from sluice.operators.batching import DEFAULT_BATCHES, daily_batches
from sluice.operators.cleaning import dedupe_first, select_upsert_rows
from sluice.operators.identity import resolve_people
from sluice.plans.papers.extraction import STEM
from sluice.plans.papers.loading import (
    INVALID_PAPERS_STAGE,
    read_parsed_papers,
    split_by_validity,
)
from sluice.schemas import AUTHOR_SCHEMA, PARSED_PAPER_SCHEMA, STRING, record
from sluice.session import run_concurrently
from sluice.storage.incremental import AppendTable, KeyedTable, next_batch_id
from sluice.storage.quarantine import filter_valid_rows
from sluice.storage.scratch import temporary_scratch
from sluice.storage.stages import Stages

RELEASE_ORDER = ("meta_ingested_at", "meta_filename")

_INVALID_PAPERS_SCHEMA = record(PARSED_PAPER_SCHEMA, stage=STRING, reason=STRING)


def get_latest_versions(papers: DataFrame) -> DataFrame:
    """Return the latest valid version of each paper in the output of ``parse_papers``."""
    return dedupe_first(
        filter_valid_rows(papers),
        ["paper_id"],
        [F.desc(name) for name in RELEASE_ORDER],
    )


def read_current_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current papers lazily, so unused text columns are pruned before the shuffle."""
    return get_latest_versions(
        operators.parse_papers(read_parsed_papers(spark, data_dir))
    )


class CurrentAuthors:
    """Author table in which a paper's latest valid version replaces all of its rows.

    Merges are idempotent, and releases may arrive out of order.
    """

    def __init__(self, stages: Stages):
        self._spark = stages.spark
        stages = stages.within("releases")
        self._authors = KeyedTable(
            self._spark, stages.path("authors"), AUTHOR_SCHEMA, ["paper_id"]
        )
        self._unusable = AppendTable(
            self._spark, stages.path(INVALID_PAPERS_STAGE), _INVALID_PAPERS_SCHEMA
        )

    @temporary_scratch()
    def merge(self, parsed: DataFrame) -> None:
        """Upsert a batch of parsed papers and quarantine the invalid ones."""
        batch_id = self._next_batch_id()
        valid, invalid = split_by_validity(parsed)
        existing = self._authors.read_keys(valid, before=batch_id).filter(
            "author_pos = 1"
        )
        upserts = select_upsert_rows(
            valid, existing, ["paper_id"], RELEASE_ORDER, keep="last"
        )
        new_rejects = invalid.dropDuplicates(list(RELEASE_ORDER)).join(
            self._unusable.read(before=batch_id), list(RELEASE_ORDER), "left_anti"
        )
        authors = operators.explode_authors(upserts)
        run_concurrently(
            self._spark,
            lambda: self._authors.upsert(
                batch_id, authors, F.expr("replaces AND author_pos = 1")
            ),
            lambda: self._unusable.append(batch_id, new_rejects),
        )

    def rows(self) -> DataFrame:
        """Return one row per current paper and author."""
        return self._authors.read(before=self._next_batch_id())

    def unusable(self) -> DataFrame:
        """Return the quarantined paper versions with their rejection reasons."""
        return self._unusable.read(before=self._next_batch_id())

    def _next_batch_id(self) -> int:
        return next_batch_id(self._authors, self._unusable)


def papers_release_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the releases into the author table batch by batch, and return the table."""
    table = CurrentAuthors(Stages.under(spark, out_dir, STEM))
    for batch in daily_batches(
        read_parsed_papers(spark, data_dir), "meta_ingested_at", batches
    ):
        table.merge(batch)
    return table.rows()


def paper_email_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the emails of each current paper, in author order."""
    return operators.emails_per_paper(read_current_papers(spark, data_dir))


def paper_bibliography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the current papers' bibliographies and count each entry's in-text citations."""
    papers = operators.parse_papers(read_parsed_papers(spark, data_dir), citations=True)
    return operators.count_citations(
        get_latest_versions(operators.parse_bibliography(papers))
    )


def author_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve author identities across current papers, allowing for alternate or missing emails."""
    return resolve_people(
        operators.explode_authors(read_current_papers(spark, data_dir))
    )
