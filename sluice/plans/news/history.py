"""SCD Type 2 history of each company's name, ticker and public flag, from tagger responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.batching import DEFAULT_BATCHES, daily_batches
from sluice.operators.entities import parse_rdf_companies
from sluice.operators.history import build_scd2_versions
from sluice.operators.joins import lookup, union_all
from sluice.plans.news.tagging import read_responses
from sluice.schemas import COMPANY_SCHEMA, INT, LONG, STRING, TIMESTAMP, record
from sluice.storage.incremental import (
    AppendTable,
    KeyedTable,
    collect_distinct_days,
    next_batch_id,
)
from sluice.storage.scratch import temporary_scratch
from sluice.storage.stages import Stages

_ID, *_ATTRIBUTES = COMPANY_SCHEMA.names
_TIEBREAK_COLUMNS = ["response_id", "entity_pos"]
_OBSERVATIONS_SCHEMA = record(
    COMPANY_SCHEMA, fetched_at=TIMESTAMP, response_id=LONG, entity_pos=INT
)
_VERSIONS_SCHEMA = record(
    record(org_perm_id=STRING, version_no=INT),
    COMPANY_SCHEMA[1:],
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    sightings=LONG,
    last_seen=TIMESTAMP,
)


class CompanyHistory:
    """An SCD Type 2 company table that tolerates out-of-order and duplicate responses.

    New observations normally just extend or close a company's current version. They are also
    logged, so a company's history can be rebuilt if a late-arriving one splits an earlier version.
    """

    def __init__(self, stages: Stages):
        spark = stages.spark
        self._sightings = AppendTable(
            spark, stages.path("sightings"), _OBSERVATIONS_SCHEMA, "fetched_at"
        )
        self._versions = KeyedTable(
            spark, stages.path("history"), _VERSIONS_SCHEMA, [_ID, "version_no"]
        )

    @temporary_scratch()
    def merge(self, responses: DataFrame) -> None:
        """Merge the companies from a batch of responses into the history."""
        batch_id = next_batch_id(self._versions)
        incoming = parse_rdf_companies(responses).select(
            "fetched_at", "response_id", F.inline("companies")
        )
        days = collect_distinct_days(responses, "fetched_at") if batch_id else None
        existing = self._sightings.read(before=batch_id, days=days)
        appended = self._sightings.append(
            batch_id, incoming.distinct().join(existing, _TIEBREAK_COLUMNS, "left_anti")
        )

        earliest = appended.groupBy(_ID).agg(F.min("fetched_at").alias("earliest"))
        current_versions = self._versions.read(before=batch_id).filter(
            F.isnull("valid_to")
        )
        affected = current_versions.join(earliest, _ID)
        in_order = affected.filter("last_seen < earliest")
        to_rebuild = affected.filter("last_seen >= earliest")
        replayed = lookup(
            self._sightings.read(before=batch_id), to_rebuild, [_ID], "left_semi"
        )
        observations = appended.unionByName(replayed).selectExpr(
            "*",
            "fetched_at AS valid_from",
            "fetched_at AS last_seen",
            "1L AS sightings",
        )
        scd2_input = union_all(
            [
                observations,
                in_order.selectExpr("*", "version_no - 1 AS earlier_versions"),
            ]
        )
        # Late-arriving data can add versions but never removes one, so the upsert leaves no stale rows.
        self._versions.upsert(
            batch_id,
            build_scd2_versions(scd2_input, _ID, _ATTRIBUTES, _TIEBREAK_COLUMNS),
        )

    def rows(self) -> DataFrame:
        """Return one row per company and version."""
        return self._versions.read().drop("last_seen")


def company_history_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge tagger responses into the company history in batches and return the history."""
    history = CompanyHistory(Stages.under(spark, out_dir, "companies"))
    for batch in daily_batches(read_responses(spark, data_dir), "fetched_at", batches):
        history.merge(batch)
    return history.rows()
