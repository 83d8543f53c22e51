"""Extract stage: parse delivered archives into typed records with lineage."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.errors import ExtractionError, failing_as
from sluice.operators.joins import lookup
from sluice.schemas import LOAN_CSV_SCHEMA, LOAN_RECORD_SCHEMA, PARSED_FEED_SCHEMA
from sluice.sources import zipped_csv
from sluice.sources.archives import fingerprint, build_quarantine_rows, scan_archives
from sluice.sources.tables import read_documents
from sluice.sources.zipped_csv import CsvRules
from sluice.storage.files import read_parquet, replace_parquet
from sluice.storage.listing import Paths
from sluice.storage.quarantine import QUARANTINE, quarantine, run_with_quarantine
from sluice.storage.scratch import temporary_scratch
from sluice.storage.stages import PARSED, Stages

STEM = "stock_loan"

DEFAULT_RULES = CsvRules(LOAN_CSV_SCHEMA, required=("id", "measure_two"))

# Accept known broker deviations from the agreed file format.
LENIENT_RULES = replace(
    DEFAULT_RULES,
    accept_bare_csv=True,
    fallback_delimiters={".tsv": "\t"},
    fallback_encoding="latin-1",
    ignore_header_case=True,
    header_aliases={"rate": "measure_one"},
    date_formats=("yyyy-M-d", "d/M/yyyy"),
)


@failing_as(ExtractionError)
@temporary_scratch()
def extract(
    archives: DataFrame,
    stages: Stages,
    rules: CsvRules = DEFAULT_RULES,
    strict: bool = False,
    ingested_at: datetime | None = None,
    output_stage: str = PARSED,
) -> DataFrame:
    """Write records from valid archives to the parsed stage and return it. Quarantine the rest.

    The archives are scanned once, and a single write stores both the records and the rejects. With
    ``strict``, a rejected archive raises ``ExtractionError`` and no stage is written.
    """
    archives_df = archives.withColumn("is_recovered", F.lit(False))
    quarantine_path = stages.path(QUARANTINE)
    routes = zipped_csv.route_csv(
        archives_df,
        rules,
        PARSED_FEED_SCHEMA.names,
        ingested_at,
        beside=quarantine_path,
    )
    publish = partial(stages.adopt, output_stage, routes)
    rejected_df = build_quarantine_rows(routes, archives, quarantine_path)
    return run_with_quarantine(
        publish, rejected_df, quarantine_path, "archive_path", strict
    )


def get_load_stages(
    stages: Stages, archives: DataFrame, rules: CsvRules = DEFAULT_RULES
) -> Stages:
    """Return the stages and quarantine scoped to the load subdirectory for these exact archives."""
    return stages.within(f"load-{fingerprint(archives, rules, stages.file_format)}")


@failing_as(ExtractionError)
def replay_quarantine(stages: Stages, rules: CsvRules = LENIENT_RULES) -> DataFrame:
    """Reprocess quarantined archives with the given rules and return the recovered records.

    Missing records are appended to the parsed stage before their archives are removed from
    quarantine, so an interrupted or repeated replay neither loses nor duplicates records.
    """
    quarantine_path = stages.path(QUARANTINE)
    quarantined_df = read_parquet(stages.spark, quarantine_path).drop("stage", "reason")
    quarantined_df = quarantined_df.withColumn("is_recovered", F.lit(True))
    routes = zipped_csv.route_csv(quarantined_df, rules, PARSED_FEED_SCHEMA.names)
    recovered_df = routes.kept()
    existing_df = stages.read(PARSED, PARSED_FEED_SCHEMA).filter("is_recovered")
    new_records_df = lookup(
        recovered_df, existing_df, ["meta_filename", "row_ordinal"], "left_anti"
    )
    if not new_records_df.isEmpty():
        stages.write(PARSED, new_records_df, "append")
    replace_parquet(
        build_quarantine_rows(routes, quarantined_df, quarantine_path), quarantine_path
    )
    return recovered_df


def _read_deliveries(
    spark: SparkSession, data_dir: str, files: Paths | None
) -> DataFrame:
    if files:
        return scan_archives(spark, files)
    return read_documents(spark, data_dir, "feed_archives")


def feed_extract_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files: Paths | None = None,
    strict: bool = False,
) -> DataFrame:
    """Unzip every delivery, or the given ``files``, into strictly typed records with lineage."""
    archives = _read_deliveries(spark, data_dir, files)
    parsed_df = extract(archives, Stages.under(spark, out_dir, STEM), strict=strict)
    return parsed_df.select(LOAN_RECORD_SCHEMA.names)


@temporary_scratch()
def feed_archive_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine deliveries that fail extraction and return the rejection reason for each."""
    archives = read_documents(spark, data_dir, "feed_archives")
    routes = zipped_csv.route_csv(archives, DEFAULT_RULES, kept=["archive_path"])
    quarantine_path = Stages.under(spark, out_dir, STEM).path(QUARANTINE)
    rejected_df = quarantine(
        build_quarantine_rows(routes, archives, quarantine_path), quarantine_path
    )
    return rejected_df.select("archive_path", "reason")


def feed_type_violations(
    spark: SparkSession, data_dir: str, files: Paths | None = None
) -> DataFrame:
    """List every field that fails type validation so the broker can correct it."""
    return zipped_csv.find_type_violations(
        _read_deliveries(spark, data_dir, files), DEFAULT_RULES
    )


def check_schema_drift(
    spark: SparkSession, data_dir: str, files: Paths | None = None
) -> DataFrame:
    """Detect added columns, missing columns and type mismatches in each delivery."""
    return zipped_csv.check_schema_drift(
        _read_deliveries(spark, data_dir, files), DEFAULT_RULES
    )


def feed_replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: CsvRules = LENIENT_RULES,
) -> DataFrame:
    """Recover rejected deliveries with more lenient parsing rules and return their records.

    If ``out_dir`` contains a load of these deliveries, its quarantine is replayed and the next load
    there picks up the recovered records. Otherwise the deliveries are first extracted with the
    default rules, unless an earlier replay already did so for the same archives.
    """
    stages = Stages.under(spark, out_dir, STEM)
    archives = read_documents(spark, data_dir, "feed_archives")
    version = (
        fingerprint(archives, DEFAULT_RULES, stages.file_format) if out_dir else "new"
    )
    if (load_stages := stages.within(f"load-{version}")).is_finished(
        PARSED, QUARANTINE
    ):
        stages = load_stages
    elif not stages.is_made_from(PARSED, version):
        extract(archives, stages)
        stages.mark_made_from(PARSED, version)
    return replay_quarantine(stages, rules).select(LOAN_RECORD_SCHEMA.names)
