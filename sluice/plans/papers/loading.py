"""Transform and load: one row per paper and author."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.errors import TransformationError, failing_as
from sluice.functions.text import null_if_empty
from sluice.operators.papers import count_emails, explode_authors, parse_papers
from sluice.plans.papers.extraction import SKIPPED_MEMBERS, STEM, SUBTREES, extract
from sluice.schemas import (
    AUTHOR_SCHEMA,
    EXTRACTED_AUTHOR_SCHEMA,
    EXTRACTED_PAPER_SCHEMA,
    PARSED_PAPER_SCHEMA,
    STRING,
)
from sluice.sources.archives import fingerprint, scan_archives
from sluice.sources.tables import read_documents
from sluice.storage.files import read_parquet
from sluice.storage.listing import Paths
from sluice.storage.quarantine import (
    QUARANTINE,
    fail_on_rejects,
    run_with_quarantine,
    route_errors,
    filter_valid_rows,
)
from sluice.storage.routing import ACCEPTED, Routes
from sluice.storage.scratch import materialize, temporary_scratch
from sluice.storage.stages import PARSED, TRANSFORMED, Stages, open_stage
from sluice.storage.targets import Folder, SessionViews, Target, load_table

AUTHOR_TABLE = f"{STEM}__{TRANSFORMED}"
INVALID_PAPERS_STAGE = "unusable_quarantine"


def read_parsed_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed papers from earlier releases, including duplicates and revisions."""
    return read_documents(spark, data_dir, "parsed_papers")


def split_by_validity(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the papers once and return ``(valid, invalid)``. Invalid rows keep their raw JSON."""
    valid, invalid = route_errors(
        materialize(_parse_for_routing(parsed), "papers"), "transform"
    )
    return valid.drop(*SUBTREES), invalid.select(*parsed.columns, "stage", "reason")


def _parse_for_routing(parsed: DataFrame) -> DataFrame:
    json_if_invalid = {
        name: F.when(F.isnotnull("reason"), F.col(name)) for name in SUBTREES
    }
    return parse_papers(parsed).withColumns(json_if_invalid)


@failing_as(TransformationError)
@temporary_scratch()
def transform(
    parsed: str | DataFrame,
    stages: Stages,
    schema: StructType = AUTHOR_SCHEMA,
    strict: bool = False,
    output_stage: str = TRANSFORMED,
) -> DataFrame:
    """Write the author rows of valid papers to the transformed stage, and return them.

    ``parsed`` is the path of a Parquet or CSV stage, or a DataFrame of stored rows. Each paper is
    parsed once: a single write stores the authors and routes invalid papers to quarantine.
    With ``strict``, invalid papers raise ``TransformationError`` and no stage is written.
    """
    if not isinstance(parsed, DataFrame):
        parsed = open_stage(stages.spark, parsed, PARSED, PARSED_PAPER_SCHEMA)
    is_valid = F.isnull("reason")
    papers = _parse_for_routing(parsed).withColumns(
        {
            "outcome": F.when(is_valid, ACCEPTED).otherwise(INVALID_PAPERS_STAGE),
            **{
                name: F.when(is_valid, F.col(name)) for name in ("authors", "full_text")
            },
        }
    )
    routes = Routes(
        explode_authors(papers, outer=True), schema.names, stages.path(output_stage)
    )
    invalid = routes.aside(INVALID_PAPERS_STAGE).withColumn("stage", F.lit("transform"))
    invalid = invalid.select(*parsed.columns, "stage", "reason")

    def write_authors() -> DataFrame:
        authors = stages.adopt(output_stage, routes)
        totals = count_emails(authors).select("author_rows", "email_pairs").first()
        stages.report("transform", **totals.asDict())
        return authors

    return run_with_quarantine(
        write_authors,
        invalid,
        stages.path(INVALID_PAPERS_STAGE),
        "meta_filename",
        strict,
    )


def load_papers(
    spark: SparkSession,
    source: Paths | DataFrame,
    target: Target = SessionViews(),
    work_dir: str | None = None,
    strict: bool = False,
    stage_format: str = "parquet",
) -> str:
    """Extract, transform and load zipped papers, and return the author table's name.

    Args:
        source: ZIP files, directories of ZIP files, or a DataFrame of archives.
        target: Where the table is overwritten. An empty load leaves the existing table unchanged.
        work_dir: Directory for stages, quarantined rows and reports. Each set of archives gets a
            subdirectory keyed by its content fingerprint, so rerunning an interrupted load resumes
            after its last completed stage.
        strict: If true, raise on a rejected archive or invalid paper without loading anything.
        stage_format: ``"parquet"`` or ``"csv"``.
    """
    archives = source if isinstance(source, DataFrame) else scan_archives(spark, source)
    stages = Stages.under(spark, work_dir, STEM, stage_format).of_documents()
    if work_dir:
        stages = stages.within(f"load-{fingerprint(archives, stage_format)}")

    if not stages.is_finished(PARSED, QUARANTINE, SKIPPED_MEMBERS):
        extract(archives, stages)
    if strict:
        fail_on_rejects(read_parquet(spark, stages.path(QUARANTINE)), "archive_path")
    if not stages.is_finished(TRANSFORMED, INVALID_PAPERS_STAGE):
        transform(
            stages.read(PARSED, EXTRACTED_PAPER_SCHEMA), stages, EXTRACTED_AUTHOR_SCHEMA
        )
    if strict:
        fail_on_rejects(
            read_parquet(spark, stages.path(INVALID_PAPERS_STAGE)), "meta_filename"
        )

    authors = stages.read(TRANSFORMED, EXTRACTED_AUTHOR_SCHEMA)
    stages.report("load", tables=[load_table(authors, AUTHOR_TABLE, target)])
    return AUTHOR_TABLE


def read_all_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the author rows of every valid paper, including duplicates and revisions."""
    valid = filter_valid_rows(parse_papers(read_parsed_papers(spark, data_dir)))
    return explode_authors(valid).select(AUTHOR_SCHEMA.names)


def papers_transform(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    parsed_stage: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Explode the parsed papers, or a stored ``parsed_stage``, into one row per author."""
    parsed = parsed_stage or read_parsed_papers(spark, data_dir)
    return transform(parsed, Stages.under(spark, out_dir, STEM), strict=strict)


def papers_load_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load all paper archives into the author table, and return it."""
    target = Folder(f"{Stages.under(spark, out_dir, STEM).root}/tables")
    archives = read_documents(spark, data_dir, "paper_archives")
    table_name = load_papers(spark, archives, target, out_dir, strict)
    return target.read_or_empty(spark, table_name, EXTRACTED_AUTHOR_SCHEMA)


def papers_csv_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: Target | None = None,
) -> DataFrame:
    """Export the author table as CSV, load the files into a table, and return the rows read back.

    Empty strings are exported as null, since most CSV readers cannot distinguish the two.
    """
    string_columns = {
        field.name: null_if_empty(field.name)
        for field in AUTHOR_SCHEMA
        if field.dataType == STRING
    }
    stages = Stages.under(spark, out_dir, STEM, "csv").within("export").of_documents()
    with temporary_scratch():
        authors = read_all_authors(spark, data_dir).withColumns(string_columns)
        exported = stages.write(
            TRANSFORMED, materialize(authors, "authors", has_wide_rows=True)
        )
    load_result = load_table(
        exported, AUTHOR_TABLE, target or Folder(f"{stages.root}/tables")
    )
    stages.report("load", tables=[load_result])
    return exported


def paper_email_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paper-email pairs, an upper bound on the coverage of email-based country mapping."""
    return count_emails(read_all_authors(spark, data_dir))
