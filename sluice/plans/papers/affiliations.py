"""An institution-to-country lookup table, used as a fallback when an email gives no country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import first_matching_label, alias_columns
from sluice.operators.countries import email_country
from sluice.operators.joins import lookup
from sluice.operators.papers import explode_authors, parse_papers
from sluice.plans.papers.extraction import STEM
from sluice.plans.papers.loading import read_parsed_papers
from sluice.plans.papers.releases import get_latest_versions
from sluice.sources.tables import read_table
from sluice.storage.scratch import materialize
from sluice.storage.stages import Stages
from sluice.storage.targets import Folder, Target

INSTITUTION_TABLE = f"{STEM}__institutions"
AUTHOR_COUNTRY_TABLE = f"{STEM}__author_countries"

_AUTHOR_KEY = ["paper_id", "author_pos"]


def build_institution_directory(authors: DataFrame) -> DataFrame:
    """Return one row per ``institution`` with its ``home`` country and its count of ``papers``.

    ``home`` is the strict majority of the non-null ``email_country`` values, or null if none exists.
    Counts are partially aggregated before the shuffle, so large institutions do not cause skew.
    """
    affiliated = authors.filter(F.isnotnull("institution"))
    country_counts = (
        affiliated.dropna(subset="email_country")
        .groupBy("institution", "email_country")
        .count()
    )
    majority_country = F.when(
        2 * F.max("count") > F.sum("count"), F.max_by("email_country", "count")
    )
    home_countries = country_counts.groupBy("institution").agg(
        majority_country.alias("home")
    )
    paper_counts = affiliated.groupBy("institution").agg(
        F.count_distinct("paper_id").alias("papers")
    )
    return home_countries.join(paper_counts, "institution", "right")


def resolve_author_countries(authors: DataFrame, institutions: DataFrame) -> DataFrame:
    """Resolve each author's country by email, falling back to their institution's home country."""
    source_conditions = {
        "email": F.isnotnull("email_country"),
        "affiliation": F.isnotnull("home"),
    }
    return lookup(
        authors, institutions.filter(F.isnotnull("home")), ["institution"]
    ).select(
        *_AUTHOR_KEY,
        "institution",
        *alias_columns(
            country_code=F.coalesce("email_country", "home"),
            placed_by=first_matching_label(source_conditions),
        ),
    )


def paper_affiliation_countries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: Target | None = None,
) -> DataFrame:
    """Overwrite the institution and author country tables, and return the author countries."""
    target = target or Folder(f"{Stages.under(spark, out_dir, STEM).root}/tables")
    papers = parse_papers(read_parsed_papers(spark, data_dir), institutions=True)
    current_authors = explode_authors(
        get_latest_versions(papers).select("paper_id", "authors")
    )
    current_authors = materialize(
        current_authors.drop("author_name"), "current-authors"
    )
    email_countries = email_country(
        current_authors, read_table(spark, data_dir, "countries")
    )
    email_countries = email_countries.selectExpr(
        *_AUTHOR_KEY, "country_code AS email_country"
    )
    authors = materialize(
        current_authors.drop("author_email").join(email_countries, _AUTHOR_KEY, "left"),
        "authors",
    )

    target.replace(INSTITUTION_TABLE, build_institution_directory(authors))
    institutions = target.read(spark, INSTITUTION_TABLE)
    target.replace(
        AUTHOR_COUNTRY_TABLE, resolve_author_countries(authors, institutions)
    )
    return target.read(spark, AUTHOR_COUNTRY_TABLE)
