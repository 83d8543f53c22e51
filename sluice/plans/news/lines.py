"""Export one line per company per article, with the company's id, name, ticker and IPO date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators import entities
from sluice.operators.entities import TaggerVocabulary
from sluice.operators.joins import lookup
from sluice.plans.news.tagging import (
    STEM,
    validate_articles,
    parse_articles,
    read_articles,
    read_responses,
    rejected_articles,
)
from sluice.schemas import COMPANY_SCHEMA
from sluice.sources.tables import read_table
from sluice.storage.quarantine import QUARANTINE, run_with_quarantine, route_errors
from sluice.storage.scratch import materialize, temporary_scratch
from sluice.storage.stages import Stages
from sluice.storage.targets import write_lines

COMPANIES = "companies"
LINES = "lines"


@temporary_scratch()
def company_lines(
    articles: DataFrame,
    responses: DataFrame,
    lookups: DataFrame,
    out_dir: str | None = None,
    strict: bool = False,
    vocabulary: TaggerVocabulary = TaggerVocabulary(),
) -> DataFrame:
    """List the companies the tagging service found in each article, sorted lexicographically by id.

    Writes the text lines, the corresponding typed rows and the rejected articles to ``out_dir``.
    With ``strict``, a rejected article raises its stage's error and no lines are written.
    """
    validated = materialize(
        validate_articles(articles, responses, vocabulary), "judged-articles"
    )
    companies = entities.sort_entities(validated.select("article_id", "companies"))
    stages = Stages.under(articles.sparkSession, out_dir, STEM)
    return _publish(
        companies, rejected_articles(validated, articles), lookups, stages, strict
    )


@temporary_scratch()
def company_lines_by_alias(
    articles: DataFrame,
    aliases: DataFrame,
    lookups: DataFrame,
    out_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Like ``company_lines``, but tag companies with an alias dictionary instead of the service."""
    bodies, rejects = route_errors(
        materialize(parse_articles(articles), "bodies"), "body"
    )
    line_no = F.row_number().over(
        Window.partitionBy("article_id").orderBy("org_perm_id")
    )
    tags = entities.tag_entities(bodies, aliases, "company").withColumn(
        "line_no", line_no
    )
    companies = lookup(tags, entities.company_profiles(aliases), ["org_perm_id"])
    stages = Stages.under(articles.sparkSession, out_dir, f"{STEM}_by_alias")
    return _publish(companies, rejects.drop("body").distinct(), lookups, stages, strict)


def _publish(
    companies: DataFrame,
    rejects: DataFrame,
    lookups: DataFrame,
    stages: Stages,
    strict: bool,
) -> DataFrame:
    sort_columns = ["article_id", "line_no"]
    ipo_dates = entities.ipo_dates(lookups)
    enriched = entities.enrich_ipo_date(
        companies.select(*sort_columns, *COMPANY_SCHEMA.names), ipo_dates
    )

    def write_outputs() -> DataFrame:
        lines = stages.write(COMPANIES, entities.format_company_lines(enriched))
        write_lines(lines, "line", sort_columns, stages.path(LINES))
        return lines

    return run_with_quarantine(
        write_outputs, rejects, stages.path(QUARANTINE), "article_id", strict
    )


def article_company_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write and return the company lines of every article, using stored service responses."""
    articles = read_articles(spark, data_dir)
    responses = read_responses(spark, data_dir)
    lookups = read_table(spark, data_dir, "company_lookups")
    return company_lines(articles, responses, lookups, out_dir, strict)


def article_company_lines_by_alias(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write and return the company lines of every article, using the alias dictionary."""
    aliases = read_table(spark, data_dir, "entity_aliases")
    lookups = read_table(spark, data_dir, "company_lookups")
    return company_lines_by_alias(
        read_articles(spark, data_dir), aliases, lookups, out_dir, strict
    )
