"""Research activity by country, as a proxy for research funding."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.dates import format_date, utc_date
from sluice.operators import countries as operators
from sluice.operators.graph import pair_counts, with_jaccard
from sluice.operators.joins import lookup
from sluice.operators.papers import explode_authors
from sluice.plans.papers.extraction import STEM
from sluice.plans.papers.releases import read_current_papers
from sluice.schemas import LINEAGE_SCHEMA
from sluice.sources.tables import read_table
from sluice.storage.scratch import materialize
from sluice.storage.stages import Stages

_CONTENT_COLUMNS = ("paper_id", "title", "full_text", "authors")


def _build_country_links(papers: DataFrame, countries: DataFrame) -> DataFrame:
    return operators.link_countries(papers, explode_authors(papers), countries)


def _materialize_current_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        read_current_papers(spark, data_dir).select(*_CONTENT_COLUMNS), "current-papers"
    )


def paper_country_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries mentioned in each paper's title, falling back to its full text."""
    countries = read_table(spark, data_dir, "countries")
    return operators.country_mentions(read_current_papers(spark, data_dir), countries)


def author_email_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the email domain of each current author to a country."""
    authors = explode_authors(read_current_papers(spark, data_dir))
    return operators.email_country(authors, read_table(spark, data_dir, "countries"))


def paper_country_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated current papers and their country links, and return the links.

    The links are globally sorted by country, so a lookup reads only that country's files
    while a skewed country (e.g. a third of the papers) is still written by many tasks.
    """
    stages = Stages.under(spark, out_dir, STEM)
    countries = read_table(spark, data_dir, "countries")
    papers = read_current_papers(spark, data_dir).select(
        *_CONTENT_COLUMNS, *LINEAGE_SCHEMA.names
    )
    links = _build_country_links(stages.write("current", papers), countries)
    enriched_links = lookup(links, countries, ["country_code"]).select(
        "paper_id", "country_code", "country_name", "mentioned_in", "email_authors"
    )
    return stages.write("countries", enriched_links.orderBy("country_code", "paper_id"))


def research_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's share of all current papers."""
    papers = _materialize_current_papers(spark, data_dir)
    countries = read_table(spark, data_dir, "countries")
    return operators.research_by_country(
        _build_country_links(papers, countries), papers, countries
    )


def research_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's share of papers by month of first release."""
    papers = _materialize_current_papers(spark, data_dir)
    countries = read_table(spark, data_dir, "countries")
    first_month = format_date(utc_date(F.min("meta_ingested_at")), "yyyy-MM").alias(
        "first_month"
    )
    release_months = (
        read_table(spark, data_dir, "parsed_papers")
        .groupBy("paper_id")
        .agg(first_month)
    )

    totals = (
        release_months.join(papers, "paper_id", "left_semi")
        .groupBy("first_month")
        .count()
    )
    # The collected list stays small because it has only one element per month.
    months = totals.agg(F.collect_list(F.struct("first_month", "count"))).scalar()
    country_months = countries.withColumn("months", months).select(
        "country_code", F.inline("months")
    )

    group_keys = ["country_code", "first_month"]
    dated_links = _build_country_links(papers, countries).join(
        release_months, "paper_id"
    )
    paper_counts = dated_links.groupBy(*group_keys).agg(F.count("*").alias("papers"))
    cumulative_window = Window.partitionBy("country_code").orderBy("first_month")
    return (
        lookup(country_months, paper_counts, group_keys)
        .fillna(0, "papers")
        .select(
            *group_keys,
            "papers",
            F.expr("papers / count AS share"),
            F.sum("papers").over(cumulative_window).alias("cumulative_papers"),
        )
    )


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the co-authored papers for each pair of countries."""
    papers = author_email_countries(spark, data_dir).groupBy("paper_id")
    counts = pair_counts(
        papers.agg(F.collect_set("country_code").alias("countries")), "countries"
    )
    return with_jaccard(counts).selectExpr(
        "a AS country_a", "b AS country_b", "together AS papers", "jaccard"
    )


def country_top_institutions(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank each country's top institutions, identified by email domain, by paper count."""
    authors = author_email_countries(spark, data_dir).filter(
        F.isnotnull("country_code")
    )
    institutions = (
        authors.groupBy("paper_id", "country_code", "email_domain")
        .count()
        .groupBy("country_code", "email_domain")
        .agg(F.count("*").alias("papers"), F.sum("count").alias("author_rows"))
    )
    # Spark applies the top-N limit within each partition before shuffling by country.
    rank_window = Window.partitionBy("country_code").orderBy(
        F.desc("papers"), "email_domain"
    )
    ranked = institutions.withColumn(
        "institution_rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("institution_rank") <= top).select(
        "country_code", "institution_rank", "email_domain", "papers", "author_rows"
    )


def unmapped_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmapped email domains and how many papers would gain a country if each were mapped."""
    has_country = F.bool_or(F.isnotnull("country_code")).over(
        Window.partitionBy("paper_id")
    )
    return (
        author_email_countries(spark, data_dir)
        .withColumn("is_placed", has_country)
        .filter("country_code IS NULL AND email_domain IS NOT NULL")
        .dropDuplicates(["paper_id", "email_domain"])
        .groupBy("email_domain")
        .agg(
            F.count("*").alias("papers"),
            F.count_if(~F.col("is_placed")).alias("unplaced_papers"),
        )
    )


def country_research_terms(
    spark: SparkSession, data_dir: str, top: int = 20, min_papers: int = 5
) -> DataFrame:
    """List the words that are most characteristic of each country's papers."""
    papers = _materialize_current_papers(spark, data_dir)
    countries = read_table(spark, data_dir, "countries")
    links = _build_country_links(papers, countries)
    return operators.characteristic_words(papers, links, countries, top, min_papers)
