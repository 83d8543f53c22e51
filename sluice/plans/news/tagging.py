"""Read, parse and validate news articles and stored service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import (
    concat_matching_labels,
    first_matching_label,
    alias_columns,
)
from sluice.operators import entities
from sluice.operators.entities import TaggerVocabulary
from sluice.operators.joins import sparse_lookup, union_all
from sluice.schemas import COMPANY_SCHEMA
from sluice.sources.tables import read_documents, read_table
from sluice.storage.quarantine import (
    QUARANTINE,
    fail_on_rejects,
    quarantine,
    route_errors,
    filter_valid_rows,
)
from sluice.storage.scratch import materialize
from sluice.storage.stages import Stages

STEM = "articles"


def parse_articles(articles: DataFrame) -> DataFrame:
    """Parse each article into a ``body`` or a rejection ``reason``.

    The raw XML is retained only for rejects. Duplicates are not removed.
    """
    parsed = entities.extract_article_body(articles)
    return parsed.withColumn("xml", F.expr("if(reason IS NULL, NULL, xml)"))


def parse_responses(
    responses: DataFrame, vocabulary: TaggerVocabulary = TaggerVocabulary()
) -> DataFrame:
    """Parse each successful response into ``companies`` or a rejection ``reason``.

    The raw RDF is retained only for rejects.
    """
    parsed = entities.parse_rdf_companies(responses, vocabulary)
    return parsed.withColumn("rdf", F.expr("if(reason IS NULL, NULL, rdf)"))


def validate_articles(
    articles: DataFrame,
    responses: DataFrame,
    vocabulary: TaggerVocabulary = TaggerVocabulary(),
) -> DataFrame:
    """Return one row per article with its latest response's ``companies`` or a rejection reason.

    Both inputs are parsed before the join, so only ids and company lists are shuffled.
    """
    bodies = entities.extract_article_body(articles).selectExpr(
        "article_id", "received_at", "reason AS body_reason"
    )
    latest_responses = entities.latest_responses(
        entities.parse_rdf_companies(responses, vocabulary)
    )
    has_body = F.isnull("body_reason")
    response_reason = F.when(F.isnull("response_id"), "no_response").otherwise(
        F.col("reason")
    )
    return (
        bodies.dropDuplicates(["article_id"])
        .join(latest_responses, "article_id", "left")
        .select(
            "article_id",
            "received_at",
            *alias_columns(
                companies=F.when(has_body, F.col("companies")),
                stage=first_matching_label(
                    {"body": ~has_body, "entities": response_reason.isNotNull()}
                ),
                reason=F.coalesce("body_reason", response_reason),
                detail=F.when(has_body, F.col("detail")),
            ),
        )
    )


def rejected_articles(validated: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the rows rejected by ``validate_articles``, joined to their XML for quarantine."""
    rejects = validated.filter(F.isnotnull("reason")).select(
        "article_id", "stage", "reason", "detail"
    )
    return sparse_lookup(articles, rejects, ["article_id"], "inner").dropDuplicates(
        ["article_id"]
    )


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the news articles."""
    return read_documents(spark, data_dir, "news_articles")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored tagging service responses."""
    return read_documents(spark, data_dir, "tagger_responses")


def read_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the articles that have a body, including duplicates."""
    return filter_valid_rows(
        entities.extract_article_body(read_articles(spark, data_dir))
    )


def read_validated_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables and apply ``validate_articles``."""
    return validate_articles(
        read_articles(spark, data_dir), read_responses(spark, data_dir)
    )


def read_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid articles, each with its distinct company ids in ``orgs``."""
    return filter_valid_rows(read_validated_articles(spark, data_dir)).select(
        "article_id",
        "received_at",
        F.array_distinct("companies.org_perm_id").alias("orgs"),
    )


def _quarantine_rejects(
    rejects: DataFrame, id_column: str, stages: Stages, strict: bool
) -> None:
    quarantined = quarantine(rejects, stages.path(QUARANTINE))
    if strict:
        fail_on_rejects(quarantined, id_column)


def article_bodies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract the body of every article, and quarantine those without a readable one."""
    parsed = materialize(parse_articles(read_articles(spark, data_dir)), "bodies")
    bodies, rejects = route_errors(parsed, "body")
    stages = Stages.under(spark, out_dir, "bodies")
    _quarantine_rejects(rejects.drop("body").distinct(), "article_id", stages, strict)
    return bodies.select("article_id", "body").distinct()


def tagger_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Extract companies from each article's latest response, and quarantine invalid responses."""
    latest_responses = entities.latest_responses(
        parse_responses(read_responses(spark, data_dir))
    )
    valid_responses, rejects = route_errors(
        materialize(latest_responses, "answers"), "entities"
    )
    stages = Stages.under(spark, out_dir, "answers")
    _quarantine_rejects(rejects.drop("companies"), "response_id", stages, strict)
    return valid_responses.select("*", F.inline("companies")).select(
        "article_id", "entity_pos", *COMPANY_SCHEMA.names, "response_id", "fetched_at"
    )


def article_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the articles whose companies cannot be extracted, with stage and reason."""
    invalid = (
        read_validated_articles(spark, data_dir)
        .filter(F.isnotnull("reason"))
        .drop("companies")
    )
    articles = read_table(spark, data_dir, "news_articles")
    rejects = rejected_articles(materialize(invalid, "rejected-articles"), articles)
    quarantined = quarantine(
        rejects, Stages.under(spark, out_dir, STEM).path(QUARANTINE)
    )
    return quarantined.select("article_id", "stage", "reason", "detail")


def article_entity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag article bodies with companies, persons, topics and social tags from the dictionary."""
    aliases = read_table(spark, data_dir, "entity_aliases")
    return entities.tag_entities(read_bodies(spark, data_dir), aliases)


def company_ipo_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one normalised IPO date per company from the stored company lookups."""
    return entities.ipo_dates(read_table(spark, data_dir, "company_lookups"))


def alias_dictionary_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dictionary entities with no alias, only shared aliases, or conflicting profiles."""
    entity_key = list(entities.ENTITY_KEY)
    aliases = read_table(spark, data_dir, "entity_aliases").filter(
        F.isnotnull("org_perm_id")
    )
    phrases = entities.with_owner_count(entities.alias_dictionary(aliases))
    profiles = aliases.drop("alias").distinct()
    counts = (
        union_all([phrases, profiles])
        .groupBy(entity_key)
        .agg(
            F.count("phrase").alias("aliases"),
            F.count_if(F.col("owners") > 1).alias("shared_aliases"),
            F.count_if(F.isnull("phrase")).alias("profiles"),
        )
    )
    problems = concat_matching_labels(
        {
            "no_alias": F.expr("aliases = 0"),
            "only_shared_aliases": F.expr("aliases > 0 AND shared_aliases = aliases"),
            "conflicting_profiles": F.expr("profiles > 1"),
        }
    )
    return counts.withColumn("problems", problems).filter("problems != ''")
