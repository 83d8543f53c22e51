"""Extract companies, tickers and IPO dates from articles and stored API responses."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.columns import (
    concat_matching_labels,
    first_matching_label,
    struct_of,
)
from sluice.functions.dates import normalize_iso_date
from sluice.functions.json import json_string, parse_json_columns
from sluice.functions.text import null_if_empty, render_template, strip
from sluice.functions.xml import with_leading_text, with_rdf_nodes
from sluice.operators.cleaning import dedupe_first
from sluice.operators.joins import lookup
from sluice.operators.phrases import find_phrases, phrase_dictionary

HTTP_OK = 200
ENTITY_KEY = ("entity_type", "org_perm_id")

# Output line template for a company, and the placeholder for a missing ticker or IPO date.
COMPANY_LINE = "{org_perm_id},'{org_name}',{ticker_symbol},{ipo_date}"
UNKNOWN = "NULL"

# Required elements of a company node, keyed by the label used in error messages.
REQUIRED_ELEMENTS = {"Name": "name", "PermID": "permid", "IsPublic": "ispublic"}
MISSING_ELEMENTS = "Missing required elements: {labels}"


@dataclass(frozen=True)
class TaggerVocabulary:
    """The namespaces and the company type that a tagging service uses in its RDF/XML.

    ``prefix`` is the expected namespace prefix for predicates. Responses that use another prefix
    parse to the same result, but more slowly.
    """

    rdf: str = "http://rdf.example/syntax-ns#"
    predicates: str = "http://tagger.example/pred/"
    company_type: str = "http://tagger.example/type/er/Company"
    prefix: str = "c"


def extract_article_body(articles: DataFrame) -> DataFrame:
    """Add ``body``, the trimmed leading text of ``Body``, and a reject ``reason`` if it is missing."""
    body = F.col("body")
    return with_leading_text(articles, "xml", "Body", "body").withColumns(
        {
            "body": strip(body),
            "reason": first_matching_label(
                {"bad_xml": body.isNull(), "no_body": body == ""}
            ),
        }
    )


def parse_rdf_companies(
    responses: DataFrame, vocabulary: TaggerVocabulary = TaggerVocabulary()
) -> DataFrame:
    """Parse each successful response into ``companies``, or a reject ``reason`` and ``detail``.

    A response is rejected if any of its companies is incomplete. Companies are not deduplicated.
    """
    elements = [*REQUIRED_ELEMENTS.values(), "ticker"]
    parsed = with_rdf_nodes(
        responses.filter(F.col("status_code") == HTTP_OK),
        "rdf",
        namespaces={"rdf": vocabulary.rdf, vocabulary.prefix: vocabulary.predicates},
        type_uri=vocabulary.company_type,
        fields={name: f"{vocabulary.prefix}:{name}" for name in elements},
        name="_nodes",
    )
    detail = missing_fields_message(F.col("_nodes"))
    reason = first_matching_label(
        {"bad_response": F.isnull("_nodes"), "missing_elements": detail.isNotNull()}
    )
    companies = F.when(reason.isNull(), F.transform("_nodes", _company))
    return parsed.withColumns(
        {"companies": companies, "reason": reason, "detail": detail}
    ).drop("_nodes", "status_code")


def missing_fields_message(nodes: Column) -> Column:
    """Return a message listing the first incomplete node's missing fields, or null if none."""

    def missing_labels(node: Column) -> Column:
        values = {
            label: null_if_empty(node[name])
            for label, name in REQUIRED_ELEMENTS.items()
        }
        is_missing = {label: value.isNull() for label, value in values.items()}
        return concat_matching_labels(is_missing)

    missing_per_node = F.array_remove(F.transform(nodes, missing_labels), "")
    return render_template(MISSING_ELEMENTS, labels=F.get(missing_per_node, 0))


def _company(node: Column, offset: Column) -> Column:
    return struct_of(
        org_perm_id=node["permid"],
        entity_pos=offset + 1,
        org_name=node["name"],
        ticker_symbol=null_if_empty(node["ticker"]),
        is_public=node["ispublic"].rlike(r"(?i)^true\z"),
    )


def latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per article. Apply after parsing to avoid shuffling raw XML."""
    return dedupe_first(
        responses, ["article_id"], [F.desc("fetched_at"), F.desc("response_id")]
    )


def alias_dictionary(aliases: DataFrame, entity_type: str | None = None) -> DataFrame:
    """Build the phrase dictionary for entities with an id, optionally filtered by type."""
    if entity_type is not None:
        aliases = aliases.filter(F.col("entity_type") == entity_type)
    return phrase_dictionary(
        aliases.filter(F.isnotnull("org_perm_id")), "alias", ENTITY_KEY
    )


def with_owner_count(dictionary: DataFrame) -> DataFrame:
    """Add ``owners`` to an ``alias_dictionary``: the number of entities per type and phrase."""
    keys = ["entity_type", "phrase"]
    return lookup(
        dictionary, dictionary.groupBy(keys).agg(F.count("*").alias("owners")), keys
    )


def tag_entities(
    bodies: DataFrame, aliases: DataFrame, entity_type: str | None = None
) -> DataFrame:
    """Match aliases in each body and return each entity's mention count and first position."""
    dictionary = alias_dictionary(aliases, entity_type)
    matches = find_phrases(
        bodies, ["article_id"], "body", dictionary, kinds=["entity_type"]
    )
    return matches.groupBy("article_id", *ENTITY_KEY).agg(
        F.count("*").alias("mentions"), F.min("start").alias("first_word")
    )


def company_profiles(aliases: DataFrame) -> DataFrame:
    """Deduplicate possibly conflicting alias rows to one name, ticker and public flag per company."""
    attributes = ["org_name", "ticker_symbol", "is_public"]
    companies = aliases.filter("entity_type = 'company'").select(
        "org_perm_id", *attributes
    )
    return dedupe_first(
        companies, ["org_perm_id"], [F.asc_nulls_last(name) for name in attributes]
    )


def parse_successful_lookups(lookups: DataFrame) -> DataFrame:
    """Return the successful lookups with their parsed ``ipo_date``, which is null if missing."""
    successful = lookups.filter(F.col("status_code") == HTTP_OK)
    parsed = parse_json_columns(successful, payload="struct<hasIPODate: variant>")
    raw_dates = parsed.withColumn("ipo_date", json_string("payload.hasIPODate")).drop(
        "payload"
    )
    return raw_dates.withColumn("ipo_date", normalize_iso_date("ipo_date"))


def ipo_dates(lookups: DataFrame) -> DataFrame:
    """Return the ``ipo_date`` from each company's latest successful lookup, or null if missing."""
    latest_first = [F.desc("fetched_at"), F.desc("lookup_id")]
    latest = dedupe_first(
        parse_successful_lookups(lookups), ["org_perm_id"], latest_first
    )
    return latest.select("org_perm_id", "lookup_id", "ipo_date")


def enrich_ipo_date(entities: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the ``ipo_date`` of public companies from ``ipo_dates``, preserving the row count."""
    joined = lookup(entities, dates.select("org_perm_id", "ipo_date"), ["org_perm_id"])
    return joined.selectExpr(
        *entities.columns, "if(is_public, ipo_date, NULL) AS ipo_date"
    )


def sort_entities(df: DataFrame) -> DataFrame:
    """Explode ``companies`` and assign ``line_no``, ordered by id as a string, then by position."""
    other_cols = df.drop("companies").columns
    exploded = df.select(
        *other_cols,
        F.posexplode(F.sort_array("companies")).alias("_offset", "_company"),
    )
    return exploded.selectExpr(
        *other_cols, "_offset + 1 AS line_no", "_company.*"
    ).drop("entity_pos")


def format_company_lines(entities: DataFrame) -> DataFrame:
    """Add a formatted ``line`` per company. Values are not escaped, so keep the typed columns too."""
    placeholder = F.lit(UNKNOWN)
    line = render_template(
        COMPANY_LINE,
        org_name=F.coalesce("org_name", F.lit("")),
        ticker_symbol=F.coalesce(null_if_empty("ticker_symbol"), placeholder),
        ipo_date=F.coalesce(null_if_empty("ipo_date"), placeholder),
    )
    return entities.withColumn("line", line)
