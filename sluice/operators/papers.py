"""Parse a paper's JSON fields into its title, text, authors and bibliography."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import json
from sluice.functions.columns import evaluate_once, first_matching_label, struct_of
from sluice.functions.json import (
    json_scalar,
    json_string,
    json_type,
    parse_json_columns,
)
from sluice.functions.text import null_if_empty, strip

_METADATA_SCHEMA = "struct<title: variant, authors: array<struct<{}>>>"
_AUTHOR_FIELDS = "first: variant, last: variant, email: variant"
_AFFILIATED_AUTHOR_FIELDS = (
    f"{_AUTHOR_FIELDS}, affiliation: struct<institution: variant>"
)
_SECTIONS_SCHEMA = "array<struct<text: variant>>"
_SECTIONS_WITH_CITATIONS_SCHEMA = (
    "array<struct<text: variant, cite_spans: array<struct<ref_id: variant>>>>"
)
_BIBLIOGRAPHY_SCHEMA = (
    "map<string, struct<title: string, venue: string, year: variant,"
    " other_ids: struct<DOI: array<string>>>>"
)


def parse_papers(
    df: DataFrame, citations: bool = False, institutions: bool = False
) -> DataFrame:
    """Add ``title``, ``full_text``, ``authors`` and a reject ``reason`` for invalid papers.

    A valid paper has a title key, at least one author, and text in every section. Values are not
    trimmed or normalised. With ``citations``, ``cited`` lists the target of each in-text citation.
    With ``institutions``, each author includes a trimmed, lowercased ``institution``.
    """
    papers = parse_json_columns(
        df.selectExpr("*", "metadata AS _front", "body_text AS _sections"),
        _front=_METADATA_SCHEMA.format(
            _AFFILIATED_AUTHOR_FIELDS if institutions else _AUTHOR_FIELDS
        ),
        _sections=_SECTIONS_WITH_CITATIONS_SCHEMA if citations else _SECTIONS_SCHEMA,
    )
    papers = evaluate_once(papers, _texts=F.transform("_sections.text", json_string))
    title = F.col("_front.title")
    authors = F.col("_front.authors")
    reason = first_matching_label(
        {
            "bad_metadata": F.isnull("_front"),
            "no_title": title.isNull() | ~json_type(title).isin(json.STRING, json.NULL),
            "no_authors": authors.isNull() | (F.size(authors) == 0),
            "bad_author": F.exists(authors, F.isnull),
            "bad_body_text": F.isnull("_sections"),
            "section_without_text": F.exists("_texts", F.isnull),
        }
    )
    derived_cols = {
        "title": json_string(title),
        "full_text": F.array_join("_texts", " "),
        "authors": F.transform(
            authors, _parse_affiliated_author if institutions else _author
        ),
        "reason": reason,
    }
    if citations:
        spans = F.flatten(F.array_compact("_sections.cite_spans"))
        derived_cols["cited"] = F.array_compact(
            F.transform(spans["ref_id"], json_string)
        )
    return papers.withColumns(derived_cols).drop("_front", "_sections", "_texts")


def _author(author: Column) -> Column:
    return struct_of(
        author_name=F.concat_ws(
            " ", json_string(author["first"]), json_string(author["last"])
        ),
        author_email=null_if_empty(json_string(author["email"])),
    )


def _parse_affiliated_author(author: Column) -> Column:
    institution = strip(json_string(author["affiliation"]["institution"]))
    return _author(author).withField("institution", null_if_empty(F.lower(institution)))


def explode_authors(papers: DataFrame, outer: bool = False) -> DataFrame:
    """Return one row per author, with 1-based ``author_pos``, ``author_name`` and ``author_email``.

    With ``outer``, a paper without authors produces one row with null author columns.
    """
    other_cols = papers.drop("authors").columns
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = papers.select(
        *other_cols, explode("authors").alias("_offset", "_author")
    )
    return exploded.selectExpr(*other_cols, "_offset + 1 AS author_pos", "_author.*")


def count_emails(authors: DataFrame) -> DataFrame:
    """Return one row of totals: author rows, paper-email pairs, papers, and distinct emails."""
    has_email = F.isnotnull("author_email")
    return authors.agg(
        F.count("*").alias("author_rows"),
        F.count_if(has_email).alias("email_pairs"),
        F.count_distinct("paper_id").alias("papers"),
        F.count_distinct(F.when(has_email, F.col("paper_id"))).alias(
            "papers_with_email"
        ),
        F.count_distinct("author_email").alias("distinct_emails"),
    )


def emails_per_paper(papers: DataFrame) -> DataFrame:
    """Return each paper's raw emails in author order, dropping papers without any."""
    paper_emails = papers.select(
        "paper_id", F.array_compact("authors.author_email").alias("emails")
    )
    return paper_emails.withColumn("n_emails", F.size("emails")).filter("n_emails > 0")


def parse_bibliography(papers: DataFrame) -> DataFrame:
    """Replace the JSON ``bib_entries`` with a parsed ``bibliography``, skipping non-object entries."""

    def parse_entry(item: Column) -> Column:
        entry = item["value"]
        year = json_scalar(entry["year"])
        return struct_of(
            ref_id=item["key"],
            entry=struct_of(
                cited_title=entry["title"],
                venue=entry["venue"],
                cited_year=F.when(year.rlike(r"^[0-9]{4}\z"), year.cast("int")),
                doi=F.lower(F.get(entry["other_ids"]["DOI"], 0)),
            ),
        )

    entries = F.filter(
        F.map_entries("bib_entries"), lambda item: item["value"].isNotNull()
    )
    parsed = parse_json_columns(papers, bib_entries=_BIBLIOGRAPHY_SCHEMA)
    return parsed.withColumn("bibliography", F.transform(entries, parse_entry)).drop(
        "bib_entries"
    )


def count_citations(papers: DataFrame) -> DataFrame:
    """Return one row per paper and ``bibliography`` entry, with its count in ``cited``."""
    spans = F.transform(
        "cited", lambda ref_id: struct_of(ref_id=ref_id, entry=F.lit(None))
    )
    exploded = papers.select("paper_id", F.inline(F.concat("bibliography", spans)))
    entries = exploded.groupBy("paper_id", "ref_id").agg(
        F.max("entry").alias("entry"), F.count_if(F.isnull("entry")).alias("citations")
    )
    return entries.filter(F.isnotnull("entry")).select(
        "paper_id", "ref_id", "entry.*", "citations"
    )
