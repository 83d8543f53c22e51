"""Linking papers to countries by text mentions and author email domains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.text import email_domain, words
from sluice.operators.cleaning import dedupe_first
from sluice.operators.joins import lookup, union_all
from sluice.operators.phrases import find_phrases, phrase_dictionary

PAPER_KEY = ("paper_id",)


def count_country_mentions(
    papers: DataFrame, countries: DataFrame, id_cols: Sequence[str] = PAPER_KEY
) -> DataFrame:
    """Count mentions per paper, country and ``found_in`` field (title or full text)."""
    names = countries.selectExpr(
        "country_code",
        "explode(array_append(nvl(other_names, array()), country_name)) AS name",
    )
    texts = papers.selectExpr(
        *id_cols, "stack(2, 'title', title, 'full_text', full_text) AS (found_in, text)"
    )
    dictionary = phrase_dictionary(names, "name", ["country_code"])
    matches = find_phrases(texts, [*id_cols, "found_in"], "text", dictionary)
    return matches.groupBy(*id_cols, "country_code", "found_in").agg(
        F.count("*").alias("mentions")
    )


def country_mentions(
    papers: DataFrame, countries: DataFrame, id_cols: Sequence[str] = PAPER_KEY
) -> DataFrame:
    """Return the countries mentioned in each paper's title or, if none, in its full text."""
    in_title = F.col("found_in") == "title"
    is_preferred_field = in_title == F.bool_or(in_title).over(
        Window.partitionBy(*id_cols)
    )
    mentions = count_country_mentions(papers, countries, id_cols)
    return (
        mentions.withColumn("_counts", is_preferred_field)
        .filter("_counts")
        .drop("_counts")
    )


def email_country(
    authors: DataFrame, countries: DataFrame, id_cols: Sequence[str] = PAPER_KEY
) -> DataFrame:
    """Map each non-null author email to its domain and, by longest suffix match, its country."""
    suffixes = (
        countries.select("country_code", F.explode("email_suffixes").alias("suffix"))
        .filter("suffix != ''")
        .groupBy(F.lower("suffix").alias("suffix"))
        .agg(F.min("country_code").alias("country_code"))
    )
    author_key = [*id_cols, "author_pos"]
    domains = authors.filter(F.isnotnull("author_email")).select(
        *author_key, "author_email", email_domain("author_email").alias("email_domain")
    )
    candidates = domains.selectExpr(
        "*",
        "explode_outer(sequence(1, regexp_count(email_domain, '[.]') + 1)) AS labels",
    ).withColumn("suffix", F.expr("substring_index(email_domain, '.', -labels)"))
    longest_match_first = [F.isnull("country_code"), F.desc("labels")]
    best = dedupe_first(
        lookup(candidates, suffixes, ["suffix"]), author_key, longest_match_first
    )
    return best.select(*domains.columns, "country_code")


def link_countries(
    papers: DataFrame,
    authors: DataFrame,
    countries: DataFrame,
    id_cols: Sequence[str] = PAPER_KEY,
) -> DataFrame:
    """Return one row per paper and country linked by a mention or an author's email domain."""
    by_email = email_country(authors, countries, id_cols).filter(
        F.isnotnull("country_code")
    )
    links = union_all([country_mentions(papers, countries, id_cols), by_email])
    return links.groupBy(*id_cols, "country_code").agg(
        F.max("found_in").alias("mentioned_in"),
        F.count("author_pos").alias("email_authors"),
    )


def research_by_country(
    links: DataFrame, papers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute each country's paper counts, share of all ``papers`` (linked or not) and rank."""
    aggs = {
        "papers": F.count("*"),
        "papers_mentioning": F.count("mentioned_in"),
        "papers_authored": F.count_if(F.col("email_authors") > 0),
    }
    counts = links.groupBy("country_code").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    summary = lookup(
        countries.select("country_code", "country_name"), counts, ["country_code"]
    )
    total_papers = papers.agg(F.count("*")).scalar()
    return summary.fillna(0, list(aggs)).withColumns(
        {
            "share": F.try_divide("papers", total_papers),
            "country_rank": F.rank().over(Window.orderBy(F.desc("papers"))),
        }
    )


def characteristic_words(
    papers: DataFrame,
    links: DataFrame,
    countries: DataFrame,
    top_n: int,
    min_papers: int,
) -> DataFrame:
    """Return each country's ``top_n`` words, ranked by its share of the word's document frequency.

    A word must appear in at least ``min_papers`` of the country's papers and in none of its names.
    Counts are pre-aggregated before each shuffle, so common words and large countries do not
    become hot keys.
    """
    vocabulary = papers.select(
        "paper_id", _distinct_words("title", "full_text").alias("words")
    )
    paper_countries = links.groupBy("paper_id").agg(
        F.collect_set("country_code").alias("codes")
    )
    # A null country code holds the total across all papers.
    counts = (
        vocabulary.join(paper_countries, "paper_id", "left")
        .selectExpr(
            "words", "explode(array_append(nvl(codes, array()), NULL)) AS country_code"
        )
        .select("country_code", F.explode("words").alias("word"))
        .groupBy("country_code", "word")
        .agg(F.count("*").alias("papers"))
        .filter(F.col("papers") >= min_papers)
        .withColumn("all_papers", F.max("papers").over(Window.partitionBy("word")))
        .filter(F.isnotnull("country_code"))
    )
    name_word = F.explode(_distinct_words("country_name", "other_names")).alias("word")
    filtered = counts.join(
        countries.select("country_code", name_word), ["country_code", "word"], "anti"
    )
    share = F.expr("papers / all_papers")
    by_share = Window.partitionBy("country_code").orderBy(
        share.desc(), F.desc("papers"), "word"
    )
    ranked = filtered.withColumns(
        {"word_rank": F.row_number().over(by_share), "share": share}
    )
    return ranked.filter(F.col("word_rank") <= top_n).select(
        "country_code", "word_rank", "word", "papers", "all_papers", "share"
    )


def _distinct_words(*columns: str) -> Column:
    return F.array_distinct(
        F.transform(F.array_distinct(words(F.concat_ws(" ", *columns))), F.lower)
    )
