"""Master table of all known companies, reconciled with the securities table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import entities
from sluice.operators.cleaning import dedupe_first
from sluice.operators.joins import lookup, union_all
from sluice.plans.news.tagging import read_responses
from sluice.schemas import COMPANY_SCHEMA
from sluice.sources.tables import read_table
from sluice.storage.stages import Stages
from sluice.storage.targets import Folder, Target

MASTER_TABLE = "companies__master"
_ID, *_ATTRIBUTES = COMPANY_SCHEMA.names


def resolve_company_attributes(
    responses: DataFrame, aliases: DataFrame, securities: DataFrame
) -> DataFrame:
    """Return one row per company from its highest-priority source, recorded in ``origin``.

    The latest tagger observation takes precedence, then the alias dictionary, then securities.
    """
    observations = entities.parse_rdf_companies(responses).select(
        "*", F.inline("companies")
    )
    newest_first = [
        F.desc(name) for name in ("fetched_at", "response_id", "entity_pos")
    ]
    sources = {
        "tagger": dedupe_first(observations, [_ID], newest_first).select(
            COMPANY_SCHEMA.names
        ),
        "dictionary": entities.company_profiles(aliases),
        "securities": securities.select(_ID),
    }
    candidates = union_all(
        df.withColumns({"origin": F.lit(origin), "distrust": F.lit(source_rank)})
        for source_rank, (origin, df) in enumerate(sources.items())
    )
    resolved = dedupe_first(candidates.filter(F.isnotnull(_ID)), [_ID], ["distrust"])
    return resolved.select(_ID, "origin", *_ATTRIBUTES)


def with_listings(companies: DataFrame, securities: DataFrame) -> DataFrame:
    """Add counts of each company's ``listed_stocks`` and of the ``ticker_conflicts`` among them."""
    listed = securities.filter(F.isnull("delisted_on"))
    ticker_key = [_ID, "ticker_symbol"]
    totals = listed.groupBy(_ID).agg(
        F.count("*").alias("n_listed"), F.count("ticker_symbol").alias("n_with_ticker")
    )
    ticker_counts = listed.groupBy(*ticker_key).agg(F.count("*").alias("n_agreeing"))
    conflicts_expr = "zeroifnull(n_with_ticker) - zeroifnull(n_agreeing)"
    return lookup(
        lookup(companies, totals, [_ID]), ticker_counts, ticker_key
    ).selectExpr(
        *companies.columns,
        "zeroifnull(n_listed) AS listed_stocks",
        f"if(ticker_symbol IS NULL, 0, {conflicts_expr}) AS ticker_conflicts",
    )


def company_master(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: Target | None = None,
) -> DataFrame:
    """Overwrite and return the master table of company names, tickers, IPO dates and listings."""
    aliases, lookups, securities = (
        read_table(spark, data_dir, name)
        for name in ("entity_aliases", "company_lookups", "securities")
    )
    companies = resolve_company_attributes(
        read_responses(spark, data_dir), aliases, securities
    )
    enriched = entities.enrich_ipo_date(companies, entities.ipo_dates(lookups))
    target = target or Folder(
        f"{Stages.under(spark, out_dir, 'companies').root}/tables"
    )
    target.replace(MASTER_TABLE, with_listings(enriched, securities))
    return target.read(spark, MASTER_TABLE)
