"""Company news coverage, co-mention and data quality metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.columns import first_matching_label, alias_columns
from sluice.functions.dates import utc_date
from sluice.operators import entities
from sluice.operators.graph import pair_counts, weighted_pagerank, with_jaccard
from sluice.operators.joins import lookup, union_all
from sluice.operators.ordering import with_count_rank, with_row_number
from sluice.plans.feed.cleaning import TRADE_TIME_COLUMN, read_clean_feed
from sluice.plans.news.tagging import read_bodies, read_validated_articles, read_stories
from sluice.sources.tables import read_table
from sluice.storage.scratch import materialize

_PRIOR_DAYS = 3


def _count_daily_articles(stories: DataFrame) -> DataFrame:
    """Count ``articles`` per company and day; ``led`` counts those that list the company first."""
    mentions = stories.select(
        utc_date("received_at").alias("news_date"),
        F.posexplode("orgs").alias("pos", "org_perm_id"),
    )
    return mentions.groupBy("org_perm_id", "news_date").agg(
        F.count("*").alias("articles"), F.count_if(F.col("pos") == 0).alias("led")
    )


def company_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's daily story count, share, rank and rolling 7-day total."""
    daily = materialize(
        _count_daily_articles(read_stories(spark, data_dir)), "daily-articles"
    )
    totals = daily.groupBy("news_date").agg(F.sum("led").alias("stories"))
    ranked = with_count_rank(daily, ["news_date"], "articles", "day_rank")
    window_7d = (
        Window.partitionBy("org_perm_id")
        .orderBy(F.unix_date("news_date"))
        .rangeBetween(-6, 0)
    )
    return lookup(ranked, totals, ["news_date"]).select(
        "org_perm_id",
        "news_date",
        "articles",
        *alias_columns(
            share=F.expr("articles / stories"),
            articles_7d=F.sum("articles").over(window_7d),
        ),
        "day_rank",
    )


def company_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pairs of companies that appear in the same stories."""
    pairs = with_jaccard(
        pair_counts(read_stories(spark, data_dir), "orgs", "received_at")
    )
    return pairs.toDF("org_a", "org_b", "articles", "jaccard", "last_received_at")


def company_news_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by weighted PageRank over the co-mention graph."""
    pairs = pair_counts(read_stories(spark, data_dir), "orgs").filter("a < b")
    edges = pairs.selectExpr("a AS u", "b AS v", "together AS weight")
    return weighted_pagerank(edges).withColumnRenamed("node", "org_perm_id")


def ipo_lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List public companies with no IPO date, prioritised by descending article count."""
    public_ids_expr = (
        "array_distinct(filter(companies, company -> company.is_public).org_perm_id)"
    )
    article_counts = (
        read_validated_articles(spark, data_dir)
        .selectExpr(f"explode({public_ids_expr}) AS org_perm_id")
        .groupBy("org_perm_id")
        .agg(F.count("*").alias("articles"))
    )
    lookups = read_table(spark, data_dir, "company_lookups")
    known_ipo_dates = entities.ipo_dates(lookups).filter(F.isnotnull("ipo_date"))
    attempts = lookups.groupBy("org_perm_id").agg(
        F.count("*").alias("lookups"),
        F.count_if(F.col("status_code") == entities.HTTP_OK).alias("answers"),
    )
    success_count = F.col("answers")
    reason = first_matching_label(
        {
            "never_asked": success_count.isNull(),
            "all_failed": success_count == 0,
            "no_date": success_count > 0,
        }
    )
    backlog = (
        article_counts.join(known_ipo_dates, "org_perm_id", "left_anti")
        .join(attempts, "org_perm_id", "left")
        .select(
            "org_perm_id",
            "articles",
            *alias_columns(lookups=F.zeroifnull("lookups"), reason=reason),
        )
    )
    ranked = with_row_number(backlog, [F.desc("articles"), "org_perm_id"], "priority")
    return ranked.select(*backlog.columns, "priority")


def tagger_alias_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dictionary tags with service tags per company to find weak or missing aliases."""
    stories = materialize(read_stories(spark, data_dir), "stories")
    aliases = read_table(spark, data_dir, "entity_aliases")
    tags = entities.tag_entities(read_bodies(spark, data_dir), aliases, "company")
    alias_tags = tags.join(stories, "article_id", "left_semi").withColumn(
        "by_alias", F.lit(True)
    )
    service_tags = stories.selectExpr(
        "article_id", "explode(orgs) org_perm_id", "true by_service"
    )
    pairs = (
        union_all([alias_tags, service_tags])
        .groupBy("article_id", "org_perm_id")
        .agg(*((F.count(flag) > 0).alias(flag) for flag in ("by_alias", "by_service")))
    )
    counts = pairs.groupBy("org_perm_id").agg(
        F.expr("count_if(by_alias AND by_service) AS agreed"),
        F.expr("count_if(NOT by_alias) AS service_only"),
        F.expr("count_if(NOT by_service) AS alias_only"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(agreed, agreed + alias_only) AS alias_precision",
        "try_divide(agreed, agreed + service_only) AS alias_recall",
    )


def news_loan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stock's daily lending metrics with its issuer's article counts."""
    lending = (
        read_clean_feed(spark, data_dir)
        .groupBy("stock_id", utc_date(TRADE_TIME_COLUMN).alias("trading_date"))
        .agg(
            F.count("*").alias("n_brokers"),
            F.avg("measure_one").alias("mean_measure_one"),
        )
    )
    # Explode each daily count to the dates whose lookback window includes it, to allow an equi-join.
    news = (
        _count_daily_articles(read_stories(spark, data_dir))
        .withColumn("age", F.expr(f"explode(sequence(0, {_PRIOR_DAYS}))"))
        .groupBy("org_perm_id", F.date_add("news_date", "age").alias("trading_date"))
        .agg(
            F.expr("sum(if(age = 0, articles, 0)) AS articles"),
            F.expr("sum(if(age > 0, articles, 0)) AS articles_prior_3d"),
        )
    )
    issuers = read_table(spark, data_dir, "securities").select(
        "stock_id", "org_perm_id"
    )
    count_columns = ["articles", "articles_prior_3d"]
    joined = lookup(
        lookup(lending, issuers, ["stock_id"]), news, ["org_perm_id", "trading_date"]
    )
    return joined.fillna(0, count_columns).select(
        "stock_id",
        "trading_date",
        "org_perm_id",
        "n_brokers",
        "mean_measure_one",
        *count_columns,
    )
