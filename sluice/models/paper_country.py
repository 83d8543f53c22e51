"""Predicting a paper's country of origin from its text.

The model is a sparse naive Bayes classifier stored as a table of ``feature, country_code, weight,
prior``, so both the vocabulary and scoring are distributed. It includes only words significantly
associated with a country, such as town and hospital names. Country mentions share one weight per
field (title or full text), so they contribute even for countries with few training papers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.columns import first_matching_label, alias_columns
from sluice.functions.dates import utc_date
from sluice.functions.text import render_template, words
from sluice.operators.cleaning import dedupe_first
from sluice.operators.countries import email_country, count_country_mentions
from sluice.operators.joins import lookup, union_all
from sluice.operators.papers import explode_authors
from sluice.plans.papers.releases import read_current_papers
from sluice.session import run_concurrently
from sluice.sources.tables import read_table
from sluice.storage.scratch import materialize
from sluice.storage.stages import Stages

CUTOFF = date(2024, 1, 1)

# A constant feature mapped to the majority class, so every paper gets a prediction.
_ANY_PAPER = ":any"
_MENTION = "{found_in}:{country_code}"
# G-test critical value at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
# Pseudocount for smoothing each word's counts, distributed according to the class priors.
_SMOOTHING = 2.0


def text_features(papers: DataFrame, countries: DataFrame) -> DataFrame:
    """Extract each paper's distinct ``feature`` values: its words and country mentions."""
    vocabulary = F.array_distinct(
        words(F.lower(F.concat_ws(" ", "title", "full_text")))
    )
    word_feature = F.explode(F.array_append(vocabulary, _ANY_PAPER)).alias("feature")
    mention_feature = render_template(_MENTION).alias("feature")
    mentions = count_country_mentions(papers, countries).select(
        "paper_id", mention_feature
    )
    return papers.select("paper_id", word_feature).unionByName(mentions)


def fit(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the model on the papers in ``labels``, which has ``paper_id`` and ``label`` columns."""
    global_window = Window.partitionBy()
    classes = (
        labels.groupBy(F.col("label").alias("country_code"))
        .count()
        .select(
            "country_code",
            *alias_columns(
                share=F.col("count") / F.sum("count").over(global_window),
                rivals=F.count("*").over(global_window) - 1,
                place=F.row_number().over(
                    global_window.orderBy(F.desc("count"), "country_code")
                ),
            ),
        )
    )
    counts = features.join(labels, "paper_id").groupBy("feature", "label").count()
    fallback = classes.filter("place = 1").withColumns(
        {"feature": F.lit(_ANY_PAPER), "weight": F.lit(0.0)}
    )
    model = union_all(
        [fallback, _word_weights(counts, classes), _mention_weights(counts, classes)]
    )
    return model.filter("weight >= 0").selectExpr(
        "feature", "country_code", "weight", "ln(share) AS prior"
    )


def _word_weights(counts: DataFrame, classes: DataFrame) -> DataFrame:
    word_counts = counts.filter(~F.col("feature").contains(":")).select(
        "feature",
        *alias_columns(
            country_code=F.col("label"),
            hits=F.col("count"),
            papers=F.sum("count").over(Window.partitionBy("feature")),
        ),
    )
    observed = F.col("hits")
    doc_freq = F.col("papers")
    prior = F.col("share")
    expected = doc_freq * prior
    g_statistic = 2 * (
        _log_likelihood_term(observed, expected)
        + _log_likelihood_term(doc_freq - observed, doc_freq - expected)
    )
    smoothed = (observed + _SMOOTHING * prior) / (doc_freq + _SMOOTHING)
    odds_ratio = F.try_divide(smoothed * (1 - prior), (1 - smoothed) * prior)
    significant = lookup(word_counts, classes, ["country_code"], "inner").filter(
        g_statistic > _SIGNIFICANCE_THRESHOLD
    )
    return significant.withColumn("weight", F.ln(odds_ratio))


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.zeroifnull(observed * F.ln(F.try_divide(observed, expected)))


def _mention_weights(counts: DataFrame, classes: DataFrame) -> DataFrame:
    matches_label = F.col("feature") == render_template(
        _MENTION, country_code=F.col("label")
    )
    n_matches = F.sum(F.when(matches_label, F.col("count")).otherwise(0))
    n_mismatches = F.sum("count") - n_matches
    odds = (
        counts.filter(F.col("feature").contains(":"))
        .withColumn("found_in", F.substring_index("feature", ":", 1))
        .groupBy("found_in")
        .agg(((n_matches + 1) / (n_mismatches + 1)).alias("odds"))
    )
    class_fields = classes.withColumn(
        "found_in", F.explode(F.lit(["title", "full_text"]))
    )
    return lookup(class_fields, odds, ["found_in"], "inner").withColumns(
        {"feature": render_template(_MENTION), "weight": F.expr("ln(odds * rivals)")}
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return each paper's most likely ``predicted_country``, breaking ties by the lowest code."""
    scores = (
        lookup(features, model, ["feature"], "inner")
        .groupBy("paper_id", "country_code")
        .agg(F.expr("round(sum(weight) + max(prior), 9) AS score"))
    )
    best = dedupe_first(scores, ["paper_id"], [F.desc("score"), "country_code"])
    return best.selectExpr("paper_id", "country_code AS predicted_country")


def _assign_labels_and_roles(
    papers: DataFrame, countries: DataFrame, cutoff: date
) -> DataFrame:
    """Assign each paper a split (``role``) and, if all its mapped emails agree, a ``label``."""
    unanimous_country = F.when(
        F.min("country_code") == F.max("country_code"), F.min("country_code")
    )
    emails = email_country(explode_authors(papers), countries)
    labels = emails.groupBy("paper_id").agg(unanimous_country.alias("label"))
    is_train = utc_date("meta_ingested_at") < cutoff
    role = first_matching_label(
        {"unlabelled": F.isnull("label"), "train": is_train, "test": ~is_train}
    )
    return papers.join(labels, "paper_id", "left").select(
        "paper_id", role.alias("role"), "label"
    )


def learned_paper_country(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict each paper's country from its text, training on labels derived from author emails."""
    stages = Stages.under(spark, out_dir, "paper_country")
    countries = read_table(spark, data_dir, "countries")
    columns = ["paper_id", "title", "full_text", "authors", "meta_ingested_at"]
    papers = materialize(
        read_current_papers(spark, data_dir).select(columns), "current-papers"
    )
    roles, features = run_concurrently(
        spark,
        lambda: materialize(
            _assign_labels_and_roles(papers, countries, cutoff), "roles"
        ),
        lambda: materialize(text_features(papers, countries), "text-features"),
    )
    model = stages.write("model", fit(features, roles.filter("role = 'train'")))
    predictions = stages.write(
        "predictions", roles.join(predict(features, model), "paper_id", "left")
    )

    majority_class = (
        model.filter(F.col("feature") == _ANY_PAPER).select("country_code").scalar()
    )
    metrics = (
        predictions.filter("role = 'test'")
        .withColumn("commonest", majority_class)
        .selectExpr(
            "count(*) AS test_papers",
            "avg(int(predicted_country <=> label)) AS model_accuracy",
            "avg(int(commonest <=> label)) AS baseline_accuracy",
        )
    )
    stages.report("evaluation", **metrics.first().asDict())
    return predictions
