"""A surrogate model for the tagging service, trained on its stored responses.

Dictionary matching generates candidate companies, and logistic regression disambiguates them.
Features cover a match's specificity and capitalisation, whether another candidate for the same span
is named unambiguously elsewhere in the article, and the words after the match crossed with the
words of the company name, such as "ore" with "Mining" or "software" with "Systems".
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.columns import evaluate_once, alias_columns
from sluice.functions.dates import utc_date
from sluice.functions.text import render_template, words
from sluice.operators import entities
from sluice.operators.joins import lookup
from sluice.operators.phrases import find_phrases
from sluice.plans.news.tagging import read_bodies, read_responses
from sluice.sources.tables import read_table
from sluice.storage.quarantine import filter_valid_rows
from sluice.storage.scratch import materialize
from sluice.storage.stages import Stages

CUTOFF = date(2024, 2, 1)

_CONTEXT_WORDS = 6
_HASHED_FEATURES = 1 << 16
_ARTICLE_COLUMNS = ["article_id", "received_at"]


def build_candidate_features(bodies: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return one row per article and dictionary-matched company, with features in ``clues``."""
    dictionary = entities.with_owner_count(
        entities.alias_dictionary(aliases, "company")
    )
    matches = find_phrases(
        bodies, _ARTICLE_COLUMNS, "body", dictionary, words_after=_CONTEXT_WORDS
    )

    candidate_key = [*_ARTICLE_COLUMNS, "org_perm_id"]
    has_unambiguous_match = F.bool_or(F.col("owners") == 1).over(
        Window.partitionBy(*candidate_key)
    )
    span_has_named_candidate = F.bool_or("is_named").over(
        Window.partitionBy(*_ARTICLE_COLUMNS, "start")
    )
    next_words = F.slice("excerpt", F.col("n_words") + 1, _CONTEXT_WORDS)
    candidates = (
        matches.withColumn("is_named", has_unambiguous_match)
        .withColumn("has_claimant", span_has_named_candidate)
        .groupBy(*candidate_key, "is_named")
        .agg(
            *alias_columns(
                mentions=F.least(F.count("*"), F.lit(3)),
                longest=F.least(F.max("n_words"), F.lit(3)),
                is_capitalised=F.bool_or(F.get("excerpt", 0).rlike(r"^\P{Ll}")),
                is_claimed=F.bool_and("has_claimant"),
                context=F.array_distinct(
                    F.transform(F.flatten(F.collect_set(next_words)), F.lower)
                ),
            )
        )
    )
    names = evaluate_once(
        entities.company_profiles(aliases), name=words(F.lower("org_name"))
    )
    enriched = lookup(candidates, names.select("org_perm_id", "name"), ["org_perm_id"])
    match_features = F.array(
        render_template("kind={is_named},{is_claimed},{is_capitalised}"),
        render_template("longest={is_named},{longest}"),
        render_template("mentions={is_named},{mentions}"),
        render_template("capitalised={is_capitalised}"),
    )
    word_pairs = F.expr(
        "flatten(transform(name, own -> transform(context, w -> own || ' ' || w)))"
    )
    features = F.concat(match_features, "context", F.coalesce(word_pairs, F.array()))
    return enriched.select(*candidate_key, features.alias("clues"))


def _hash_features(candidates: DataFrame, n_features: int) -> DataFrame:
    hasher = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=n_features, binary=True
    )
    return hasher.transform(candidates)


def fit(train_df: DataFrame, path: str) -> None:
    """Train on candidates with a boolean ``label`` and save the model."""
    examples = _hash_features(train_df, _HASHED_FEATURES).selectExpr(
        "features", "double(label) AS label"
    )
    estimator = LogisticRegression(regParam=1e-4, standardization=False, maxIter=30)
    estimator.fit(examples).write().overwrite().save(path)


def score(candidates: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``probability`` that each candidate refers to its company."""
    model = LogisticRegressionModel.load(path)
    scored = model.transform(_hash_features(candidates, model.numFeatures))
    positive_probability = vector_to_array("probability")[1]
    return scored.select(*candidates.columns, positive_probability.alias("probability"))


def _report_quality(predictions: DataFrame, stages: Stages) -> None:
    metric_exprs = ["count(*) AS test_rows"]
    for name, predicate in {"model": "accepted", "baseline": "true"}.items():
        true_pos = f"count_if({predicate} AND label)"
        predicted_pos = f"count_if({predicate})"
        metric_exprs += [
            f"try_divide({true_pos}, {predicted_pos}) AS {name}_precision",
            f"try_divide({true_pos}, count_if(label)) AS {name}_recall",
            f"try_divide(2 * {true_pos}, {predicted_pos} + count_if(label)) AS {name}_f1",
        ]
    metrics = predictions.filter(F.isnotnull("label")).selectExpr(*metric_exprs).first()
    stages.report("evaluation", **metrics.asDict())


def learned_company_tagger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict which dictionary matches are true company mentions in articles from ``cutoff`` on.

    With no labelled data before the cutoff, every match is accepted with probability 0.5.
    """
    stages = Stages.under(spark, out_dir, "company_tagger")
    aliases = read_table(spark, data_dir, "entity_aliases")
    latest = entities.latest_responses(
        entities.parse_rdf_companies(read_responses(spark, data_dir))
    )
    service_tags = filter_valid_rows(latest).selectExpr(
        "article_id", "companies.org_perm_id AS orgs"
    )
    candidates = (
        build_candidate_features(read_bodies(spark, data_dir), aliases)
        .join(service_tags, "article_id", "left")
        .withColumn("label", F.array_contains("orgs", F.col("org_perm_id")))
    )
    candidates = materialize(candidates.drop("orgs"), "candidates")

    is_train = utc_date("received_at") < cutoff
    train_df = candidates.filter(is_train & F.isnotnull("label"))
    test_df = candidates.filter(~is_train)
    if train_df.isEmpty():
        scored = test_df.withColumn("probability", F.lit(0.5))
    else:
        fit(train_df, stages.path("model"))
        scored = score(test_df, stages.path("model"))
    predictions = scored.selectExpr(
        "article_id",
        "org_perm_id",
        "label",
        "probability",
        "probability >= 0.5 AS accepted",
    )
    _report_quality(predictions, stages)
    return predictions
