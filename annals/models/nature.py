"""Classify a payment's nature from its amount, form and note, to impute missing values and validate new rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs
from annals.models.features import NEWEST_YEAR, clean, log_amount_sql
from annals.operators.skew import Lookup
from annals.runtime import checkpoint_with_metrics
from annals.sources.records import read_general_payments

_SIZE_BUCKETS_PER_LOG_UNIT = 3

# Weight of the global feature distribution mixed into each class's distribution, to avoid zero probabilities.
_SMOOTHING = 0.01

# This feature is present in every row, so its weight acts as the class prior.
_BIAS_FEATURE = "always:"

_WORDS = (
    r"regexp_extract_all(lower(coalesce(contextual_information, '')), r'\p{L}+', 0)"
)
_SIZE_BUCKET = f"coalesce(string(floor({log_amount_sql('amount')} * {_SIZE_BUCKETS_PER_LOG_UNIT})), '?')"
_FEATURES = f"""concat(
    array(
        '{_BIAS_FEATURE}',
        concat('size:', {_SIZE_BUCKET}),
        concat('form:', {clean("form_of_payment")}),
        concat('recipient:', {clean("recipient_type")}),
        concat('product:', string(product_name_1 IS NOT NULL)),
        concat('note:', string(contextual_information IS NOT NULL))),
    sort_array(array_distinct({_WORDS})))"""


def classify_natures(payments: DataFrame, newest_year: int = NEWEST_YEAR) -> DataFrame:
    """Train on labelled rows before ``newest_year`` and predict the nature of all other rows.

    Naive Bayes trains in a single counting pass. The weights stay in a DataFrame and scoring is a join, so
    the number of classes and features is unbounded. Identical feature sets are scored once. A scored row's
    stated nature is returned but never used as a feature, and ties are broken alphabetically by nature.
    """
    features_df = payments.selectExpr(
        "row_id",
        "nature_of_payment AS stated_nature",
        f"(year < {newest_year} AND nature_of_payment IS NOT NULL) IS TRUE AS teaches",
        f"{_FEATURES} AS clues",
    )
    scoring_df = features_df.filter("NOT teaches").withColumn(
        "kind", F.expr("unhex(md5(to_json(clues)))")
    )
    exploded_df = (
        scoring_df.select("kind", "clues")
        .distinct()
        .selectExpr("kind", "explode(clues) AS clue")
    )
    weighted_df = Lookup(_fit_weights(features_df.filter("teaches")), ["clue"]).join(
        exploded_df, spread_by=["kind"]
    )
    scores = weighted_df.groupBy("kind", "nature").agg(F.sum("weight").alias("score"))
    odds = scores.withColumn(
        "odds", F.expr("exp(score - max(score) OVER (PARTITION BY kind))")
    )
    predictions = odds.groupBy("kind").agg(
        *exprs(
            "min(struct(-score, nature)).nature AS predicted_nature",
            "1 / sum(odds) AS confidence",
        )
    )
    classified_df = Lookup(predictions, ["kind"]).join(
        scoring_df.drop("clues"), "left", ["row_id"]
    )
    return classified_df.select(
        "row_id", "stated_nature", "predicted_nature", "confidence"
    )


def classify_payment_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the nature of the latest year's payments and of payments where it is missing."""
    return classify_natures(read_general_payments(spark, data_dir))


def _fit_weights(train_df: DataFrame) -> DataFrame:
    """Compute each feature's log-odds weight for a class it occurs with, relative to a class it does not.

    Weights are cast to decimal so that scores do not depend on summation order.
    """
    counts = (
        train_df.selectExpr("stated_nature AS nature", "explode(clues) AS clue")
        .groupBy("nature", "clue")
        .count()
    )
    counts, metrics = checkpoint_with_metrics(counts, total="sum(count)")
    for key in ("nature", "clue"):
        counts = Lookup(
            counts.groupBy(key).agg(F.sum("count").alias(f"of_{key}")), [key]
        ).join(counts)
    lift_sql = f"count / of_nature * {metrics.get('total') or 0} / of_clue"
    weight_sql = f"IF(clue = '{_BIAS_FEATURE}', ln(count), log1p({lift_sql} * {(1 - _SMOOTHING) / _SMOOTHING}D))"
    return counts.selectExpr(
        "clue", "nature", f"CAST({weight_sql} AS decimal(8, 6)) AS weight"
    )
