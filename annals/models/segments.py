"""Recipient segmentation by payment count, total amount, number of payers and share of meal payments."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs, total
from annals.models.features import check_converged, log_amount_sql
from annals.runtime import checkpoint_with_metrics, run_concurrently
from annals.sources.records import read_general_payments

_FEATURES = (
    "log1p(payments)",
    log_amount_sql("total_amount"),
    "log1p(payers)",
    "meal_share",
)
_SEEDS = (1, 2, 3)


def segment_people(
    payments: DataFrame, segments: int = 5, max_iterations: int = 300
) -> DataFrame:
    """Return each recipient's payment statistics and ``segment``, using k-means on standardised features.

    K-means can converge to a poor local optimum, so several seeds are tried and the lowest-cost model is
    used. Raises an error if any run does not converge within ``max_iterations``.
    """
    recipients = (
        payments.filter("profile_id IS NOT NULL")
        .groupBy("profile_id")
        .agg(
            F.expr("count(*) AS payments"),
            total("total_amount"),
            *exprs(
                "count(DISTINCT payer_id) AS payers",
                "count_if(nature_of_payment = 'Meals') / count(*) AS meal_share",
            ),
        )
    )
    recipients, metrics = checkpoint_with_metrics(
        recipients,
        means=f"array({', '.join(f'avg({c})' for c in _FEATURES)})",
        spreads=f"array({', '.join(f'stddev_pop({c})' for c in _FEATURES)})",
    )
    if not any(map(_has_variance, metrics.get("spreads", []))):
        return recipients.withColumn("segment", F.lit(0))
    scaled_exprs = [
        f"({feature} - {mean}D) / {stddev}D" if _has_variance(stddev) else "0D"
        for feature, mean, stddev in zip(
            _FEATURES, metrics["means"], metrics["spreads"], strict=True
        )
    ]
    features_df = recipients.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    )

    def fit(seed: int) -> KMeansModel:
        model = KMeans(
            k=segments,
            seed=seed,
            tol=0.02,
            maxIter=max_iterations,
            predictionCol="segment",
        ).fit(features_df)
        check_converged("segmentation", model.summary.numIter, max_iterations)
        return model

    models = run_concurrently(recipients.sparkSession, fit, _SEEDS)
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _has_variance(spread: float | None) -> bool:
    return spread is not None and spread > 1e-12


def segment_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recipients into five segments by payment count, total amount, payer count and meal share."""
    return segment_people(read_general_payments(spark, data_dir))
