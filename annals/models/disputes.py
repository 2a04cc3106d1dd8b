"""Dispute risk prediction for payments."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.payments import DISPUTED_SQL
from annals.models.features import NEWEST_YEAR, check_converged, clean, log_amount_sql
from annals.runtime import ScratchSpace, checkpoint_with_metrics
from annals.sources.records import read_general_payments

_HASHED_FEATURES = 1 << 16

# Round the log amount to the nearest 0.25 so that similar payments aggregate into one weighted training row.
_FEATURES = {
    "size": f"coalesce(round({log_amount_sql('amount')} * 4) / 4, 0D)",
    "unpriced": "amount IS NULL OR amount <= 0",
    "nature": clean("nature_of_payment"),
    "form": clean("form_of_payment"),
    "recipient": clean("recipient_type"),
    "payer": clean("payer_id"),
}


def dispute_risks(
    payments: DataFrame, newest_year: int = NEWEST_YEAR, max_iterations: int = 500
) -> DataFrame:
    """Score dispute risk for payments from ``newest_year`` onwards, training on earlier labelled rows.

    The model is a logistic regression on a payment's log amount, nature, form, recipient type and
    payer. L2 regularisation shrinks payers with few payments towards the average. Raises an error if
    the fit does not converge within ``max_iterations``.
    """
    feature_exprs = [f"{sql} AS {name}" for name, sql in _FEATURES.items()]
    features_df = payments.selectExpr(
        "row_id", "year", f"{DISPUTED_SQL} AS disputed", *feature_exprs
    )
    scoring_df = features_df.filter(f"year >= {newest_year}")
    train_df = (
        features_df.filter(f"year < {newest_year} AND disputed IS NOT NULL")
        .groupBy(*_FEATURES, F.expr("double(disputed) AS label"))
        .agg(F.expr("count(*) AS weight"))
    )
    train_df, metrics = checkpoint_with_metrics(
        train_df, rows="sum(weight)", yes="sum(weight * label)"
    )
    num_labelled = metrics.get("rows") or 0
    num_disputed = metrics.get("yes") or 0
    if num_disputed in (0, num_labelled):
        smoothed_base_rate = F.lit((num_disputed + 1) / (num_labelled + 2))
        return scoring_df.select("row_id", "disputed", smoothed_base_rate.alias("risk"))

    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=2 / num_labelled,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = estimator.fit(hasher.transform(train_df))
    check_converged("dispute model", model.summary.totalIterations, max_iterations)
    # Save and reload the model to drop its training summary, which would serialise the session into every task.
    with ScratchSpace(payments.sparkSession, "dispute-model") as scratch:
        model.save(path := scratch.path("model"))
        predictions = LogisticRegressionModel.load(path).transform(
            hasher.transform(scoring_df)
        )
    return predictions.select(
        "row_id", "disputed", vector_to_array("probability")[1].alias("risk")
    )


def predict_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the dispute risk of the latest year's general payments."""
    return dispute_risks(read_general_payments(spark, data_dir))
