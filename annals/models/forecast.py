"""Forecasts of each recipient's total payments for the next year."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import total
from annals.models.features import NEWEST_YEAR, log_amount_sql
from annals.runtime import checkpoint, checkpoint_with_metrics
from annals.sources.records import read_general_payments

_FEATURES = ["last_level", "usual_level", "usual_payments"]


def forecast_totals(payments: DataFrame, target_year: int = NEWEST_YEAR) -> DataFrame:
    """Return predicted, actual and prior-year totals for ``target_year`` for each recipient paid before it.

    Fits a linear regression on a log scale, using the prior year's total and the average total and
    payment count across all earlier years in the data. Each historical year serves as a training target.
    """
    yearly_totals = (
        payments.filter(f"profile_id IS NOT NULL AND year <= {target_year}")
        .groupBy("profile_id", "year")
        .agg(total("paid"), F.expr("count(*) AS payments"))
    )
    yearly_totals, metrics = checkpoint_with_metrics(
        yearly_totals, years="collect_set(year)"
    )
    history_years = sorted(
        year for year in metrics.get("years", []) if year < target_year
    )

    # Build one row per recipient and target year. Features use only earlier years to avoid leakage.
    targets = F.filter(
        F.lit([*history_years, target_year]), lambda target: target >= F.col("year")
    )
    num_prior_years = F.size(
        F.filter(F.lit(history_years).cast("array<int>"), lambda y: y < F.col("target"))
    )
    features_df = (
        yearly_totals.withColumn("target", F.explode(targets))
        .groupBy("profile_id", "target")
        .agg(
            total("previous_total", "paid", where="year = target - 1"),
            total("actual_total", "paid", where="year = target"),
            F.expr(
                f"sum({log_amount_sql('paid')}) FILTER (WHERE year < target) AS levels"
            ),
            F.expr("sum(payments) FILTER (WHERE year < target) AS payments"),
        )
        .filter("payments IS NOT NULL")
        .withColumn("years", num_prior_years)
        .selectExpr(
            "*",
            f"{log_amount_sql('previous_total')} AS last_level",
            "levels / years AS usual_level",
            "log1p(payments / years) AS usual_payments",
            f"{log_amount_sql('actual_total')} AS label",
        )
    )
    features_df = checkpoint(
        VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
            features_df
        )
    )
    train_df = features_df.filter(f"target < {target_year}")
    scoring_df = features_df.filter(f"target = {target_year}")
    if train_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", F.col("last_level"))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(train_df)
            .transform(scoring_df)
        )
    forecast_sql = "expm1(least(greatest(prediction, 0D), 50D)) AS predicted_total"
    return predictions.selectExpr(
        "profile_id", "previous_total", "actual_total", forecast_sql
    )


def forecast_recipient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each recipient's general-payment total for the latest year from earlier years."""
    return forecast_totals(read_general_payments(spark, data_dir))
