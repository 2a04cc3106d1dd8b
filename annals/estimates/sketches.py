"""Approximate aggregations using fixed-size sketches that can be merged across tasks and years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs
from annals.functions.conversions import MONEY_TYPE
from annals.functions.payments import PRODUCTS_SQL
from annals.runtime import new_shared_path
from annals.sinks.table import Table
from annals.sources.records import read_general_payments

# 2^13 registers: at most 4 KB per sketch, and a standard error of about 1%.
_REACH_PRECISION = 13

# A rank error of about 0.1%, in at most 50 KB per sketch.
_QUANTILE_ACCURACY = 2048

# Count error is at most 3.5 / 16384 of all mentions, or about 0.02%.
_MAX_TRACKED_PRODUCTS = 12_000


def store_reach_sketches(payments: DataFrame, sketch_table: Table) -> None:
    """Write a HyperLogLog sketch of recipients per payer and year, overwriting the input's year partitions."""
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch_sql = f"hll_sketch_agg(xxhash64(profile_id), {_REACH_PRECISION}) AS sketch"
    valid_payments = payments.dropna(subset=["payer_id", "profile_id", "year"])
    sketch_table.overwrite(
        valid_payments.groupBy("payer_id", "year").agg(
            *exprs("count(*) AS payments", sketch_sql)
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct recipients per payer and year, plus an all-years row with a null year."""
    yearly = sketches.select("payer_id", "year", "payments", "sketch")
    overall = sketches.groupBy("payer_id").agg(
        *exprs(
            "int(NULL) AS year",
            "sum(payments) AS payments",
            "hll_union_agg(sketch) AS sketch",
        )
    )
    return yearly.union(overall).selectExpr(
        "payer_id", "year", "payments", "hll_sketch_estimate(sketch) AS recipients"
    )


def estimate_amount_quantiles(
    payments: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate amount quantiles per payer, plus overall quantiles with a null payer ID.

    The KLL sketches store integer cents, so every estimate is an actual payment amount.
    """
    sketch_sql = (
        f"kll_sketch_agg_bigint(bigint(amount * 100), {_QUANTILE_ACCURACY}) AS sketch"
    )
    merge_sql = f"kll_merge_agg_bigint(sketch, {_QUANTILE_ACCURACY}) AS sketch"
    quantiles_sql = ", ".join(
        f"{p}, kll_sketch_get_quantile_bigint(sketch, {p / 100}D)" for p in percentiles
    )
    return (
        payments.dropna(subset=["payer_id", "amount"])
        .groupBy("payer_id")
        .agg(*exprs("count(*) AS payments", sketch_sql))
        .rollup("payer_id")
        .agg(*exprs("sum(payments) AS payments", merge_sql))
        .selectExpr(
            "payer_id",
            "payments",
            f"stack({len(percentiles)}, {quantiles_sql}) AS (percent, cents)",
        )
        .selectExpr(
            "payer_id",
            "percent",
            "payments",
            f"CAST(cents * 0.01 AS {MONEY_TYPE}) AS amount",
        )
    )


def find_frequent_products(payments: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return products with at least ``min_share`` of a year's mentions, with estimated counts.

    The threshold is set 10% below ``min_share`` so that estimation error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k_sql = f"approx_top_k(product, {int(1 / threshold) + 1}, {_MAX_TRACKED_PRODUCTS}) AS top"
    return (
        payments.filter("year IS NOT NULL")
        .selectExpr("year", f"explode({PRODUCTS_SQL}) AS product")
        .groupBy("year")
        .agg(*exprs(top_k_sql, "count(*) AS year_mentions"))
        .selectExpr("year", "inline(top) AS (product, mentions)", "year_mentions")
        .filter(F.col("mentions") >= threshold * F.col("year_mentions"))
    )


def approx_recipient_reach(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Estimate distinct recipients per payer from stored HyperLogLog sketches."""
    sketch_table = Table(
        spark, output_path or new_shared_path(spark, "reach"), ("year",)
    )
    store_reach_sketches(read_general_payments(spark, data_dir), sketch_table)
    return estimate_reach(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of general payment amounts, per payer and overall."""
    return estimate_amount_quantiles(read_general_payments(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's most frequently mentioned products using bounded memory."""
    return find_frequent_products(read_general_payments(spark, data_dir))
