"""Running sums, ranks and percentiles over groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs

_BUCKETS_PER_LOG_UNIT = 256


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    bucket_sql: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum ``running_<v>`` and a group total ``whole_<v>`` for each value column.

    A plain window would sort each group in a single task. Instead, groups are split into buckets by
    ``bucket_sql``, which must be non-decreasing in ``order_by``. Each bucket is summed independently,
    starting from an extra offset row that holds the totals of all preceding buckets. ``order_by`` must
    be unique within a group. Null keys are grouped like any other value.
    """
    keys_sql = ", ".join(keys)
    df = df.selectExpr("*", f"{bucket_sql} AS _bucket", "false AS _carry")
    preceding_window = f"PARTITION BY {keys_sql} ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucket_offsets = (
        df.groupBy(*keys, "_bucket")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in value_columns)))
        .selectExpr(
            *keys,
            "_bucket",
            "true AS _carry",
            *(
                f"sum({name}) OVER (PARTITION BY {keys_sql}) AS whole_{name}"
                for name in value_columns
            ),
            *(
                f"sum({name}) OVER ({preceding_window}) AS {name}"
                for name in value_columns
            ),
        )
    )
    running_window = f"PARTITION BY {keys_sql}, _bucket ORDER BY _carry DESC, {order_by} ROWS UNBOUNDED PRECEDING"
    running_sums = {
        f"running_{name}": F.expr(f"sum({name}) OVER ({running_window})")
        for name in value_columns
    }
    totals = {
        f"whole_{name}": F.expr(f"first(whole_{name}) OVER ({running_window})")
        for name in value_columns
    }
    summed_df = df.unionByName(bucket_offsets, allowMissingColumns=True).withColumns(
        running_sums | totals
    )
    return summed_df.filter("NOT _carry").drop("_bucket", "_carry")


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], amount_column: str = "amount"
) -> DataFrame:
    """Compute each group's cumulative distribution, with one row per distinct non-null amount.

    ``copies`` counts rows equal to the amount, ``running_copies`` rows at or below it, and ``whole_copies``
    all non-null rows in the group. ``running_money`` and ``whole_money`` are the corresponding sums.
    Equal amounts are aggregated before the shuffle, and each bucket spans amounts within 0.4% of each
    other: at most 400,000 distinct values around a million dollars, regardless of row count.
    """
    amount_counts = (
        df.filter(f"{amount_column} IS NOT NULL")
        .groupBy(*keys, amount_column)
        .agg(F.expr("count(*) AS copies"))
        .selectExpr("*", f"{amount_column} * copies AS money")
    )
    amount_sql = f"CAST({amount_column} AS double)"
    bucket_sql = f"floor(signum({amount_sql}) * log1p(abs({amount_sql})) * {_BUCKETS_PER_LOG_UNIT})"
    return with_running_sums(
        amount_counts, keys, amount_column, bucket_sql, ["copies", "money"]
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: dict[str, int]
) -> DataFrame:
    """Return each group's count of non-null ``amounts`` and one column per entry in ``percentiles``.

    Uses the nearest-rank method: percentile p is the amount at position ceil(p * n / 100), without
    interpolation. Percentile 0 is the minimum and 100 is the maximum.
    """
    percentile_exprs = (
        f"min(amount) FILTER (WHERE running_copies * 100 >= whole_copies * {percentile}) AS {name}"
        for name, percentile in percentiles.items()
    )
    distribution = cumulative_distribution(df, keys)
    return distribution.groupBy(*keys).agg(
        *exprs("max(whole_copies) AS amounts", *percentile_exprs)
    )
