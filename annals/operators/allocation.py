"""Attribute each payment to the entities it lists."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.functions.aggregates import total

# Shares are stored as whole sixths, which divide evenly among one, two or three names. This keeps
# sums exact regardless of aggregation order.
_MAX_NAMES = 3
_SHARE_DENOMINATOR = math.lcm(*range(1, _MAX_NAMES + 1))


def attribute_payments(
    payments: DataFrame, names_sql: str, output_column: str
) -> DataFrame:
    """Explode each payment on the array ``names_sql``. An empty array yields one row with a null name."""
    with_names_df = payments.withColumn("_names", F.expr(names_sql))
    return with_names_df.selectExpr(
        *payments.drop(output_column).columns,
        f"{_SHARE_DENOMINATOR} DIV greatest(size(_names), 1) AS _parts",
        f"explode_outer(_names) AS {output_column}",
    )


def attributed_totals() -> list[Column]:
    """Return the aggregates ``associated_total`` (full amounts) and ``allocated_total`` (equal shares)."""
    allocated_sql = f"double(coalesce(sum(amount * _parts), 0)) / {_SHARE_DENOMINATOR} AS allocated_total"
    return [total("associated_total"), F.expr(allocated_sql)]
