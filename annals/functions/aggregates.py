"""Aggregate expressions shared across reports. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def total(alias: str, column: str = "amount", where: str | None = None) -> Column:
    """Return the exact sum of a monetary column as ``alias``, or 0 if there are no values."""
    sum_sql = f"sum({column}) FILTER (WHERE {where})" if where else f"sum({column})"
    return F.expr(f"CAST(coalesce({sum_sql}, 0) AS {TOTAL_TYPE}) AS {alias}")


def arg_max(alias: str, value: str, by: str, where: str = "true") -> Column:
    """Return the non-null value that maximizes ``by``, breaking ties by the smallest value."""
    sort_key_sql = f"named_struct('score', -({by}), 'value', {value})"
    return F.expr(
        f"(min({sort_key_sql}) FILTER (WHERE {value} IS NOT NULL AND {where})).value AS {alias}"
    )


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for unpacking into ``agg``."""
    return [F.expr(expression) for expression in expressions]
