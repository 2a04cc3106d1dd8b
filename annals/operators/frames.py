"""Helpers for combining and reshaping DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    left = union_all(dfs[:middle])
    right = union_all(dfs[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def union_datasets(dfs: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Select ``columns`` from each dataset and union the results, with the source name in ``dataset``."""
    return union_all(
        [df.selectExpr(f"'{name}' AS dataset", *columns) for name, df in dfs.items()]
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add columns from expensive SQL expressions, evaluating each only once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    Wrapping the expressions in a generator prevents this.
    """
    if not columns:
        return rows
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in columns.items()
    )
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")
