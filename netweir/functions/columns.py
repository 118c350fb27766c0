"""Small helpers for building columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def with_non_null_column(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is expensive to compute and drop the rows where it is null.

    Predicate pushdown would inline a plain column's expression into every downstream filter on it,
    re-evaluating it each time. Wrapping the expression in `explode` prevents this.
    """
    return df.withColumn(col_name, explode(array(expr))).filter(
        col(col_name).isNotNull()
    )
