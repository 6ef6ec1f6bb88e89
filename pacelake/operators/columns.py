"""Avoid re-evaluating expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_materialized_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how often it is referenced downstream.

    With a plain ``withColumn``, the optimizer inlines the expression into every filter on it, so a message
    would be parsed once per predicate. Wrapping the expression in a generator prevents inlining.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
