"""Data quality operators for rejecting invalid rows and counting missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_rejects(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows, where ``reason`` is null, and rejected rows with a ``reason`` column."""
    return df.filter(reason.isNull()), df.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )


def null_audit(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Count null and NaN values per group and column, plus a ``TOTAL`` per group, in one pass."""
    dtypes = dict(df.dtypes)

    def is_missing(name: str) -> Column:
        is_null = F.col(name).isNull()
        return (
            is_null | F.isnan(name) if dtypes[name] in ("float", "double") else is_null
        )

    return (
        df.groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(is_missing(name)).alias(name) for name in columns]
        )
        .withColumn("TOTAL", sum(F.col(name) for name in columns))
        .unpivot([*keys, "row_count"], [*columns, "TOTAL"], "column_name", "missing")
        .select(*keys, "column_name", "missing", "row_count")
    )
