"""Deduplicate to one complete row per key.

These operators use aggregations instead of windows: with map-side partial aggregation, even a heavily
skewed key shuffles only one row per task. The ``order`` columns must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def last_wins(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``, preserving its null values."""
    return _select_row_per_key(rows, keys, order, F.max_by)


def first_wins(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``, preserving its null values."""
    return _select_row_per_key(rows, keys, order, F.min_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = {
        field.name: field.dataType for field in rows.schema if field.name not in keys
    }
    if len(order) == 1 and all(
        isinstance(dtype, _FIXED_WIDTH_TYPES) for dtype in value_columns.values()
    ):
        # Fixed-width types allow hash aggregation. Structs and strings force sort-based aggregation.
        return (
            rows.groupBy(*keys)
            .agg(*[agg_func(name, *order).alias(name) for name in value_columns])
            .select(*rows.columns)
        )
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order)).alias("_picked")
    )
    return deduplicated.select(
        *[name if name in keys else f"_picked.{name}" for name in rows.columns]
    )
