"""Running totals, row numbers and lagged values over groups of any size.

A window processes each group in a single task, or the whole table if it has no partition keys. These
operators instead range-partition the rows into evenly sized blocks and apply the window within each
block. Each group's aggregate from preceding blocks is then carried into the next block. Only one
group can span each block boundary, so there are fewer carry-in rows than blocks.

The ``order`` columns sort ascending with nulls first and must uniquely order the rows within a group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pacelake.workspace import materialize

_BLOCK_COLUMN = "_block"


def with_preceding_sum(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add the sum of each value over the group's preceding rows, or 0 if there are none."""
    return _prefix_scan(
        rows,
        keys,
        order,
        values,
        of_block=F.sum,
        running=F.sum,
        combine=lambda local_sum, carry_in: F.coalesce(local_sum, F.lit(0))
        + F.coalesce(carry_in, F.lit(0)),
    )


def with_preceding_max(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add the maximum of each value over the group's preceding rows, or null if there are none."""
    return _prefix_scan(
        rows, keys, order, values, of_block=F.max, running=F.max, combine=F.greatest
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return with_preceding_sum(rows, keys, order, **{name: F.lit(1)}).withColumn(
        name, F.col(name) + 1
    )


def with_lag(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the value of ``column`` from the group's previous row, even if it is null."""
    lagged = _prefix_scan(
        rows,
        keys,
        order,
        {name: F.struct(column)},
        of_block=lambda value: F.max_by(value, F.struct(*order)),
        running=F.last,
        combine=F.coalesce,
    )
    return lagged.withColumn(name, F.col(name)[column])


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    of_block: Callable[[Column], Column],
    running: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate each value over the group's preceding rows (an exclusive prefix scan).

    ``of_block`` aggregates a group's rows within a block, ``running`` aggregates over preceding rows or
    blocks, and ``combine`` merges the block-local result with the carry-in from preceding blocks.
    """
    # Range boundaries are sampled, so materialize the blocks to keep them consistent across both reads.
    blocks = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            _BLOCK_COLUMN, F.spark_partition_id()
        )
    )
    num_partitions = max(
        blocks.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    )
    blocks = blocks.withColumn(
        "_group", F.struct(*keys) if keys else F.col(_BLOCK_COLUMN) >= 0
    )

    preceding_blocks = _preceding_rows_window(["_group"], [_BLOCK_COLUMN])
    carry_in = F.struct(
        *[running(F.col(name)).over(preceding_blocks).alias(name) for name in values]
    )
    carry_in_df = (
        blocks.groupBy("_group", _BLOCK_COLUMN)
        .agg(*[of_block(value).alias(name) for name, value in values.items()])
        .select(
            "_group",
            _BLOCK_COLUMN,
            F.when(F.count("*").over(preceding_blocks) > 0, carry_in).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )

    preceding_rows = _preceding_rows_window([_BLOCK_COLUMN, *keys], order)
    partitioned_by_block = blocks.repartitionById(num_partitions, _BLOCK_COLUMN)
    return partitioned_by_block.join(
        F.broadcast(carry_in_df), ["_group", _BLOCK_COLUMN], "left"
    ).select(
        *rows.columns,
        *[
            combine(running(value).over(preceding_rows), F.col("_carried")[name]).alias(
                name
            )
            for name, value in values.items()
        ],
    )
