"""Running aggregates and lag over groups that are too large for one task.

A window function processes each group in a single task. These operators instead split a group into consecutive
blocks, apply the window within each block, and propagate one summary row per block to the following blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightledger.operators.filters import add_pushdown_barrier
from nightledger.sources.scratch import written


def _preceding_rows_window(partition_by: str, order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_blocks(df: DataFrame, keys: Sequence[str], block_id: Column) -> DataFrame:
    # Struct comparison is null-safe, so the join and the window can share one key column and one shuffle.
    group_key = F.struct(*keys) if keys else F.lit(0)
    rows = df.withColumn(
        "_block", F.struct(group_key.alias("group"), block_id.alias("number"))
    )
    # The barrier makes the summary and detail branches read the same columns, so Spark reuses upstream shuffles.
    return add_pushdown_barrier(rows, *rows.columns)


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, block_id: Column, value_col: str
) -> DataFrame:
    """Add sums of `value_col` over the group's preceding rows (`total_before`) and all its rows (`group_total`).

    `order_by` must be unique within a group, and `block_id` must be non-decreasing in that order.
    """
    rows = _assign_blocks(df, keys, block_id)
    block_sums = (
        rows.groupBy("_block")
        .agg(F.sum(value_col).alias("_sum"))
        .select("_block", "_block.*", "_sum")
    )
    block_offsets = block_sums.select(
        "_block",
        F.sum("_sum").over(_preceding_rows_window("group", "number")).alias("_carried"),
        F.sum("_sum").over(Window.partitionBy("group")).alias("group_total"),
    )
    total_before = F.zeroifnull("_carried") + F.zeroifnull(
        F.sum(value_col).over(_preceding_rows_window("_block", order_by))
    )
    return (
        rows.join(block_offsets, "_block")
        .withColumn("total_before", total_before)
        .drop("_block", "_carried")
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: str, block_id: Column, value_col: str
) -> DataFrame:
    """Add `max_before`, the maximum `value_col` over the group's preceding rows. Arguments as in `running_total`."""
    rows = _assign_blocks(df, keys, block_id)
    block_maxima = (
        rows.groupBy("_block")
        .agg(F.max(value_col).alias("_max"))
        .select("_block", "_block.*", "_max")
    )
    preceding_maxima = block_maxima.select(
        "_block",
        F.max("_max").over(_preceding_rows_window("group", "number")).alias("_carried"),
    )
    max_before = F.greatest(
        "_carried", F.max(value_col).over(_preceding_rows_window("_block", order_by))
    )
    return (
        rows.join(preceding_maxima, "_block")
        .withColumn("max_before", max_before)
        .drop("_block", "_carried")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row in the group, or null for the first row.

    `order_by` must be unique within a group. Blocks are range partitions of roughly equal size, regardless of
    skew. Their boundaries are sampled, so the partitioned rows are materialized before being read twice.
    """
    rows = written(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    group_key = F.struct(*keys).alias("group")
    values = F.struct(*columns).alias("values")
    last_rows = rows.groupBy("_block").agg(
        F.max(F.struct(group_key, F.struct(*order_by), values)).alias("_tail")
    )
    # This unpartitioned window only processes one row per range partition.
    previous_last_rows = last_rows.withColumn(
        "_tail", F.lag("_tail").over(Window.orderBy("_block"))
    )
    previous = F.coalesce(
        F.lag(values).over(Window.partitionBy("_block", *keys).orderBy(*order_by)),
        F.when(F.col("_tail.group") == group_key, F.col("_tail.values")),
    )
    return (
        rows.join(F.broadcast(previous_last_rows), "_block")
        .withColumn("previous", previous)
        .drop("_block", "_tail")
    )
