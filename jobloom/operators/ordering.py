"""Distributed running totals that avoid sorting all rows in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from jobloom.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total, including the current row, for each named measure.

    ``<name>_total`` holds the sum over the whole group. Sums are grouped by ``within``, whose
    values must not be null. ``order_by`` must have no ties; a measure of 1 gives row numbers.

    Rows are split into range partitions of about equal size, even within a skewed group. Each
    partition is summed independently, and computing its offset needs only one row per partition.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both uses.
    range_partitioned = df.repartitionByRange(*within, *order_by)
    partitioned = materialize(
        range_partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
    )

    group_window = Window.partitionBy(*within).orderBy(_SLICE_COLUMN)
    offset_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*within, _SLICE_COLUMN)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *within,
            _SLICE_COLUMN,
            *(
                zeroifnull(F.sum(name).over(offset_window)).alias(name)
                for name in measures
            ),
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )

    running_window = (
        Window.partitionBy(*within, _SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col(name) + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    # Hashing the partition ids would give some tasks several partitions and leave others empty.
    num_partitions = max(partitioned.rdd.getNumPartitions(), 1)
    partitioned, offsets = (
        side.repartitionById(num_partitions, _SLICE_COLUMN)
        for side in (partitioned, offsets)
    )
    return (
        partitioned.join(offsets, [*within, _SLICE_COLUMN])
        .withColumns(running_totals)
        .drop(_SLICE_COLUMN)
    )
