"""DataFrame reshaping helpers shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, max_by, struct

from jobloom.functions.basic import named_struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def unpivot_summary(
    summary: DataFrame, metrics: Mapping[str, Column], *passthrough_cols: str
) -> DataFrame:
    """Unpivot a single-row summary into ``rank``, ``label`` and ``value`` rows, in metric order."""
    rows = (
        named_struct(rank=rank, label=label, value=value)
        for rank, (label, value) in enumerate(metrics.items(), start=1)
    )
    return summary.select(inline(array(*rows)), *passthrough_cols)


def get_latest_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key. Map-side aggregation prevents skew from hot keys."""
    values = struct(*(column for column in rows.columns if column != key))
    latest = max_by(values, struct(*order_by)).alias("latest")
    return rows.groupBy(key).agg(latest).select(key, "latest.*")


def with_membership(rows: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a boolean column per named table, true if that table contains the row's unique ``id``."""
    for flag_col, table in tables.items():
        rows = rows.join(table.select("id", lit(True).alias(flag_col)), "id", "left")
    return rows.fillna(False, list(tables))


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns to ``rows``, evaluating each only once.

    With a plain projection, predicate pushdown would copy the whole expression into every filter
    on such a column. Wrapping the columns in a generator prevents this.
    """
    return rows.select("*", inline(array(named_struct(**columns))))
