"""Salted joins that keep partitions balanced when join keys are skewed.

Each row's salt is a hash of its identity columns. The other side is replicated only for the salts
that occur for each key, so rare keys add no overhead and hot keys are spread over many tasks.
These operators read ``rows`` twice; materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

NUM_SALTS = 512

_SALT_COLUMN = "_salt"


def with_group_facts(
    rows: DataFrame,
    key: Sequence[str],
    *facts: Column,
    identity: Sequence[str] = ("id",)
) -> DataFrame:
    """Add the group aggregates ``facts`` to each row, as a skew-safe alternative to a window.

    Aggregates are null for null keys. Groups whose aggregates are all null are not joined back.
    """
    salted = _with_salt(rows, identity)
    groups = salted.groupBy(*key).agg(
        collect_set(_SALT_COLUMN).alias(_SALT_COLUMN), *facts
    )
    non_null_groups = groups.dropna("all", subset=groups.columns[-len(facts) :])
    return _join_by_salt(salted, non_null_groups, key, "left")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    identity: Sequence[str] = ("id",),
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup`` of any size with one row per key."""
    salted = _with_salt(rows, identity)
    salts_per_key = salted.groupBy(*key).agg(
        collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    return _join_by_salt(salted, salts_per_key.join(lookup, list(key)), key, how)


def _with_salt(rows: DataFrame, identity: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        _SALT_COLUMN, pmod(xxhash64(*identity), lit(NUM_SALTS)).cast("int")
    )


def _join_by_salt(
    salted: DataFrame, groups: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    replicated = groups.withColumn(_SALT_COLUMN, explode(_SALT_COLUMN))
    return salted.join(replicated, [*key, _SALT_COLUMN], how).drop(_SALT_COLUMN)
