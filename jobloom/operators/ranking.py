"""Label counting and ranking operators shared by most reports."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    row_number,
    when,
)

from jobloom.functions.basic import nested_literal, percent, named_struct
from jobloom.operators.shaping import union_by_name

_RANKINGS_BY_FIELD = (
    "map<string, array<struct<name: string, `limit`: int, `order`: array<string>, "
    "ignore: array<string>, count_null: boolean, shares: boolean, decimals: int>>>"
)


@dataclass(frozen=True)
class Ranking:
    """Configuration for one report: which field of the label counts to rank, and how."""

    name: str
    field: str
    # Maximum number of labels to return. Omit only for low-cardinality fields.
    limit: int | None = None
    # Labels to list first, in this order, instead of sorting by count.
    order: Sequence[str] = ()
    # Labels to exclude. Null is also excluded unless ``count_null`` is set.
    ignore: Sequence[str] = ()
    count_null: bool = False
    # Whether to include percentages, and the number of decimals to round them to, if any.
    shares: bool = True
    decimals: int | None = None


def single_label_array(label: str | Column, condition: Column | None = None) -> Column:
    """Wrap ``label`` in an array where ``condition`` holds (by default, where it is non-null)."""
    return when(isnotnull(label) if condition is None else condition, array(label))


def tally(*sources: tuple[DataFrame, Mapping[str, Column]]) -> DataFrame:
    """Compute the count ``n`` per ``field`` and ``label`` in one scan per source and one shuffle.

    Each source pairs a DataFrame with its fields, given as label arrays; duplicates are counted.
    The ``is_base`` row counts a field's non-null arrays and is the denominator for percentages.
    """

    def unpivot_fields(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
        entries = (
            named_struct(field=name, labels=labels) for name, labels in fields.items()
        )
        return df.select(inline(array(*entries)))

    return (
        union_by_name(unpivot_fields(*source) for source in sources)
        .selectExpr(
            "field", "posexplode(concat(array(''), labels)) as (position, label)"
        )
        .selectExpr("field", "position = 0 as is_base", "label")
        .groupBy("field", "is_base", "label")
        .agg(count("*").alias("n"))
    )


def rank_labels(counts: DataFrame, *rankings: Ranking) -> DataFrame:
    """Rank label counts, returning ``report``, ``rank``, ``label``, ``n`` and ``pct``.

    Ties are broken by label, with nulls last.
    """
    limited = [ranking for ranking in rankings if ranking.limit is not None]
    unlimited = [ranking for ranking in rankings if ranking.limit is None]
    return union_by_name(
        _compute_ranks(counts, group) for group in (limited, unlimited) if group
    )


def top(df: DataFrame, limit: int, *order_by: str | Column) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank``. Each task emits at most that many rows."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("rank"), "*")


def _compute_ranks(counts: DataFrame, rankings: Sequence[Ranking]) -> DataFrame:
    by_field = defaultdict(list)
    for ranking in rankings:
        by_field[ranking.field].append(asdict(ranking))
    # Sort each report's base row ahead of rank 1 so that first(n) returns the denominator.
    window_sql = """(
        partition by name
        order by is_base desc, priority desc, label nulls last
        rows unbounded preceding
    )"""
    priority_sql = (
        "if(size(`order`) > 0, zeroifnull(array_position(reverse(`order`), label)), n)"
    )
    ranked = (
        counts.select(
            "*", inline(nested_literal(by_field, _RANKINGS_BY_FIELD)[col("field")])
        )
        .filter("is_base or coalesce(not array_contains(ignore, label), count_null)")
        .selectExpr("*", f"{priority_sql} as priority")
        .selectExpr(
            "*",
            f"row_number() over {window_sql} as place",
            f"first(n) over {window_sql} as base",
        )
    )
    if rankings[0].limit is not None:
        # A constant limit lets each task prune lower-ranked rows before the shuffle.
        max_limit = max(ranking.limit for ranking in rankings)
        ranked = ranked.filter(
            f"place <= {int(max_limit) + 1} and place <= `limit` + 1"
        )

    pct_exprs = (
        when(
            col("decimals").eqNullSafe(decimals),
            percent(col("n"), col("base"), decimals),
        )
        for decimals in dict.fromkeys(ranking.decimals for ranking in rankings)
    )
    return (
        ranked.filter("not is_base")
        .withColumn("pct", when(col("shares"), coalesce(*pct_exprs)))
        .selectExpr("name as report", "place - 1 as rank", "label", "n", "pct")
    )
