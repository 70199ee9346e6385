"""Common expression helpers: let bindings, literals, percentages and timestamps."""

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    from_json,
    hour,
    lit,
    make_dt_interval,
    transform,
    trunc,
    try_element_at,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), body)[0]


def first_non_null_result(items: Column, func: Callable[[Column], Column]) -> Column:
    """Return the first non-null string produced by ``func``, skipping the remaining items."""
    null_string = lit(None).cast("string")
    return aggregate(items, null_string, lambda acc, item: coalesce(acc, func(item)))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null. Can be chained with ``otherwise``."""
    (name, condition), *remaining = conditions.items()
    case_expr = when(condition, name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, which Spark constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def string_array_literal(values: Sequence[str]) -> Column:
    return nested_literal(values, "array<string>")


def look_up(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return try_element_at(nested_literal(mapping, "map<string,string>"), key)


def named_struct(**fields: Column | str | int | None) -> Column:
    """Build a struct of named columns and literals. Unlike ``F.struct``, strings are literals."""
    return F.named_struct(*(lit(part) for field in fields.items() for part in field))


def is_true(flag: Column) -> Column:
    """Return the flag, treating null as false."""
    return flag.eqNullSafe(True)


def percent(part: Column, total: Column, decimals: int | None = None) -> Column:
    """Return ``100 * part / total``, or 0 if ``total`` is null or not positive.

    Rounds half up using integer arithmetic, so ties are unaffected by floating-point error.
    """
    if decimals is None:
        percentage = part * 100.0 / total
    else:
        scale = 10**decimals
        percentage = (
            call_function("div", part * (200 * scale) + total, total * 2) / scale
        )
    return when(total > 0, percentage).otherwise(0.0)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would shift hours that fall in a DST gap."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))
