"""Column expressions for ranks, link arrays and timestamps."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    pmod,
    transform,
    unix_micros,
    when,
)

INITIAL_RANK = 1.0
# Relative tolerance for floating-point differences caused by summation order.
ROUNDING_TOLERANCE = 1e-12
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400
# 1970-01-01 was a Thursday.
EPOCH_DAYS_AFTER_MONDAY = 3


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < float("inf")


def rank_or_default(rank: Column) -> Column:
    """Replace null or non-finite ranks with `INITIAL_RANK`."""
    return when(is_finite(rank), rank).otherwise(INITIAL_RANK)


def clean_links(links: Column) -> Column:
    """Remove null and empty elements from a link array. A null array becomes empty."""
    return coalesce(F.filter(links, lambda link: link.cast("string") != ""), array())


def has_endpoints() -> Column:
    """Check whether a row is a valid edge, with non-null `src` and `dst`."""
    return col("src").isNotNull() & col("dst").isNotNull()


def period_number(timestamp: Column, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` since the Unix epoch."""
    micros = unix_micros(timestamp)
    period_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def week_start(timestamp: Column) -> Column:
    """Return the Monday that starts a timestamp's UTC week, regardless of the session time zone."""
    epoch_day = period_number(timestamp, SECONDS_PER_DAY).cast("int")
    return date_from_unix_date(
        epoch_day - pmod(epoch_day + EPOCH_DAYS_AFTER_MONDAY, lit(7))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]
