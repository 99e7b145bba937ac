"""Numeric and timestamp expressions. Arguments are column names or SQL fragments."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr

_SECONDS_PER_DAY = 86_400


def squared_distance(x1: str, y1: str, x2: str, y2: str) -> Column:
    """Return squared Euclidean distance as a double, so 32-bit coordinates cannot overflow it."""
    return expr(f"pow(bigint({x1}) - {x2}, 2) + pow(bigint({y1}) - {y2}, 2)")


def exact_squared_distance(x1: str, y1: str, x2: str, y2: str) -> str:
    """Return SQL for squared distance as a decimal, to order distances beyond double precision."""
    deltas = (f"cast({a} - {b} AS DECIMAL(18, 0))" for a, b in ((x1, x2), (y1, y2)))
    return f"({' + '.join(f'{delta} * {delta}' for delta in deltas)})"


def exact_sum(value: str, weight: str = "weight") -> Column:
    """Return a weighted integer sum in 38 digits, avoiding overflow and order-dependent error."""
    return expr(f"sum(cast({value} AS DECIMAL(38, 0)) * {weight})")


def truncated_mean(value: str, weight: str = "weight") -> Column:
    """Return the weighted mean of integers, truncated toward zero."""
    return call_function("div", exact_sum(value, weight), F.sum(weight))


def signed_log(value: str) -> str:
    """Return SQL for the inverse hyperbolic sine, a log transform that handles zero and negatives.

    It is applied to the absolute value because ``asinh`` of a large negative number becomes
    infinite through floating-point cancellation.
    """
    return f"(sign({value}) * asinh(abs(double({value}))))"


def deterministic_uniform(seed: int, *keys: str) -> Column:
    """Return a pseudorandom number strictly between 0 and 1, derived only from the seed and keys.

    A retried task produces the same values, which ``rand`` does not guarantee after a shuffle.
    """
    hash_bits = f"shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 12)"
    return expr(f"({hash_bits} + 0.5D) / {2**52}D")


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_days = f"floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})"
    return expr(f"date_from_unix_date(int({epoch_days}))")
