"""Exact arithmetic on counts and on evenly spaced thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.cleaning import as_column


def widen_count(count: Column | str) -> Column:
    """Cast a count to a decimal wide enough to hold the product of two counts exactly."""
    return as_column(count).cast("decimal(38,0)")


def integer_divide(count: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond double precision."""
    return F.call_function("div", as_column(count), F.lit(divisor))


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return the exact ratio of two counts rounded half to even, or null if ``denominator`` is 0.

    Dividing as doubles first would introduce floating-point error and round some ties the wrong way.
    """
    scaled = widen_count(numerator) * 10**decimals
    divisor = F.nullifzero(widen_count(denominator))
    quotient = integer_divide(scaled, divisor)
    round_up = 2 * (scaled % divisor) + quotient % 2 > divisor
    return (quotient + round_up.cast("int")) / 10**decimals


def count_edges_below(score: Column | str, num_bins: int) -> Column:
    """Count the bin edges (the doubles nearest to 0, 1/num_bins, ..., 1) strictly below a score in [0, 1].

    Floating-point error affects only the nearest edge (``ceil(0.07 * 100)`` is 8), so it is compared directly.
    """
    score = as_column(score)
    nearest_index = F.rint(score * num_bins)
    return nearest_index.cast("int") + (nearest_index / num_bins < score).cast("int")
