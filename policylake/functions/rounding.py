"""Exact rounding for cases where ``round(avg(...))`` is off by one in the last digit."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, try_divide, when

_VELTKAMP_SPLITTER = 2.0**27 + 1


def divide_half_up(
    dividend: Column, divisor: Column, precision: int, scale: int
) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the divisor is 0.

    The intermediate quotient has 18 decimal places, enough to avoid double-rounding errors as long
    as ``divisor * 10**scale`` is below 10**18.
    """
    quotient = try_divide(dividend.cast("decimal(20,0)"), divisor.cast("decimal(19,0)"))
    return quotient.cast(f"decimal({precision},{scale})")


def percentage(part: Column, total: Column, precision: int = 20) -> Column:
    """Return ``100 * part / total`` rounded to two decimal places."""
    return divide_half_up(part * 100, total, precision, 2)


def scale_and_round_half_even(value: Column, factor: int) -> Column:
    """Round the exact product of a double and ``factor`` to the nearest integer, ties to even.

    A floating-point product can be a tie when the exact product is not. The sign of its rounding
    error, computed by splitting the double into high and low parts (Dekker, 1971), breaks the tie.
    ``factor`` must be below 2**26.
    """
    product = value * factor
    scaled = value * _VELTKAMP_SPLITTER
    high_part = scaled - (scaled - value)
    error = (high_part * factor - product) + (value - high_part) * factor
    nearest = rint(product)
    is_tie = F.abs(product - nearest) == 0.5
    return when(is_tie, rint(product + signum(error) * 0.25)).otherwise(nearest)
