"""Numeric parsing and the rounding rules of the published figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed and with an exponent.
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    """A decimal number read from text; NULL when the text is not a number."""
    c = _c(c)
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def to_int(c: Column | str) -> Column:
    """An integer read from text; NULL when the text is not an integer."""
    return _c(c).try_cast("int")


def ratio_half_up(count: Column | str, total: Column | str, places: int = 4) -> Column:
    """count / total rounded half up to `places` decimals, exactly.

    The rounding runs in integer arithmetic, floor((2 * 10^places * c + n) / 2n),
    so no binary error of a double can move a value across the half: 57/800
    gives 0.0713. NULL when total is NULL or 0.
    """
    count, total = _c(count).cast("long"), _c(total).cast("long")
    scale = 10**places
    num = count * (2 * scale) + total
    den = total * 2
    # num - pmod(num, den) is a multiple of den, so the division is exact.
    steps = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(total != 0, steps.cast("double") / F.lit(float(scale)))


def rounded(c: Column | str, places: int = 9) -> Column:
    """Round for ordering, so sums that differ only by float noise tie."""
    return F.round(_c(c), places)


def percent_text(p: Column | str) -> Column:
    """A share as a percentage with one decimal, rounded half to even: 0.0685 -> '6.8'."""
    value = F.rint(_c(p) * 100 * 10) / 10
    return value.cast("string")
