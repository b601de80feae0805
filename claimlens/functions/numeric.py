"""Parsing of numeric text and exact decimal arithmetic.

Release files deliver numbers as text. Only a plain decimal converts: optional minus sign,
digits, optional point and digits, after trimming surrounding spaces. Anything else
(``1,234.56``, ``NA``, ``*``) becomes NULL, never zero: NULL means "suppressed".
Rounding is always half away from zero, which is what Spark's decimal casts and ``round`` do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

MONEY = "decimal(12,2)"


def is_plain_decimal(text: Column) -> Column:
    """True when the trimmed text is a plain decimal; NULL for NULL."""
    return F.trim(text).rlike(PLAIN_DECIMAL)


def is_bad_number(text: Column) -> Column:
    """True for a non-NULL cell that would load as NULL (counted by the load audit)."""
    return text.isNotNull() & ~is_plain_decimal(text)


def parse_decimal(text: Column, precision: int = 12, scale: int = 2) -> Column:
    """Plain decimal text to ``decimal(precision, scale)``, rounded half away from zero.

    The cast from text rounds once, on the exact value; values too large for the type
    load as NULL like any other unusable cell.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast(f"decimal({precision},{scale})"))


def parse_whole(text: Column) -> Column:
    """Plain decimal text to a whole ``bigint``, rounded half away from zero (``45.5`` -> 46)."""
    return parse_decimal(text, 20, 0).try_cast("bigint")


def round_half_away_ratio(num: Column, num_scale: int, den: Column, den_scale: int, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Spark's decimal division keeps six places, so rounding its result again can round twice
    (0.0049996 -> 0.005000 -> 0.01). Instead both sides are scaled to integers ``N`` and
    ``D`` and the rounded quotient is ``(2|N| + |D|) div (2|D|)`` with the sign put back.
    The integer division uses an exact decimal remainder, so it cannot overflow silently.
    NULL when either side is NULL or the denominator is zero.
    """
    shift = scale + den_scale - num_scale
    n = (num * F.lit(10 ** num_scale)).cast("decimal(38,0)")
    if shift > 0:
        n = (n * F.lit(10 ** shift)).cast("decimal(38,0)")
    d = (den * F.lit(10 ** den_scale)).cast("decimal(38,0)")
    if shift < 0:
        d = (d * F.lit(10 ** (-shift))).cast("decimal(38,0)")
    top = (F.lit(2) * F.abs(n) + F.abs(d)).cast("decimal(38,0)")
    bottom = (F.lit(2) * F.abs(d)).cast("decimal(38,0)")
    units = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = units * F.signum(n).cast("int") * F.signum(d).cast("int")
    return F.when(d != 0, (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})"))


def scaled_round(value: Column, divisor_power: int, scale: int = 2) -> Column:
    """``round(value / 10**divisor_power, scale)`` exactly: round first, then shift the point."""
    rounded = F.round(value, scale - divisor_power)
    return (rounded / F.lit(10 ** divisor_power)).cast(f"decimal(38,{scale})")


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double; NULL when either is NULL or ``den`` is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_double(value: Column, scale: int) -> Column:
    """Round a double half away from zero, as ``round`` does."""
    return F.round(value.cast("double"), scale)
