"""Exact numeric helpers.

Spark rounds decimals half-up but rounds doubles through their shortest text
form, and decimal division keeps only a few fractional digits, so a mean such as
``201 / 200`` can round differently depending on the path. Reports here round
means exactly: the sum and count stay integral and the half-up rounding is done
with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used when free text is read as a number. Eight fractional digits
# keep every price and score in the feeds exact.
PARSE_DECIMAL = "decimal(38,8)"
PARSE_SCALE = 8


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as double.

    ``num`` and ``den`` must be integral (long or scale-0 decimal); ``den`` > 0.
    NULL when ``den`` is NULL or not positive.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scaled = F.abs(n) * F.lit(2 * 10 ** places) + d
    two_d = d * F.lit(2)
    quotient = ((scaled - F.pmod(scaled, two_d)) / two_d).cast("double")
    value = quotient / F.lit(float(10 ** places))
    signed = F.when((n < 0) & (quotient > 0), -value).otherwise(value)
    return F.when(d > 0, signed)


def mean_half_up(total: Column, count: Column, places: int, total_scale: int = 0) -> Column:
    """Exact mean of values whose sum is ``total`` (a decimal with ``total_scale``
    fractional digits, or an integer when 0), rounded half up to ``places``."""
    unit = 10 ** total_scale
    num = (total * F.lit(unit)).cast("decimal(38,0)") if total_scale else total
    den = count.cast("decimal(38,0)") * F.lit(unit) if total_scale else count
    return ratio_half_up(num, den, places)


def column_mean(values: Column, count: Column, places: int) -> Column:
    """The sum of ``values`` (of type ``PARSE_DECIMAL``) by ``count``, exact and rounded half up. Sums of
    24 digits or more, as a mistyped price can cause, are too large for that and use doubles."""
    total = F.try_sum(values)
    exact = mean_half_up(total, count, places, PARSE_SCALE)
    return F.when(F.abs(total) < F.lit(1e24).cast(PARSE_DECIMAL), exact) \
        .otherwise(F.round(F.sum(values.cast("double")) / count, places))


def decimal_or_null(text: Column) -> Column:
    """Read text as a decimal number (sign, fraction and exponent allowed); NULL if not one."""
    return _try_cast(text, PARSE_DECIMAL)


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def whole_number_or_zero(text: Column) -> Column:
    """Text read as a whole number (long); 0 when it is NULL or not a whole number."""
    return F.coalesce(_try_cast(text, "long"), F.lit(0).cast("long"))


def kept_number_or_zero(text: Column, keep: str = "0-9.") -> Column:
    """Keep only the characters in ``keep`` (a regex class body), read the rest as a
    decimal; 0 when nothing readable is left. Signs and units are lost on purpose:
    ``-3.5`` gives 3.5 and ``3天2晚`` gives 32, matching how the feeds were loaded."""
    kept = F.regexp_replace(text, f"[^{keep}]", "")
    return F.coalesce(_try_cast(kept, PARSE_DECIMAL), F.lit(0).cast(PARSE_DECIMAL))


def kept_double(text: Column) -> Column:
    """The digits and dots of a text read as one number; NULL if they are none."""
    return _try_cast(F.regexp_replace(text, "[^0-9.]", ""), "double")


def digits_long_or_zero(text: Column) -> Column:
    """The digits of the text as one whole number; 0 when there are none."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.coalesce(_try_cast(digits, "long"), F.lit(0).cast("long"))


def amount(text: Column, type_name: str = "double") -> Column:
    """The first number in a text, read as it is meant: ``-3.5元`` is -3.5, ``1,200`` is 1200, ``1.2万`` is
    12000 and ``免费`` (free) is 0. NULL if there is none, if it has several points, or if it doesn't fit
    into the type."""
    number = r"(-?)(?<![0-9.])([0-9][0-9.]*)(万?)"
    plain = F.translate(text, ",", "")
    run = F.regexp_extract(plain, number, 2)
    unit = F.when(F.regexp_extract(plain, number, 3) == "", "").otherwise("e4")
    value = F.concat(F.regexp_extract(plain, number, 1), run, unit).try_cast(type_name)
    return F.when(run != "", value).when(plain.contains("免费"), F.lit(0).cast(type_name))
