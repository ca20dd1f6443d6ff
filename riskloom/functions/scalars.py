"""Scalar Column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c) -> Column:
    """Cent-valued double as an exact decimal, so sums and differences do not drift."""
    return _col(c).cast(MONEY)


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero on the exact decimal value of ``c``.

    Decimal inputs round exactly; callers keep money and ratios in decimal
    until this point.
    """
    return F.round(_col(c), digits)


def ratio_or_zero(num, den) -> Column:
    """num / den as a double, 0 when den is 0 (the precision/recall convention)."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def percent(num, den, digits: int | None = None) -> Column:
    """100 x num / den computed in exact decimals, optionally rounded half up."""
    value = F.try_divide(_col(num).cast("decimal(20,0)") * F.lit(100),
                         _col(den).cast("decimal(20,0)"))
    if digits is not None:
        value = F.round(value, digits)
    return value.cast("double")


def money_percent(num, den, digits: int = 4) -> Column:
    """100 x num / den of two sums of money, rounded once, half away from zero.

    Works on whole cents: the quotient is an exact integer division, so no digit is lost before
    rounding.  NULL when either sum is NULL or den is 0.
    """
    top, bottom = [F.abs(_col(c) * 100).cast("decimal(28,0)") for c in (num, den)]
    top = top * F.lit(2 * 10 ** (digits + 2)) + bottom
    whole = (top - top % (bottom * 2)) / (bottom * 2)
    value = F.signum(_col(num)) * F.signum(_col(den)) * whole.cast("double") / 10 ** digits
    return F.when(_col(den) != 0, value)


def cycle_position(time, period: int = 24) -> Column:
    """Position of an integer time in a cycle, e.g. hour of day from an hourly step."""
    return F.pmod(_col(time), F.lit(period)).cast("int")


def in_positions(time, positions, period: int = 24) -> Column:
    """1 when the cycle position is one of ``positions``, else 0."""
    return F.when(cycle_position(time, period).isin(list(positions)), 1).otherwise(0)


def utc_timestamp(text) -> Column:
    """Instant of an ISO-8601 text, honouring its offset or Z suffix; NULL when unparseable."""
    return F.coalesce(
        F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(_col(text)),
    )


def utc_date(text) -> Column:
    """UTC calendar date of an ISO-8601 timestamp text."""
    return F.to_date(utc_timestamp(text))


def date_parts(date_text) -> tuple[Column, Column]:
    """Year and two-digit month of an ISO date held as text."""
    c = _col(date_text)
    return F.substring(c, 1, 4), F.substring(c, 6, 2)


def outcome_text(success, kind) -> Column:
    """Nullable boolean and nullable string joined in Python spelling: 'True ASDS', 'None None'."""
    s = _col(success)
    word = F.when(s.isNull(), F.lit("None")).when(s, F.lit("True")).otherwise(F.lit("False"))
    return F.concat(word, F.lit(" "), F.coalesce(_col(kind), F.lit("None")))


def haversine_km(lat1, lon1, lat2, lon2, radius: float = 6373.0) -> Column:
    """Great-circle distance in km between points given in degrees.

    The inner term is clamped to [0, 1] so rounding never takes sqrt of a
    negative number.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
