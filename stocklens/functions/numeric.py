"""Exact rounding of ratios and moments.

Spark's decimal division keeps a bounded number of places in the quotient,
so rounding that quotient again can be off by one in the last digit, and its
decimal ``avg`` rounds before the final rounding too. The helpers here round
a ratio of two exact integers half away from zero with integer arithmetic
only, which is exact at any size, and build sample deviations from exact
moments.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def _lit_int(value: int) -> Column:
    return F.lit(Decimal(value)).cast(_BIG)


def units(col: Column | str, scale: int) -> Column:
    """The unscaled integer of a decimal: 12.34 at scale 2 gives 1234."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * _lit_int(10**scale)).cast(_BIG)


def round_units(num: Column, den: Column, places: int, num_scale: int = 0) -> Column:
    """round(num / den) in units of 10**-places, half away from zero, exactly.

    ``num`` holds integers scaled by 10**num_scale (money in cents has
    num_scale 2) and ``den`` plain integers. The result is a bigint count of
    10**-places units; it is null when ``den`` is zero or either side is null.
    """
    n = num.cast(_BIG)
    d = den.cast(_BIG)
    if places >= num_scale:
        n = n * _lit_int(10 ** (places - num_scale))
    else:
        d = d * _lit_int(10 ** (num_scale - places))
    an = F.abs(n)
    ad = F.abs(d)
    # (2|n| + |d|) div 2|d| is |n|/|d| rounded half up, in integers.
    q = F.when(ad != 0, F.call_function("div", an * _lit_int(2) + ad, ad * _lit_int(2)))
    return F.when((n < 0) != (d < 0), -q).otherwise(q)


def from_units(q: Column, places: int, out: str) -> Column:
    """Turn a count of 10**-places units into a decimal of type ``out``."""
    if places == 0:
        return q.cast(out)
    step = Decimal(1).scaleb(-places)
    return (q.cast("decimal(20,0)") * F.lit(step)).cast(out)


def round_ratio(num: Column, den: Column, places: int, out: str, num_scale: int = 0) -> Column:
    """round(num / den, places) half away from zero as decimal ``out``."""
    return from_units(round_units(num, den, places, num_scale), places, out)


def sample_stddev(n: Column, s: Column, ss: Column) -> Column:
    """Sample standard deviation from count, sum and sum of squares.

    The numerator n * ss - s * s is exact; one double division and a square
    root follow. Null below two values.
    """
    nn = n.cast(_BIG)
    num = nn * ss.cast(_BIG) - s.cast(_BIG) * s.cast(_BIG)
    var = num.cast("double") / (nn * (nn - _lit_int(1))).cast("double")
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def round_double(x: Column, places: int, out: str) -> Column:
    """Round a double half away from zero and type it as decimal ``out``."""
    return F.round(x, places).cast(out)


def lost_units(demanded: str = "qty_demanded", fulfilled: str = "qty_fulfilled") -> Column:
    """Unmet demand of a sales row, not clamped; null if either side is null."""
    return F.col(demanded).cast("bigint") - F.col(fulfilled).cast("bigint")
