"""Exact decimal arithmetic for report figures.

Spark truncates the scale of wide decimal quotients (to at least six places), so
``round(a / b, 2)`` can round twice and land on the wrong cent.  The helpers
here divide once, in integers, and round half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def estimated_quotient(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` in units of ``1/10**scale``, as a double; NULL when ``den`` is zero."""
    return F.try_divide(num.cast("double") * 10**scale, den.cast("double"))


def rounded_quotient(num: Column, den: Column, scale: int = 2, estimate: Column | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Works for integer and decimal operands of any sign.  NULL when either side is
    NULL or ``den`` is zero.  The result is a decimal with ``scale`` places.

    With ``f = 10**scale``, the quotient in units of ``1/f`` is ``(2*f*num + h) div (2*den)``,
    where ``h`` is ``den`` with the sign that moves the quotient away from zero; Spark's
    ``div`` on decimals is exact and cuts towards zero.

    That is slow, so it is kept for quotients near a half and for huge ones; where all others
    round to is settled by ``estimated_quotient``.  Give that as ``estimate`` where it has a
    column of its own, which keeps compiled code short.
    """
    estimate = estimated_quotient(num, den, scale) if estimate is None else estimate
    nearest = F.rint(estimate)
    # The estimate's own error grows with it.
    unsettled = F.abs(estimate - nearest) + F.abs(estimate) * 1e-14 >= 0.499
    half = F.when(estimate < 0, -den).otherwise(den)
    exact = F.call_function("div", num * (2 * 10**scale) + half, den * 2)
    quotient = F.when(unsettled, exact).otherwise(nearest.cast("bigint"))
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(T.DecimalType(scale + 1, scale))
    return quotient.cast(T.DecimalType(20, 0)) * unit


def to_money(col: Column) -> Column:
    """Cast to the published money type, ``DECIMAL(20,2)``."""
    return col.cast(T.DecimalType(20, 2))
