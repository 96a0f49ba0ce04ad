"""Scalar column helpers.

All helpers return Catalyst expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def money(c: Column) -> Column:
    """Money totals are reported as decimal(38,2)."""
    return c.cast(MONEY)


def ratio(numer: Column, denom: Column) -> Column:
    """numer / denom as a double; NULL when denom is 0 or NULL.

    Used for averages of decimals: the exact decimal sum is converted once and
    divided once, so the value does not depend on summation order.
    """
    return F.when(denom != 0, numer.cast("double") / denom.cast("double"))


def round_half_up_div(numer: Column, denom: Column, scale: int) -> Column:
    """numer / denom rounded half away from zero to ``scale`` digits, exactly.

    Both sides are decimals; the quotient is taken at 18 fractional digits
    before the final rounding.  NULL when denom is 0 or NULL.
    """
    q = numer.cast("decimal(38,18)") / denom.cast("decimal(38,0)")
    return F.when(denom != 0, F.round(q, scale))


def capitalize(c: Column) -> Column:
    """Upper-case the first character and lower-case the rest (not per word)."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def full_name(first: str | Column, last: str | Column, sep: str = " ") -> Column:
    """first || sep || last; NULL when either part is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(first, F.lit(sep), last)


def bucketize(c: Column, bounds: Sequence[tuple[float, str]], otherwise: str, null_label: str | None = None) -> Column:
    """Label by the first bound the value is below; NULL gets ``null_label``."""
    expr = F.when(c.isNull(), F.lit(null_label)) if null_label is not None else None
    for bound, label in bounds:
        expr = F.when(c < bound, F.lit(label)) if expr is None else expr.when(c < bound, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Join an array of strings in ascending (code point) order."""
    return F.array_join(F.array_sort(values), sep)


def array_pick(arr: Column, index: int) -> Column:
    """The 1-based ``index``-th element of an array; NULL when out of range."""
    return F.try_element_at(arr, F.lit(index))
