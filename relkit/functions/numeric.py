"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_mean(total: Column | str, count: Column | str, scale: int = 2,
                 dtype: str = "decimal(16,2)") -> Column:
    """Exact decimal mean ``total / count`` rounded half away from zero.

    ``avg`` on decimals rounds to six places first, which can move a value
    across a half-cent boundary; dividing the exact sum avoids that. NULL when
    the count is zero.
    """
    return F.round(F.try_divide(_col(total), _col(count)), scale).cast(dtype)


def too_wide(c: Column | str, precision: int, scale: int) -> Column:
    """True when a number, rounded half away from zero, does not fit ``NUMERIC(precision, scale)``. NULL fits."""
    return F.coalesce(F.abs(F.round(_col(c), scale)) >= F.lit(10 ** (precision - scale)), F.lit(False))


def bill_band(c: Column | str) -> Column:
    """``Low`` up to 20, ``Medium`` up to 30, otherwise ``High`` (unknown bills included)."""
    bill = _col(c)
    return (
        F.when(bill <= 20, F.lit("Low"))
        .when(bill <= 30, F.lit("Medium"))
        .otherwise(F.lit("High"))
    )
