"""Mergeable sketches for one-pass distinct counts.

``hll_sketch_agg`` builds an Apache DataSketches HLL sketch per group. Partial
sketches are merged map-side, so a hot group costs one sketch per task, and a
sketch's size is bounded by ``2 ** lg_k`` registers whatever the group's size.
Small groups stay in the sketch's exact coupon modes, so small counts come out
exact after rounding. The relative standard error is about
``1.04 / sqrt(2 ** lg_k)``: 0.8% at ``lg_k = 14``, 0.18% at ``lg_k = 19``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lg_k_for(relative_error: float, sigmas: float = 5.0) -> int:
    """Smallest ``lg_k`` whose standard error times ``sigmas`` stays within ``relative_error``."""
    lg_k = max(4, math.ceil(2 * math.log2(1.04 * sigmas / relative_error)))
    if lg_k > 21:
        raise ValueError(f"no sketch is large enough for a relative error of {relative_error}")
    return lg_k


def distinct_estimate(
    df: DataFrame, group_col: str, value_col: str, out_col: str, relative_error: float = 0.05
) -> DataFrame:
    """``(group_col, out_col)``: estimated distinct non-NULL ``value_col`` per group.

    Groups with a NULL key are left out; a group whose values are all NULL
    gets 0.
    """
    lg_k = lg_k_for(relative_error)
    return (
        df.where(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value_col), lg_k)).cast("double").alias(out_col))
    )


def top_k_estimate(
    df: DataFrame, group_col: str, value_col: str, out_col: str, k: int, relative_error: float = 0.01
) -> DataFrame:
    """The ``k`` groups with the most distinct ``value_col``, with estimates.

    One aggregation pass builds a sketch per group; the top ``k`` are then
    taken without a global sort (``TakeOrderedAndProject``). Ties are broken by
    the group key.
    """
    est = distinct_estimate(df, group_col, value_col, out_col, relative_error)
    return est.orderBy(F.col(out_col).desc(), F.col(group_col).asc()).limit(k)
