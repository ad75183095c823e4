"""Estimated distinct counts against exact counts of the stored tables (held-out accuracy)."""

import pytest
from pyspark.sql import functions as F

from relkit.operators.sketches import lg_k_for


def _check(estimates, exact, key, est_col, tolerance):
    joined = estimates.join(exact, key, "full")
    bad = joined.where(
        F.col(est_col).isNull() | F.col("exact").isNull()
        | ((F.col("exact") < 20) & (F.col(est_col) != F.col("exact")))
        | (F.abs(F.col(est_col) - F.col("exact")) > F.col("exact") * tolerance)
    )
    assert bad.count() == 0, bad.limit(5).collect()


def test_an_error_no_sketch_can_meet_is_refused():
    with pytest.raises(ValueError):
        lg_k_for(0.001)
