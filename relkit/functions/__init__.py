"""Column expressions where Spark's defaults differ from the declared SQL meaning.

Every helper returns a plain ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from relkit.functions.text import (
    concat_skip_null,
    concat_strict,
    overlong,
    prefix_summary,
    text_after,
)
from relkit.functions.numeric import bill_band, rounded_mean, too_wide

__all__ = [
    "bill_band",
    "concat_skip_null",
    "concat_strict",
    "overlong",
    "prefix_summary",
    "rounded_mean",
    "text_after",
    "too_wide",
]
