"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_strict(*parts: Column | str) -> Column:
    """``a || b``: NULL when any part is NULL; numbers are written in decimal digits."""
    return F.concat(*[_col(p).cast("string") for p in parts])


def concat_skip_null(*parts: Column | str) -> Column:
    """``CONCAT(a, b, ...)``: NULL parts are skipped, the result is never NULL."""
    return F.concat_ws("", *[_col(p).cast("string") for p in parts])


def overlong(c: Column | str, limit: int) -> Column:
    """True when a text value does not fit ``VARCHAR(limit)``/``CHAR(limit)``.

    Trailing blanks may be cut to fit, so they are removed first; leading
    blanks count. Length is in characters (code points). NULL fits.
    """
    return F.coalesce(F.length(F.rtrim(_col(c))) > F.lit(limit), F.lit(False))


def prefix_summary(c: Column | str, n: int = 10, suffix: str = "...") -> Column:
    """First ``n`` characters plus ``suffix``; a NULL text gives the suffix alone."""
    return F.coalesce(F.concat(F.left(_col(c), F.lit(n)), F.lit(suffix)), F.lit(suffix))


def text_after(c: Column | str, marker: str, skip: int) -> Column:
    """Text from position ``instr(c, marker) + skip`` (1-based) to the end.

    Empty when that position lies past the end. The caller keeps only rows
    that contain ``marker``, so the start is always at least 1 and Spark's
    counting of negative starts from the end never applies.
    """
    col = _col(c)
    start = F.instr(col, marker) + F.lit(skip)
    return F.when(start > F.length(col), F.lit("")).otherwise(
        F.substr(col, start, F.length(col) - start + F.lit(1))
    )
