"""Rounding of rates to a fixed number of decimal places.

Rates are rounded the way Python's ``round(x, 6)`` does it: on the exact
binary value of the double, with exact ties going to the even digit.  Spark's
``round`` and ``bround`` round the shortest decimal text of the double instead,
so 0.0000035 (stored just below the tie) would become 0.000004.  Java's
``DecimalFormat``, used by ``format_number``, works on the exact binary value
with half-even ties, so formatting and casting back gives Python's result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_exact(col: Column | str, places: int = 6) -> Column:
    """Round a double column to ``places`` decimals on its exact binary value.

    Null stays null; infinities and NaN pass through unchanged because their
    formatted text does not cast back to a number.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(F.format_number(c, places), ",", "")
    finite = ~(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return F.when(c.isNull(), F.lit(None).cast("double")).when(
        finite, text.cast("double")
    ).otherwise(c)
