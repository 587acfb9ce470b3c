"""Price arithmetic with the rounding that store pages display.

A suggested price is ``price * (1 + pct / 100)`` in doubles, shown with two
decimals. Display rounding works on the exact binary value of the double, so
10.50 less 5% (9.974999999999999...) shows 9.97 where decimal rounding would
give 9.98. Exact half-cent ties can only occur when ``x * 8`` is a whole
number; there ``round`` (half up) is exact. Elsewhere ``format_number`` rounds
the exact binary value, which has no ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents_exact(x: Column) -> Column:
    """Round a double to cents by its exact binary value, ties away from zero."""
    tie_possible = F.floor(x * 8) == x * 8
    formatted = F.call_function("format_number", x, F.lit("0.00")).cast("double")
    return F.when(x.isNull(), None).when(tie_possible, F.round(x, 2)).otherwise(formatted)


def reprice(price: Column, pct) -> Column:
    """The price changed by ``pct`` percent, rounded for display.

    A null price gives 0, as a missing price counts as zero in the markdown
    suggestion.
    """
    pct_col = pct if isinstance(pct, Column) else F.lit(float(pct))
    x = F.coalesce(price.cast("double"), F.lit(0.0)) * (F.lit(1.0) + pct_col.cast("double") / F.lit(100.0))
    return round_cents_exact(x)
