"""Exact money arithmetic.

Amounts arrive as doubles. Summing doubles gives answers that depend on the order
of addition, which differs between runs and engines. Sums are taken as
DECIMAL(18,2), i.e. exactly in cents, and returned as double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def exact_sum(amount: Column) -> Column:
    """Exact sum in cents returned as double; NULLs ignored, NULL when all are NULL."""
    return F.sum(amount.cast(CENTS)).cast("double")
