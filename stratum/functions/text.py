"""Text normalisation used when comparing labels that arrive with mixed case or padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(label: Column) -> Column:
    """Label trimmed of spaces and lower-cased, for case-insensitive comparison."""
    return F.lower(F.trim(label))


def same(left: Column, right: Column) -> Column:
    """NULL-safe equality: NULL equals NULL, otherwise exact text."""
    return left.eqNullSafe(right)
