"""Keyed merges and change feeds over plain DataFrames.

``upsert`` is SQL ``MERGE … WHEN MATCHED UPDATE ALL WHEN NOT MATCHED INSERT ALL``
without deletes. With a recency ranking, the newer of the stored and incoming rows
wins, so late, stale versions never overwrite newer ones and the merge is
idempotent and independent of how the input was split into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.dedup import latest

INSERT = "insert"
DELETE = "delete"
UPDATE_BEFORE = "update_preimage"
UPDATE_AFTER = "update_postimage"


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           recency: Sequence[Column | str] | None = None) -> DataFrame:
    """Target with source rows merged in by key.

    Without ``recency`` the source row replaces a matched target row. With it, the row
    ranking highest on ``recency`` (the rest of the row breaking ties) is kept.
    NULL keys never match, as in SQL ``MERGE``; drop them first.
    """
    source = source.select(*target.columns)
    if recency is None:
        kept = target.join(source.select(*keys).distinct(), list(keys), "left_anti")
        return kept.unionByName(source)
    return latest(target.unionByName(source), keys, recency)


def changes(before: DataFrame, after: DataFrame, keys: Sequence[str],
            compared: Sequence[str], include_deletes: bool = True) -> DataFrame:
    """Row-level changes between two states of a keyed table.

    ``change_type`` is ``insert`` (after only), ``delete`` (before only) or, for keys in
    both whose ``compared`` columns differ (NULL equal to NULL), an ``update_preimage``
    row with the old values and an ``update_postimage`` row with the new ones.
    """
    cols = [c for c in before.columns if c not in keys]
    b = before.select(*keys, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*keys, F.struct(*cols).alias("_a"), F.lit(True).alias("_in_a"))
    return _images(b.join(a, list(keys), "full_outer"), keys, cols, compared, include_deletes)


def changes_between_states(states: DataFrame, keys: Sequence[str], compared: Sequence[str],
                           state: str = "state") -> DataFrame:
    """``changes`` between two states held in one table: ``state`` is 0 in the rows before and
    1 in those after."""
    cols = [c for c in states.columns if c not in (*keys, state)]

    def at(n: int) -> Column:
        return F.max(F.when(F.col(state) == n, F.struct(*cols)))
    pairs = states.groupBy(*keys).agg(at(0).alias("_b"), at(1).alias("_a"))
    here = [F.when(F.col(c).isNotNull(), F.lit(True)).alias(f"_in{c}") for c in ("_b", "_a")]
    return _images(pairs.select("*", *here), keys, cols, compared)


def _images(joined: DataFrame, keys: Sequence[str], cols: Sequence[str], compared: Sequence[str],
            include_deletes: bool = True) -> DataFrame:
    """Change rows from each key's old and new values, ``_b`` and ``_a``."""
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"_b.{c}").eqNullSafe(F.col(f"_a.{c}"))
    in_b = F.col("_in_b").isNotNull()
    in_a = F.col("_in_a").isNotNull()
    images = F.when(~in_b, F.array(F.struct(F.lit(INSERT).alias("t"), F.col("_a").alias("v"))))
    if include_deletes:
        images = images.when(~in_a, F.array(F.struct(F.lit(DELETE).alias("t"),
                                                     F.col("_b").alias("v"))))
    images = images.when(in_a & in_b & differs, F.array(
        F.struct(F.lit(UPDATE_BEFORE).alias("t"), F.col("_b").alias("v")),
        F.struct(F.lit(UPDATE_AFTER).alias("t"), F.col("_a").alias("v"))))
    out = joined.select(*keys, F.explode(images).alias("_c"))
    return out.select(F.col("_c.t").alias("change_type"), *keys,
                      *[F.col(f"_c.v.{c}").alias(c) for c in cols])
