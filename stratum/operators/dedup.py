"""Pick one row per key: latest-wins and earliest-wins deduplication.

Both are a single hash aggregation of ``max``/``min`` over a struct that starts with
the ranking columns and ends with every other column. That has three effects:

* it is deterministic: rows equal on the ranking columns are decided by the rest
  of the row, so any partitioning of the input gives the same winner;
* Spark combines map-side (partial aggregation), so a hot key is reduced to one row
  per input partition before the shuffle instead of being sorted in one task, as a
  ``row_number()`` window would;
* NULLs rank lowest, so a NULL timestamp loses to any real one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "_winner"


def _ranked_struct(df: DataFrame, keys: Sequence[str], ranking: Sequence[Column | str]) -> Column:
    """Struct of the ranking values followed by every other non-key column.

    A ranking given as a column name is carried once, under its own name; expressions
    are carried as ``_r0``, ``_r1``…, so the shuffled struct holds each column only once.
    """
    fields, used = [], set()
    for i, r in enumerate(ranking):
        if isinstance(r, str) and r not in used and r not in keys:
            fields.append(F.col(r))
            used.add(r)
        else:
            fields.append((F.col(r) if isinstance(r, str) else r).alias(f"_r{i}"))
    rest = [F.col(c) for c in df.columns if c not in keys and c not in used]
    return F.struct(*fields, *rest)


def latest(df: DataFrame, keys: Sequence[str], ranking: Sequence[Column | str],
           **further: Column) -> DataFrame:
    """One row per key: the greatest by ``ranking`` (NULL lowest), remaining columns breaking ties.
    ``further`` are aggregates over all of the key's rows, added under their names."""
    keys = list(keys)
    packed = _ranked_struct(df, keys, ranking)
    winners = df.groupBy(*keys).agg(F.max(packed).alias(_WINNER), *[c.alias(name) for name, c in further.items()])
    return winners.select(*[F.col(c) if c in keys else F.col(f"{_WINNER}.{c}").alias(c) for c in df.columns], *further)


def latest_at(df: DataFrame, keys: Sequence[str], ranking: Sequence[Column | str],
              loaded: Sequence[Column], state: str = "state") -> DataFrame:
    """``latest`` at several moments in one pass over the rows.

    Each of ``loaded`` tells which rows were there at one moment. The result has a row per key
    and moment at which the key was known, with the moment's number in ``state``.
    """
    keys = list(keys)
    packed = _ranked_struct(df, keys, ranking)
    winners = df.groupBy(*keys).agg(*[F.max(F.when(there, packed)).alias(f"_w{i}") for i, there in enumerate(loaded)])
    moments = F.array(*[F.struct(F.lit(i).alias("n"), F.col(f"_w{i}").alias("row")) for i in range(len(loaded))])
    return (winners.select(*keys, F.explode(moments).alias(_WINNER)).where(F.col(f"{_WINNER}.row").isNotNull())
            .select(*[F.col(c) if c in keys else F.col(f"{_WINNER}.row.{c}").alias(c) for c in df.columns],
                    F.col(f"{_WINNER}.n").alias(state)))


def earliest(df: DataFrame, keys: Sequence[str], ranking: Sequence[Column | str],
             **further: Column) -> DataFrame:
    """One row per key: the least by ``ranking``, with NULLs ranking after every value.
    ``further`` are aggregates over all of the key's rows, added under their names."""
    ordered = []
    for r in ranking:
        ordered.extend([(F.col(r) if isinstance(r, str) else r).isNull(), r])
    keys = list(keys)
    packed = _ranked_struct(df, keys, ordered)
    winners = df.groupBy(*keys).agg(F.min(packed).alias(_WINNER), *[c.alias(name) for name, c in further.items()])
    return winners.select(*[F.col(c) if c in keys else F.col(f"{_WINNER}.{c}").alias(c) for c in df.columns], *further)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)
