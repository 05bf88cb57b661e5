"""Type 2 slowly changing dimensions and point-in-time joins.

A dimension holds one row per version of a key: its attributes, an inclusive
``effective_start_date``, an exclusive ``effective_end_date`` (NULL while open) and
``is_current``. A version closes on the day its successor opens.

Three ways to build one:

* ``apply_snapshot`` applies one complete extract to a stored dimension: the
  incremental step a nightly job runs. Only current versions meet the extract;
  closed history passes through untouched.
* ``history_from_snapshots`` folds many extracts at once. It gives the same rows as
  applying them one by one, oldest first, with one windowed pass per key.
* ``history_from_changes`` builds versions from a change log in time order.

Windows here are partitioned by the dimension key, so a task holds one key's
versions: at most one row per extract or per source version of that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "effective_start_date"
END = "effective_end_date"
CURRENT = "is_current"

HALF_OPEN = "half_open"
INCLUSIVE = "inclusive"


def _differs(left_prefix: str, right_prefix: str, tracked: Sequence[str]) -> Column:
    """True when any tracked attribute differs, NULL equal to NULL."""
    out = F.lit(False)
    for c in tracked:
        out = out | ~F.col(f"{left_prefix}{c}").eqNullSafe(F.col(f"{right_prefix}{c}"))
    return out


def unambiguous_listings(snapshot: DataFrame, keys: Sequence[str], attrs: Sequence[str],
                         by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split an extract into accepted listings and keys rejected for conflicting listings.

    Identical repeated rows count once. A key listed with differing attributes in one
    extract (per ``by`` group, e.g. extract date) is rejected for that extract.
    Returns ``(accepted, rejected)``; ``rejected`` has the keys, ``by`` columns and the
    number of distinct listings.
    """
    group = [*by, *keys]
    distinct = snapshot.select(*group, *attrs).distinct()
    counted = distinct.withColumn("_listings", F.count(F.lit(1)).over(Window.partitionBy(*group)))
    accepted = counted.where(F.col("_listings") == 1).drop("_listings")
    rejected = (counted.where(F.col("_listings") > 1)
                .groupBy(*group).agg(F.max("_listings").alias("distinct_listings")))
    return accepted, rejected


def apply_snapshot(dim: DataFrame, snapshot: DataFrame, keys: Sequence[str],
                   tracked: Sequence[str], effective: Column) -> DataFrame:
    """The dimension after one complete extract, effective on ``effective`` (a date literal).

    ``snapshot`` must hold one row per key (see ``unambiguous_listings``). A key without
    a current version opens one; a key whose tracked values differ closes its current
    version on ``effective`` and opens a new one; keys absent from the extract and
    unchanged keys stay as they are, so applying an extract twice changes nothing.
    """
    keys = list(keys)
    attrs = [c for c in dim.columns if c not in keys and c not in (START, END, CURRENT)]
    history = dim.where(~F.col(CURRENT))
    current = dim.where(F.col(CURRENT))
    cur = current.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in attrs],
                         F.col(START).alias("_o_start"), F.lit(True).alias("_o"))
    src = snapshot.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in attrs],
                          F.lit(True).alias("_n"))
    both = cur.join(src, keys, "full_outer")
    has_old = F.col("_o").isNotNull()
    has_new = F.col("_n").isNotNull()
    changed = has_old & has_new & _differs("_o_", "_n_", tracked)

    def version(prefix: str, start: Column, end: Column, current_flag: Column) -> Column:
        return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in attrs],
                        start.alias(START), end.alias(END), current_flag.alias(CURRENT))

    null_date = F.lit(None).cast("date")
    keep_old = version("_o_", F.col("_o_start"), null_date, F.lit(True))
    closed_old = version("_o_", F.col("_o_start"), effective, F.lit(False))
    opened_new = version("_n_", effective, null_date, F.lit(True))
    rows = (F.when(changed, F.array(closed_old, opened_new))
            .when(has_old, F.array(keep_old))
            .otherwise(F.array(opened_new)))
    touched = both.select(*keys, F.explode(rows).alias("_v")).select(*keys, "_v.*")
    return history.unionByName(touched.select(*dim.columns))


def history_from_snapshots(listings: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                           attrs: Sequence[str], date_col: str) -> DataFrame:
    """Versions from accepted listings of many extracts (one row per key and extract date).

    A version opens at a key's first listing and wherever the tracked values differ from
    the previous listing of that key; it ends where the next one opens.
    """
    keys = list(keys)
    by_key = Window.partitionBy(*keys).orderBy(date_col)
    prev = listings.select(*keys, *attrs, date_col,
                           *[F.lag(c).over(by_key).alias(f"_p_{c}") for c in tracked],
                           F.lag(F.lit(1)).over(by_key).alias("_has_prev"))
    opens = prev.where(F.col("_has_prev").isNull() | _differs("_p_", "", tracked))
    nxt = F.lead(date_col).over(by_key)
    return opens.select(*keys, *attrs, F.col(date_col).alias(START), nxt.alias(END),
                        nxt.isNull().alias(CURRENT))


def history_from_changes(rows: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                         attrs: Sequence[str], order: Sequence[Column | str],
                         effective: Column) -> DataFrame:
    """Versions from a change log applied in ``order``; ``effective`` gives each row's date.

    A row opens a version when it is a key's first or its tracked values differ from the
    row before it (the current version's values); rows changing other columns only change
    nothing. Several changes on one date leave zero-length versions, which are kept.
    """
    keys = list(keys)
    staged = rows.withColumn("_eff", effective)
    by_key = Window.partitionBy(*keys).orderBy(*order)
    prev = staged.select(*keys, *attrs, "_eff", *[F.col(c) for c in staged.columns
                                                   if c not in (*keys, *attrs, "_eff")],
                         *[F.lag(c).over(by_key).alias(f"_p_{c}") for c in tracked],
                         F.lag(F.lit(1)).over(by_key).alias("_has_prev"))
    opens = prev.where(F.col("_has_prev").isNull() | _differs("_p_", "", tracked))
    nxt = F.lead("_eff").over(Window.partitionBy(*keys).orderBy(*order))
    return opens.select(*keys, *attrs, F.col("_eff").alias(START), nxt.alias(END),
                        nxt.isNull().alias(CURRENT))


def versions_as_of(dim: DataFrame, day: Column) -> DataFrame:
    """The version valid on ``day`` for each key: start <= day < end, an open end unbounded."""
    return dim.where((F.col(START) <= day) & (F.col(END).isNull() | (day < F.col(END))))


def join_as_of(fact: DataFrame, dim: DataFrame, keys: Sequence[str], at: str,
               bounds: str = HALF_OPEN, how: str = "inner",
               open_end: Column | None = None) -> DataFrame:
    """Point-in-time join: each fact meets the dimension version valid on its ``at`` date.

    ``half_open`` matches start <= at < end (open end unbounded), so each fact meets at
    most one version. ``inclusive`` matches start <= at <= coalesce(end, open_end), the
    literal BETWEEN form, under which a fact dated on a change day meets two versions.
    The equality on ``keys`` is always part of the join, so Spark plans a hash or
    sort-merge join with the date range as a residual filter, never a nested loop.
    """
    d = dim.alias("_d")
    f = fact.alias("_f")
    cond = [F.col(f"_f.{k}") == F.col(f"_d.{k}") for k in keys]
    at_col = F.col(f"_f.{at}")
    start = F.col(f"_d.{START}")
    end = F.col(f"_d.{END}")
    if bounds == HALF_OPEN:
        in_range = (start <= at_col) & (end.isNull() | (at_col < end))
    elif bounds == INCLUSIVE:
        if open_end is None:
            raise ValueError("inclusive bounds need the run date as open_end")
        in_range = (start <= at_col) & (at_col <= F.coalesce(end, open_end))
    else:
        raise ValueError(f"unknown bounds {bounds!r}")
    joined = f.join(d, [*cond, in_range], how)
    dim_cols = [c for c in dim.columns if c not in keys]
    return joined.select(*[F.col(f"_f.{c}") for c in fact.columns],
                         *[F.col(f"_d.{c}").alias(c) for c in dim_cols if c not in fact.columns])
