"""Data quality rules evaluated in one pass.

A rule is a name, an action and a Column that is true when a row breaks it.
``violations`` counts every rule in a single aggregation (one scan, partial
aggregation, only the counts reach the driver); ``broken_rules`` tags each row with
the names of the rules it breaks so failing rows can be quarantined instead of
stopping the load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DROP = "drop"
FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    name: str
    action: str
    broken: Column
    weight: Column | None = None   # what a broken row counts as, by default 1


class QualityGateError(ValueError):
    """Raised when rows break a rule whose action is ``fail``."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        detail = ", ".join(f"{k}={v}" for k, v in counts.items())
        super().__init__(f"data quality check failed: {detail}")


def violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(rule, action, violations)`` for every rule, zero included, from one scan."""
    def count(r: Rule) -> Column:
        return F.coalesce(F.sum(F.when(r.broken, F.lit(1) if r.weight is None else r.weight)), F.lit(0))
    counts = df.agg(*[count(r).alias(f"_q{i}") for i, r in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 F.col(f"_q{i}").cast("long").alias("violations"))
        for i, r in enumerate(rules)]))
    return counts.select(stacked.alias("_r")).select("_r.*")


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row breaks (empty when it passes all)."""
    tagged = F.array(*[F.when(F.coalesce(r.broken, F.lit(False)), F.lit(r.name))
                       for r in rules])
    return F.filter(tagged, lambda x: x.isNotNull())


def require(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Count violations of all rules in one pass; raise listing every failing ``fail`` rule."""
    rows = violations(df, [r for r in rules if r.action == FAIL]).collect()
    failing = {r["rule"]: r["violations"] for r in rows if r["violations"] > 0}
    if failing:
        raise QualityGateError(failing)
    return {r["rule"]: r["violations"] for r in rows}


def empty_report(spark: SparkSession) -> DataFrame:
    """An empty violations report with the standard columns."""
    return spark.createDataFrame([], "rule string, action string, violations bigint")
