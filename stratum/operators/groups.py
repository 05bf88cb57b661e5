"""Group members that belong together because they share values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(held: DataFrame, member: str, value: str) -> DataFrame:
    """(member, group_id) for every member that shares a value with another, directly or
    through further members; group_id is the smallest member of the group.

    ``held`` has a row for each value that a member holds; a NULL value connects nothing. In
    each round a member takes the smallest group found under its values, and then the group
    that this one has moved to, so long chains close in few rounds. Members are never paired
    with each other: a value held by many costs one row for each of them.
    """
    held = held.select(member, value).where(F.col(value).isNotNull() & F.col(member).isNotNull()).distinct()
    shared = held.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    state = held.join(shared, value, "left_semi").withColumn("group_id", F.col(member)).checkpoint()
    moving = not state.isEmpty()
    while moving:
        lowest = state.groupBy(value).agg(F.min("group_id").alias("_low"))
        moved = state.join(lowest, value).groupBy(member).agg(F.min("_low").alias("_low")).checkpoint()
        ahead = moved.select(F.col(member).alias("_at"), F.col("_low").alias("_next"))
        moved = moved.join(ahead, F.col("_low") == F.col("_at")).select(member, "_next")
        after = state.join(moved, member).checkpoint()
        moving = not after.where(F.col("_next") != F.col("group_id")).isEmpty()
        state = after.select(member, value, F.col("_next").alias("group_id"))
    return state.select(member, "group_id").distinct()
