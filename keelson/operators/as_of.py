"""As-of join: the state that held when something happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_DAYS = 30


def with_state_as_of(events: DataFrame, states: DataFrame, key: str, at: str, since: str,
                     ties: Sequence[str] = (), slot_days: int = SLOT_DAYS) -> DataFrame:
    """``events`` plus ``state``: the latest row of ``states`` with the same ``key`` that is not later.

    ``at`` and ``since`` name the times of events and states; of states with
    one time the greatest by ``ties`` counts.  ``state`` is a struct of all
    columns of ``states``, null where none was in force; a null key or time
    has none.

    Time is cut into slots.  Events and states are merged in time order
    within a slot, and only the last state of each slot is carried into later
    ones, so a key with very many rows is spread over its slots.
    """
    def slot(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / (86_400 * slot_days))

    known = F.col(key).isNotNull()
    state = F.struct(*states.columns)
    order = F.struct(since, *ties)
    latest = states.where(known & F.col(since).isNotNull()).groupBy(key, since).agg(F.max_by(state, order).alias("state"))
    happened = events.where(known & F.col(at).isNotNull())
    merged = happened.select(key, F.col(at).alias("_at"), F.struct(*events.columns).alias("_event"),
                             F.lit(None).cast(latest.schema["state"].dataType).alias("state")).unionByName(
        latest.select(key, F.col(since).alias("_at"), F.lit(None).cast(events.schema).alias("_event"), "state"))
    in_slot = Window.partitionBy(key, "_slot").orderBy("_at", F.col("_event").isNotNull())
    within = merged.withColumn("_slot", slot("_at")).withColumn("_within", F.last("state", True).over(
        in_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    ends = merged.groupBy(key, slot("_at").alias("_slot")).agg(
        F.max_by("state", F.when(F.col("state").isNotNull(), F.col("_at"))).alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_slot", F.last("_end", True).over(earlier).alias("_before"))
    found = within.where("_event is not null").join(carried, [key, "_slot"]).select(
        "_event.*", F.coalesce("_within", "_before").alias("state"))
    rest = events.where(~known | F.col(at).isNull()).withColumn("state", F.lit(None).cast(latest.schema["state"].dataType))
    return found.unionByName(rest)
