"""Sister groups of the registry: group sizes and Lead / Sister roles.

A sister group is the set of registry rows that share a non-null ``glimo``.
Group statistics are an aggregate joined back on ``glimo`` rather than a
window: a window puts a whole group in one task, while the aggregate is
combined map-side and the join back lets adaptive execution split a hot
group.  Rows without ``glimo`` (about half the registry) never enter the
join, so they cannot pile up on the null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_stats(registry: DataFrame) -> DataFrame:
    """Per non-null glimo: row count and smallest and largest non-null dob."""
    return (
        registry.filter(F.col("glimo").isNotNull())
        .groupBy("glimo")
        .agg(F.count(F.lit(1)).alias("group_size"),
             F.min("dob").alias("earliest_dob"),
             F.max("dob").alias("latest_dob"))
    )


def role_rule(n: Column, dob: Column, earliest: Column, latest: Column) -> Column:
    """Lead or Sister of one row of a group of ``n`` rows.

    One row: Lead.  Two rows: the earliest build date is Lead, the other
    Sister; equal dates are both Lead; a null date is Sister.  Three or more:
    the latest build date is Sister (every row tied at it), all others Lead;
    a null date is Lead.
    """
    return (
        F.when(n == 1, F.lit("Lead"))
        .when(n == 2, F.when(dob == earliest, F.lit("Lead")).otherwise(F.lit("Sister")))
        .otherwise(F.when(dob == latest, F.lit("Sister")).otherwise(F.lit("Lead")))
    )


def with_roles(registry: DataFrame) -> DataFrame:
    """Registry rows with non-null glimo plus ``group_size`` and ``role``.

    Roles are computed over the whole registry passed in, so sisters that
    are not in any client fleet still shape the roles of those that are.
    """
    stats = group_stats(registry)
    grouped = registry.filter(F.col("glimo").isNotNull()).join(stats, "glimo", "inner")
    return grouped.withColumn(
        "role", role_rule(F.col("group_size"), F.col("dob"), F.col("earliest_dob"),
                          F.col("latest_dob")))


def with_group_size(registry: DataFrame) -> DataFrame:
    """Every registry row plus ``imo_count``, the rows of its glimo (null without glimo)."""
    stats = group_stats(registry).select("glimo", F.col("group_size").alias("imo_count"))
    grouped = registry.filter(F.col("glimo").isNotNull()).join(stats, "glimo", "inner")
    ungrouped = registry.filter(F.col("glimo").isNull()).withColumn(
        "imo_count", F.lit(None).cast("long"))
    return grouped.unionByName(ungrouped)


def with_optional_roles(registry: DataFrame) -> DataFrame:
    """Every registry row plus ``group_size`` and ``role``; both null without glimo."""
    ungrouped = registry.filter(F.col("glimo").isNull()).withColumns({
        "group_size": F.lit(None).cast("long"),
        "earliest_dob": F.lit(None).cast("long"),
        "latest_dob": F.lit(None).cast("long"),
        "role": F.lit(None).cast("string"),
    })
    return with_roles(registry).unionByName(ungrouped)
