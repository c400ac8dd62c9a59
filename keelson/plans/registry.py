"""Registry and lookup checks: sister groups, duplicates, unmapped values.

These reports explain why the vessel detail has the rows it has: repeated
vessel numbers multiply detail rows, unmapped countries and type details
drop them, and sister groups decide the lead / sister role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import CONTRACT_SENT, RATE_CARD
from keelson.functions import canonical_key, is_priced, rate_card_map
from keelson.operators.lookup import broadcast_if_small
from keelson.operators.sisters import with_group_size, with_roles
from keelson.sources.tables import read_table


def _registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "ship_registry")


def sister_group_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every registry row with the number of registry rows in its sister group."""
    return with_group_size(_registry(spark, sf_dir)).select("imo_no", "glimo", "imo_count")


def lead_sister_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lead / Sister label of every registry row in a sister group."""
    return with_roles(_registry(spark, sf_dir)).select("imo_no", "glimo", "dob", "group_size", "role")


def sister_group_profile_of(registry: DataFrame) -> DataFrame:
    """Per sister group: size, distinct vessels, build-date range, leads and sisters."""
    return (
        with_roles(registry).groupBy("glimo")
        .agg(F.count(F.lit(1)).alias("group_size"),
             F.count_distinct("imo_no").alias("vessels"),
             F.min("dob").alias("earliest_dob"),
             F.max("dob").alias("latest_dob"),
             F.count_if(F.col("role") == "Lead").alias("leads"),
             F.count_if(F.col("role") == "Sister").alias("sisters"))
    )


def sister_group_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summary of every sister group of the registry."""
    return sister_group_profile_of(_registry(spark, sf_dir))


def registry_duplicate_imos_of(registry: DataFrame) -> DataFrame:
    """Vessel numbers with two or more registry rows, and how their classes differ.

    Whole rows are counted first, so the per-vessel step sees one row per
    distinct registry row; the class list is bounded by a vessel's classes.
    """
    distinct_rows = registry.groupBy(*registry.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("imo_no")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
             F.array_sort(F.collect_set("class1")).alias("classes"))
        .filter(F.col("rows") >= 2)
    )


def registry_duplicate_imos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vessel numbers that occur more than once in the registry."""
    return registry_duplicate_imos_of(_registry(spark, sf_dir))


def manager_domicile_conflicts_of(registry: DataFrame) -> DataFrame:
    """Managers recorded with two or more countries of domicile."""
    per_country = (registry.filter(F.col("manager").isNotNull())
                   .groupBy("manager", "manager_country").agg(F.count(F.lit(1)).alias("_n")))
    return (
        per_country.groupBy("manager")
        .agg(F.array_sort(F.collect_list("manager_country")).alias("countries"),
             F.sum("_n").alias("rows"),
             F.coalesce(F.sum(F.when(F.col("manager_country").isNull(), F.col("_n"))), F.lit(0))
             .cast("long").alias("null_country_rows"))
        .filter(F.size("countries") >= 2)
    )


def manager_domicile_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Technical managers with more than one country of domicile."""
    return manager_domicile_conflicts_of(_registry(spark, sf_dir))


def registry_with_area_of(registry: DataFrame, regions: DataFrame) -> DataFrame:
    """Registry rows with the sales area of the manager's country (exact match)."""
    areas = broadcast_if_small(regions.select(F.col("country").alias("manager_country"), "area"))
    return registry.join(areas, "manager_country", "inner").select(
        "imo_no", "manager", "manager_country", "area")


def registry_with_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each registry row with its sales area; unmapped countries drop out."""
    return registry_with_area_of(_registry(spark, sf_dir),
                                 read_table(spark, sf_dir, "manager_regions"))


def unmapped_manager_countries_of(registry: DataFrame, regions: DataFrame) -> DataFrame:
    """Registry manager countries without a region entry, with the rows they lose."""
    known = broadcast_if_small(regions.select(F.col("country").alias("manager_country")).distinct())
    per_country = registry.groupBy("manager_country").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("manager").alias("managers"))
    return per_country.join(known, "manager_country", "left_anti")


def unmapped_manager_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Manager countries that the region map does not know."""
    return unmapped_manager_countries_of(_registry(spark, sf_dir),
                                         read_table(spark, sf_dir, "manager_regions"))


def unmapped_type_details_of(registry: DataFrame, ship_types: DataFrame) -> DataFrame:
    """Registry type details without a ship-type mapping, with rows and vessels lost."""
    known = broadcast_if_small(ship_types.select("type_detail").distinct())
    per_type = registry.groupBy("type_detail").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("imo_no").alias("vessels"))
    return per_type.join(known, "type_detail", "left_anti")


def unmapped_type_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type details that the ship type map does not know."""
    return unmapped_type_details_of(_registry(spark, sf_dir),
                                    read_table(spark, sf_dir, "ship_type_map"))


def unpriced_ship_types_of(ship_types: DataFrame, card=RATE_CARD) -> DataFrame:
    """Mapped ship types that are not rate-card keys."""
    return (
        ship_types.filter(F.col("ship_type").isNotNull() & ~is_priced("ship_type", card))
        .groupBy("ship_type").agg(F.count(F.lit(1)).alias("type_details"))
    )


def unpriced_ship_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report ship types with no rate on the card."""
    return unpriced_ship_types_of(read_table(spark, sf_dir, "ship_type_map"))


def sister_fleet_coverage_of(registry: DataFrame, fleet: DataFrame, card=RATE_CARD) -> DataFrame:
    """Per sister group: its vessels, how many a client lists, and the value of the rest.

    A vessel is a distinct canonical vessel number among the group's
    registry rows (rows without a number are not vessels).  ``on_fleet``
    counts the group's vessels with at least one client fleet-list row,
    ``contract_sent`` those with a fleet row whose status is exactly the
    sent-contract status, and ``unlisted_sister_fees`` prices the vessels no
    client lists at the card's sister-enrolment rate.

    Every step is an aggregate or a key join: group members and listed
    vessels are each reduced to one row per key before the join, so a hot
    sister group is combined map-side rather than collected in one task.
    """
    members = (registry.filter(F.col("glimo").isNotNull())
               .select("glimo", canonical_key("imo_no").alias("imo_key"))
               .filter(F.col("imo_key").isNotNull()).distinct())
    listed = (fleet.select(canonical_key("lr_no").alias("imo_key"), "status")
              .filter(F.col("imo_key").isNotNull())
              .groupBy("imo_key")
              .agg(F.bool_or(F.col("status").eqNullSafe(CONTRACT_SENT)).alias("_sent")))
    per_group = (
        members.join(listed, "imo_key", "left").groupBy("glimo")
        .agg(F.count(F.lit(1)).alias("vessels"),
             F.count_if(F.col("_sent").isNotNull()).alias("on_fleet"),
             F.count_if(F.col("_sent")).alias("contract_sent"))
    )
    rate = F.coalesce(F.try_element_at(rate_card_map(card), F.lit("sers_sister")),
                      F.lit(0).cast("long"))
    unlisted = F.col("vessels") - F.col("on_fleet")
    return per_group.select("glimo", "vessels", "on_fleet", "contract_sent",
                            unlisted.alias("unlisted"),
                            (unlisted * rate).alias("unlisted_sister_fees"))


def sister_fleet_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far client fleets cover each sister group, and the sister fees still open."""
    return sister_fleet_coverage_of(_registry(spark, sf_dir), read_table(spark, sf_dir, "fleet_list"))
