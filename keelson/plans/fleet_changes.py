"""What changed in the vessel detail, and what the vessels outside the fleet list would bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import canonical_key, rate_card_map
from keelson.operators.lookup import broadcast_if_small
from keelson.plans.detail import DETAIL_ORDER, SOURCES, counted_detail_of, marked_vessels, read_sources
from keelson.schemas import VESSEL_DETAIL
from keelson.sources.tables import read_table


def plain_text(name: str) -> Column:
    """A detail value as text; numbers in plain decimal notation without zeros at the end."""
    text = F.col(name).cast("string")
    if VESSEL_DETAIL[name].dataType.typeName() != "double":
        return text
    digits = F.regexp_replace(F.col(name).try_cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
    return (F.when(F.col(name) == 0, "0").when(text.contains("E"), F.coalesce(digits, text))
            .otherwise(F.regexp_replace(text, r"\.0$", "")))


def detail_changes_of(new: DataFrame, old: DataFrame) -> DataFrame:
    """Vessels that only one of two vessel details has, and the columns that differ for the others.

    A column differs when its distinct non-null values over all rows of the
    vessel do, so repeated rows and their order mean nothing.  The values
    are gathered map-side: a vessel with many rows sends few.
    """
    compared = [c for c in DETAIL_ORDER if c != "imo_no"]

    def side(df: DataFrame, fresh: bool) -> DataFrame:
        return df.select(canonical_key("imo_no").alias("imo_no"), F.lit(fresh).alias("_fresh"),
                         *[plain_text(c).alias(c) for c in compared])

    fresh = F.col("_fresh")
    vessels = (side(new, True).unionByName(side(old, False)).filter(F.col("imo_no").isNotNull())
               .groupBy("imo_no").agg(
                   F.bool_or(fresh).alias("_in_new"), F.bool_or(~fresh).alias("_in_old"),
                   *[F.array_sort(F.collect_set(F.when(~fresh, F.col(c)))).alias(f"_old_{c}") for c in compared],
                   *[F.array_sort(F.collect_set(F.when(fresh, F.col(c)))).alias(f"_new_{c}") for c in compared]))

    def change(kind: str, column: str, old_values: Column, new_values: Column) -> Column:
        return F.struct(F.lit(kind).alias("change"), F.lit(column).alias("column_name"),
                        old_values.alias("old_values"), new_values.alias("new_values"))

    key, none = F.array("imo_no"), F.array().cast("array<string>")
    columns = F.array(*[change("changed", c, F.col(f"_old_{c}"), F.col(f"_new_{c}")) for c in compared])
    found = (F.when(~F.col("_in_old"), F.array(change("new", "imo_no", none, key)))
             .when(~F.col("_in_new"), F.array(change("gone", "imo_no", key, none)))
             .otherwise(F.filter(columns, lambda c: c["old_values"] != c["new_values"])))
    return vessels.select("imo_no", F.explode(found).alias("_c")).select("imo_no", "_c.*")


def vessel_detail_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vessel detail of today's sources against the saved one."""
    sources = read_sources(spark, tables_dir)
    today = counted_detail_of(*[sources[name] for name in SOURCES])
    return detail_changes_of(today, read_table(spark, tables_dir, "detail_export"))


def unlisted_fleet_fees_of(registry: DataFrame, fleet: DataFrame, models: DataFrame,
                           regions: DataFrame, ship_types: DataFrame) -> DataFrame:
    """Per manager, country and area: registry vessels outside the fleet list and their enrol fees.

    A vessel on the model list enrols as a transfer, one with a listed sister
    as a client's sister, any other by its role.  Without a sister group the
    highest rate among the ship types of its type detail applies, or 0.
    """
    rate = F.try_element_at(rate_card_map(), F.col("ship_type"))
    rates = broadcast_if_small(ship_types.groupBy("type_detail").agg(F.max(rate).alias("type_rate")))
    areas = broadcast_if_small(regions.filter(F.col("area").isNotNull())
                               .select(F.col("country").alias("manager_country"), "area").distinct())
    kind = (F.when(F.col("on_models"), "transfer").when(F.col("listed_sisters") > 0, "sers_sister")
            .otherwise(F.col("role")))
    fee = F.coalesce(F.try_element_at(rate_card_map(), kind), F.col("type_rate"), F.lit(0).cast("long"))
    return (marked_vessels(registry, fleet, models)
            .filter(~F.col("listed") & F.col("imo_key").isNotNull() & F.col("manager").isNotNull())
            .join(rates, "type_detail", "left").withColumn("fee", fee)
            .join(areas, "manager_country", "inner")
            .groupBy("manager", "manager_country", "area")
            .agg(F.count(F.lit(1)).alias("ships"), F.sum("fee").alias("enrol_fee"), F.avg("fee").alias("cpe")))


def unlisted_fleet_fees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the vessels that are not yet on the client fleet list would bring, per manager group."""
    names = ("ship_registry", "fleet_list", "model_list", "manager_regions", "ship_type_map")
    return unlisted_fleet_fees_of(*[read_table(spark, tables_dir, name) for name in names])
