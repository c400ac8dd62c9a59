"""How much of the market is covered, and where the team workbooks disagree with the register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import CONTRACT_SENT
from keelson.functions import canonical_key, collapse_whitespace, text_to_double
from keelson.operators.lookup import broadcast_if_small
from keelson.plans.sheets import sheet_rows
from keelson.sources.tables import read_table

ALL = "All"


def _values_per(df: DataFrame, key: str, value: str) -> DataFrame:
    """The distinct non-null values of each key of a lookup table, broadcast while it is small."""
    return broadcast_if_small(df.groupBy(key).agg(F.collect_set(value).alias(f"{value}s")))


def _gathered(values: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(F.coalesce(values, F.array().cast("array<string>")))))


def market_coverage_of(registry: DataFrame, fleet: DataFrame, regions: DataFrame, ship_types: DataFrame) -> DataFrame:
    """Vessels, listed vessels and vessels under contract per sales area and ship type, with all subtotals.

    A vessel has every area and ship type that any of its register rows
    gives.  It is listed once under each report row that it belongs to, so
    the counts need no distinct step and subtotals stay exact.
    """
    rows = registry.select(canonical_key("imo_no").alias("imo_key"), "manager_country", "type_detail").where(
        "imo_key is not null").distinct()
    vessels = (rows.join(_values_per(regions, "country", "area"), F.col("manager_country") == F.col("country"), "left")
               .join(_values_per(ship_types, "type_detail", "ship_type"), "type_detail", "left")
               .groupBy("imo_key").agg(_gathered("areas").alias("areas"), _gathered("ship_types").alias("types")))
    sent = F.coalesce(F.col("status") == CONTRACT_SENT, F.lit(False))
    fleet = fleet.select(canonical_key("lr_no").alias("imo_key"), sent.alias("sent")).where("imo_key is not null").groupBy(
        "imo_key").agg(F.bool_or("sent").alias("sent"))

    place = lambda level, area, ship_type: F.struct(
        F.lit(level).alias("level"), area.alias("area"), ship_type.alias("ship_type"))
    every = F.lit(ALL)
    cells = F.flatten(F.transform("areas", lambda a: F.transform("types", lambda t: place("cell", a, t))))
    places = F.concat(cells, F.transform("areas", lambda a: place("area", a, every)),
                      F.transform("types", lambda t: place("type", every, t)), F.array(place("total", every, every)))
    return (vessels.join(fleet, "imo_key", "left").select("sent", F.inline(places))
            .groupBy("level", "area", "ship_type")
            .agg(F.count(F.lit(1)).alias("vessels"), F.count("sent").alias("listed"), F.count_if("sent").alias("contracted"))
            .withColumn("share", F.col("contracted") / F.col("vessels")))


def market_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market share per sales area and ship type, with subtotals."""
    names = ("ship_registry", "fleet_list", "manager_regions", "ship_type_map")
    return market_coverage_of(*[read_table(spark, tables_dir, name) for name in names])


# Sheet columns that the register can confirm, with the register's name for each.
CHECKED_TEXT = {"ship_name": "ship_name", "technical_manager": "manager",
                "tech_manager_domicile": "manager_country", "lr_region": "area"}
CHECKED_NUMBERS = {"gt": "gt", "dob": "dob"}


def sheet_registry_check_of(sheet: DataFrame, registry: DataFrame, regions: DataFrame) -> DataFrame:
    """Every value of an imported sheet row that no register row of its vessel gives.

    Text counts after the import's white space cleaning, numbers by value.
    A blank ('0') agrees with a register that has no value.  A vessel that
    the register lacks gives one row for its number.  Cells of a column that
    the workbook lacks are not compared, nor are rows without a vessel number
    column.
    """
    areas = regions.select(F.col("country").alias("manager_country"), "area").distinct()
    known = registry.join(broadcast_if_small(areas), "manager_country", "left")
    given = {name: F.collect_set(collapse_whitespace(source)) for name, source in CHECKED_TEXT.items()}
    given |= {name: F.collect_set(F.col(source).cast("string")) for name, source in CHECKED_NUMBERS.items()}
    vessels = known.groupBy(canonical_key("imo_no").alias("_key")).agg(
        *[F.array_sort(values).alias(f"_{name}") for name, values in given.items()]).where("_key is not null")

    def difference(name: str) -> Column:
        value, values = F.col(name), F.col(f"_{name}")
        agrees = F.array_contains(values, value) | ((value == "0") & (F.size(values) == 0))
        if name in CHECKED_NUMBERS:
            number = text_to_double(name)
            agrees = agrees | F.exists(values, lambda v: F.coalesce(v.cast("double") == number, F.lit(False)))
        return F.when(value.isNotNull() & ~agrees, F.struct(
            F.lit(name).alias("column_name"), value.alias("sheet_value"), values.alias("registry_values")))

    unknown = F.struct(F.lit("imo_no").alias("column_name"), F.col("imo_no").alias("sheet_value"),
                       F.array().cast("array<string>").alias("registry_values"))
    found = F.when(F.col("_key").isNull(), F.array(unknown)).otherwise(
        F.array_compact(F.array(*[difference(name) for name in given])))
    rows = sheet.where(F.col("imo_no").isNotNull()).withColumn("imo_key", canonical_key("imo_no"))
    return (rows.join(vessels, F.col("imo_key") == F.col("_key"), "left")
            .select("workbook", "row_no", "imo_key", F.inline(found)))


def sheet_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the hand-kept team workbooks say otherwise than the vessel register."""
    return sheet_registry_check_of(sheet_rows(read_table(spark, tables_dir, "sheet_cells")),
                                   read_table(spark, tables_dir, "ship_registry"),
                                   read_table(spark, tables_dir, "manager_regions"))
