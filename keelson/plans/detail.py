"""Vessel detail: six fleet sources joined into the 32-column detail table.

The detail reproduces the report's join rules exactly: on one canonical
vessel key it combines every fleet row, every registry row (with its ship
type), every case, every registry row whose manager country has a sales
area (with that area), every model-list row (or none) and every registry
row in a sister group (with its role, or none).  Every combination is one
output row, so repeats multiply.

Plan shape.  Only a few columns of each multiplying source reach the
output (cases give two flags, the second registry match gives the area, the
model list gives nothing but multiplicity, the third registry match gives
the role).  Those narrow sources are reduced to distinct ``(key, payload)``
rows with a copy count before the key shuffle; fleet and registry rows hardly
repeat and are joined as they are, so each is shuffled once.  The product of
the counts is expanded into repeated rows at the very end.  All key joins use
the same key column, so after the first exchange the later joins reuse its
partitioning.  The two fixed lookups (regions, ship types)
are broadcast behind a row-count check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import DETAIL_COLUMNS
from keelson.functions import canonical_key, enrol_fee, enrol_type, join_key
from keelson.operators.lookup import broadcast_if_small
from keelson.operators.sisters import group_stats, role_rule, with_roles
from keelson.schemas import VESSEL_DETAIL
from keelson.session import run_dir
from keelson.sources.sinks import write_mode
from keelson.sources.tables import read_table

DETAIL_ORDER = [name for name, _ in DETAIL_COLUMNS]

# Registry columns that the detail takes from the first registry match.
REGISTRY_DETAIL_COLUMNS = [
    "manager", "manager_country", "type_detail", "class1", "class2", "gb_owner",
    "gbo_country", "lbp", "gt", "dwt", "ship_status", "dob", "cob", "ship_builder",
    "yard_no", "built_to_lr_class", "ssd", "glimo",
]
FLEET_DETAIL_COLUMNS = ["ship_name", "client_name", "contract_signed_date", "status"]

SOURCES = ("fleet_list", "ship_registry", "case_summary", "manager_regions", "model_list",
           "ship_type_map")


def keyed(df: DataFrame, raw_key: str) -> DataFrame:
    """``df`` plus ``imo_key`` (canonical key) and ``_jk`` (its null-safe join column)."""
    return df.withColumn("imo_key", canonical_key(raw_key)).withColumn("_jk", join_key("imo_key"))


def _counted(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


# Most copies one generated array holds when a row is expanded to its count.
REPEAT_CHUNK = 4096


def expand_rows(df: DataFrame, weight: str) -> DataFrame:
    """Each row of ``df`` repeated ``weight`` times (a long count; 0 or null gives no row).

    The expansion is two generators: first one row per chunk of at most
    ``REPEAT_CHUNK`` copies, then the copies of that chunk.  The chunks are
    dealt out evenly in between, so a vessel whose sources multiply to
    millions of rows is written by many tasks, and no array grows with its
    count.
    """
    w = F.col(weight).cast("long")
    chunk = F.lit(REPEAT_CHUNK).cast("long")
    chunk_ids = F.sequence(F.lit(0).cast("long"), F.floor((w - 1) / chunk))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.withColumn("_chunk", F.explode(F.when(w >= 1, chunk_ids))).repartition(tasks)
    in_chunk = F.least(chunk, w - F.col("_chunk") * chunk).cast("int")
    return chunks.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), in_chunk)))


def detail_combinations(fleet: DataFrame, registry: DataFrame, cases: DataFrame,
                        regions: DataFrame, models: DataFrame, ship_types: DataFrame) -> DataFrame:
    """The vessel detail before its copies are made: ``copies`` says how often each row occurs."""
    types = broadcast_if_small(ship_types.select("type_detail", "ship_type"))
    areas = broadcast_if_small(regions.select(F.col("country").alias("manager_country"), "area"))
    reg = keyed(registry, "imo_no")

    f = keyed(fleet, "lr_no").select("_jk", *FLEET_DETAIL_COLUMNS)
    r1 = reg.select("_jk", "imo_key", *REGISTRY_DETAIL_COLUMNS).join(types, "type_detail", "inner")
    c = _counted(keyed(cases, "imo_no"), ["_jk", "note_flag", "eco_flag"], "_wc")
    a = _counted(reg.select("_jk", "manager_country").join(areas, "manager_country", "inner"),
                 ["_jk", "area"], "_wa")
    m = _counted(keyed(models, "lr_no"), ["_jk"], "_wm")
    s = _counted(keyed(with_roles(registry), "imo_no"), ["_jk", "role"], "_ws")

    joined = (
        f.join(r1, "_jk", "inner")
        .join(c, "_jk", "inner")
        .join(a, "_jk", "inner")
        .join(m, "_jk", "left")
        .join(s, "_jk", "left")
    )
    copies = (F.col("_wc") * F.col("_wa") * F.coalesce(F.col("_wm"), F.lit(1))
              * F.coalesce(F.col("_ws"), F.lit(1)))
    return joined.withColumns({"copies": copies, "imo_no": F.col("imo_key")})


def vessel_detail_of(fleet: DataFrame, registry: DataFrame, cases: DataFrame,
                     regions: DataFrame, models: DataFrame, ship_types: DataFrame) -> DataFrame:
    """The 32-column vessel detail from the six sources (literal report rules)."""
    found = detail_combinations(fleet, registry, cases, regions, models, ship_types)
    return finish_detail(expand_rows(found, "copies"), transfer=F.lit("N"), sers_sister=F.lit("Y"))


def finish_detail(rows: DataFrame, *, transfer: Column, sers_sister: Column,
                  sister_rule: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Add the flags, enrol type and fee, and project the 32 detail columns and those in ``keep``."""
    rows = rows.withColumns({"transfer": transfer, "sers_sister": sers_sister})
    rows = rows.withColumn("enrol_type", enrol_type(
        "status", "transfer", "role", "sers_sister" if sister_rule else None))
    rows = rows.withColumn("enrol_fee", enrol_fee("enrol_type", "ship_type"))
    return rows.select(*DETAIL_ORDER, *keep)


def counted_detail_of(*sources: DataFrame) -> DataFrame:
    """The vessel detail with repeated rows counted in ``copies`` instead of written out."""
    return finish_detail(detail_combinations(*sources), transfer=F.lit("N"), sers_sister=F.lit("Y"), keep=["copies"])


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in SOURCES}


def vessel_detail_job(spark: SparkSession, sources_root: str, out_path: str,
                      replace: bool = False) -> DataFrame:
    """Build the detail from the six sources and write it.

    Existing output at ``out_path`` is an error unless ``replace`` is set.

    The table is Parquet in the 32-column report order; the returned
    DataFrame reads it back with the declared detail schema.
    """
    t = read_sources(spark, sources_root)
    detail = vessel_detail_of(t["fleet_list"], t["ship_registry"], t["case_summary"],
                              t["manager_regions"], t["model_list"], t["ship_type_map"])
    detail.write.mode(write_mode(replace)).parquet(out_path)
    return spark.read.schema(VESSEL_DETAIL).parquet(out_path)


def vessel_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vessel detail over the six landed sources, written and read back."""
    return vessel_detail_job(spark, sf_dir, f"{run_dir(spark, 'vessel_detail')}/vessel_detail")


def one_row_per_vessel(registry: DataFrame) -> DataFrame:
    """One registry row for each vessel key.

    Of several rows the one with the smallest class code counts, a missing
    code last; further ties go to the smallest values of the other columns,
    in table order.
    """
    rest = [c for c in registry.columns if c != "class1"]
    order = F.struct(F.col("class1").isNull().alias("_unclassed"), "class1", *rest, "imo_key")
    return (keyed(registry, "imo_no").groupBy("_jk").agg(F.min(order).alias("_row"))
            .select("_jk", "_row.*").drop("_unclassed"))


def marked_vessels(registry: DataFrame, fleet: DataFrame, models: DataFrame) -> DataFrame:
    """One row per registry vessel with its role and its place in the fleet list.

    Added columns: ``role`` (by the whole registry), ``listed`` and
    ``on_models`` (whether the fleet and model lists have the vessel) and
    ``listed_sisters`` (listed vessels of its sister group, itself included).
    """
    def key_mark(df: DataFrame, name: str) -> DataFrame:
        return keyed(df, "lr_no").select("_jk").distinct().withColumn(name, F.lit(True))

    no = F.lit(False)
    vessels = (one_row_per_vessel(registry)
               .join(key_mark(fleet, "listed"), "_jk", "left").join(key_mark(models, "on_models"), "_jk", "left")
               .withColumns({"listed": F.coalesce("listed", no), "on_models": F.coalesce("on_models", no)}))
    listed = (vessels.filter(F.col("listed") & F.col("glimo").isNotNull())
              .groupBy("glimo").agg(F.count(F.lit(1)).alias("listed_sisters")))
    groups = group_stats(registry).join(listed, "glimo", "left").withColumnRenamed("glimo", "_group")
    # Vessels without a group get a join value of their own, so they do not meet in one task.
    own = F.coalesce(F.col("glimo"), F.concat(F.lit("vessel "), F.col("_jk")))
    grouped = F.col("glimo").isNotNull()
    return (vessels.withColumn("_own", own).join(groups, F.col("_own") == F.col("_group"), "left")
            .withColumns({
                "role": F.when(grouped, role_rule(F.col("group_size"), F.col("dob"), F.col("earliest_dob"),
                                                  F.col("latest_dob"))),
                "listed_sisters": F.when(grouped, F.coalesce("listed_sisters", F.lit(0))).otherwise(0)})
            .drop("_own", "_group", "group_size", "earliest_dob", "latest_dob"))


def vessel_detail_intended_of(fleet: DataFrame, registry: DataFrame, cases: DataFrame,
                              regions: DataFrame, models: DataFrame,
                              ship_types: DataFrame) -> DataFrame:
    """The vessel detail with the apparent intent of the join rules: one row per fleet row.

    * A vessel has one registry row (:func:`one_row_per_vessel`), which gives
      its attributes and its area.  A country or type detail listed twice
      takes its smallest area or ship type.
    * Cases decide presence and flags, not multiplicity: a vessel needs at
      least one case, and a flag is 'Yes' when any of its cases says 'Yes'.
    * ``transfer`` is 'Y' when the vessel is on the model list.
    * ``sers_sister`` is 'Y' when another vessel of the same sister group is
      on the client fleet list, and such a vessel enrols as 'sers_sister'
      when neither its status nor the transfer flag decides.
    """
    types = broadcast_if_small(ship_types.groupBy("type_detail").agg(F.min("ship_type").alias("ship_type")))
    areas = broadcast_if_small(
        regions.groupBy(F.col("country").alias("manager_country")).agg(F.min("area").alias("area")))
    vessels = (marked_vessels(registry, fleet, models).filter("listed")
               .select("_jk", F.col("imo_key").alias("imo_no"), *REGISTRY_DETAIL_COLUMNS, "role", "on_models",
                       "listed_sisters")
               .join(types, "type_detail", "inner").join(areas, "manager_country", "inner"))
    flags = (keyed(cases, "imo_no").groupBy("_jk")
             .agg(F.max("note_flag").alias("note_flag"), F.max("eco_flag").alias("eco_flag")))
    rows = (keyed(fleet, "lr_no").select("_jk", *FLEET_DETAIL_COLUMNS)
            .join(vessels, "_jk", "inner").join(flags, "_jk", "inner"))
    return finish_detail(rows, transfer=F.when(F.col("on_models"), "Y").otherwise("N"),
                         sers_sister=F.when(F.col("listed_sisters") >= 2, "Y").otherwise("N"), sister_rule=True)


def vessel_detail_intended(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The vessel detail with one registry match per vessel and real flags."""
    t = read_sources(spark, sf_dir)
    return vessel_detail_intended_of(t["fleet_list"], t["ship_registry"], t["case_summary"],
                                     t["manager_regions"], t["model_list"], t["ship_type_map"])


# Key checks of the detail join -------------------------------------------

def canonical_imo_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each raw fleet-list vessel key with its canonical join key and row count."""
    fleet = read_table(spark, sf_dir, "fleet_list")
    return (
        fleet.filter(F.col("lr_no").isNotNull()).groupBy("lr_no")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("lr_no", canonical_key("lr_no").alias("imo_key"), "rows")
    )


def unmatched_fleet_rows(fleet: DataFrame, registry: DataFrame) -> DataFrame:
    """Fleet rows whose key is missing or unknown to the registry, with ``imo_key`` and the ``reason``.

    Rows without a key are split off before the anti-join, so they never
    meet on one null-key partition.
    """
    f = fleet.withColumn("imo_key", canonical_key("lr_no"))
    missing = f.filter(F.col("imo_key").isNull()).withColumn("reason", F.lit("missing_key"))
    known = registry.select(canonical_key("imo_no").alias("imo_key")).filter(
        F.col("imo_key").isNotNull()).distinct()
    unknown = (f.filter(F.col("imo_key").isNotNull()).join(known, "imo_key", "left_anti")
               .withColumn("reason", F.lit("unknown_vessel")))
    return missing.unionByName(unknown)


def fleet_unmatched_vessels_of(fleet: DataFrame, registry: DataFrame) -> DataFrame:
    """The unmatched fleet rows with the columns that help to mend them."""
    return unmatched_fleet_rows(fleet, registry).select(
        "lr_no", "imo_key", "reason", "status", "client_name", "last_updated")


def fleet_unmatched_vessels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine list of fleet rows that the detail join drops for want of a vessel."""
    return fleet_unmatched_vessels_of(read_table(spark, sf_dir, "fleet_list"),
                                      read_table(spark, sf_dir, "ship_registry"))


def vessel_source_matches_of(fleet: DataFrame, registry: DataFrame, cases: DataFrame,
                             regions: DataFrame, models: DataFrame,
                             ship_types: DataFrame) -> DataFrame:
    """Per fleet key: matching rows in each source and the detail rows they make.

    ``detail_rows`` follows from per-key counts alone (the detail is a
    product per key), so it is exact without building the detail.
    """
    # Each registry row meets as many type-map and region rows as share its
    # type detail and country; counting those once per lookup value lets one
    # registry aggregate give all four registry counts.
    types = broadcast_if_small(ship_types.groupBy("type_detail").agg(F.count(F.lit(1)).alias("_tn")))
    areas = broadcast_if_small(regions.groupBy(F.col("country").alias("manager_country"))
                               .agg(F.count(F.lit(1)).alias("_an")))
    zero = F.lit(0).cast("long")
    reg = (registry.withColumn("imo_key", canonical_key("imo_no"))
           .join(types, "type_detail", "left").join(areas, "manager_country", "left")
           .groupBy("imo_key")
           .agg(F.count(F.lit(1)).alias("registry_rows"),
                F.sum(F.coalesce(F.col("_tn"), zero)).alias("_typed"),
                F.sum(F.coalesce(F.col("_an"), zero)).alias("_areas"),
                F.count_if(F.col("glimo").isNotNull()).alias("_grouped")))

    def per_key(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("imo_key").agg(F.count(F.lit(1)).alias(name))

    fl = per_key(fleet.withColumn("imo_key", canonical_key("lr_no"))
                 .filter(F.col("imo_key").isNotNull()), "fleet_rows")
    out = (
        fl.join(reg, "imo_key", "left")
        .join(per_key(cases.withColumn("imo_key", canonical_key("imo_no")), "case_rows"),
              "imo_key", "left")
        .join(per_key(models.withColumn("imo_key", canonical_key("lr_no")), "model_rows"),
              "imo_key", "left")
    )
    counts = {c: F.coalesce(F.col(c), zero) for c in
              ["registry_rows", "case_rows", "model_rows", "_typed", "_areas", "_grouped"]}
    out = out.withColumns(counts)
    detail_rows = (F.col("fleet_rows") * F.col("_typed") * F.col("case_rows") * F.col("_areas")
                   * F.greatest(F.col("model_rows"), F.lit(1))
                   * F.greatest(F.col("_grouped"), F.lit(1)))
    return out.select("imo_key", "fleet_rows", "registry_rows", "case_rows", "model_rows",
                      detail_rows.cast("long").alias("detail_rows"))


def vessel_source_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per fleet vessel key, matches in every source and the detail fan-out."""
    t = read_sources(spark, sf_dir)
    return vessel_source_matches_of(t["fleet_list"], t["ship_registry"], t["case_summary"],
                                    t["manager_regions"], t["model_list"], t["ship_type_map"])
