"""Which vessels and contracts other records mean: lost keys, cases without a contract, reusable models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import CONTRACT_SENT
from keelson.functions import canonical_key, collapse_whitespace
from keelson.operators.as_of import with_state_as_of
from keelson.operators.similarity import most_similar
from keelson.plans.detail import one_row_per_vessel, unmatched_fleet_rows
from keelson.plans.lists import distinct_pages, page_items
from keelson.sources.tables import read_table


def unmatched_vessel_candidates_of(fleet: DataFrame, registry: DataFrame, least: float = 0.5) -> DataFrame:
    """Per ship name of the unmatched fleet rows, the registry vessels with the most similar name.

    Case and extra white space do not matter.  ``candidates`` holds the keys
    of all vessels at the highest similarity; below ``least`` there are none.
    """
    def named(df: DataFrame) -> DataFrame:
        return df.withColumn("name", collapse_whitespace(F.lower("ship_name"))).where("name <> ''")

    lost = named(unmatched_fleet_rows(fleet, registry)).groupBy("name").agg(F.count("*").alias("fleet_rows"))
    vessels = named(registry).select("name", canonical_key("imo_no").alias("imo_key")).distinct()
    best = most_similar(lost.select("name"), vessels.select("name").distinct(), least)
    keys = (best.select("name", F.explode("matches").alias("match"))
            .join(vessels.withColumnRenamed("name", "match"), "match")
            .groupBy("name").agg(F.array_sort(F.collect_set("imo_key")).alias("candidates")))
    return (lost.join(best.select("name", "similarity"), "name", "left").join(keys, "name", "left")
            .select(F.col("name").alias("ship_name"), "fleet_rows", "similarity",
                    F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates")))


def unmatched_vessel_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry vessels that the unmatched fleet rows may mean, so that their keys can be mended."""
    return unmatched_vessel_candidates_of(read_table(spark, tables_dir, "fleet_list"),
                                          read_table(spark, tables_dir, "ship_registry"))


def case_contract_status_of(cases: DataFrame, pages: DataFrame) -> DataFrame:
    """Every case with the list entry that its vessel had when the case was opened.

    An entry holds from the time its page was fetched until the vessel's next
    one; of entries fetched together the one of the greatest export run,
    page and position counts.
    """
    field = lambda name: F.try_element_at("fields", F.lit(name))
    entries = page_items(distinct_pages(pages)).select(
        canonical_key(field("LR_No")).alias("imo_key"), F.col("fetched_at").alias("listed_at"),
        F.col("id").alias("item_id"), field("Status").alias("status"), "export_id", "page_no", "position")
    opened = cases.select("case_id", canonical_key("imo_no").alias("imo_key"), "opened_at")
    found = with_state_as_of(opened, entries, "imo_key", "opened_at", "listed_at", ("export_id", "page_no", "position"))
    return found.select("case_id", "imo_key", "opened_at", "state.item_id", "state.status", "state.listed_at",
                        F.coalesce(F.col("state.status") == CONTRACT_SENT, F.lit(False)).alias("contracted"))


def case_contract_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract status of every case's vessel at the time, to find help given without a contract."""
    return case_contract_status_of(read_table(spark, tables_dir, "case_summary"), read_table(spark, tables_dir, "list_pages"))


UPDATE_DAYS = 30


def case_openings(cases: DataFrame) -> DataFrame:
    """When each case of a known vessel was opened."""
    return cases.select("case_id", canonical_key("imo_no").alias("imo_key"), "opened_at").where(
        "imo_key is not null and opened_at is not null")


def record_updates(fleet: DataFrame) -> DataFrame:
    """When the client record of each vessel was updated, and its status then."""
    return fleet.select(canonical_key("lr_no").alias("fleet_key"), "status", F.col("last_updated").alias("updated_at")).where(
        "fleet_key is not null and updated_at is not null")


def match_cases_to_updates(cases: DataFrame, updates: DataFrame, within_days: int) -> DataFrame:
    """Cases with each update of their vessel's record in the ``within_days`` days before; tables or streams."""
    match = F.expr("imo_key = fleet_key and opened_at >= updated_at and "
                   f"opened_at <= updated_at + interval {24 * within_days} hours")
    waited = F.unix_micros("opened_at") - F.unix_micros("updated_at")
    return cases.join(updates, match).select("case_id", "imo_key", "opened_at", "status", "updated_at",
                                             F.floor(waited / 86_400_000_000).alias("days_after"))


def cases_after_updates_of(cases: DataFrame, fleet: DataFrame, within_days: int = UPDATE_DAYS) -> DataFrame:
    """Cases opened within some days after their vessel's client record was updated.

    Repeated rows count once.  A record that was updated twice in that time
    gives the case two rows.
    """
    return match_cases_to_updates(case_openings(cases).distinct(), record_updates(fleet).distinct(), within_days)


def cases_after_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases that soon followed an update of the client record, to see what a changed status sets off."""
    return cases_after_updates_of(read_table(spark, tables_dir, "case_summary"), read_table(spark, tables_dir, "fleet_list"))


def model_reuse_plan_of(fleet: DataFrame, registry: DataFrame, models: DataFrame) -> DataFrame:
    """For each fleet vessel without a model, the sister vessel built closest to it that has one.

    Donors of one group and build date share one row per date, the smallest
    key, so a large sister group is matched by its dates and not by its
    vessels.  Equal distances go to the earlier build date; without a date on
    either side the distance is unknown and counts as farthest.
    """
    key = canonical_key("lr_no").alias("imo_key")
    vessels = one_row_per_vessel(registry).where("imo_key is not null").select("imo_key", "glimo", "dob")
    refs = models.select(key, "model_ref").where("imo_key is not null").groupBy("imo_key").agg(
        F.array_sort(F.collect_set("model_ref")).alias("model_refs"))
    wanted = (fleet.select(key).distinct().join(vessels, "imo_key")
              .join(refs.select("imo_key"), "imo_key", "left_anti"))
    donors = (vessels.where("glimo is not null").join(refs.select("imo_key"), "imo_key", "left_semi")
              .groupBy("glimo", F.col("dob").alias("donor_dob")).agg(F.min("imo_key").alias("donor_key")))
    months = lambda dob: F.floor(F.col(dob) / 100) * 12 + F.col(dob) % 100
    apart = F.abs(months("dob") - months("donor_dob"))
    order = F.struct(apart.isNull(), apart, F.col("donor_dob").isNull(), "donor_dob", "donor_key")
    dates = wanted.where("glimo is not null").select("glimo", "dob").distinct()
    chosen = (dates.join(donors, "glimo").groupBy("glimo", "dob")
              .agg(F.min_by(F.struct("donor_key", apart.alias("months_apart")), order).alias("donor"))
              .select(F.col("glimo").alias("_group"), F.col("dob").alias("_dob"), "donor.*"))
    # A vessel without a group joins on its own key, which no group has, so such vessels do not meet in one task.
    group = F.coalesce("glimo", F.concat(F.lit("vessel "), "imo_key"))
    found = wanted.withColumn("_own", group).join(
        chosen, (F.col("_own") == F.col("_group")) & F.col("dob").eqNullSafe(F.col("_dob")), "left")
    return (found.join(refs.withColumnRenamed("imo_key", "donor_key"), "donor_key", "left")
            .select("imo_key", "glimo", "dob", "donor_key", F.col("months_apart").cast("long").alias("months_apart"),
                    F.coalesce("model_refs", F.array().cast("array<string>")).alias("model_refs")))


def model_reuse_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sister vessel's model each fleet vessel without one can reuse."""
    return model_reuse_plan_of(*[read_table(spark, tables_dir, name) for name in ("fleet_list", "ship_registry", "model_list")])
