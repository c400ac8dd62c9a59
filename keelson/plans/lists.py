"""List exports: landed pages of a paged list API turned into flat tables.

A landed page is one row: export run, page number, fetch time, the page's
items (each an id and a map of fields) and the link to the next page.  A
page that landed twice counts once; a failed page has no items and ends its
run.  Field names carry ``_x0020_`` for a space; the export decodes it and
drops the system fields.

All work is column expressions over exploded items; field maps are cleaned
with array higher-order functions inside the JVM.  Only schema-sized
results reach the driver: the field names of the flat export.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.config import LIST_SYSTEM_FIELDS
from keelson.functions import decode_field_name, distinct_names
from keelson.operators.keyed import read_if_exists
from keelson.session import checkpoint_dir, run_dir
from keelson.sources.tables import read_table

DROPPED_FIELDS = [*LIST_SYSTEM_FIELDS, "id"]
ITEM_COLUMNS = ["export_id", "page_no", "position", "id", "fields"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per (export_id, page_no); of repeated landings the latest fetch wins."""
    return (
        pages.groupBy("export_id", "page_no")
        .agg(F.max_by(F.struct("fetched_at", "value", "next_link"), "fetched_at").alias("_p"))
        .select("export_id", "page_no", "_p.fetched_at", "_p.value", "_p.next_link")
    )


def clean_fields(fields: Column) -> Column:
    """Decode field names, drop system fields and ``id``; the later of two alike keys wins.

    A null map becomes an empty map.
    """
    decoded = F.transform(F.map_entries(fields), lambda e: F.struct(
        decode_field_name(e["key"]).alias("key"), e["value"].alias("value")))
    kept = F.filter(decoded, lambda e: ~e["key"].isin(DROPPED_FIELDS))
    last_wins = F.filter(kept, lambda e, i: ~F.exists(
        F.slice(kept, i + 2, F.greatest(F.size(kept), F.lit(1))), lambda x: x["key"] == e["key"]))
    empty = F.create_map().cast("map<string,string>")
    return F.coalesce(F.map_from_entries(last_wins), empty)


def page_items(pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Items of the given pages: one row per item with its 1-based position.

    Works on a batch or a stream of pages; a page without items gives no row,
    or with ``keep_empty`` one row without a position.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = pages.select("export_id", "page_no", "fetched_at", explode("value").alias("_pos", "_item"))
    return exploded.select(
        "export_id", "page_no", "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_item.id").alias("id"),
        clean_fields(F.col("_item.fields")).alias("fields"),
    )


def list_items_of(pages: DataFrame) -> DataFrame:
    """One row per item of each distinct landed page."""
    return page_items(distinct_pages(pages)).select(*ITEM_COLUMNS)


def list_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed list pages unpacked into one row per item."""
    return list_items_of(read_table(spark, sf_dir, "list_pages"))


def list_field_names_of(pages: DataFrame) -> DataFrame:
    """Decoded field names over all items, with how many item occurrences carry each.

    System fields and ``id`` are counted too; an item counts once per name
    even when two of its keys decode alike.
    """
    p = distinct_pages(pages)
    items = p.select(F.explode("value").alias("_item")).filter(F.col("_item.fields").isNotNull())
    names = items.select(F.explode(F.array_distinct(
        F.transform(F.map_keys("_item.fields"), decode_field_name))).alias("field"))
    return names.groupBy("field").agg(F.count(F.lit(1)).alias("items"))


def list_field_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inventory of decoded list field names."""
    return list_field_names_of(read_table(spark, sf_dir, "list_pages"))


def list_export_audit_of(pages: DataFrame) -> DataFrame:
    """Per export run: pages, failed pages, items, last page and completeness.

    A run is complete when its highest page has items and no next link.
    Items are counted where the pages are read; only the counts are shuffled.
    """
    landed = F.struct(
        F.col("value").isNotNull().alias("ok"), F.col("next_link").isNull().alias("end"),
        F.when(F.col("value").isNull(), 0).otherwise(F.size("value")).alias("items"))
    p = (pages.select("export_id", "page_no", "fetched_at", landed.alias("_landed"))
         .groupBy("export_id", "page_no").agg(F.max_by("_landed", "fetched_at").alias("_p")))
    return (
        p.groupBy("export_id")
        .agg(F.count(F.lit(1)).alias("pages"), F.count_if(~F.col("_p.ok")).alias("failed_pages"),
             F.sum("_p.items").alias("items"), F.max("page_no").alias("last_page"),
             F.max_by("_p", "page_no").alias("_last"))
        .select("export_id", "pages", "failed_pages", "items", "last_page",
                (F.col("_last.ok") & F.col("_last.end")).alias("complete"))
    )


def list_export_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Completeness check of every list export run."""
    return list_export_audit_of(read_table(spark, sf_dir, "list_pages"))


# Current state of each item --------------------------------------------------

STATE_COLUMNS = ["id", "export_id", "fetched_at", "page_no", "position", "fields"]


def latest_versions(items: DataFrame) -> DataFrame:
    """Per item id, the occurrence on the most recently fetched page.

    Ties go to the greater export id, then page number, then position.
    ``max_by`` is combined map-side, so an id seen in every export is
    reduced before the shuffle.
    """
    order = F.struct("fetched_at", "export_id", "page_no", "position")
    return (
        items.groupBy("id")
        .agg(F.max_by(F.struct(*[c for c in STATE_COLUMNS if c != "id"]), order).alias("_v"))
        .select("id", *[F.col(f"_v.{c}").alias(c) for c in STATE_COLUMNS if c != "id"])
    )


STATE_VERSIONS = "number long, folder string"


def newest_version(spark: SparkSession, state_path: str) -> tuple[int, str] | None:
    """Number and folder of the newest complete version of a state table."""
    versions = read_if_exists(spark, f"{state_path}/versions", STATE_VERSIONS)
    newest = None if versions is None else versions.orderBy(F.desc("number"), "folder").first()
    return None if newest is None else (newest["number"], f"{state_path}/{newest['folder']}")


def merge_into_state(spark: SparkSession, pages: DataFrame, state_path: str) -> DataFrame:
    """Upsert the items of ``pages`` into the current-state table at ``state_path``.

    Each merge writes a whole new version beside the old one and names it in
    ``versions`` only when it is complete, so a merge that stops half way
    leaves the earlier state as it was.  Older versions stay until someone
    removes them.  Merging an export that is already in the state leaves its
    rows unchanged.
    """
    new = page_items(distinct_pages(pages)).select(*STATE_COLUMNS)
    newest = newest_version(spark, state_path)
    both = new if newest is None else spark.read.schema(new.schema).parquet(newest[1]).unionByName(new)
    folder = f"version-{uuid.uuid4().hex}"
    latest_versions(both).write.parquet(f"{state_path}/{folder}")
    number = 1 if newest is None else newest[0] + 1
    (spark.createDataFrame([(number, folder)], STATE_VERSIONS).coalesce(1)
     .write.mode("append").parquet(f"{state_path}/versions"))
    return spark.read.schema(new.schema).parquet(f"{state_path}/{folder}")


def list_export_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All list exports merged into the current state of each item."""
    state = f"{run_dir(spark, 'list_export_merge')}/list_state"
    merged = merge_into_state(spark, read_table(spark, sf_dir, "list_pages"), state)
    return merged.select("id", "export_id", "fetched_at", "fields")


# Changes between exports -----------------------------------------------------

CHANGE_COLUMNS = ["id", "export_id", "previous_export_id", "field", "old_value", "new_value"]


def export_starts(pages: DataFrame) -> DataFrame:
    """Per export run, the fetch time of its first landed page."""
    fetched = pages.groupBy("export_id", "page_no").agg(F.max("fetched_at").alias("fetched_at"))
    return fetched.groupBy("export_id").agg(F.min("fetched_at").alias("export_start"))


def item_versions(pages: DataFrame) -> DataFrame:
    """One version of each item id per export run, with the run's start time.

    An id that occurs twice in one run takes its last occurrence (latest
    fetch, then page, then position).  Items without an id cannot be
    followed from run to run and are left out.  ``max_by`` is combined
    map-side, so an id repeated many times in a run is reduced before the
    shuffle; the run start comes from a per-run table, which Spark broadcasts
    when it turns out small.
    """
    items = page_items(distinct_pages(pages)).filter(F.col("id").isNotNull())
    versions = (
        items.groupBy("id", "export_id")
        .agg(F.max_by("fields", F.struct("fetched_at", "page_no", "position")).alias("fields"))
    )
    starts = export_starts(pages).withColumnRenamed("export_id", "_run")
    return (versions.join(starts, versions["export_id"].eqNullSafe(starts["_run"]), "left")
            .drop("_run"))


def list_export_changes_of(pages: DataFrame) -> DataFrame:
    """Per item id, each field whose value differs from the item's previous export run.

    Runs are ordered by start time, then id.  A field that appears has a
    null old value, one that disappears a null new value; an item's first
    run has no previous run and gives no row.  The window is partitioned by
    item id over one version per run, so no task holds more rows for an id
    than there are runs.
    """
    by_item = Window.partitionBy("id").orderBy("export_start", "export_id")
    pairs = item_versions(pages).select(
        "id", "export_id", "fields",
        F.lag("export_id").over(by_item).alias("previous_export_id"),
        F.lag("fields").over(by_item).alias("_prev"),
        (F.row_number().over(by_item) > 1).alias("_has_prev"),
    ).filter(F.col("_has_prev"))
    names = F.array_sort(F.array_distinct(F.concat(F.map_keys("_prev"), F.map_keys("fields"))))
    per_field = pairs.select("id", "export_id", "previous_export_id", "_prev", "fields",
                             F.explode(names).alias("field"))
    old = F.try_element_at("_prev", F.col("field"))
    new = F.try_element_at("fields", F.col("field"))
    return (per_field.filter(~old.eqNullSafe(new))
            .select("id", "export_id", "previous_export_id", "field",
                    old.alias("old_value"), new.alias("new_value")))


def list_export_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Field-level change log of list items from one export run to the next."""
    return list_export_changes_of(read_table(spark, sf_dir, "list_pages"))


# Flat export -----------------------------------------------------------------

def export_field_order(items: DataFrame) -> list[str]:
    """Flat-export field columns: the first item's keys in order, then the rest sorted.

    The first item is the one at the lowest (export id, page, position).
    One aggregate over (item, field name) rows finds both; what reaches the
    driver is the first item's keys and the set of distinct names, whose
    size is bounded by the field names, not by items or their key sets.
    """
    first = F.struct("export_id", "page_no", "position", F.map_keys("fields").alias("keys"))
    found = (
        items.select(first.alias("_item"), F.explode_outer(F.map_keys("fields")).alias("_name"))
        .agg(F.min("_item").alias("first"), F.collect_set("_name").alias("names"))
    ).first()
    if found is None or found["first"] is None:
        return []
    head = list(found["first"]["keys"])
    return head + sorted(set(found["names"]) - set(head))


def flat_export_of(items: DataFrame) -> DataFrame:
    """Items as a flat table: export id, item id, then one column per field name.

    Column names do not tell upper from lower case, so a field whose name is
    taken gets a free one: ``ID`` becomes ``ID_field``.
    """
    fields = export_field_order(items)
    return items.select("export_id", "id", *[
        F.try_element_at("fields", F.lit(field)).alias(name)
        for field, name in zip(fields, distinct_names(fields, taken=("export_id", "id")))])


def list_export_job(spark: SparkSession, pages: DataFrame, out_dir: str,
                    replace: bool = False) -> DataFrame:
    """Write each export run as a headed CSV under ``out_dir/export_id=<run>``; return what was written.

    Pages without any item write nothing, not even an empty folder.
    Existing output at ``out_dir`` is an error unless ``replace`` is set.
    The unpacked items are kept in the checkpoint folder meanwhile, so the
    pages are decoded once for the field names and the rows.
    """
    from keelson.sources.sinks import CSV_OPTIONS, read_csv_back, write_mode

    checkpoint_dir(spark)
    flat = flat_export_of(list_items_of(pages).checkpoint(eager=True))
    if flat.isEmpty():
        return flat
    flat.write.mode(write_mode(replace)).partitionBy("export_id").options(**CSV_OPTIONS).csv(out_dir)
    columns = [field for field in flat.schema.fields if field.name != "export_id"]
    written = read_csv_back(spark, out_dir, T.StructType([*columns, flat.schema["export_id"]]))
    return written.select("export_id", *["`" + field.name.replace("`", "``") + "`" for field in columns])


def list_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every list export run as one flat table, as its CSV files hold it (an empty text reads as null)."""
    return list_export_job(spark, read_table(spark, sf_dir, "list_pages"), f"{run_dir(spark, 'list_export')}/runs")
