"""End-to-end report jobs: sources to detail to manager summary, and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import DETAIL_COLUMNS, VESSEL_KEY_SPELLINGS
from keelson.plans.detail import DETAIL_ORDER, SOURCES, counted_detail_of, expand_rows, read_sources, vessel_detail_of
from keelson.plans.lists import merge_into_state
from keelson.plans.summary import counted_measures, report_from_measures, write_summary
from keelson.schemas import TABLES, VESSEL_DETAIL
from keelson.session import run_dir
from keelson.sources.sinks import read_csv_back, write_csv, write_mode, write_table
from keelson.sources.tables import read_headed_csv, read_table


def fleet_manager_report_job(spark: SparkSession, sources_root: str, out_dir: str,
                             replace: bool = False) -> DataFrame:
    """Run detail and summary from the six sources; return the written summary.

    The joined rows are saved first, with their number of copies.  That cuts
    the lineage, so a lost executor later reruns no joins.  The detail, with
    its copies written out, and the summary, which counts them, both start
    from there.  The summary is written as
    Parquet and as a headed CSV with the report's display names, sorted by
    manager, country and area.  Existing outputs under ``out_dir`` are an
    error unless ``replace`` is set, which replaces them.
    """
    return report_from_sources(spark, read_sources(spark, sources_root), out_dir, replace)


def report_from_sources(spark: SparkSession, sources: dict[str, DataFrame], out_dir: str,
                        replace: bool = False) -> DataFrame:
    """The same report from source tables given by name."""
    counted = counted_detail_of(*[sources[name] for name in SOURCES])
    path = f"{run_dir(spark, 'counted_detail')}/rows"
    counted.write.parquet(path)
    counted = spark.read.schema(counted.schema).parquet(path)
    write_table(expand_rows(counted, "copies").select(*DETAIL_ORDER), f"{out_dir}/vessel_detail", mode=write_mode(replace))
    return write_summary(spark, report_from_measures(counted_measures(counted)), out_dir, replace)


def fleet_manager_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 43-column manager report straight from the six raw sources."""
    return fleet_manager_report_job(spark, sf_dir, run_dir(spark, "fleet_manager_report"))


# Fleet columns and the list fields that hold them.
LIST_FLEET_FIELDS = {"lr_no": "LR_No", "ship_name": "Ship_Name", "client_name": "Client_Name",
                     "contract_signed_date": "Contract_Signed_Date", "status": "Status"}


def list_manager_report_job(spark: SparkSession, pages: DataFrame, sources_root: str, out_dir: str,
                            replace: bool = False) -> DataFrame:
    """The manager report with the client fleet taken from landed list pages.

    The pages are merged into the list state under ``out_dir``; the current
    version of every item is one fleet row, saved as a table.  The other five
    sources are read from ``sources_root``.
    """
    state = merge_into_state(spark, pages, f"{out_dir}/list_state")
    fleet = state.select(*[F.try_element_at("fields", F.lit(field)).alias(name)
                           for name, field in LIST_FLEET_FIELDS.items()])
    write_table(fleet, f"{out_dir}/fleet_rows", mode=write_mode(replace))
    sources = {name: read_table(spark, sources_root, name) for name in SOURCES if name != "fleet_list"}
    sources["fleet_list"] = spark.read.schema(fleet.schema).parquet(f"{out_dir}/fleet_rows")
    return report_from_sources(spark, sources, out_dir, replace)


def list_manager_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 43-column manager report from landed list pages to the summary."""
    return list_manager_report_job(spark, read_table(spark, tables_dir, "list_pages"), tables_dir,
                                   run_dir(spark, "list_manager_report"))


def detail_csv_export_job(spark: SparkSession, detail: DataFrame, path: str,
                          replace: bool = False) -> DataFrame:
    """Write the detail as headed CSV (report display names, 32-column order); read it back.

    Existing output at ``path`` is an error unless ``replace`` is set.
    """
    write_csv(detail.select(*[name for name, _ in DETAIL_COLUMNS]), path,
              display_names=DETAIL_COLUMNS, replace=replace)
    return read_csv_back(spark, path, VESSEL_DETAIL)


def detail_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The saved vessel detail written to CSV and read back."""
    return detail_csv_export_job(spark, read_table(spark, sf_dir, "detail_export"),
                                 f"{run_dir(spark, 'detail_csv_export')}/vessel_detail_csv")


def read_export_sources(spark: SparkSession, exports_dir: str) -> dict[str, DataFrame]:
    """The six sources from headed CSV exports, ``<exports_dir>/<table>.csv`` each.

    Columns are found by header, in any order; the vessel key may be headed
    'IMO No', 'LR No' or 'LRNo' in every file.  The region list is Latin-1,
    the others are UTF-8.  A column heading may be the column's name or its
    label in the detail report.
    """
    labels = {label: name for name, label in DETAIL_COLUMNS}
    sources = {}
    for name in SOURCES:
        key = next((c for c in ("lr_no", "imo_no") if c in TABLES[name].names), None)
        aliases = {header: column for header, column in labels.items() if column in TABLES[name].names}
        if key:
            aliases |= dict.fromkeys(VESSEL_KEY_SPELLINGS, key)
        sources[name] = read_headed_csv(spark, f"{exports_dir}/{name}.csv", TABLES[name], aliases,
                                        "ISO-8859-1" if name == "manager_regions" else "UTF-8")
    return sources


def detail_from_exports_job(spark: SparkSession, exports_dir: str, out_path: str,
                            replace: bool = False) -> DataFrame:
    """The vessel detail of a folder of CSV exports, written as headed CSV and read back."""
    sources = read_export_sources(spark, exports_dir)
    return detail_csv_export_job(spark, vessel_detail_of(*[sources[name] for name in SOURCES]), out_path, replace)
