"""Plan checks: pruning and pushdown reach the scans, no Python runs in the plans."""

from __future__ import annotations

import pytest

from keelson.plans import detail, lists, registry, sheets, summary
from keelson.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


@pytest.mark.parametrize("query", [
    summary.manager_summary, detail.vessel_detail, registry.lead_sister_roles,
    sheets.sheet_type_profile, sheets.manager_analytics, lists.list_items, lists.list_export_audit,
    lists.list_export_changes, registry.sister_fleet_coverage, detail.vessel_source_matches,
])
def test_no_python_in_plans(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_narrow_report_reads_only_its_columns(spark, sf_small):
    plan = _plan(summary.ship_type_counts(spark, sf_small))
    assert "ReadSchema" in plan
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "ship_type" in schema and "manager" in schema
    assert "gb_owner" not in schema and "ship_builder" not in schema


def test_detail_shuffles_wide_rows_once_and_reads_no_comments(spark, sf_small):
    sources = detail.read_sources(spark, sf_small)
    plan = _plan(detail.detail_combinations(*[sources[name] for name in detail.SOURCES]))
    assert "FileScan" in plan and "sers_comments" not in plan
    aggregates = [line for line in plan.split("\n") if "HashAggregate" in line or "SortAggregate" in line]
    assert aggregates and not any("client_name" in line or "ship_builder" in line for line in aggregates)


def test_list_audit_shuffles_counts_only(spark, sf_small):
    plan = _plan(lists.list_export_audit(spark, sf_small))
    aggregates = [line for line in plan.split("\n") if "Aggregate" in line]
    assert aggregates and not any("value#" in line for line in aggregates)


def test_sheet_filter_is_pushed_to_the_scan(spark, sf_small):
    plan = _plan(sheets.workbook_rows(spark, sf_small))
    assert "PushedFilters" in plan and "EqualTo(sheet,Fleet detail 2025-07)" in plan


def test_manager_analytics_reads_its_rows_once(spark, scratch):
    path = f"{scratch}/rows"
    spark.createDataFrame([], "workbook string, row_no long, " + ", ".join(f"{o} string" for o in sheets.OUTPUT_NAMES)
                          ).write.parquet(path)
    plan = _plan(sheets.manager_analytics_of(spark.read.parquet(path)))
    assert plan.count("FileScan") == 1 and "Join" not in plan and plan.count("Exchange hashpartitioning") <= 2


def test_summary_shuffles_once_per_stage(spark, sf_small):
    # Group aggregate, name-level cohort window and the copy-weight
    # aggregate each shuffle once; no exchange moves unaggregated rows twice.
    plan = _plan(summary.summary_metrics(read_table(spark, sf_small, "detail_export")))
    assert "FileScan" in plan and plan.count("Exchange hashpartitioning") <= 5


def test_coverage_reads_only_key_columns(spark, sf_small):
    plan = _plan(registry.sister_fleet_coverage(spark, sf_small))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.split("\n") if "ReadSchema: " in line]
    assert schemas and all("manager" not in s and "ship_name" not in s for s in schemas), schemas
