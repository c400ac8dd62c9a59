"""Declared schemas of every source and of the vessel detail.

Jobs never infer a schema: inference costs a pass over the data and drifts
when a file's first rows change.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHIP_REGISTRY = _struct(
    ("imo_no", S), ("ship_name", S), ("manager", S), ("manager_country", S),
    ("type_detail", S), ("class1", S), ("class2", S), ("gb_owner", S),
    ("gbo_country", S), ("lbp", D), ("gt", L), ("dwt", L), ("ship_status", S),
    ("dob", L), ("cob", S), ("ship_builder", S), ("yard_no", S),
    ("built_to_lr_class", S), ("ssd", S), ("glimo", S),
)

FLEET_LIST = _struct(
    ("lr_no", S), ("sers_comments", S), ("status", S), ("ship_name", S),
    ("contract_signed_date", S), ("client_name", S), ("project_type", S),
    ("country", S), ("client_report", S), ("documents", S),
    ("last_updated", TS), ("annual_sub_month", S),
)

CASE_SUMMARY = _struct(
    ("case_id", L), ("imo_no", S), ("note_flag", S), ("eco_flag", S),
    ("case_status", S), ("opened_at", TS),
)

MODEL_LIST = _struct(("lr_no", S), ("model_ref", S), ("model_kind", S), ("listed_at", TS))

MANAGER_REGIONS = _struct(("country", S), ("area", S))

SHIP_TYPE_MAP = _struct(("type_detail", S), ("ship_type", S))

SHEET_CELLS = _struct(
    ("workbook", S), ("sheet", S), ("row_no", L), ("col_no", T.IntegerType()),
    ("value", S), ("kind", S),
)

LIST_ITEM = T.StructType([
    T.StructField("id", S, True),
    T.StructField("fields", T.MapType(S, S, True), True),
])

LIST_PAGES = _struct(
    ("export_id", S), ("page_no", L), ("fetched_at", TS),
    ("value", T.ArrayType(LIST_ITEM, True)), ("next_link", S),
)

VESSEL_DETAIL = _struct(
    ("manager", S), ("manager_country", S), ("area", S), ("client_name", S),
    ("ship_name", S), ("ship_type", S), ("type_detail", S), ("imo_no", S),
    ("class1", S), ("class2", S), ("gb_owner", S), ("gbo_country", S),
    ("lbp", D), ("gt", L), ("dwt", L), ("ship_status", S), ("dob", L),
    ("cob", S), ("ship_builder", S), ("yard_no", S), ("built_to_lr_class", S),
    ("note_flag", S), ("eco_flag", S), ("ssd", S), ("glimo", S),
    ("contract_signed_date", S), ("status", S), ("transfer", S),
    ("sers_sister", S), ("role", S), ("enrol_type", S), ("enrol_fee", L),
)

TABLES = {
    "ship_registry": SHIP_REGISTRY,
    "fleet_list": FLEET_LIST,
    "case_summary": CASE_SUMMARY,
    "model_list": MODEL_LIST,
    "manager_regions": MANAGER_REGIONS,
    "ship_type_map": SHIP_TYPE_MAP,
    "sheet_cells": SHEET_CELLS,
    "list_pages": LIST_PAGES,
    "detail_export": VESSEL_DETAIL,
}
