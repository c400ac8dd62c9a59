"""Hand-computed cases for the business rules: roles, enrol type and fee, ratios, keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.functions import (
    canonical_key,
    collapse_whitespace,
    enrol_fee,
    enrol_type,
    normalize_header,
    round_half_even_2,
    safe_ratio,
    strip_edges,
    text_to_double,
)
from keelson.operators.sisters import with_group_size, with_roles
from keelson.schemas import SHIP_REGISTRY

ROLE_CASES = [
    ([None], ["Lead"]),
    ([202001, 202101], ["Lead", "Sister"]),
    ([202001, 202001], ["Lead", "Lead"]),
    ([202001, None], ["Lead", "Sister"]),
    ([None, None], ["Sister", "Sister"]),
    ([202001, 202101, 202201], ["Lead", "Lead", "Sister"]),
    ([202001, 202001, 202001], ["Sister", "Sister", "Sister"]),
    ([202001, 202101, None], ["Lead", "Sister", "Lead"]),
    ([None, None, None], ["Lead", "Lead", "Lead"]),
    ([202101, 202101, 202001, 202001], ["Sister", "Sister", "Lead", "Lead"]),
]


def _registry(spark, rows):
    full = []
    for imo, glimo, dob in rows:
        r = {f.name: None for f in SHIP_REGISTRY.fields}
        r.update(imo_no=imo, glimo=glimo, dob=dob)
        full.append(tuple(r[f.name] for f in SHIP_REGISTRY.fields))
    return spark.createDataFrame(full, SHIP_REGISTRY)


def test_lead_sister_roles(spark):
    rows = []
    want = {}
    for g, (dobs, roles) in enumerate(ROLE_CASES):
        for i, (dob, role) in enumerate(zip(dobs, roles)):
            imo = f"{g:03d}{i}"
            rows.append((imo, f"G{g}", dob))
            want[imo] = role
    # Rows without a sister group get no role, whatever their build date.
    rows += [("9990", None, 202001), ("9991", None, None)]
    got = {r["imo_no"]: r["role"] for r in with_roles(_registry(spark, rows)).collect()}
    assert got == want


def test_group_size_counts_repeats_and_skips_null_glimo(spark):
    rows = [("1", "A", 202001), ("1", "A", 202001), ("2", "A", None), ("3", None, 202001)]
    got = sorted((r["imo_no"], r["imo_count"]) for r in with_group_size(_registry(spark, rows)).collect())
    assert got == [("1", 3), ("1", 3), ("2", 3), ("3", None)]


ENROL_CASES = [
    # status, transfer, role, ship type, expected type, expected fee
    ("In progress", "N", "Lead", "Yacht", "In progress", 9500),
    (None, "N", "Lead", "Yacht", "Lead", 5000),
    ("", "N", "Sister", "Ferry", "Sister", 1000),
    (None, "N", None, "Bulk carrier", None, 100),
    (None, "N", None, "Bulk Carrier", None, 6400),
    ("Contract sent", "N", "Lead", "Gas", "Contract sent", 0),
    ("transfer", "N", "Lead", "Ferry", "transfer", 0),
    (" ", "N", "Lead", "Ferry", " ", 10300),
    (None, "Y", "Lead", "Ferry", "transfer", 0),
    (None, "N", None, " Yacht", None, 0),
    (None, "N", None, None, None, 0),
]


def test_enrol_type_and_fee(spark):
    df = spark.createDataFrame(
        [c[:4] for c in ENROL_CASES], "status string, transfer string, role string, ship_type string")
    out = df.withColumn("t", enrol_type("status", "transfer", "role")).withColumn(
        "fee", enrol_fee("t", "ship_type"))
    got = [(r["t"], r["fee"]) for r in out.collect()]
    assert got == [(c[4], c[5]) for c in ENROL_CASES]


def test_sister_flag_option_of_enrol_type(spark):
    df = spark.createDataFrame([(None, "N", "Lead", "Y")],
                               "status string, transfer string, role string, s string")
    t = df.select(enrol_type("status", "transfer", "role", "s").alias("t")).first()["t"]
    assert t == "sers_sister"


def test_canonical_key(spark):
    # Made-up vessel keys with the dirt the fleet list carries.
    vals = ["5000605", " 5000605", "5000605.0", "5000605 ", " 5000605\t", "", "  ", ".0",
            None, "5000605.00", "50006.049"]
    df = spark.createDataFrame([(v,) for v in vals], "k string")
    got = [r[0] for r in df.select(canonical_key("k")).collect()]
    assert got == ["5000605", "5000605", "5000605", "5000605", "5000605", None, None, None,
                   None, "5000605.00", "50006.049"]


def test_whitespace_cleaning(spark):
    vals = ["  a  b ", "a  b", "\ta\n\r\nb ", "\x1ca\x1fb", "", "   ", None, "x"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    once = df.select(collapse_whitespace("v").alias("v"))
    got = [r[0] for r in once.collect()]
    assert got == ["a b", "a b", "a b", "a b", "", "", None, "x"]
    twice = [r[0] for r in once.select(collapse_whitespace("v")).collect()]
    assert twice == got
    assert [r[0] for r in df.select(strip_edges("v")).collect()][:3] == \
        ["a  b", "a  b", "a\n\r\nb"]


def test_header_names(spark):
    df = spark.createDataFrame(
        [(" TECHNICAL.MANAGER ", 1), ("Approx. Enrol Fee Â£", 6), ("LR Region", 3),
         (None, 5), ("", 9), (" Ship  Name\t", 7)], "h string, c int")
    got = [r[0] for r in df.select(normalize_header("h", "c")).collect()]
    assert got == ["technical.manager", "approx._enrol_fee_â£", "lr_region", "unnamed:_4",
                   "unnamed:_8", "ship__name"]


@pytest.mark.parametrize("text,value", [
    ("TBC", None), ("1,000", None), ("5f", None), ("NaN", None), ("£5000", None), ("-", None),
    ("n/a", None), ("", None), (None, None), ("1e3", 1000.0), ("0", 0.0), (" 7700", 7700.0),
    ("7050.0", 7050.0), (".5", 0.5), ("5.", 5.0), ("-12.5E-1", -1.25), ("+3", 3.0), ("Infinity", None),
])
def test_fee_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(text_to_double("t")).first()[0] == value


def test_half_even_ratio(spark):
    df = spark.createDataFrame([(1, 8), (5, 0), (None, 3), (2, 3), (1, 200), (3, 8)],
                               "a long, b long")
    got = [r[0] for r in df.select(safe_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.12, 0.0, 0.0, 0.67, 0.0, 0.38]
    one = spark.range(1).select(round_half_even_2(F.lit(0.125)).alias("x")).first()["x"]
    assert one == 0.12


def test_expand_rows_gives_exact_copy_counts(spark):
    from keelson.plans.detail import REPEAT_CHUNK, expand_rows

    weights = [1, 2, REPEAT_CHUNK - 1, REPEAT_CHUNK, REPEAT_CHUNK + 1, 3 * REPEAT_CHUNK + 7]
    rows = [(i, w) for i, w in enumerate(weights)] + [(100, 0), (101, None)]
    df = spark.createDataFrame(rows, "k int, w long")
    got = {r["k"]: r["n"] for r in expand_rows(df, "w").groupBy("k").count()
           .withColumnRenamed("count", "n").collect()}
    assert got == dict(enumerate(weights))


def test_wide_table_has_all_categories(spark):
    from keelson.plans.sheets import OUTPUT_NAMES, category_values

    rows = spark.createDataFrame(
        [tuple(f"v{i}" if o == "classgroup" else "x" for o in OUTPUT_NAMES) for i in range(5)],
        ", ".join(f"{o} string" for o in OUTPUT_NAMES))
    assert category_values(rows, "classgroup") == [f"v{i}" for i in range(5)]


def test_analytics_strip_unclean_keys_and_categories(spark):
    from keelson.plans.sheets import OUTPUT_NAMES, crosstab_long, fee_stats_of

    def row(manager, ship_type, fee):
        values = {"technical_manager": manager, "tech_manager_domicile": "UK", "lr_region": "EU",
                  "ship_type_profile_main": ship_type, "approx_enrol_fee_gbp": fee}
        return tuple(values.get(o, "x") for o in OUTPUT_NAMES)

    rows = spark.createDataFrame(
        [row(" A", "Tanker ", "100"), row("A ", "Tanker", " 50 "), row("A", "\tGas", None)],
        ", ".join(f"{o} string" for o in OUTPUT_NAMES))
    tab = {(r["technical_manager"], r["category"]): r["vessels"]
           for r in crosstab_long(rows, "ship_type_profile_main").collect()}
    assert tab == {("A", "Tanker"): 2, ("A", "Gas"): 1}
    stats = fee_stats_of(rows).collect()
    assert [(r["technical_manager"], r["rows"], r["total_fee"]) for r in stats] == [("A", 3, 150.0)]
