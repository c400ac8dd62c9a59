"""Manager summary on small hand-built detail tables, and its laws on real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from keelson.plans.summary import SUMMARY_COLUMNS, summary_metrics
from keelson.schemas import VESSEL_DETAIL
from keelson.sources.tables import read_table

G = ("Mgr A", "Greece", "Greece & Cyprus")


def _detail(spark, rows):
    names = [f.name for f in VESSEL_DETAIL.fields]
    out = []
    for r in rows:
        full = dict.fromkeys(names)
        full.update(transfer="N", sers_sister="Y", enrol_fee=0)
        full.update(r)
        out.append(tuple(full[n] for n in names))
    return spark.createDataFrame(out, VESSEL_DETAIL)


def _row(base=None, **kw):
    out = dict(manager=G[0], manager_country=G[1], area=G[2])
    out.update(base or {})
    out.update(kw)
    return out


def test_duplicate_rows_weigh_squared(spark):
    # Three Japan-built LR ferries at 10300: two identical open rows, one sent.
    ferry = dict(ship_type="Ferry", class1="LR", cob="Japan", enrol_fee=10300, imo_no="5000001")
    rows = [_row(ferry, status="In progress"), _row(ferry, status="In progress"),
            _row(ferry, status="Contract sent", imo_no="5000002")]
    got = summary_metrics(_detail(spark, rows)).collect()
    assert len(got) == 1
    r = got[0].asDict()
    assert (r["ferry"], r["fleet_total"], r["lr"], r["csi"], r["cse"]) == (3, 3, 3, 2, 1)
    assert (r["csi_lr"], r["not_csi_lr"]) == (2, 1)
    assert r["enrol_lr_missing"] == 41200 and r["cpe_lr_missing"] == 41200.0
    assert r["jcob_ship_missing"] == 3
    assert (r["no_lr_ship"], r["enrol_lr_ship"], r["cpe_lr_ship"], r["jcob_lr_ship"]) == (1, 10300, 10300.0, 1)
    assert (r["all_sers_csi"], r["all_lr"]) == ("n", "n")
    assert (r["no_lr_client"], r["enrol_lr_client"], r["cpe_lr_client"], r["jcob_lr_client"]) == (0, 0, 0.0, 0)

    intended = summary_metrics(_detail(spark, rows), weight_duplicates=False,
                               inclusive_flags=True).first().asDict()
    assert intended["enrol_lr_missing"] == 20600
    assert intended["all_lr"] == "y"


def test_yacht_with_leading_space_and_sample_like_groups(spark):
    # Made-up yachts in the shape of the saved sample: an IMO with two class
    # rows, and an exact repeated row.
    y = dict(ship_type="Yacht", status="2. Plan Chasing", cob="Netherlands")
    rows = [
        _row(y, class1="LR", imo_no="1"), _row(y, class1="AC", imo_no="1"),
        _row(y, class1="LR", imo_no="2", manager="Mgr B"),
        _row(y, class1="AB", imo_no="2", manager="Mgr B"),
        _row(y, class1="LR", imo_no="3", manager="Mgr C"),
        _row(y, class1="LR", imo_no="3", manager="Mgr C"),
    ]
    got = {r["manager"]: r.asDict() for r in summary_metrics(_detail(spark, rows)).collect()}
    assert {m: (r["ab"], r["lr"], r["fleet_total"], r["csi"], r["csi_lr"], r["all_sers_csi"],
                r["all_lr"]) for m, r in got.items()} == {
        "Mgr A": (0, 1, 0, 2, 1, "y", "y"),
        "Mgr B": (1, 1, 0, 2, 1, "y", "y"),
        "Mgr C": (0, 2, 0, 2, 2, "y", "y"),
    }
    assert all(r["yacht"] == 0 for r in got.values())
    trimmed = summary_metrics(_detail(spark, rows), trim_yacht=True).collect()
    assert sorted(r["yacht"] for r in trimmed) == [2, 2, 2]


def test_group_rules_and_name_level_cohorts(spark):
    rows = [
        # Mgr P is a prospect: only sent, non-LR rows; one row has no area.
        _row(manager="Mgr P", status="Contract sent", class1="BV", ship_type="Gas", cob="Japan"),
        _row(manager="Mgr P", status="Contract sent", class1="KR", cob="Japan", area=None),
        # Mgr Q is a client through an open row in a group without an area.
        _row(manager="Mgr Q", status="Contract sent", class1="LR", ship_type="OSV", enrol_fee=7050),
        _row(manager="Mgr Q", status=None, area=None),
        # A group whose rows have neither ship type nor class is not reported.
        _row(manager="Mgr R", status="Contract sent"),
        # Null keys are never reported.
        _row(manager=None, status=None, class1="LR", ship_type="OSV"),
    ]
    got = {r["manager"]: r.asDict() for r in summary_metrics(_detail(spark, rows)).collect()}
    assert set(got) == {"Mgr P", "Mgr Q"}
    p, q = got["Mgr P"], got["Mgr Q"]
    assert p["jcob_lr_client"] == 1 and p["no_lr_client"] == 0
    assert q["no_lr_ship"] == 1 and q["enrol_lr_ship"] == 7050 and q["jcob_lr_client"] == 0
    assert p["fleet_total"] == 1 and q["fleet_total"] == 1
    only_class = summary_metrics(_detail(spark, [_row(class1="NK")])).first()
    assert only_class["fleet_total"] is None and only_class["all_sers_csi"] == "n"


def test_laws_and_partition_independence(spark, sf_mid):
    detail = read_table(spark, sf_mid, "detail_export")
    base = summary_metrics(detail)
    rows = base.collect()
    assert rows
    counts = {tuple(r[c] for c in ("manager", "manager_country", "area")): r["csi"] + r["cse"]
              for r in rows}
    direct = (detail.groupBy("manager", "manager_country", "area").count().collect())
    for r in direct:
        key = (r["manager"], r["manager_country"], r["area"])
        if key in counts:
            assert counts[key] == r["count"]
    assert all(r["csi_lr"] + r["not_csi_lr"] == r["lr"] for r in rows)
    assert all(r["no_lr_client"] == 0 and r["enrol_lr_client"] == 0 for r in rows)
    shuffled = summary_metrics(detail.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3)))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, rows))
    assert base.columns == SUMMARY_COLUMNS
