"""Manager summary: the vessel detail rolled up per manager, country and area.

One reported group is a (manager, manager_country, area) triple, all three
non-null, of which at least one detail row has a ship type or a class.
Repeated detail rows count each time.

Plan shape.  Every metric is a conditional count or sum, so the whole report
is one ``groupBy(group).agg(...)`` with map-side partial aggregation: a
manager holding a third of all rows is reduced on the map side before the
shuffle.  The two manager-level cohort flags (any open row, any LR row,
whatever the country or area) are then taken over the *aggregated* rows with
a window on the manager name, which moves one row per group rather than one
per vessel.  The duplicate weight ``k`` of the LR missing-fee metric is only
needed for LR rows without a sent contract, so only those rows are grouped
on all 32 columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.config import (
    CONTRACT_SENT,
    GROUP_COLUMNS,
    HOUSE_CLASS,
    JAPAN,
    REPORT_CLASSES,
    REPORT_SHIP_TYPES,
)
from keelson.functions import greater_flag, safe_ratio
from keelson.sources.tables import read_table

G = list(GROUP_COLUMNS)

SHIP_TYPE_COLUMNS = [name for _, name in REPORT_SHIP_TYPES]
CLASS_COLUMNS = [code.lower() for code in REPORT_CLASSES]

SUMMARY_COLUMNS = [
    *G, *SHIP_TYPE_COLUMNS, *CLASS_COLUMNS, "fleet_total", "csi", "cse", "csi_lr",
    "not_csi_lr", "enrol_lr_missing", "cpe_lr_missing", "jcob_ship_missing",
    "all_sers_csi", "all_lr", "no_lr_ship", "enrol_lr_ship", "cpe_lr_ship",
    "jcob_lr_ship", "no_lr_client", "enrol_lr_client", "cpe_lr_client", "jcob_lr_client",
]


def is_contract_sent(status: Column | str = "status") -> Column:
    """Status equals 'Contract sent' exactly; a null status is not sent."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == CONTRACT_SENT, F.lit(False))


def _is(col: str, value: str) -> Column:
    return F.coalesce(F.col(col) == value, F.lit(False))


def _fee_sum(cond: Column, fee: Column | None = None) -> Column:
    fee = F.col("enrol_fee") if fee is None else fee
    return F.coalesce(F.sum(F.when(cond, fee)), F.lit(0)).cast("long")


def group_measures(detail: DataFrame, copies: Column | None = None, *, trim_yacht: bool = False,
                   with_open_fees: bool = False, with_cohorts: bool = True) -> DataFrame:
    """Counts and sums per group that the report derives from; named managers only.

    All of them add up, over parts of the detail as over changes to it.  A
    row counts ``copies`` times, which may be negative; without ``copies``
    each row counts once.
    """
    cse = is_contract_sent()
    csi = ~cse
    lr = _is("class1", HOUSE_CLASS)
    jp = _is("cob", JAPAN)

    def rows(condition: Column) -> Column:
        if copies is None:
            return F.count_if(condition)
        return F.coalesce(F.sum(F.when(condition, copies)), F.lit(0)).cast("long")

    def fees(condition: Column) -> Column:
        return _fee_sum(condition, None if copies is None else F.col("enrol_fee") * copies)

    measures = {name: rows(_is("ship_type", label)) for label, name in report_ship_types(trim_yacht)}
    measures |= {code.lower(): rows(_is("class1", code)) for code in REPORT_CLASSES}
    measures |= {
        "_type_rows": rows(F.col("ship_type").isNotNull()),
        "_class_rows": rows(F.col("class1").isNotNull()),
        "csi": rows(csi),
        "cse": rows(cse),
        "_lr_csi_rows": rows(lr & csi),
        "_jp_rows": rows(jp),
    }
    if with_open_fees:
        measures["_lr_csi_fee"] = fees(lr & csi)
    if with_cohorts:
        measures |= {
            "_lr_cse_rows": rows(lr & cse),
            "_lr_cse_fee": fees(lr & cse),
            "_lr_cse_jp": rows(lr & cse & jp),
            "_csi_fee": fees(csi),
            "_cse_fee": fees(cse),
        }
    return (detail.filter(F.col("manager").isNotNull()).groupBy(*G)
            .agg(*[measure.alias(name) for name, measure in measures.items()]))


def report_ship_types(trim_yacht: bool = False) -> list[tuple[str, str]]:
    """The report's ship types with their columns; ``trim_yacht`` drops the space before 'Yacht'."""
    return [(label.strip() if trim_yacht else label, name) for label, name in REPORT_SHIP_TYPES]


def summary_metrics(detail: DataFrame, *, weight_duplicates: bool = True,
                    trim_yacht: bool = False, prospect_on_sent: bool = False,
                    inclusive_flags: bool = False, with_missing_fees: bool = True,
                    with_cohorts: bool = True) -> DataFrame:
    """All manager-summary columns for every reported group.

    The keyword options switch four literal report rules to their apparent
    intent: ``trim_yacht`` counts 'Yacht' instead of ' Yacht';
    ``weight_duplicates=False`` sums the LR missing fee once per row instead
    of weighting a row by its copies; ``prospect_on_sent`` takes the prospect
    cohort's sent rows instead of its (always absent) open rows;
    ``inclusive_flags`` compares with >= instead of >.

    ``with_missing_fees`` and ``with_cohorts`` leave out the parts of the plan
    that a narrower report does not need.
    """
    groups = group_measures(detail, trim_yacht=trim_yacht, with_cohorts=with_cohorts,
                            with_open_fees=with_missing_fees and not weight_duplicates)
    if with_missing_fees and weight_duplicates:
        groups = with_missing_fee(groups, weighted_missing_fees(detail))
    return report_from_measures(groups, prospect_on_sent=prospect_on_sent, inclusive_flags=inclusive_flags)


def with_missing_fee(groups: DataFrame, fees: DataFrame) -> DataFrame:
    """Group measures with the copy-weighted fee of open LR rows, 0 where a group has none."""
    return groups.join(fees, G, "left").withColumn(
        "_lr_csi_fee", F.coalesce(F.col("_lr_csi_fee"), F.lit(0)).cast("long"))


def report_from_measures(groups: DataFrame, *, prospect_on_sent: bool = False,
                         inclusive_flags: bool = False) -> DataFrame:
    """The report columns of every reported group, as far as ``groups`` has their measures."""
    with_missing_fees, with_cohorts = "_lr_csi_fee" in groups.columns, "_csi_fee" in groups.columns
    if with_cohorts:
        # Cohorts are per manager name, over every country and area of the
        # name (null ones included), so they are taken before the filter.
        by_name = Window.partitionBy("manager")
        groups = groups.withColumns({
            "_m_csi": F.max(F.col("csi") > 0).over(by_name),
            "_m_lr": F.max(F.col(CLASS_COLUMNS[-1]) > 0).over(by_name),
        })

    reported = groups.filter(
        F.col("manager_country").isNotNull() & F.col("area").isNotNull()
        & ((F.col("_type_rows") + F.col("_class_rows")) > 0)
    )

    counts_sum = sum((F.col(name) for name in SHIP_TYPE_COLUMNS), F.lit(0))
    fleet_total = F.when(F.col("_type_rows") > 0, counts_sum).cast("long")
    lr_count = F.col(CLASS_COLUMNS[-1])
    csi_lr = F.least(lr_count, F.col("csi"))
    out = reported.withColumns({"fleet_total": fleet_total, "csi_lr": csi_lr})
    out = out.withColumn("not_csi_lr", lr_count - F.col("csi_lr"))

    derived: dict[str, Column] = {
        "jcob_ship_missing": F.when(F.col("_lr_csi_rows") > 0, F.col("_jp_rows"))
        .otherwise(F.lit(0)).cast("long"),
        "all_sers_csi": greater_flag(F.col("csi"), F.col("fleet_total"), inclusive_flags),
        "all_lr": greater_flag(lr_count, F.col("fleet_total"), inclusive_flags),
    }
    if with_missing_fees:
        derived["enrol_lr_missing"] = F.col("_lr_csi_fee")
        derived["cpe_lr_missing"] = safe_ratio(F.col("_lr_csi_fee"), F.col("not_csi_lr"))
    if with_cohorts:
        client = F.col("_m_csi")
        prospect = ~F.col("_m_csi") & ~F.col("_m_lr")
        zero = F.lit(0).cast("long")
        open_or_sent_rows = F.col("cse") if prospect_on_sent else F.col("csi")
        open_or_sent_fee = F.col("_cse_fee") if prospect_on_sent else F.col("_csi_fee")
        derived.update({
            "no_lr_ship": F.when(client, F.col("_lr_cse_rows")).otherwise(zero),
            "enrol_lr_ship": F.when(client, F.col("_lr_cse_fee")).otherwise(zero),
            "jcob_lr_ship": F.when(client, F.col("_lr_cse_jp")).otherwise(zero),
            "no_lr_client": F.when(prospect, open_or_sent_rows).otherwise(zero),
            "enrol_lr_client": F.when(prospect, open_or_sent_fee).otherwise(zero),
            "jcob_lr_client": F.when(prospect, F.col("_jp_rows")).otherwise(zero),
        })
    out = out.withColumns(derived)
    if with_cohorts:
        out = out.withColumns({
            "cpe_lr_ship": safe_ratio(F.col("enrol_lr_ship"), F.col("no_lr_ship")),
            "cpe_lr_client": safe_ratio(F.col("enrol_lr_client"), F.col("no_lr_client")),
        })
    keep = [c for c in SUMMARY_COLUMNS if c in out.columns]
    return out.select(*keep)


def weighted_missing_fees(detail: DataFrame, copies: str | None = None) -> DataFrame:
    """Per group, the sum of enrol_fee * k over LR rows without a sent contract.

    ``k`` is the number of detail rows identical to the row in every column
    (nulls equal), so k copies add k * k fees.  Copies agree on class and
    status, so filtering before counting copies is exact, and only this
    subset is shuffled on the whole row.  A row counts as often as its column
    ``copies`` says, once without it.
    """
    cols = [c for c in detail.columns if c != copies]
    subset = detail.filter(_is("class1", HOUSE_CLASS) & ~is_contract_sent())
    counted = subset.groupBy(*cols).agg((F.sum(copies) if copies else F.count(F.lit(1))).alias("_k"))
    return (
        counted.filter(F.col("manager").isNotNull() & F.col("manager_country").isNotNull()
                      & F.col("area").isNotNull())
        .groupBy(*G)
        .agg(F.coalesce(F.sum(F.col("enrol_fee") * F.col("_k") * F.col("_k")), F.lit(0))
             .cast("long").alias("_lr_csi_fee"))
    )


def counted_measures(detail: DataFrame) -> DataFrame:
    """All group measures of a detail whose column ``copies`` says how often each row occurs."""
    return with_missing_fee(group_measures(detail, F.col("copies")), weighted_missing_fees(detail, "copies"))


def _detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "detail_export")


def _select(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*G, *cols)


# Registered reports over the saved vessel detail ---------------------------

def manager_summary_job(spark: SparkSession, detail: DataFrame, out_dir: str,
                        replace: bool = False) -> DataFrame:
    """Summarise the detail; write it as Parquet and as a sorted, headed CSV.

    The CSV carries the report's display names and is sorted by manager,
    country and area.  Existing outputs are an error unless ``replace`` is
    set, which replaces them.
    """
    return write_summary(spark, summary_metrics(detail), out_dir, replace)


def write_summary(spark: SparkSession, summary: DataFrame, out_dir: str, replace: bool = False) -> DataFrame:
    """Write a manager summary as Parquet and CSV.

    It is computed once: the CSV is written from the Parquet copy, which is
    also what the returned DataFrame reads.
    """
    from keelson.config import SUMMARY_DISPLAY_NAMES
    from keelson.sources.sinks import write_csv, write_mode

    path = f"{out_dir}/manager_summary"
    summary.write.mode(write_mode(replace)).parquet(path)
    saved = spark.read.parquet(path)
    write_csv(saved, f"{out_dir}/manager_summary_csv", display_names=SUMMARY_DISPLAY_NAMES,
              sort_by=G, replace=replace)
    return saved


def manager_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 43-column manager summary over the saved vessel detail, with its CSV."""
    from keelson.session import run_dir

    return manager_summary_job(spark, _detail(spark, sf_dir), run_dir(spark, "manager_summary"))


def manager_summary_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manager summary as its headed CSV reads back: display names, report order.

    Runs the summary job over the saved detail and reads the written CSV with
    the summary's column types under the report's display names, so the
    display header and every value survive the file round trip.
    """
    from pyspark.sql import types as T

    from keelson.config import SUMMARY_DISPLAY_NAMES
    from keelson.session import run_dir
    from keelson.sources.sinks import read_csv_back

    out_dir = run_dir(spark, "manager_summary_csv")
    written = manager_summary_job(spark, _detail(spark, sf_dir), out_dir)
    types = dict((f.name, f.dataType) for f in written.schema.fields)
    schema = T.StructType([T.StructField(label, types[name], True)
                           for name, label in SUMMARY_DISPLAY_NAMES])
    return read_csv_back(spark, f"{out_dir}/manager_summary_csv", schema)


def manager_summary_intended(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manager summary with the four literal rules switched to their intent."""
    return summary_metrics(_detail(spark, sf_dir), weight_duplicates=False, trim_yacht=True,
                           prospect_on_sent=True, inclusive_flags=True)


def _narrow(detail: DataFrame, **kw) -> DataFrame:
    return summary_metrics(detail, **{"with_missing_fees": False, "with_cohorts": False, **kw})


def ship_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per report ship type for each group, with their total."""
    return _select(_narrow(_detail(spark, sf_dir)), [*SHIP_TYPE_COLUMNS, "fleet_total"])


def class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per report class code for each group."""
    return _select(_narrow(_detail(spark, sf_dir)), CLASS_COLUMNS)


def contract_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows with (cse) and without (csi) a sent contract for each group."""
    return _select(_narrow(_detail(spark, sf_dir)), ["csi", "cse"])


def manager_fleet_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fleet mix per group: ship types, classes, fleet total and contract status."""
    return _select(_narrow(_detail(spark, sf_dir)),
                   [*SHIP_TYPE_COLUMNS, *CLASS_COLUMNS, "fleet_total", "csi", "cse"])


def class_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """LR count split into the part covered by open rows and the rest."""
    return _select(_narrow(_detail(spark, sf_dir)), ["lr", "csi", "csi_lr", "not_csi_lr"])


def missing_class_fees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy-weighted enrol fee of open LR rows, total and per uncovered vessel."""
    df = summary_metrics(_detail(spark, sf_dir), with_cohorts=False)
    return _select(df, ["enrol_lr_missing", "not_csi_lr", "cpe_lr_missing"])


def missing_class_japan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Japan-built rows of every group that has an open LR row."""
    return _select(_narrow(_detail(spark, sf_dir)), ["jcob_ship_missing"])


def coverage_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the open count or the LR count exceeds the fleet total."""
    return _select(_narrow(_detail(spark, sf_dir)), ["all_sers_csi", "all_lr"])


def _cohorts(detail: DataFrame) -> DataFrame:
    return summary_metrics(detail, with_missing_fees=False)


def client_sent_lr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sent-contract LR rows of client managers: count, fee total and mean."""
    return _select(_cohorts(_detail(spark, sf_dir)), ["no_lr_ship", "enrol_lr_ship", "cpe_lr_ship"])


def client_sent_lr_japan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Japan-built sent-contract LR rows of client managers."""
    return _select(_cohorts(_detail(spark, sf_dir)), ["jcob_lr_ship"])


def prospect_open_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Open rows of prospect managers: count, fee total and mean (zero by definition)."""
    return _select(_cohorts(_detail(spark, sf_dir)),
                   ["no_lr_client", "enrol_lr_client", "cpe_lr_client"])


def prospect_japan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Japan-built rows of prospect managers."""
    return _select(_cohorts(_detail(spark, sf_dir)), ["jcob_lr_client"])


def prospect_managers_of(detail: DataFrame) -> DataFrame:
    """Manager names with no open row and no LR row in any country or area."""
    open_row = ~is_contract_sent()
    lr = _is("class1", HOUSE_CLASS)
    pair = F.when(F.col("manager_country").isNotNull() & F.col("area").isNotNull(),
                  F.struct("manager_country", "area"))
    return (
        detail.filter(F.col("manager").isNotNull())
        .groupBy("manager")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(pair).alias("groups"),
             F.bool_or(open_row | lr).alias("_excluded"))
        .filter(~F.col("_excluded"))
        .select("manager", "rows", "groups")
    )


def prospect_managers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prospect managers with their detail rows and reported (country, area) pairs."""
    return prospect_managers_of(_detail(spark, sf_dir))


def duplicate_row_weights_of(detail: DataFrame) -> DataFrame:
    """Whole detail rows that occur more than once, with their copy count."""
    return (
        detail.groupBy(*detail.columns).agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("manager", "manager_country", "area", "imo_no", "class1", "status",
                "enrol_fee", "copies")
    )


def duplicate_row_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated detail rows, whose copy count weights the LR missing-fee metric."""
    return duplicate_row_weights_of(_detail(spark, sf_dir))


def unlisted_class_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class codes outside the ten report classes, which the class cross-tab drops."""
    d = _detail(spark, sf_dir)
    listed = F.coalesce(F.col("class1").isin(list(REPORT_CLASSES)), F.lit(False))
    return (
        d.filter(~listed).groupBy("class1")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("manager").alias("managers"))
    )
