"""Team workbook import and the manager analytics built on it.

Workbooks arrive as stored cells (one row per cell: workbook, sheet, row,
column, text).  The import rebuilds the rows of each workbook's main sheet,
names the columns from the header row, fills blanks with '0', collapses
white space and drops repeated rows; the analytics then cross-tab the
imported rows by manager group.

Plan shape.  A row is rebuilt by one conditional aggregate per
(workbook, row): its cells are bounded by the sheet's width, so no group can
grow with the data.  Header names join the cells on (workbook, column);
the header table is broadcast only while its size is below the checked
bound.  Repeated-row removal groups on the workbook and the twelve values
with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.config import (
    ANALYTICS_STRIPPED_COLUMNS,
    MAIN_SHEET,
    SHEET_COLUMNS,
    SHEET_GROUP_COLUMNS,
    SHEET_UNIQUE_KEY,
)
from keelson.functions import (
    collapse_whitespace,
    distinct_names,
    is_decimal_text,
    is_integer_text,
    normalize_header,
    strip_edges,
    text_to_double,
)
from keelson.operators.keyed import append_new_keys, first_per_key, read_if_exists
from keelson.session import checkpoint_dir, run_dir
from keelson.sources.tables import read_table

HEADER_NAMES = [h for h, _ in SHEET_COLUMNS]
OUTPUT_NAMES = [o for _, o in SHEET_COLUMNS]
SG = list(SHEET_GROUP_COLUMNS)


def main_sheet(cells: DataFrame, sheet: str = MAIN_SHEET) -> DataFrame:
    """Cells of the named sheet only (exact name); each workbook is its own sheet."""
    return cells.filter(F.col("sheet") == sheet)


def workbook_rows_of(cells: DataFrame, sheet: str = MAIN_SHEET) -> DataFrame:
    """Data rows (row 2 on) as arrays of cell text, one slot per column.

    Every row has the width of its workbook's sheet (largest column number,
    header included); a slot without a stored cell is null.
    """
    m = main_sheet(cells, sheet)
    width = m.groupBy("workbook").agg(F.max("col_no").alias("_width"))
    rows = (
        m.filter(F.col("row_no") >= 2)
        .groupBy("workbook", "row_no")
        .agg(F.map_from_entries(F.array_distinct(F.collect_list(F.struct("col_no", "value"))))
             .alias("_cells"))
    )
    return rows.join(width, "workbook", "inner").select(
        "workbook", "row_no",
        F.transform(F.sequence(F.lit(1), F.col("_width")),
                    lambda i: F.try_element_at(F.col("_cells"), i)).alias("cells"),
    )


def headers_of(cells: DataFrame, sheet: str = MAIN_SHEET) -> DataFrame:
    """Header cells of each workbook with their normalized column names."""
    return (
        main_sheet(cells, sheet).filter(F.col("row_no") == 1)
        .select("workbook", "col_no", F.col("value").alias("header"))
        .withColumn("name", normalize_header("header", "col_no"))
    )


def import_rows(cells: DataFrame, sheet: str = MAIN_SHEET) -> DataFrame:
    """Imported sheet rows, cleaned and without repeats, plus their raw values.

    Columns: ``workbook``, ``row_no``, the twelve output columns (blanks
    filled with '0', white space collapsed; a column whose header the
    workbook lacks is null, and of two columns under one header the first
    counts) and, for type profiling, the same twelve with
    prefix ``raw_`` where blanks stay null.  Within a workbook, rows equal in
    all twelve filled values keep the lowest row number.
    """
    m = main_sheet(cells, sheet)
    headers = headers_of(cells, sheet)
    names = headers.groupBy("workbook", "name").agg(F.min("col_no").alias("col_no"))
    present = headers.groupBy("workbook").agg(*[
        F.bool_or(F.col("name") == h).alias(f"_has_{i}") for i, h in enumerate(HEADER_NAMES)])

    data = m.filter(F.col("row_no") >= 2).join(names, ["workbook", "col_no"], "left")
    wide = data.groupBy("workbook", "row_no").agg(*[
        F.min(F.when(F.col("name") == h, F.col("value"))).alias(f"_v{i}") for i, h in enumerate(HEADER_NAMES)])
    wide = wide.join(present, "workbook", "left")

    cleaned = {}
    for i, out in enumerate(OUTPUT_NAMES):
        has = F.coalesce(F.col(f"_has_{i}"), F.lit(False))
        cleaned[out] = F.when(has, collapse_whitespace(F.coalesce(F.col(f"_v{i}"), F.lit("0"))))
        cleaned[f"raw_{out}"] = F.when(has, collapse_whitespace(F.col(f"_v{i}")))
    wide = wide.select("workbook", "row_no", *[v.alias(k) for k, v in cleaned.items()])

    kept = wide.groupBy("workbook", *OUTPUT_NAMES).agg(
        F.min(F.struct("row_no", *[f"raw_{o}" for o in OUTPUT_NAMES])).alias("_first"))
    return kept.select("workbook", F.col("_first.row_no").alias("row_no"), *OUTPUT_NAMES,
                       *[F.col(f"_first.raw_{o}").alias(f"raw_{o}") for o in OUTPUT_NAMES])


def sheet_rows(cells: DataFrame, sheet: str = MAIN_SHEET) -> DataFrame:
    """The imported rows in output form: workbook, row_no and the twelve columns."""
    return import_rows(cells, sheet).select("workbook", "row_no", *OUTPUT_NAMES)


def type_profile_of(rows: DataFrame) -> DataFrame:
    """SQL column type of each imported column, chosen from all its values.

    'TEXT' for a column without values, 'INT' when every value is a plain
    integer, 'FLOAT' when every value is a decimal number, else
    'VARCHAR(255)'.  One aggregate over the rows; the result is one row per
    column.
    """
    aggs = []
    for o in OUTPUT_NAMES:
        v = F.col(f"raw_{o}")
        aggs += [
            F.count(v).alias(f"{o}__n"),
            F.coalesce(F.bool_and(v.isNull() | is_integer_text(v)), F.lit(True)).alias(f"{o}__int"),
            F.coalesce(F.bool_and(v.isNull() | is_decimal_text(v)), F.lit(True)).alias(f"{o}__dec"),
        ]
    stats = rows.agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(o).alias("column_name"), F.col(f"{o}__n").alias("non_null"),
                 F.col(f"{o}__int").alias("_int"), F.col(f"{o}__dec").alias("_dec"))
        for o in OUTPUT_NAMES]))
    p = stats.select(per_column.alias("p")).select("p.*")
    sql_type = (F.when(F.col("non_null") == 0, F.lit("TEXT"))
                .when(F.col("_int"), F.lit("INT"))
                .when(F.col("_dec"), F.lit("FLOAT"))
                .otherwise(F.lit("VARCHAR(255)")))
    return p.select("column_name", sql_type.alias("sql_type"), "non_null")


def fee_values_of(rows: DataFrame) -> DataFrame:
    """Each imported row's enrol fee text and its value as a number (null if not one)."""
    return rows.select("workbook", "row_no", F.col("approx_enrol_fee_gbp").alias("fee_text"),
                       text_to_double("approx_enrol_fee_gbp").alias("fee"))


def grouped_rows(rows: DataFrame) -> DataFrame:
    """Analytics input: key and category columns stripped, rows with a full group key."""
    stripped = {c: strip_edges(c) for c in ANALYTICS_STRIPPED_COLUMNS if c in rows.columns}
    if stripped:
        rows = rows.withColumns(stripped)
    cond = F.lit(True)
    for c in SG:
        cond = cond & F.col(c).isNotNull()
    return rows.filter(cond)


def crosstab_long(rows: DataFrame, category: str) -> DataFrame:
    """Rows per manager group and category value, one row per value present."""
    return (
        grouped_rows(rows).filter(F.col(category).isNotNull())
        .groupBy(*SG, F.col(category).alias("category"))
        .agg(F.count(F.lit(1)).alias("vessels"))
    )


def fee_stats_of(rows: DataFrame) -> DataFrame:
    """Per manager group: rows, rows with a numeric fee, fee total and mean."""
    fee = text_to_double("approx_enrol_fee_gbp")
    return (
        grouped_rows(rows).groupBy(*SG)
        .agg(F.count(F.lit(1)).alias("rows"), F.count(fee).alias("priced_rows"),
             F.coalesce(F.sum(fee), F.lit(0.0)).alias("total_fee"), F.avg(fee).alias("mean_fee"))
    )


def manager_analytics_of(rows: DataFrame) -> DataFrame:
    """Per manager group: category maps of both cross-tabs, totals, fee sum and mean.

    The rows are read once: each counts under its ship type and under its
    class, and all results derive from these counts.  Each map holds the
    group's distinct category values, so its size is bounded by the category
    vocabulary, not by the rows.
    """
    tabs = F.explode(F.array(*[
        F.struct(F.lit(tab).alias("tab"), F.col(category).alias("category"))
        for tab, category in (("ship", "ship_type_profile_main"), ("class", "classgroup"))]))
    counts = (
        grouped_rows(rows).select(*SG, text_to_double("approx_enrol_fee_gbp").alias("fee"), tabs.alias("_t"))
        .groupBy(*SG, "_t.tab", "_t.category")
        .agg(F.count(F.lit(1)).alias("vessels"), F.count("fee").alias("priced"), F.sum("fee").alias("fees"))
    )

    def cross_tab(tab: str) -> tuple[Column, Column]:
        counted = (F.col("tab") == tab) & F.col("category").isNotNull()
        return (F.map_from_entries(F.collect_list(F.when(counted, F.struct("category", "vessels")))),
                F.coalesce(F.sum(F.when(counted, F.col("vessels"))), F.lit(0).cast("long")))

    ship_types, fleet = cross_tab("ship")
    classes, classed = cross_tab("class")
    every_row = F.col("tab") == "ship"
    fees, priced = (F.sum(F.when(every_row, F.col(c))) for c in ("fees", "priced"))
    return counts.groupBy(*SG).agg(
        ship_types.alias("ship_types"),
        classes.alias("classes"),
        fleet.alias("fleet_total"),
        classed.alias("total_class_ship_count"),
        classed.alias("whole_fleet_ex_sers_no_of_ships"),
        F.coalesce(fees, F.lit(0.0)).alias("whole_fleet_ex_sers_total_enrol_fee"),
        F.try_divide(fees, priced).alias("whole_fleet_ex_sers_cpe"),
    )


# Wide analytics table --------------------------------------------------------

def category_values(rows: DataFrame, category: str) -> list[str]:
    """Distinct non-null values of a category over the grouped rows, by code point.

    This is schema discovery for the wide table: the result has one entry
    per category, never one per row.
    """
    vals = grouped_rows(rows).filter(F.col(category).isNotNull()).select(category).distinct().collect()
    return sorted(r[0] for r in vals)


def wide_columns(ship_types: Sequence[str], classes: Sequence[str]) -> list[tuple[str, str, str | None]]:
    """(column name, sql type, source) of the wide table in order.

    ``source`` is 'ship:<value>' or 'class:<value>' for category columns.
    A value in both lists gets suffix '_ship' and '_class'.
    """
    both = set(ship_types) & set(classes)
    cols: list[tuple[str, str, str | None]] = [(c, "VARCHAR(255)", None) for c in SG]
    cols += [(f"{v}_ship" if v in both else v, "INT", f"ship:{v}") for v in ship_types]
    cols += [(f"{v}_class" if v in both else v, "INT", f"class:{v}") for v in classes]
    cols += [("fleet_total", "INT", None), ("total_class_ship_count", "INT", None),
             ("whole_fleet_ex_sers_no_of_ships", "INT", None),
             ("whole_fleet_ex_sers_total_enrol_fee", "DECIMAL(10,2)", None),
             ("whole_fleet_ex_sers_cpe", "DECIMAL(10,2)", None)]
    return cols


def analytics_sql_types_of(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Position, name and SQL type of every column of the wide analytics table."""
    cols = wide_columns(category_values(rows, "ship_type_profile_main"),
                        category_values(rows, "classgroup"))
    data = [(i + 1, name, t) for i, (name, t, _) in enumerate(cols)]
    return spark.createDataFrame(data, "position int, column_name string, sql_type string")


def analytics_columns(analytics: DataFrame) -> list[tuple[str, str, str | None]]:
    """The wide table's columns for the category values that ``analytics`` holds.

    A category named like another column gets a free name, so that any
    category can be written.
    """
    cols = wide_columns(*[
        sorted(r[0] for r in analytics.select(F.explode(F.map_keys(tab))).distinct().collect())
        for tab in ("ship_types", "classes")])
    fixed = [name for name, _, source in cols if source is None]
    names = iter(distinct_names([name for name, _, source in cols if source], fixed, "_vessels", match_case=True))
    return [(next(names) if source else name, sql_type, source) for name, sql_type, source in cols]


def wide_analytics_of(analytics: DataFrame, cols: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """The manager analytics with one zero-filled count column per category value.

    Category columns may differ only in case ('Gas', 'gas'); write the
    result inside :func:`keelson.sources.sinks.case_sensitive_names`.
    """
    exprs = []
    for name, _, source in cols:
        if source is None:
            exprs.append(F.col(name))
            continue
        kind, value = source.split(":", 1)
        m = F.col("ship_types") if kind == "ship" else F.col("classes")
        exprs.append(F.coalesce(F.try_element_at(m, F.lit(value)), F.lit(0).cast("long")).alias(name))
    return analytics.select(*exprs)


def sql_column_types(cols: Sequence[tuple[str, str, str | None]]) -> str:
    """The ``createTableColumnTypes`` text for a JDBC write of the wide table.

    Fee totals grow with the fleet, so their columns are created as doubles.
    """
    return ", ".join(f"`{name}` {'DOUBLE' if t == 'DECIMAL(10,2)' else t}" for name, t, _ in cols)


def conform_to_sql_types(df: DataFrame, cols: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Cast the wide table's columns to the Spark types of their SQL types; fees are doubles.

    Columns are taken by position, since category names can differ only in case.
    """
    spark_type = {"VARCHAR(255)": "string", "INT": "int", "DECIMAL(10,2)": "double"}
    positional = df.toDF(*[f"_c{i}" for i in range(len(cols))])
    return positional.select(*[F.col(f"_c{i}").cast(spark_type[t]).alias(n)
                               for i, (n, t, _) in enumerate(cols)])


# Registered queries ------------------------------------------------------------

def _cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "sheet_cells")


def workbook_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows of every workbook's main sheet rebuilt from stored cells."""
    return workbook_rows_of(_cells(spark, sf_dir))


def normalize_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw header cells of each workbook with their normalized column names."""
    return headers_of(_cells(spark, sf_dir))


def sheet_type_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SQL type of every imported column, profiled over all kept rows."""
    return type_profile_of(import_rows(_cells(spark, sf_dir)))


def sheet_fee_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrol fee text of every imported row read as a number."""
    return fee_values_of(sheet_rows(_cells(spark, sf_dir)))


def sheet_fee_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Imported rows whose fee text is not a number, to be fixed at the source."""
    rows = sheet_rows(_cells(spark, sf_dir))
    fee = text_to_double("approx_enrol_fee_gbp")
    text = F.col("approx_enrol_fee_gbp")
    return rows.filter(fee.isNull() & text.isNotNull() & (text != "")).select(
        "workbook", "row_no", "technical_manager", text.alias("fee_text"))


def sheet_fee_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, priced rows, fee total and mean per manager group of the sheet."""
    return fee_stats_of(sheet_rows(_cells(spark, sf_dir)))


def sheet_type_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long-form cross-tab of imported rows by manager group and ship type profile."""
    return crosstab_long(sheet_rows(_cells(spark, sf_dir)), "ship_type_profile_main")


def sheet_class_crosstab(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long-form cross-tab of imported rows by manager group and class group."""
    return crosstab_long(sheet_rows(_cells(spark, sf_dir)), "classgroup")


def manager_analytics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per manager group of the sheet: category counts, totals, fee sum and mean.

    Also writes the wide table as CSV and appends it to the analytics table,
    both under a fresh run folder.
    """
    out = run_dir(spark, "manager_analytics")
    return manager_analytics_job(spark, sheet_rows(_cells(spark, sf_dir)), f"{out}/technical_manager_analytics_csv",
                                 table_path=f"{out}/technical_manager_analytics")


def saved_import_rows(saved: DataFrame) -> DataFrame:
    """A saved import under the columns that the analytics uses.

    Names match after stripping, lower-casing and turning spaces into ``_``
    ('Technical.Manager' is 'technical.manager'); of two that match the
    first counts, and a column that the table lacks is null.
    """
    places: dict[str, int] = {}
    for place, name in enumerate(saved.columns):
        places.setdefault(name.strip().lower().replace(" ", "_"), place)
    table = saved.toDF(*[f"_c{i}" for i in range(len(saved.columns))])
    return table.select(*[
        (F.col(f"_c{places[header]}") if header in places else F.lit(None)).cast("string").alias(out)
        for header, out in SHEET_COLUMNS])


def saved_import_analytics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manager analytics of an import that was saved under the sheet's own column names."""
    out = run_dir(spark, "saved_import_analytics")
    rows = sheet_rows(_cells(spark, sf_dir))
    rows.select("workbook", "row_no", *[F.col(o).alias(h) for h, o in SHEET_COLUMNS]).write.parquet(f"{out}/import")
    return saved_import_analytics_job(spark, f"{out}/import", out)


def saved_import_analytics_job(spark: SparkSession, import_path: str, out_dir: str,
                               replace: bool = False) -> DataFrame:
    """Run the analytics on the Parquet table at ``import_path``; write its CSV and table to ``out_dir``."""
    rows = saved_import_rows(spark.read.parquet(import_path))
    return manager_analytics_job(spark, rows, f"{out_dir}/technical_manager_analytics_csv",
                                 table_path=f"{out_dir}/technical_manager_analytics", replace=replace)


def analytics_sql_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SQL column types of the wide analytics table."""
    return analytics_sql_types_of(spark, sheet_rows(_cells(spark, sf_dir)))


# Import and analytics jobs -------------------------------------------------------

IMPORT_SCHEMA = "workbook string, row_no bigint, " + ", ".join(f"{o} string" for o in OUTPUT_NAMES)


def conform_to_profile(rows: DataFrame, profile: Sequence[tuple[str, str]]) -> DataFrame:
    """Cast imported text columns to the Spark types of their profiled SQL types.

    Integers keep up to 38 digits: identity numbers can be longer than a 64-bit integer.
    """
    spark_type = {"INT": "decimal(38,0)", "FLOAT": "double", "VARCHAR(255)": "string", "TEXT": "string"}
    types = dict(profile)
    return rows.select("workbook", "row_no", *[
        F.col(o).try_cast(spark_type[types.get(o, "TEXT")]).alias(o) for o in OUTPUT_NAMES])


def sheet_import_job(spark: SparkSession, cells: DataFrame, target: str, *,
                     jdbc_url: str | None = None, jdbc_table: str | None = None,
                     jdbc_properties: dict | None = None) -> int:
    """Import the main sheet of every workbook and append it to the target.

    Returns the number of rows appended.  A sheet set without data rows
    writes nothing at all.  Every run appends again (the target has no key).
    Column SQL types come from profiling all kept values; with ``jdbc_url``
    the rows go to that SQL table, created with those types and the values
    cast to them, otherwise to the Parquet table at ``target`` as text.
    """
    checkpoint_dir(spark)
    rows = import_rows(cells).checkpoint(eager=True)
    n = rows.count()
    if n == 0:
        return 0
    out = rows.select("workbook", "row_no", *OUTPUT_NAMES)
    profile = [(r["column_name"], r["sql_type"]) for r in type_profile_of(rows).collect()]
    if jdbc_url:
        ddl = ", ".join([("`workbook` VARCHAR(255)"), ("`row_no` BIGINT")]
                        + [f"`{c}` {'DECIMAL(38,0)' if t == 'INT' else t}" for c, t in profile])
        (conform_to_profile(out, profile).write.mode("append")
         .option("createTableColumnTypes", ddl)
         .jdbc(jdbc_url, jdbc_table, properties=jdbc_properties or {}))
    else:
        out.write.mode("append").parquet(target)
        # The profiled SQL types travel with the table, for loading it into
        # SQL: each run appends its profile with its time; the latest applies.
        (spark.createDataFrame(profile, "column_name string, sql_type string")
         .withColumn("profiled_at", F.current_timestamp())
         .write.mode("append").parquet(f"{target}_column_types"))
    return n


def sheet_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All workbooks' main sheets imported into a fresh table, read back."""
    target = f"{run_dir(spark, 'sheet_import')}/fleet_detail"
    sheet_import_job(spark, _cells(spark, sf_dir), target)
    existing = read_if_exists(spark, target, IMPORT_SCHEMA)
    return existing if existing is not None else spark.createDataFrame([], IMPORT_SCHEMA)


def keyed_import_job(spark: SparkSession, cells: DataFrame, target: str,
                     key: Sequence[str] = SHEET_UNIQUE_KEY) -> int:
    """Append imported rows under a unique key; return how many were added.

    Workbooks are taken by name and rows by number, so for each key the
    first row in that order is the one kept; rows whose key the target
    already holds add nothing.  Importing the same input again adds nothing.
    """
    first = first_per_key(sheet_rows(cells), list(key), ["workbook", "row_no"])
    return append_new_keys(spark, first, target, list(key))


def sheet_import_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All workbooks imported into a fresh keyed table, read back."""
    target = f"{run_dir(spark, 'sheet_import_keyed')}/fleet_detail_keyed"
    keyed_import_job(spark, _cells(spark, sf_dir), target)
    existing = read_if_exists(spark, target, IMPORT_SCHEMA)
    return existing if existing is not None else spark.createDataFrame([], IMPORT_SCHEMA)


def read_analytics_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of all analytics runs with every run's category columns; a run without a category has null there."""
    return spark.read.option("mergeSchema", "true").parquet(table_path)


def manager_analytics_job(spark: SparkSession, rows: DataFrame, out_csv: str, *,
                          table_path: str | None = None, jdbc_url: str | None = None,
                          jdbc_table: str | None = None,
                          jdbc_properties: dict | None = None,
                          replace: bool = False) -> DataFrame:
    """Write the wide analytics table as a sorted, headed CSV and append it to a table.

    An existing CSV at ``out_csv`` is an error unless ``replace`` is set,
    which replaces it.  The table gets the typed wide rows:
    appended over JDBC (created with the declared SQL types) when
    ``jdbc_url`` is given, else appended to the Parquet table at
    ``table_path``.  The analytics are computed and saved once; the category
    columns, both outputs and the returned rows (one per group, categories as
    maps) are read from there.
    """
    from keelson.sources.sinks import case_sensitive_names, write_csv

    checkpoint_dir(spark)
    analytics = manager_analytics_of(rows).checkpoint(eager=True)
    cols = analytics_columns(analytics)
    with case_sensitive_names(spark):
        wide = wide_analytics_of(analytics, cols)
        typed = conform_to_sql_types(wide, cols)
        write_csv(wide, out_csv, sort_by=SG, replace=replace)
        if jdbc_url:
            (typed.write.mode("append").option("createTableColumnTypes", sql_column_types(cols))
             .jdbc(jdbc_url, jdbc_table, properties=jdbc_properties or {}))
        elif table_path:
            typed.write.mode("append").parquet(table_path)
    return analytics
