"""Jobs over current and legacy sales together.

The previous register (``legacy_sales``) orders its columns differently,
stores some under other types (``sale_price`` double, ``lot_area`` text,
``overall_quality`` bigint) and carries columns the current one lacks.  The
union aligns columns by name and reconciles the types before stacking, so no
implicit cast can fail at run time; the analyses then run on the union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.columns import numeric_columns
from tablelens.operators.distribution import box_stats
from tablelens.operators.missing import missing_report
from tablelens.operators.stats import corr_with, group_mean, sort_correlations
from tablelens.operators.table import compare_columns, concat_by_name, drop_missing
from tablelens.output import write_result
from tablelens.plans.explore import Exploration, write_exploration
from tablelens.plans.house_sales import exploration_sizes_sql
from tablelens.sources.tables import read_table

ALL_SALES_EXPLORATION = Exploration(target="sale_price", box_by="central_air", mean_by="ms_zoning")


def legacy_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "legacy_sales")


def all_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Current then legacy sales, aligned by name, NaN as null (lazy)."""
    return concat_by_name([read_table(spark, folder, "house_sales"), legacy_sales(spark, folder)])


def missing_report_legacy_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the legacy register ranked by missing values."""
    return missing_report(legacy_sales(spark, folder))


def compare_sales_registers(spark: SparkSession, folder: str) -> DataFrame:
    """How the current and the legacy register differ in each column, before they are stacked."""
    return compare_columns(read_table(spark, folder, "house_sales"), legacy_sales(spark, folder), ("current", "legacy"))


def union_current_and_legacy_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the combined table and return it."""
    return write_result(spark, all_sales(spark, folder), "all_sales")


def missing_report_all_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Missing report of the combined table; a column one register lacks is missing there."""
    return missing_report(all_sales(spark, folder))


def correlation_with_price_all_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each numeric column's correlation with the price over both registers."""
    priced = drop_missing(all_sales(spark, folder), "sale_price")
    return sort_correlations(corr_with(priced, "sale_price", numeric_columns(priced)))


def group_means_all_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per-zoning means of every numeric column over both registers."""
    priced = drop_missing(all_sales(spark, folder), "sale_price")
    return group_mean(priced, "ms_zoning")


def box_stats_all_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box-plot numbers of the price per central-air value over both registers."""
    return box_stats(all_sales(spark, folder), "sale_price", "central_air")


def explore_all_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run and write the whole exploration on both registers together."""
    combined = union_current_and_legacy_sales(spark, folder)
    return write_exploration(spark, combined, ALL_SALES_EXPLORATION)


# DuckDB: the union with the same reconciled types, as a reusable view body.
ALL_SALES_SQL = """
SELECT sale_id, parcel_id, sold_at, recorded_at, neighborhood, ms_zoning, central_air, building_type,
       lot_area::VARCHAR AS lot_area, CASE WHEN isnan(lot_frontage) THEN NULL ELSE lot_frontage END AS lot_frontage,
       overall_quality::BIGINT AS overall_quality, overall_condition, year_built, year_remodeled, living_area,
       CASE WHEN isnan(basement_area) THEN NULL ELSE basement_area END AS basement_area, garage_cars,
       CASE WHEN isnan(garage_area) THEN NULL ELSE garage_area END AS garage_area, full_baths, bedrooms,
       fireplaces, pool_area, misc_value, paved_drive, schema_version, sale_type, sale_condition, remarks,
       sale_price::DOUBLE AS sale_price, NULL::VARCHAR AS sold_on, NULL::VARCHAR AS garage_type,
       NULL::VARCHAR AS assessor_note
FROM house_sales
UNION ALL
SELECT sale_id, parcel_id, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ, NULL::VARCHAR, ms_zoning, central_air, NULL::VARCHAR,
       lot_area, lot_frontage::DOUBLE, overall_quality, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, living_area,
       NULL::DOUBLE, NULL::INTEGER, NULL::DOUBLE, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, NULL::BIGINT,
       NULL::BIGINT, NULL::BOOLEAN, NULL::INTEGER, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR,
       CASE WHEN isnan(sale_price) THEN NULL ELSE sale_price END, sold_on, garage_type, assessor_note
FROM legacy_sales
"""

UNION_CURRENT_AND_LEGACY_SALES_SQL = ALL_SALES_SQL

BOX_STATS_ALL_SALES_SQL = f"""
WITH u AS ({ALL_SALES_SQL}),
v AS (SELECT central_air AS k, sale_price AS x FROM u WHERE sale_price IS NOT NULL AND central_air IS NOT NULL),
q AS (SELECT k, count(*)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY k),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.k AS central_air, n, q1, median, q3,
       least(q1, min(x) FILTER (WHERE x >= lo_f)) AS whisker_low,
       greatest(q3, max(x) FILTER (WHERE x <= hi_f)) AS whisker_high,
       count_if(x < lo_f OR x > hi_f)::BIGINT AS n_outliers
FROM f JOIN v ON v.k = f.k GROUP BY f.k, n, q1, median, q3
"""

_ALL_NUMERIC = (
    "sale_id", "parcel_id", "lot_frontage", "overall_quality", "overall_condition", "year_built",
    "year_remodeled", "living_area", "basement_area", "garage_cars", "garage_area", "full_baths", "bedrooms",
    "fireplaces", "pool_area", "misc_value", "paved_drive", "schema_version", "sale_price",
)


def _mean(c: str) -> str:
    if c == "paved_drive":
        return f"avg(CASE WHEN {c} THEN 1.0 WHEN NOT {c} THEN 0.0 END) AS {c}"
    return f"avg({c})::DOUBLE AS {c}"


GROUP_MEANS_ALL_SALES_SQL = (
    f"WITH u AS ({ALL_SALES_SQL})\nSELECT ms_zoning, "
    + ", ".join(_mean(c) for c in _ALL_NUMERIC)
    + "\nFROM u WHERE sale_price IS NOT NULL AND ms_zoning IS NOT NULL GROUP BY ms_zoning"
)


def _value(c: str) -> str:
    if c == "paved_drive":
        return f"CASE WHEN {c} THEN 1.0 WHEN NOT {c} THEN 0.0 END"
    return f"CASE WHEN isinf({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"


CORRELATION_WITH_PRICE_ALL_SALES_SQL = (
    f"WITH u AS ({ALL_SALES_SQL})\nSELECT column_name, CASE WHEN r IS NULL OR isnan(r) THEN NULL "
    "ELSE greatest(-1.0, least(1.0, r)) END AS corr FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, corr(sale_price, {_value(c)}) AS r FROM u WHERE sale_price IS NOT NULL"
        for c in _ALL_NUMERIC
    )
    + "\n)"
)

_ALL_COLUMNS = (
    "sale_id", "parcel_id", "sold_at", "recorded_at", "neighborhood", "ms_zoning", "central_air", "building_type",
    "lot_area", "lot_frontage", "overall_quality", "overall_condition", "year_built", "year_remodeled",
    "living_area", "basement_area", "garage_cars", "garage_area", "full_baths", "bedrooms", "fireplaces",
    "pool_area", "misc_value", "paved_drive", "schema_version", "sale_type", "sale_condition", "remarks",
    "sale_price", "sold_on", "garage_type", "assessor_note",
)

MISSING_REPORT_ALL_SALES_SQL = (
    f"WITH u AS ({ALL_SALES_SQL})\nSELECT column_name, n_missing, n_missing / total * 100 AS pct_missing FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS n_missing, count(*) AS total FROM u"
        for c in _ALL_COLUMNS
    )
    + "\n) WHERE n_missing > 0"
)

_LEGACY_COLUMNS = (
    "sale_id", "sold_on", "parcel_id", "sale_price", "central_air", "ms_zoning", "lot_area", "lot_frontage",
    "living_area", "overall_quality", "garage_type", "assessor_note",
)

MISSING_REPORT_LEGACY_SALES_SQL = (
    "SELECT column_name, n_missing, n_missing / total * 100 AS pct_missing FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count_if({c} IS NULL"
        + (f" OR isnan({c})" if c == "sale_price" else "")
        + ")::BIGINT AS n_missing, count(*) AS total FROM legacy_sales"
        for c in _LEGACY_COLUMNS
    )
    + "\n) WHERE n_missing > 0"
)


def _explore_sql() -> str:
    return exploration_sizes_sql(f"({ALL_SALES_SQL})", MISSING_REPORT_ALL_SALES_SQL, len(_ALL_NUMERIC))


EXPLORE_ALL_SALES_SQL = _explore_sql()


_CURRENT_TYPES = {
    "sale_id": "bigint", "parcel_id": "bigint", "sold_at": "timestamp", "recorded_at": "timestamp", "neighborhood": "string",
    "ms_zoning": "string", "central_air": "string", "building_type": "string", "lot_area": "bigint", "lot_frontage": "double",
    "overall_quality": "int", "overall_condition": "int", "year_built": "int", "year_remodeled": "int", "living_area": "bigint",
    "basement_area": "double", "garage_cars": "int", "garage_area": "double", "full_baths": "int", "bedrooms": "int",
    "fireplaces": "int", "pool_area": "bigint", "misc_value": "bigint", "paved_drive": "boolean", "schema_version": "int",
    "sale_type": "string", "sale_condition": "string", "remarks": "string", "sale_price": "bigint",
}
_LEGACY_TYPES = {
    "sale_id": "bigint", "sold_on": "string", "parcel_id": "bigint", "sale_price": "double", "central_air": "string",
    "ms_zoning": "string", "lot_area": "string", "lot_frontage": "bigint", "living_area": "bigint", "overall_quality": "bigint",
    "garage_type": "string", "assessor_note": "string",
}


def _compare_sql() -> str:
    def column(c: str) -> str:
        kinds, parts, values = (_CURRENT_TYPES.get(c), _LEGACY_TYPES.get(c)), [], []
        common = "VARCHAR" if "string" in kinds else "DOUBLE" if "double" in kinds else None
        for table, kind in zip(("house_sales", "legacy_sales"), kinds, strict=True):
            present = f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if kind == "double" else "")
            parts.append(
                (f"'{kind}'", f"(SELECT 100.0 * count_if(NOT ({present})) / count(*) FROM {table})", f"(SELECT count(DISTINCT {c}) FROM {table} WHERE {present})")
                if kind else ("NULL", "NULL", "NULL")
            )
            values.append(f"SELECT {f'{c}::{common}' if common else c} FROM {table} WHERE {present}")
        shared = f"(SELECT count(*) FROM ({' INTERSECT '.join(values)}))" if all(kinds) else "NULL"
        (t0, m0, v0), (t1, m1, v1) = parts
        return (
            f"SELECT '{c}' AS column_name, {t0} AS current_type, {t1} AS legacy_type, {m0}::DOUBLE AS current_pct_missing, "
            f"{m1}::DOUBLE AS legacy_pct_missing, {v0} AS current_values, {v1} AS legacy_values, {shared} AS shared_values"
        )

    return "\nUNION ALL\n".join(column(c) for c in _CURRENT_TYPES | _LEGACY_TYPES)


COMPARE_SALES_REGISTERS_SQL = _compare_sql()
