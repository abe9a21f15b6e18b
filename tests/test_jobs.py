"""Each job over the Parquet tables matches the DuckDB statement kept beside it."""

import datetime
import math
import os

import duckdb
import pytest

from tablelens.plans import all_sales, house_sales, ledger

TABLES = ("house_sales", "raw_sale_rows", "legacy_sales")

JOBS = [
    (house_sales.price_histogram, house_sales.PRICE_HISTOGRAM_SQL),
    (house_sales.histogram_each_numeric_column, house_sales.HISTOGRAM_EACH_NUMERIC_COLUMN_SQL),
    (house_sales.price_box_stats_by_central_air, house_sales.PRICE_BOX_STATS_BY_CENTRAL_AIR_SQL),
    (house_sales.price_box_stats_by_zoning, house_sales.PRICE_BOX_STATS_BY_ZONING_SQL),
    (house_sales.price_box_stats_by_neighborhood, house_sales.PRICE_BOX_STATS_BY_NEIGHBORHOOD_SQL),
    (house_sales.price_outliers_by_central_air, house_sales.PRICE_OUTLIERS_BY_CENTRAL_AIR_SQL),
    (house_sales.outliers_each_numeric_column, house_sales.OUTLIERS_EACH_NUMERIC_COLUMN_SQL),
    (house_sales.clean_house_sales, house_sales.CLEAN_HOUSE_SALES_SQL),
    (house_sales.sales_shape_before_after, house_sales.SALES_SHAPE_BEFORE_AFTER_SQL),
    (house_sales.missing_counts_job, house_sales.MISSING_COUNTS_SQL),
    (house_sales.missing_report_job, house_sales.MISSING_REPORT_SQL),
    (house_sales.unpriced_sale_count, house_sales.UNPRICED_SALE_COUNT_SQL),
    (house_sales.correlation_with_price, house_sales.CORRELATION_WITH_PRICE_SQL),
    (house_sales.correlation_matrix, house_sales.CORRELATION_MATRIX_SQL),
    (house_sales.correlation_with_price_by_zoning, house_sales.CORRELATION_WITH_PRICE_BY_ZONING_SQL),
    (house_sales.high_price_central_air_sales, house_sales.HIGH_PRICE_CENTRAL_AIR_SALES_SQL),
    (house_sales.group_means_by_zoning, house_sales.GROUP_MEANS_BY_ZONING_SQL),
    (house_sales.group_means_by_neighborhood, house_sales.GROUP_MEANS_BY_NEIGHBORHOOD_SQL),
    (house_sales.group_means_high_price, house_sales.GROUP_MEANS_HIGH_PRICE_SQL),
    (house_sales.value_counts_by_zoning, house_sales.VALUE_COUNTS_BY_ZONING_SQL),
    (house_sales.sales_sorted_by_price, house_sales.SALES_SORTED_BY_PRICE_SQL),
    (house_sales.first_five_sales, house_sales.FIRST_FIVE_SALES_SQL),
    (house_sales.sales_shape, house_sales.SALES_SHAPE_SQL),
    (house_sales.describe_numeric_columns, house_sales.DESCRIBE_NUMERIC_COLUMNS_SQL),
    (house_sales.duplicate_sale_rows, house_sales.DUPLICATE_SALE_ROWS_SQL),
    (house_sales.drop_repeated_sales, house_sales.DROP_REPEATED_SALES_SQL),
    (house_sales.explore_house_sales, house_sales.EXPLORE_HOUSE_SALES_SQL),
    (ledger.type_raw_sale_rows, ledger.TYPE_RAW_SALE_ROWS_SQL),
    (ledger.missing_report_raw_rows, ledger.MISSING_REPORT_RAW_ROWS_SQL),
    (ledger.normalize_missing_tokens, ledger.NORMALIZE_MISSING_TOKENS_SQL),
    (ledger.missing_token_census, ledger.MISSING_TOKEN_CENSUS_SQL),
    (ledger.load_ledger_with_declared_types, ledger.LOAD_LEDGER_WITH_DECLARED_TYPES_SQL),
    (ledger.explore_raw_sale_rows, ledger.EXPLORE_RAW_SALE_ROWS_SQL),
    (all_sales.union_current_and_legacy_sales, all_sales.UNION_CURRENT_AND_LEGACY_SALES_SQL),
    (all_sales.missing_report_all_sales, all_sales.MISSING_REPORT_ALL_SALES_SQL),
    (all_sales.missing_report_legacy_sales, all_sales.MISSING_REPORT_LEGACY_SALES_SQL),
    (all_sales.compare_sales_registers, all_sales.COMPARE_SALES_REGISTERS_SQL),
    (all_sales.correlation_with_price_all_sales, all_sales.CORRELATION_WITH_PRICE_ALL_SALES_SQL),
    (all_sales.group_means_all_sales, all_sales.GROUP_MEANS_ALL_SALES_SQL),
    (all_sales.box_stats_all_sales, all_sales.BOX_STATS_ALL_SALES_SQL),
    (all_sales.explore_all_sales, all_sales.EXPLORE_ALL_SALES_SQL),
]


def _canon(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _rows(records, columns):
    return sorted((tuple(_canon(r[c]) for c in columns) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    df = job(spark, folder)
    got = [r.asDict() for r in df.collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = [dict(zip(names, r)) for r in rel.fetchall()]
    assert sorted(df.columns) == sorted(names)
    assert _rows(got, df.columns) == _rows(expected, df.columns)
