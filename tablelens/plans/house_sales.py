"""Jobs over the recorded house sales (``house_sales``).

Each job takes the Spark session and the folder holding the tables, reads
``house_sales.parquet`` from it and returns a DataFrame.  Jobs that "write"
put their result under the shared folder (see :mod:`tablelens.output`) and
return the written table.  The SQL constants beside some jobs state the same
result in DuckDB's dialect, over a view named ``house_sales``; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import col, equals, greater_than, numeric_columns
from tablelens.operators.distribution import (
    box_stats,
    describe,
    histogram,
    histogram_long,
    outlier_fences,
    outliers,
)
from tablelens.operators.missing import missing_count, missing_counts, missing_report
from tablelens.operators.stats import corr_matrix, corr_with, group_mean, sort_correlations
from tablelens.operators.table import (
    drop_missing,
    filter_rows,
    first_stored_rows,
    repeated_rows,
    shape,
    shape_before_after,
    spread,
    value_counts,
    with_position,
)
from tablelens.output import new_location, write_result, write_table
from tablelens.plans.explore import Exploration, write_exploration
from tablelens.sources.tables import read_table

TABLE = "house_sales"
TARGET = "sale_price"
FLAG = "central_air"
ZONING = "ms_zoning"
NEIGHBORHOOD = "neighborhood"
HIGH_PRICE = 600_000

SALES_EXPLORATION = Exploration(target=TARGET, box_by=FLAG, mean_by=ZONING, threshold=HIGH_PRICE, flag_value="Y")


def house_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def priced_sales(spark: SparkSession, folder: str) -> DataFrame:
    """House sales with a price (rows missing ``sale_price`` dropped)."""
    return drop_missing(house_sales(spark, folder), TARGET)


def _high_price(df: DataFrame) -> DataFrame:
    return filter_rows(df, greater_than(df, TARGET, HIGH_PRICE), equals(df, FLAG, "Y"))


# --- shapes and missing values ------------------------------------------------


def sales_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the sales table."""
    return shape(house_sales(spark, folder))


SALES_SHAPE_SQL = "SELECT count(*)::BIGINT AS n_rows, 29::BIGINT AS n_columns FROM house_sales"


def sales_shape_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts before and after dropping unpriced sales, in one pass."""
    return shape_before_after(house_sales(spark, folder), TARGET)


SALES_SHAPE_BEFORE_AFTER_SQL = """
SELECT count(*)::BIGINT AS n_rows, 29::BIGINT AS n_columns,
       count_if(sale_price IS NULL)::BIGINT AS n_unpriced,
       count_if(sale_price IS NOT NULL)::BIGINT AS n_priced
FROM house_sales
"""


def missing_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells of every column, zeros included, with schema position."""
    return missing_counts(house_sales(spark, folder))


def missing_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Columns ranked by missing cells, with percent of all rows."""
    return missing_report(house_sales(spark, folder))


def unpriced_sale_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of sales without a price (a price of 0 is a price)."""
    return missing_count(house_sales(spark, folder), TARGET)


UNPRICED_SALE_COUNT_SQL = "SELECT count_if(sale_price IS NULL)::BIGINT AS n_missing FROM house_sales"


def clean_house_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Drop unpriced sales, write the cleaned table and return it.

    The row and column counts before and after are written to the folder
    ``counts`` beside it; they come from Parquet metadata, not another scan.
    """
    sales = house_sales(spark, folder)
    place = new_location(spark, "clean_house_sales")
    written = write_table(drop_missing(sales, TARGET), f"{place}/sales")
    counts = [shape(df).withColumn("when", F.lit(when)) for when, df in (("before", sales), ("after", written))]
    write_table(counts[0].union(counts[1]), f"{place}/counts")
    return written


CLEAN_HOUSE_SALES_SQL = "SELECT * FROM house_sales WHERE sale_price IS NOT NULL"


def duplicate_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The sales that were exported more than once, with how often each occurs."""
    return repeated_rows(house_sales(spark, folder))


DUPLICATE_SALE_ROWS_SQL = "SELECT *, count(*)::BIGINT AS n_copies FROM house_sales GROUP BY ALL HAVING count(*) > 1"


def drop_repeated_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales with each exported copy kept once, and return the written table."""
    return write_result(spark, house_sales(spark, folder).distinct(), "distinct_sales")


DROP_REPEATED_SALES_SQL = "SELECT DISTINCT * FROM house_sales"

# --- distributions --------------------------------------------------------------


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sixty equal-width bins of the sale price over priced sales."""
    return histogram(priced_sales(spark, folder), TARGET, 60)


PRICE_HISTOGRAM_SQL = """
WITH v AS (SELECT sale_price::DOUBLE AS x FROM house_sales WHERE sale_price IS NOT NULL),
r AS (
  SELECT CASE WHEN count(x) = 0 THEN 0.0 WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN count(x) = 0 THEN 1.0 WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v),
b AS (
  SELECT i::INTEGER AS bin, lo + i::DOUBLE * ((hi - lo) / 60.0) AS lower,
         CASE WHEN i = 59 THEN hi ELSE lo + (i + 1)::DOUBLE * ((hi - lo) / 60.0) END AS upper
  FROM r, range(60) t(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 59 AND x <= upper)))::BIGINT AS n
FROM b
"""


def _numeric_scan(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """The numeric columns of the priced sales, spread over all cores if the scan is narrow."""
    priced = priced_sales(spark, folder)
    names = numeric_columns(priced)
    return spread(priced.select(*[col(c) for c in names])), names


def histogram_each_numeric_column(spark: SparkSession, folder: str) -> DataFrame:
    """Sixty bins for every numeric column of the priced sales, in one pair of jobs."""
    values, names = _numeric_scan(spark, folder)
    return histogram_long(values, names, 60)


def describe_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, standard deviation, minimum, quartiles and maximum of every numeric column of the priced sales."""
    values, names = _numeric_scan(spark, folder)
    return describe(values, names)


def price_box_stats_by_central_air(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box-plot numbers of the price per central-air value."""
    return box_stats(house_sales(spark, folder), TARGET, FLAG)


def _box_sql(key: str) -> str:
    return f"""
WITH v AS (SELECT {key} AS k, sale_price::DOUBLE AS x FROM house_sales
           WHERE sale_price IS NOT NULL AND {key} IS NOT NULL),
q AS (SELECT k, count(*)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY k),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.k AS {key}, n, q1, median, q3,
       least(q1, min(x) FILTER (WHERE x >= lo_f)) AS whisker_low,
       greatest(q3, max(x) FILTER (WHERE x <= hi_f)) AS whisker_high,
       count_if(x < lo_f OR x > hi_f)::BIGINT AS n_outliers
FROM f JOIN v ON v.k = f.k
GROUP BY f.k, n, q1, median, q3
"""


PRICE_BOX_STATS_BY_CENTRAL_AIR_SQL = _box_sql(FLAG)
PRICE_BOX_STATS_BY_ZONING_SQL = _box_sql(ZONING)
PRICE_BOX_STATS_BY_NEIGHBORHOOD_SQL = _box_sql(NEIGHBORHOOD)


def price_outliers_by_central_air(spark: SparkSession, folder: str) -> DataFrame:
    """Priced sales whose price lies outside its central-air group's fences."""
    return outliers(priced_sales(spark, folder), TARGET, FLAG)


PRICE_OUTLIERS_BY_CENTRAL_AIR_SQL = """
WITH q AS (SELECT central_air AS k, quantile_cont(sale_price::DOUBLE, 0.25) AS q1,
                  quantile_cont(sale_price::DOUBLE, 0.75) AS q3
           FROM house_sales WHERE sale_price IS NOT NULL AND central_air IS NOT NULL GROUP BY central_air)
SELECT h.* FROM house_sales h JOIN q ON h.central_air = q.k
WHERE h.sale_price IS NOT NULL
  AND (h.sale_price < q1 - 1.5 * (q3 - q1) OR h.sale_price > q3 + 1.5 * (q3 - q1))
"""


def price_box_stats_by_zoning(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box-plot numbers of the price per zoning code."""
    return box_stats(house_sales(spark, folder), TARGET, ZONING)


def price_box_stats_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box-plot numbers per neighborhood; one neighborhood holds a tenth of all sales."""
    return box_stats(house_sales(spark, folder), TARGET, NEIGHBORHOOD)


def approx_price_box_stats_by_central_air(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers with sketch quartiles (rank error well under 1%)."""
    return box_stats(house_sales(spark, folder), TARGET, FLAG, approx=True)


def approx_price_box_stats_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers per neighborhood with sketch quartiles."""
    return box_stats(house_sales(spark, folder), TARGET, NEIGHBORHOOD, approx=True)


def outliers_each_numeric_column(spark: SparkSession, folder: str) -> DataFrame:
    """Fences and outlier counts of every numeric column of the priced sales."""
    values, names = _numeric_scan(spark, folder)
    return outlier_fences(values, names)


# --- correlations ---------------------------------------------------------------


def correlation_with_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each numeric column's correlation with the price, weakest first."""
    priced = priced_sales(spark, folder)
    return sort_correlations(corr_with(priced, TARGET, numeric_columns(priced)))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every ordered pair of numeric columns of the priced sales."""
    values, names = _numeric_scan(spark, folder)
    return corr_matrix(values, names)


def correlation_with_price_by_zoning(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations with the price within each zoning code."""
    priced = priced_sales(spark, folder)
    zoned = priced.where(col(ZONING).isNotNull())
    return corr_with(zoned, TARGET, numeric_columns(zoned), by=[ZONING])


# --- filters and means ----------------------------------------------------------


def high_price_central_air_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales above 600,000 with central air exactly 'Y'."""
    return _high_price(house_sales(spark, folder))


HIGH_PRICE_CENTRAL_AIR_SALES_SQL = "SELECT * FROM house_sales WHERE sale_price > 600000 AND central_air = 'Y'"


def group_means_by_zoning(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every numeric column of the priced sales per zoning code."""
    return group_mean(priced_sales(spark, folder), ZONING)


def group_means_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every numeric column of the priced sales per neighborhood."""
    return group_mean(priced_sales(spark, folder), NEIGHBORHOOD)


def group_means_high_price(spark: SparkSession, folder: str) -> DataFrame:
    """Per-zoning means among sales above 600,000 with central air."""
    return group_mean(_high_price(house_sales(spark, folder)), ZONING)


def value_counts_by_zoning(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded sales per exact zoning code, with each code's share in percent.

    Codes are counted as stored, so misspelled variants ('r1', ' R1', 'R-1')
    show up before any grouping by zoning lumps or splits them.
    """
    return value_counts(house_sales(spark, folder), ZONING)


VALUE_COUNTS_BY_ZONING_SQL = """
SELECT ms_zoning, count(*)::BIGINT AS n_rows, (count(*) * 100.0 / sum(count(*)) OVER ())::DOUBLE AS pct_rows
FROM house_sales WHERE ms_zoning IS NOT NULL GROUP BY ms_zoning
"""


# The numeric columns of house_sales, in schema order.
SALES_NUMERIC_COLUMNS = (
    "sale_id", "parcel_id", "lot_area", "lot_frontage", "overall_quality", "overall_condition",
    "year_built", "year_remodeled", "living_area", "basement_area", "garage_cars", "garage_area",
    "full_baths", "bedrooms", "fireplaces", "pool_area", "misc_value", "paved_drive",
    "schema_version", "sale_price",
)


def _describe_sql() -> str:
    def column(c: str) -> str:
        v = f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"
        return f"""SELECT '{c}' AS column_name, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM (SELECT {v} AS x FROM house_sales WHERE sale_price IS NOT NULL)"""

    return "\nUNION ALL\n".join(column(c) for c in SALES_NUMERIC_COLUMNS)


DESCRIBE_NUMERIC_COLUMNS_SQL = _describe_sql()


def _means_sql(key: str, where: str) -> str:
    def mean(c: str) -> str:
        if c == "paved_drive":
            return f"avg(CASE WHEN {c} THEN 1.0 WHEN NOT {c} THEN 0.0 END) AS {c}"
        if c in ("lot_frontage", "basement_area", "garage_area"):
            return f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}"
        return f"avg({c})::DOUBLE AS {c}"

    cols = ",\n       ".join(mean(c) for c in SALES_NUMERIC_COLUMNS)
    return f"SELECT {key},\n       {cols}\nFROM house_sales WHERE {key} IS NOT NULL AND {where}\nGROUP BY {key}"


GROUP_MEANS_BY_ZONING_SQL = _means_sql(ZONING, "sale_price IS NOT NULL")
GROUP_MEANS_BY_NEIGHBORHOOD_SQL = _means_sql(NEIGHBORHOOD, "sale_price IS NOT NULL")
GROUP_MEANS_HIGH_PRICE_SQL = _means_sql(ZONING, "sale_price > 600000 AND central_air = 'Y'")


def _corr_sql(where: str, key: str | None = None) -> str:
    def value(c: str) -> str:
        if c == "paved_drive":
            return f"CASE WHEN {c} THEN 1.0 WHEN NOT {c} THEN 0.0 END"
        if c in ("lot_frontage", "basement_area", "garage_area"):
            return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END"
        return f"{c}::DOUBLE"

    group = f"{key}, " if key else ""
    parts = []
    for c in SALES_NUMERIC_COLUMNS:
        parts.append(
            f"SELECT {group}'{c}' AS column_name, corr(sale_price::DOUBLE, {value(c)}) AS r "
            f"FROM house_sales WHERE {where} GROUP BY ALL"
        )
    body = "\nUNION ALL\n".join(parts)
    return (
        f"SELECT {group}column_name, CASE WHEN r IS NULL OR isnan(r) THEN NULL "
        f"ELSE greatest(-1.0, least(1.0, r)) END AS corr\nFROM (\n{body}\n)"
    )


CORRELATION_WITH_PRICE_SQL = _corr_sql("sale_price IS NOT NULL")
CORRELATION_WITH_PRICE_BY_ZONING_SQL = _corr_sql("sale_price IS NOT NULL AND ms_zoning IS NOT NULL", ZONING)


MISSING_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL{' OR isnan(' + c + ')' if c in ('lot_frontage', 'basement_area', 'garage_area') else ''})::BIGINT AS n_missing, count(*) AS total FROM house_sales"
    for c in (
        "sale_id", "parcel_id", "sold_at", "recorded_at", "neighborhood", "ms_zoning", "central_air",
        "building_type", "lot_area", "lot_frontage", "overall_quality", "overall_condition", "year_built",
        "year_remodeled", "living_area", "basement_area", "garage_cars", "garage_area", "full_baths",
        "bedrooms", "fireplaces", "pool_area", "misc_value", "paved_drive", "schema_version", "sale_type",
        "sale_condition", "remarks", "sale_price",
    )
)
MISSING_REPORT_SQL = (
    "SELECT column_name, n_missing, n_missing / total * 100 AS pct_missing FROM (\n"
    + MISSING_REPORT_SQL
    + "\n) WHERE n_missing > 0"
)

# --- order ----------------------------------------------------------------------


def sales_sorted_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its 1-based place by price (highest first, unpriced last), ties by sale_id."""
    sales = house_sales(spark, folder)
    order = [col(TARGET).desc_nulls_last(), col("sale_id").asc_nulls_last()]
    return with_position(sales, order)


SALES_SORTED_BY_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY sale_price DESC NULLS LAST, sale_id ASC)::BIGINT AS position, *
FROM house_sales
"""


def first_five_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The first five sales in stored order (files by path, rows in file order)."""
    return first_stored_rows(house_sales(spark, folder), 5)


# --- whole exploration ----------------------------------------------------------


def explore_house_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run and write every exploration section; return each section's row count."""
    return write_exploration(spark, house_sales(spark, folder), SALES_EXPLORATION)


# --- more DuckDB statements of the same results ----------------------------------

_FLOAT_COLUMNS = ("lot_frontage", "basement_area", "garage_area")
SALES_COLUMNS = (
    "sale_id", "parcel_id", "sold_at", "recorded_at", "neighborhood", "ms_zoning", "central_air",
    "building_type", "lot_area", "lot_frontage", "overall_quality", "overall_condition", "year_built",
    "year_remodeled", "living_area", "basement_area", "garage_cars", "garage_area", "full_baths",
    "bedrooms", "fireplaces", "pool_area", "misc_value", "paved_drive", "schema_version", "sale_type",
    "sale_condition", "remarks", "sale_price",
)


def _num_sql(c: str, finite: bool = False) -> str:
    """A numeric column as DOUBLE with NaN (and, if ``finite``, infinity) as NULL."""
    if c == "paved_drive":
        return f"CASE WHEN {c} THEN 1.0 WHEN NOT {c} THEN 0.0 END"
    if c in _FLOAT_COLUMNS:
        bad = f"isnan({c}) OR isinf({c})" if finite else f"isnan({c})"
        return f"CASE WHEN {bad} THEN NULL ELSE {c} END"
    return f"{c}::DOUBLE"


MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i}::INTEGER AS position, '{c}' AS column_name, "
    f"count_if({c} IS NULL{' OR isnan(' + c + ')' if c in _FLOAT_COLUMNS else ''})::BIGINT AS n_missing FROM house_sales"
    for i, c in enumerate(SALES_COLUMNS)
)


def histogram_sql(source: str, value: str, column_name: str | None = None) -> str:
    """Sixty bins of ``value`` over ``source`` (a table or subquery), edges as the library computes them."""
    label = f"'{column_name}' AS column_name, " if column_name else ""
    return f"""
SELECT {label}bin, lower, upper, n FROM (
WITH v AS (SELECT {value} AS x FROM {source}),
p AS (SELECT x FROM v WHERE x IS NOT NULL),
r AS (
  SELECT CASE WHEN count(x) = 0 THEN 0.0 WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN count(x) = 0 THEN 1.0 WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM p),
b AS (
  SELECT i::INTEGER AS bin, lo + i::DOUBLE * ((hi - lo) / 60.0) AS lower,
         CASE WHEN i = 59 THEN hi ELSE lo + (i + 1)::DOUBLE * ((hi - lo) / 60.0) END AS upper
  FROM r, range(60) t(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM p WHERE x >= lower AND (x < upper OR (bin = 59 AND x <= upper)))::BIGINT AS n
FROM b)
"""


HISTOGRAM_EACH_NUMERIC_COLUMN_SQL = "\nUNION ALL\n".join(
    histogram_sql("(SELECT * FROM house_sales WHERE sale_price IS NOT NULL)", _num_sql(c), c)
    for c in SALES_NUMERIC_COLUMNS
)


def _fences_sql(c: str) -> str:
    v = _num_sql(c)
    return f"""
SELECT '{c}' AS column_name, n, q1, q3, lower_fence, upper_fence, n_outliers FROM (
WITH p AS (SELECT {v} AS x FROM house_sales WHERE sale_price IS NOT NULL),
q AS (SELECT count(x)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM p),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT n, q1, q3, lower_fence, upper_fence,
       CASE WHEN n = 0 THEN NULL ELSE (SELECT count(*) FROM p WHERE x < lower_fence OR x > upper_fence) END::BIGINT
         AS n_outliers
FROM f)
"""


OUTLIERS_EACH_NUMERIC_COLUMN_SQL = "\nUNION ALL\n".join(_fences_sql(c) for c in SALES_NUMERIC_COLUMNS)

CORRELATION_MATRIX_SQL = (
    "SELECT column_a, column_b, CASE WHEN r IS NULL OR isnan(r) THEN NULL "
    "ELSE greatest(-1.0, least(1.0, r)) END AS corr FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, corr({_num_sql(b, True)}, {_num_sql(a, True)}) AS r "
        "FROM house_sales WHERE sale_price IS NOT NULL"
        for a in SALES_NUMERIC_COLUMNS
        for b in SALES_NUMERIC_COLUMNS
    )
    + "\n)"
)

FIRST_FIVE_SALES_SQL = (
    "SELECT (row_number() OVER ())::INTEGER AS position, * FROM (SELECT * FROM house_sales LIMIT 5)"
)


def exploration_sizes_sql(source: str, missing_report_sql: str, numeric: int, flag: str = "central_air",
                          zoning: str = "ms_zoning", target: str = "sale_price") -> str:
    """Row counts of every exploration section over ``source`` (a table or subquery)."""
    priced = f"(SELECT * FROM {source} WHERE {target} IS NOT NULL) AS s"
    box = f"""(WITH v AS (SELECT {flag} AS k, {target}::DOUBLE AS x FROM {source} WHERE {target} IS NOT NULL AND {flag} IS NOT NULL),
q AS (SELECT k, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY k)
SELECT count(*) AS n FROM v JOIN q USING (k) WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))"""
    return f"""
SELECT 'loaded' AS result_name, count(*)::BIGINT AS n_rows FROM {source}
UNION ALL SELECT 'missing_report', count(*)::BIGINT FROM ({missing_report_sql})
UNION ALL SELECT 'unpriced', count(*)::BIGINT FROM {source} WHERE {target} IS NULL
UNION ALL SELECT 'priced', count(*)::BIGINT FROM {priced}
UNION ALL SELECT 'histogram', 60::BIGINT
UNION ALL SELECT 'correlation', {numeric}::BIGINT
UNION ALL SELECT 'box_stats', count(DISTINCT {flag})::BIGINT FROM {priced}
UNION ALL SELECT 'outliers', (SELECT n FROM {box})::BIGINT
UNION ALL SELECT 'filtered', count(*)::BIGINT FROM {priced} WHERE {target} > 600000 AND {flag} = 'Y'
UNION ALL SELECT 'group_means', count(DISTINCT {zoning})::BIGINT FROM {priced}
"""


EXPLORE_HOUSE_SALES_SQL = exploration_sizes_sql("house_sales", MISSING_REPORT_SQL, len(SALES_NUMERIC_COLUMNS))
