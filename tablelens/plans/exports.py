"""Jobs over a folder of CSV sale exports dropped by listing agents.

Each file has a header row naming its columns, and the files disagree on
column order and on which columns they have.  The jobs list the folder, show
the header drift, read every record under its own file's header, load the
folder into one typed table, and run the exploration on that table.  Each
job takes the Spark session and the folder path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import MISSING_TOKENS, col
from tablelens.operators.distribution import box_stats, histogram, outliers
from tablelens.operators.missing import missing_report, missing_report_by, normalize_missing
from tablelens.operators.stats import corr_with, group_mean, sort_correlations
from tablelens.operators.table import drop_missing, filter_rows
from tablelens.operators.types import infer_types, infer_types_by
from tablelens.functions.columns import equals, greater_than, numeric_columns
from tablelens.output import write_result
from tablelens.plans.explore import Exploration, write_exploration
from tablelens.sources.csv_folder import (
    BLOCK_COLUMN,
    FILE_COLUMN,
    FILE_NAME_COLUMN,
    ROW_COLUMN,
    list_sources,
    materialize_text,
    read_csv_as_text,
    read_headers,
    type_text_table,
)

PATTERN = "*.csv"
SOURCE_COLUMNS = (FILE_NAME_COLUMN, FILE_COLUMN, BLOCK_COLUMN, ROW_COLUMN)
TARGET = "SalePrice"
FLAG = "CentralAir"
ZONING = "MSZoning"

EXPORT_EXPLORATION = Exploration(target=TARGET, box_by=FLAG, mean_by=ZONING)

# The column types of an export, fixed up front for incremental loading.
EXPORT_TYPES = {
    "Id": "bigint",
    "MSZoning": "string",
    "CentralAir": "string",
    "LotArea": "bigint",
    "Frontage": "double",
    "YearBuilt": "bigint",
    "LivingArea": "bigint",
    "GarageCars": "bigint",
    "PavedDrive": "boolean",
    "SoldOn": "string",
    "Note": "string",
    "SalePrice": "bigint",
}


def list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name)`` of the files matching ``*.csv``; an error when none does."""
    return list_sources(spark, folder, PATTERN).select(FILE_NAME_COLUMN)


def _headers(spark: SparkSession, folder: str):
    list_sources(spark, folder, PATTERN)
    return read_headers(spark, folder, PATTERN)


def export_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, position, column_name)``: each file's header fields exactly as written."""
    return _headers(spark, folder).fields(spark, raw=True)


def read_exports_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every record under its own file's header, all cells as exact text, with ``file_name``."""
    text = read_csv_as_text(spark, folder, headers=_headers(spark, folder), pattern=PATTERN)
    return text.drop(FILE_COLUMN, BLOCK_COLUMN, ROW_COLUMN)


def loaded_exports(spark: SparkSession, folder: str, keep_source: bool = False) -> DataFrame:
    """The folder as one typed table (lazy).

    Types come from one aggregate over all files after missing spellings
    become null.  With ``keep_source`` the rows keep ``file_name`` and their
    place in the file.
    """
    text = read_csv_as_text(spark, folder, headers=_headers(spark, folder), pattern=PATTERN)
    return type_text_table(materialize_text(spark, text), MISSING_TOKENS, keep_source=keep_source)


def load_sale_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder into one typed table, write it and return the written table."""
    return write_result(spark, loaded_exports(spark, folder), "loaded_exports")


def load_sale_exports_shape(spark: SparkSession, folder: str) -> DataFrame:
    """One row: matching files, records over them, distinct header names."""
    n_files = list_sources(spark, folder, PATTERN).count()
    headers = read_headers(spark, folder, PATTERN)
    text = read_csv_as_text(spark, folder, headers=headers, pattern=PATTERN)
    n_rows = text.agg(F.count(F.lit(1)).alias("n_rows"))
    return n_rows.select(
        F.lit(n_files).cast("bigint").alias("n_files"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.lit(len(headers.columns)).cast("bigint").alias("n_columns"),
    )


def first_five_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five records in file order (files by name, records by place)."""
    loaded = loaded_exports(spark, folder, keep_source=True)
    data = [c for c in loaded.columns if c not in SOURCE_COLUMNS]
    top = loaded.orderBy(F.col(FILE_NAME_COLUMN), F.col(BLOCK_COLUMN), F.col(ROW_COLUMN)).limit(5)
    return top.select(*[col(c) for c in data])


def export_column_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and header field: the type its own cells imply and the type over all files."""
    headers = _headers(spark, folder)
    text = materialize_text(spark, read_csv_as_text(spark, folder, headers=headers, pattern=PATTERN))
    columns = headers.columns
    cleaned = normalize_missing(text, columns, MISSING_TOKENS)
    overall = infer_types(cleaned.select(*[col(c) for c in columns]))
    per_file = infer_types_by(cleaned, FILE_NAME_COLUMN, columns)
    fields = headers.fields(spark, raw=False).select(FILE_NAME_COLUMN, "column_name")
    # One row per column of the loaded table: bounded by the schema.
    overall_df = spark.createDataFrame(list(overall.items()), "column_name string, overall_type string")
    return (
        fields.join(per_file.withColumnRenamed("inferred_type", "file_type"), [FILE_NAME_COLUMN, "column_name"], "left")
        .join(F.broadcast(overall_df), "column_name")
        # A file without records has no value in any column, which makes it double.
        .select(FILE_NAME_COLUMN, "column_name", F.coalesce("file_type", F.lit("double")).alias("file_type"), "overall_type")
    )


def missing_report_loaded_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the loaded table ranked by missing values."""
    return missing_report(loaded_exports(spark, folder))


def missing_report_per_export_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and loaded column with gaps: missing count and percent of that file's records."""
    loaded = loaded_exports(spark, folder, keep_source=True)
    data = [c for c in loaded.columns if c not in SOURCE_COLUMNS]
    return missing_report_by(loaded.select(FILE_NAME_COLUMN, *[col(c) for c in data]), FILE_NAME_COLUMN, data)


def load_exports_with_multiline_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder whose headers hold names over two lines, join these names, and write the typed table."""
    loaded = loaded_exports(spark, folder)
    return write_result(spark, loaded.toDF(*[c.replace("\n", "") for c in loaded.columns]), "sale_exports")


def drop_unpriced_loaded_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded records that carry a sale price."""
    return drop_missing(loaded_exports(spark, folder), TARGET)


def price_histogram_loaded_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Sixty bins of the sale price over priced loaded records."""
    return histogram(drop_missing(loaded_exports(spark, folder), TARGET), TARGET, 60)


def correlation_with_price_loaded_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Each numeric column's correlation with the sale price, weakest first."""
    priced = drop_missing(loaded_exports(spark, folder), TARGET)
    return sort_correlations(corr_with(priced, TARGET, numeric_columns(priced)))


def box_stats_loaded_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box-plot numbers of the sale price per central-air value."""
    return box_stats(loaded_exports(spark, folder), TARGET, FLAG)


def outliers_loaded_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Priced records whose price lies outside its central-air group's fences."""
    return outliers(drop_missing(loaded_exports(spark, folder), TARGET), TARGET, FLAG)


def high_price_loaded_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Records priced above 600,000 with central air exactly 'Y'."""
    loaded = loaded_exports(spark, folder)
    return filter_rows(loaded, greater_than(loaded, TARGET, 600_000), equals(loaded, FLAG, "Y"))


def group_means_loaded_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Per-zoning means of every numeric column of the priced records."""
    return group_mean(drop_missing(loaded_exports(spark, folder), TARGET), ZONING)


def explore_sale_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the folder, then run and write the whole exploration on it."""
    loaded = load_sale_exports(spark, folder)
    return write_exploration(spark, loaded, EXPORT_EXPLORATION, written_already=True)
