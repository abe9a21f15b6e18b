"""Streaming jobs over the tables folder: each runs its stream to the end of the input.

``house_sales.parquet`` and ``raw_sale_rows.parquet``, each one file or a
folder of part files, are read as streams; each call uses a fresh checkpoint and
output under the shared folder and returns the result once everything
available has been processed.  The classes in :mod:`tablelens.streaming.sales`
take explicit checkpoint folders for jobs that run again as data arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.columns import MISSING_TOKENS
from tablelens.output import new_location
from tablelens.plans.ledger import cell_columns
from tablelens.sources.tables import read_table, table_path
from tablelens.streaming.sales import SalesStream, parquet_stream, token_census_stream


def either_path(folder: str, name: str) -> str:
    """The table's path as a pattern: Spark streams a single file only if a pattern names it."""
    return table_path(folder, name).replace(".parquet", "[.]parquet")


def sales_stream(spark: SparkSession, folder: str) -> SalesStream:
    schema = read_table(spark, folder, "house_sales").schema
    return SalesStream(spark, either_path(folder, "house_sales"), schema)


def streaming_clean_house_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Priced sales appended to a cleaned table as they are recorded."""
    return sales_stream(spark, folder).clean()


def streaming_high_price_central_air_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales above 600,000 with central air appended to an alert table."""
    return sales_stream(spark, folder).high_price_alerts()


def streaming_missing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The missing report kept current as sales are recorded."""
    return sales_stream(spark, folder).missing_report()


def streaming_price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """The 60-bin price histogram kept current as priced sales are recorded."""
    return sales_stream(spark, folder).price_histogram()


def streaming_box_stats_by_central_air(spark: SparkSession, folder: str) -> DataFrame:
    """Exact box-plot numbers per central-air value kept current."""
    return sales_stream(spark, folder).box_stats()


def streaming_outliers_by_central_air(spark: SparkSession, folder: str) -> DataFrame:
    """Priced sales appended as they are recorded if they are outliers among the prices read by then."""
    return sales_stream(spark, folder).outliers()


def streaming_group_means_by_zoning(spark: SparkSession, folder: str) -> DataFrame:
    """Per-zoning means kept current as priced sales are recorded."""
    return sales_stream(spark, folder).group_means()


def streaming_correlation_with_price(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations with the price kept current as priced sales are recorded."""
    return sales_stream(spark, folder).correlation_with_target()


def streaming_missing_token_census(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each missing spelling per ledger column kept current as lines arrive."""
    raw = read_table(spark, folder, "raw_sale_rows")
    stream = parquet_stream(spark, either_path(folder, "raw_sale_rows"), raw.schema)
    base = new_location(spark, "stream_census")
    return token_census_stream(stream, cell_columns(raw), MISSING_TOKENS, f"{base}/output", f"{base}/checkpoint")
