"""Streaming versions of the sales analyses.

Rows arrive as Parquet files in a watched folder.  Three kinds of job cover
every analysis:

* **Append jobs** (cleaned sales, high-price alerts) filter each batch and
  append it through Spark's file sink, whose commit log makes the output
  exactly-once across restarts.
* **Outliers** are appended by each batch against fences that it has first brought
  up to date, from value counts kept beside the outliers.
* **Aggregate jobs** keep their aggregate in Spark's state store: the
  missing counts (one row), value frequencies for histograms and exact
  quartiles (one row per distinct value and group, spread over the state
  partitions by key), the mergeable means and correlation moments.  Nothing
  is dropped for lateness, so there is no watermark.  Each batch writes the
  whole state once to its own folder (:func:`write_batch_once`), and
  :func:`current_state` reads the newest committed one.  The final report
  is then computed from that state with the same operators as the batch
  job, so both give the same result.

The progress of every job (which files were read, and the aggregate state)
lives in its checkpoint folder; running a job again with the same checkpoint
resumes where it stopped, reads no file twice and skips none.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import col, equals, greater_than, numeric_columns, numeric_value
from tablelens.operators.distribution import box_stats_from_frequencies, histogram_from_frequencies, outliers
from tablelens.operators.missing import missing_count_row, report_from_counts, token_census
from tablelens.operators.quantiles import WEIGHT, exact_quantiles
from tablelens.operators.stats import correlation_moments, correlations_from_moments, sort_correlations
from tablelens.operators.table import drop_missing, filter_rows
from tablelens.output import new_location, write_table

BATCH = "stream-batch"
COMMITS = "batch long, part string"
PART_COLUMN = "stream_part"


# --- sources and sinks ----------------------------------------------------------


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of the Parquet files in ``folder`` (matching ``pattern``), which may also be one file."""
    reader = spark.readStream.schema(schema).format("parquet")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source makes, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def committed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """``batch`` and ``part`` (its folder under ``folder``) of every batch written in full."""
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{folder}/commits")
    except AnalysisException:  # nothing is written yet
        commits = spark.createDataFrame([], COMMITS)
    return commits.groupBy("batch").agg(F.min("part").alias("part"))


def write_batch_once(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch to a new folder of its own, unless an earlier attempt wrote it in full.

    ``foreachBatch`` may run a batch again after a failure.  A batch counts only once a commit
    names its folder, and that is written after all its files, so what a broken attempt has
    left is never read.
    """
    spark = df.sparkSession
    if not committed_batches(spark, folder).where(F.col("batch") == batch_id).isEmpty():
        return
    part = f"{BATCH}-{batch_id}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{folder}/{part}")
    _commit(spark, folder, batch_id, part)


def _commit(spark: SparkSession, folder: str, batch_id: int, part: str) -> None:
    """Name the folder of a batch whose files are all written."""
    commit = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(part).alias("part"))
    commit.coalesce(1).write.mode("append").parquet(f"{folder}/commits")


def snapshot_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, folder, batch_id)

    return write


def current_state(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The aggregate as of the newest committed batch: only that batch's folder is read."""
    newest = committed_batches(spark, folder).orderBy(F.desc("batch")).first()
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{newest.part}")


def run_aggregate(agg: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate to the end of its input and return its current state.

    Each batch writes the whole state (complete output mode) once, to its own
    folder; the state is one row per key of the aggregate (value, group or
    column), never one per input row.
    """
    writer = agg.writeStream.outputMode("complete").foreachBatch(snapshot_writer(output))
    run_available(writer, checkpoint)
    return current_state(agg.sparkSession, output, agg.schema)


def run_append(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append every batch to a Parquet table through the exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", output).outputMode("append")
    run_available(writer, checkpoint)
    return stream.sparkSession.read.schema(stream.schema).parquet(output)


def append_outliers(batch: DataFrame, batch_id: int, folder: str, column: str, by: str, whis: float = 1.5) -> None:
    """Add a micro-batch to its groups' value counts, then append its outliers by the fences as they are then.

    The counts and the outliers go to new folders, which one commit names after both are written.
    A batch that runs again after a failure therefore counts no row twice and appends none twice.
    """
    spark = batch.sparkSession
    done = committed_batches(spark, folder)
    if not done.where(F.col("batch") == batch_id).isEmpty():
        return
    part = f"{BATCH}-{batch_id}-{uuid.uuid4().hex}"
    counts = price_frequencies(batch, column, [by])
    newest = done.orderBy(F.desc("batch")).first()
    if newest is not None:
        earlier = spark.read.schema(counts.schema).parquet(f"{folder}/{newest.part}")
        counts = counts.unionByName(earlier).groupBy(by, "_v").agg(F.sum(WEIGHT).alias(WEIGHT))
    counts = write_table(counts, f"{folder}/{part}")
    quartiles = exact_quantiles(counts, [by], "_v", [0.25, 0.75], names=["q1", "q3"])
    found = outliers(batch, column, by, whis, stats=quartiles)
    found.write.mode("errorifexists").parquet(f"{folder}/outliers/{PART_COLUMN}={part}")
    _commit(spark, folder, batch_id, part)


def appended_outliers(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows that committed batches have appended."""
    parts = committed_batches(spark, folder).select(F.col("part").alias(PART_COLUMN))
    if parts.isEmpty():
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(PART_COLUMN, T.StringType())])).parquet(f"{folder}/outliers")
    return rows.join(parts, PART_COLUMN, "left_semi").select(*[col(c) for c in schema.names])


def price_frequencies(rows: DataFrame, target: str, keys: Sequence[str]) -> DataFrame:
    """How often each present value of ``target`` occurs in each group without a null key."""
    keep = F.col("_v").isNotNull()
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    values = rows.select(*[col(k).alias(k) for k in keys], numeric_value(rows, target).alias("_v")).where(keep)
    return values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias(WEIGHT))


def _locations(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if output and checkpoint else new_location(spark, name)
    return output or f"{base}/output", checkpoint or f"{base}/checkpoint"


# --- the jobs -------------------------------------------------------------------


class SalesStream:
    """Streaming analyses of sales rows arriving as Parquet files.

    ``folder`` is watched for files matching ``pattern``; ``schema`` is the
    row schema.  Each method takes an optional ``output`` and ``checkpoint``
    folder; pass the same ones again to resume after a stop.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                 max_files_per_trigger: int | None = None, target: str = "sale_price",
                 flag: str = "central_air", zoning: str = "ms_zoning"):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.pattern = pattern
        self.max_files = max_files_per_trigger
        self.target, self.flag, self.zoning = target, flag, zoning

    def stream(self) -> DataFrame:
        return parquet_stream(self.spark, self.folder, self.schema, self.pattern, self.max_files)

    def clean(self, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
        """Append every priced row to the cleaned table."""
        output, checkpoint = _locations(self.spark, "stream_clean", output, checkpoint)
        return run_append(drop_missing(self.stream(), self.target), output, checkpoint)

    def high_price_alerts(self, threshold: float = 600_000, flag_value: str = "Y",
                          output: str | None = None, checkpoint: str | None = None) -> DataFrame:
        """Append every row above ``threshold`` with the flag exactly ``flag_value``."""
        output, checkpoint = _locations(self.spark, "stream_alerts", output, checkpoint)
        s = self.stream()
        alerts = filter_rows(s, greater_than(s, self.target, threshold), equals(s, self.flag, flag_value))
        return run_append(alerts, output, checkpoint)

    def missing_report(self, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
        """The missing-value report over every row read so far."""
        output, checkpoint = _locations(self.spark, "stream_missing", output, checkpoint)
        s = self.stream()
        counts = run_aggregate(missing_count_row(s), output, checkpoint)
        return report_from_counts(counts, s.columns)

    def _price_frequencies(self, keys: Sequence[str], output: str, checkpoint: str) -> DataFrame:
        return run_aggregate(price_frequencies(self.stream(), self.target, keys), output, checkpoint)

    def price_histogram(self, bins: int = 60, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
        """Equal-width bins of the target over every priced row read; re-cut as the range grows."""
        output, checkpoint = _locations(self.spark, "stream_histogram", output, checkpoint)
        freq = self._price_frequencies([], output, checkpoint)
        return histogram_from_frequencies(freq, "_v", WEIGHT, bins)

    def box_stats(self, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
        """Exact box-plot numbers of the target per flag value over every row read."""
        output, checkpoint = _locations(self.spark, "stream_box", output, checkpoint)
        freq = self._price_frequencies([self.flag], output, checkpoint)
        return box_stats_from_frequencies(freq, [self.flag])

    def outliers(self, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
        """Append each batch's outliers within their flag value, by the exact quartiles of every row read by then."""
        output, checkpoint = _locations(self.spark, "stream_outliers", output, checkpoint)
        stream = drop_missing(self.stream(), self.target)
        write = lambda batch, batch_id: append_outliers(batch, batch_id, output, self.target, self.flag)
        run_available(stream.writeStream.foreachBatch(write), checkpoint)
        return appended_outliers(self.spark, output, self.schema)

    def group_means(self, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
        """Per-zoning means of every numeric column over every priced row read."""
        output, checkpoint = _locations(self.spark, "stream_means", output, checkpoint)
        s = drop_missing(self.stream(), self.target)
        s = s.where(col(self.zoning).isNotNull())
        names = numeric_columns(s, exclude=[self.zoning])
        agg = s.groupBy(col(self.zoning).alias(self.zoning)).agg(*[F.avg(numeric_value(s, c)).alias(c) for c in names])
        state = run_aggregate(agg, output, checkpoint)
        return state.orderBy(F.col(self.zoning).asc())

    def correlation_with_target(self, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
        """Each numeric column's correlation with the target over every priced row read."""
        output, checkpoint = _locations(self.spark, "stream_corr", output, checkpoint)
        s = drop_missing(self.stream(), self.target)
        names = numeric_columns(s)
        moments = run_aggregate(correlation_moments(s, self.target, names), output, checkpoint)
        return sort_correlations(correlations_from_moments(moments, names, target=self.target))


def token_census_stream(stream: DataFrame, columns: Sequence[str], tokens: Sequence[str],
                        output: str, checkpoint: str) -> DataFrame:
    """Counts of each missing spelling per column over every line read."""
    census = token_census(stream, columns, tokens)
    return run_aggregate(census, output, checkpoint)
