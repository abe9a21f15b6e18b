"""Incremental loading of CSV exports as they are dropped into a folder.

The column names and types are fixed up front, since a stream cannot wait
for every file to infer them.  New files are discovered by Spark's file
stream source (which records in its checkpoint which files each batch
took); each batch of files is then read with the batch loader, every
record under its own file's header, and appended once to the typed table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions.columns import MISSING_TOKENS, col
from tablelens.operators.missing import normalize_missing
from tablelens.sources.csv_folder import read_csv_as_text
from tablelens.streaming.sales import committed_batches, run_available, write_batch_once

_SPARK_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(), "string": T.StringType()}


def fixed_schema(types: Mapping[str, str]) -> T.StructType:
    return T.StructType([T.StructField(name, _SPARK_TYPES[t]) for name, t in types.items()])


def type_fixed(text: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """The text records as the fixed typed columns; a column no file had is null."""
    present = [c for c in types if c in text.columns]
    cleaned = normalize_missing(text, present, MISSING_TOKENS)
    cols = []
    for name, t in types.items():
        c = col(name) if name in text.columns else F.lit(None).cast("string")
        cols.append(c.cast(t).alias(name))
    return cleaned.select(*cols)


def load_exports_stream(
    spark: SparkSession,
    folder: str,
    types: Mapping[str, str],
    output: str,
    checkpoint: str,
    pattern: str = "*.csv",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load every new matching file of ``folder`` into the table at ``output``; return the table.

    Run it again with the same ``output`` and ``checkpoint`` after new files
    arrive (or after a stop): only files not yet loaded are read.
    """
    # The file metadata schema of the binaryFile source; the content is never read.
    listing = T.StructType(
        [
            T.StructField("path", T.StringType(), False),
            T.StructField("modificationTime", T.TimestampType(), False),
            T.StructField("length", T.LongType(), False),
            T.StructField("content", T.BinaryType(), True),
        ]
    )
    reader = spark.readStream.format("binaryFile").schema(listing).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select("path")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r["path"] for r in batch.collect())
        if not paths:
            return
        typed = type_fixed(read_csv_as_text(spark, paths), types)
        write_batch_once(typed, output, batch_id)

    run_available(files.writeStream.foreachBatch(load_batch), checkpoint)
    schema = fixed_schema(types)
    parts = [f"{output}/{r.part}" for r in committed_batches(spark, output).collect()]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts).select(*[col(c) for c in types])
