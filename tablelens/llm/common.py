"""Helpers that several of the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the Parquet tables in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer than the name of any column of ``docs``, so that it replaces none."""
    return name + "_" * max(map(len, docs.columns), default=0)


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` parts an id belongs to, from its CRC-32: null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def in_fold(id_col: str, folds: int, part: int) -> Column:
    """True for the ids of one part; false, never null, for a null id."""
    return F.coalesce(fold(id_col, folds) == part, F.lit(False))


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by an integer ``key``, cut so that no key spans two cuts.

    Yields each cut with the positions where its groups start, the cut's length last.  Only
    the last, perhaps unfinished, group is held back, so memory follows the largest group.
    """
    held: list[pa.Table] = []

    def cut(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        keys = table.column(key).to_numpy()
        return table, np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table.column(key).to_numpy()
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield cut(pa.concat_tables(held))
            held = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield cut(pa.concat_tables([*held, table.slice(0, last)]))
            held = []
        held.append(table.slice(last))
    if held:
        yield cut(pa.concat_tables(held))
