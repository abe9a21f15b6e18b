"""Streams resume from their checkpoint: after a stop and restart no row is lost or counted twice."""

import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablelens.operators.distribution import box_stats, histogram
from tablelens.operators.missing import missing_report
from tablelens.operators.stats import corr_with, group_mean, sort_correlations
from tablelens.operators.table import drop_missing
from tablelens.streaming import sales
from tablelens.streaming.exports import load_exports_stream
from tablelens.streaming.sales import SalesStream
from tablelens.sources.csv_folder import load_csv_folder

from sample_tables import HOUSES_A, HOUSES_B, rows, write_files

SCHEMA = "sale_id long, central_air string, ms_zoning string, area double, sale_price long"


def _parts(rng, n):
    """Invented sales rows for the tests, with missing prices, flags and NaN areas."""
    data = []
    for i in range(n):
        price = None if rng.random() < 0.1 else rng.choice([rng.randint(50, 500) * 1000, 700000, 900000])
        data.append((i % 170, rng.choice(["Y", "Y", "Y", "N", None]), rng.choice(["R1", "R2", None]),
                     float("nan") if rng.random() < 0.05 else rng.gauss(100, 30), price))
    return data


def _write_part(chunk, path):
    """One Parquet file per arriving batch, written straight into the watched folder."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    columns = list(zip(*chunk))
    table = pa.table(
        {
            "sale_id": pa.array(columns[0], pa.int64()),
            "central_air": pa.array(columns[1], pa.string()),
            "ms_zoning": pa.array(columns[2], pa.string()),
            "area": pa.array(columns[3], pa.float64()),
            "sale_price": pa.array(columns[4], pa.int64()),
        }
    )
    pq.write_table(table, path)


def _canon(df):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else (round(v, 9) if isinstance(v, float) else v)
                         for v in r) for r in df.collect()), key=repr)


def test_restart_gives_the_batch_result(spark, tmp_folder):
    rng = random.Random(1)
    chunks = [_parts(rng, 300) for _ in range(3)]
    watched = os.path.join(tmp_folder, "watched")
    outputs = {name: (os.path.join(tmp_folder, name, "out"), os.path.join(tmp_folder, name, "ckpt"))
               for name in ("clean", "alerts", "missing", "hist", "box", "means", "corr")}
    for i, chunk in enumerate(chunks):
        _write_part(chunk, os.path.join(watched, f"part{i}.parquet"))
        stream = SalesStream(spark, watched, spark.createDataFrame([], SCHEMA).schema, pattern="*.parquet",
                             max_files_per_trigger=1)
        results = {
            "clean": stream.clean(*outputs["clean"]),
            "alerts": stream.high_price_alerts(600_000, "Y", *outputs["alerts"]),
            "missing": stream.missing_report(*outputs["missing"]),
            "hist": stream.price_histogram(60, *outputs["hist"]),
            "box": stream.box_stats(*outputs["box"]),
            "means": stream.group_means(*outputs["means"]),
            "corr": stream.correlation_with_target(*outputs["corr"]),
        }
    everything = spark.createDataFrame([r for c in chunks for r in c], SCHEMA)
    priced = drop_missing(everything, "sale_price")
    alerts = everything.where("sale_price > 600000 AND central_air = 'Y'")
    expected = {
        "clean": priced,
        "alerts": alerts,
        "missing": missing_report(everything),
        "hist": histogram(priced, "sale_price"),
        "box": box_stats(everything, "sale_price", "central_air"),
        "means": group_mean(priced, "ms_zoning"),
        "corr": sort_correlations(corr_with(priced, "sale_price")),
    }
    for name, df in expected.items():
        assert _canon(results[name]) == _canon(df), name
    assert results["clean"].count() == priced.count()


def test_export_stream_loads_each_file_once(spark, tmp_folder):
    watched = os.path.join(tmp_folder, "drop")
    out, ckpt = os.path.join(tmp_folder, "out"), os.path.join(tmp_folder, "ckpt")
    types = {"Id": "bigint", "MSZoning": "string", "CentralAir": "string", "Area": "bigint",
             "Frontage": "double", "Floors": "bigint", "Note": "string", "SalePrice": "bigint"}
    write_files(watched, {"a.csv": HOUSES_A})
    first = load_exports_stream(spark, watched, types, out, ckpt)
    assert first.count() == 8
    again = load_exports_stream(spark, watched, types, out, ckpt)
    assert again.count() == 8
    write_files(watched, {"b.csv": HOUSES_B, "skip.txt": HOUSES_B})
    final = load_exports_stream(spark, watched, types, out, ckpt)
    batch = load_csv_folder(spark, watched)
    assert _canon(final) == _canon(batch.select(*types))
    assert np.isclose(final.where("Id = 9").first()["Frontage"], 15.5)


def test_outliers_are_appended_once_by_the_fences_of_their_time(spark, tmp_folder, monkeypatch):
    rng = random.Random(4)
    chunks = [_parts(rng, 200), _parts(rng, 30), [(i, "Y", "R1", 1.0, 2_000_000 + i) for i in range(90)] + [(7, "N", None, 1.0, 1)] * 2]
    watched, output, checkpoint = (os.path.join(tmp_folder, name) for name in ("watched", "out", "ckpt"))
    stream = lambda: SalesStream(spark, watched, spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)
    expected, seen, commit = [], [], sales._commit
    for i, chunk in enumerate(chunks):
        _write_part(chunk, os.path.join(watched, f"part-{i}.parquet"))
        seen += [r for r in chunk if r[4] is not None and r[1] is not None]
        for flag in "YN":
            q1, q3 = np.quantile([r[4] for r in seen if r[1] == flag], [0.25, 0.75])
            low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            expected += [(r[0], r[1], r[4]) for r in chunk if r[1] == flag and r[4] is not None and not low <= r[4] <= high]
        if i == 1:  # the batch fails when all but its commit is written
            monkeypatch.setattr(sales, "_commit", lambda *_: 1 / 0)
            with pytest.raises(StreamingQueryException):
                stream().outliers(output, checkpoint)
            monkeypatch.setattr(sales, "_commit", commit)
        found = stream().outliers(output, checkpoint)
        assert sorted(rows(found, "sale_id", "central_air", "sale_price")) == sorted(expected)
    assert expected and found.columns == ["sale_id", "central_air", "ms_zoning", "area", "sale_price"]
