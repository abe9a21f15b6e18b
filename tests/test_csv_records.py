import csv
import io
import random

import pytest

from sample_tables import write_files
from tablelens.sources.csv_folder import load_csv_folder, read_csv_as_text
from tablelens.sources.csv_records import BLOCK_COLUMN, FILE_NAME_COLUMN, RECORD_COLUMN, ROW_COLUMN, csv_records

PIECE = "spark.sql.files.maxPartitionBytes"


@pytest.fixture()
def small_pieces(spark):
    """Sets how many bytes of a file a task reads."""
    before = {key: spark.conf.get(key) for key in (PIECE, "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield lambda size: spark.conf.set(PIECE, str(size))
    for key, value in before.items():
        spark.conf.set(key, value)


def random_csv(draw, n):
    """Records with line breaks, quotes and commas in their cells, and their text as Python's module writes it."""
    parts = ["a", "7", ",", '"', "\n", "\n\n", "long text of many words ", " ", '",', ',"']
    cells = [["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(3)] for _ in range(n)]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=draw.choice(["\n", "\r\n"]))
    writer.writerows([["k", "text", "more", "last"], *([i, *row] for i, row in enumerate(cells))])
    return cells, out.getvalue()


@pytest.mark.parametrize("size", [150, 10_000_000])
def test_one_file_read_by_many_tasks(spark, tmp_folder, small_pieces, size):
    draw = random.Random(size)
    cells, body = random_csv(draw, 60)
    others, other = random_csv(draw, 10)
    small_pieces(size)
    folder = write_files(tmp_folder, {"large.csv": body, "other.csv": other})
    text = read_csv_as_text(spark, folder)
    found = text.orderBy(FILE_NAME_COLUMN, BLOCK_COLUMN, ROW_COLUMN).collect()
    assert [(r[FILE_NAME_COLUMN], r.k, r.text, r.more, r.last) for r in found] == [
        *(("large.csv", str(i), *row) for i, row in enumerate(cells)),
        *(("other.csv", str(i), *row) for i, row in enumerate(others)),
    ]
    assert size > 10_000 or len({r[BLOCK_COLUMN] for r in found}) > 10


def test_a_field_longer_than_several_pieces(spark, tmp_folder, small_pieces):
    small_pieces(100)
    long = "\n".join(f"line {i}" for i in range(60))
    folder = write_files(tmp_folder, {"a.csv": f'k,note\n1,"{long}"\n2,"{long}"\n3,\n'})
    assert sorted((r.k, r.note) for r in load_csv_folder(spark, folder).collect()) == [(1, long), (2, long), (3, None)]


def test_quotes_inside_plain_text_open_no_field(spark, tmp_folder):
    folder = write_files(tmp_folder, {"a.csv": 'k,size\n1,5" pipe\n2,"6"" pipe\nlong"\n3,"7" pipe\n4,x"y"\n'})
    records = [r[RECORD_COLUMN] for r in csv_records(spark, [folder]).orderBy(BLOCK_COLUMN, ROW_COLUMN).collect()]
    assert records == ["k,size", '1,5" pipe', '2,"6"" pipe\nlong"', '3,"7" pipe', '4,x"y"']


def test_each_file_is_read_once(spark, tmp_folder):
    folder = write_files(tmp_folder, {"a.csv": "k,v\n1,2\n"})
    plan = read_csv_as_text(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "FileScan csv" not in plan and "FileScan text" not in plan
