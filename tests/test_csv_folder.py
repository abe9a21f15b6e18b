import csv
import io
import os
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablelens.sources.csv_folder import (
    dedupe_names,
    list_sources,
    load_csv_folder,
    read_csv_as_text,
    read_headers,
    source_paths,
)

from sample_tables import rows, write_files


def test_houses_schema_and_shape(houses):
    assert houses.schema.simpleString() == (
        "struct<Id:bigint,MSZoning:string,CentralAir:string,Area:bigint,Frontage:double,"
        "Floors:bigint,Note:string,SalePrice:bigint>"
    )
    assert houses.count() == 10
    by_id = {r["Id"]: r for r in houses.collect()}
    assert by_id[3]["Note"] == 'corner, "big" lot'
    assert by_id[9]["SalePrice"] is None and by_id[9]["Frontage"] == 15.5
    assert by_id[7]["MSZoning"] is None  # "NA" is a missing spelling
    assert by_id[8]["CentralAir"] is None


def test_columns_matched_by_name_not_position(spark, tmp_folder):
    folder = write_files(tmp_folder, {"1.csv": "x,y\n1,10\n", "2.csv": "y,x\n30,3\n"})
    df = load_csv_folder(spark, folder)
    assert sorted(rows(df, "x", "y")) == [(1, 10), (3, 30)]


def test_quotes_newlines_and_backslashes(spark, tmp_folder):
    body = 'a,b\n"line one\nline two",1\n"say ""hi""",2\nends in \\,3\n'
    folder = write_files(tmp_folder, {"q.csv": body})
    got = sorted(rows(read_csv_as_text(spark, source_paths(list_sources(spark, folder))), "a", "b"))
    assert got == [("ends in \\", "3"), ("line one\nline two", "1"), ('say "hi"', "2")]


def test_short_row_is_padded_and_long_row_fails(spark, tmp_folder):
    folder = write_files(tmp_folder, {"s.csv": "x,y\n3\n"})
    assert rows(load_csv_folder(spark, folder), "x", "y") == [(3, None)]
    bad = write_files(os.path.join(tmp_folder, "bad"), {"l.csv": "x,y\n1,2\n4,5,6\n"})
    with pytest.raises((PySparkException, Py4JJavaError), match="longer than its header"):
        load_csv_folder(spark, bad).collect()


def test_long_row_detected_in_narrow_file_next_to_wide_one(spark, tmp_folder):
    folder = write_files(tmp_folder, {"a.csv": "p,q,r,s\n1,2,3,4\n", "b.csv": "p\n1,2\n"})
    with pytest.raises((PySparkException, Py4JJavaError), match="longer than its header"):
        load_csv_folder(spark, folder).collect()


def test_empty_field_versus_absent_field(spark, tmp_folder):
    folder = write_files(tmp_folder, {"e.csv": "a,b,c\n1,,\n2\n,,\n\n\"\",x,y\n"})
    text = read_csv_as_text(spark, source_paths(list_sources(spark, folder)))
    got = sorted(rows(text, "a", "b", "c"), key=repr)
    # Blank lines are not records; a row of commas is a row of empty fields.
    assert got == sorted([("1", "", ""), ("2", None, None), ("", "", ""), ("", "x", "y")], key=repr)


def test_duplicate_and_blank_header_names(spark, tmp_folder):
    assert dedupe_names(["a", "a", ""]) == ["a", "a.1", "Unnamed: 2"]
    assert dedupe_names(["B", "b"]) == ["B", "b.1"]
    folder = write_files(tmp_folder, {"d.csv": "a,a,\n1,2,3\n"})
    df = load_csv_folder(spark, folder)
    assert df.columns == ["a", "a.1", "Unnamed: 2"]
    assert rows(df) == [(1, 2, 3)]


def test_no_matching_file_is_an_error(spark, tmp_folder):
    write_files(tmp_folder, {"x.CSV": "a\n1\n", "y.csv.bak": "a\n1\n", "z.txt": "a\n1\n"})
    with pytest.raises(ValueError):
        list_sources(spark, tmp_folder)


def test_listing_is_case_sensitive_and_not_recursive(spark, tmp_folder):
    write_files(tmp_folder, {"keep.csv": "a\n1\n", "drop.CSV": "a\n2\n", "drop.csv.bak": "a\n3\n"})
    write_files(os.path.join(tmp_folder, "sub"), {"inner.csv": "a\n4\n"})
    names = sorted(r["file_name"] for r in list_sources(spark, tmp_folder).collect())
    assert names == ["keep.csv"]


def test_crlf_files_and_leading_blank_lines(spark, tmp_folder):
    folder = write_files(tmp_folder, {"c.csv": "\r\n\r\nk,v\r\n1,a\r\n\r\n2,b\r\n"})
    headers = read_headers(spark, source_paths(list_sources(spark, folder)))
    assert headers.columns == ["k", "v"]
    assert sorted(rows(load_csv_folder(spark, folder), "k", "v")) == [(1, "a"), (2, "b")]


def test_column_order_is_first_appearance_by_file_name(spark, tmp_folder):
    folder = write_files(tmp_folder, {"b.csv": "z,y\n1,2\n", "a.csv": "y,x\n3,4\n"})
    assert load_csv_folder(spark, folder).columns == ["y", "x", "z"]


def _random_csv(rng, header):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(header)
    cells = ["", "NA", "1", "-7", "2.5", "x,y", 'q"uote', "multi\nline", "  pad ", "True", "n/a"]
    records = []
    for _ in range(rng.randint(0, 12)):
        width = rng.randint(1, len(header))
        record = [rng.choice(cells) for _ in range(width)]
        writer.writerow(record)
        records.append(record)
        if rng.random() < 0.2:
            out.write("\n")
    return out.getvalue(), records


def test_text_reading_matches_a_brute_force_reader(spark, tmp_folder):
    """Random files read back cell for cell as Python's csv module parses them."""
    rng = random.Random(7)
    names = ["A", "B", "C", "D", "E"]
    files, expected = {}, []
    for i in range(6):
        header = rng.sample(names, rng.randint(1, 5))
        body, records = _random_csv(rng, header)
        files[f"f{i}.csv"] = body
        for rec in records:
            if rec == [""]:
                # A lone empty field is written as a blank line, which is no record.
                continue
            row = {n: None for n in names}
            for j, name in enumerate(header):
                if j < len(rec):
                    row[name] = rec[j].replace("\r\n", "\n")
            expected.append((f"f{i}.csv",) + tuple(row[n] for n in names))
    folder = write_files(tmp_folder, files)
    text = read_csv_as_text(spark, source_paths(list_sources(spark, folder)))
    cols = [c for c in names if c in text.columns]
    got = [(r["file_name"],) + tuple(r[n] if n in cols else None for n in names) for r in text.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_records_keep_their_file_order(spark, tmp_folder):
    folder = write_files(tmp_folder, {"b.csv": "v\n3\n4\n", "a.csv": "v\n1\n2\n"})
    loaded = load_csv_folder(spark, folder, keep_source=True)
    ordered = loaded.orderBy(F.col("file_name"), F.col("_source_block"), F.col("_source_row"))
    assert [r["v"] for r in ordered.collect()] == [1, 2, 3, 4]


def test_split_files_keep_their_header_and_order(spark, tmp_folder):
    """A file read in many blocks still has one header and its records in file order."""
    body = "n,s\n" + "".join(f"{i},{'x' * 40}\n" for i in range(20000))
    folder = write_files(tmp_folder, {"big.csv": body, "small.csv": "s,n\nq,-1\n"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        loaded = load_csv_folder(spark, folder, multiline=False, keep_source=True)
        ordered = loaded.where(F.col("file_name") == "big.csv").orderBy("_source_block", "_source_row")
        assert [r["n"] for r in ordered.select("n").collect()] == list(range(20000))
        assert [c for c in loaded.columns if c != "file_name" and not c.startswith("_")] == ["n", "s"]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_byte_order_mark_is_not_part_of_the_first_name(spark, tmp_folder):
    folder = write_files(tmp_folder, {"bom.csv": "\ufeffId,v\n1,a\n", "plain.csv": "v,Id\nb,2\n"})
    df = load_csv_folder(spark, folder)
    assert df.columns == ["Id", "v"]
    assert sorted(rows(df)) == [(1, "a"), (2, "b")]


def test_file_names_with_spaces(spark, tmp_folder):
    folder = write_files(tmp_folder, {"spring sales.csv": "a\n1\n", "a+b%20c.csv": "a\n2\n"})
    expected = ["a+b%20c.csv", "spring sales.csv"]
    assert sorted(r["file_name"] for r in list_sources(spark, folder).collect()) == expected
    loaded = load_csv_folder(spark, folder, keep_source=True)
    assert sorted(r["file_name"] for r in loaded.collect()) == expected
