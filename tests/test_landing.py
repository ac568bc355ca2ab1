"""A folder of CSV files becomes one table per file.  All files are made up for the test."""

import os
import tempfile

import pytest

from tidepool.sources.landing import land_csv_folder, _read_csv


@pytest.fixture()
def delivery():
    folder = tempfile.mkdtemp(prefix="delivery-")
    files = {
        "Users.csv": 'id,name,note\n1,"Ann, B.","said ""hi""\nand left"\n2,Bob\n3,,""\n4,x,y,z\n5,"a,b",,"one, too\nmany"\n\n6, pad ,"é\r\nü"\n',
        "songs.csv": "title,Length in s,a.b\nOne,5,6\nTwo,,\n,,7\nlong,1,2,\nquote \"\"in\"\" it,1,2\n",
        "empty.csv": "only,header\n",
        "notes.txt": "a,b\n1,2\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "sub", "deep.csv"), "w") as f:
        f.write("x\n1\n")
    return folder


WANT = {("users", "id", 0, 4, 4), ("users", "name", 1, 4, 3), ("users", "note", 2, 4, 2),
        ("songs", "title", 0, 4, 3), ("songs", "Length in s", 1, 4, 2), ("songs", "a.b", 2, 4, 3),
        ("empty", "only", 0, 0, 0), ("empty", "header", 1, 0, 0)}


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_every_file_becomes_a_table(spark, delivery, fmt):
    target = f"{tempfile.mkdtemp()}/tables"
    for _ in range(2):
        got = land_csv_folder(spark, delivery, target, fmt)
        assert {tuple(r) for r in got.collect()} == WANT and got.count() == len(WANT)
    users = sorted(map(tuple, spark.read.format(fmt).load(f"{target}/users").collect()))
    assert users == [("1", "Ann, B.", 'said "hi"\nand left'), ("2", "Bob", None), ("3", None, None), ("6", " pad ", "é\r\nü")]


def test_a_changed_delivery_replaces_the_table(spark, delivery):
    target = f"{tempfile.mkdtemp()}/tables"
    land_csv_folder(spark, delivery, target)
    with open(os.path.join(delivery, "songs.csv"), "w") as f:
        f.write("other\n1\n")
    got = land_csv_folder(spark, delivery, target)
    assert [tuple(r) for r in got.where("table_name = 'songs'").collect()] == [("songs", "other", 0, 1, 1)]


def test_a_file_without_long_records_is_shared_by_tasks(spark):
    path = os.path.join(tempfile.mkdtemp(), "big.csv")
    with open(path, "w") as f:
        f.write("a,b\n" + "".join(f'{i},"x,{i}"\n' for i in range(60_000)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows = _read_csv(spark, path, long_records=False)
        assert rows.rdd.getNumPartitions() > 5
        assert 60_000 == rows.where("b = concat('x,', a)").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_no_files(spark):
    with pytest.raises(FileNotFoundError):
        land_csv_folder(spark, tempfile.mkdtemp(), f"{tempfile.mkdtemp()}/tables")
