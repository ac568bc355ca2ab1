"""Round trips of the readers and writers through a fresh folder."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tidepool.sources import files, fs


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="tidepool-src-")


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_inferred_and_strings(spark, folder):
    p = os.path.join(folder, "t.csv")
    _write(p, "a,b,c\n1,x ,2.5\n2, y,\n")
    inferred = files.read_csv_inferred(spark, p)
    assert dict(inferred.dtypes)["a"] == "int" and dict(inferred.dtypes)["c"] == "double"
    strings = files.read_csv_strings(spark, p)
    assert set(dict(strings.dtypes).values()) == {"string"}
    assert sorted(r.b for r in strings.collect()) == [" y", "x "]
    with pytest.raises(FileNotFoundError):
        files.read_csv_strings(spark, os.path.join(folder, "missing.csv"))


def test_lenient_skips_long_pads_short(spark, folder):
    p = os.path.join(folder, "t.csv")
    _write(p, "a,b,c\n1,2,3\n4,5\n6,7,8,9\n")
    schema = StructType([StructField(n, StringType()) for n in "abc"])
    got = sorted(tuple(r) for r in files.read_csv_lenient(spark, p, schema).collect())
    assert got == [("1", "2", "3"), ("4", "5", None)]


def test_documents_whole_and_lines(spark, folder):
    _write(os.path.join(folder, "a.html"), "<p>one</p>\n<p>two</p>\n")
    _write(os.path.join(folder, "b.txt"), "skip")
    os.makedirs(os.path.join(folder, "sub"))
    _write(os.path.join(folder, "sub", "c.html"), "<p>deep</p>")
    docs = files.read_documents(spark, folder, "*.html").collect()
    assert [(d.file_name, d.content) for d in docs] == [("a.html", "<p>one</p>\n<p>two</p>\n")]
    _write(os.path.join(folder, "l.txt"), "  Hello World Hello Hadoop \n\tb\n")
    assert [r.line for r in files.read_lines(spark, os.path.join(folder, "l.txt")).collect()] == \
        ["Hello World Hello Hadoop", "b"]


def test_conform_types_and_nan(spark):
    df = spark.createDataFrame([("1", float("nan"), "x"), ("?", 2.0, "y")], "a string, b double, c string")
    schema = StructType([StructField("a", IntegerType()), StructField("b", DoubleType()),
                         StructField("c", StringType()), StructField("d", StringType())])
    got = [tuple(r) for r in files.conform(df, schema).collect()]
    assert got == [(1, None, "x", None), (None, 2.0, "y", None)]


def test_single_csv_and_parts(spark, folder):
    df = spark.range(100).select(F.col("id"), F.lit(" pad ").alias("s")).repartition(4)
    out = os.path.join(folder, "single")
    files.write_single_csv(df, out, [F.col("id").desc()])
    csvs = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(csvs) == 1
    lines = open(os.path.join(out, csvs[0]), encoding="utf-8").read().splitlines()
    assert lines[0] == "id,s" and lines[1] == "99, pad " and len(lines) == 101
    files.write_single_csv(df.limit(3), out)
    assert files.read_csv_strings(spark, out).count() == 3


def test_write_table_round_trip(spark, folder):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    out = os.path.join(folder, "t")
    files.write_table(df, out)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(1, "a"), (2, None)]
    files.write_table(df.limit(1), out)
    assert spark.read.parquet(out).count() == 1


def test_append_batch_exactly_once(spark, folder):
    log = os.path.join(folder, "log")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    files.append_batch(df, log, "b1")
    files.append_batch(df, log, "b1")
    assert spark.read.parquet(log).count() == 2
    files.append_batch(df, log, "b2")
    assert spark.read.parquet(log).count() == 4
    assert fs.exists(spark, log) and len(fs.list_dirs(spark, log)) == 2


def test_tree_empty_folder_is_error(spark, folder):
    with pytest.raises(FileNotFoundError):
        files.read_tree(spark, folder, "csv")


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_tasks_share_a_csv_file_unless_a_record_spans_lines(spark, folder, small_splits):
    plain, spanning = os.path.join(folder, "plain.csv"), os.path.join(folder, "spanning.csv")
    rows = [(str(i), f" text, {i} ") for i in range(1000)]
    lines = "a,b\n" + "".join(f'{a},"{b}"\n' for a, b in rows)
    _write(plain, lines)
    _write(spanning, lines + 'x,"two\nlines"\n')
    schema = StructType([StructField(n, StringType()) for n in "ab"])
    for read in (files.read_csv_strings, files.read_tree, lambda s, p: files.read_csv_lenient(s, p, schema)):
        shared, whole = read(spark, plain), read(spark, spanning)
        assert shared.rdd.getNumPartitions() > 1 and whole.rdd.getNumPartitions() == 1
        assert sorted(map(tuple, shared.collect())) == sorted(rows)
        assert sorted(map(tuple, whole.collect())) == sorted([*rows, ("x", "two\nlines")])


@pytest.mark.parametrize("text, values", [("a\r\n1\r\n2\r\n", ["1", "2"]), ('a\n"1\r2"\n3\n', ["1\r2", "3"]), ("a\n \n1\n", [" ", "1"])])
def test_csv_lines_with_returns_or_only_spaces(spark, folder, text, values):
    with open(os.path.join(folder, "t.csv"), "w", newline="") as f:
        f.write(text)
    assert [r.a for r in files.read_csv_strings(spark, os.path.join(folder, "t.csv")).collect()] == values


def test_single_csv_keeps_the_order_of_sorted_ranges(spark, folder):
    df = spark.range(20000).select((F.col("id") * 7919 % 20011).alias("k")).repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files.write_single_csv(df, os.path.join(folder, "sorted"), [F.col("k").desc()])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    (name,) = [f for f in os.listdir(os.path.join(folder, "sorted")) if f.endswith(".csv")]
    lines = open(os.path.join(folder, "sorted", name), encoding="utf-8").read().split()
    assert lines == ["k", *map(str, sorted((i * 7919 % 20011 for i in range(20000)), reverse=True))]
