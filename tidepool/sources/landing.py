"""Landing a delivery folder: every CSV file in it becomes a table of its own."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.relational import union_all
from tidepool.sources import fs

#: Fields are kept as they are; quotes are doubled inside quoted fields.
_CSV = {"encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_UNFIT = "_unfit_record"
#: Tables written at the same time, so that small files do not wait for large ones.
AT_ONCE = 8


def _files_with_long_records(spark: SparkSession, paths: list[str]) -> set[str]:
    """The files with a line break inside a quoted field.

    Only these must each be read from start to end by one task.  In all others a line is a
    record, so that any number of tasks can share a file.
    """
    lines = spark.read.text(paths, lineSep="\n").select(F.col("_metadata.file_path").alias("path"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return {r.path for r in lines.where(quotes % 2 == 1).select("path").distinct().collect()}


def _n_fields(record: Column) -> Column:
    return F.regexp_count(F.regexp_replace(record, '"[^"]*"', ""), F.lit(",")) + 1


def _read_csv(spark: SparkSession, path: str, long_records: bool = True) -> DataFrame:
    """A CSV file with the columns that its own header names, all as text.

    Records with more fields than the header are skipped, shorter ones end in NULLs, and
    empty fields are NULL.  ``long_records`` tells that quoted fields may hold line breaks.
    """
    reader = spark.read.options(header="true", multiLine=str(long_records).lower(), **_CSV)
    names = reader.csv(path).columns
    positions = [f"_{i}" for i in range(len(names))]
    rows = (reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=_UNFIT, enforceSchema="true",
                           # fields are only counted right if all are read
                           columnPruning="false")
            .schema(", ".join(f"{c} string" for c in [*positions, _UNFIT])).csv(path))
    fits = F.col(_UNFIT).isNull() | (_n_fields(F.col(_UNFIT)) <= len(names))
    return rows.where(fits).select(*[F.nullif(F.col(p), F.lit("")).alias(n) for p, n in zip(positions, names)])


def _described(table: DataFrame, name: str) -> DataFrame:
    """One row per column: its position, the table's rows and the values that are not NULL."""
    counted = table.agg(F.count("*").alias("n"), F.array(*[F.count(F.col(f"`{c}`")) for c in table.columns]).alias("filled"))
    columns = F.array(*map(F.lit, table.columns))
    return (counted.select("n", F.posexplode(F.arrays_zip(columns.alias("column"), F.col("filled"))).alias("position", "c"))
            .select(F.lit(name).alias("table_name"), F.col("c.column").alias("column_name"), "position",
                    F.col("n").alias("n_rows"), F.col("c.filled").alias("n_filled")))


def land_csv_folder(spark: SparkSession, folder: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Write each ``*.csv`` file directly in ``folder`` as the table ``<target>/<name>``, named by
    its file name in lower case, and report what arrived, counted on the written tables.

    An earlier copy of a table is replaced.  ``fmt`` is any format that keeps column names.
    Returns table_name, column_name, position (from 0), n_rows and n_filled.
    """
    files = {path.rsplit("/", 1)[-1].removesuffix(".csv").lower(): path for path in fs.list_files(spark, folder, ".csv")}
    if not files:
        raise FileNotFoundError(f"no .csv files in {folder}")
    if len(files) < len(fs.list_files(spark, folder, ".csv")):
        raise ValueError(f"files in {folder} differ only in the case of their names")
    long_records = _files_with_long_records(spark, list(files.values()))

    def land(name: str) -> None:
        table = _read_csv(spark, files[name], fs.qualified(spark, files[name]) in long_records)
        table.write.mode("overwrite").format(fmt).save(f"{target}/{name}")

    with ThreadPool(AT_ONCE) as pool:
        pool.map(inheritable_thread_target(spark)(land), sorted(files))
    return union_all([_described(spark.read.format(fmt).load(f"{target}/{name}"), name) for name in sorted(files)])
