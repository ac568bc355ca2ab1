"""Readers and writers for delimited text, whole documents and Parquet tables."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType, StringType, StructField, StructType

from tidepool.session import checkpoint_root, ship_package
from tidepool.sources import fs

log = logging.getLogger(__name__)

# CSV options that keep text exactly as stored: no trimming on write or read.
# Quotes are doubled inside quoted text, which may hold line breaks.
_EXACT_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
# An unquoted empty field is NULL and a quoted one is empty text: telling them apart takes
# a marker for NULL that no file holds.
_EXACT_READ = _EXACT_TEXT | {"nullValue": "\x00"}
# Lines that are no record of their own, or might be read as another one: those with a carriage
# return inside, and those of white space alone.
_ODD_LINE = r"(?s)\r.|^[\x00-\x20]+$"


def _exact_reader(spark: SparkSession, path: str, **options) -> DataFrameReader:
    """Reader of header CSV at ``path`` that keeps text exactly as stored.

    Where every line is a record, which one pass over the lines finds out, any number of tasks
    share a file.  If a quoted field holds a line break, each file is read by one task.
    """
    lines = spark.read.options(**options).text(path, lineSep="\n")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    split = lines.agg(F.bool_or((quotes % 2 == 1) | F.col("value").rlike(_ODD_LINE))).first()[0]
    return spark.read.options(header="true", multiLine=str(bool(split)).lower(), **_EXACT_READ, **options)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with inferred column types (one extra pass over the data)."""
    if not fs.exists(spark, path):
        raise FileNotFoundError(path)
    return _exact_reader(spark, path).csv(path, inferSchema=True)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column read as text, exactly as stored."""
    if not fs.exists(spark, path):
        raise FileNotFoundError(path)
    return _exact_reader(spark, path).csv(path)


def read_tree(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """All files of one format under a folder, recursively, as one table.

    CSV files are read with header and comma separator, every column as text; the
    files are combined by column position (each file's own header line is skipped).
    An empty folder is an error.
    """
    tree = {"recursiveFileLookup": "true"}
    reader = _exact_reader(spark, path, **tree) if fmt == "csv" else spark.read.options(**tree)
    try:
        return reader.load(path, format=fmt)
    except Exception as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc) or "Unable to infer schema" in str(exc):
            raise FileNotFoundError(f"no {fmt} files under {path}") from exc
        raise


def read_csv_lenient(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """UTF-8 header CSV that skips lines with too many fields and pads short ones.

    One extra text column catches a field beyond the schema; rows where it is set
    had too many fields and are dropped.  Short lines give NULLs.
    """
    extra = "_extra_field"
    wide = StructType(list(schema.fields) + [StructField(extra, StringType())])
    df = (_exact_reader(spark, path).schema(wide)
          .options(mode="PERMISSIVE", encoding="UTF-8", enforceSchema="true").csv(path))
    return df.where(F.col(extra).isNull()).drop(extra)


def read_documents(spark: SparkSession, path: str, glob: str = "*.html", skip_unreadable: bool = True
                   ) -> DataFrame:
    """One row per matching file of a folder (not recursive), read whole.

    Files that vanish or cannot be read are skipped instead of failing the job.
    """
    reader = spark.read
    if skip_unreadable:
        reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    df = reader.text(path, wholetext=True, pathGlobFilter=glob)
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def list_documents(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """(path, file_name) of the files directly in a folder whose names end in ``suffix``.

    Unlike Spark's own readers this also lists names that start with a dot or underscore.
    """
    paths = fs.list_files(spark, folder, suffix)
    return spark.createDataFrame([(p, p.rsplit("/", 1)[-1]) for p in paths], "path string, file_name string")


def read_contents(files: DataFrame, path: str) -> DataFrame:
    """Adds the bytes of the file at ``path`` as ``content``; files that cannot be read are left out."""
    ship_package(files.sparkSession)

    def read(batches):
        for batch in batches:
            for i, name in enumerate(batch.column(path).to_pylist()):
                store, at = fs.worker_store(name)
                try:
                    with store.open_input_stream(at) as f:
                        content = f.read()
                except OSError as error:
                    log.warning("cannot read %s: %s", name, error)
                    continue
                yield batch.slice(i, 1).append_column("content", pa.array([content], pa.binary()))

    return files.mapInArrow(read, StructType([*files.schema.fields, StructField("content", BinaryType())]))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, surrounding white space removed."""
    return spark.read.text(path).select(F.regexp_replace("value", r"(?U)^\s+|\s+$", "").alias("line"))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply declared field types; values that do not fit and NaN become NULL."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        if isinstance(f.dataType, (FloatType, DoubleType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Overwrite a folder with the table in Parquet (default) or another format."""
    df.write.mode("overwrite").format(fmt).options(**options).save(path)


def write_single_csv(df: DataFrame, path: str, order: list | None = None) -> None:
    """Replace the folder ``path`` with exactly one header CSV file.

    One file is written by one task, which only streams the rows.  ``order`` sorts them inside
    the file: all tasks share the sorting, and the sorted ranges follow each other.
    """
    if order:
        checkpoint_root(df.sparkSession)
        single = df.orderBy(*order).checkpoint().coalesce(1)
    else:
        single = df.repartition(1)
    single.write.mode("overwrite").options(header="true", **_EXACT_TEXT).csv(path)


def append_batch(df: DataFrame, path: str, batch_id: str) -> None:
    """Append rows to a log table as the batch ``batch_id``, exactly once.

    The log is partitioned by batch id and each write replaces only its own
    partition, so rerunning a batch after a failure never adds its rows twice,
    while different batches always append.
    """
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 1000) -> None:
    """Append rows to a SQL table over JDBC.

    Spark commits per partition, so an append is not one transaction: a failed job
    can leave some partitions written, and a rerun appends again.
    """
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties or {})
