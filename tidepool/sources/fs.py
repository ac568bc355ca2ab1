"""Small file-system helpers through Hadoop's FileSystem API, so the same code works
on local disk, HDFS and object stores."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme that Spark itself would use for it."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def delivery_id(spark: SparkSession, path: str) -> str:
    """Identifies what a table's path holds now: the names, sizes and times of its files.

    The same delivery has the same id when a job is repeated; the next one under the
    same path has another.
    """
    fs, p = _fs(spark, path)
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        s = found.next()
        files.append(f"{s.getPath()}|{s.getLen()}|{s.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()[:16]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p)
                  if s.isFile() and s.getPath().getName().endswith(suffix))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file; the folder of ``target`` is made if needed, and ``target`` must be new."""
    fs, p = _fs(spark, target)
    fs.mkdirs(p.getParent())
    if fs.exists(p) or not fs.rename(_fs(spark, source)[1], p):
        raise FileExistsError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all, and replaces none."""
    fs, p = _fs(spark, f"{path}-{uuid.uuid4().hex}.tmp")
    stream = fs.create(p)
    stream.write(bytearray(text.encode()))
    stream.close()
    move(spark, p.toString(), path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def worker_store(path: str):
    """The file system of a path and the path in it, for Python code that runs in tasks.

    Takes qualified paths on local disks, HDFS and object stores (``s3a://`` included).
    """
    from pyarrow.fs import FileSystem, LocalFileSystem

    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
