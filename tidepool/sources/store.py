"""A keyed table store on Parquet, split into parts by the hash of its keys.

A load rewrites only the parts that its keys fall into.  Their new files lie in a folder of
their own, and a manifest, written last, names the folder of every part.  Readers follow the
newest manifest, so a failed load changes nothing, and a reader keeps what it started with.
One writer at a time is supported.  Files of earlier manifests stay, which lets others see
what has changed since; removing them is left to the operator.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.operators.relational import keep_last
from tidepool.sources import fs

_PART, _REMOVED = "_part", "_removed"


@dataclass(frozen=True)
class Manifest:
    """What a store holds: ``folders`` has the folder of each part that has rows."""

    number: int
    schema: str
    split_by: list[str]
    parts: int
    folders: dict[str, str]
    info: dict = field(default_factory=dict)

    def part(self) -> Column:
        return F.pmod(F.xxhash64(*self.split_by), F.lit(self.parts)).cast("int")


def _manifest_path(root: str, number: int) -> str:
    return f"{root}/manifest-{number:010d}.json"


def newest_manifest(spark: SparkSession, root: str) -> Manifest | None:
    found = [p for p in fs.list_files(spark, root, ".json") if "/manifest-" in p]
    return Manifest(**json.loads(fs.read_text(spark, found[-1]))) if found else None


def earlier_manifest(spark: SparkSession, root: str, number: int) -> Manifest | None:
    path = _manifest_path(root, number)
    return Manifest(**json.loads(fs.read_text(spark, path))) if fs.exists(spark, path) else None


def read_parts(spark: SparkSession, root: str, manifest: Manifest, parts: list[int] | None = None) -> DataFrame:
    """The rows of some parts, or of all."""
    wanted = manifest.folders if parts is None else [str(p) for p in parts if str(p) in manifest.folders]
    schema = StructType.fromJson(json.loads(manifest.schema))
    paths = [f"{root}/{manifest.folders[p]}" for p in wanted]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_store(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """All rows of the store, or those whose split columns equal a row of ``keys``.

    With ``keys``, only the parts that may hold them are read.
    """
    manifest = newest_manifest(spark, root)
    if not manifest:
        raise FileNotFoundError(f"no store under {root}")
    if keys is None:
        return read_parts(spark, root, manifest)
    # no more rows than the store has parts
    parts = [r[0] for r in keys.select(manifest.part()).distinct().collect()]
    rows = read_parts(spark, root, manifest, parts)
    return rows.join(keys.select(*manifest.split_by), manifest.split_by, "left_semi").select(*rows.columns)


def _write(df: DataFrame, manifest: Manifest, root: str) -> dict[str, str]:
    """Write rows into a new folder, and return the subfolder of each part."""
    folder = f"data/{uuid.uuid4().hex}"
    (df.withColumn(_PART, manifest.part()).repartition(manifest.parts, _PART)
     .sortWithinPartitions(_PART, *manifest.split_by).write.partitionBy(_PART).parquet(f"{root}/{folder}"))
    found = (d.rsplit("/", 1)[-1] for d in fs.list_dirs(df.sparkSession, f"{root}/{folder}"))
    return {d.removeprefix(f"{_PART}="): f"{folder}/{d}" for d in found if d.startswith(f"{_PART}=")}


def upsert_by_key(spark: SparkSession, df: DataFrame, root: str, key: list[str], order_by: list[str],
                  recreate: bool = False, removed: DataFrame | None = None, split_by: list[str] | None = None,
                  parts: int | None = None, info: dict | None = None) -> DataFrame:
    """Load ``df`` into the store: within the load the row sorting last by ``order_by`` wins per
    key, and it replaces the whole stored row of that key.  Rows with a key in ``removed`` go.

    With ``recreate`` the old contents are dropped.  Repeating a load changes nothing.  A new
    store is split by ``split_by``, some of the key columns, or all of them.  It has as many
    ``parts`` as shuffles have partitions, unless told otherwise: a part is the least that a
    load rewrites, and is written by one task.
    ``info`` is kept with this version.  Returns the new store contents.
    """
    root = root.rstrip("/")
    old = newest_manifest(spark, root)
    number = old.number + 1 if old else 0
    new = keep_last(df, key, order_by)
    if recreate or not old:
        parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
        manifest = Manifest(number, new.schema.json(), split_by or key, parts, {}, info or {})
        manifest = replace(manifest, folders=_write(new, manifest, root))
    else:
        columns = StructType.fromJson(json.loads(old.schema)).names
        staged = new.select(*columns, F.lit(False).alias(_REMOVED))
        if removed is not None:
            staged = staged.unionByName(removed.select(*key).distinct().join(new.select(*key), key, "left_anti")
                                        .withColumn(_REMOVED, F.lit(True)), allowMissingColumns=True)
        changes = _write(staged, old, root)
        touched = read_parts(spark, root, old, [int(p) for p in changes])
        staged = spark.read.schema(staged.schema).parquet(*[f"{root}/{f}" for f in changes.values()]) if changes else staged
        merged = (touched.join(staged.select(*key), key, "left_anti")
                  .unionByName(staged.where(~F.col(_REMOVED)).select(*columns)))
        kept = {p: f for p, f in old.folders.items() if p not in changes}
        manifest = replace(old, number=number, folders=kept | (_write(merged, old, root) if changes else {}),
                           info=old.info if info is None else info)
    fs.write_text(spark, _manifest_path(root, number), json.dumps(vars(manifest)))
    return read_parts(spark, root, manifest)
