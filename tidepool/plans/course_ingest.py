"""Typed ingestion of the course CSV exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.sources.files import conform, read_csv_strings

log = logging.getLogger(__name__)


def ingest_course_tables(spark: SparkSession, root: str, schemas: dict[str, StructType],
                         report: bool = True) -> dict[str, DataFrame]:
    """Read ``<root>/<table>`` CSV exports with every column as text, then cast to
    the declared types; values that do not parse become NULL and no row is dropped.
    Reports each table's row count."""
    tables = {name: conform(read_csv_strings(spark, f"{root}/{name}"), schema) for name, schema in schemas.items()}
    if report:
        counts = None
        for name, df in tables.items():
            c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
            counts = c if counts is None else counts.unionByName(c)
        for r in counts.collect():
            log.info("ingested %s: %d rows", r.table, r.rows)
    return tables
