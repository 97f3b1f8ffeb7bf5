"""Landing tables: one landed FHIR resource per row, read with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.resources import RESOURCES, ResourceSpec


def table_path(base_dir: str, table: str) -> str:
    """Path of a Parquet table named ``table`` under ``base_dir``."""
    return os.path.join(base_dir, f"{table}.parquet")


def read_landing(spark: SparkSession, base_dir: str, spec: ResourceSpec) -> DataFrame:
    """A resource type's landing table, with its declared nested schema."""
    return spark.read.schema(spec.landing_schema).parquet(table_path(base_dir, spec.landing_table))


def read_table(spark: SparkSession, base_dir: str, table: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, table))


def capped(landed: DataFrame, max_records: int | None) -> DataFrame:
    """The first ``max_records`` landed rows in arrival order, whatever their content.

    Planned as a per-partition top-k followed by a merge of at most
    ``max_records`` rows per partition, not a global sort. No cap keeps every row.
    """
    if max_records is None:
        return landed
    return landed.orderBy("record_seq").limit(int(max_records))


def capped_scan(spark: SparkSession, base_dir: str, max_records: int | None = 100) -> DataFrame:
    """(resource, record_seq, id) of the rows a capped run reads from each landing table."""
    parts = [
        capped(read_landing(spark, base_dir, spec), max_records).select(
            F.lit(spec.name).alias("resource"), "record_seq", "id"
        )
        for spec in RESOURCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
