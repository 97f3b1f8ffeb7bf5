"""Running a function over the texts of a table in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from carelake.plans.scratch import fresh_dir


def slices(batch: pa.RecordBatch, column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most max_bytes of text; a longer text has its own run."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def map_texts(df: DataFrame, fn: Callable[..., list], columns: str, inputs: int = 1, max_bytes: int = 4 << 20) -> DataFrame:
    """Replace the last columns of df, as many as inputs, by the columns that fn computes.

    The very last one is a text or binary column. fn takes a list per input column (None for null) and
    returns one list or Arrow array per new column, each with a value per row. Memory per call is
    bounded by max_bytes of text and the longest single text.
    """
    last, kept = len(df.columns) - 1, len(df.columns) - inputs
    schema = T.StructType(df.schema.fields[:kept] + T.StructType.fromDDL(columns).fields)
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for part in slices(batch, last, max_bytes):
                made = fn(*(x.to_pylist() for x in part.columns[kept:]))
                new = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(made, list(arrow)[kept:])]
                yield pa.RecordBatch.from_arrays([*part.columns[:kept], *new], schema=arrow)

    return df.mapInArrow(run, schema)


@contextmanager
def rows_at_once(spark: SparkSession, most: int) -> Iterator[None]:
    """Queries that run in this block hand their Python workers at most so many rows at a time.

    Both sides hold a batch as a whole, so fewer rows take less memory where rows are long or results large.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(most, int(before)) if int(before) > 0 else most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write df as Parquet into the cluster's shared checkpoint folder and read it back.

    This cuts the lineage against durable files, so a lost executor never repeats the work behind df.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(column: str, modulus: int):
    """crc32 of the id as text, modulo modulus: a stable split into training and held-out rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus
