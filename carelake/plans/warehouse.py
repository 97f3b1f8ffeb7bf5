"""The clinical store: four keyed Parquet tables and a run log.

Layout under ``root``::

    patients/load_id=<id>/part-*.parquet     rows added by one load
    observations/..., medications/..., encounters/...
    pipeline_runs/part-*.parquet             one row per resource per run
    _lineage/<table>/load_id=<id>/...        (record_id, record_seq) of streamed rows

A load writes only its own ``load_id`` partition, with dynamic partition
overwrite. No two loads share an id: a batch load takes a new random one, a
micro-batch combines its streaming query's own id with the batch number, which
only a replay of that same micro-batch repeats. A replay therefore replaces its
own partial output instead of adding to it, and the ids it checks against are
those of every *other* load.
Nothing is ever updated in another load's partition; the many small ones of
micro-batches are merged (see ``merging``). Concurrent
writers to one store are not supported; loads of one store run one at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake import schemas
from carelake.operators.dedup import Arrivals, first_arrivals
from carelake.plans.merging import Folders, covered
from carelake.plans.scratch import saved
from carelake.resources import ResourceSpec

C = F.col
RUNS = "pipeline_runs"
LINEAGE_SCHEMA = "record_id string, record_seq bigint, load_id string"


class Loaded(NamedTuple):
    """Rows that a load was given, and rows that it added."""

    extracted: int
    loaded: int


def new_load_id() -> str:
    """An id that no other load has."""
    return uuid.uuid4().hex


def whole_seconds(ts: dt.datetime) -> dt.datetime:
    """A run clock as stored: UTC, truncated to whole seconds."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc).replace(microsecond=0)


class Warehouse:
    """A store rooted at a directory (local, HDFS or object storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.folders = Folders(spark)

    # -- layout -----------------------------------------------------------------
    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def lineage_path(self, table: str) -> str:
        return os.path.join(self.root, "_lineage", table)

    def create_tables(self) -> None:
        """Create the five tables if absent, so reports work before any load."""
        for name, schema in schemas.STORE_TABLES.items():
            path = self.path(name)
            if self.folders.exists(path):
                continue
            empty = self.spark.createDataFrame([], schema)
            if name == RUNS:
                empty.write.mode("append").parquet(path)
            else:
                empty.withColumn("load_id", F.lit(None).cast("string")).write.mode(
                    "append"
                ).partitionBy("load_id").parquet(path)

    def register_views(self) -> None:
        """Let SQL query the five tables by name in this session; they have no rows before the first load.

        A view reads the loads that are there when it is registered.
        """
        self.create_tables()
        for name in schemas.STORE_TABLES:
            self.read(name).createOrReplaceTempView(name)

    # -- reads ------------------------------------------------------------------
    def _read_partitioned(self, table: str) -> DataFrame:
        schema = T.StructType(
            schemas.STORE_TABLES[table].fields + [T.StructField("load_id", T.StringType())]
        )
        return self.read_loads(self.path(table), schema)

    def read_loads(self, path: str, schema: T.StructType | str) -> DataFrame:
        """A table partitioned by load, without the micro-batches that have been merged into others."""
        rows, merged = self.spark.read.schema(schema).parquet(path), covered(self.folders.load_ids(path))
        return rows.where(~C("load_id").isin(merged)) if merged else rows

    def read(self, table: str) -> DataFrame:
        """A store table with exactly its declared columns, in order."""
        if table == RUNS:
            return self.spark.read.schema(schemas.STORE_TABLES[RUNS]).parquet(self.path(RUNS))
        return self._read_partitioned(table).select(*schemas.STORE_TABLES[table].fieldNames())

    def read_load(self, spec: ResourceSpec, load_id: str) -> DataFrame:
        """The rows that one load added."""
        return self._read_partitioned(spec.name).where(C("load_id") == F.lit(load_id))

    def stored_keys(
        self,
        spec: ResourceSpec,
        exclude_load: str | None = None,
    ) -> DataFrame:
        """Ids stored by loads other than the excluded one (only the id column is read)."""
        df = self._read_partitioned(spec.name)
        if exclude_load is not None:
            df = df.where(C("load_id") != F.lit(exclude_load))
        return df.select(spec.key)

    def lineage(self, table: str) -> DataFrame:
        return self.read_loads(self.lineage_path(table), LINEAGE_SCHEMA)

    def runs(self) -> DataFrame:
        return self.read(RUNS)

    def max_run_id(self) -> int:
        row = self.runs().agg(F.max("run_id")).first()
        return int(row[0]) if row and row[0] is not None else 0

    # -- writes -----------------------------------------------------------------
    def _overwrite_partition(self, df: DataFrame, path: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(path)
        )

    def plan_load(
        self,
        spec: ResourceSpec,
        candidates: DataFrame,
        load_id: str,
        order: tuple[str, ...] = ("record_seq",),
        keep_null_keys: bool = True,
    ) -> Arrivals:
        """Rows a load would add: first arrivals of unseen ids, plus NULL-id rows."""
        return first_arrivals(
            candidates,
            spec.key,
            order,
            stored_keys=self.stored_keys(spec, exclude_load=load_id),
            keep_null_keys=keep_null_keys,
        )

    def load(
        self,
        spec: ResourceSpec,
        candidates: DataFrame,
        load_id: str,
        run_ts: dt.datetime | Column,
        order: tuple[str, ...] = ("record_seq",),
        keep_null_keys: bool = True,
        with_lineage: bool = False,
    ) -> Loaded:
        """Append the first version of each unseen id; return the numbers of rows given and added.

        No two candidates share the values of the ``order`` columns. ``loaded_at`` is stamped on
        the new rows only, from a clock or a column of the candidates. The count comes from an
        observed metric of the write itself, not from re-running the plan (which,
        after the append, would find nothing new).
        """
        new, extracted = self.plan_load(spec, candidates, load_id, order, keep_null_keys)
        new = new.withColumns(
            {
                "loaded_at": run_ts if isinstance(run_ts, Column) else F.lit(whole_seconds(run_ts)).cast("timestamp"),
                "load_id": F.lit(load_id),
            }
        )
        if with_lineage:
            # Written to the shared folder first, so both writes use the same rows; a cache
            # would be invalidated by the first write, which changes the store the plan reads.
            new = saved(new, "new-rows")
            count = self._write_rows(spec, new, load_id)
            lineage = new.select(
                C(spec.key).alias("record_id"), C(order[0]).alias("record_seq"), "load_id"
            )
            self._overwrite_partition(lineage, self.lineage_path(spec.name))
            return Loaded(extracted, count)
        return Loaded(extracted, self._write_rows(spec, new, load_id))

    def _write_rows(self, spec: ResourceSpec, new: DataFrame, load_id: str) -> int:
        obs = Observation(f"load_{spec.name}_{load_id}")
        observed = new.select(*spec.store_columns, "load_id").observe(
            obs, F.count(F.lit(1)).alias("rows")
        )
        self._overwrite_partition(observed, self.path(spec.name))
        return int(obs.get.get("rows", 0))

    def append_runs(self, rows: list[tuple]) -> DataFrame:
        """Append run-log rows (run_id, run_at, resource, extracted, loaded, status)."""
        df = self.spark.createDataFrame(rows, schemas.STORE_TABLES[RUNS])
        df.coalesce(1).write.mode("append").parquet(self.path(RUNS))
        return df

    def record_counts(self) -> DataFrame:
        """Row count of each clinical table, including rows without an id."""
        from carelake.resources import RESOURCES

        parts = [
            self.read(spec.name).agg(F.count(F.lit(1)).alias("record_count")).select(
                F.lit(spec.name).alias("table_name"), "record_count"
            )
            for spec in RESOURCES
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
