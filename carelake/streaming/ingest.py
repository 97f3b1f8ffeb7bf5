"""Streaming loads: landed files are loaded as they arrive, micro-batch by micro-batch.

Each stream reads a folder of landed Parquet files with a declared schema,
``trigger(availableNow=True)`` processes everything present and stops, and a
checkpoint records read progress. ``foreachBatch`` loads a micro-batch into the
store against everything stored so far. That has a fixed cost and reads all stored
ids, so a micro-batch takes as many waiting files as fit into ``BATCH_BYTES``, not
one: many small files then cost little more than a few large ones.

Replays are safe. Structured Streaming re-runs a micro-batch whose commit was
not recorded (a stop during a write, a lost executor, a restart); every write
of a micro-batch goes to the store partition named by that micro-batch's id and
uses dynamic partition overwrite, and the batch checks ids only against *other*
partitions. A replay therefore recomputes the same rows and replaces its own
partial output: no id is stored twice and none is lost. The partition's id joins
the streaming query's own id, kept in its checkpoint, to the batch number, so
other loads of the same store never share it. Run-log rows are appended per
micro-batch and may repeat for a replayed batch.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans import ingest
from carelake.plans.merging import BatchMerger
from carelake.plans.warehouse import Warehouse
from carelake.resources import RESOURCES, ResourceSpec

C = F.col
UTC = dt.timezone.utc
SEARCH_PAGES_SCHEMA = (
    "page_seq bigint, search_id string, resource_type string, page_no int, "
    "fetched_at timestamp, http_status int, body string"
)
EXPORT_LINES_SCHEMA = "export_id string, file_name string, line_no bigint, line string"
STATS_SCHEMA = (
    "resource string, records_extracted bigint, records_loaded bigint, bad_pages bigint, "
    "load_id string"
)
# Files of a micro-batch, in bytes as they are stored. A larger file has its own micro-batch.
BATCH_BYTES = 256 << 20
# Hook called with the table after a micro-batch's store rows are written.
AfterWrite = Callable[[str], None]


def _now() -> dt.datetime:
    return dt.datetime.now(UTC)


def _landed_files(spark: SparkSession, schema, path: str, max_files: int | None) -> DataFrame:
    """A stream of landed files, the earliest first; a micro-batch is limited by bytes unless a number of files is given."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def _run(stream: DataFrame, load_batch: Callable[[DataFrame, str], None], checkpoint: str, store: Warehouse, tables: Sequence[str]) -> None:
    """Run ``load_batch`` on each micro-batch with an id that only a replay of the batch repeats.

    ``tables`` are the folders that the batches write; their small partitions are merged as they add up.
    """
    started, query = threading.Event(), []
    merger = BatchMerger(store.spark, tables, os.path.join(store.root, "_merging"))

    def with_id(batch: DataFrame, number: int) -> None:
        started.wait()
        merger.before_batch(query[0].id, number)
        load_batch(batch, f"{query[0].id}-{number}")

    writer = stream.writeStream.foreachBatch(with_id).option("checkpointLocation", checkpoint)
    query.append(writer.trigger(availableNow=True).start())
    started.set()
    query[0].awaitTermination()


def _written(store: Warehouse, rejected: str) -> list[str]:
    """The tables that a stream of several resource types writes."""
    return [*(store.path(s.name) for s in RESOURCES), store.path(rejected), store.path("_stream_stats")]


def _log(store: Warehouse, rows: list[tuple]) -> None:
    base = store.max_run_id()
    store.append_runs([(base + i, *r) for i, r in enumerate(rows, start=1)])


def stream_resources(
    spark: SparkSession,
    landing: Mapping[str, str],
    store: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    clock: Callable[[], dt.datetime] = _now,
    after_write: AfterWrite | None = None,
) -> DataFrame:
    """Stream each resource type's landed files (``landing[name]``) into ``store``.

    Files are taken in arrival order; rows whose cleaned id is NULL are dropped.
    Returns (table_name, record_id, record_seq) of every stored row, where
    record_seq is the landed row that supplied it.
    """
    store.create_tables()
    for spec in RESOURCES:
        if spec.name not in landing:
            continue

        def load_batch(batch: DataFrame, batch_id: str, spec: ResourceSpec = spec) -> None:
            ts = clock()
            cands = spec.candidates(batch, keep=("record_seq",))
            done = store.load(spec, cands, load_id=batch_id, run_ts=ts, keep_null_keys=False, with_lineage=True)
            if after_write is not None:
                after_write(spec.name)
            _log(store, [(ts.replace(microsecond=0), spec.name, *done, "success")])

        reader = _landed_files(spark, spec.landing_schema, landing[spec.name], max_files_per_trigger)
        _run(reader, load_batch, os.path.join(checkpoint, spec.name), store, [store.path(spec.name), store.lineage_path(spec.name)])
    return stored_lineage(store, [spec for spec in RESOURCES if spec.name in landing])


def stored_lineage(store: Warehouse, specs: Sequence[ResourceSpec] = RESOURCES) -> DataFrame:
    """(table_name, record_id, record_seq) of the rows streamed into ``store``."""
    parts = [
        store.lineage(spec.name).select(
            F.lit(spec.name).alias("table_name"), "record_id", "record_seq"
        )
        for spec in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_stats(store: Warehouse, rows: list[tuple], batch_id: str) -> None:
    df = store.spark.createDataFrame([(*r, batch_id) for r in rows], STATS_SCHEMA)
    store._overwrite_partition(df.coalesce(1), os.path.join(store.root, "_stream_stats"))


def stream_stats(store: Warehouse) -> DataFrame:
    """Per resource: extracted and loaded rows and bad pages summed over all micro-batches."""
    stats = store.read_loads(os.path.join(store.root, "_stream_stats"), STATS_SCHEMA)
    return stats.groupBy("resource").agg(
        F.sum("records_extracted").cast("bigint").alias("records_extracted"),
        F.sum("records_loaded").cast("bigint").alias("records_loaded"),
        F.sum("bad_pages").cast("bigint").alias("bad_pages"),
    )


def _load_types(store, staged: DataFrame, order, batch_id, ts, bad) -> None:
    """Load each type of a parsed micro-batch; record per-type counts for the batch."""
    rows = []
    for spec in RESOURCES:
        done = store.load(spec, ingest.staged_candidates(staged, spec, order), load_id=batch_id, run_ts=ts, order=order)
        rows.append((spec.name, *done, bad.get(spec.resource_type, 0)))
    _write_stats(store, rows, batch_id)
    _log(store, [(ts.replace(microsecond=0), r[0], r[1], r[2], "success") for r in rows])


def stream_search_pages(
    spark: SparkSession,
    pages_dir: str,
    store: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    clock: Callable[[], dt.datetime] = _now,
) -> DataFrame:
    """Load search pages as their files arrive; same final store as the batch load.

    Returns per resource: records_extracted, records_loaded and the status with
    the number of bad pages seen for that searched type.
    """
    store.create_tables()

    def load_batch(batch: DataFrame, batch_id: str) -> None:
        ts = clock()
        with ingest.staged_pages(store, batch) as (found, bad_pages):
            store._overwrite_partition(bad_pages.withColumn("load_id", F.lit(batch_id)), store.path("bad_pages"))
            bad = {r[0]: r[1] for r in bad_pages.groupBy("resource_type").count().collect()}
            _load_types(store, found, ingest.PAGE_ORDER, batch_id, ts, bad)

    reader = _landed_files(spark, SEARCH_PAGES_SCHEMA, pages_dir, max_files_per_trigger)
    _run(reader, load_batch, os.path.join(checkpoint, "search_pages"), store, _written(store, "bad_pages"))
    totals = stream_stats(store)
    status = F.when(C("bad_pages") == 0, F.lit("success")).otherwise(
        F.concat(F.lit("partial: "), C("bad_pages").cast("string"), F.lit(" bad pages"))
    )
    return totals.select("resource", "records_extracted", "records_loaded", status.alias("status"))


def stream_export_lines(
    spark: SparkSession,
    lines_dir: str,
    store: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    clock: Callable[[], dt.datetime] = _now,
) -> DataFrame:
    """Load bulk-export lines as their files arrive; quarantine the rest per micro-batch.

    Returns per resource: records_extracted and records_loaded.
    """
    store.create_tables()

    def load_batch(batch: DataFrame, batch_id: str) -> None:
        ts = clock()
        with ingest.staged_lines(store, batch) as (accepted, rejected):
            store._overwrite_partition(rejected.withColumn("load_id", F.lit(batch_id)), store.path("quarantine"))
            _load_types(store, accepted, ingest.LINE_ORDER, batch_id, ts, {})

    reader = _landed_files(spark, EXPORT_LINES_SCHEMA, lines_dir, max_files_per_trigger)
    _run(reader, load_batch, os.path.join(checkpoint, "export_lines"), store, _written(store, "quarantine"))
    return stream_stats(store).select("resource", "records_extracted", "records_loaded")


def quarantined(store: Warehouse) -> DataFrame:
    """Lines set aside by the export-line stream: export_id, file_name, line_no, reason."""
    schema = "export_id string, file_name string, line_no bigint, reason string, load_id string"
    return store.read_loads(store.path("quarantine"), schema).drop("load_id")
