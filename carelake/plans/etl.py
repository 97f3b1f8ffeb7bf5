"""Batch load jobs: the whole run, one type at a time, and the day-by-day replay.

A run extracts each type's rows, flattens and cleans them (one narrow stage),
keeps the first version of each unseen id (decided from the ids alone), appends them
to the store and logs one row per type. A type that fails is logged as
``failed: <error>`` with counts 0 and 0, and the other types still load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import utc_day
from carelake.operators.dedup import first_arrivals
from carelake.plans.warehouse import Warehouse, new_load_id, whole_seconds
from carelake.resources import RESOURCES, ResourceSpec
from carelake.sources.landing import capped, read_landing

C = F.col
Landed = Mapping[str, Callable[[], DataFrame]]


def landing_sources(spark: SparkSession, base_dir: str, max_records: int | None = None) -> Landed:
    """Lazy readers of the four landing tables, optionally capped to the first rows."""
    return {
        spec.name: (lambda spec=spec: capped(read_landing(spark, base_dir, spec), max_records))
        for spec in RESOURCES
    }


def _error_text(exc: BaseException) -> str:
    return str(exc).strip() or type(exc).__name__


def load_logged(
    store: Warehouse,
    candidates_of: Callable[[ResourceSpec], DataFrame],
    run_ts: dt.datetime,
    order: Sequence[str],
    specs: Sequence[ResourceSpec] = RESOURCES,
    status_of: Callable[[ResourceSpec], str] = lambda spec: "success",
    load_id: str | None = None,
) -> DataFrame:
    """Load each type's candidates and append its run-log row as soon as it is done.

    A type that fails is logged with counts 0 and 0, and the others still load. With a ``load_id``, all
    types load under it and the store keeps where each row came from. Returns the appended run-log rows.
    """
    base, run_at, ids = store.max_run_id(), whole_seconds(run_ts), []
    for run_id, spec in enumerate(specs, start=base + 1):
        try:
            done = store.load(spec, candidates_of(spec), load_id or new_load_id(), run_ts, tuple(order), with_lineage=load_id is not None)
            row = (run_id, run_at, spec.name, done.extracted, done.loaded, status_of(spec))
        except Exception as exc:
            row = (run_id, run_at, spec.name, 0, 0, f"failed: {_error_text(exc)}")
        store.append_runs([row])
        ids.append(run_id)
    return store.runs().where(C("run_id").isin(ids))


def require_success(log: DataFrame) -> DataFrame:
    """The log rows of a run; raises if a type failed, for jobs whose result needs all of it."""
    failed = [f"{r['resource']}: {r['status']}" for r in log.where(C("status").startswith("failed")).collect()]
    if failed:
        raise RuntimeError("load failed, " + "; ".join(failed))
    return log


def run_etl(
    store: Warehouse,
    landed: Landed,
    run_ts: dt.datetime,
    order: Sequence[str] = ("record_seq",),
    specs: Sequence[ResourceSpec] = RESOURCES,
) -> DataFrame:
    """Load every type into ``store`` and append one run-log row per type.

    ``landed[name]()`` returns that type's landed resources (any source whose
    columns are the resource fields plus the ``order`` columns). Returns the
    appended run-log rows: run_id, run_at, resource, records_extracted,
    records_loaded, status.
    """
    store.create_tables()
    return load_logged(store, lambda spec: spec.candidates(landed[spec.name](), keep=tuple(order)), run_ts, order, specs)


def planned_store(
    resources: DataFrame,
    spec: ResourceSpec,
    run_ts: dt.datetime,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The rows a load into an empty store would write, without writing them.

    Reports over a fresh load can run on this plan directly. ``columns`` names
    the store columns a report reads.
    """
    cands = spec.candidates(resources)
    wanted = spec.store_columns if columns is None else list(columns)
    keep = [c for c in dict.fromkeys([spec.key, "record_seq", *wanted]) if c != "loaded_at"]
    rows = first_arrivals(cands.select(*keep), spec.key, ("record_seq",)).rows
    return rows.withColumn("loaded_at", F.lit(whole_seconds(run_ts)).cast("timestamp")).select(
        *[c for c in spec.store_columns if c in wanted]
    )


def load_by_landing_day(
    store: Warehouse,
    landed: Landed,
    specs: Sequence[ResourceSpec] = RESOURCES,
) -> DataFrame:
    """Replay each landing table day by day (UTC date of ``landed_at``) into the store.

    The result is that of loading the days in date order, each against all before it,
    with the end of its landing day as ``loaded_at``. An id's earliest day wins, and within
    it the earliest arrival, so one pass loads all days of a type. One run-log row per (type, day) is appended.
    Returns resource, landing_day, records_extracted, records_loaded.
    """
    store.create_tables()
    results = []
    for spec in specs:
        cands = spec.candidates(landed[spec.name](), keep=("record_seq", "landed_at"))
        day_end = F.timestamp_seconds((F.unix_date(utc_day(C("landed_at"))) + 1).cast("bigint") * 86_400)
        load_id = new_load_id()
        store.load(spec, cands.withColumn("_day", utc_day(C("landed_at"))), load_id, day_end, order=("_day", "record_seq"))
        loaded = store.read_load(spec, load_id).groupBy("loaded_at").agg(F.count(F.lit(1)).alias("records_loaded"))
        extracted = cands.groupBy(day_end.alias("loaded_at")).agg(F.count(F.lit(1)).alias("records_extracted"))
        days = extracted.join(loaded, "loaded_at", "left").select(
            "loaded_at", F.date_sub(utc_day(C("loaded_at")), 1).alias("landing_day"), "records_extracted",
            F.coalesce("records_loaded", F.lit(0)).cast("bigint").alias("records_loaded"),
        ).orderBy("loaded_at").collect()  # one row per day
        utc = [dt.datetime.combine(r["landing_day"] + dt.timedelta(days=1), dt.time(), dt.timezone.utc) for r in days]
        store.append_runs([
            (run_id, at, spec.name, r["records_extracted"], r["records_loaded"], "success")
            for run_id, (r, at) in enumerate(zip(days, utc), start=store.max_run_id() + 1)
        ])
        results += [(spec.name, r["landing_day"], r["records_extracted"], r["records_loaded"]) for r in days]
    return store.spark.createDataFrame(
        results,
        "resource string, landing_day date, records_extracted bigint, records_loaded bigint",
    )
