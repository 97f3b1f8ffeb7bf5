"""Loads from raw search pages and bulk-export lines.

Both sources carry JSON text. The text is parsed once per run and staged as a
Parquet table partitioned by resource type in the store's folder; each type's
load then reads only its own partition. This cuts the lineage before the four
loads, so the (large) JSON bodies are not parsed four times.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.plans.etl import load_logged, require_success
from carelake.plans.warehouse import Warehouse, new_load_id, whole_seconds
from carelake.resources import RESOURCES, SUPPORTED_TYPES, ResourceSpec
from carelake.sources import bundles, ndjson, server_pages

C = F.col
PAGE_ORDER = ("page_seq", "entry_pos")
LINE_ORDER = (*ndjson.ARRIVAL, "copy")  # a file delivered twice repeats its lines
SEARCH_ORDER = ("search_seq", "page_no", "entry_pos")
BAD_PAGE_COLUMNS = ("page_seq", "search_id", "resource_type", "page_no", "http_status", "reason")


@contextmanager
def _staged(store: Warehouse, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """df, written once into a folder by its column _kind; the folder is removed afterwards."""
    path = os.path.join(store.root, "_staging", f"{name}-{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").partitionBy("_kind").parquet(path)
    try:
        yield store.spark.read.schema(df.schema).parquet(path)
    finally:
        store.folders.remove(path)


@contextmanager
def staged_pages(store: Warehouse, pages: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The resources of supported types on good search pages, and the bad pages, parsed and staged."""
    rows = bundles.page_rows(bundles.parse_pages(pages), BAD_PAGE_COLUMNS)
    found = C("resource").startswith("{") & C("resourceType").isin(*SUPPORTED_TYPES)
    rows = rows.withColumn("_kind", F.when(C("reason").isNotNull(), F.lit("_bad")).when(found, C("resourceType"))).where(C("_kind").isNotNull())
    with _staged(store, rows, "search_pages") as staged:
        yield staged.where(C("_kind") != "_bad"), staged.where(C("_kind") == "_bad").select(*BAD_PAGE_COLUMNS)


@contextmanager
def staged_lines(store: Warehouse, lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Accepted export lines and those to set aside, parsed and staged."""
    classified = ndjson.classify_lines(lines)
    kind = F.coalesce(F.when(C("reason").isNull(), C("resourceType")), F.lit("_quarantine"))
    rows = classified.select(
        *ndjson.ARRIVAL, F.monotonically_increasing_id().alias("copy"), "reason", "resource", "resourceType", kind.alias("_kind"))
    with _staged(store, rows, "export_lines") as staged:
        yield staged.where(C("_kind") != "_quarantine"), staged.where(C("_kind") == "_quarantine").select(*ndjson.ARRIVAL, "reason")


def staged_candidates(staged: DataFrame, spec: ResourceSpec, order: Sequence[str]) -> DataFrame:
    """The rows of one type that a load may add; only the type's own staged files are read."""
    return spec.candidates(bundles.typed(staged.where(C("_kind") == spec.resource_type), spec, order), keep=order)


def _load_staged(store, staged: DataFrame, order, run_ts, status_of=lambda spec: "success", load_id=None) -> DataFrame:
    """Load each type from staged JSON resources (resourceType, resource and the order columns)."""
    return load_logged(store, lambda spec: staged_candidates(staged, spec, order), run_ts, order, status_of=status_of, load_id=load_id)


def partial_status(bad: dict[str, int]):
    """The status of a type by the number of bad pages among those searched for it."""
    return lambda spec: f"partial: {bad[spec.resource_type]} bad pages" if bad.get(spec.resource_type) else "success"


def ingest_search_pages(store: Warehouse, pages: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Load the resources of good search pages into the four store tables.

    Bad pages (HTTP error, NULL or unparseable body) contribute nothing and are
    written to the ``bad_pages`` table. A type's status is ``success`` when no bad
    page searched for it, else ``partial: <n> bad pages``. Returns the run-log
    rows this load appended.
    """
    store.create_tables()
    with staged_pages(store, pages) as (found, bad):
        bad.write.mode("append").parquet(os.path.join(store.root, "bad_pages"))
        counts = {r["resource_type"]: r["count"] for r in bad.groupBy("resource_type").count().collect()}
        return _load_staged(store, found, PAGE_ORDER, run_ts, partial_status(counts))


def ingest_export_lines(store: Warehouse, lines: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Load accepted export lines into the store; write the rest to ``quarantine``.

    Returns the run-log rows this load appended.
    """
    store.create_tables()
    with staged_lines(store, lines) as (accepted, rejected):
        rejected.write.mode("append").parquet(os.path.join(store.root, "quarantine"))
        return _load_staged(store, accepted, LINE_ORDER, run_ts)


def _ingest_found(
    store: Warehouse, found: DataFrame, breaks: DataFrame, run_ts: dt.datetime, visits: DataFrame | None = None, load_id: str | None = None,
) -> DataFrame:
    """Load found resources. The ``broken_searches`` and ``visited_pages`` tables keep where searches broke off and what they read."""
    store.create_tables()
    after = F.lit(store.max_run_id()).cast("bigint").alias("after_run")  # grows with every load, so the last one can be told
    if visits is not None:
        visits.where(C("reason").isNull()).select("search_seq", "url", after).write.mode("append").parquet(store.path("visited_pages"))
    breaks = server_pages.saved(breaks.select("search_seq", "resource_type", "url", "reason", after), "breaks")
    breaks.write.mode("append").parquet(os.path.join(store.root, "broken_searches"))
    counts = {r["resource_type"]: r["count"] for r in breaks.groupBy("resource_type").count().collect()}
    found = found.where(C("resourceType").isin(*SUPPORTED_TYPES)).select(*SEARCH_ORDER, "resourceType", "resource")
    with _staged(store, found.withColumn("_kind", C("resourceType")), "searches") as staged:
        return _load_staged(store, staged, SEARCH_ORDER, run_ts, partial_status(counts), load_id)


def ingest_searches(store: Warehouse, searches: DataFrame, responses: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Load every resource that server searches find in recorded answers, each search followed to its end.

    ``searches`` has search_seq, resource_type and url; ``responses`` has url, response_seq, http_status and
    body. Searches that broke off keep what they found; a type's status counts those that searched for it.
    Returns the run-log rows.
    """
    visits, breaks = server_pages.follow_searches(searches, responses)
    return _ingest_found(store, server_pages.found_resources(visits), breaks, run_ts, visits)


def resume_searches(store: Warehouse, searches: DataFrame, responses: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Take up the searches that the last load of this store left broken, each at the url where it stopped.

    Pages that a search has read are not read again. Returns a row per search: search_seq, broken_url (NULL if it
    had not broken off), pages_added, resources_found, rows_stored and finished.
    """
    visited, broken = (store.spark.read.parquet(store.path(t)) for t in ("visited_pages", "broken_searches"))
    last = visited.select("after_run").unionByName(broken.select("after_run")).agg(F.max("after_run")).first()[0]
    broken = server_pages.saved(broken.where(C("after_run") == last).select("search_seq", "resource_type", "url"), "broken")
    seen = server_pages.saved(visited.select("search_seq", "url").distinct(), "seen")
    visits, breaks = server_pages.follow_searches(broken, responses, seen)
    visits, breaks, load_id = server_pages.saved(visits, "visits"), server_pages.saved(breaks, "breaks"), new_load_id()
    found = server_pages.saved(server_pages.found_resources(visits), "found")
    require_success(_ingest_found(store, found, breaks, run_ts, visits, load_id))
    count = lambda df, name: df.groupBy("search_seq").agg(F.count(F.lit(1)).alias(name))
    stored = [store.lineage(s.name).where(C("load_id") == load_id).select(C("record_seq").alias("search_seq")) for s in RESOURCES]
    out = searches.select("search_seq").join(broken.select("search_seq", C("url").alias("broken_url")), "search_seq", "left")
    for counted in (count(visits, "pages_added"), count(found, "resources_found"), count(reduce(DataFrame.unionByName, stored), "rows_stored"), count(breaks, "_again")):
        out = out.join(counted, "search_seq", "left")
    return out.select(
        "search_seq", "broken_url", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pages_added", "resources_found", "rows_stored")],
        C("_again").isNull().alias("finished"))


def ingest_fetched(store: Warehouse, fetched: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Load what a live server returned: the rows of the ``fhir_search`` source, which are fetched once."""
    rows = server_pages.saved(fetched.withColumnRenamed("search_no", "search_seq"), "fetched")
    breaks = rows.where(C("error").isNotNull()).select(
        "search_seq", F.regexp_extract("search", r"^\w+", 0).alias("resource_type"), "url", C("error").alias("reason"))
    return _ingest_found(store, rows.where(C("resource").isNotNull()).withColumnRenamed("resource_type", "resourceType"), breaks, run_ts)


PROGRESS = "search string, started_at timestamp, next_url string, after_run bigint"


def update_from_server(
    store: Warehouse, base_url: str, searches: Sequence[str], run_ts: dt.datetime,
    source: str = "fhir_search", page_size: int = 20, attempts: int = 3,
) -> DataFrame:
    """Bring the store up to date with a live server: load what the searches find, all types in one call.

    A search that breaks off is taken up where it stopped, up to ``attempts`` times in all; after that the next
    call takes it up. A search that an earlier call finished asks only for what changed since it began then. How far
    each search was read is kept in the store. ``source`` names the registered data source that fetches pages.
    Returns the run-log rows, four for each attempt.
    """
    store.create_tables()
    spark, path, first_run = store.spark, store.path("search_progress"), store.max_run_id()
    spark.createDataFrame([], PROGRESS).write.mode("append").parquet(path)
    kept = spark.read.schema(PROGRESS).parquet(path).groupBy("search").agg(F.max_by(F.struct("next_url", F.date_format("started_at", "yyyy-MM-dd'T'HH:mm:ssXXX").alias("since"), "started_at"), "after_run").alias("p"))
    known = {r.search: r.p for r in kept.where(C("search").isin(list(searches))).collect()}
    todo, started = {}, {}
    for search in searches:
        before = known.get(search)
        resumed = before is not None and before.next_url is not None
        changed = "" if before is None else f"{'&' if '?' in search else '?'}_lastUpdated=ge{before.since}"
        todo[search] = before.next_url if resumed else search + changed
        started[search] = before.started_at if resumed else whole_seconds(run_ts)
    for _ in range(attempts):
        names = list(todo)
        options = {"base_url": base_url, "searches": "\n".join(todo.values()), "page_size": str(page_size)}
        fetched = server_pages.saved(spark.read.format(source).options(**options).load(), "fetched")
        ends = {r.search_no: r.url for r in fetched.where(C("error").isNotNull()).select("search_no", "url").collect()}  # at most one a search
        after = store.max_run_id()
        ingest_fetched(store, fetched.withColumn("search", F.get(F.array(*map(F.lit, names)), C("search_no"))), run_ts)
        spark.createDataFrame([(n, started[n], ends.get(i), after) for i, n in enumerate(names)], PROGRESS).write.mode("append").parquet(path)
        todo = {names[i]: url for i, url in ends.items()}
        if not todo:
            break
    return store.runs().where(C("run_id") > first_run)
