"""Loads that add to a store: ids decide, searches are taken up where they stopped, and micro-batches are merged.

All records, pages and answers here are made up for the tests, except where a landing table is read.
"""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.operators import dedup
from carelake.operators.profile import column_profile
from carelake.plans import jobs
from carelake.plans.ingest import update_from_server
from carelake.plans.merging import BatchMerger, Folders, covered
from carelake.plans.warehouse import Warehouse
from carelake.resources import PATIENTS
from carelake.sources import ndjson
from carelake.sources.fhir_server import with_transport
from carelake.streaming import ingest as streaming
from compare import data_dir

T1 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("max_broadcast_ids", [0, 1000])
def test_first_arrivals_of_unseen_ids(spark, max_broadcast_ids):
    ids = ["a", "b", "a", None, "c", None, "b", "d", "stored"] + ["hot"] * 50
    rows = spark.createDataFrame([(x, i % 3, i, f"v{i}") for i, x in enumerate(ids)], "id string, part int, seq long, value string")
    stored = spark.createDataFrame([("stored",), ("c",), (None,), ("other",)], "id string")
    got = dedup.first_arrivals(rows, "id", ("part", "seq"), stored, max_broadcast_ids=max_broadcast_ids)
    first = {x: min((i % 3, i) for i, y in enumerate(ids) if y == x) for x in ids if x not in (None, "stored", "c")}
    want = [(x, *at, f"v{at[1]}") for x, at in first.items()] + [(None, 0, 3, "v3"), (None, 2, 5, "v5")]
    assert sorted(map(tuple, got.rows.collect()), key=str) == sorted(want, key=str)
    assert got.arrived == len(ids)
    assert dedup.first_arrivals(rows, "id", ("part", "seq"), stored, keep_null_keys=False).rows.count() == len(first)


def test_a_small_load_shuffles_few_stored_ids_and_no_rows(spark, workdir):
    spark.range(200_000).select(F.col("id").cast("string").alias("id")).write.parquet(f"{workdir}/stored")
    stored = spark.read.parquet(f"{workdir}/stored")
    batch = spark.range(199_900, 200_100).select(F.col("id").cast("string").alias("id"), F.col("id").alias("seq"), F.lit("x").alias("value"))
    left = dedup.possibly_among(stored, batch.select("id"), "id", 200)
    kept = {r.id for r in left.collect()}
    assert {str(i) for i in range(199_900, 200_000)} <= kept and len(kept) < 10_000
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(id" not in plan and "SortMergeJoin" not in plan
    rows = dedup.first_arrivals(batch, "id", ("seq",), stored).rows
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Sort " not in plan and "Exchange hashpartitioning" not in plan
    assert sorted(r.id for r in rows.collect()) == [str(i) for i in range(200_000, 200_100)]


def test_lines_that_are_not_one_object_are_unparseable(spark):
    good = '{"resourceType":"Patient","id":"1"}'
    bad = [good + x for x in ("] junk", "],[1", ",0]", good, ",", "}", " x")] + ['{"resourceType":"Patient","id":NaN}', "[1]", "1", '{"a":']
    lines = spark.createDataFrame([("e", "f", i, x) for i, x in enumerate([good, f" {good}\r", *bad])], "export_id string, file_name string, line_no long, line string")
    assert {r.line_no: r.reason for r in ndjson.quarantine(lines).collect()} == {i: "unparseable" for i in range(2, len(bad) + 2)}


def test_merged_partitions_take_the_place_of_their_batches():
    ids = ["q-0", "q-1", "q-0_2", "q-3", "p-1", "0f3a", "q-0_8", "q-9", "q-10_20", "p-0_0"]
    assert sorted(covered(ids)) == ["q-0", "q-0_2", "q-1", "q-3"]


@pytest.mark.parametrize("stop", ["never", "rename", "remove"])
def test_merging_loses_and_doubles_nothing(spark, workdir, monkeypatch, stop):
    store, schema = Warehouse(spark, workdir), "n long, load_id string"
    table = store.path("numbers")
    merger = BatchMerger(spark, [table], store.path("_merging"), most=3)

    def write(number):
        rows = spark.range(number * 10, number * 10 + 10).select(F.col("id").alias("n"), F.lit(f"q-{number}").alias("load_id"))
        store._overwrite_partition(rows, table)

    def rows():
        return sorted(r.n for r in store.read_loads(table, schema).collect())

    for number in range(11):
        if number == 3 and stop != "never":
            with monkeypatch.context() as m:
                m.setattr(Folders, stop, lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
                with pytest.raises(KeyboardInterrupt):
                    merger.before_batch("q", number)
            assert rows() == list(range(30))
            merger = BatchMerger(spark, [table], store.path("_merging"), most=3)  # started again
        merger.before_batch("q", number)
        write(number)
        write(number)  # repeated after a stop
        assert rows() == list(range(10 * number + 10))
    visible = set(store.folders.load_ids(table)) - set(covered(store.folders.load_ids(table)))
    assert visible == {"q-0_8", "q-9", "q-10"}


@pytest.mark.parametrize(("max_files", "batches"), [(None, 1), (2, 3)])
def test_small_files_share_a_micro_batch(spark, workdir, max_files, batches):
    """Patients 0 to 4 arrive one file each, with patient "again" in all of them."""
    for i in range(5):
        rows = [(json.dumps({"resourceType": "Patient", "id": x, "record_seq": 2 * i + j}),) for j, x in enumerate([str(i), "again"])]
        parsed = spark.createDataFrame(rows, "text string").select(F.from_json("text", PATIENTS.landing_schema).alias("r")).select("r.*")
        parsed.coalesce(1).write.mode("append").parquet(f"{workdir}/landed")
    store = Warehouse(spark, f"{workdir}/store")
    got = streaming.stream_resources(spark, {"patients": f"{workdir}/landed"}, store, f"{workdir}/checkpoint", max_files)
    assert {r.record_id: r.record_seq for r in got.collect()} == {"again": 1} | {str(i): 2 * i for i in range(5)}
    assert store.runs().count() == batches


def test_column_profile(spark):
    rows = [("a", 0.0, 1), ("A", -0.0, 1), ("  ", None, 2), ("", 1.5, None), (None, 1.5, None), ("a", 2.0, 3)]
    table = spark.createDataFrame(rows, "text string, number double, whole int")
    want = [("text", 1, 6, 1, 2, 4), ("number", 2, 6, 1, 0, 3), ("whole", 3, 6, 2, 0, 3)]
    assert sorted(map(tuple, column_profile(table).collect()), key=lambda r: r[1]) == want
    assert sorted(map(tuple, column_profile(table.limit(0)).collect()), key=lambda r: r[1]) == [(n, i, 0, 0, 0, 0) for n, i, *_ in want]


def test_sql_finds_all_tables_before_any_load(spark, workdir):
    store = Warehouse(spark, f"{workdir}/store")
    store.register_views()
    for name in ("patients", "observations", "medications", "encounters", "pipeline_runs"):
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == 0
        spark.catalog.dropTempView(name)


def test_broken_searches_are_taken_up_where_they_stopped(spark):
    base = data_dir("odd")
    first, good = {}, {}
    for r in sorted(pq.read_table(f"{base}/server_responses.parquet").to_pylist(), key=lambda r: r["response_seq"]):
        try:
            body = json.loads(r["body"]) if r["http_status"] == 200 and r["body"] is not None else None
        except ValueError:
            body = None
        body = body if isinstance(body, dict) else None
        first.setdefault(r["url"], body)
        if body is not None:
            good.setdefault(r["url"], body)

    def follow(url, pages, seen):
        read = []
        while url is not None and url not in seen:
            if pages.get(url) is None:
                return read, url
            seen.add(url)
            read.append(pages[url])
            url = next((x.get("url") for x in read[-1].get("link") or [] if x.get("relation") == "next"), None)
        return read, None

    want = {}
    for s in pq.read_table(f"{base}/server_searches.parquet").to_pylist():
        seen = set()
        _, broken = follow(s["url"], first, seen)
        pages, again = follow(broken, good, seen)
        found = sum(isinstance(e, dict) and isinstance(e.get("resource"), dict) for p in pages for e in p.get("entry") or [])
        want[s["search_seq"]] = (broken, len(pages), found, again is None)
    got = jobs.resume_server_load(spark, base).collect()
    assert {r.search_seq: (r.broken_url, r.pages_added, r.resources_found, r.finished) for r in got} == want
    assert all(0 <= r.rows_stored <= r.resources_found for r in got) and any(r.rows_stored for r in got)


def test_a_live_server_is_asked_only_for_what_is_new(spark, workdir):
    server = "https://fhir.test/r4"
    page = lambda ids, kind="Patient", following=None: (200, json.dumps({
        "entry": [{"resource": {"resourceType": kind, "id": i}} for i in ids], "link": [{"relation": "next", "url": following}] if following else []}))
    since = "_lastUpdated=ge2027-01-01T00:00:00"
    pages = {f"{server}/Patient?_count=20": page(["1", "2"], following=f"{server}/p2"), f"{server}/p2": (503, None),
             f"{server}/Encounter?_count=20": page(["e1"], "Encounter")}
    log = f"{workdir}/asked"

    def source(answers, name):
        def transport(url, timeout):
            with open(log, "a", encoding="utf-8") as f:
                f.write(url + "\n")
            return next((a for u, a in answers.items() if url.replace("Z&", "&").replace("+00:00&", "&") == u), (404, None))

        spark.dataSource.register(with_transport(transport, name))
        return name

    def asked():
        with open(log, encoding="utf-8") as f:
            urls = f.read().split()
        os.truncate(log, 0)
        return urls

    store = Warehouse(spark, f"{workdir}/store")
    runs = update_from_server(store, server, ["Patient", "Encounter"], T1, source(pages, "fhir_first"), attempts=2).collect()
    assert len(runs) == 8 and {r.status for r in runs if r.resource == "patients"} == {"partial: 1 bad pages"}
    assert sorted(asked()) == sorted([*pages, f"{server}/p2"])
    later = {f"{server}/p2": page(["2", "3"]), f"{server}/Encounter?{since}&_count=20": page(["e2"], "Encounter")}
    runs = update_from_server(store, server, ["Patient", "Encounter"], T2, source(later, "fhir_second")).collect()
    assert len(runs) == 4 and {r.status for r in runs} == {"success"}
    urls = asked()
    assert len(urls) == 2 and urls.count(f"{server}/p2") == 1 and any("Encounter?_lastUpdated=ge2027-01-01" in u for u in urls)
    assert sorted(r.patient_id for r in store.read("patients").collect()) == ["1", "2", "3"]
    assert sorted(r.encounter_id for r in store.read("encounters").collect()) == ["e1", "e2"]
