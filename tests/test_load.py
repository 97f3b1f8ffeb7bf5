"""Store loads: first version wins, reloads add nothing keyed, failures stay isolated."""

import datetime as dt
import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.plans import etl
from carelake.plans.warehouse import Warehouse
from carelake.resources import PATIENTS, RESOURCES
from carelake.sources import bundles, ndjson
from compare import assert_same, data_dir

T1 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2027, 1, 2, 12, 30, 15, 999, tzinfo=dt.timezone.utc)


def _brute_force_store(spark, base, spec):
    cands = spec.candidates(etl.read_landing(spark, base, spec)).toPandas()
    keyed = cands[cands[spec.key].notna()].sort_values("record_seq").drop_duplicates(spec.key)
    return pd.concat([keyed, cands[cands[spec.key].isna()]]).drop(columns=["record_seq"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_version_wins_and_repeat_adds_only_null_ids(spark, workdir, scale):
    base = data_dir(scale)
    store = Warehouse(spark, os.path.join(workdir, "store"))
    first = {r["resource"]: r for r in etl.run_etl(store, etl.landing_sources(spark, base), T1).collect()}
    for spec in RESOURCES:
        want = _brute_force_store(spark, base, spec)
        want["loaded_at"] = pd.Timestamp("2027-01-01 00:00:00")
        assert_same(store.read(spec.name), want[spec.store_columns])
        assert first[spec.name]["records_loaded"] == len(want)
    second = {r["resource"]: r for r in etl.run_etl(store, etl.landing_sources(spark, base), T2).collect()}
    for spec in RESOURCES:
        cands = spec.candidates(etl.read_landing(spark, base, spec))
        nulls = cands.where(F.col(spec.key).isNull()).count()
        assert second[spec.name]["records_extracted"] == first[spec.name]["records_extracted"]
        assert second[spec.name]["records_loaded"] == nulls
        # stored keyed rows keep their first load time
        keyed = store.read(spec.name).where(F.col(spec.key).isNotNull())
        assert keyed.where(F.col("loaded_at") != F.lit(T1.replace(tzinfo=None))).count() == 0
    runs = store.runs().orderBy("run_id").collect()
    assert [r["run_id"] for r in runs] == list(range(1, 9))
    assert runs[-1]["run_at"] == dt.datetime(2027, 1, 2, 12, 30, 15)


def test_failing_type_is_logged_and_others_load(spark, workdir):
    base = data_dir("sf0.01")
    sources = dict(etl.landing_sources(spark, base))

    def broken():
        raise ValueError("landing table unreadable")

    sources["observations"] = broken
    store = Warehouse(spark, os.path.join(workdir, "store"))
    log = {r["resource"]: r for r in etl.run_etl(store, sources, T1).collect()}
    assert log["observations"]["status"] == "failed: landing table unreadable"
    assert (log["observations"]["records_extracted"], log["observations"]["records_loaded"]) == (0, 0)
    assert all(log[n]["status"] == "success" for n in ("patients", "medications", "encounters"))
    assert store.read("observations").count() == 0
    assert store.read("encounters").count() == log["encounters"]["records_loaded"] > 0


def test_empty_batch_loads_nothing(spark, workdir):
    base = data_dir("sf0.01")
    store = Warehouse(spark, os.path.join(workdir, "store"))
    empty = {s.name: (lambda s=s: etl.read_landing(spark, base, s).limit(0)) for s in RESOURCES}
    log = etl.run_etl(store, empty, T1).collect()
    assert [(r["records_extracted"], r["records_loaded"], r["status"]) for r in log] == [(0, 0, "success")] * 4


def test_landing_day_replay_sums_to_one_batch_load(spark, workdir):
    base = data_dir("sf0.01")
    store = Warehouse(spark, os.path.join(workdir, "store"))
    per_day = etl.load_by_landing_day(store, etl.landing_sources(spark, base), specs=[PATIENTS])
    total = per_day.agg(F.sum("records_loaded")).first()[0]
    assert total == len(_brute_force_store(spark, base, PATIENTS))
    assert store.read("patients").count() == total


def _patients(*ids):
    """Landed patients made up for the test."""
    return [(i, pid, "Patient", "female") for i, pid in enumerate(ids)]


def _landed_patients(spark, *ids):
    rows = spark.createDataFrame(_patients(*ids), "record_seq long, id string, resourceType string, gender string")
    empty = spark.createDataFrame([], PATIENTS.landing_schema)
    return {"patients": lambda: empty.unionByName(rows, allowMissingColumns=True)}


def _ids(store):
    return sorted(r[0] for r in store.read("patients").select("patient_id").collect())


def test_a_run_stopped_before_its_log_loses_no_rows_to_the_next(spark, workdir, monkeypatch):
    store = Warehouse(spark, os.path.join(workdir, "store"))
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "append_runs", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            etl.run_etl(store, _landed_patients(spark, "a", "b"), T1, specs=[PATIENTS])
    etl.run_etl(store, _landed_patients(spark, "b", "c"), T2, specs=[PATIENTS])
    assert _ids(store) == ["a", "b", "c"]


def test_streams_with_new_checkpoints_add_to_a_filled_store(spark, workdir):
    from carelake.streaming.ingest import stream_resources

    store = Warehouse(spark, os.path.join(workdir, "store"))
    etl.run_etl(store, _landed_patients(spark, "a"), T1, specs=[PATIENTS])
    for n, ids in enumerate((["a", "b"], ["b", "c"], ["d"])):
        _landed_patients(spark, *ids)["patients"]().write.parquet(f"{workdir}/landed{n}")
        stream_resources(spark, {"patients": f"{workdir}/landed{n}"}, store, f"{workdir}/checkpoint{n}")
    assert _ids(store) == ["a", "b", "c", "d"]


def test_odd_records_cost_no_others(spark, workdir):
    """Search pages and lines made up for the test: other types, a mistyped field, joined objects."""
    from carelake.plans.ingest import ingest_search_pages

    entries = [{"resource": {"resourceType": "Organization", "id": "o", "name": "Acme"}},
               {"resource": {"resourceType": "Location", "id": "l", "address": {"city": "X"}}}, 7, {"fullUrl": "u"},
               {"resource": {"resourceType": "Patient", "id": "p1", "name": "Acme", "gender": "male"}},
               {"resource": {"resourceType": "Patient", "id": 2, "gender": "female"}}]
    page = json.dumps({"resourceType": "Bundle", "entry": entries})
    pages = spark.createDataFrame(
        [(1, "s", "Patient", 0, 200, page), (2, "s", "Patient", 1, 200, page + page), (3, "s", "Patient", 2, 200, page + " x")],
        "page_seq long, search_id string, resource_type string, page_no int, http_status int, body string")
    assert [(r.page_seq, r.entry_pos, r.resource_type, r.resource_id) for r in bundles.bundle_scan(pages).collect()] == [
        (1, 0, "Organization", "o"), (1, 1, "Location", "l"), (1, 4, "Patient", "p1"), (1, 5, "Patient", "2")]
    store = Warehouse(spark, os.path.join(workdir, "store"))
    log = {r["resource"]: r for r in ingest_search_pages(store, pages, T1).collect()}
    assert (log["patients"]["records_loaded"], log["patients"]["status"]) == (2, "partial: 2 bad pages")
    assert {(r.patient_id, r.gender) for r in store.read("patients").collect()} == {("p1", "male"), ("2", "female")}
    lines = [json.dumps(e["resource"]) for e in entries if isinstance(e, dict) and "resource" in e]
    rows = spark.createDataFrame([("e", "f", i, x) for i, x in enumerate([*lines, lines[3] * 2, "  ", "[1]"])], "export_id string, file_name string, line_no long, line string")
    assert {r.line_no: r.reason for r in ndjson.quarantine(rows).collect()} == {
        0: "unsupported_type", 1: "unsupported_type", 4: "unparseable", 5: "empty", 6: "unparseable"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_searches_are_followed_to_their_end(spark, scale):
    from carelake.plans import jobs

    base = data_dir(scale)
    answer = {}
    for r in sorted(pq.read_table(f"{base}/server_responses.parquet").to_pylist(), key=lambda r: r["response_seq"]):
        answer.setdefault(r["url"], r)
    want = []
    for search in pq.read_table(f"{base}/server_searches.parquet").to_pylist():
        url, seen = search["url"], set()
        while url in answer and url not in seen and _py_page_status(answer[url]) is None:
            body = json.loads(answer[url]["body"])
            for i, e in enumerate(body.get("entry") or []):
                if isinstance(e.get("resource"), dict):
                    rid = e["resource"].get("id")
                    want.append((search["search_seq"], len(seen), i, answer[url]["response_seq"], e["resource"].get("resourceType"), None if rid is None else str(rid)))
            seen.add(url)
            url = next((x.get("url") for x in body.get("link") or [] if x.get("relation") == "next"), None)
    assert sorted(map(tuple, jobs.paged_search_scan(spark, base).collect()), key=str) == sorted(want, key=str)


def _py_page_status(row):
    if row["http_status"] != 200:
        return "http_error"
    try:
        body = json.loads(row["body"]) if row["body"] is not None else None
    except ValueError:
        return "unparseable"
    return None if isinstance(body, dict) else "unparseable"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bundle_scan_and_bad_pages_brute_force(spark, scale):
    base = data_dir(scale)
    pages = pq.read_table(f"{base}/search_pages.parquet").to_pylist()
    entries, bad = [], []
    for p in pages:
        reason = _py_page_status(p)
        if reason:
            bad.append((p["page_seq"], p["search_id"], p["page_no"], p["http_status"], reason))
            continue
        for i, e in enumerate(json.loads(p["body"]).get("entry") or []):
            r = e.get("resource") if isinstance(e, dict) else None
            if isinstance(r, dict):
                rid = r.get("id")
                entries.append((p["page_seq"], i, r.get("resourceType"), None if rid is None else str(rid)))
    sdf = spark.read.parquet(f"{base}/search_pages.parquet")
    assert_same(bundles.bundle_scan(sdf), pd.DataFrame(
        entries, columns=["page_seq", "entry_pos", "resource_type", "resource_id"]))
    assert_same(bundles.bad_pages(sdf), pd.DataFrame(
        bad, columns=["page_seq", "search_id", "page_no", "http_status", "reason"]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_and_accepted_lines_partition_the_input(spark, scale):
    base = data_dir(scale)
    lines = spark.read.parquet(f"{base}/export_lines.parquet")
    n = lines.count()
    assert ndjson.quarantine(lines).count() + ndjson.resource_type_scan(lines).count() == n


def test_json_text_is_parsed_once(spark):
    rows = spark.range(1).selectExpr("'{\"resourceType\":\"Patient\",\"id\":\"7\"}' || repeat(' ', cast(id AS int)) AS resource", "repeat('Patient', cast(id + 1 AS int)) AS resourceType")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert plan(rows.select(bundles.single_object(F.col("resource")).alias("one"))).count("from_json(") == 1
    typed = PATIENTS.of_type(bundles.typed(rows, PATIENTS, ()))
    assert [(r.id, r.resourceType) for r in typed.collect()] == [("7", "Patient")]
    assert not [line for line in plan(typed).splitlines() if "Filter" in line and "from_json(" in line]


def test_search_pages_are_read_and_parsed_once(spark, workdir, monkeypatch):
    from carelake.plans import ingest

    entries = [{"resource": {"resourceType": "Patient", "id": "1"}}, {"resource": {"resourceType": "Device", "id": "2"}}, {"search": {}}]
    bodies = [json.dumps({"entry": entries}), "{}", json.dumps({"entry": []}), "no page"]
    pages = spark.createDataFrame([(i, f"s{i}", "Patient", 0, 200, b) for i, b in enumerate(bodies)], "page_seq long, search_id string, resource_type string, page_no int, http_status int, body string")
    plans, staged = [], ingest._staged
    monkeypatch.setattr(ingest, "_staged", lambda store, df, name: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or staged(store, df, name))
    with ingest.staged_pages(Warehouse(spark, workdir), pages) as (found, bad):
        assert [(r.page_seq, r.entry_pos, r.resourceType, r.id) for r in found.collect()] == [(0, 0, "Patient", "1")]
        assert [(r.page_seq, r.reason) for r in bad.collect()] == [(3, "unparseable")]
    assert plans[0].count("LogicalRDD") == 1 and not [x for x in plans[0].splitlines() if "Filter" in x and "from_json(" in x]
