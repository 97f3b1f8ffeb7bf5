"""The paged search source follows next links per search, in parallel, and keeps rows before a failure."""

import json

from carelake.sources.fhir_server import first_url, with_transport


def _pages():
    # Made-up search pages for the test: two chains, the second ends in a server error.
    base = "https://fhir.test/r4"
    p1 = {"resourceType": "Bundle", "link": [{"relation": "next", "url": f"{base}/p/a2"}],
          "entry": [{"resource": {"resourceType": "Patient", "id": "1"}},
                    {"fullUrl": "x"},
                    {"resource": {"resourceType": "Patient", "id": 2}}]}
    p2 = {"resourceType": "Bundle", "link": [{"relation": "self", "url": f"{base}/p/a2"}],
          "entry": [{"resource": {"resourceType": "Patient", "id": "3", "gender": "female"}}]}
    q1 = {"resourceType": "Bundle", "link": [{"relation": "next", "url": f"{base}/p/b2"}],
          "entry": [{"resource": {"resourceType": "Observation", "id": "o1"}}]}
    return {
        first_url(base, "Patient", 2): (200, json.dumps(p1)),
        f"{base}/p/a2": (200, json.dumps(p2)),
        first_url(base, "Observation?code=GLU-01", 2): (200, json.dumps(q1)),
        f"{base}/p/b2": (503, '{"resourceType":"OperationOutcome"}'),
    }


def test_paged_search_follows_links_and_reports_failures(spark):
    pages = _pages()

    def transport(url, timeout):
        return pages.get(url, (404, None))

    spark.dataSource.register(with_transport(transport, "fhir_search_test"))
    df = (spark.read.format("fhir_search_test")
          .option("base_url", "https://fhir.test/r4")
          .option("searches", "Patient\nObservation?code=GLU-01")
          .option("page_size", "2").load())
    rows = sorted(df.select("search_no", "page_no", "entry_pos", "http_status", "resource_type",
                            "resource_id", "error").collect())
    assert [tuple(r) for r in rows] == [
        (0, 0, 0, 200, "Patient", "1", None),
        (0, 0, 2, 200, "Patient", "2", None),
        (0, 1, 0, 200, "Patient", "3", None),
        (1, 0, 0, 200, "Observation", "o1", None),
        (1, 1, None, 503, None, None, "http_error"),
    ]
    assert df.rdd.getNumPartitions() == 2


def test_max_records_caps_each_search(spark):
    pages = _pages()
    spark.dataSource.register(with_transport(lambda u, t: pages.get(u, (404, None)), "fhir_search_cap"))
    df = (spark.read.format("fhir_search_cap").option("base_url", "https://fhir.test/r4")
          .option("searches", "Patient").option("page_size", "2").option("max_records", "2").load())
    assert [r["resource_id"] for r in df.orderBy("page_no", "entry_pos").collect()] == ["1", "2"]


def test_fetched_resources_load_into_a_store(spark, workdir):
    import datetime as dt

    from carelake.plans.ingest import ingest_fetched
    from carelake.plans.warehouse import Warehouse

    pages = _pages()
    spark.dataSource.register(with_transport(lambda u, t: pages.get(u, (None, None)), "fhir_search_load"))
    fetched = (spark.read.format("fhir_search_load").option("base_url", "https://fhir.test/r4")
               .option("searches", "Patient\nObservation?code=GLU-01\nEncounter?status=final,amended").option("page_size", "2").load())
    store = Warehouse(spark, workdir + "/store")
    log = {r["resource"]: (r["records_loaded"], r["status"]) for r in ingest_fetched(store, fetched, dt.datetime(2027, 1, 1)).collect()}
    assert log == {"patients": (3, "success"), "observations": (1, "partial: 1 bad pages"),
                   "medications": (0, "success"), "encounters": (0, "partial: 1 bad pages")}


def test_a_refused_connection_is_an_answer_without_status():
    from carelake.sources.fhir_server import http_get

    assert http_get("http://127.0.0.1:1/Patient", 1) == (None, None)
