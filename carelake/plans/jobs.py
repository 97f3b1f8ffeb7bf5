"""Runnable jobs over a folder of landing tables.

Each function takes a Spark session and the folder that holds the landing
tables (``patient_resources.parquet``, ``observation_resources.parquet``,
``medication_request_resources.parquet``, ``encounter_resources.parquet``,
``search_pages.parquet``, ``export_lines.parquet``, ``etl_runs.parquet``) and
returns a DataFrame. Jobs that load write a new store in a fresh sub-folder of
the session's shared checkpoint folder; report jobs over a fresh load run on the
load's plan directly, so the optimizer prunes it to the columns they read.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import audits, patient_views, reports
from carelake.operators.corrections import missed_corrections as corrections_of
from carelake.operators.dedup import first_versions, new_rows
from carelake.operators.profile import column_profile
from carelake.plans import etl, ingest
from carelake.plans.export import export_reports
from carelake.plans.scratch import fresh_dir
from carelake.plans.warehouse import Warehouse
from carelake.resources import ENCOUNTERS, MEDICATIONS, OBSERVATIONS, PATIENTS, RESOURCES, ResourceSpec
from carelake.schemas import STORE_TABLES
from carelake.sources import bundles, ndjson, server_pages
from carelake.sources.landing import capped_scan as capped_landing_scan
from carelake.sources.landing import read_landing, read_table
from carelake.streaming import ingest as streaming

C = F.col
UTC = dt.timezone.utc

# Run clock of the jobs below: after every landing in the tables.
RUN_TS = dt.datetime(2027, 1, 1, tzinfo=UTC)
# A second, later clock for the repeated run.
SECOND_RUN_TS = dt.datetime(2027, 1, 2, tzinfo=UTC)
# Clocks of three loads into one store, which tell their rows apart.
SHARED_STORE_CLOCKS = {
    "export_lines": dt.datetime(2027, 1, 1, tzinfo=UTC),
    "search_pages": dt.datetime(2027, 1, 2, tzinfo=UTC),
    "resource_tables": dt.datetime(2027, 1, 3, tzinfo=UTC),
}
# Year the age bands are computed for.
AS_OF_YEAR = 2025
# Landings from this instant on form the "new batch" of the anti-join job.
NEW_BATCH_FROM = dt.datetime(2026, 7, 1, tzinfo=UTC)
# Per-type cap of a capped run (first rows in arrival order).
DEFAULT_MAX_RECORDS = 100


def _landed(spark: SparkSession, base_dir: str, spec: ResourceSpec) -> DataFrame:
    return read_landing(spark, base_dir, spec)


def _store(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, "store"))


def _union(frames):
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- flatten and clean ------------------------------------------------------------
def flatten_patients(spark, base_dir):
    return PATIENTS.flat(_landed(spark, base_dir, PATIENTS))


def flatten_observations(spark, base_dir):
    return OBSERVATIONS.flat(_landed(spark, base_dir, OBSERVATIONS))


def flatten_medications(spark, base_dir):
    return MEDICATIONS.flat(_landed(spark, base_dir, MEDICATIONS))


def flatten_encounters(spark, base_dir):
    return ENCOUNTERS.flat(_landed(spark, base_dir, ENCOUNTERS))


def normalize_patients(spark, base_dir):
    return PATIENTS.candidates(_landed(spark, base_dir, PATIENTS))


def normalize_observations(spark, base_dir):
    return OBSERVATIONS.candidates(_landed(spark, base_dir, OBSERVATIONS))


def normalize_medications(spark, base_dir):
    return MEDICATIONS.candidates(_landed(spark, base_dir, MEDICATIONS))


def normalize_encounters(spark, base_dir):
    return ENCOUNTERS.candidates(_landed(spark, base_dir, ENCOUNTERS))


# -- rule audits ----------------------------------------------------------------------
def _all_landed(spark, base_dir):
    return [_landed(spark, base_dir, s) for s in RESOURCES]


def date_values(spark, base_dir):
    return audits.date_values(*_all_landed(spark, base_dir))


def numeric_values(spark, base_dir):
    return audits.numeric_values(_landed(spark, base_dir, OBSERVATIONS), _landed(spark, base_dir, MEDICATIONS))


def reference_values(spark, base_dir):
    return audits.reference_values(
        *[_landed(spark, base_dir, s) for s in (OBSERVATIONS, MEDICATIONS, ENCOUNTERS)]
    )


def encoding_values(spark, base_dir):
    return audits.encoding_values(
        *[_landed(spark, base_dir, s) for s in (PATIENTS, OBSERVATIONS, MEDICATIONS)]
    )


def coded_status_values(spark, base_dir):
    return audits.status_values(
        *[s.of_type(_landed(spark, base_dir, s)) for s in (PATIENTS, MEDICATIONS, ENCOUNTERS)]
    )


def abnormal_flags(spark, base_dir):
    return audits.abnormal_flags(OBSERVATIONS.of_type(_landed(spark, base_dir, OBSERVATIONS)))


# -- loads --------------------------------------------------------------------------
def _ingest_one(spark, base_dir, spec):
    store = _store(spark)
    etl.require_success(etl.run_etl(store, etl.landing_sources(spark, base_dir), RUN_TS, specs=[spec]))
    return store.read(spec.name)


def ingest_patients(spark, base_dir):
    return _ingest_one(spark, base_dir, PATIENTS)


def ingest_observations(spark, base_dir):
    return _ingest_one(spark, base_dir, OBSERVATIONS)


def ingest_medications(spark, base_dir):
    return _ingest_one(spark, base_dir, MEDICATIONS)


def ingest_encounters(spark, base_dir):
    return _ingest_one(spark, base_dir, ENCOUNTERS)


def etl_run(spark, base_dir):
    """The whole load; prints the stored row counts and returns the run-log rows."""
    store = _store(spark)
    log = etl.run_etl(store, etl.landing_sources(spark, base_dir), RUN_TS)
    for row in store.record_counts().collect():
        print(f"{row['table_name']}: {row['record_count']} rows stored")
    return log


def capped_etl_run(spark, base_dir):
    store = _store(spark)
    return etl.run_etl(store, etl.landing_sources(spark, base_dir, DEFAULT_MAX_RECORDS), RUN_TS)


def record_counts(spark, base_dir):
    store = _store(spark)
    etl.require_success(etl.run_etl(store, etl.landing_sources(spark, base_dir), RUN_TS))
    return store.record_counts()


def repeat_load(spark, base_dir):
    store = _store(spark)
    etl.run_etl(store, etl.landing_sources(spark, base_dir), RUN_TS)
    second = etl.run_etl(store, etl.landing_sources(spark, base_dir), SECOND_RUN_TS)
    return second.select("resource", "records_extracted", "records_loaded")


def load_by_landing_day(spark, base_dir):
    store = _store(spark)
    return etl.load_by_landing_day(store, etl.landing_sources(spark, base_dir))


def append_run_log(spark, base_dir):
    """Seed a new store's run log with the existing log, then run a load that appends to it."""
    store = _store(spark)
    store.create_tables()
    existing = read_table(spark, base_dir, "etl_runs")
    existing.select(*store.runs().columns).write.mode("append").parquet(store.path("pipeline_runs"))
    return etl.run_etl(store, etl.landing_sources(spark, base_dir), RUN_TS)


def capped_scan(spark, base_dir):
    return capped_landing_scan(spark, base_dir, DEFAULT_MAX_RECORDS)


def first_wins(spark, base_dir):
    return _union(
        first_versions(s.candidates(_landed(spark, base_dir, s)), s.key).select(
            F.lit(s.name).alias("resource"), "record_id", "record_seq", "copies"
        )
        for s in RESOURCES
    )


def new_batch_rows(spark, base_dir):
    """Rows landed from ``NEW_BATCH_FROM`` on whose id is not among the earlier landings."""
    cutoff = F.lit(NEW_BATCH_FROM).cast("timestamp")
    parts = []
    for s in RESOURCES:
        cands = s.candidates(_landed(spark, base_dir, s), keep=("record_seq", "landed_at"))
        stored = cands.where(C("landed_at") < cutoff).select(s.key)
        batch = cands.where(C("landed_at") >= cutoff)
        parts.append(
            new_rows(batch, stored, s.key).select(
                F.lit(s.name).alias("resource"), "record_seq", C(s.key).alias("record_id")
            )
        )
    return _union(parts)


# -- search pages and export lines -------------------------------------------------
def _pages(spark, base_dir):
    return read_table(spark, base_dir, "search_pages")


def _written(df, name):
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "export_lines")


def bundle_scan(spark, base_dir):
    return bundles.bundle_scan(_pages(spark, base_dir))


def bad_pages(spark, base_dir):
    """Write the bad-page report and return it."""
    return _written(bundles.bad_pages(_pages(spark, base_dir)), "bad-pages")


def ingest_search_pages(spark, base_dir):
    log = ingest.ingest_search_pages(_store(spark), _pages(spark, base_dir), RUN_TS)
    return log.select("resource", "records_extracted", "records_loaded", "status")


def resource_type_scan(spark, base_dir):
    return ndjson.resource_type_scan(_lines(spark, base_dir))


def quarantine_lines(spark, base_dir):
    """Write the quarantine table and return it."""
    return _written(ndjson.quarantine(_lines(spark, base_dir)), "quarantine")


def ingest_export_lines(spark, base_dir):
    log = ingest.ingest_export_lines(_store(spark), _lines(spark, base_dir), RUN_TS)
    return log.select("resource", "records_extracted", "records_loaded")


# -- server searches -----------------------------------------------------------------
def paged_search_scan(spark, base_dir):
    """Every resource that the recorded searches find, page by page along their next links."""
    visits, _ = server_pages.follow_searches(
        read_table(spark, base_dir, "server_searches"), read_table(spark, base_dir, "server_responses"))
    return server_pages.found_resources(visits).select(
        "search_seq", "page_no", "entry_pos", "response_seq", C("resourceType").alias("resource_type"), C("id").alias("resource_id"))


def load_from_server(spark, base_dir):
    """Load what the recorded searches find into a new store."""
    log = ingest.ingest_searches(
        _store(spark), read_table(spark, base_dir, "server_searches"), read_table(spark, base_dir, "server_responses"), RUN_TS)
    return log.select("resource", "records_extracted", "records_loaded", "status")


def resume_server_load(spark, base_dir):
    """Load from the recorded searches, then take up those that broke off; one row per search."""
    store = _store(spark)
    searches, responses = read_table(spark, base_dir, "server_searches"), read_table(spark, base_dir, "server_responses")
    ingest.ingest_searches(store, searches, responses, RUN_TS)
    return ingest.resume_searches(store, searches, responses, SECOND_RUN_TS)


# -- streams -------------------------------------------------------------------------
def landing_paths(base_dir: str) -> dict[str, str]:
    """The landed files of each store table, as a pattern that also takes in files that arrive later."""
    return {s.name: f"{base_dir}/{s.landing_table}*.parquet" for s in RESOURCES}


def _stream(load, spark, source):
    root = fresh_dir(spark, "stream")
    return load(spark, source, Warehouse(spark, os.path.join(root, "store")), os.path.join(root, "checkpoint"))


def stream_resources(spark, base_dir):
    """Load the four resource tables as streams; every stored id with the landed row that supplied it."""
    return _stream(streaming.stream_resources, spark, landing_paths(base_dir))


def stream_search_pages(spark, base_dir):
    return _stream(streaming.stream_search_pages, spark, f"{base_dir}/search_pages*.parquet")


def stream_export_lines(spark, base_dir):
    return _stream(streaming.stream_export_lines, spark, f"{base_dir}/export_lines*.parquet")


def shared_store_load(spark, base_dir):
    """Load export lines, a stream of search pages and the landed tables into one store, one after another.

    Returns table_name, record_id and source, the load that stored the row, for every stored row.
    """
    root = fresh_dir(spark, "shared")
    store, clocks = Warehouse(spark, os.path.join(root, "store")), SHARED_STORE_CLOCKS
    etl.require_success(ingest.ingest_export_lines(store, _lines(spark, base_dir), clocks["export_lines"]))
    streaming.stream_search_pages(
        spark, f"{base_dir}/search_pages*.parquet", store, os.path.join(root, "checkpoint"), clock=lambda: clocks["search_pages"])
    etl.require_success(etl.run_etl(store, etl.landing_sources(spark, base_dir), clocks["resource_tables"]))
    source = F.coalesce(*[F.when(C("loaded_at") == F.lit(at).cast("timestamp"), F.lit(name)) for name, at in clocks.items()])
    return _union(
        store.read(s.name).select(F.lit(s.name).alias("table_name"), C(s.key).alias("record_id"), source.alias("source"))
        for s in RESOURCES)


# -- patient views and corrections ------------------------------------------------------
def latest_lab_results(spark, base_dir):
    """Each patient's latest result of every lab test, with the value before it."""
    return patient_views.latest_lab_results(_planned(spark, base_dir, OBSERVATIONS, (
        "observation_id", "patient_id", "display", "value", "unit", "is_abnormal", "effective_date")))


def patient_overview(spark, base_dir):
    """Each patient's numbers of stored records, patients missing from the store included."""
    return patient_views.patient_overview(
        _planned(spark, base_dir, PATIENTS, ("patient_id", "full_name")),
        _planned(spark, base_dir, OBSERVATIONS, ("patient_id", "is_abnormal")),
        _planned(spark, base_dir, MEDICATIONS, ("patient_id", "status")),
        _planned(spark, base_dir, ENCOUNTERS, ("patient_id", "start")))


def observations_per_encounter(spark, base_dir):
    """Observations taken during each stored encounter."""
    return patient_views.observations_per_encounter(
        _planned(spark, base_dir, ENCOUNTERS, ("encounter_id", "patient_id", "class", "start", "end")),
        _planned(spark, base_dir, OBSERVATIONS, ("patient_id", "effective_date", "is_abnormal")))


def missed_corrections(spark, base_dir):
    """Stored records whose latest landed version differs from the stored first one."""
    return _union(
        corrections_of(s.candidates(_landed(spark, base_dir, s)), s.key).select(F.lit(s.name).alias("resource"), "*")
        for s in RESOURCES)


def store_profile(spark, base_dir):
    """Missing, blank and distinct values of every column of the five stored tables, read by name as SQL does."""
    store = _store(spark)
    etl.require_success(etl.run_etl(store, etl.landing_sources(spark, base_dir), RUN_TS))
    store.register_views()
    return _union(column_profile(spark.table(name)).select(F.lit(name).alias("table_name"), "*") for name in STORE_TABLES)


# -- reports ---------------------------------------------------------------------------
def _planned(spark, base_dir, spec, columns=None):
    return etl.planned_store(_landed(spark, base_dir, spec), spec, RUN_TS, columns)


# Store columns each report reads.
LAB_COLUMNS = ("display", "unit", "value", "is_abnormal")
ABNORMAL_COLUMNS = (
    "observation_id", "patient_id", "display", "value", "unit", "reference_low",
    "reference_high", "effective_date", "is_abnormal",
)
MEDICATION_COLUMNS = ("medication_name", "status")
ENCOUNTER_COLUMNS = ("start", "class")


def patient_demographics(spark, base_dir):
    return reports.patient_demographics(_planned(spark, base_dir, PATIENTS, ("gender",)))


def age_distribution(spark, base_dir):
    return reports.age_distribution(_planned(spark, base_dir, PATIENTS, ("birth_date",)), AS_OF_YEAR)


def age_groups(spark, base_dir):
    return reports.with_age_group(
        _planned(spark, base_dir, PATIENTS, ("patient_id", "birth_date")), AS_OF_YEAR
    )


def lab_result_summary(spark, base_dir):
    return reports.lab_result_summary(_planned(spark, base_dir, OBSERVATIONS, LAB_COLUMNS), 20)


def top_lab_tests(spark, base_dir):
    return reports.lab_result_summary(_planned(spark, base_dir, OBSERVATIONS, LAB_COLUMNS), 10)


def abnormal_results(spark, base_dir):
    return reports.abnormal_results(_planned(spark, base_dir, OBSERVATIONS, ABNORMAL_COLUMNS))


def abnormal_count(spark, base_dir):
    return reports.abnormal_count(_planned(spark, base_dir, OBSERVATIONS, ("is_abnormal",)))


def medication_summary(spark, base_dir):
    return reports.medication_summary(_planned(spark, base_dir, MEDICATIONS, MEDICATION_COLUMNS), 20)


def top_medications(spark, base_dir):
    return reports.medication_summary(_planned(spark, base_dir, MEDICATIONS, MEDICATION_COLUMNS), 15)


def medication_status_breakdown(spark, base_dir):
    return reports.medication_status_breakdown(medication_summary(spark, base_dir))


def encounter_trends(spark, base_dir):
    return reports.encounter_trends(_planned(spark, base_dir, ENCOUNTERS, ENCOUNTER_COLUMNS), 12)


def encounter_class_breakdown(spark, base_dir):
    return reports.encounter_class_breakdown(encounter_trends(spark, base_dir))


def run_history(spark, base_dir):
    return reports.run_history(read_table(spark, base_dir, "etl_runs"), 20)


def run_success_rate(spark, base_dir):
    return reports.run_success_rate(run_history(spark, base_dir))


def dashboard_refresh(spark, base_dir):
    """Load, then recompute every dashboard figure from the store (see ``plans.dashboard``)."""
    from carelake.plans.dashboard import dashboard_figures

    store = _store(spark)
    store.create_tables()
    existing = read_table(spark, base_dir, "etl_runs")
    existing.select(*store.runs().columns).write.mode("append").parquet(store.path("pipeline_runs"))
    etl.require_success(etl.run_etl(store, etl.landing_sources(spark, base_dir), RUN_TS))
    return dashboard_figures(store, AS_OF_YEAR)


def export_csv_reports(spark, base_dir):
    store = _store(spark)
    etl.require_success(etl.run_etl(store, etl.landing_sources(spark, base_dir), RUN_TS))
    return export_reports(store, os.path.join(store.root, "reports"))
