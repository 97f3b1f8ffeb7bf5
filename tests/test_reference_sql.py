"""Queries that have reference SQL agree with it in DuckDB over the same tables."""

import pytest

from carelake.plans import jobs
from carelake.sql import oracle_queries
from compare import assert_same, data_dir, duckdb_rows

JOBS = {
    "flatten_patients": jobs.flatten_patients,
    "flatten_observations": jobs.flatten_observations,
    "flatten_medications": jobs.flatten_medications,
    "flatten_encounters": jobs.flatten_encounters,
    "safe_float_values": jobs.numeric_values,
    "clean_reference_values": jobs.reference_values,
    "abnormal_flag": jobs.abnormal_flags,
    "status_values": jobs.coded_status_values,
    "dedup_first_wins": jobs.first_wins,
    "capped_scan": jobs.capped_scan,
    "run_history": jobs.run_history,
    "run_success_rate": jobs.run_success_rate,
}
ORDERED = {"run_history"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    expected = duckdb_rows(base, oracle_queries()[name])
    assert_same(JOBS[name](spark, base), expected, ordered=name in ORDERED)
