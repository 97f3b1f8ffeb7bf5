"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file sits beside the code of the query it describes and reads the
landing tables as views named after them. Tests run it in DuckDB over the same
Parquet files and compare the result with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def read_sql(relative: str) -> str:
    """Text of a ``.sql`` file inside the package, e.g. ``operators/date_values.sql``."""
    return resources.files("carelake").joinpath(relative).read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """Reference SQL of each query that has one, by query name."""
    return {
        "flatten_patients": read_sql("operators/flatten_patients.sql"),
        "flatten_observations": read_sql("operators/flatten_observations.sql"),
        "flatten_medications": read_sql("operators/flatten_medications.sql"),
        "flatten_encounters": read_sql("operators/flatten_encounters.sql"),
        "safe_float_values": read_sql("operators/numeric_values.sql"),
        "clean_reference_values": read_sql("operators/reference_values.sql"),
        "abnormal_flag": read_sql("operators/abnormal_flags.sql"),
        "status_values": read_sql("operators/status_values.sql"),
        "dedup_first_wins": read_sql("operators/first_versions.sql"),
        "capped_scan": read_sql("sources/capped_scan.sql"),
        "run_history": read_sql("operators/run_history.sql"),
        "run_success_rate": read_sql("operators/run_success_rate.sql"),
    }
