"""Order-free comparison of Spark results with reference rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

LANDING_TABLES = (
    "patient_resources", "observation_resources", "medication_request_resources",
    "encounter_resources", "search_pages", "export_lines", "etl_runs",
)


def data_dir(scale: str) -> str:
    """Folder of landing tables at a scale ('sf0.01', 'odd', ...), from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0null",)
        return ("1num", round(v, 9))
    if hasattr(v, "item"):
        v = v.item()
        return _norm(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return ("2ts", v.isoformat())
    return ("3val", str(v) if not isinstance(v, (int, bool)) else v)


def as_rows(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else ("0null",)
                  for x in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows)


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False):
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got[cols].astype(object).where(got.notna(), None).itertuples(index=False, name=None)]
        e = [tuple(_norm(x) for x in r) for r in expected[cols].astype(object).where(expected.notna(), None).itertuples(index=False, name=None)]
        assert g == e
    else:
        g = as_rows(got.astype(object).where(got.notna(), None), cols)
        e = as_rows(expected.astype(object).where(expected.notna(), None), cols)
        assert len(g) == len(e), (len(g), len(e))
        diff = [(a, b) for a, b in zip(g, e) if a != b][:5]
        assert not diff, diff
