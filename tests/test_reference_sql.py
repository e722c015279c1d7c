"""Each job with reference SQL returns what DuckDB computes from the same tables."""

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
import pytest

from lumenvec.plans import jobs

SQL_DIR = os.path.join(os.path.dirname(jobs.__file__), "sql")
NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
TABLES = ["comments", "ratings", "instructors", "courses", "course_instructors", "comment_embeddings",
          "rating_embeddings", "instructor_embeddings", "course_embeddings", "comment_vector_log", "search_requests",
          "comment_vector_changes", "instructors_before", "courses_before", "course_instructors_before"]


def _canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (float, np.floating, Decimal)):
        return None if math.isnan(v) else float(f"{float(v):.9g}")
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in list(v))
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    return v


def _rows(df):
    return Counter(tuple(_canon(x) for x in rec) for rec in df.itertuples(index=False, name=None))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        want = con.execute(fh.read()).fetchdf()
    got = getattr(jobs, name)(spark, tables_dir).toPandas()
    assert sorted(got.columns) == sorted(want.columns)
    assert _rows(got[list(want.columns)]) == _rows(want)
