"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from newsrank import jobs
from newsrank.reference_sql import reference_sql

TABLES = ("articles", "article_feed", "queries", "judgments", "stopwords")


def normal(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normal(x)) for k, x in v.items()))
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(normal(v) for v in row) for row in rel.fetchall()]


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    cols, want = duck(folder, reference_sql()[name])
    got_df = getattr(jobs, name)(spark, folder)
    assert got_df.columns == cols
    got = [tuple(normal(v) for v in row) for row in got_df.collect()]
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    assert sorted(got, key=key) == sorted(want, key=key)
