"""Sketch queries stay within their stated error bounds of the exact answers."""

import math
import os

import duckdb
import pytest

from marquee.plans import trends
from marquee.plans.catalog import MOVIE_DATE_SQL
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def con(data_dir):
    c = duckdb.connect()
    c.sql(f"CREATE VIEW trending_raw AS SELECT * FROM read_parquet('{data_dir}/trending_raw.parquet')")
    return c


def test_frequent_movies_bounds(spark, data_dir):
    c = con(data_dir)
    n = c.sql("SELECT count(*) FROM trending_raw").fetchall()[0][0]
    exact = dict(c.sql("SELECT id, count(*) FROM trending_raw GROUP BY id").fetchall())
    got = {r.id: r.records for r in trends.approx_frequent_movies(spark, data_dir).collect()}
    for i, cnt in exact.items():
        if cnt >= 0.02 * n:
            assert i in got
        if cnt < 0.01 * n:
            assert i not in got
    for i, est in got.items():
        assert exact[i] <= est <= exact[i] + 0.01 * n


def test_distinct_per_week(spark, data_dir):
    exact = dict(
        con(data_dir)
        .sql(f"SELECT {MOVIE_DATE_SQL} d, count(DISTINCT id) FROM trending_raw WHERE {MOVIE_DATE_SQL} IS NOT NULL GROUP BY d")
        .fetchall()
    )
    got = {r.extract_date: r.distinct_movies for r in trends.approx_distinct_movies_per_week(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_popularity_quantiles(spark, data_dir):
    rows = (
        con(data_dir)
        .sql(
            f"SELECT {MOVIE_DATE_SQL} d, list(popularity ORDER BY popularity) FROM trending_raw "
            f"WHERE {MOVIE_DATE_SQL} IS NOT NULL AND popularity IS NOT NULL AND NOT isnan(popularity) GROUP BY d"
        )
        .fetchall()
    )
    exact = dict(rows)
    got = {r.extract_date: r for r in trends.approx_popularity_quantiles(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for d, vals in exact.items():
        n = len(vals)
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vals[lo - 1] <= v <= vals[hi - 1]
