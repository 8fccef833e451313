"""Popularity forecasts: against a plain loop, and their error on held-out weeks."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from marquee.plans.forecast import forecast_frames, forecast_popularity, weekly_popularity
from marquee.sources.tables import load_table


def test_error_is_below_that_of_the_last_value(spark, sf001):
    tested = forecast_popularity(spark, sf001).where("popularity is not null")
    error = lambda c: F.avg(F.abs(F.log(F.col(c) / F.col("popularity"))))
    n, own, last = tested.agg(F.count("*"), error("forecast"), error("previous")).first()
    assert n > 300 and own < 0.95 * last


def test_equals_a_loop_over_each_movie(spark, sf001):
    weekly = {}
    for r in weekly_popularity(load_table(spark, sf001, "trending_raw")).collect():
        weekly.setdefault(r.id, []).append((r.extract_date, r.popularity))
    coming = max(d for rows in weekly.values() for d, _ in rows) + datetime.timedelta(7)
    want = {}
    for id, rows in weekly.items():
        rows = [*sorted(rows), (coming, None)]
        for i, (day, popularity) in enumerate(rows):
            past = [math.log(p) for _, p in rows[:i]]
            if past and day >= datetime.date(2024, 10, 1):
                usual, weeks = sum(past) / len(past), (day - rows[i - 1][0]).days / 7
                want[id, day] = (popularity, rows[i - 1][1], pytest.approx(math.exp(usual + 0.85**weeks * (past[-1] - usual))))
    got = {(r.id, r.extract_date): tuple(r)[2:] for r in forecast_popularity(spark, sf001).collect()}
    assert got == want


def test_odd_values(spark):
    """Unusable values count as absent; extreme ones give a finite forecast."""
    path = "s3a://b/trending_movies_202401%02d.json"
    values = [(1, 5, float("nan")), (1, 12, 1.7976931348623157e308), (1, 19, float("inf")), (2, 5, 0.0), (2, 12, None), (3, 5, -1.0), (3, 5, 4.9e-324), (None, 5, 1.0)]
    raw = spark.createDataFrame([(path % day, id, p) for id, day, p in values] + [("b/trending_movies_latest.json", 1, 7.0)], "file_path string, id long, popularity double")
    found = forecast_frames(weekly_popularity(raw), "2024-01-01").collect()
    assert sorted((r.id, str(r.extract_date), r.previous, r.forecast) for r in found) == [
        (1, "2024-01-19", 1.7976931348623157e308, 1.7976931348623157e308), (3, "2024-01-19", 4.9e-324, 4.9e-324)]
    assert forecast_frames(weekly_popularity(raw.limit(0)), "2024-01-01").isEmpty()
