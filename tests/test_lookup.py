"""Decoding gives the same rows whichever way the dimension's size chooses."""

import os

from marquee.operators.lookup import contains_unknown, decode_ids
from marquee.plans.catalog import genre_dimension_frames
from marquee.sources.tables import load_table
from tests.conftest import data_root


def test_size_chooses_the_plan_not_the_rows(spark):
    folder = os.path.join(data_root(), "sf0.1")
    movies = load_table(spark, folder, "trending_raw").select("id", "genre_ids")
    genres = genre_dimension_frames(load_table(spark, folder, "genre_raw"))
    for operator, args in ((decode_ids, ("id", "name", "out")), (contains_unknown, ("id", "out"))):
        small = operator(movies, "genre_ids", genres, *args)
        large = operator(movies, "genre_ids", genres, *args, max_broadcast_keys=0)
        assert small.exceptAll(large).isEmpty() and large.exceptAll(small).isEmpty()
