"""The end-to-end fixture: two snapshots with superseded, duplicate, renamed,
empty and unknown values (all rows made up for the test)."""

import pytest
from pyspark.sql import Row

from marquee.plans.catalog import build_catalog_frames
from marquee.plans.recommend import recommend_similar_frames

ROOT = "gs://bucket-42/raw"
MOVIE_SCHEMA = (
    "file_path string, adult boolean, backdrop_path string, id bigint, title string, "
    "original_language string, original_title string, overview string, poster_path string, "
    "media_type string, genre_ids array<bigint>, popularity double, release_date string, "
    "video boolean, vote_average double, vote_count bigint, extra string"
)


def movie(day, id_, title, overview, genres, release, pop):
    return (f"{ROOT}/trending_movies_{day}.json", False, "/b.jpg", id_, title, "en", title, overview,
            "/p.jpg", "movie", genres, pop, release, False, 5.0, 10, "kept")


@pytest.fixture(scope="module")
def frames(spark):
    movies = [
        movie("20240801", 1, "Star Quest", "Space pirates hunt treasure.", [28, 878], "2024-07-04", 90.0),
        movie("20240801", 2, "Star Quest II", "The space pirates return!", [28, 878], "2024-07-18", 80.0),
        movie("20240801", 3, "Paris Hearts", "A quiet love story.", [10749], "", 70.0),
        movie("20240801", 4, "Ocean Gold", "Pirates hunt ocean treasure.", [28], "2023-12-01", 60.0),
        movie("20240801", 4, "Ocean Gold", "Pirates hunt ocean treasure.", [28], "2023-12-01", 60.0),
        movie("20240808", 1, "Star Quest", "Space pirates hunt treasure.", [28, 878], "2024-07-04", 95.0),
        movie("20240808", 5, "Rome Hearts", "A love story - in Rome.", [10749, 18], "2024-02-14", 50.0),
        movie("20240808", 6, "千", "", None, None, 40.0),
        movie("20240808", 7, "Lone Robot", None, [878, 9999], "2024-02-30", 30.0),
    ]
    names = {18: "Drama", 28: "Action", 878: "Sci-Fi", 10749: "Romance"}
    genres = [(f"{ROOT}/movie_genres_20240801.json", i, n) for i, n in names.items()]
    genres += [(f"{ROOT}/movie_genres_20240808.json", i, "Science Fiction" if i == 878 else n) for i, n in names.items()]
    raw = spark.createDataFrame(movies, MOVIE_SCHEMA)
    g = spark.createDataFrame(genres, "file_path string, id bigint, name string")
    return build_catalog_frames(raw, g)


def test_catalog(frames):
    catalog, dimension = frames
    got = {r.id: r for r in catalog.collect()}
    want = {
        1: ("2024-08-08", "2024-07-04", 95.0, "Action, Science Fiction"),
        2: ("2024-08-01", "2024-07-18", 80.0, "Action, Science Fiction"),
        3: ("2024-08-01", None, 70.0, "Romance"),
        4: ("2024-08-01", "2023-12-01", 60.0, "Action"),
        5: ("2024-08-08", "2024-02-14", 50.0, "Romance, Drama"),
        6: ("2024-08-08", None, 40.0, ""),
        7: ("2024-08-08", None, 30.0, "Science Fiction"),
    }
    assert set(got) == set(want)
    for i, (ext, rel, pop, names) in want.items():
        r = got[i]
        assert r.extract_date.isoformat() == ext
        assert (r.release_date.isoformat() if r.release_date else None) == rel
        assert r.popularity == pop and r.genre_names == names
        assert r.extra == "kept"
    assert "poster_path" not in catalog.columns and "genre_ids" not in catalog.columns
    assert dimension.count() == 4


def test_recommendations_forward(frames):
    catalog, _ = frames
    got = {(r.id, r.recommended_id): r.similarity for r in recommend_similar_frames(catalog, direction="forward").collect()}
    want = {(1, 2): 0.629997, (1, 4): 0.314571, (1, 7): 0.168961, (2, 7): 0.149042, (2, 4): 0.092424, (3, 5): 0.353811}
    assert set(got) == set(want)
    for key, v in want.items():
        assert abs(got[key] - v) < 1e-6


def test_recommendations_both_k1(frames):
    catalog, _ = frames
    got = {(r.id, r.recommended_id) for r in recommend_similar_frames(catalog, k=1).collect()}
    assert got == {(1, 2), (2, 1), (3, 5), (4, 1), (5, 3), (7, 1)}


def test_drop_empty_tokens(frames):
    catalog, _ = frames
    got = {(r.id, r.recommended_id): r.similarity for r in recommend_similar_frames(catalog, direction="forward", drop_empty=True).collect()}
    assert abs(got[(3, 5)] - 0.378232) < 1e-6
