"""Single-operator cases on small hand-made rows."""

import math

from pyspark.sql import functions as F

from marquee.functions.dates import GENRES_PREFIX, MOVIES_PREFIX, parse_date, snapshot_date
from marquee.functions.text import content_text, normalize_text
from marquee.operators.relational import drop_missing, filter_above, top_k_per_key
from marquee.operators.text_features import fit_idf, term_bucket, term_counts, tokenize


def test_parse_date(spark):
    df = spark.createDataFrame([(s,) for s in ["", "2024-02-30", "2024-7-4", "2024-07-04", " 2024-07-04", None]], "s string")
    got = [r.d for r in df.select(parse_date("s").alias("d")).collect()]
    assert [None if d is None else d.isoformat() for d in got] == [None, None, None, "2024-07-04", None, None]


def test_snapshot_date_paths(spark):
    paths = [
        ("s3a://lake-7/raw/trending_movies_20240105.json", "2024-01-05"),
        ("s3a://lake-7/raw/trending_movies_20240412.json/part-00001-ce816176-c000.json", "2024-04-12"),
        ("s3a://lake-7/raw/trending_movies_latest.json", None),
        ("s3a://lake-7/raw/trending_movies_20240230.json", None),
        ("/x/trending_movies_20240101.json/trending_movies_20240202.json", "2024-02-02"),
        ("/x/trending_movies_20240101.json/a/b.json", None),
    ]
    df = spark.createDataFrame(paths, "p string, want string")
    for r in df.select("want", snapshot_date("p", MOVIES_PREFIX).alias("d")).collect():
        assert (None if r.d is None else r.d.isoformat()) == r.want
    g = spark.createDataFrame([("gs://b1/raw/movie_genres_20240802.json",)], "p string")
    assert g.select(snapshot_date("p", GENRES_PREFIX)).first()[0].isoformat() == "2024-08-02"


def test_normalize_text(spark):
    df = spark.createDataFrame([("Café x-y it's a_b",)], "t string")
    assert df.select(normalize_text("t")).first()[0] == "caf xy its a_b"
    nulls = spark.createDataFrame([(None, None, None)], "title string, overview string, genre_names string")
    assert nulls.select(content_text()).first()[0] == ""


def test_tokenize_edges(spark):
    df = spark.createDataFrame([(s,) for s in ["a  b", " a", "a  ", "", "  "]], "content string")
    got = [r.w for r in tokenize(df, "content", "w").collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""], []]


def test_hash_buckets(spark):
    df = spark.createDataFrame([(s,) for s in ["", "a", "ab", "abc", "abcd", "space"]], "term string")
    got = [r.bucket for r in term_bucket(df, "term").collect()]
    assert got == [1372, 611, 1607, 1640, 1484, 196]


def test_idf_small_corpus(spark):
    docs = spark.createDataFrame([(1, ["x", "y", "y"]), (2, ["x"]), (3, ["x", "z"])], "id long, tokens array<string>")
    counts = term_counts(docs)
    idf = {r.bucket: r.idf for r in fit_idf(counts).collect()}
    bx, by, bz = (term_bucket(spark.createDataFrame([(t,)], "term string"), "term").first().bucket for t in "xyz")
    assert idf[bx] == 0.0
    assert math.isclose(idf[by], math.log(2)) and math.isclose(idf[bz], math.log(2))
    assert len(idf) == 2048 and math.isclose(idf[0], math.log(4))


def test_top_k_ties(spark):
    rows = [(1, v) for v in [0.9, 0.8, 0.7, 0.7, 0.6, 0.0, float("nan"), None]]
    df = spark.createDataFrame(rows, "k long, s double").withColumn("o", F.monotonically_increasing_id())
    kept = filter_above(drop_missing(df, ["s"]), "s")
    assert top_k_per_key(kept, "k", "s", 3, "all").count() == 4
    assert top_k_per_key(kept, "k", "s", 3, "first", tie_break="o").count() == 3


def test_top_k_keeps_all_ties_with_a_tie_break(spark):
    df = spark.createDataFrame([(1, 0.5, o) for o in range(5)], "k long, s double, o long")
    assert top_k_per_key(df, "k", "s", 3, "all", tie_break="o").count() == 5
