"""Recommendations for new titles from a stream, against the same work on all files at once."""

from marquee.config import scratch_dir
from marquee.operators.relational import row_differences
from marquee.operators.similarity import pair_scores
from marquee.functions.dates import snapshot_date
from marquee.plans.catalog import build_catalog_frames
from marquee.plans.recommend import counts_frame, fit_vectors, rank_candidates, unit_vectors
from marquee.sources.tables import load_table
from marquee.streaming.recommend_stream import current_recommendations, new_movie_stream


def test_late_files_do_not_replace_newer_records(spark, sf001):
    catalog, raw, genres = [load_table(spark, sf001, t) for t in ("movie_catalog", "trending_raw", "genre_raw")]
    root = scratch_dir(spark, "new-titles")
    run = lambda: new_movie_stream(spark, catalog, f"{root}/in", genres, f"{root}/out", f"{root}/progress").awaitTermination()
    # The second half of the year arrives first.
    late = snapshot_date("file_path") < "2024-07-01"
    raw.where(~late).coalesce(1).write.parquet(f"{root}/in")
    run()
    raw.where(late | snapshot_date("file_path").isNull()).coalesce(1).write.mode("append").parquet(f"{root}/in")
    run()
    newest, _ = build_catalog_frames(raw, genres)
    model, weights = fit_vectors(catalog)
    new = unit_vectors(model.transform(counts_frame(newest.join(catalog, "id", "left_anti"))))
    want = rank_candidates(pair_scores(new, others=unit_vectors(weights), mode="topk", k=3), 3, "all")
    assert not want.isEmpty() and row_differences(want, current_recommendations(spark, f"{root}/out")).isEmpty()


def test_only_new_texts_are_scored_again(spark):
    words = ["river bank", "river boat", "desert road", "bank robbery"]
    catalog = spark.createDataFrame([(i, w, "", "") for i, w in enumerate(words)], "id long, title string, overview string, genre_names string")
    genres = spark.createDataFrame([], "file_path string, id long, name string")
    root = scratch_dir(spark, "repeated-titles")
    fields = "file_path string, id long, title string, overview string, genre_ids array<long>, popularity double, release_date string, vote_count long"

    def arrive(date, titles, catalog=catalog):
        rows = [(f"raw/trending_movies_{date}.json", i, t, None, [], float(date), None, 1) for i, t in titles.items()]
        spark.createDataFrame(rows, fields).coalesce(1).write.mode("append").parquet(f"{root}/in")
        new_movie_stream(spark, catalog, f"{root}/in", genres, f"{root}/out", f"{root}/progress").awaitTermination()
        log = spark.read.parquet(f"{root}/out")
        last = log.where(log.batch == log.agg({"batch": "max"}).first()[0])
        return {r.id for r in last.collect()}, {tuple(r)[:2] for r in current_recommendations(spark, f"{root}/out").collect()}

    assert arrive("20240105", {10: "river", 11: "road", 12: "unheard"}) == ({10, 11, 12}, {(10, 0), (10, 1), (11, 2)})
    assert arrive("20240112", {10: "river", 11: "robbery", 12: "unheard"}) == ({11}, {(10, 0), (10, 1), (11, 3)})
    # Back to the first text: what counts is the text scored last.
    assert arrive("20240119", {10: "river", 11: "road"}) == ({11}, {(10, 0), (10, 1), (11, 2)})
    assert arrive("20240126", {10: "river"}, catalog.where("id != 1")) == ({10}, {(10, 0), (11, 2)})
