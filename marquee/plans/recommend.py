"""Content-based recommendations: TF-IDF cosine over title, overview and genres.

The corpus is the most popular catalog movies (or the whole catalog).  Its
text is normalised, tokenised, stripped of stop words and hashed into 2,048
buckets; IDF is fitted on the corpus; vectors are L2-normalised once and
compared all-pairs in blocks (see :mod:`marquee.operators.similarity`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.config import cut_lineage
from marquee.functions.text import content_text
from marquee.operators.graph import connected_components
from marquee.operators.relational import top_k_per_key, top_n, top_n_per_group
from marquee.operators.similarity import (
    ROUNDING_MARGIN,
    indexed_neighbours,
    l2_normalized,
    near_pairs,
    pair_scores,
    rounded,
    score_against,
)
from marquee.operators.text_features import (
    NUM_FEATURES,
    TfidfModel,
    explode_vector,
    term_bucket,
    term_counts,
    tokens_frame,
    weigh_per_group,
)
from marquee.plans.catalog import at_run_dates, decode_genres_as_of, merge_into_catalog_frames, movie_versions
from marquee.sources.tables import load_table

CORPUS_SIZE = 2500
TEXT_COLUMNS = ("title", "overview", "genre_names")


def corpus_frame(catalog: DataFrame, n: int | None = CORPUS_SIZE, by: str = "popularity", key: str = "id") -> DataFrame:
    """The ``n`` most popular rows (NaN highest, nulls last, ties to smaller id).

    The top-n cut leaves one partition of at most ``n`` rows; it is spread
    over the cluster again so text processing runs in parallel.
    """
    if n is None:
        return catalog
    parallelism = catalog.sparkSession.sparkContext.defaultParallelism
    return top_n(catalog, by=by, n=n, tie_break=key).repartition(parallelism)


def content_frame(df: DataFrame, id_col: str = "id", text_cols: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """``(id, content)``: the normalised text the recommender compares."""
    return df.select(F.col(id_col).alias("id"), content_text(list(text_cols)).alias("content"))


def counts_frame(
    df: DataFrame,
    id_col: str = "id",
    text_cols: Sequence[str] = TEXT_COLUMNS,
    num_features: int = NUM_FEATURES,
    stop_words: Sequence[str] | None = None,
    drop_empty: bool = False,
) -> DataFrame:
    """``(id, indices, counts)``: hashed term counts per row."""
    tokens = tokens_frame(content_frame(df, id_col, text_cols), stop_words=stop_words, drop_empty=drop_empty)
    return term_counts(tokens.select("id", "tokens"), num_features=num_features).select("id", "indices", "counts")


def fit_vectors(
    corpus: DataFrame,
    scored: DataFrame | None = None,
    num_features: int = NUM_FEATURES,
    **text_options,
) -> tuple[TfidfModel, DataFrame]:
    """Fit IDF on ``corpus`` and return ``(model, (id, indices, counts, weights))``
    for ``scored`` (default: the corpus itself)."""
    # Fitting reads the counts twice and weighting once more: materialise them
    # once so the scan, top-n cut and text pipeline run a single time.
    corpus_counts = cut_lineage(counts_frame(corpus, num_features=num_features, **text_options))
    model = TfidfModel.fit(corpus_counts, num_features)
    target = corpus_counts if scored is None else counts_frame(scored, num_features=num_features, **text_options)
    return model, model.transform(target)


def unit_vectors(weights: DataFrame) -> DataFrame:
    """Normalised, non-zero vectors ``(id, indices, unit)``."""
    return l2_normalized(weights).select("id", "indices", "unit")


def rank_candidates(cands: DataFrame, k: int, ties: str) -> DataFrame:
    scored = cands.where(F.col("score") > 0).withColumn("similarity", rounded("score"))
    top = top_k_per_key(scored, "id", "similarity", k=k, ties=ties, tie_break="other_id")
    return top.select(
        "id",
        F.col("other_id").alias("recommended_id"),
        F.col("similarity").cast("float").alias("similarity"),
    )


def recommend_similar_frames(
    catalog: DataFrame,
    n: int | None = CORPUS_SIZE,
    k: int = 3,
    direction: str = "both",
    ties: str = "all",
    num_features: int = NUM_FEATURES,
    **text_options,
) -> DataFrame:
    """Top ``k`` most similar corpus movies per corpus movie.

    ``direction="forward"`` only offers higher ids; ``ties="all"`` keeps every
    neighbour tied at rank ``k``, ``ties="first"`` breaks ties by smaller id.
    A movie with no positive score gets no rows.
    """
    corpus = corpus_frame(catalog, n)
    _, weights = fit_vectors(corpus, num_features=num_features, **text_options)
    vec = unit_vectors(weights)
    cands = pair_scores(vec, num_features=num_features, mode="topk", k=k, direction=direction)
    return rank_candidates(cands, k, ties)


def recommend_as_of_frames(
    movies: DataFrame, genre_raw: DataFrame, n: int = CORPUS_SIZE, k: int = 3, run_dates: Sequence[str] | None = None
) -> DataFrame:
    """What each weekly run would have recommended, for every snapshot date at once.

    ``movies`` and ``genre_raw`` are raw records.  A run knows the records dated
    up to its own date; it compares the ``n`` most popular movies with weights
    fitted on them and offers higher ids only.  ``run_dates`` (``yyyyMMdd``) limits
    the runs, not what they know.  Returns ``run_date``, ``id``,
    ``recommended_id`` and ``similarity``.

    Only ids, dates and popularity are expanded to run dates.  Texts join the
    movies that were chosen, at most ``n`` a date.
    """
    versions = cut_lineage(movie_versions(movies))
    runs = versions.select(F.col("valid_from").alias("run_date")).distinct()
    if run_dates is not None:
        runs = runs.where(F.date_format("run_date", "yyyyMMdd").isin(list(run_dates)))
    narrow = at_run_dates(versions.select("id", "valid_from", "valid_to", "popularity"), runs, "valid_from", "valid_to")
    corpus = top_n_per_group(narrow, "run_date", [F.col("popularity").desc_nulls_last(), F.col("id").asc()], n)
    texts = corpus.select("run_date", "id", "valid_from").join(versions.select("id", "valid_from", "title", "overview", "genre_ids"), ["id", "valid_from"])
    named = decode_genres_as_of(texts, genre_raw, runs)

    content = named.select("run_date", "id", content_text(list(TEXT_COLUMNS)).alias("content"))
    counts = cut_lineage(term_counts(tokens_frame(content)).select("run_date", "id", "indices", "counts"))
    vectors = l2_normalized(weigh_per_group(counts, "run_date")).select("run_date", "id", "indices", "unit")
    found = pair_scores(vectors, k=k, direction="forward", within="run_date").where("score > 0")
    top = top_k_per_key(found.withColumn("similarity", rounded("score")), ["run_date", "id"], "similarity", k=k)
    return top.select("run_date", "id", F.col("other_id").alias("recommended_id"), F.col("similarity").cast("float").alias("similarity"))


def recommend_for_viewers_frames(catalog: DataFrame, viewings: DataFrame, n: int | None = CORPUS_SIZE, k: int = 3) -> DataFrame:
    """Per viewer, the ``k`` corpus movies most like the one last watched, without those already seen.

    ``viewings`` has ``user_id``, the movie's ``id``, ``ts`` and ``event_id``, which
    decides between viewings of the same time.  Ties at rank ``k`` are kept.

    A viewer of ``s`` movies can only be offered neighbours up to rank ``k + s``, so
    that is how far each one's list is read.
    """
    seen = viewings.select("user_id", "id").distinct()
    last = viewings.groupBy("user_id").agg(
        F.max(F.struct("ts", "event_id", "id"))["id"].alias("watched_id"), F.count_distinct("id").alias("seen")
    )
    _, weights = fit_vectors(corpus_frame(catalog, n))
    vectors = cut_lineage(unit_vectors(weights))
    watched = vectors.join(last.select(F.col("watched_id").alias("id")).distinct(), "id", "left_semi")
    # Just above the margin: all positive scores.
    near = pair_scores(watched, others=vectors, mode="threshold", threshold=ROUNDING_MARGIN * (1 + 1e-6))
    order = Window.partitionBy("watched_id").orderBy(F.col("similarity").desc())
    lists = near.where("score > 0").select(
        F.col("id").alias("watched_id"), F.col("other_id").alias("id"), rounded("score").alias("similarity")
    ).withColumn("place", F.rank().over(order))
    offered = last.join(lists, "watched_id").where(F.col("place") <= F.col("seen") + k)
    unseen = offered.join(seen, ["user_id", "id"], "left_anti")
    return top_k_per_key(unseen, "user_id", "similarity", k=k).select(
        "user_id", F.col("id").alias("recommended_id"), "watched_id", F.col("similarity").cast("float").alias("similarity")
    )


def compare_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every recommended pair of either side as ``added``, ``dropped`` or ``kept``.

    ``old_similarity`` and ``new_similarity`` are null where that side does not
    recommend the pair.
    """
    pair = ["id", "recommended_id"]
    old = old.select(*pair, F.col("similarity").alias("old_similarity"))
    new = new.select(*pair, F.col("similarity").alias("new_similarity"))
    change = (
        F.when(F.col("old_similarity").isNull(), "added").when(F.col("new_similarity").isNull(), "dropped").otherwise("kept")
    )
    return old.join(new, pair, "full").select(
        "id", F.col("recommended_id").alias("recommended_movie_id"), change.alias("change"), "old_similarity", "new_similarity"
    )


# ---------------------------------------------------------------- queries


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "movie_catalog")


def top_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender's candidate set with its popularity order."""
    corpus = corpus_frame(_catalog(spark, data_dir))
    # At most CORPUS_SIZE rows: a single ordered window is bounded.
    w = Window.orderBy(F.col("popularity").desc_nulls_last(), F.col("id").asc())
    return corpus.select("id", "popularity", F.row_number().over(w).cast("bigint").alias("position"))


def movie_content_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog movie's normalised content text."""
    return content_frame(_catalog(spark, data_dir))


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of each catalog movie after stop-word removal, with positions."""
    tokens = tokens_frame(content_frame(_catalog(spark, data_dir)))
    return tokens.select("id", F.posexplode("tokens").alias("position", "token"))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog movie, term counts in the 2,048 hash buckets."""
    counts = counts_frame(_catalog(spark, data_dir))
    return explode_vector(counts, "id", "counts", "count").select(
        "id", F.col("bucket").cast("int"), F.col("count").cast("bigint")
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF per bucket fitted on the popular corpus."""
    model = TfidfModel.fit(counts_frame(corpus_frame(_catalog(spark, data_dir))))
    return model.idf


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights per corpus movie and used bucket (not normalised)."""
    _, weights = fit_vectors(corpus_frame(_catalog(spark, data_dir)))
    return explode_vector(weights, "id", "weights", "weight").select(
        "id", F.col("bucket").cast("int"), "weight"
    )


def apply_idf_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog movie weighted with the IDF fitted on the popular corpus."""
    catalog = _catalog(spark, data_dir)
    _, weights = fit_vectors(corpus_frame(catalog), scored=catalog)
    return explode_vector(weights, "id", "weights", "weight").select(
        "id", F.col("bucket").cast("int"), "weight"
    )


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog terms with document frequency and total occurrences."""
    tokens = tokens_frame(content_frame(_catalog(spark, data_dir)))
    per_doc = tokens.select("id", F.explode("tokens").alias("term")).groupBy("id", "term").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_doc.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("n").cast("bigint").alias("occurrences")
    )


def bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hash bucket, how many distinct terms share it and in how many movies."""
    tokens = tokens_frame(content_frame(_catalog(spark, data_dir)))
    pairs = tokens.select("id", F.explode("tokens").alias("term")).distinct()
    terms = term_bucket(pairs.select("term").distinct(), "term")
    with_bucket = pairs.join(terms, "term")
    return with_bucket.groupBy("bucket").agg(
        F.countDistinct("term").alias("terms"), F.countDistinct("id").alias("doc_freq")
    ).select(F.col("bucket").cast("int"), "terms", "doc_freq")


def recommend_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most similar corpus movies for each of the 2,500 most popular."""
    return recommend_similar_frames(_catalog(spark, data_dir))


def recommend_similar_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`recommend_similar`, offering only higher ids."""
    return recommend_similar_frames(_catalog(spark, data_dir), direction="forward")


def recommend_similar_first_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly three neighbours where possible, ties to the smaller id."""
    return recommend_similar_frames(_catalog(spark, data_dir), ties="first")


def recommend_full_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most similar movies for every catalog movie, no popularity cap."""
    return recommend_similar_frames(_catalog(spark, data_dir), n=None)


def recommend_similar_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top three for every catalog movie: candidates from an index of
    heavy buckets, exact scores, three per id with ties to the smaller id."""
    _, weights = fit_vectors(_catalog(spark, data_dir))
    return rank_candidates(indexed_neighbours(unit_vectors(weights), k=3), 3, "first")


def similar_pairs_frames(vectors: DataFrame, idf: DataFrame, threshold: float) -> DataFrame:
    """Unordered pairs ``(id_a < id_b)`` whose rounded cosine is >= ``threshold``."""
    return (
        near_pairs(vectors, idf, threshold)
        .withColumn("similarity", rounded("score"))
        .where((F.col("score") > 0) & (F.col("similarity") >= threshold))
        .select(F.col("id").alias("id_a"), F.col("other_id").alias("id_b"), "similarity")
    )


def similar_pairs_above_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of catalog movies with nearly the same content (cosine >= 0.9)."""
    model, weights = fit_vectors(_catalog(spark, data_dir))
    return similar_pairs_frames(unit_vectors(weights), model.idf, threshold)


def duplicate_clusters_frames(catalog: DataFrame, threshold: float) -> DataFrame:
    """Components of two or more movies, linked where the cosine reaches ``threshold``.

    Movies with equal vectors are first reduced to the one with the smallest id,
    so a group of copies costs one link per copy, not one per pair.
    """
    model, weights = fit_vectors(catalog)
    vectors = cut_lineage(unit_vectors(weights))
    distinct = cut_lineage(vectors.groupBy("indices", "unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    pairs = similar_pairs_frames(distinct, model.idf, threshold).select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    repeated = distinct.where("copies > 1").withColumnRenamed("id", "src")
    copies = vectors.withColumnRenamed("id", "dst").join(repeated, ["indices", "unit"]).where("src != dst").select("src", "dst")
    comps = connected_components(pairs.unionByName(copies))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select("id", F.col("component").alias("cluster_id"), "cluster_size")


def content_duplicate_clusters(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Connected components of the near-duplicate graph (cosine >= 0.95)."""
    return duplicate_clusters_frames(_catalog(spark, data_dir), threshold)


def similarity_to_movie(spark: SparkSession, data_dir: str, target: int = 1990001) -> DataFrame:
    """Every catalog movie's similarity to one chosen movie."""
    _, weights = fit_vectors(_catalog(spark, data_dir))
    vec = l2_normalized(weights).select("id", "indices", "unit")
    tgt = vec.where(F.col("id") == F.lit(target)).limit(1)
    scores = score_against(vec, tgt)
    return (
        scores.where(F.col("score") > 0)
        .select("id", rounded("score").alias("similarity"))
    )


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What this year's snapshots change in the published recommendations."""
    catalog = _catalog(spark, data_dir)
    merged = merge_into_catalog_frames(
        catalog, load_table(spark, data_dir, "trending_raw"), load_table(spark, data_dir, "genre_raw")
    )
    old, new = (recommend_similar_frames(c, direction="forward") for c in (catalog, merged))
    return compare_recommendations(old, new)


def recommend_for_new_movies(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For movies first seen this year, the most similar merged-catalog movies."""
    catalog = _catalog(spark, data_dir)
    merged = merge_into_catalog_frames(
        catalog, load_table(spark, data_dir, "trending_raw"), load_table(spark, data_dir, "genre_raw")
    )
    _, weights = fit_vectors(merged)
    vec = unit_vectors(weights)
    new = vec.join(catalog.select("id"), "id", "left_anti")
    cands = pair_scores(new, others=vec, mode="topk", k=k)
    return rank_candidates(cands, k, "all")


# ------------------------------------------------- reference SQL (DuckDB)

TOP_POPULAR_MOVIES_SQL = """
SELECT id, popularity, position FROM (
  SELECT id, popularity, row_number() OVER (ORDER BY popularity DESC NULLS LAST, id) AS position
  FROM movie_catalog)
WHERE position <= 2500
"""

MOVIE_CONTENT_TEXT_SQL = r"""
SELECT id, lower(regexp_replace(concat_ws(' ', title, overview, genre_names),
                                '[^A-Za-z0-9_ \t\n\x0B\f\r]', '', 'g')) AS content
FROM movie_catalog
"""
