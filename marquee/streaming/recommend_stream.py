"""Recommend similar movies for new titles as raw snapshot files arrive.

IDF is fitted once on the published catalog and its normalised vectors are
checkpointed.  A streaming ``max(struct(...))`` keeps the newest record of every
movie the catalog does not hold in Spark's state store, so a late file for an
older date never replaces newer recommendations.  Each micro-batch weights the
records that stand for its movies with the fitted IDF, scores them against the
catalog in blocks and upserts the top ``k`` (ties kept) into a log table.  A newer
record with the same text has the same neighbours, so it isn't scored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.text import content_text
from marquee.operators.similarity import l2_normalized, pair_scores
from marquee.plans.catalog import decode_genres, dated_movies, genre_dimension_frames, latest_movies
from marquee.plans.recommend import TEXT_COLUMNS, counts_frame, fit_vectors, rank_candidates
from marquee.config import cut_lineage
from marquee.sources.snapshots import _any_file
from marquee.streaming import log_table


def _scored_texts(spark: SparkSession, table_root: str, batch_id: int) -> DataFrame:
    """Per movie, the digest of the text that its recommendations before ``batch_id`` rest on."""
    batches, schema = f"{table_root.rstrip('/')}/batch=*", "id long, scored string"
    if not _any_file(spark, batches):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(schema).option("basePath", table_root).parquet(batches).where(F.col("batch") < batch_id)
    return log.groupBy("id").agg(F.max(F.struct("batch", "scored"))["scored"].alias("scored"))


def new_movie_stream(
    spark: SparkSession,
    catalog: DataFrame,
    raw_dir: str,
    genre_raw: DataFrame,
    table_root: str,
    checkpoint: str,
    k: int = 3,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    model, weights = fit_vectors(catalog)
    base = cut_lineage(l2_normalized(weights).select("id", "indices", "unit"))
    # Recommendations are also outdated once they come from another catalog.
    basis = base.agg(F.count("id"), F.bit_xor(F.xxhash64("id", "indices", "unit"))).first()
    digest = F.sha2(F.concat_ws(" ", F.lit(f"{k} {basis[0]} {basis[1]}"), content_text(list(TEXT_COLUMNS))), 256)
    known = catalog.select("id").distinct().cache()
    dimension = genre_dimension_frames(genre_raw).cache()
    schema = spark.read.parquet(raw_dir).schema
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(raw_dir)

    newest = latest_movies(dated_movies(raw.join(known, "id", "left_anti")))

    def recommend(batch: DataFrame, batch_id: int) -> None:
        texts = decode_genres(batch, dimension).select("id", *TEXT_COLUMNS, digest.alias("scored"))
        # Counting, scoring and the final list all read the movies with a new text.
        fresh = cut_lineage(texts.join(_scored_texts(spark, table_root, batch_id), ["id", "scored"], "left_anti"))
        vec = l2_normalized(model.transform(counts_frame(fresh))).select("id", "indices", "unit")
        cands = pair_scores(vec, others=base, mode="topk", k=k)
        # A movie without any similar one gets a row too: it replaces what an older record had.
        found = fresh.select("id", "scored").join(rank_candidates(cands, k, "all"), "id", "left")
        log_table.write_batch(found, table_root, batch_id)

    return (
        newest.writeStream.outputMode("update")
        .foreachBatch(recommend)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_recommendations(spark: SparkSession, table_root: str) -> DataFrame:
    """Recommendations of each new movie from the latest batch that scored it."""
    log = spark.read.option("basePath", table_root).parquet(f"{table_root.rstrip('/')}/batch=*")
    latest = log.groupBy("id").agg(F.max("batch").alias("batch"))
    found = log.join(latest, ["id", "batch"]).where("recommended_id is not null")
    return found.select("id", "recommended_id", "similarity")
