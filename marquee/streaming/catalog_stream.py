"""Keep the catalog current while raw snapshot files arrive.

The catalog (read once) and the raw files (read as they arrive, in any order
and batches) form one stream.  A streaming ``max(struct(...))`` per movie id
keeps the winning row in Spark's state store: the newest snapshot, a raw row
beating a catalog row of the same date, then the catalog's raw tie-breaks.
A late file for an older date can therefore never replace a newer row.
Changed movies of each micro-batch get their genre names decoded and are
upserted into a log table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.labels import join_labels
from marquee.operators.lookup import decode_ids
from marquee.plans.catalog import RAW_TIE_BREAKS, _catalog_order, dated_movies, genre_dimension_frames
from marquee.streaming import log_table


def catalog_stream(
    spark: SparkSession,
    catalog_dir: str,
    raw_dir: str,
    genre_raw: DataFrame,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the upsert stream; it stops once every available file is applied.

    ``catalog_dir`` holds the published catalog as Parquet; ``raw_dir`` is the
    folder raw snapshot records (with ``file_path``) arrive in as Parquet.
    """
    cat_schema = spark.read.parquet(catalog_dir).schema
    raw_schema = spark.read.parquet(raw_dir).schema
    old = spark.readStream.schema(cat_schema).parquet(catalog_dir).withColumn("__src", F.lit(0))
    raw = (
        spark.readStream.schema(raw_schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(raw_dir)
    )
    raw = dated_movies(raw).withColumn("__src", F.lit(1))
    rows = old.unionByName(raw, allowMissingColumns=True)
    order = ["extract_date", "__src", *RAW_TIE_BREAKS]
    payload = [c for c in rows.columns if c not in order and c != "id"]
    best = (
        rows.groupBy("id")
        .agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("__b"))
        .select("id", "__b.*")
    )
    dimension = genre_dimension_frames(genre_raw).cache()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_ids(batch, "genre_ids", dimension, "id", "name", "__names")
        out = decoded.withColumn(
            "genre_names",
            F.when(F.col("__src") == 1, join_labels("__names")).otherwise(F.col("genre_names")),
        ).drop("__names", "__src", "genre_ids", "release_text")
        log_table.write_batch(_catalog_order(out), table_root, batch_id)

    return (
        best.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_catalog(spark: SparkSession, table_root: str) -> DataFrame:
    """The catalog as it stands after every applied batch."""
    return _catalog_order(log_table.current(spark, table_root, ["id"]))


def compact_catalog(spark: SparkSession, table_root: str, table: str, expected: DataFrame) -> DataFrame:
    """Fold the stream's log into ``table``, one row per movie, if it equals ``expected``.

    ``expected`` is the batch merge of the same catalog and snapshots.
    """
    return _catalog_order(log_table.compact(spark, table_root, table, ["id"], ["extract_date"], expected))
