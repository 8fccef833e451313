"""Exact deduplication as a stateful stream.

Documents are written once, with a row number that locates them, and then
streamed through a keyed state on disk.  The state never expires: per digest
of the normalised text it holds the smallest identifier seen, the locator of
that document and the number of documents.  Where a digest was hit more than
once, the full text of each document is compared with the kept one.

Two texts are equal when they are identical after every run of ASCII white
space is replaced by one space; a null text counts as empty.  Of equal texts
the row with the smallest identifier stays (null identifiers last, then the
earlier row), so of fully repeated rows exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.config import cut_lineage, scratch_dir
from marquee.streaming.log_table import current, write_batch

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Each of many small stores would otherwise reserve megabytes of disk for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _keyed_state(arrivals: str, root: str, docs: DataFrame) -> DataFrame:
    """Stream the documents in ``arrivals`` through the state; its final content."""
    session = docs.sparkSession.newSession()
    for key, value in STATE_CONF.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stream = session.readStream.schema("id bigint, row bigint, digest string").parquet(arrivals)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    state = stream.groupBy("digest").agg(first, F.count(F.lit(1)).alias("size"))
    (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/state")
        .trigger(availableNow=True)
        .foreachBatch(lambda changed, batch: write_batch(changed, f"{root}/log", batch))
        .start()
        .awaitTermination()
    )
    return current(docs.sparkSession, f"{root}/log", ["digest"]).select(
        "digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), "size"
    )


def exact_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its group of equal texts.

    Returns ``document`` (all input columns as a struct), ``keep_id``,
    ``group_size``, ``kept`` and ``digest``.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "exact-dedup")
    docs.select(
        docs[id].cast("bigint").alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.sha2(normalised(docs[text]), 256).alias("digest"),
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
    ).write.parquet(f"{root}/arrivals")
    stored = spark.read.parquet(f"{root}/arrivals")
    if stored.isEmpty():
        empty = "cast(null as bigint) keep_id", "0L group_size", "true kept"
        return stored.selectExpr("document", *empty, "digest")
    state = _keyed_state(f"{root}/arrivals", root, docs)
    placed = cut_lineage(stored.select("digest", "row").join(state, "digest"))

    # Full bytes only where a digest was hit again.
    body = normalised(F.col(f"document.`{text}`"))
    hits = placed.where("size > 1").select("digest", "row", "keep_row")
    hits = cut_lineage(stored.select("row", body.alias("body")).join(hits, "row"))
    kept_text = hits.where("row = keep_row").select("digest", F.col("body").alias("kept_body"))
    # Equal digests over different bytes: such a row stands for itself.
    alone = hits.join(kept_text, "digest").where("body != kept_body").select("row", F.lit(True).alias("alone"))

    joined = stored.drop("digest").join(placed, "row").join(alone, "row", "left")
    alone = F.coalesce("alone", F.lit(False))
    return joined.select(
        "document",
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("size")).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        "digest",
    )


def drop_exact_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of equal texts, with its columns unchanged."""
    return exact_groups(docs, id, text).where("kept").select("document.*")
