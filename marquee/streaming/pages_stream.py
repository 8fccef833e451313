"""Turn arriving API responses into raw weekly snapshots.

Responses arrive as Parquet files in any order.  Unusable ones flow to a
quarantine folder (a file sink, exactly once).  Usable ones feed a streaming
``max(struct(fetched_at, body))`` per requested page, so a later response
replaces a page while a late-arriving older one never does.  Each
micro-batch upserts its changed pages into a log table; the snapshot rows
are the records of the current pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.plans.extract import SNAPSHOT_COLUMNS
from marquee.sources.api import MOVIE_ENDPOINT, PAGE_KEY, classify_responses, movie_records
from marquee.streaming import log_table


def pages_stream(
    spark: SparkSession,
    api_dir: str,
    table_root: str,
    quarantine_dir: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the page stream and its quarantine side output."""
    schema = spark.read.parquet(api_dir).schema
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(api_dir)
    classified = classify_responses(src)
    bad = classified.where(~F.col("usable")).select(
        "run_date", "endpoint", "page", "fetched_at", "status", "reason", "body"
    )
    quarantine = (
        bad.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    chosen = (
        classified.where(F.col("usable"))
        .groupBy(*PAGE_KEY)
        .agg(F.max(F.struct("fetched_at", "body")).alias("__c"))
        .select(*PAGE_KEY, "__c.fetched_at", "__c.body")
    )
    pages = (
        chosen.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: log_table.write_batch(df, table_root, bid))
        .option("checkpointLocation", f"{checkpoint}/pages")
        .trigger(availableNow=True)
        .start()
    )
    return pages, quarantine


def current_snapshot_rows(spark: SparkSession, table_root: str) -> DataFrame:
    """Raw movie snapshot rows of the pages chosen so far."""
    pages = log_table.current(spark, table_root, list(PAGE_KEY))
    return movie_records(pages.where(F.col("endpoint") == MOVIE_ENDPOINT)).select(*SNAPSHOT_COLUMNS)
