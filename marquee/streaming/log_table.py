"""A keyed table kept as a log of per-batch upserts.

Batch ``n`` writes the rows whose key changed into ``<root>/batch=<n>``
(overwritten if the batch is replayed after a restart).  The current table
is, per key, the row of the highest batch.  :func:`compact` folds the log into
one row per key, so that readers need not do it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.relational import latest_per_key, row_differences

#: Property of a compacted table: the last batch it holds.
LAST_BATCH = "log.last_batch"


class CompactionDiffers(RuntimeError):
    """The compacted log is not what it should be."""


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={int(batch_id):012d}")


def current(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    log = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/batch=*")
    cols = [c for c in log.columns if c != "batch"]
    payload = [c for c in cols if c not in keys]
    best = F.max(F.struct(F.col("batch").alias("__b"), *[F.col(c) for c in payload])).alias("__r")
    return log.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__r.{c}").alias(c) for c in payload])


def _last_batch(spark: SparkSession, table: str) -> int | None:
    if not spark.catalog.tableExists(table):
        return None
    found = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return int(found[LAST_BATCH])


def compact(
    spark: SparkSession, root: str, table: str, keys: Sequence[str], order_by: Sequence[str], expected: DataFrame
) -> DataFrame:
    """Fold the log into one row per key and let ``table`` show it.

    Per key the row that is greatest by ``order_by`` stays, then that of the latest
    batch.  Only batches newer than the last compaction are read, besides its
    result.  ``table`` is a view of a finished folder.  It moves to the new one in a
    single step, after every row and column was compared with ``expected``; on any
    difference :class:`CompactionDiffers` is raised and ``table`` stays as it was.
    Without new batches nothing happens.  Run it while the stream is stopped.
    """
    log = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/batch=*")
    columns = [c for c in log.columns if c != "batch"]
    newest, done = log.agg(F.max("batch")).first()[0], _last_batch(spark, table)
    if done is not None:
        if newest is None or newest <= done:
            return spark.table(table)
        log = log.where(F.col("batch") > done).unionByName(spark.table(table).withColumn("batch", F.lit(done)))
    folder = f"{root.rstrip('/')}/compacted/{uuid.uuid4().hex}"
    latest_per_key(log, keys, [*order_by, "batch"]).select(columns).write.parquet(folder)
    compacted = spark.read.parquet(folder)
    differing = row_differences(expected.select(columns), compacted).select(*keys).distinct().count()
    if differing:
        raise CompactionDiffers(f"{differing} keys of {folder} differ; {table} is unchanged")
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.', 1)[0]}")
    last = -1 if newest is None else newest
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('{LAST_BATCH}' = '{last}') AS SELECT * FROM parquet.`{folder}`")
    return spark.table(table)
