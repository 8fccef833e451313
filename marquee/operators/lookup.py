"""Decoding id arrays against a dimension table.

A small dimension is collapsed into a one-row map and broadcast; its size is
counted first and a dimension above ``max_broadcast_keys`` is decoded with a
shuffle join instead, so nothing unbounded is ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (distinct keys) decoded through a broadcast map; map
# lookups scan keys linearly, so larger dimensions go through a join.
MAX_BROADCAST_KEYS = 10_000


def lookup_map(dim: DataFrame, key: str, value: str, out: str = "lookup") -> DataFrame:
    """Collapse a dimension (one row per key) into a one-row map column.

    Null keys are removed first; a key present twice raises, as a dimension
    must be unique per key.
    """
    return dim.where(F.col(key).isNotNull()).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value)))).alias(out)
    )


def decode_ids(
    df: DataFrame,
    ids_col: str,
    dim: DataFrame,
    key: str,
    value: str,
    out: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Replace each element of ``ids_col`` by its dimension value, in order.

    Repeats are kept; null elements, ids missing from the dimension and null
    values are skipped; a null array gives an empty one.  The row count never
    changes.
    """
    dim = dim.select(F.col(key).alias("__k"), F.col(value).alias("__v"))
    n_keys = dim.where(F.col("__k").isNotNull()).count()
    if n_keys <= max_broadcast_keys:
        # One bounded map value, computed once as a scalar subquery.
        m = lookup_map(dim, "__k", "__v", "__map").scalar()
        return (
            df.withColumn("__map", m)
            .withColumn(
                out,
                F.filter(
                    F.transform(
                        F.coalesce(F.col(ids_col), F.array().cast("array<bigint>")),
                        lambda x: F.when(x.isNotNull(), F.try_element_at(F.col("__map"), x)),
                    ),
                    lambda v: v.isNotNull(),
                ),
            )
            .drop("__map")
        )
    # Large dimension: each distinct array is decoded once, through a join.
    lists = df.select(F.col(ids_col).alias("__ids")).where(F.size(ids_col) > 0).distinct()
    decoded = (
        lists.select("__ids", F.posexplode("__ids").alias("__pos", "__k"))
        .join(dim, "__k")
        .where(F.col("__v").isNotNull())
        .groupBy("__ids")
        .agg(F.array_sort(F.collect_list(F.struct("__pos", "__v"))).alias("__named"))
    )
    names = F.transform("__named", lambda s: s["__v"])
    return (
        df.join(decoded, F.col(ids_col) == F.col("__ids"), "left")
        .withColumn(out, F.coalesce(names, F.array().cast("array<string>")))
        .drop("__ids", "__named")
    )


def contains_unknown(
    df: DataFrame,
    ids_col: str,
    dim: DataFrame,
    key: str,
    out: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Flag rows whose ``ids_col`` holds a null or an id absent from ``dim``."""
    keys = dim.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    if keys.count() <= max_broadcast_keys:
        known = keys.agg(F.collect_set("__k").alias("__known")).scalar()
        return (
            df.withColumn("__known", known)
            .withColumn(
                out,
                F.coalesce(
                    F.exists(
                        F.col(ids_col),
                        lambda x: x.isNull() | ~F.array_contains(F.col("__known"), x),
                    ),
                    F.lit(False),
                ),
            )
            .drop("__known")
        )
    lists = df.select(F.col(ids_col).alias("__ids")).where(F.size(ids_col) > 0).distinct()
    bad = (
        lists.select("__ids", F.explode("__ids").alias("__k"))
        .join(keys, "__k", "left_anti")
        .select("__ids")
        .distinct()
    )
    return (
        df.join(bad, F.col(ids_col) == F.col("__ids"), "left")
        .withColumn(out, F.col("__ids").isNotNull())
        .drop("__ids")
    )
