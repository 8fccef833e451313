"""Relational building blocks shared by the catalog and recommender jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN, for floating columns) in ``subset``."""
    return df.na.drop(subset=list(subset) if subset else None)


def filter_above(df: DataFrame, col: str, threshold: float = 0.0) -> DataFrame:
    """Keep rows whose ``col`` is strictly above ``threshold``.

    Run after :func:`drop_missing`: Spark orders NaN above every number.
    """
    return df.where(F.col(col) > F.lit(threshold))


def usable_double(col) -> Column:
    """The value with NaN turned into null, so aggregates skip it."""
    c = _col(col)
    return F.when(~F.isnan(c), c)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence,
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One whole row per key: the row that is greatest by ``order_by``.

    ``order_by`` lists columns (or Columns) compared in turn, each descending
    with nulls lowest and NaN highest.  Remaining ties go to the greatest
    payload, so the choice is deterministic.

    The winner is found with a ``max(struct(...))`` aggregate rather than a
    ranking window: Spark combines it map-side before the shuffle, so a key
    holding a large share of all rows costs one partial row per task instead
    of landing whole on one reducer.
    """
    payload = [c for c in (payload or df.columns) if c not in keys]
    order_exprs = [_col(c).alias(f"__o{i}") for i, c in enumerate(order_by)]
    # A payload column that is also compared is carried once.
    place = {c: f"__o{i}" for i, c in enumerate(order_by) if isinstance(c, str)}
    best = F.max(F.struct(*order_exprs, *[F.col(c) for c in payload if c not in place])).alias("__best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"__best.{place.get(c, c)}").alias(c) for c in payload]
    )


def top_k_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    score: str,
    k: int = 3,
    ties: str = "all",
    tie_break: str | None = None,
) -> DataFrame:
    """Rows ranked within ``key`` by ``score`` descending, rank <= ``k``.

    ``ties="all"`` uses ``rank`` (ties can exceed ``k``); ``ties="first"``
    uses ``row_number`` ordered by ``tie_break`` ascending.  A literal ``k``
    lets Spark insert a ``WindowGroupLimit`` before the shuffle.
    """
    order = [F.col(score).desc()]
    if tie_break and ties == "first":
        order.append(F.col(tie_break).asc())
    w = Window.partitionBy(key).orderBy(*order)
    fn = F.rank() if ties == "all" else F.row_number()
    return df.withColumn("__rank", fn.over(w)).where(F.col("__rank") <= k).drop("__rank")


def top_n(
    df: DataFrame,
    by: str = "popularity",
    n: int | None = 2500,
    tie_break: str = "id",
) -> DataFrame:
    """The ``n`` rows with the highest ``by`` (NaN highest, nulls last), ties
    to the smaller ``tie_break``.  ``n=None`` keeps every row.

    Spark plans this as a per-partition top-n followed by one merge of at most
    ``n`` rows per partition, never a full sort.
    """
    if n is None:
        return df
    return df.orderBy(F.col(by).desc_nulls_last(), F.col(tie_break).asc()).limit(n)


def top_n_per_group(df: DataFrame, group: str, order: Sequence[Column], n: int, spread: str = "id", parts: int = 64) -> DataFrame:
    """The first ``n`` rows of every group by a total ``order``.

    Each group is first cut down in ``parts`` shares, dealt by ``spread``, so no
    task sorts a whole group; the last step sees at most ``parts * n`` rows of one.
    """
    share = F.pmod(F.xxhash64(spread), F.lit(parts))
    for keys in ([group, share], [group]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        df = df.withColumn("__place", place).where(F.col("__place") <= n).drop("__place")
    return df


def with_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in a total ``order`` without a single-task window.

    Rows are range-partitioned and sorted; each row's position is its index
    within its partition plus the row count of all earlier partitions.  Only
    the per-partition counts (one row per partition) are broadcast.
    """
    from marquee.config import cut_lineage

    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = cut_lineage(
        ordered.withColumn("__mid", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright(F.col("__mid"), 33))
        .withColumn("__local", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("__offset"),
    ).fillna({"__offset": 0})
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(out, (F.col("__offset") + F.col("__local") + 1).cast("bigint"))
        .drop("__mid", "__part", "__local", "__offset")
    )


def row_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that ``old`` and ``new`` hold unequally often.

    ``surplus`` says how many more ``new`` has; nulls are equal to each other.
    """
    both = old.withColumn("surplus", F.lit(-1)).unionByName(new.withColumn("surplus", F.lit(1)))
    return both.groupBy(*old.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")
