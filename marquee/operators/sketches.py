"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.relational import usable_double


def approx_distinct(df: DataFrame, keys: Sequence[str], col: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of ``col`` per group (fixed memory per group)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd=rsd).cast("double").alias(out))


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Greenwald-Khanna quantiles of ``col`` per group; null and NaN skipped.

    Each result is a value of the group; its rank error is at most
    ``1 / accuracy`` of the group size.
    """
    vals = df.withColumn("__v", usable_double(col)).where(F.col("__v").isNotNull())
    q = F.percentile_approx("__v", list(quantiles), accuracy).alias("__q")
    return vals.groupBy(*keys).agg(q).select(*keys, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.02, error: float = 0.01) -> DataFrame:
    """Values of ``col`` holding a large share of all rows, as ``(value, records)``.

    Each partition keeps a Misra-Gries summary of ``k = ceil(4 / error)``
    counters, so memory per task is bounded whatever the data or its skew.
    Summaries are summed per value (an undercount of at most ``n / (k + 1)``)
    and each estimate is raised by that bound, so ``records`` lies in
    ``[c, c + error * n / 4 + 1]``.  Values with ``records >= (min_share -
    error / 2) * n`` are reported: every value with ``c >= min_share * n`` and
    none with ``c < (min_share - error) * n``.
    """
    k = math.ceil(4.0 / error)
    schema = T.StructType(
        [
            T.StructField("value", df.schema[col].dataType),
            T.StructField("count", T.LongType()),
            T.StructField("rows", T.LongType()),
        ]
    )

    def summarise(batches):
        import pandas as pd

        counters: dict = {}
        rows = 0
        for pdf in batches:
            s = pdf[col]
            rows += len(s)
            for v, c in s.value_counts(dropna=False).items():
                counters[v] = counters.get(v, 0) + int(c)
            if len(counters) > k:
                # Subtract the (k+1)-th largest count from every counter.
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {v: c - cut for v, c in counters.items() if c > cut}
        out = pd.DataFrame({"value": list(counters.keys()), "count": list(counters.values())})
        out["rows"] = 0
        out = out.astype({"count": "int64", "rows": "int64"})
        total = pd.DataFrame({"value": [None], "count": [0], "rows": [rows]}).astype({"count": "int64", "rows": "int64"})
        yield pd.concat([out, total], ignore_index=True)

    parts = df.select(col).mapInPandas(summarise, schema)
    totals = parts.agg(F.sum("rows").alias("__n")).scalar()
    merged = parts.where(F.col("count") > 0).groupBy("value").agg(F.sum("count").alias("__est"))
    slack = F.floor(F.col("__n") / F.lit(k + 1))
    return (
        merged.withColumn("__n", totals)
        .withColumn("records", (F.col("__est") + slack).cast("bigint"))
        .where(F.col("records") >= (F.lit(min_share) - F.lit(error) / 2) * F.col("__n"))
        .select("value", "records")
    )
