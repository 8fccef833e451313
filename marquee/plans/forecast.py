"""Next week's popularity of every movie, forecast from its own past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.dates import MOVIES_PREFIX, snapshot_date
from marquee.sources.tables import load_table

#: Share of a deviation from the movie's usual popularity that is left a week later.
PERSISTENCE = 0.85


def weekly_popularity(raw: DataFrame) -> DataFrame:
    """The largest finite popularity above 0 per movie and snapshot date, where there is one."""
    usable = (F.col("popularity") > 0) & (F.col("popularity") < float("inf"))  # NaN is above infinity
    dated = raw.select("id", snapshot_date("file_path", MOVIES_PREFIX).alias("extract_date"), "popularity")
    known = dated.where(usable & F.col("id").isNotNull() & F.col("extract_date").isNotNull())
    return known.groupBy("id", "extract_date").agg(F.max("popularity").alias("popularity"))


def forecast_frames(weekly: DataFrame, test_from: str, persistence: float = PERSISTENCE) -> DataFrame:
    """Forecasts for the week after the newest, and for past dates from ``test_from`` on.

    Popularity moves by factors and returns to what is usual for the movie, the mean
    logarithm of its earlier values.  Of the last value's distance from it,
    ``persistence`` is left after each week, so an old value counts for little.  The
    forecast lies between the smallest and the largest earlier value.
    ``previous`` is the last one.  In rows of past dates ``popularity`` is what came,
    so the error can be measured.
    """
    coming = weekly.agg(F.date_add(F.max("extract_date"), 7)).scalar()
    ids = weekly.select("id").distinct()
    ahead = ids.select("id", coming.alias("extract_date"), F.lit(None).cast("double").alias("popularity"))
    order = Window.partitionBy("id").orderBy("extract_date")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = weekly.unionByName(ahead).select(
        "*",
        F.lag("popularity").over(order).alias("previous"),
        F.datediff("extract_date", F.lag("extract_date").over(order)).alias("days"),
        F.avg(F.log("popularity")).over(before).alias("usual"),
        F.min("popularity").over(before).alias("least"),
        F.max("popularity").over(before).alias("most"),
    )
    tested = F.col("popularity").isNull() | (F.col("extract_date") >= F.lit(test_from).cast("date"))
    left = F.pow(F.lit(persistence), F.col("days") / 7)
    level = F.exp(F.col("usual") + left * (F.log("previous") - F.col("usual")))
    forecast = F.least(F.greatest(level, "least"), "most").alias("forecast")
    return rows.where(tested & F.col("previous").isNotNull()).select("id", "extract_date", "popularity", "previous", forecast)


def forecast_popularity(spark: SparkSession, data_dir: str, test_from: str = "2024-10-01") -> DataFrame:
    """Each movie's popularity in the coming snapshot, with a backtest on the last months."""
    return forecast_frames(weekly_popularity(load_table(spark, data_dir, "trending_raw")), test_from)
