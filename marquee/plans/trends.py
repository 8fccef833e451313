"""Analytics over the raw weekly snapshots and the published catalog.

Profiles and quality checks of the raw feed, each movie's trending history,
week-over-week movement, genre and language mixes, and skew alarms.  Every
aggregation groups by snapshot date and/or movie id and is combined map-side,
so the dominant movie of the feed never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.dates import MOVIES_PREFIX, snapshot_date
from marquee.functions.labels import split_labels
from marquee.operators.lookup import contains_unknown, decode_ids
from marquee.operators.relational import usable_double
from marquee.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from marquee.plans.catalog import (
    MOVIE_DATE_SQL,
    RAW_TIE_BREAKS,
    dated_movies,
    genre_dimension_frames,
    latest_movies,
)
from marquee.sources.tables import load_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trending_raw")


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with ``extract_date``; undated records removed."""
    raw = _raw(spark, data_dir)
    return raw.withColumn("extract_date", snapshot_date("file_path", MOVIES_PREFIX)).where(
        F.col("extract_date").isNotNull()
    )


def _record_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c not in ("file_path", "extract_date")]


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: records, distinct movies, exact copies, repeated ids, top movie."""
    raw = _raw(spark, data_dir)
    raw = raw.withColumn("extract_date", snapshot_date("file_path", MOVIES_PREFIX))
    rec = _record_columns(raw)
    versions = raw.groupBy("extract_date", *rec).agg(F.count(F.lit(1)).alias("__n"))
    copies = versions.groupBy("extract_date").agg(
        F.sum("__n").alias("records"), F.count(F.lit(1)).alias("__distinct_rows")
    )
    per_id = raw.groupBy("extract_date", "id").agg(F.count(F.lit(1)).alias("__n"))
    ids = per_id.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("__n") >= 2, 1)).alias("repeated_ids"),
        F.min(F.struct((-F.col("__n")).alias("neg"), F.col("id").alias("id"))).alias("__top"),
    )
    return copies.join(ids, copies["extract_date"].eqNullSafe(ids["extract_date"])).select(
        copies["extract_date"],
        F.col("records").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        (F.col("records") - F.col("__distinct_rows")).cast("bigint").alias("duplicate_records"),
        F.col("repeated_ids").cast("bigint"),
        F.col("__top.id").alias("top_id"),
        (-F.col("__top.neg")).cast("bigint").alias("top_id_records"),
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies recorded more than once within one snapshot, with version counts."""
    raw = _raw(spark, data_dir)
    raw = raw.withColumn("extract_date", snapshot_date("file_path", MOVIES_PREFIX))
    rec = _record_columns(raw)
    versions = raw.groupBy("extract_date", *rec).agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy("extract_date", "id")
        .agg(F.sum("__n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("records") >= 2)
    )


def validate_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw record and broken rule, for quarantine."""
    raw = _raw(spark, data_dir)
    genres = load_table(spark, data_dir, "genre_raw")
    flagged = contains_unknown(raw, "genre_ids", genres, "id", "__unknown")
    blank = r"^[ \t\n\x0B\f\r]*$"
    pop = F.col("popularity")
    rel = F.col("release_date")
    rules = F.array(
        F.when(snapshot_date("file_path", MOVIES_PREFIX).isNull(), F.lit("no_snapshot_date")),
        F.when(F.col("title").isNull() | F.col("title").rlike(blank), F.lit("no_title")),
        F.when(pop.isNull() | F.isnan(pop) | (pop < 0), F.lit("bad_popularity")),
        F.when(
            rel.isNotNull()
            & (rel != "")
            & ~(rel.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(rel, "yyyy-MM-dd").isNotNull()),
            F.lit("bad_release_date"),
        ),
        F.when(F.col("__unknown"), F.lit("unknown_genre")),
    )
    return flagged.select("file_path", "id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def movie_trending_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: first and last week seen, weeks, records, peak popularity."""
    d = _dated(spark, data_dir).withColumn("__p", usable_double("popularity"))
    agg = d.groupBy("id").agg(
        F.min("extract_date").alias("first_seen"),
        F.max("extract_date").alias("last_seen"),
        F.countDistinct("extract_date").alias("weeks_seen"),
        F.count(F.lit(1)).alias("records"),
        F.max(F.struct(F.col("__p").alias("p"), (-F.unix_date("extract_date")).alias("neg_day"))).alias("__peak"),
    )
    return agg.select(
        "id",
        "first_seen",
        "last_seen",
        "weeks_seen",
        "records",
        F.col("__peak.p").alias("peak_popularity"),
        F.when(F.col("__peak.p").isNotNull(), F.date_from_unix_date(-F.col("__peak.neg_day"))).alias("peak_date"),
    )


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive weekly snapshots (7 days apart) per movie."""
    days = _dated(spark, data_dir).select("id", "extract_date").distinct()
    w = Window.partitionBy("id").orderBy("extract_date")
    gap = F.date_diff("extract_date", F.lag("extract_date").over(w))
    runs = days.withColumn("__new", F.when(gap.isNull() | (gap != 7), 1).otherwise(0)).withColumn(
        "__streak", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy("id", "__streak").agg(
        F.min("extract_date").alias("streak_start"),
        F.max("extract_date").alias("streak_end"),
        F.count(F.lit(1)).alias("weeks"),
    ).drop("__streak")


def weekly_entries_and_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: movies present, entering, new, and dropping out."""
    present = _dated(spark, data_dir).select("extract_date", "id").distinct()
    # One row per snapshot date: tiny, so an unpartitioned window is fine.
    dates = present.select("extract_date").distinct()
    dates = dates.withColumn("prev_date", F.lag("extract_date").over(Window.orderBy("extract_date")))
    cur = present.join(F.broadcast(dates), "extract_date")
    prev = present.select(F.col("extract_date").alias("prev_date"), "id", F.lit(1).alias("__in_prev"))
    entered = (
        cur.join(prev, ["prev_date", "id"], "left")
        .groupBy("extract_date")
        .agg(F.count(F.lit(1)).alias("movies"), F.count(F.when(F.col("__in_prev").isNull(), 1)).alias("entered"))
    )
    nxt = present.join(
        F.broadcast(dates.where(F.col("prev_date").isNotNull()).select(
            F.col("prev_date").alias("extract_date"), F.col("extract_date").alias("__next")
        )),
        "extract_date",
    )
    now = present.select(F.col("extract_date").alias("__next"), "id", F.lit(1).alias("__in_next"))
    exited = (
        nxt.join(now, ["__next", "id"], "left")
        .where(F.col("__in_next").isNull())
        .groupBy(F.col("__next").alias("extract_date"))
        .agg(F.count(F.lit(1)).alias("exited"))
    )
    first = present.groupBy("id").agg(F.min("extract_date").alias("extract_date")).groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("first_time")
    )
    return (
        entered.join(first, "extract_date", "left")
        .join(exited, "extract_date", "left")
        .select(
            "extract_date",
            F.col("movies").cast("bigint"),
            F.col("entered").cast("bigint"),
            F.coalesce("first_time", F.lit(0)).cast("bigint").alias("first_time"),
            F.coalesce("exited", F.lit(0)).cast("bigint").alias("exited"),
        )
    )


def popularity_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's popularity from one appearance to the next."""
    d = _dated(spark, data_dir).withColumn("__p", usable_double("popularity"))
    weekly = d.groupBy("id", "extract_date").agg(F.max("__p").alias("popularity"))
    w = Window.partitionBy("id").orderBy("extract_date")
    return weekly.select(
        "id",
        "extract_date",
        "popularity",
        F.lag("extract_date").over(w).alias("prev_date"),
        F.lag("popularity").over(w).alias("prev_popularity"),
    ).withColumn("change", F.col("popularity") - F.col("prev_popularity"))


def weekly_top_movies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most popular movies of each snapshot, ties included."""
    d = _dated(spark, data_dir).withColumn("__p", usable_double("popularity"))
    weekly = d.groupBy("extract_date", "id").agg(F.max("__p").alias("popularity")).where(
        F.col("popularity").isNotNull()
    )
    w = Window.partitionBy("extract_date").orderBy(F.col("popularity").desc())
    return weekly.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def genre_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and genre: trending movies and their summed popularity."""
    raw = dated_movies(_raw(spark, data_dir)).where(F.col("extract_date").isNotNull())
    weekly = latest_movies(
        raw.select("id", "extract_date", "genre_ids", *RAW_TIE_BREAKS), keys=("id", "extract_date")
    )
    dim = genre_dimension_frames(load_table(spark, data_dir, "genre_raw"))
    named = decode_ids(weekly, "genre_ids", dim, "id", "name", "__names")
    per_movie = named.select(
        "extract_date", "id", usable_double("popularity").alias("__p"), F.explode(F.array_distinct("__names")).alias("genre_name")
    )
    return per_movie.groupBy("extract_date", "genre_name").agg(
        F.count(F.lit(1)).alias("movies"), F.coalesce(F.sum("__p"), F.lit(0.0)).alias("popularity_sum")
    )


def unknown_genre_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre ids used by raw records that no genre list defines."""
    raw = _raw(spark, data_dir)
    known = load_table(spark, data_dir, "genre_raw").select(F.col("id").alias("genre_id")).distinct()
    used = raw.select("id", F.explode(F.array_distinct("genre_ids")).alias("genre_id")).where(
        F.col("genre_id").isNotNull()
    )
    return (
        used.join(known, "genre_id", "left_anti")
        .groupBy("genre_id")
        .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("id").alias("movies"))
    )


def language_weekly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and original language: distinct trending movies."""
    d = _dated(spark, data_dir)
    return d.groupBy("extract_date", "original_language").agg(F.countDistinct("id").alias("movies"))


def hot_movie_share(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Movies whose records are at least ``min_share`` of all raw records."""
    raw = _raw(spark, data_dir)
    per_id = raw.groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    total = raw.agg(F.count(F.lit(1)).alias("__n")).scalar()
    return (
        per_id.withColumn("__n", total)
        .withColumn("share", F.col("records") / F.col("__n"))
        .where(F.col("records") >= F.lit(min_share) * F.col("__n"))
        .select("id", "records", "share")
    )


def approx_frequent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies dominating the raw feed, from a bounded-memory frequency sketch."""
    return heavy_hitters(_raw(spark, data_dir), "id", min_share=0.02, error=0.01).select(
        F.col("value").alias("id"), "records"
    )


def approx_distinct_movies_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trending movies per snapshot from a HyperLogLog++ sketch."""
    return approx_distinct(_dated(spark, data_dir), ["extract_date"], "id", "distinct_movies")


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of popularity per snapshot."""
    return approx_quantiles(
        _dated(spark, data_dir), ["extract_date"], "popularity", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def stale_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published movies that never appear in this year's raw snapshots."""
    cat = load_table(spark, data_dir, "movie_catalog")
    seen = _raw(spark, data_dir).select("id").distinct()
    return cat.join(seen, "id", "left_anti").select("id", "extract_date", "popularity")


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two genres are listed together on catalog movies."""
    cat = load_table(spark, data_dir, "movie_catalog")
    names = cat.select("id", F.array_sort(F.array_distinct(split_labels("genre_names"))).alias("n"))
    # Pairs within one movie's own (short) genre list.
    pairs = names.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("n"),
                    lambda a: F.transform(
                        F.filter(F.col("n"), lambda b: a < b), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("movies")
    )


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of gap counts over the published catalog."""
    cat = load_table(spark, data_dir, "movie_catalog")
    blank = r"^[ \t\n\x0B\f\r]*$"

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    return cat.agg(
        F.count(F.lit(1)).cast("bigint").alias("movies"),
        n(F.col("title").isNull() | F.col("title").rlike(blank)).alias("no_title"),
        n(F.col("overview").isNull() | F.col("overview").rlike(blank)).alias("no_overview"),
        n(F.col("popularity").isNull() | F.isnan("popularity")).alias("no_popularity"),
        n(F.col("release_date").isNull()).alias("no_release_date"),
        n(F.col("genre_names") == "").alias("no_genres"),
        (F.count(F.lit(1)) - F.countDistinct("id")).cast("bigint").alias("repeated_ids"),
    )


# ------------------------------------------------- reference SQL (DuckDB)

_USABLE_POP = "CASE WHEN isnan(popularity) THEN NULL ELSE popularity END"
_DATED = f"(SELECT *, {MOVIE_DATE_SQL} AS extract_date FROM trending_raw WHERE {MOVIE_DATE_SQL} IS NOT NULL)"

HOT_MOVIE_SHARE_SQL = """
SELECT id, count(*) AS records, count(*) / (SELECT count(*) FROM trending_raw) AS share
FROM trending_raw GROUP BY id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM trending_raw)
"""

STALE_CATALOG_ENTRIES_SQL = """
SELECT id, extract_date, popularity FROM movie_catalog
WHERE id NOT IN (SELECT DISTINCT id FROM trending_raw)
"""

LANGUAGE_WEEKLY_MIX_SQL = f"""
SELECT extract_date, original_language, count(DISTINCT id) AS movies FROM {_DATED} GROUP BY ALL
"""

CATALOG_QUALITY_REPORT_SQL = r"""
SELECT count(*) AS movies,
  count(*) FILTER (WHERE title IS NULL OR regexp_full_match(title, '[ \t\n\x0B\f\r]*')) AS no_title,
  count(*) FILTER (WHERE overview IS NULL OR regexp_full_match(overview, '[ \t\n\x0B\f\r]*')) AS no_overview,
  count(*) FILTER (WHERE popularity IS NULL OR isnan(popularity)) AS no_popularity,
  count(*) FILTER (WHERE release_date IS NULL) AS no_release_date,
  count(*) FILTER (WHERE genre_names = '') AS no_genres,
  count(*) - count(DISTINCT id) AS repeated_ids
FROM movie_catalog
"""

UNKNOWN_GENRE_IDS_SQL = """
SELECT genre_id, count(*) AS records, count(DISTINCT id) AS movies
FROM (SELECT id, unnest(list_distinct(genre_ids)) AS genre_id FROM trending_raw)
WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT id FROM genre_raw WHERE id IS NOT NULL)
GROUP BY genre_id
"""

MOVIE_TRENDING_HISTORY_SQL = f"""
WITH d AS (SELECT id, extract_date, {_USABLE_POP} AS p FROM {_DATED}),
peak AS (SELECT id, max(p) AS peak_popularity FROM d GROUP BY id)
SELECT d.id, min(extract_date) AS first_seen, max(extract_date) AS last_seen,
       count(DISTINCT extract_date) AS weeks_seen, count(*) AS records,
       any_value(peak.peak_popularity) AS peak_popularity,
       min(extract_date) FILTER (WHERE p = peak.peak_popularity) AS peak_date
FROM d JOIN peak USING (id) GROUP BY d.id
"""

WEEKLY_TOP_MOVIES_SQL = f"""
SELECT * FROM (
  SELECT extract_date, id, popularity,
         CAST(rank() OVER (PARTITION BY extract_date ORDER BY popularity DESC) AS INTEGER) AS rank
  FROM (SELECT extract_date, id, max({_USABLE_POP}) AS popularity FROM {_DATED} GROUP BY ALL)
  WHERE popularity IS NOT NULL)
WHERE rank <= 20
"""

TRENDING_STREAKS_SQL = f"""
WITH days AS (SELECT DISTINCT id, extract_date FROM {_DATED}),
f AS (SELECT *, CASE WHEN date_diff('day', lag(extract_date) OVER w, extract_date) = 7 THEN 0 ELSE 1 END AS n
      FROM days WINDOW w AS (PARTITION BY id ORDER BY extract_date)),
s AS (SELECT *, sum(n) OVER (PARTITION BY id ORDER BY extract_date) AS streak FROM f)
SELECT id, min(extract_date) AS streak_start, max(extract_date) AS streak_end, count(*) AS weeks
FROM s GROUP BY id, streak
"""

POPULARITY_WEEK_OVER_WEEK_SQL = f"""
WITH w AS (SELECT id, extract_date, max({_USABLE_POP}) AS popularity FROM {_DATED} GROUP BY ALL)
SELECT id, extract_date, popularity,
       lag(extract_date) OVER (PARTITION BY id ORDER BY extract_date) AS prev_date,
       lag(popularity) OVER (PARTITION BY id ORDER BY extract_date) AS prev_popularity,
       popularity - lag(popularity) OVER (PARTITION BY id ORDER BY extract_date) AS change
FROM w
"""

WEEKLY_ENTRIES_AND_EXITS_SQL = f"""
WITH p AS (SELECT DISTINCT extract_date AS d, id FROM {_DATED}),
dates AS (SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT d FROM p)),
firsts AS (SELECT min(d) AS d, id FROM p GROUP BY id)
SELECT dates.d AS extract_date,
  (SELECT count(*) FROM p WHERE p.d = dates.d) AS movies,
  (SELECT count(*) FROM p WHERE p.d = dates.d AND p.id NOT IN
      (SELECT id FROM p q WHERE q.d IS NOT DISTINCT FROM dates.prev)) AS entered,
  (SELECT count(*) FROM firsts WHERE firsts.d = dates.d) AS first_time,
  (SELECT count(*) FROM p WHERE p.d = dates.prev AND p.id NOT IN
      (SELECT id FROM p q WHERE q.d = dates.d)) AS exited
FROM dates
"""

GENRE_COOCCURRENCE_SQL = """
WITH n AS (SELECT id, list_distinct(CASE WHEN genre_names = '' THEN [] ELSE string_split(genre_names, ', ') END) AS names
           FROM movie_catalog),
e AS (SELECT id, unnest(names) AS g FROM n)
SELECT a.g AS genre_a, b.g AS genre_b, count(*) AS movies
FROM e a JOIN e b ON a.id = b.id AND a.g < b.g
GROUP BY ALL
"""

DUPLICATE_RECORDS_SQL = f"""
SELECT extract_date, id, count(*) AS records,
       count(DISTINCT (title, original_title, original_language, overview, genre_ids, release_date,
                       popularity, vote_average, vote_count, adult, video, media_type, poster_path,
                       backdrop_path)) AS versions
FROM (SELECT *, {MOVIE_DATE_SQL} AS extract_date FROM trending_raw)
GROUP BY ALL HAVING count(*) >= 2
"""

SNAPSHOT_PROFILE_SQL = f"""
WITH r AS (SELECT *, {MOVIE_DATE_SQL} AS d FROM trending_raw),
totals AS (SELECT d, count(*) AS records, count(DISTINCT id) AS distinct_ids FROM r GROUP BY d),
dist AS (SELECT d, count(*) AS n FROM (
  SELECT DISTINCT d, adult, backdrop_path, id, title, original_language, original_title, overview,
         poster_path, media_type, genre_ids, popularity, release_date, video, vote_average, vote_count
  FROM r) GROUP BY d),
ids AS (SELECT d, id, count(*) AS c FROM r GROUP BY d, id),
top AS (SELECT d, arg_min(id, (-c, id)) AS top_id, max(c) AS top_c,
               count(*) FILTER (WHERE c >= 2) AS rep FROM ids GROUP BY d)
SELECT t.d AS extract_date, records, distinct_ids, records - dist.n AS duplicate_records,
       rep AS repeated_ids, top_id, top_c AS top_id_records
FROM totals t JOIN dist ON t.d IS NOT DISTINCT FROM dist.d JOIN top ON t.d IS NOT DISTINCT FROM top.d
"""

VALIDATE_RAW_RECORDS_SQL = f"""
WITH r AS (SELECT *, {MOVIE_DATE_SQL} AS d FROM trending_raw),
known AS (SELECT DISTINCT id FROM genre_raw WHERE id IS NOT NULL)
SELECT file_path, id, 'no_snapshot_date' AS rule FROM r WHERE d IS NULL
UNION ALL
SELECT file_path, id, 'no_title' FROM r
WHERE title IS NULL OR regexp_full_match(title, '[ \\t\\n\\x0B\\f\\r]*')
UNION ALL
SELECT file_path, id, 'bad_popularity' FROM r WHERE popularity IS NULL OR isnan(popularity) OR popularity < 0
UNION ALL
SELECT file_path, id, 'bad_release_date' FROM r
WHERE release_date IS NOT NULL AND release_date <> ''
  AND NOT coalesce(regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL, false)
UNION ALL
SELECT file_path, id, 'unknown_genre' FROM r
WHERE EXISTS (SELECT 1 FROM unnest(r.genre_ids) AS u(x) WHERE x IS NULL OR x NOT IN (SELECT id FROM known))
"""
