"""The catalog: raw snapshots folded into one row per movie.

Raw records are dated from their file path, their release date is parsed, and
per movie the newest record wins.  Genre ids are decoded with the genre
dimension, itself the newest name per genre id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.config import scratch_dir
from marquee.functions.dates import GENRES_PREFIX, MOVIES_PREFIX, parse_date, snapshot_date
from marquee.functions.labels import join_labels
from marquee.operators.lookup import decode_ids
from marquee.operators.relational import latest_per_key, with_position
from marquee.sources.id_ranges import read_ranges, update_ranges, write_ranges
from marquee.sources.tables import load_table

# Raw fields the catalog never keeps.
UNUSED_RAW_FIELDS = ("file_path", "adult", "media_type", "poster_path", "backdrop_path")

# Published catalog columns, in order; other raw fields pass through after them.
CATALOG_COLUMNS = (
    "id",
    "title",
    "original_title",
    "original_language",
    "overview",
    "popularity",
    "release_date",
    "vote_average",
    "vote_count",
    "video",
    "extract_date",
    "genre_names",
)

# Columns of loaded raw snapshots, in order; other fields pass through after them.
RAW_SNAPSHOT_COLUMNS = (
    "id",
    "title",
    "original_title",
    "original_language",
    "overview",
    "genre_ids",
    "popularity",
    "release_date",
    "video",
    "vote_average",
    "vote_count",
    "extract_date",
)

# Per movie, the surviving raw record is the greatest by these, in turn:
# newest snapshot, highest popularity, most votes, then the greatest title,
# overview and release-date text (nulls lowest, NaN highest).
RAW_TIE_BREAKS = ("popularity", "vote_count", "title", "overview", "release_text")


def _catalog_order(df: DataFrame) -> DataFrame:
    extra = [c for c in df.columns if c not in CATALOG_COLUMNS]
    return df.select(*[c for c in CATALOG_COLUMNS if c in df.columns], *extra)


def dated_movies(raw: DataFrame) -> DataFrame:
    """Raw movie records with ``extract_date`` and a parsed ``release_date``.

    The release text is kept as ``release_text`` for tie-breaking; unused
    display fields and the file path are dropped, every other field passes
    through unchanged.
    """
    return (
        raw.withColumn("extract_date", snapshot_date("file_path", MOVIES_PREFIX))
        .withColumn("release_text", F.col("release_date"))
        .withColumn("release_date", parse_date("release_text"))
        .drop(*UNUSED_RAW_FIELDS)
    )


def dated_genres(genre_raw: DataFrame) -> DataFrame:
    return genre_raw.withColumn("extract_date", snapshot_date("file_path", GENRES_PREFIX))


def genre_dimension_frames(genre_raw: DataFrame) -> DataFrame:
    """One row per genre id: the name of its newest genre list.

    Ties on the date go to the greatest name; a newest name that is null
    stays null, and genres dropped from later lists keep their last name.
    """
    g = dated_genres(genre_raw)
    return latest_per_key(g, ["id"], ["extract_date", "name"], payload=["name", "extract_date"])


def decode_genres(df: DataFrame, dimension: DataFrame, ids_col: str = "genre_ids") -> DataFrame:
    """Add ``genre_names``: the names of ``ids_col`` in order, joined by ', '."""
    decoded = decode_ids(df, ids_col, dimension, "id", "name", "__names")
    return decoded.withColumn("genre_names", join_labels("__names")).drop("__names")


def latest_movies(dated: DataFrame, keys=("id",)) -> DataFrame:
    """Per key, the raw record that wins the catalog's tie-breaks."""
    order = [k for k in ("extract_date",) if k not in keys] + list(RAW_TIE_BREAKS)
    return latest_per_key(dated, list(keys), order)


def build_catalog_frames(trending_raw: DataFrame, genre_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The weekly transform: (catalog, genre dimension) from all raw snapshots.

    Movies that stopped trending stay in the catalog.  Genres are decoded
    after deduplication, so only one row per movie is decoded.
    """
    dimension = genre_dimension_frames(genre_raw)
    winners = latest_movies(dated_movies(trending_raw))
    catalog = decode_genres(winners, dimension).drop("genre_ids", "release_text")
    return _catalog_order(catalog), dimension


def movie_versions(trending_raw: DataFrame) -> DataFrame:
    """The record that stood for each movie, with the dates between which it did.

    Per movie and snapshot date one record wins; it is valid from that date until
    the movie's next one (``valid_to``, null for the last).  Undated records are
    left out.
    """
    dated = dated_movies(trending_raw).where("extract_date is not null")
    weekly = latest_movies(dated, keys=("id", "extract_date")).withColumnRenamed("extract_date", "valid_from")
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return weekly.withColumn("valid_to", following)


def at_run_dates(versions: DataFrame, run_dates: DataFrame, start: str, end: str) -> DataFrame:
    """Each version once for every ``run_date`` from ``start`` until before ``end`` (null: no end).

    There is one run date per weekly snapshot, so all of them travel as one array.
    """
    dates = run_dates.agg(F.collect_list("run_date")).scalar()
    valid = F.filter("__dates", lambda d: (d >= F.col(start)) & (F.col(end).isNull() | (d < F.col(end))))
    return versions.withColumn("__dates", dates).withColumn("run_date", F.explode(valid)).drop("__dates")


def decode_genres_as_of(df: DataFrame, genre_raw: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Add ``genre_names`` as the genre lists up to each row's ``run_date`` give them."""
    lists = dated_genres(genre_raw).where("extract_date is not null and id is not null")
    names = lists.groupBy("id", "extract_date").agg(F.max("name").alias("name"))
    until = F.lead("extract_date").over(Window.partitionBy("id").orderBy("extract_date"))
    per_date = at_run_dates(names.withColumn("until", until), run_dates, "extract_date", "until").select("run_date", "id", "name")
    # Each distinct list of genres is decoded once per date, through a join on the id.
    wanted = df.select("run_date", "genre_ids").distinct()
    each = wanted.select("run_date", "genre_ids", F.posexplode("genre_ids").alias("position", "id"))
    labels = (
        each.join(per_date, ["run_date", "id"])
        .where("name is not null")
        .groupBy("run_date", "genre_ids")
        .agg(F.array_sort(F.collect_list(F.struct("position", "name"))).alias("found"))
        .select("run_date", "genre_ids", join_labels(F.col("found.name")).alias("genre_names"))
    )
    return df.join(labels, ["run_date", "genre_ids"], "left").fillna({"genre_names": ""})


def merge_into_catalog_frames(
    catalog: DataFrame, trending_raw: DataFrame, genre_raw: DataFrame
) -> DataFrame:
    """Upsert raw snapshots into a published catalog.

    Per id the newest row wins; on equal dates a raw row beats a catalog row,
    and raw rows follow the catalog's tie-breaks.  A winning catalog row is
    copied unchanged, including its old genre names.
    """
    dimension = genre_dimension_frames(genre_raw)
    raw = dated_movies(trending_raw).withColumn("__src", F.lit(1))
    old = catalog.withColumn("__src", F.lit(0))
    both = old.unionByName(raw, allowMissingColumns=True)
    winners = latest_per_key(both, ["id"], ["extract_date", "__src", *RAW_TIE_BREAKS])
    decoded = decode_ids(winners, "genre_ids", dimension, "id", "name", "__names")
    merged = decoded.withColumn(
        "genre_names",
        F.when(F.col("__src") == 1, join_labels("__names")).otherwise(F.col("genre_names")),
    ).drop("__names", "__src", "genre_ids", "release_text")
    return _catalog_order(merged)


#: Ids whose movies share a folder of the stored catalog.
CATALOG_RANGE = 50_000


def store_catalog(catalog: DataFrame, path: str, width: int = CATALOG_RANGE) -> None:
    """Store a catalog in ranges of ids, one row per movie: its newest."""
    order = ["extract_date", *[c for c in RAW_TIE_BREAKS if c in catalog.columns]]
    write_ranges(latest_per_key(catalog, ["id"], order).select(catalog.columns), path, width)


def merge_into_stored_catalog(
    spark: SparkSession, path: str, trending_raw: DataFrame, genre_raw: DataFrame, width: int = CATALOG_RANGE
) -> DataFrame:
    """Upsert raw snapshots into the catalog that :func:`store_catalog` left at ``path``.

    Files of ranges without a changed movie stay as they are, so a second run with
    the same snapshots writes nothing.  Returns the whole catalog.
    """
    update_ranges(spark, path, width, trending_raw, lambda stored: merge_into_catalog_frames(stored, trending_raw, genre_raw))
    return read_ranges(spark, path)


# ---------------------------------------------------------------- queries


def snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot date of every distinct raw movie and genre file path."""
    movies = load_table(spark, data_dir, "trending_raw").select("file_path").distinct()
    genres = load_table(spark, data_dir, "genre_raw").select("file_path").distinct()
    return (
        movies.select("file_path", snapshot_date("file_path", MOVIES_PREFIX).alias("extract_date"))
        .unionByName(
            genres.select("file_path", snapshot_date("file_path", GENRES_PREFIX).alias("extract_date"))
        )
        .groupBy("file_path")
        .agg(F.max("extract_date").alias("extract_date"))
    )


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw release-date text with its strictly parsed date."""
    raw = load_table(spark, data_dir, "trending_raw")
    texts = raw.select(F.col("release_date").alias("release_text")).distinct()
    return texts.withColumn("release_date", parse_date("release_text"))


def load_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw movie records, dated, with parsed release dates, unused fields dropped."""
    raw = load_table(spark, data_dir, "trending_raw")
    dated = dated_movies(raw).drop("release_text")
    first = [c for c in RAW_SNAPSHOT_COLUMNS if c in dated.columns]
    return dated.select(*first, *[c for c in dated.columns if c not in first])


def build_genre_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre id with its newest name and that list's date."""
    return genre_dimension_frames(load_table(spark, data_dir, "genre_raw"))


def decode_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display string of every distinct genre-id list found in raw records."""
    raw = load_table(spark, data_dir, "trending_raw")
    dimension = genre_dimension_frames(load_table(spark, data_dir, "genre_raw"))
    lists = raw.select("genre_ids").distinct()
    return decode_genres(lists, dimension).select("genre_ids", "genre_names")


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog: latest record per movie with decoded genre names."""
    catalog, _ = build_catalog_frames(
        load_table(spark, data_dir, "trending_raw"), load_table(spark, data_dir, "genre_raw")
    )
    return catalog


def catalog_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's published order: newest snapshot first, then by id."""
    catalog = build_catalog(spark, data_dir).select("id", "extract_date")
    return with_position(catalog, [F.col("extract_date").desc_nulls_last(), F.col("id").asc()])


def merge_snapshots_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published catalog with this year's raw snapshots upserted into it, in place."""
    path = scratch_dir(spark, "stored-catalog")
    store_catalog(load_table(spark, data_dir, "movie_catalog"), path)
    return merge_into_stored_catalog(
        spark, path, load_table(spark, data_dir, "trending_raw"), load_table(spark, data_dir, "genre_raw")
    )


def catalog_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie as new, updated or kept when raw snapshots meet the catalog."""
    raw = load_table(spark, data_dir, "trending_raw")
    seen = (
        raw.select("id", snapshot_date("file_path", MOVIES_PREFIX).alias("d"))
        .groupBy("id")
        .agg(F.min("d").alias("first_raw_date"), F.max("d").alias("last_raw_date"))
        .withColumn("__raw", F.lit(True))
    )
    cat = load_table(spark, data_dir, "movie_catalog").select(
        "id", F.col("extract_date").alias("catalog_date"), F.lit(True).alias("__cat")
    )
    both = seen.join(cat, "id", "full_outer")
    status = (
        F.when(F.col("__raw").isNull(), "kept")
        .when(F.col("__cat").isNull(), "new")
        .otherwise("updated")
    )
    return both.select("id", status.alias("status"), "first_raw_date", "last_raw_date", "catalog_date")


def _versions(df: DataFrame, key: str, date: str, state: list[str]) -> DataFrame:
    """Number consecutive runs of equal state per key (nulls equal)."""
    w = Window.partitionBy(key).orderBy(date)
    changed = F.lit(False)
    for c in state:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(date).over(w).isNull()
    flagged = df.withColumn("__new", F.when(first | changed, 1).otherwise(0))
    return flagged.withColumn("__version", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def catalog_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of each movie's title, overview, release date and genres."""
    raw = dated_movies(load_table(spark, data_dir, "trending_raw")).where(
        F.col("extract_date").isNotNull()
    )
    dimension = genre_dimension_frames(load_table(spark, data_dir, "genre_raw"))
    weekly = latest_movies(raw, keys=("id", "extract_date"))
    weekly = decode_genres(
        weekly.select("id", "extract_date", "title", "overview", "release_date", "genre_ids"),
        dimension,
    )
    state = ["title", "overview", "release_date", "genre_names"]
    versions = (
        _versions(weekly, "id", "extract_date", state)
        .groupBy("id", "__version")
        .agg(
            F.min("extract_date").alias("valid_from"),
            *[F.first(c).alias(c) for c in state],
        )
    )
    w = Window.partitionBy("id").orderBy("valid_from")
    return versions.select(
        "id",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        *state,
        F.lead("valid_from").over(w).isNull().alias("is_current"),
    )


def genre_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's name versions across the weekly genre lists."""
    g = dated_genres(load_table(spark, data_dir, "genre_raw")).where(F.col("extract_date").isNotNull())
    daily = g.groupBy("id", "extract_date").agg(F.max("name").alias("name"))
    versions = (
        _versions(daily, "id", "extract_date", ["name"])
        .groupBy("id", "__version")
        .agg(
            F.min("extract_date").alias("valid_from"),
            F.max("extract_date").alias("last_seen"),
            F.first("name").alias("name"),
        )
    )
    w = Window.partitionBy("id").orderBy("valid_from")
    return versions.select(
        "id", "valid_from", F.lead("valid_from").over(w).alias("valid_to"), "last_seen", "name"
    )


# ------------------------------------------------- reference SQL (DuckDB)
# Stated independently of the code above, over tables registered as views
# under their names; tests compare each query with its statement.

_SNAPSHOT_DATE_SQL = (
    "CASE WHEN strpos({path}, '{prefix}') > 0 THEN try_strptime(NULLIF(regexp_extract("
    "string_split({path}, '{prefix}')[-1], '^([0-9]{{8}})\\.json(/[^/]+)?$', 1), ''), '%Y%m%d')::DATE END"
)
MOVIE_DATE_SQL = _SNAPSHOT_DATE_SQL.format(path="file_path", prefix=MOVIES_PREFIX)
GENRE_DATE_SQL = _SNAPSHOT_DATE_SQL.format(path="file_path", prefix=GENRES_PREFIX)
RELEASE_DATE_SQL = (
    "CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_strptime(release_date, '%Y-%m-%d')::DATE END"
)

SNAPSHOT_DATES_SQL = f"""
SELECT file_path, {MOVIE_DATE_SQL} AS extract_date FROM (SELECT DISTINCT file_path FROM trending_raw)
UNION ALL
SELECT file_path, {GENRE_DATE_SQL} AS extract_date FROM (SELECT DISTINCT file_path FROM genre_raw)
"""

PARSE_RELEASE_DATES_SQL = f"""
SELECT release_date AS release_text, {RELEASE_DATE_SQL} AS release_date
FROM (SELECT DISTINCT release_date FROM trending_raw)
"""

BUILD_GENRE_DIMENSION_SQL = f"""
SELECT id, name, extract_date FROM (
  SELECT id, name, {GENRE_DATE_SQL} AS extract_date,
         row_number() OVER (PARTITION BY id ORDER BY {GENRE_DATE_SQL} DESC NULLS LAST,
                            name DESC NULLS LAST) AS rn
  FROM genre_raw)
WHERE rn = 1
"""

_DECODE_SQL = f"""
dim AS ({BUILD_GENRE_DIMENSION_SQL}),
decoded AS (
  SELECT l.genre_ids, coalesce(string_agg(d.name, ', ' ORDER BY e.pos), '') AS genre_names
  FROM lists l
  LEFT JOIN (SELECT genre_ids, unnest(genre_ids) AS gid, generate_subscripts(genre_ids, 1) AS pos
             FROM lists) e ON e.genre_ids IS NOT DISTINCT FROM l.genre_ids
  LEFT JOIN dim d ON d.id = e.gid
  GROUP BY l.genre_ids)
"""

DECODE_GENRE_NAMES_SQL = f"""
WITH lists AS (SELECT DISTINCT genre_ids FROM trending_raw),
{_DECODE_SQL}
SELECT genre_ids, genre_names FROM decoded
"""

_PREPARED_RAW_SQL = f"""
prepared AS (
  SELECT id, title, original_title, original_language, overview, popularity,
         {RELEASE_DATE_SQL} AS parsed_release, release_date AS release_text,
         vote_average, vote_count, video, genre_ids, {MOVIE_DATE_SQL} AS extract_date
  FROM trending_raw)
"""

_LATEST_RAW_SQL = f"""
{_PREPARED_RAW_SQL},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY
      extract_date DESC NULLS LAST, popularity DESC NULLS LAST, vote_count DESC NULLS LAST,
      title DESC NULLS LAST, overview DESC NULLS LAST, release_text DESC NULLS LAST,
      original_language DESC NULLS LAST, original_title DESC NULLS LAST, genre_ids DESC NULLS LAST,
      video DESC NULLS LAST, vote_average DESC NULLS LAST) AS rn
    FROM prepared) WHERE rn = 1),
lists AS (SELECT DISTINCT genre_ids FROM latest)
"""

BUILD_CATALOG_SQL = f"""
WITH {_LATEST_RAW_SQL},
{_DECODE_SQL}
SELECT l.id, l.title, l.original_title, l.original_language, l.overview, l.popularity,
       l.parsed_release AS release_date, l.vote_average, l.vote_count, l.video, l.extract_date,
       d.genre_names
FROM latest l JOIN decoded d ON d.genre_ids IS NOT DISTINCT FROM l.genre_ids
"""

CATALOG_BY_RECENCY_SQL = f"""
SELECT id, extract_date,
       row_number() OVER (ORDER BY extract_date DESC NULLS LAST, id) AS position
FROM ({BUILD_CATALOG_SQL})
"""

MERGE_SNAPSHOTS_INTO_CATALOG_SQL = f"""
WITH raw AS ({BUILD_CATALOG_SQL}),
both_sides AS (
  SELECT *, 1 AS src FROM raw
  UNION ALL BY NAME
  SELECT *, 0 AS src FROM movie_catalog)
SELECT id, title, original_title, original_language, overview, popularity, release_date,
       vote_average, vote_count, video, extract_date, genre_names
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_date DESC NULLS LAST, src DESC) AS rn
      FROM both_sides)
WHERE rn = 1
"""

CATALOG_CHANGE_SUMMARY_SQL = f"""
WITH raw AS (SELECT id, min({MOVIE_DATE_SQL}) AS first_raw_date, max({MOVIE_DATE_SQL}) AS last_raw_date
             FROM trending_raw GROUP BY id)
SELECT coalesce(r.id, c.id) AS id,
       CASE WHEN r.id IS NULL THEN 'kept' WHEN c.id IS NULL THEN 'new' ELSE 'updated' END AS status,
       r.first_raw_date, r.last_raw_date, c.extract_date AS catalog_date
FROM raw r FULL OUTER JOIN movie_catalog c ON r.id = c.id
"""

GENRE_NAME_HISTORY_SQL = f"""
WITH daily AS (
  SELECT id, {GENRE_DATE_SQL} AS d, max(name) AS name FROM genre_raw
  WHERE {GENRE_DATE_SQL} IS NOT NULL GROUP BY ALL),
flagged AS (
  SELECT *, CASE WHEN lag(d) OVER w IS NULL OR lag(name) OVER w IS DISTINCT FROM name THEN 1 ELSE 0 END AS f
  FROM daily WINDOW w AS (PARTITION BY id ORDER BY d)),
versions AS (
  SELECT id, d, name, sum(f) OVER (PARTITION BY id ORDER BY d) AS v FROM flagged)
SELECT id, min(d) AS valid_from, lead(min(d)) OVER (PARTITION BY id ORDER BY min(d)) AS valid_to,
       max(d) AS last_seen, any_value(name) AS name
FROM versions GROUP BY id, v
"""

CATALOG_SCD2_HISTORY_SQL = f"""
WITH {_PREPARED_RAW_SQL},
weekly AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, extract_date ORDER BY
      popularity DESC NULLS LAST, vote_count DESC NULLS LAST, title DESC NULLS LAST,
      overview DESC NULLS LAST, release_text DESC NULLS LAST, original_language DESC NULLS LAST,
      original_title DESC NULLS LAST, genre_ids DESC NULLS LAST, video DESC NULLS LAST,
      vote_average DESC NULLS LAST) AS rn
    FROM prepared WHERE extract_date IS NOT NULL) WHERE rn = 1),
lists AS (SELECT DISTINCT genre_ids FROM weekly),
{_DECODE_SQL},
state AS (
  SELECT w.id, w.extract_date, w.title, w.overview, w.parsed_release AS release_date, d.genre_names
  FROM weekly w JOIN decoded d ON d.genre_ids IS NOT DISTINCT FROM w.genre_ids),
flagged AS (
  SELECT *, CASE WHEN lag(extract_date) OVER w IS NULL
                   OR lag(title) OVER w IS DISTINCT FROM title
                   OR lag(overview) OVER w IS DISTINCT FROM overview
                   OR lag(release_date) OVER w IS DISTINCT FROM release_date
                   OR lag(genre_names) OVER w IS DISTINCT FROM genre_names THEN 1 ELSE 0 END AS f
  FROM state WINDOW w AS (PARTITION BY id ORDER BY extract_date)),
versions AS (SELECT *, sum(f) OVER (PARTITION BY id ORDER BY extract_date) AS v FROM flagged),
grouped AS (
  SELECT id, v, min(extract_date) AS valid_from, any_value(title) AS title, any_value(overview) AS overview,
         any_value(release_date) AS release_date, any_value(genre_names) AS genre_names
  FROM versions GROUP BY id, v)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       title, overview, release_date, genre_names,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) IS NULL AS is_current
FROM grouped
"""
