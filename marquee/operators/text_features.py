"""Text features: tokens, stop words, hashed term counts and IDF weights.

Tokenising, stop-word removal and feature hashing use Spark ML's own
transformers (JVM-side, no Python per row).  Hashed vectors are exposed as
``indices``/``values`` arrays so that weighting and norms stay plain SQL.
IDF is fitted as a grouped count per bucket: at most ``num_features`` groups,
combined map-side, and the fitted table is small by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FEATURES = 2048
STOP_WORDS_LOCALE = "en_US"


def default_stop_words() -> list[str]:
    """Spark's default English stop-word list (181 words)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenize(df: DataFrame, col: str, out: str, drop_empty: bool = False) -> DataFrame:
    """Lower-case and split at every single whitespace character.

    Leading and inner empty tokens stay (as ``''``), trailing ones are
    dropped; ``''`` gives ``['']`` and whitespace alone gives ``[]``.
    ``drop_empty`` removes the ``''`` tokens.
    """
    res = Tokenizer(inputCol=col, outputCol=out).transform(df)
    if drop_empty:
        res = res.withColumn(out, F.array_remove(out, ""))
    return res


def remove_stop_words(
    df: DataFrame, col: str, out: str, stop_words: Sequence[str] | None = None
) -> DataFrame:
    """Remove stop words ignoring case, keeping order and repeats."""
    remover = StopWordsRemover(
        inputCol=col,
        outputCol=out,
        stopWords=list(stop_words) if stop_words is not None else default_stop_words(),
        caseSensitive=False,
        locale=STOP_WORDS_LOCALE,
    )
    return remover.transform(df)


def hashing_tf(df: DataFrame, col: str, out: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Raw term counts in ``num_features`` buckets (MurmurHash3, seed 42).

    Colliding terms add up.  ``out`` is a sparse ML vector.
    """
    return HashingTF(inputCol=col, outputCol=out, numFeatures=num_features).transform(df)


def sparse_parts(vec_col: str) -> tuple[Column, Column]:
    """``(indices, values)`` arrays of a sparse ML vector column."""
    u = F.unwrap_udt(F.col(vec_col))
    return u["indices"], u["values"]


def term_bucket(df: DataFrame, term_col: str, out: str = "bucket", num_features: int = NUM_FEATURES) -> DataFrame:
    """The hash bucket of a single term, exactly as :func:`hashing_tf` places it."""
    tmp = df.withColumn("__one", F.array(F.col(term_col)))
    tmp = hashing_tf(tmp, "__one", "__v", num_features)
    idx, _ = sparse_parts("__v")
    return tmp.withColumn(out, idx[0]).drop("__one", "__v")


def tokens_frame(
    df: DataFrame,
    text_col: str = "content",
    out: str = "tokens",
    stop_words: Sequence[str] | None = None,
    drop_empty: bool = False,
) -> DataFrame:
    """Add ``out``: ``text_col`` tokenised with stop words removed."""
    t = tokenize(df, text_col, "__words", drop_empty=drop_empty)
    t = remove_stop_words(t, "__words", out, stop_words)
    return t.drop("__words")


def term_counts(
    df: DataFrame, tokens_col: str = "tokens", num_features: int = NUM_FEATURES
) -> DataFrame:
    """Add ``indices`` (int buckets, ascending) and ``counts`` (double) arrays."""
    t = hashing_tf(df, tokens_col, "__tf", num_features)
    idx, vals = sparse_parts("__tf")
    return t.withColumn("indices", idx).withColumn("counts", vals).drop("__tf")


def fit_idf(
    counts: DataFrame, num_features: int = NUM_FEATURES, indices_col: str = "indices"
) -> DataFrame:
    """Fit ``(bucket, doc_freq, idf)`` for every bucket ``0 .. num_features-1``.

    ``idf = ln((N + 1) / (doc_freq + 1))`` with ``N`` all rows of ``counts``,
    including rows without tokens.  A bucket used by every row weighs 0.
    """
    spark = counts.sparkSession
    n_docs = counts.agg(F.count(F.lit(1)).alias("__n")).scalar()
    doc_freq = (
        counts.select(F.explode(indices_col).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    return (
        buckets.join(doc_freq, "bucket", "left")
        .fillna({"doc_freq": 0})
        .withColumn("__n", n_docs)
        .select(
            "bucket",
            F.col("doc_freq").cast("bigint").alias("doc_freq"),
            F.log((F.col("__n") + 1) / (F.col("doc_freq") + 1)).alias("idf"),
        )
    )


def weigh_per_group(counts: DataFrame, group: str, num_features: int = NUM_FEATURES, out: str = "weights") -> DataFrame:
    """Like fitting and applying IDF once for every value of ``group``.

    Each group is a corpus of its own.  Its weights travel as one array of
    ``num_features`` values, whatever the number of its rows.
    """
    sizes = counts.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    used = (
        counts.select(group, F.explode("indices").alias("__i"))
        .groupBy(group, "__i")
        .agg(F.count(F.lit(1)).alias("__df"))
        .groupBy(group)
        .agg(F.map_from_entries(F.collect_list(F.struct("__i", "__df"))).alias("__df"))
    )
    doc_freq = F.transform(
        F.sequence(F.lit(0), F.lit(num_features - 1)), lambda i: F.coalesce(F.try_element_at(F.col("__df"), i), F.lit(0))
    )
    idf = F.transform(doc_freq, lambda d: F.log((F.col("__n") + 1) / (d + 1)))
    fitted = sizes.join(used, group).select(group, idf.alias("__idf"))
    # Rows of a group without any term keep their empty vectors.
    weight = F.zip_with("indices", "counts", lambda i, c: c * F.element_at(F.col("__idf"), i + 1))
    return counts.join(fitted, group, "left").withColumn(out, F.when(F.size("indices") > 0, weight).otherwise(F.array().cast("array<double>"))).drop("__idf")


def idf_array(idf: DataFrame) -> DataFrame:
    """The fitted IDF table as one row holding a dense ``__idf`` array.

    Its size is ``num_features`` doubles whatever the data size, so it is
    safe to ship to every task.
    """
    return idf.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("bucket", "idf"))), lambda s: s["idf"]
        ).alias("__idf")
    )


def apply_idf(counts: DataFrame, idf: DataFrame, out: str = "weights") -> DataFrame:
    """Add ``out``: each bucket count times its bucket's IDF (not normalised)."""
    return (
        counts.withColumn("__idf", idf_array(idf).scalar())
        .withColumn(
            out,
            F.zip_with(
                F.col("indices"), F.col("counts"), lambda i, c: c * F.element_at(F.col("__idf"), i + 1)
            ),
        )
        .drop("__idf")
    )


def explode_vector(df: DataFrame, id_col: str, values_col: str, value_name: str) -> DataFrame:
    """``(id, bucket, value)`` rows from parallel ``indices``/``values`` arrays."""
    return df.select(
        id_col,
        F.inline(F.arrays_zip(F.col("indices").alias("bucket"), F.col(values_col).alias(value_name))),
    )


class TfidfModel:
    """Fitted IDF weights plus the settings that produced them.

    The weights are a ``(bucket, doc_freq, idf)`` table of ``num_features``
    rows; :meth:`save` writes it as Parquet so later runs can weight new rows
    without refitting.
    """

    def __init__(self, idf: DataFrame, num_features: int = NUM_FEATURES, n_docs: int | None = None):
        self.idf = idf
        self.num_features = num_features
        self.n_docs = n_docs

    @classmethod
    def fit(cls, counts: DataFrame, num_features: int = NUM_FEATURES) -> "TfidfModel":
        return cls(fit_idf(counts, num_features), num_features)

    def transform(self, counts: DataFrame, out: str = "weights") -> DataFrame:
        return apply_idf(counts, self.idf, out)

    def save(self, path: str) -> None:
        self.idf.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TfidfModel":
        idf = spark.read.parquet(path)
        return cls(idf, num_features=idf.count())


def text_features(
    df: DataFrame,
    text_col: str,
    num_features: int = NUM_FEATURES,
    stop_words: Sequence[str] | None = None,
    drop_empty: bool = False,
) -> tuple[PipelineModel, DataFrame]:
    """Fit tokenizer, stop words, hashing and IDF as one ML pipeline.

    Returns the fitted model and ``df`` with ``words``, ``filtered``,
    ``rawFeatures`` and ``features`` columns, for users who want Spark ML
    vectors rather than the array form used by the recommender.
    """
    stages = [Tokenizer(inputCol=text_col, outputCol="words")]
    if drop_empty:
        stages.append(SQLTransformer(statement="SELECT *, array_remove(words, '') AS __w FROM __THIS__"))
        stages.append(SQLTransformer(statement="SELECT * EXCEPT (words), __w AS words FROM __THIS__"))
    stages += [
        StopWordsRemover(
            inputCol="words",
            outputCol="filtered",
            stopWords=list(stop_words) if stop_words is not None else default_stop_words(),
            locale=STOP_WORDS_LOCALE,
        ),
        HashingTF(inputCol="filtered", outputCol="rawFeatures", numFeatures=num_features),
        IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=0),
    ]
    model = Pipeline(stages=stages).fit(df)
    return model, model.transform(df)

