"""Every operator of this subpackage applied to a whole table.

Each function takes the session and the folder that holds the Parquet tables
and returns the operator's result for every row, reduced to identifiers,
counts and digests where the full output would repeat the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.config import scratch_dir
from marquee.llm import exact_dedup, host_trust, languages, near_dedup, packing, passages, quality, secrets, token_files, trie_counts
from marquee.sources.tables import load_table


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts and the verdict for every document."""
    docs = load_table(spark, data_dir, "documents")
    judged = docs.select("doc_id", quality.quality_verdict(F.col("text")).alias("v"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *[F.col(f"v.metrics.{c}").alias(c) for c in counts], "v.base_failed", "v.kept",
        "v.metrics.n_lines", "v.metrics.n_stop_words",
    )


def _crc32(ids: str):
    return F.crc32(F.col(ids)).cast("long").alias("ids_crc32")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of the base rules' spans."""
    found = secrets.scan_secrets(load_table(spark, data_dir, "documents"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def joined(spans):
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    own = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *counts, F.sha2(joined(own), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    pieces = packing.tokenised_pieces(load_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    # The digest replaces the ids before they would be moved.
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", _crc32("ids")))


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of every document to files and describe what they give back."""
    docs = load_table(spark, data_dir, "documents")
    manifest = token_files.write_token_files(docs, scratch_dir(spark, "token-files"), tokenizer("word_bpe_49k.json"))
    back = token_files.read_token_files(manifest)
    return back.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), _crc32("ids"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document at a similarity of 0.85."""
    groups = near_dedup.near_duplicate_groups(load_table(spark, data_dir, "documents"), percent=85)
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    groups = exact_dedup.exact_groups(load_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("document.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


#: Sites whose pages are known to be wanted or unwanted.
URL_RULES = (
    host_trust.UrlRule("com/", allow=True),
    host_trust.UrlRule("example.com/en/", allow=False),
    host_trust.UrlRule("www.example.com/en/", allow=True),
    host_trust.UrlRule("net/es/", allow=False),
    host_trust.UrlRule("net/fr/", allow=False),
)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule or link-graph verdict for the URL of every page."""
    return host_trust.judge_urls(load_table(spark, data_dir, "pages"), URL_RULES)


def count_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return trie_counts.count_tokens(load_table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages of 50 bytes or more take from every document."""
    cut = passages.remove_repeated(load_table(spark, data_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them.

    The others, chosen by a checksum of their id, are marked as held out.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = load_table(spark, data_dir, "documents")
    filters = languages.fit_filters(docs.where(~held_out))
    found = languages.identify(docs, filters).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
