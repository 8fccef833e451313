"""Near-duplicate documents by MinHash, sequential Bayesian tests and exact checks.

A document's set is its distinct five-word shingles; two documents are linked
when the Jaccard similarity of their sets reaches the threshold.

1. Documents with equal sets are represented by one of them.
2. Representatives that share a band of their MinHash signatures are
   candidates.  Each band bucket is linked as a star, so its size adds rows only
   in proportion, and the stars fall into candidate clusters.
3. Within a cluster, signatures are compared batch by batch; a pair is given
   up once the posterior probability that it reaches the threshold falls below
   ``miss``.  Surviving pairs are checked exactly on their full sets, unless
   they are already linked through others.  Large clusters are cut into tiles,
   each compared in a task of its own, so memory stays bounded; afterwards only
   documents outside a cluster's largest group still meet the other tiles.
4. The confirmed links are followed to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.config import cut_lineage, scratch_dir
from marquee.operators.graph import connected_components

WORDS = 5
BANDS, ROWS = 32, 6  # a pair at 0.85 shares no band with probability 3e-7, at 0.8 with 6e-5
BATCH = 32
TILE, TILE_SHINGLES = 512, 1 << 22  # documents and shingles of a cluster that are compared in one task
SHARED = 16  # about as many documents of a cluster are in all of its tiles
MISS = 1e-6

_random = np.random.default_rng(7)
FLIP = _random.integers(0, 1 << 32, BANDS * ROWS, "u4")
FACTOR = _random.integers(0, 1 << 31, BANDS * ROWS, "u4") * np.uint32(2) + np.uint32(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.lower())
        return value


_known = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit fingerprints of the text's five-word shingles.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  Fewer than five words make one shingle, none an empty set.
    """
    words = (text or "").encode().split()  # on bytes, white space and case are ASCII's
    if not words:
        return np.empty(0, "u8")
    if len(_known) > 1_000_000:
        _known.clear()
    hashes = np.array(list(map(_known.__getitem__, words)), "u8")
    n = min(WORDS, len(words))
    mixed = np.full(len(words) - n + 1, n, "u8")
    for i in range(n):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(words) - n + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def signature(prints: np.ndarray) -> np.ndarray:
    """The MinHash signature of a non-empty set."""
    low = prints.astype("u4")
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, "u4")
    for at in range(0, len(low), 1024):
        lowest = np.minimum(lowest, ((low[at : at + 1024, None] ^ FLIP) * FACTOR).min(axis=0))
    return lowest


@lru_cache
def least_matches(percent: int, miss: float) -> list[int]:
    """Per batch, the fewest equal signature entries so far with which a pair goes on.

    With fewer, the similarity reaches the threshold with a posterior
    probability below ``miss``, from a uniform prior.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    above = grid >= percent / 100
    limits = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for matches in range(n + 1):
            log = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[above].sum() >= miss * weight.sum():
                break
        limits.append(matches)
    return limits


def confirmed_links(
    ids: list[int], labels: list[int], texts: list[str | None], percent: int, miss: float
) -> list[tuple[int, int]]:
    """Links that connect the documents just as all links between them would.

    Documents with equal ``labels`` are known to be connected already.
    """
    sets = [shingles(text) for text in texts]
    signatures = np.array([signature(s) for s in sets])
    label, links = np.array(labels), []
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
        equal = np.zeros(len(others), int)
        for batch, least in enumerate(least_matches(percent, miss)):
            part = slice(batch * BATCH, (batch + 1) * BATCH)
            equal += (signatures[others, part] == signatures[i, part]).sum(axis=1)
            others, equal = others[equal >= least], equal[equal >= least]
        for j in others[np.argsort(-equal, kind="stable")].tolist():
            if label[i] != label[j]:
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                    links.append((ids[i], ids[j]))
                    label[label == label[j]] = label[i]
    return links


def _sketches(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Per document the size and digest of its set and a key for each band."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, body in zip(batch["id"].to_pylist(), batch["text"]):
                prints = shingles(body.as_py())
                keys = []
                if len(prints):
                    bands = signature(prints).reshape(BANDS, ROWS)
                    keys = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(bands)]
                rows.append({"id": doc, "n": len(prints), "digest": xxhash.xxh3_128_digest(prints.tobytes()), "keys": keys})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()), ("keys", pa.list_(pa.int64()))])
    slim = docs.select(docs[id].cast("bigint").alias("id"), docs[text].alias("text"))
    return slim.mapInArrow(sketch, "id bigint, n bigint, digest binary, keys array<bigint>")


def _confirmed_groups(clusters: DataFrame, texts: DataFrame, percent: int, miss: float) -> DataFrame:
    """``id`` and ``component`` of every document with a confirmed link to another of its cluster."""
    spark = texts.sparkSession
    places = "id bigint, component bigint, label bigint, a int, b int"

    def confirm(group: pa.Table) -> pa.Table:
        links = confirmed_links(*(group[c].to_pylist() for c in ("id", "label", "text")), percent, miss)
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    def compare(placed: DataFrame) -> DataFrame:
        """Links between unlike labels of the documents that meet at the same ``a`` and ``b``."""
        # Spark knows the size of a written table, so it moves the texts only where that is large.
        path = scratch_dir(spark, "near-dedup-places")
        placed.selectExpr("id", "component", "label", "cast(a as int) a", "cast(b as int) b").write.parquet(path)
        together = spark.read.schema(places).parquet(path).join(texts, "id")
        return cut_lineage(together.groupBy("component", "a", "b").applyInArrow(confirm, "src bigint, dst bigint"))

    # Each tile by itself, with some documents of the cluster in all of its tiles to join their groups.
    documents = F.count(F.lit(1))
    tiles = F.greatest(F.ceil(documents / TILE), F.ceil(F.sum("n") / TILE_SHINGLES))
    sizes = clusters.groupBy("component").agg(documents.alias("size"), tiles.alias("tiles"))
    sized = clusters.join(sizes, "component")
    everywhere = F.pmod(F.xxhash64("component", "id"), F.col("size")) < SHARED
    own = F.array(F.pmod(F.xxhash64("id"), F.col("tiles")))
    tile = F.explode(F.when(everywhere, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(own))
    groups = connected_components(compare(sized.withColumns({"label": F.col("id"), "b": F.lit(0), "a": tile})))

    # In clusters of several tiles, whoever is outside the largest group meets all other members.
    labels = groups.withColumnRenamed("component", "label")
    members = sized.where("tiles > 1").select("id", "component", (F.col("size") / F.col("tiles")).alias("each")).join(labels, "id", "left")
    members = cut_lineage(members.withColumn("label", F.coalesce("label", "id")))
    counts = members.groupBy("component", "label").agg(F.count(F.lit(1)).alias("n"), F.min("each").alias("each"))
    split = counts.groupBy("component").agg(
        F.max_by("label", F.struct("n", "label")).alias("largest"),
        F.ceil((F.sum("n") - F.max("n")) / F.min("each")).alias("strays"),
        F.ceil(F.max("n") / F.min("each")).alias("rest"),
    )
    stray, place = F.col("label") != F.col("largest"), F.xxhash64("id")
    tile = F.when(stray, F.pmod(place, F.col("strays"))).otherwise(F.col("strays") + F.pmod(place, F.col("rest")))
    last = F.when(stray, F.col("strays") + F.col("rest")).otherwise(F.col("strays")) - 1
    met = members.join(split.where("strays > 0"), "component").withColumn("tile", tile)
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), last))).where("other != tile")
    more = compare(met.withColumns({"a": F.least("tile", "other"), "b": F.greatest("tile", "other")}))
    if more.isEmpty():
        return groups
    return connected_components(groups.selectExpr("component src", "id dst").unionByName(more))


def near_duplicate_groups(
    docs: DataFrame, percent: int = 85, miss: float = MISS, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` for every document.

    A component is named by its smallest identifier.  Documents without words
    are linked with nothing; neither are rows without an identifier.  Rows that
    share an identifier count as one document with several texts.
    """
    sketches = cut_lineage(_sketches(docs, id, text))
    usable = sketches.where("n > 0 and id is not null")
    members = cut_lineage(usable.groupBy("digest").agg(F.min("id").alias("rep"), F.any_value("keys").alias("keys"), F.any_value("n").alias("n")))

    bands = members.select("rep", F.explode("keys").alias("key"))
    stars = bands.groupBy("key").agg(F.min("rep").alias("src"), F.max("rep").alias("last")).where("src < last")
    near = bands.join(stars, "key").where("rep > src").groupBy("rep").agg(F.collect_set("src").alias("centres"))
    # One link to the smallest centre; the other centres of a document, alike for all its copies, are linked once.
    ends = F.explode(F.array_append("centres", F.col("rep")))
    near = near.select(F.array_min("centres").alias("src"), ends.alias("dst")).where("src < dst").distinct()
    clusters = cut_lineage(connected_components(near).join(members.select(F.col("rep").alias("id"), "n"), "id"))

    # The texts of candidates are found once and kept; both rounds of comparisons read only them.
    path = scratch_dir(docs.sparkSession, "near-dedup-texts")
    slim = docs.select(docs[id].cast("bigint").alias("id"), docs[text].alias("text"))
    slim.join(clusters.select("id").distinct().hint("merge"), "id").write.parquet(path)
    texts = docs.sparkSession.read.schema("id bigint, text string").parquet(path)
    components = _confirmed_groups(clusters, texts, percent, miss)

    joined = sketches.select("id", "n", "digest").join(members.select("digest", "rep"), "digest", "left")
    joined = joined.join(components.withColumnRenamed("id", "rep"), "rep", "left")
    linked = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.coalesce("component", "rep"))
    return joined.select("id", F.col("n").alias("n_shingles"), F.coalesce(linked, F.col("id")).alias("component"))


def drop_near_copies(docs: DataFrame, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group stays: the one with the smallest identifier.

    Columns are unchanged.  Rows without an identifier stay.
    """
    groups = near_duplicate_groups(docs, percent, id=id, text=text)
    dropped = groups.where("id != component").select("id").distinct()
    return docs.join(dropped, docs[id] == dropped["id"], "left_anti")
