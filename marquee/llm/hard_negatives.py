"""Hard negatives for contrastive training, by exact search over shared lists.

For an anchor, the nearest other rows of its label are its positives.  A hard
negative of such a pair is a near row of another label that scores at most the
positive, and at least a given share of it.  Scores are inner products.

Anchors are cut into blocks and rows into shards, and every block meets every
shard in a task of bounded size.  There the anchors of a block are clustered.
By the triangle inequality on angles, no member of a cluster can score higher
with a row than the row's bound, which its angle to the centre gives.  The rows
of the shard are sorted by that bound once for the cluster.  Each member walks
down this list until the bound falls below what it still needs, which proves
that the rest of the list holds nothing for it.

Scores of whole-numbered vectors are exact below 2**53.  Rows with a null id or
label, or with a null vector, component or non-finite component, take no part.
Only vectors of equal length are compared.  Rows with one id count once, as the
one with the greatest label and vector.  Ties go to smaller ids.  An anchor
without positives or negatives gives no rows, as does an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.config import scratch_dir
from marquee.operators.relational import latest_per_key

#: Vector components in a shard of rows and in a block of anchors.
SHARD_VALUES, BLOCK_VALUES = 1 << 23, 1 << 22
#: Anchors that share a list, on average, and rows read from it at a time.
MEMBERS, STRIDE = 64, 4096

FOUND = "anchor bigint, low double, high double, id bigint, score double"


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return rows / np.where(norms > 0, norms, 1)[:, None], norms


def clusters(units: np.ndarray, rounds: int = 5) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(centre, members)`` of a spherical k-means over unit vectors."""
    count = math.ceil(len(units) / MEMBERS)
    centres = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.any(sums, axis=1)[:, None], _unit(sums)[0], centres)
    nearest = np.argmax(units @ centres.T, axis=1)
    for number in np.unique(nearest):
        yield centres[number], np.flatnonzero(nearest == number)


def shared_list(centre: np.ndarray, members: np.ndarray, units: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows by falling bound on their inner product with any member's unit vector."""
    spread = np.arccos(np.clip(members @ centre, -1, 1)).max()
    angle = np.arccos(np.clip(units @ centre, -1, 1))
    # Angles near 0 lose half the digits of the cosine, hence the margin.
    bound = norms * np.cos(np.maximum(0, angle - spread - 1e-7)) + 1e-6 * norms
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def _best(wants, scores, ids, k):
    """Each want's ``k`` best rows, by falling score and then rising id."""
    order = np.lexsort((ids, -scores, wants))
    wants = wants[order]
    rank = np.arange(len(wants)) - np.searchsorted(wants, wants)
    order = order[rank < k]
    return order, wants[rank < k], rank[rank < k]


def search(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], same: bool, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows for every anchor, of its label or of others.

    ``anchors`` and ``rows`` hold ``id``, ``label`` and ``vector``.  An anchor
    only wants scores from ``low`` to ``high``; the same one may stand there for
    several ranges.  Returns the anchors' numbers, ids and scores of what was
    found, and how many rows were scored.
    """
    units, norms = _unit(rows["vector"])
    own, lengths = _unit(anchors["vector"])
    out, walked = [(np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))], 0
    for centre, members in clusters(own):
        order, bound = shared_list(centre, own[members], units, norms)
        wants, ids, scores = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
        need = anchors["low"][members].copy()
        for start in range(0, len(order), STRIDE):
            open_ = np.flatnonzero(lengths[members] * bound[start] >= need)
            if not len(open_):
                break
            near, who = order[start : start + STRIDE], members[open_]
            product = anchors["vector"][who] @ rows["vector"][near].T
            walked += product.size
            fits = (anchors["label"][who][:, None] == rows["label"][near]) == same
            fits &= (product >= need[open_][:, None]) & (product <= anchors["high"][who][:, None])
            fits &= anchors["id"][who][:, None] != rows["id"][near]
            r, c = np.nonzero(fits)
            wants, ids = np.concatenate([wants, open_[r]]), np.concatenate([ids, rows["id"][near[c]]])
            scores = np.concatenate([scores, product[r, c]])
            kept, wants, rank = _best(wants, scores, ids, k)
            ids, scores = ids[kept], scores[kept]
            full = rank == k - 1
            need[wants[full]] = scores[full]
        out.append((members[wants], ids, scores))
    return *(np.concatenate(column) for column in zip(*out)), walked


def _met(anchors: DataFrame, rows: DataFrame, same: bool, k: int) -> DataFrame:
    """Candidates for every anchor from each shard of rows; at most ``k`` a shard."""
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max("dim").alias("dim")).first()
    dim, asked = size.dim or 1, anchors.count()
    spread = min(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(size.n / STRIDE))
    shards = max(1, spread, math.ceil(size.n * dim / SHARD_VALUES))
    blocks = max(1, math.ceil(asked * dim / BLOCK_VALUES))

    def number(parts):
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def all_of(parts):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [{"vector": _matrix(t)} if t.num_rows else None for t in (left, right)]
        if None in sides:
            return pa.table({"anchor": pa.array([], pa.int64()), "low": pa.array([], pa.float64()), "high": pa.array([], pa.float64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        for side, table in zip(sides, (left, right)):
            side |= {c: table[c].to_numpy() for c in table.column_names if c in ("id", "label", "low", "high")}
        anchor, found, score, _ = search(*sides, same, k)
        return pa.table({"anchor": sides[0]["id"][anchor], "low": sides[0]["low"][anchor], "high": sides[0]["high"][anchor], "id": found, "score": score})

    left = anchors.select("dim", number(blocks).alias("block"), all_of(shards).alias("shard"), "id", "label", "vector", "low", "high")
    # Both sides may come from one table; new names keep their columns apart.
    own = [F.col(c).alias(c) for c in ("dim", "id", "label", "vector")]
    right = rows.select(*own, all_of(blocks).alias("block"), number(shards).alias("shard"))
    pair = ("dim", "block", "shard")
    return left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInArrow(meet, FOUND)


def _first(found: DataFrame, key: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down, so that scores are exact on any machine."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """Hard negatives of ``vectors(id, label, vector)`` for the rows that fit ``is_anchor``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both
    scores.  A negative scores from ``least_percent`` to 100 per cent of its
    positive; the best ``negatives`` are given for each pair.
    """
    spark = vectors.sparkSession
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite & (F.size("vector") > 0))
    usable = usable.select(
        F.col("id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
        whole_numbers(F.col("vector"), scale).alias("vector"), F.size("vector").alias("dim"), is_anchor.alias("is_anchor"),
    )
    # Read four times below, and small once components are whole numbers.
    path = scratch_dir(spark, "hard-negatives")
    latest_per_key(usable, ["id"], ["label", "vector"]).write.parquet(path)
    rows = spark.read.parquet(path)
    anchors = rows.where("is_anchor")

    any_score = {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    near = _first(_met(anchors.withColumns(any_score), rows, True, positives), ["anchor"], positives)
    near.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{path}-positives")
    pairs = spark.read.parquet(f"{path}-positives")

    # The smallest whole score that is large enough; equal positives share a range.
    low = F.ceil(F.col("positive_score") * least_percent / 100)
    ranges = pairs.select(F.col("anchor").alias("id"), "positive_score").distinct().where("positive_score >= 0")
    ranges = ranges.select("id", low.cast("double").alias("low"), F.col("positive_score").alias("high"))
    hard = _first(_met(anchors.join(ranges, "id"), rows, False, negatives), ["anchor", "high"], negatives)
    return pairs.join(hard.withColumnRenamed("high", "positive_score"), ["anchor", "positive_score"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        F.col("positive_score").cast("bigint").alias("positive_score"), F.col("score").cast("bigint").alias("negative_score"),
    )
