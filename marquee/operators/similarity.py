"""Exact cosine similarity between sparse vectors, all pairs, in blocks.

Rows are L2-normalised once.  They are hashed into ``B`` blocks, every row is
replicated to the block pairs it belongs to, and one task compares a block pair
with NumPy.  Memory per task depends on the block size, never on the corpus
size; the shuffle moves ``n x B`` rows.  Inside a task each row keeps only its
local top candidates (ties included) or the pairs above a threshold, so the
global ranking shuffles little.

For the top ``k``, all pairs of a block pair are first scored in single precision:
buckets that many pairs share by a matrix product, rare ones entry by entry.  Only
pairs that come near a row's ``k``-th best score so far are scored in full.

Local pruning is exact: a candidate within a row's global top ``k`` is also
within its top ``k`` of any block pair.  Scores are rounded in Spark (half-up,
6 decimals); the task keeps every candidate within ``ROUNDING_MARGIN`` of the
cut so rounding can never promote a dropped candidate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Two raw scores further apart than this round to different 6-decimal values
# in the right order, so candidates below ``cut - margin`` can be dropped.
ROUNDING_MARGIN = 1e-6
ROWS_PER_BLOCK = 1500
# A top-k search keeps vectors sparse, so its blocks can be larger.
ROWS_PER_SEARCH_BLOCK = 32_000

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("other_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def l2_normalized(df: DataFrame, values_col: str = "weights", out: str = "unit") -> DataFrame:
    """Divide a vector's values by its Euclidean norm; zero vectors are dropped.

    A zero vector has no cosine with anything, so it never scores.
    """
    sq = F.aggregate(F.col(values_col), F.lit(0.0), lambda acc, x: acc + x * x)
    # As a variable the norm is computed once a vector, not once a value.
    return (
        df.withColumn("__norm", F.sqrt(sq))
        .where(F.col("__norm") > 0)
        .withColumn(out, F.transform(F.array("__norm"), lambda norm: F.transform(F.col(values_col), lambda x: x / norm))[0])
        .drop("__norm")
    )


def rounded(col: str = "score", scale: int = 6) -> Column:
    """Round half-up to ``scale`` decimals."""
    return F.round(F.col(col), scale)


def _block_count(n: int, parallelism: int, rows_per_block: int) -> int:
    by_size = math.ceil(n / rows_per_block) if n else 1
    # Enough block pairs to keep every core busy, without tiny blocks.
    by_cores = 1
    while by_cores * (by_cores + 1) // 2 < 2 * parallelism and n / (by_cores + 1) >= 64:
        by_cores += 1
    return max(1, by_size, by_cores)


def _make_scorer(mode: str, k: int, threshold: float, direction: str, symmetric: bool):
    """Build the function that scores one block pair; self-contained so it pickles by value."""

    def score(a_ids, am, b_ids=None, bm=None):
        """``(ids, other ids, scores)`` of the candidates; without ``b`` those within ``a``."""
        import numpy as np

        margin = 1e-6
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

        def emit(src_ids, dst_ids, s):
            # s: scores, rows follow src_ids, columns dst_ids; non-candidates are -inf.
            if direction == "forward":
                s = np.where(src_ids[:, None] < dst_ids[None, :], s, -np.inf)
            if s.size == 0:
                return
            if mode == "topk":
                pos = np.where(s > 0, s, -np.inf)
                kk = min(k, pos.shape[1])
                kth = -np.partition(-pos, kk - 1, axis=1)[:, kk - 1]
                keep = (pos > 0) & (pos >= (kth - margin)[:, None])
            else:
                keep = s >= threshold - margin
            r, c = np.nonzero(keep)
            out.append((src_ids[r], dst_ids[c], s[r, c]))

        if b_ids is None:
            # Score each pair once, mirror, drop self-pairs.
            s = np.triu(am @ am.T, 1)
            s = s + s.T
            np.fill_diagonal(s, -np.inf)
            emit(a_ids, a_ids, s)
        else:
            s = np.where(a_ids[:, None] != b_ids[None, :], am @ bm.T, -np.inf)
            emit(a_ids, b_ids, s)
            if symmetric:
                emit(b_ids, a_ids, s.T)
        return [np.concatenate(column) for column in zip(*out)]

    return score


def _make_kernel(num_features: int, symmetric: bool, score):
    """Build the function for one block pair of whole blocks, given as one pandas frame."""

    def kernel(pdf):
        import numpy as np
        import pandas as pd

        def dense(part):
            m = np.zeros((len(part), num_features), dtype=np.float64)
            if len(part):
                lens = part["indices"].map(len).to_numpy()
                rows = np.repeat(np.arange(len(part)), lens)
                cols = np.concatenate(part["indices"].to_numpy()).astype(np.int64)
                vals = np.concatenate(part["unit"].to_numpy()).astype(np.float64)
                m[rows, cols] = vals
            return part["id"].to_numpy(dtype=np.int64), m

        side = pdf["__side"].to_numpy()
        sides = [dense(pdf[side == 0])]
        if not (symmetric and bool(pdf["__diag"].iloc[0])):
            sides.append(dense(pdf[side == 1]))
        return pd.DataFrame(dict(zip(("id", "other_id", "score"), score(*(x for s in sides for x in s)))))

    return kernel


def _make_nearest(num_features: int, k: int, forward: bool, symmetric: bool):
    """Build the function that finds the ``k`` best of every row in one block pair of Arrow batches."""

    def search(a, b, same):
        """``(ids, other ids, scores)``; a side is ascending ids, sizes, buckets, values and where each row starts."""
        import numpy as np

        margin, slack, tiny = 1e-6, 1e-4, np.finfo(np.float32).tiny
        tile_a, tile_b = 512, 4096
        # The best score of each of so many groups of columns (or rows) tells where to look.
        groups_a, groups_b = max(16, 4 * k), max(256, 4 * k)
        # Buckets that many pairs share go through a matrix product, the others entry by entry.
        used = [np.bincount(side[2], minlength=num_features) / len(side[0]) for side in (a, b)]
        common = np.flatnonzero(used[0] * used[1] > 0.0004)
        place = np.full(num_features, -1)
        place[common] = np.arange(len(common))
        # Where a product may be negative, rounding can hide a small positive score.
        lowest = tiny if min(a[3].min(initial=0), b[3].min(initial=0)) >= 0 else -np.inf

        def tile(side, first, step, groups):
            """Neighbouring rows: common buckets as a matrix, then row, bucket and value of the other entries.

            Empty rows fill the last group.
            """
            sizes = side[1][first : first + step]
            part = slice(side[4][first], side[4][first] + sizes.sum())
            row, bucket, value = np.repeat(np.arange(len(sizes)), sizes), side[2][part], side[3][part].astype(np.float32)
            m = np.zeros((-(-len(sizes) // groups) * groups, len(common)), np.float32)
            dense = place[bucket] >= 0
            m[row[dense], place[bucket[dense]]] = value[dense]
            return m, row[~dense], bucket[~dense], value[~dense]

        def by_bucket(m, row, bucket, value):
            order = np.argsort(bucket, kind="stable")
            count = np.bincount(bucket, minlength=num_features)
            return m, row[order], value[order], count, np.cumsum(count) - count

        def products(x, y):
            """Scores of all pairs of two tiles, in single precision."""
            (m, row, bucket, value), (other, column, weight, count, start) = x, y
            out = m @ other.T
            n = count[bucket]
            at = np.repeat(start[bucket] - np.cumsum(n) + n, n) + np.arange(n.sum())
            np.add.at(out.ravel(), np.repeat(row * len(other), n) + column[at], np.repeat(value, n) * weight[at])
            return out

        def near(scores, cut, which):
            """Rows and columns of the scores that can be among the ``k`` best of their row (or column)."""
            if which:
                heads = scores.reshape(-1, groups_a, scores.shape[1]).max(axis=0)
                kth = np.partition(heads, groups_a - k, axis=0)[groups_a - k]
            else:
                heads = scores.reshape(len(scores), -1, groups_b).max(axis=1)
                kth = np.partition(heads, groups_b - k, axis=1)[:, groups_b - k]
            cut = np.maximum(cut, kth)
            low = np.where(cut > 0, np.maximum(cut - slack, lowest), lowest).astype(np.float32)
            r, c = np.nonzero(heads >= (low if which else low[:, None]))
            if which:
                r, c = np.broadcast_arrays(r[:, None] + np.arange(0, len(scores), groups_a), c[:, None])
            else:
                r, c = np.broadcast_arrays(r[:, None], c[:, None] + np.arange(0, scores.shape[1], groups_b))
            s = scores[r, c]
            ok = (s >= low[c if which else r]) & (s != 0)
            return r[ok], c[ok]

        def exact(rows, r, c):
            """Scores of ``r`` within the dense ``rows`` against ``c``."""
            out, flat = np.empty(len(r)), rows.ravel()
            for i in range(0, len(r), 2048):
                other = c[i : i + 2048]
                sizes = b[1][other]
                starts = np.cumsum(sizes) - sizes
                at = np.repeat(b[4][other] - starts, sizes) + np.arange(sizes.sum())
                cell = np.repeat(r[i : i + 2048] * num_features, sizes) + b[2].take(at)
                out[i : i + 2048] = np.add.reduceat(flat.take(cell) * b[3].take(at), starts)
            return out

        def best(rows, scores, n):
            """The ``k`` greatest scores of each of ``n`` rows, 0 where there are fewer."""
            order = np.lexsort((-scores, rows))
            rows, scores = rows[order], scores[order]
            nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
            out = np.zeros((n, k))
            out[rows[nth < k], nth[nth < k]] = scores[nth < k]
            return out

        # Within one block each pair is scored once and offered to both of its rows.
        top, found = [np.zeros((len(a[0]), k))], [[]]
        top.append(top[0] if same else np.zeros((len(b[0]), k)))
        found.append(found[0] if same else [])

        def offer(which, rows, others, scores):
            ok = (scores > 0) & (scores >= top[which][rows, -1] - margin)
            if ok.any():
                rows, others, scores = rows[ok], others[ok], scores[ok]
                found[which].append((rows, others, scores))
                touched, at = np.unique(rows, return_inverse=True)
                merged = np.concatenate([top[which][touched], best(at, scores, len(touched))], axis=1)
                top[which][touched] = -np.sort(-merged, axis=1)[:, :k]

        # In ``b``, rows from ``equal`` up to ``above`` have the same id as that of ``a``.
        equal, above = [np.searchsorted(b[0], a[0], side) for side in ("left", "right")]
        columns = [(j, by_bucket(*tile(b, j, tile_b, groups_b))) for j in range(0, len(b[0]), tile_b)]
        for i in range(0, len(a[0]), tile_a):
            x = tile(a, i, tile_a, groups_a)
            rows = slice(i, min(i + tile_a, len(a[0])))
            sizes = a[1][rows]
            part = slice(a[4][i], a[4][i] + sizes.sum())
            full = np.zeros((len(sizes), num_features))
            full[np.repeat(np.arange(len(sizes)), sizes), a[2][part]] = a[3][part]
            for j, y in columns:
                stop = min(j + tile_b, len(b[0]))
                if same and stop <= i + 1:
                    continue
                scores = products(x, y)
                if same and j <= rows.stop:
                    scores = np.triu(scores, i - j + 1)
                elif not same:
                    for r in np.flatnonzero((equal[rows] < above[rows]) & (equal[rows] < stop) & (above[rows] > j)):
                        scores[r, max(equal[i + r] - j, 0) : above[i + r] - j] = 0
                ways = [scores, scores][: 1 + symmetric]
                if forward:
                    here = np.arange(j, j + scores.shape[1])
                    higher, lower = np.zeros((2, *scores.shape), bool)
                    higher[: len(sizes)], lower[: len(sizes)] = here >= above[rows, None], here < equal[rows, None]
                    ways = [np.where(side, scores, 0) for side in (higher, lower)[: len(ways)]]
                for which, s in enumerate(ways):
                    cut = np.zeros(s.shape[which])
                    known = top[which][(rows, slice(j, stop))[which], -1]
                    cut[: len(known)] = known
                    r, c = near(s, cut, which)
                    pair = [r + i, c + j]
                    offer(which, pair[which], pair[1 - which], exact(full, r, c + j))
        out = []
        for ids, other_ids, cut, pairs in [(a[0], b[0], top[0], found[0]), (b[0], a[0], top[1], found[1])][: 2 - same]:
            r, c, s = [np.concatenate(column) for column in zip((np.zeros(0, np.int64),) * 2 + (np.zeros(0),), *pairs)]
            ok = s >= cut[r, -1] - margin
            out.append((ids[r[ok]], other_ids[c[ok]], s[ok]))
        return [np.concatenate(column) for column in zip(*out)]

    def nearest(batches):
        import numpy as np
        import pyarrow as pa

        batches = list(batches)  # one block pair
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        pairs = table["__pair"].to_numpy()

        def side(rows):
            part = table.filter(pa.array(rows)).sort_by("id").combine_chunks()
            buckets, unit = part["indices"].combine_chunks(), part["unit"].combine_chunks()
            sizes = np.asarray(buckets.value_lengths()).astype(np.int64)
            flat = [np.asarray(buckets.flatten()).astype(np.int64), np.asarray(unit.flatten())]
            return [part["id"].to_numpy(), sizes, *flat, np.cumsum(sizes) - sizes]

        for pair in np.unique(pairs):
            here, second = pairs == pair, table["__side"].to_numpy() == 1
            same = symmetric and table["__diag"].to_numpy()[here][0]
            a = side(here & ~second)
            b = a if same else side(here & second)
            if len(a[0]) and len(b[0]):
                columns = [pa.array(c) for c in search(a, b, same)]
                yield from pa.table(columns, ["id", "other_id", "score"]).to_batches(max_chunksize=100_000)

    return nearest


def _grouped_scores(vectors, within, num_features, mode, k, threshold, direction, rows_per_block) -> DataFrame:
    """Block pairs inside each group.  Many groups are small, so a task reads them in a row."""
    score = _make_scorer(mode, k, threshold, direction, symmetric=True)
    key = [within, "__low", "__high"]

    def scored(batches):
        import numpy as np
        import pyarrow as pa

        def run(table):
            table = table.combine_chunks()
            columns = [table[c].to_numpy() for c in key]
            borders = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
            ids, second = table["id"].to_numpy(), table["__side"].to_numpy() == 1
            lists = table["indices"].combine_chunks()
            sizes = np.asarray(lists.value_lengths())
            starts = np.concatenate([[0], np.cumsum(sizes)])
            flat, unit = np.asarray(lists.flatten()), np.asarray(table["unit"].combine_chunks().flatten())
            groups, found = [], []
            for start, stop in zip([0, *borders], [*borders, len(ids)]):
                m = np.zeros((stop - start, num_features))
                part = slice(starts[start], starts[stop])
                m[np.repeat(np.arange(stop - start), sizes[start:stop]), flat[part]] = unit[part]
                own, other = ids[start:stop], second[start:stop]
                same = columns[1][start] == columns[2][start]
                pairs = score(own, m) if same else score(own[~other], m[~other], own[other], m[other])
                groups.append(np.full(len(pairs[0]), start))
                found.append(pairs)
            taken = table[within].take(pa.array(np.concatenate(groups)))
            out = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield from pa.table([taken, *out], [within, "id", "other_id", "score"]).to_batches()

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            # The last group may go on in the next batch.
            last = [rest[c][-1] for c in key]
            whole = len(rest)
            while whole and [rest[c][whole - 1] for c in key] == last:
                whole -= 1
            if whole:
                yield from run(rest.slice(0, whole))
                rest = rest.slice(whole)
        if rest is not None and len(rest):
            yield from run(rest)

    sizes = vectors.groupBy(within).agg(F.ceil(F.count(F.lit(1)) / rows_per_block).cast("int").alias("__b"))
    own = F.pmod(F.xxhash64("id"), F.col("__b")).cast("int")
    placed = (
        vectors.select(within, "id", "indices", "unit")
        .join(sizes, within)
        .withColumn("__blk", own)
        .withColumn("__j", F.explode(F.sequence(F.lit(0), F.col("__b") - 1)))
    )
    low, high = F.least("__blk", "__j"), F.greatest("__blk", "__j")
    rows = placed.select(
        within, low.alias("__low"), high.alias("__high"), F.when(F.col("__blk") == low, 0).otherwise(1).alias("__side"),
        "id", "indices", "unit",
    )
    schema = T.StructType([vectors.schema[within], *PAIR_SCHEMA.fields])
    # Few bytes mean much work here, so small partitions are not merged.
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *key).sortWithinPartitions(*key).mapInArrow(scored, schema)


def pair_scores(
    vectors: DataFrame,
    others: DataFrame | None = None,
    num_features: int = 2048,
    mode: str = "topk",
    k: int = 3,
    threshold: float = 0.0,
    direction: str = "both",
    rows_per_block: int | None = None,
    within: str | None = None,
) -> DataFrame:
    """Candidate ``(id, other_id, score)`` rows with raw cosine scores.

    ``vectors`` holds ``id``, ``indices`` and ``unit`` (L2-normalised values).
    Without ``others`` all pairs within ``vectors`` are scored, each unordered
    pair once; ``direction="forward"`` keeps only ``id < other_id``.  With
    ``others``, rows of ``vectors`` are scored against rows of ``others``.

    ``mode="topk"`` keeps, per ``id``, every positive candidate that could be
    within the top ``k`` after rounding; ``mode="threshold"`` keeps the pairs
    that could round to at least ``threshold``.  Rank or filter the rounded
    score afterwards.

    With ``within`` only rows of ``vectors`` with the same value in that column
    are compared, and the column comes first in the result.  An id may stand in
    several such groups.  Each is cut into blocks by its own size.
    """
    searches = mode == "topk" and within is None
    rows_per_block = rows_per_block or (ROWS_PER_SEARCH_BLOCK if searches else ROWS_PER_BLOCK)
    if within is not None:
        return _grouped_scores(vectors, within, num_features, mode, k, threshold, direction, rows_per_block)
    spark = vectors.sparkSession
    cols = ["id", "indices", "unit"]
    left = vectors.select(*cols)
    parallelism = spark.sparkContext.defaultParallelism
    symmetric = others is None
    if symmetric:
        n = left.count()
        b = _block_count(n, parallelism, rows_per_block)
        tasks = b * (b + 1) // 2
        blk = F.pmod(F.xxhash64("id"), F.lit(b))
        j = F.explode(F.sequence(F.lit(0), F.lit(b - 1)))
        rep = left.withColumn("__blk", blk).withColumn("__j", j)
        lo = F.least("__blk", "__j")
        hi = F.greatest("__blk", "__j")
        rows = rep.select(
            (hi * (hi + 1) / 2 + lo).cast("int").alias("__pair"),
            F.when(F.col("__blk") == lo, 0).otherwise(1).alias("__side"),
            (lo == hi).alias("__diag"),
            *cols,
        )
    else:
        right = others.select(*cols)
        n_left, n_right = left.count(), right.count()
        b_left = max(1, math.ceil(n_left / rows_per_block))
        b_right = _block_count(n_right, parallelism, rows_per_block)
        tasks = b_left * b_right
        lrows = (
            left.withColumn("__blk", F.pmod(F.xxhash64("id"), F.lit(b_left)))
            .withColumn("__j", F.explode(F.sequence(F.lit(0), F.lit(b_right - 1))))
            .select((F.col("__blk") * b_right + F.col("__j")).alias("__pair"), F.lit(0).alias("__side"), *cols)
        )
        rrows = (
            right.withColumn("__blk", F.pmod(F.xxhash64("id"), F.lit(b_right)))
            .withColumn("__i", F.explode(F.sequence(F.lit(0), F.lit(b_left - 1))))
            .select((F.col("__i") * b_right + F.col("__blk")).alias("__pair"), F.lit(1).alias("__side"), *cols)
        )
        rows = lrows.unionByName(rrows)
    if searches:
        nearest = _make_nearest(num_features, k, direction == "forward", symmetric)
        return rows.repartitionById(tasks, F.col("__pair").cast("int")).mapInArrow(nearest, PAIR_SCHEMA)
    kernel = _make_kernel(num_features, symmetric, _make_scorer(mode, k, threshold, direction, symmetric))
    return rows.groupBy("__pair").applyInPandas(kernel, PAIR_SCHEMA)


def _listed(vectors: DataFrame, buckets: Column) -> DataFrame:
    return vectors.select(F.explode(buckets).alias("bucket"), "id", "indices", "unit")


def near_pairs(vectors: DataFrame, idf: DataFrame, threshold: float, num_features: int = 2048) -> DataFrame:
    """All pairs ``id < other_id`` whose cosine could round to ``threshold`` or more.

    Exact, without comparing all pairs.  Take each vector's buckets from the
    rarest on, and stop once the rest of the vector is shorter than the threshold.
    Two vectors without a common bucket in these leading parts can't reach it, so
    rows are compared only where they share one.
    """
    # Rarer buckets weigh more; the order is the same for every vector.
    weight = idf.agg(F.transform(F.array_sort(F.collect_list(F.struct("bucket", "idf"))), lambda s: s["idf"])).scalar()
    least = (threshold - ROUNDING_MARGIN) ** 2 - 1e-9
    ranked = vectors.withColumn("__idf", weight).withColumn(
        "__parts",
        F.array_sort(
            F.zip_with("indices", "unit", lambda i, v: F.struct((-F.element_at("__idf", i + 1)).alias("o"), i.alias("i"), (v * v).alias("w")))
        ),
    )
    start = F.struct(F.lit(1.0).alias("rest"), F.array().cast("array<int>").alias("kept"))
    leading = F.aggregate(
        "__parts",
        start,
        lambda acc, p: F.struct(
            (acc["rest"] - p["w"]).alias("rest"),
            F.when(acc["rest"] >= least, F.concat(acc["kept"], F.array(p["i"]))).otherwise(acc["kept"]).alias("kept"),
        ),
        lambda acc: acc["kept"],
    )
    found = pair_scores(
        _listed(ranked, leading), num_features=num_features, mode="threshold", threshold=threshold, direction="forward", within="bucket"
    )
    return found.groupBy("id", "other_id").agg(F.max("score").alias("score"))


def heavy_lists(vectors: DataFrame, mass: float = 0.85) -> DataFrame:
    """Each vector under its heaviest buckets, as many as hold ``mass`` of its squared length."""
    heavy = F.array_sort(F.zip_with("indices", "unit", lambda i, v: F.struct((-v * v).alias("w"), i.alias("i"))))
    start = F.struct(F.lit(0.0).alias("held"), F.array().cast("array<int>").alias("kept"))
    buckets = F.aggregate(
        heavy,
        start,
        lambda acc, p: F.struct(
            (acc["held"] - p["w"]).alias("held"),
            F.when(acc["held"] < mass, F.concat(acc["kept"], F.array(p["i"]))).otherwise(acc["kept"]).alias("kept"),
        ),
        lambda acc: acc["kept"],
    )
    return _listed(vectors, buckets)


def indexed_neighbours(vectors: DataFrame, k: int, mass: float = 0.85, num_features: int = 2048) -> DataFrame:
    """Likely nearest neighbours with exact scores, from a fraction of all pairs.

    Vectors are compared only within their :func:`heavy_lists`.  Near neighbours
    owe their score to heavy buckets, so few are missed.
    """
    found = pair_scores(heavy_lists(vectors, mass), num_features=num_features, k=k, within="bucket")
    return found.groupBy("id", "other_id").agg(F.max("score").alias("score"))


def score_against(vectors: DataFrame, target: DataFrame, num_features: int = 2048) -> DataFrame:
    """Raw cosine of every row of ``vectors`` against the single row ``target``.

    ``target`` (one row, ``indices`` and ``unit``) is spread into a dense array
    of ``num_features`` doubles, computed once as a scalar subquery; every dot
    product is a JVM-side array expression, so the catalog is scanned once
    with no shuffle and no join.
    """
    dense = target.select(
        F.transform(
            F.sequence(F.lit(0), F.lit(num_features - 1)),
            lambda i: F.coalesce(
                F.element_at(
                    F.map_from_arrays(F.col("indices"), F.col("unit")), i
                ),
                F.lit(0.0),
            ),
        ).alias("__t"),
        F.col("id").alias("__target"),
    )
    dot = F.aggregate(
        F.zip_with(F.col("indices"), F.col("unit"), lambda i, v: v * F.element_at(F.col("__t"), i + 1)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return (
        vectors.withColumn("__t", dense.select("__t").scalar())
        .withColumn("__target", dense.select("__target").scalar())
        .where(F.col("id") != F.col("__target"))
        .select("id", dot.alias("score"))
    )
