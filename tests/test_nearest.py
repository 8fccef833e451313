"""The search for the most similar vectors against every pair's score."""

import numpy as np
import pytest

from marquee.operators import similarity
from marquee.plans.recommend import rank_candidates


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: mostly short, some with many buckets, a group of copies and one without neighbours."""
    rng = np.random.default_rng(11)
    m = np.zeros((1500, 2048))
    for n, row in enumerate(m):
        size = 600 if n % 200 == 7 else rng.integers(3, 30)
        row[(2000 * rng.random(size) ** 2).astype(int)] = rng.random(size) + 0.1
    m[100:130] = m[100]
    m[5] = 0
    m[5, 2047] = 1
    m /= np.linalg.norm(m, axis=1)[:, None]
    ids = rng.permutation(5000)[: len(m)]
    rows = [(int(i), np.flatnonzero(v).tolist(), v[v > 0].tolist()) for i, v in zip(ids, m)]
    df = spark.createDataFrame(rows, "id long, indices array<int>, unit array<double>")
    return df, ids, m @ m.T


def expected(ids, scores, allowed):
    scores = np.round(np.where(allowed, scores, 0), 6)
    cut = np.maximum(-np.sort(-scores, axis=1)[:, 2], 1e-6)
    return {(int(ids[r]), int(ids[c])) for r, c in zip(*np.nonzero(scores >= cut[:, None]))}


@pytest.mark.parametrize("direction", ["both", "forward"])
@pytest.mark.parametrize("rows_per_block", [None, 400])
def test_nearest_equal_brute_force(vectors, direction, rows_per_block):
    df, ids, scores = vectors
    found = rank_candidates(similarity.pair_scores(df, direction=direction, rows_per_block=rows_per_block), 3, "all").collect()
    allowed = ids[:, None] < ids if direction == "forward" else ids[:, None] != ids
    assert {(r.id, r.recommended_id) for r in found} == expected(ids, scores, allowed)
    place = {int(i): n for n, i in enumerate(ids)}
    assert all(abs(r.similarity - scores[place[r.id], place[r.recommended_id]]) < 1e-6 for r in found)


def test_nearest_among_others_equal_brute_force(vectors):
    df, ids, scores = vectors
    found = rank_candidates(similarity.pair_scores(df.where("id % 7 = 0"), others=df, rows_per_block=400), 3, "all").collect()
    assert {(r.id, r.recommended_id) for r in found} == expected(ids, scores, (ids[:, None] != ids) & (ids[:, None] % 7 == 0))


def test_large_catalogs_are_copied_few_times(vectors, monkeypatch):
    """A row travels once per block; a catalog of 400,000 movies has few of them."""
    blocks = []
    count = similarity._block_count

    def counted(n, parallelism, rows_per_block):
        blocks.append(count(400_000, 12, rows_per_block))
        return count(n, parallelism, rows_per_block)

    monkeypatch.setattr(similarity, "_block_count", counted)
    similarity.pair_scores(vectors[0])
    assert blocks[0] <= 20


def test_norm_is_computed_once_a_vector(spark, capsys):
    """Within the division of each value the norm would take time with the square of a vector's length."""
    df = spark.createDataFrame([(1, [3.0, 4.0]), (2, [0.0, 0.0])], "id long, weights array<double>")
    unit = similarity.l2_normalized(df)
    assert [(r.id, r.unit) for r in unit.collect()] == [(1, [0.6, 0.8])]
    capsys.readouterr()
    unit.explain(True)
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    assert "/ sqrt(" not in optimized.lower()
