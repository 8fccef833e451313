"""Hard negatives against brute force, and how far the shared lists are read."""

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, anchor int, low int"


def _grouped(rng, groups, size, width=16):
    centres = rng.normal(size=(groups, width)) * 3
    return np.repeat(centres, size, axis=0) + rng.normal(size=(groups * size, width)) * 0.05


def test_lists_end_early_and_lose_nothing():
    rng = np.random.default_rng(1)
    vectors = np.floor(_grouped(rng, 60, 500) * 256)
    labels = rng.integers(0, 3, len(vectors))
    rows = {"id": np.arange(len(vectors)), "label": labels, "vector": vectors}
    asked = np.arange(0, len(vectors), 50)
    anchors = {k: v[asked] for k, v in rows.items()} | {"low": np.full(len(asked), -np.inf), "high": np.full(len(asked), np.inf)}
    for same in (True, False):
        anchor, ids, scores, walked = hard_negatives.search(anchors, rows, same, 5)
        assert walked < 0.5 * len(asked) * len(vectors)
        for n, i in enumerate(asked):
            product = vectors @ vectors[i]
            fits = np.flatnonzero(((labels == labels[i]) == same) & (np.arange(len(labels)) != i))
            best = fits[np.lexsort((fits, -product[fits]))][:5]
            assert ids[anchor == n].tolist() == best.tolist() and scores[anchor == n].tolist() == product[best].tolist()


def _expected(rows, least):
    rows = {i: (label, np.floor(np.array(v) * 256)) for i, label, v in rows}
    want = []
    for anchor in (i for i in rows if i % 3 == 0):
        label, vector = rows[anchor]
        near = sorted((-float(vector @ v), i, own == label) for i, (own, v) in rows.items() if i != anchor and len(v) == len(vector))
        for positive, positive_id, _ in [n for n in near if n[2]][:5]:
            fits = [n for n in near if not n[2] and least * positive >= 100 * n[0] >= 100 * positive][:5]
            want += [(anchor, positive_id, k, n[1], -int(positive), -int(n[0])) for k, n in enumerate(fits, 1)]
    return sorted(want)


def test_mined_rows(spark, monkeypatch):
    """Ties, equal vectors, other lengths and unusable rows, over several blocks and shards."""
    monkeypatch.setattr(hard_negatives, "SHARD_VALUES", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 100)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 4)), rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(120)]
    rows += [(200 + i, i % 2, [1.0, 0.0, 0.5, 0.5]) for i in range(30)] + [(300 + i, i % 2, [1.0, i / 4]) for i in range(12)]
    rows += [(400, 1, [0.0] * 4)]
    broken = [(501, None, [1.0] * 4), (504, 1, None), (507, 1, [1.0, None, 1.0, 1.0]), (510, 1, [float("nan")] * 4), (None, 1, [1.0] * 4), (513, 1, [])]
    given = [(*row, None, 3) for row in rows + rows[:20] + broken]
    vectors = spark.createDataFrame(given, SCHEMA)
    found = hard_negatives.mine_hard_negatives(vectors, F.col("id") % 3 == 0)
    want = _expected(rows, 80)
    assert want and sorted(map(tuple, found.collect())) == want
    assert hard_negatives.mine_hard_negatives(vectors.where("false"), F.col("id") % 3 == 0).isEmpty()
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(False)).isEmpty()
