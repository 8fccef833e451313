"""Similarity queries against a brute-force NumPy computation of every pair."""

import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from marquee.operators import similarity
from marquee.plans import recommend
from marquee.sources.tables import load_table
from tests.conftest import data_root


def half_up(x: float) -> float:
    return float(Decimal(repr(float(x))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def setup(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    catalog = load_table(spark, data_dir, "movie_catalog")
    _, weights = recommend.fit_vectors(recommend.corpus_frame(catalog))
    pdf = weights.select("id", "indices", "weights").toPandas()
    ids = pdf["id"].to_numpy()
    m = np.zeros((len(pdf), 2048))
    for r, (idx, w) in enumerate(zip(pdf["indices"], pdf["weights"])):
        m[r, np.asarray(idx, dtype=int)] = w
    norms = np.linalg.norm(m, axis=1)
    ok = norms > 0
    ids, m = ids[ok], m[ok] / norms[ok, None]
    s = m @ m.T
    rows = [
        (int(ids[i]), int(ids[j]), half_up(s[i, j]))
        for i in range(len(ids))
        for j in range(len(ids))
        if i != j and s[i, j] > 0
    ]
    pairs = pd.DataFrame(rows, columns=["id", "rid", "sim"])
    return data_dir, pairs


def expected_top(pairs: pd.DataFrame, k: int, ties: str) -> set:
    if ties == "all":
        rank = pairs.groupby("id")["sim"].rank(method="min", ascending=False)
        return set(map(tuple, pairs[rank <= k][["id", "rid"]].to_numpy()))
    ordered = pairs.sort_values(["id", "sim", "rid"], ascending=[True, False, True])
    return set(map(tuple, ordered.groupby("id").head(k)[["id", "rid"]].to_numpy()))


def check_scores(df, pairs):
    lookup = {(a, b): v for a, b, v in pairs.itertuples(index=False)}
    got = df.toPandas()
    for a, b, v in got[["id", "recommended_id", "similarity"]].itertuples(index=False):
        assert abs(lookup[(a, b)] - v) < 1e-6
    return set(map(tuple, got[["id", "recommended_id"]].to_numpy()))


def test_recommend_similar(spark, setup):
    data_dir, pairs = setup
    got = check_scores(recommend.recommend_similar(spark, data_dir), pairs)
    assert got == expected_top(pairs, 3, "all")


def test_recommend_forward(spark, setup):
    data_dir, pairs = setup
    got = check_scores(recommend.recommend_similar_forward(spark, data_dir), pairs)
    assert got == expected_top(pairs[pairs.rid > pairs.id], 3, "all")


def test_recommend_first_ties(spark, setup):
    data_dir, pairs = setup
    got = check_scores(recommend.recommend_similar_first_ties(spark, data_dir), pairs)
    assert got == expected_top(pairs, 3, "first")


def test_recommend_approx_recall(spark, setup):
    data_dir, pairs = setup
    got = check_scores(recommend.recommend_similar_approx(spark, data_dir), pairs)
    want = expected_top(pairs, 3, "first")
    assert len(got & want) >= 0.9 * len(want)
    assert all(a != b for a, b in got)


def test_similar_pairs_and_target(spark, setup):
    data_dir, pairs = setup
    got = {(r.id_a, r.id_b) for r in recommend.similar_pairs_above_threshold(spark, data_dir).collect()}
    want = set(map(tuple, pairs[(pairs.sim >= 0.9) & (pairs.id < pairs.rid)][["id", "rid"]].to_numpy()))
    assert got == want
    target = int(pairs.id.iloc[0])
    got_t = {r.id: r.similarity for r in recommend.similarity_to_movie(spark, data_dir, target).collect()}
    want_t = {b: v for a, b, v in pairs.itertuples(index=False) if a == target}
    assert set(got_t) == set(want_t)
    assert all(abs(got_t[i] - want_t[i]) < 1e-6 for i in want_t)


def test_recommendation_changes(spark, setup):
    data_dir, _ = setup
    changes = recommend.recommendation_changes(spark, data_dir).toPandas()
    old = {tuple(r) for r in recommend.recommend_similar_forward(spark, data_dir).collect()}
    assert set(changes["change"]) == {"added", "dropped", "kept"}
    before = changes[changes["old_similarity"].notna()]
    assert set(map(tuple, before[["id", "recommended_movie_id", "old_similarity"]].to_numpy())) == old
    assert (before["change"] != "added").all() and not changes.duplicated(["id", "recommended_movie_id"]).any()


def test_compare_recommendations(spark):
    schema = "id bigint, recommended_id bigint, similarity float"
    old = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.25)], schema)
    new = spark.createDataFrame([(1, 2, 0.75), (2, 3, 0.5)], schema)
    assert {tuple(r) for r in recommend.compare_recommendations(old, new).collect()} == {
        (1, 2, "kept", 0.5, 0.75), (1, 3, "dropped", 0.25, None), (2, 3, "added", None, 0.5)
    }


@pytest.fixture(scope="module")
def near_copies(spark):
    """Made-up movies: chains of small edits, equal texts, and unlike ones."""
    rng = np.random.default_rng(4)
    rows = []
    for chain in range(6):
        words = [f"w{rng.integers(400)}" for _ in range(60)]
        for step in range(12):
            words[rng.integers(60)] = f"w{rng.integers(400)}"
            rows += [" ".join(words)] * (1 + (step == 5) * 6)
    rows += [f"alone{i} {' '.join(f'w{rng.integers(400)}' for _ in range(10))}" for i in range(60)] + ["", None]
    return spark.createDataFrame([(i, None, t, "") for i, t in enumerate(rows)], "id long, title string, overview string, genre_names string")


@pytest.mark.parametrize("threshold", [0.5, 0.9, 0.95])
def test_near_copies_equal_brute_force(near_copies, threshold):
    model, weights = recommend.fit_vectors(near_copies)
    vectors = recommend.unit_vectors(weights)
    pdf = vectors.toPandas()
    dense = np.zeros((len(pdf), 2048))
    for n, (indices, unit) in enumerate(zip(pdf["indices"], pdf["unit"])):
        dense[n, indices] = unit
    ids, scores = pdf["id"].tolist(), dense @ dense.T
    want = {
        (ids[i], ids[j]): half_up(scores[i, j])
        for i in range(len(ids)) for j in range(len(ids)) if ids[i] < ids[j] and half_up(scores[i, j]) >= threshold
    }
    found = {(r.id_a, r.id_b): r.similarity for r in recommend.similar_pairs_frames(vectors, model.idf, threshold).collect()}
    assert len(want) > 100 and found.keys() == want.keys() and all(abs(found[p] - want[p]) < 1e-5 for p in want)

    group = {i: i for i in ids}
    for pair in want:
        low, high = sorted(group[i] for i in pair)
        group = {i: low if g == high else g for i, g in group.items()}
    sizes = pd.Series(group).value_counts()
    clusters = {(r.id, r.cluster_id, r.cluster_size) for r in recommend.duplicate_clusters_frames(near_copies, threshold).collect()}
    assert clusters == {(i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1}


def test_index_compares_few_pairs(spark):
    """Less than a third of all pairs is scored, and nine in ten neighbours are found."""
    data_dir = os.path.join(data_root(), "sf0.1")
    exact = {(r.id, r.recommended_id) for r in recommend.recommend_similar_frames(load_table(spark, data_dir, "movie_catalog"), n=None, ties="first").collect()}
    found = {(r.id, r.recommended_id) for r in recommend.recommend_similar_approx(spark, data_dir).collect()}
    assert len(found & exact) >= 0.9 * len(exact)
    _, weights = recommend.fit_vectors(load_table(spark, data_dir, "movie_catalog"))
    n, lists = weights.count(), similarity.heavy_lists(recommend.unit_vectors(weights)).groupBy("bucket").count()
    assert lists.selectExpr("sum(count * (count - 1) / 2)").first()[0] < n * (n - 1) / 6


def test_recommend_for_viewers(spark, setup):
    data_dir, pairs = setup
    ids = sorted(pairs.id.unique())
    # Made-up viewings: one viewer saw the best neighbours of the last movie, others few movies; two share a time.
    near = pairs[pairs.id == ids[0]].sort_values("sim", ascending=False).rid.head(40).tolist()
    seen = {1: [*near, ids[0]], **{u: ids[u : u + 1 + u % 4] for u in range(2, 60)}}
    rows = [(u, int(m), 0 if i < len(ms) - 2 else 1, i) for u, ms in seen.items() for i, m in enumerate(ms)]
    viewings = spark.createDataFrame(rows + rows[:20], "user_id long, id long, ts long, event_id long")
    got = recommend.recommend_for_viewers_frames(load_table(spark, data_dir, "movie_catalog"), viewings).toPandas()
    want = set()
    for user, movies in seen.items():
        open_ = pairs[(pairs.id == movies[-1]) & ~pairs.rid.isin(movies)]
        kept = open_[open_.sim.rank(method="min", ascending=False) <= 3]
        want |= {(user, r.rid, r.id, np.float32(r.sim)) for r in kept.itertuples()}
    assert {(r.user_id, r.recommended_id, r.watched_id, np.float32(r.similarity)) for r in got.itertuples()} == want
    assert len(got) == len(want) and 1 in set(got.user_id)
