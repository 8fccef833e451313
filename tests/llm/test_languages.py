"""Language identification on made-up languages, and its filters against plain sets."""

import random

import numpy as np
import pytest

from marquee.llm import languages

# Invented languages, each with syllables of its own and some shared ones.
SYLLABLES = {"aa": "ka lo mi te éru na", "bb": "schu ven gar na ost üb", "cc": "пра сто ви лок мен на"}


def _text(rng, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(2, 5))) for _ in range(words)).capitalize() + ", 12."


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(5)
    rows = [(i, _text(rng, lang, rng.randrange(20, 80)), lang) for i in range(300) for lang in [rng.choice([*SYLLABLES])]]
    # Some labels are wrong, some rows lack a part.
    rows += [(900 + i, _text(rng, "aa", 30), "bb") for i in range(5)] + [(None, None, "aa"), (990, "lost label", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()


def test_held_out_accuracy(spark, labelled):
    filters = languages.fit_filters(labelled)
    rng = random.Random(6)
    rows = [(i, _text(rng, lang, 8), lang) for i in range(200) for lang in [rng.choice([*SYLLABLES])]]
    found = languages.identify(spark.createDataFrame(rows, labelled.schema), filters).collect()
    assert all(0 < r.score <= 1 for r in found)
    assert sum(r.language == rows[r.id][2] for r in found) >= 0.98 * len(rows)


def test_sample_bounds_the_documents_read(labelled):
    filters = languages.fit_filters(labelled, sample=20)
    assert set(filters.languages) == set(SYLLABLES)
    assert filters.slices.any() and filters._filled().max() < languages.fit_filters(labelled)._filled().max()


def test_votes_are_counts_of_contained_runs():
    """A nearly empty filter has no false positives, so votes are exact counts, over any chunks."""
    texts = ["Kalo, MITE kalo", None, "", "x" * 3 * languages.CHUNK, "kalo " * (languages.CHUNK // 4)]
    known = {b" kalo", b"kalo ", b"xxxxx"}
    slices = np.zeros((languages.SLOTS, 2), np.uint8)
    runs = np.array([int.from_bytes(k, "big") for k in known], np.uint64)
    for k in range(languages.HASHES):
        slices[languages._slots(runs, k), 1] |= 2
    filters = languages.LanguageFilters(tuple(f"l{i}" for i in range(10)), slices)
    want = []
    for text in texts:
        body = f" {' '.join((text or '').lower().replace(',', ' ').split())} ".encode()
        want.append(sum(body[i : i + 5] in known for i in range(len(body) - 4)) if len(body) < 50 else None)
    want[3], want[4] = 3 * languages.CHUNK - 4, 2 * (languages.CHUNK // 4)
    votes = filters.votes(texts)
    assert np.allclose(votes[:, 9], want) and not votes[:, :9].any()
