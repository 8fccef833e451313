"""Operators that judge, compare or clean documents, against brute force."""

import re

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import near_dedup, passages, secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_chain_over_tiles(spark, monkeypatch):
    """Chains of small edits, cut into many tiles, stay whole and apart from each other."""
    monkeypatch.setattr(near_dedup, "TILE", 4)
    rows = []
    for chain in range(2):
        words = [f"w{chain}x{i}" for i in range(200)]
        for step in range(30):
            words[6 * step] = f"new{step}"
            rows.append((100 * chain + step, " ".join(words)))
    # Unlike the others, yet close enough to one end of the first chain to be a candidate.
    rows.append((500, " ".join(rows[0][1].split()[:150])))
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.component for r in found} == {i: 500 if i == 500 else i // 100 * 100 for i, _ in rows}


def test_any_number_of_rules():
    """Each of many made-up rules is found; more than an automaton holds are refused."""
    rules = tuple(secrets.Rule(f"kind{i}", f"key{i:02d}=", "[0-9]", 6) for i in range(64))
    texts = [f"a key{i:02d}=1234567 b" for i in range(64)]
    assert [[n for _, n, _ in spans] for spans in secrets.find_spans(texts, rules)] == [[i] for i in range(64)]
    with pytest.raises(ValueError):
        secrets.compile_rules([*rules, rules[0]])


def test_anchors_may_share_a_name():
    """Names of anchors are short, and texts around different anchors do not mix up when judged together."""
    texts = [f"made-up start {i} " + " ".join(f"shared{i % 3}-{k}" for k in range(20)) + f" and end {i * i}" for i in range(9)]
    rows = []
    for rank, text in enumerate(texts):
        data = text.encode()
        for anchor, at, first, last, digest in zip(*(x.tolist() for x in passages.surroundings(np.frombuffer(data, "u1")))):
            assert anchor % (1 << 24) == 0
            rows.append({"anchor": anchor >> 1, "rank": rank, "other": 0, "digest": digest >> 1, "before": at - first, "body": data[first : last + 50]})

    def found(rows):
        batch = pa.RecordBatch.from_pylist(sorted(rows, key=lambda r: r["anchor"]))
        return {tuple(r.values()) for b in passages._match(iter([batch])) for r in b.to_pylist()}

    assert found(rows) and found(rows) == found([r | {"anchor": 0} for r in rows])
