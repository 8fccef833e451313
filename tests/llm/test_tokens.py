"""Token operators against the tokenizer libraries and exact round trips."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer
from marquee.llm import packing
from marquee.llm.tokens import Encoder


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing_plan_fills_sequences():
    rng = np.random.default_rng(1)
    lengths, counts = np.unique(rng.integers(1, 65, 5000), return_counts=True)
    plan = packing.packing_plan(dict(zip(lengths.tolist(), counts.tolist())), 64)
    assert plan["n"].sum() == 5000
    assert (plan["sequence"] + plan["n"]).max() <= 1.03 * (lengths * counts).sum() / 64
    large = plan[3 * plan["length"] > 64]
    members = np.concatenate([np.arange(s, s + n) for s, n in zip(large["sequence"], large["n"])])
    assert np.bincount(members).max() == 2


def best_tokens(word, vocabulary):
    """The best segmentation's number of tokens, by trying every last piece."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [
            (best[start][0] + vocabulary.scores[word[start:end]], best[start][1] + 1)
            for start in range(end) if word[start:end] in vocabulary.scores
        ]
        if word[end - 1] not in vocabulary.scores:
            options.append((best[end - 1][0] + vocabulary.unknown, best[end - 1][1] + len(word[end - 1].encode())))
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_the_whole_text(name):
    whole, own = Tokenizer.from_file(path(name)), Encoder(path(name))
    texts = ["a|b c | d", " | ", "|", "a |b| c", "a  b\n c d, e. İstanbul ǅ f ́g", "x <|endoftext|> y", "don't | ,. . , x,, y. \t z ", "a b a"]
    texts += ["a BİRİNCİ, BİRİNCİ. İ, b", " ".join(f"a x{chr(c)}, x{chr(c)}." for c in range(0x41, 0x250) if chr(c).isalpha())]
    for text in texts:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(next(own.encode_all([text], 2)), "<u4").tolist() == [*ids, 2]
    # Pieces that end a text in white space are known when later texts hold them inside.
    texts = [*texts, "x foo\n", "x foo\n bar", " foo\n", "foo \t", "x bar\u00a0", "y bar\u00a0 z", "", None]
    wanted = [[*whole.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode_all(texts, 2)] == wanted
