"""Token counts under a unigram vocabulary, computed once per shared prefix.

The best segmentation of a word into vocabulary pieces ends with some piece,
before which stands the best segmentation of a shorter prefix.  Words with a
common prefix share those, so the distinct words are put into a trie whose
nodes hold the best score and token count of their prefix: each new word costs
only the characters that no word before it had.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.pieces import SPACE, Vocabulary, load_vocabulary

WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Trie nodes a worker keeps before it starts anew; bounds its memory.
MAX_NODES = 1_000_000


class Trie:
    """Words with the token count of their best segmentation.

    A node is a tuple: best score, tokens of that segmentation, children.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._clear()

    def _clear(self) -> None:
        self._root, self._nodes, self._counts = (0.0, 0, {}), 0, {}

    def count(self, word: str) -> int:
        known = self._counts.get(word)
        if known is None:
            known = self._counts[word] = self._insert(word)
        return known

    def _insert(self, word: str) -> int:
        if self._nodes > MAX_NODES:
            self._clear()
        scores, longest = self._vocabulary.scores, self._vocabulary.longest
        node, path = self._root, [self._root]
        for end, char in enumerate(word, 1):
            following = node[2].get(char)
            if following is None:
                best, tokens = None, 0
                for start in range(max(0, end - longest), end):
                    score = scores.get(word[start:end])
                    if score is not None:
                        before = path[start]
                        total = before[0] + score
                        if best is None or total > best:
                            best, tokens = total, before[1] + 1
                if char not in scores:
                    # A character outside the vocabulary is spelled in bytes.
                    total = node[0] + self._vocabulary.unknown
                    if best is None or total > best:
                        best, tokens = total, node[1] + len(char.encode())
                following = node[2][char] = (best, tokens, {})
                self._nodes += 1
            node = following
            path.append(node)
        return node[1]


@lru_cache(maxsize=2)
def _trie(path: str) -> Trie:
    return Trie(load_vocabulary(path))


def count_tokens(docs: DataFrame, model: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` for every document.

    ``model`` is a SentencePiece file.  A null or empty text has no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _trie(model).count
        marked = load_vocabulary(model).marked
        for batch in batches:
            rows = [WORD.findall(marked(body.as_py())) for body in batch["text"]]
            totals = [sum(map(tokens, words)) for words in rows]
            columns = [batch["id"], pa.array(map(len, rows), pa.int64()), pa.array(totals, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens"])

    slim = docs.select(docs[id].cast("bigint").alias("id"), docs[text].alias("text"))
    return slim.mapInArrow(count, "doc_id bigint, n_words bigint, n_tokens bigint")
