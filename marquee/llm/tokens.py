"""Token ids of whole texts from a tokenizer file, encoded piece by piece.

A text is cut at single spaces between two other characters.  Byte-level and
word-level tokenizers never join characters across such a place, so the ids
of a text are those of its pieces in turn.  Each Python worker keeps the ids of the
pieces it has met, and the tokenizer sees each of them once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

# Spark's tasks already use every core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Tokenizer

CUT = re.compile(r"(?<=\S) (?=\S)")
#: A space that is not such a place, or other white space at either end.
LOOSE = re.compile(r" (?:\s|\Z)|\s(?: |\Z)|\A\s")
#: Pieces kept by a worker before it starts anew; bounds its memory.
MAX_PIECES = 600_000
#: New pieces that the tokenizer sees as one text.
TOGETHER = 256
#: Characters of the texts that are cut before their new pieces are encoded.
AHEAD = 1 << 20


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._marks = {mark: self._ids(mark).tobytes() for mark in ",."}
        self._separator = self._ids(" |")
        self._known: dict[str, bytes] = {}  # the ids that a piece has after a space
        self._open: set[str] = set()  # pieces from the end of a text that end in white space

    def _ids(self, text: str) -> array:
        (found,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", found.ids)

    def _learn(self, pieces: set[str]) -> None:
        """Add the ids of new pieces, encoded together as one text with separators."""
        known, marks = self._known, self._marks
        # A mark after a letter is a token of its own, so most words are met without it.
        # Not after a dotted capital I: in lower case it ends in a combining dot, which joins the mark.
        marked = [p for p in pieces if p[-1] in marks and p[-2:-1].isalpha() and p[-2] < "\u0250" and p[-2] != "\u0130"]
        new = list(pieces.difference(marked).union({p[:-1] for p in marked}.difference(known)))
        known.update((p, self._ids(f" {p}").tobytes()) for p in new if "|" in p)
        new = [p for p in new if "|" not in p]
        for at in range(0, len(new), TOGETHER):
            part = new[at : at + TOGETHER]
            ids = self._ids(f" {' | '.join(part)}")
            ends = [i for i, x in enumerate(ids) if x == self._separator[0]]
            if len(self._separator) == 1 and len(ends) == len(part) - 1:
                flat = ids.tobytes()
                for piece, start, end in zip(part, [0, *(i + 1 for i in ends)], [*ends, len(ids)]):
                    known[piece] = flat[4 * start : 4 * end]
            else:  # some piece holds the separator itself
                known.update((piece, self._ids(f" {piece}").tobytes()) for piece in part)
        known.update((p, known[p[:-1]] + marks[p[-1]]) for p in marked)

    def _pieces(self, text: str) -> list[str]:
        pieces = text.split(" ")
        # Where white space meets white space, fewer places are safe to cut at.
        distinct = set(pieces)
        new = " ".join((pieces[0], *distinct.difference(self._known)))
        if self._open.isdisjoint(distinct) and not LOOSE.search(new):
            return pieces
        pieces = CUT.split(text)
        if pieces[-1][-1:].isspace():
            self._open.add(pieces[-1])
        return pieces

    def encode_all(self, texts: Iterable[str | None], end_id: int) -> Iterator[bytes]:
        """The ids of each text (null: none) followed by ``end_id``.

        Some texts are cut before the first is encoded, so that their new
        pieces reach the tokenizer together.
        """
        end = int(end_id).to_bytes(4, "little")
        waiting, size = [], 0
        for text in texts:
            waiting.append(self._pieces(text or ""))
            size += len(text or "")
            if size > AHEAD:
                yield from self._encoded(waiting, end)
                waiting, size = [], 0
        yield from self._encoded(waiting, end)

    def _encoded(self, texts: list[list[str]], end: bytes) -> Iterator[bytes]:
        if len(self._known) > MAX_PIECES:
            self._known.clear()
            self._open.clear()
        if new := set().union(*(pieces[1:] for pieces in texts)).difference(self._known):
            self._learn(new)
        for first, *rest in texts:
            yield (self._ids(first).tobytes() if first else b"") + b"".join(map(self._known.__getitem__, rest)) + end


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; later tasks find its pieces known."""
    return Encoder(path)
