"""Passages that repeat across documents, found by sorting hashed suffixes.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts
in a document with a smaller identifier.  No text is compared with every other:

1. Every string of that length contains one anchor, the 24-byte substring with
   the lowest hash in it.  Equal strings have equal anchors at the same place,
   so only texts around anchors that occur in several documents matter.
2. Surroundings are first compared as a whole, by the anchor and a 64-bit digest.
   All but those of the smallest identifier are copies and go; only the first
   of each is compared with the other surroundings of its anchor.
3. These meet in one task, which sorts the suffixes that start at the anchor.
   A merge sort compares them by their common extension, found by binary search
   over prefix hashes; the extensions are then verified on the bytes themselves.
4. Neighbours in that order share the right part of a string; equal hashes of
   the bytes before the anchor, verified as well, give the left part.  The
   smallest identifier among equal strings keeps its copy.
5. An anchor with more than ``CROWD`` different surroundings, as at the edge of a
   common passage, would fill a task.  Their strings are dealt out one by one
   instead, and Spark finds the smallest identifier of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LENGTH = 50
ANCHOR = 24
WIDTH = LENGTH - ANCHOR + 1  # anchors that a string can hold
BASE = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64(0xFFFFFFFF)
#: Bits that name an anchor.  The lower ones stay zero, which compresses away in shuffles.  Anchors
#: that then share a name are only judged together: strings are compared on their own bytes.
NAME = np.uint64(0xFFFFFFFFFF000000)
FACTOR = np.uint64(0xD6E8FEB86659FD93)
ROWS_AT_ONCE = 50_000
#: Different surroundings of one anchor that are sorted in one task.
CROWD = 20_000
COPY, SORTED, CROWDED = range(3)  # how the surroundings of an anchor are judged


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and position of each anchor, and the first and last start of its strings."""
    if len(data) < LENGTH:
        none = np.empty(0, "i8")
        return none.astype("u8"), none, none, none
    short = data.astype("u8") + np.uint64(1)
    for width in (1, 2, 4):
        short = short[:-width] * np.uint64(pow(int(BASE), width, 1 << 64)) + short[width:]
    factor = np.uint64(pow(int(BASE), 8, 1 << 64))  # three runs of eight bytes make an anchor
    hashes = (short[:-16] * factor + short[8:-8]) * factor + short[16:]
    mixed = (hashes ^ (hashes >> np.uint64(32))) * FACTOR
    # Hash above, position below: the minimum is the leftmost of equal anchors.
    lowest = (mixed & ~PLACE) | np.arange(len(mixed), dtype="u8")
    for width in (1, 2, 4, 8, WIDTH - 16):
        lowest = np.minimum(lowest[:-width], lowest[width:])
    place = (lowest & PLACE).astype("i8")
    change = np.flatnonzero(np.diff(place)) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change - 1, [len(place) - 1]])
    at = place[first]
    return hashes[at] & NAME, at, first, last


def surroundings(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """What :func:`anchors` gives, and a digest of all strings around each anchor."""
    anchor, at, first, last = anchors(data)
    if not len(at):
        return anchor, at, first, last, anchor
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # eight bytes from every place
    end = last + LENGTH
    digest = ((at - first) * 128 + end - first).astype("u8")
    # Six words from the start and four up to the end cover the longest surroundings.
    for place in (*(first + i for i in range(0, 48, 8)), *(end - i for i in range(8, 40, 8))):
        digest = (digest ^ words[place]) * FACTOR
        digest ^= digest >> np.uint64(32)
    return anchor, at, first, last, digest


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of many small batches in fewer large ones."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= ROWS_AT_ONCE:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if n:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _prefix_hashes(rows: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows), rows.shape[1] + 1), "u8")
    for i in range(rows.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + rows[:, i]
    return out


def _common(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common start of each row and the one before it in ``order``."""
    same = rows[order[1:]] == rows[order[:-1]]
    return np.where(same.all(axis=1), rows.shape[1], np.argmin(same, axis=1))


def _suffix_order(right: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Rows in order of group, then suffix."""
    hashes, symbols = _prefix_hashes(right).tolist(), right.tolist()
    width = right.shape[1]

    def compare(i: int, j: int) -> int:
        a, b = hashes[i], hashes[j]
        low, high = 0, width  # the common extension lies between
        while low < high:
            middle = (low + high + 1) // 2
            if a[middle] == b[middle]:
                low = middle
            else:
                high = middle - 1
        return 0 if low == width else symbols[i][low] - symbols[j][low]

    order, edges = [], np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(group)]):
        order += sorted(range(start, end), key=cmp_to_key(compare)) if end - start > 1 else [start]
    order = np.array(order)
    # A hash collision would show as rows out of order.
    common = np.minimum(_common(right, order), width - 1)[:, None]
    before, after = (np.take_along_axis(right[o], common, 1)[:, 0] for o in (order[:-1], order[1:]))
    if ((before > after) & (group[order[:-1]] == group[order[1:]])).any():
        order = np.lexsort((*right.T[::-1], group))
    return order


def repeated_around(group, ids, left, left_size, right) -> tuple[np.ndarray, np.ndarray]:
    """Per row the greatest and least number of bytes before the anchor at which a
    string starts that a smaller identifier in its group has too; -1 where none does.

    ``left`` holds the bytes before the anchor, nearest first; ``right`` those from it on,
    plus one and padded with zeros, so that padding equals nothing.
    """
    order = _suffix_order(right, group)
    group, ids, left, left_size, right = group[order], ids[order], left[order], left_size[order], right[order]
    common = _common(right, np.arange(len(order)))
    common[np.diff(group) != 0] = 0
    size = (right > 0).sum(axis=1)
    hashes = _prefix_hashes(left)
    most, least = np.full(len(order), -1), np.full(len(order), -1)
    for before in range(WIDTH):
        need = LENGTH - before
        run = np.concatenate([[0], np.cumsum(common < need)])
        rows = np.flatnonzero((left_size >= before) & (size >= need))
        rows = rows[np.bincount(run[rows], minlength=run[-1] + 1)[run[rows]] > 1]
        if not len(rows):
            continue
        ranked = rows[np.lexsort((ids[rows], hashes[rows, before], run[rows]))]
        new = np.ones(len(ranked), bool)
        new[1:] = (np.diff(run[ranked]) != 0) | (hashes[ranked[1:], before] != hashes[ranked[:-1], before])
        leader = ranked[np.flatnonzero(new)[np.cumsum(new) - 1]]
        if (left[ranked, :before] != left[leader, :before]).any():  # a collision: sort by the bytes
            ranked = rows[np.lexsort((ids[rows], *left[rows, :before].T, run[rows]))]
            new[1:] = (np.diff(run[ranked]) != 0) | (left[ranked[1:], :before] != left[ranked[:-1], :before]).any(axis=1)
            leader = ranked[np.flatnonzero(new)[np.cumsum(new) - 1]]
        found = ranked[ids[ranked] > ids[leader]]
        most[found] = before
        least[found[least[found] < 0]] = before
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return most[back], least[back]


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings in anchor surroundings that arrive sorted by anchor."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        n = len(table)
        left_size = table["before"].to_numpy()
        left, right = np.zeros((n, WIDTH - 1), "i2"), np.zeros((n, LENGTH), "i2")
        for i, (body, size) in enumerate(zip(table["body"].to_pylist(), left_size.tolist())):
            row = np.frombuffer(body, "u1")
            left[i, :size] = row[:size][::-1]
            right[i, : len(row) - size] = row[size:]
            right[i, : len(row) - size] += 1
        most, least = repeated_around(table["anchor"].to_numpy(), table["rank"].to_numpy(), left, left_size, right)
        rows = np.flatnonzero(most >= 0)
        columns = [*(table[c].to_numpy()[rows] for c in ("rank", "other", "digest")), most[rows], least[rows]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["rank", "other", "digest", "most", "least"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS_AT_ONCE:
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last group may go on
            if whole:
                yield spans(table.slice(0, whole))
            held = table.slice(whole).to_batches()
    if sum(b.num_rows for b in held):
        yield spans(pa.Table.from_batches(held))


def remove_repeated(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (start and end of each removed run) and ``kept``.

    ``kept`` holds the remaining bytes; a cut may fall inside a character.  A null
    text counts as empty.  Rows without an identifier come after all others; rows
    that share one do not remove anything from each other.
    """
    body = F.coalesce(docs[text], F.lit("")).cast("binary")
    slim = docs.select(docs[id].cast("bigint").alias("id"), body.alias("body"))
    slim = slim.withColumns({
        "rank": F.coalesce("id", F.lit((1 << 63) - 1)),
        "other": F.when(F.col("id").isNull(), F.xxhash64("body")).otherwise(F.lit(0)),  # spreads rows without an identifier
    })
    owner = ["rank", "other"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rank, other, data in zip(batch["rank"].to_pylist(), batch["other"].to_pylist(), batch["body"]):
                anchor, _, _, _, digest = surroundings(np.frombuffer(data.as_py(), "u1"))
                if len(anchor):
                    same = [np.full(len(anchor), x, "i8") for x in (rank, other)]
                    columns = [pa.array(c) for c in (anchor.view("i8"), digest.view("i8"), *same)]
                    yield pa.RecordBatch.from_arrays(columns, ["anchor", "digest", *owner])

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each document with the surroundings that were asked for, every different one once."""
        for batch in batches:
            for rank, other, data, asked in zip(batch["rank"].to_pylist(), batch["other"].to_pylist(), batch["body"], batch["asked"]):
                data = data.as_py()
                found = surroundings(np.frombuffer(data, "u1"))
                _, rows = np.unique(found[-1], return_index=True)
                rows = rows[np.isin(found[-1][rows].view("i8"), asked.values.to_numpy())]
                yield rank, other, data, *(x[rows] for x in found)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rank, other, data, anchor, at, first, last, digest in wanted(batches):
            parts = [data[a : b + LENGTH] for a, b in zip(first.tolist(), last.tolist())]
            same = [np.full(len(at), x, "i8") for x in (rank, other)]
            columns = [pa.array(c) for c in (anchor.view("i8"), *same, digest.view("i8"), at - first)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.binary())], ["anchor", *owner, "digest", "before", "body"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rank, other, data, _, at, first, last, digest in wanted(batches):
            n = last - first + 1
            before = np.repeat(at - first + np.cumsum(n) - n, n) - np.arange(n.sum())
            parts = [data[a : a + LENGTH] for a in (np.repeat(at, n) - before).tolist()]
            same = [np.full(len(before), x, "i8") for x in (rank, other)]
            columns = [pa.array(c) for c in (*same, np.repeat(digest, n).view("i8"), before)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.binary())], [*owner, "digest", "before", "string"])

    def removed(data: bytes, copies: np.ndarray, repeats: list[dict[str, int]]) -> list[dict[str, int]]:
        _, at, first, last, digest = surroundings(np.frombuffer(data, "u1"))
        digest = digest.view("i8")
        rows = np.flatnonzero(np.isin(digest, copies))
        starts, ends = [first[rows]], [last[rows] + LENGTH]
        known = np.array([(r["digest"], r["most"], r["least"]) for r in repeats], "i8").reshape(-1, 3)
        order = np.argsort(digest)
        low, high = (np.searchsorted(digest, known[:, 0], side, sorter=order) for side in ("left", "right"))
        n = high - low
        rows = order[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]
        starts.append(at[rows] - np.repeat(known[:, 1], n))
        ends.append(at[rows] - np.repeat(known[:, 2], n) + LENGTH)
        start, end = np.concatenate(starts), np.concatenate(ends)
        if not len(start):
            return []
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate(end[order])
        new = np.flatnonzero(start[1:] > end[:-1])
        return [{"start": a, "end": b} for a, b in zip(start[[0, *(new + 1)]].tolist(), end[[*new, -1]].tolist())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, data, copies, repeats in zip(batch["id"].to_pylist(), batch["body"].to_pylist(), batch["asked"], batch["repeats"].to_pylist()):
                runs = removed(data, copies.values.to_numpy(), repeats or []) if copies.is_valid else []
                edges = [0, *(x for run in runs for x in (run["start"], run["end"])), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append({"doc_id": doc, "n_bytes": len(data), "removed": runs, "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, result)

    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(run)), ("kept", pa.binary())])

    found = slim.select(*owner, "body").mapInArrow(lambda b: _together(find(b)), "anchor bigint, digest bigint, rank bigint, other bigint")
    alike, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "digest")
    # One shuffle serves both windows.
    judged = found.repartition("anchor").withColumn("first", F.min("rank").over(equal)).withColumns({
        "low": F.min("first").over(alike),
        "high": F.max("first").over(alike),
        "n": F.sum((F.col("rank") == F.col("first")).cast("bigint")).over(alike),
    })
    way = F.when(F.col("rank") > F.col("first"), COPY).when(F.col("n") <= CROWD, SORTED).otherwise(CROWDED)
    judged = judged.where("rank > first or low < high").select(*owner, F.struct("digest", way.cast("tinyint").alias("way")).alias("mark"))
    marks = judged.groupBy(*owner).agg(F.collect_list("mark").alias("marks"))

    def asked(way: int):
        return F.transform(F.filter("marks", lambda m: m["way"] == way), lambda m: m["digest"]).alias("asked")

    def asking(way: int) -> DataFrame:
        some = marks.where(F.exists("marks", lambda m: m["way"] == way))
        return slim.join(some, owner).select("id", *owner, "body", asked(way))

    around = asking(SORTED).mapInArrow(
        lambda b: _together(whole(b)), "anchor bigint, rank bigint, other bigint, digest bigint, before bigint, body binary"
    )
    repeats = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _match, "rank bigint, other bigint, digest bigint, most bigint, least bigint"
    )
    strings = asking(CROWDED).mapInArrow(
        lambda b: _together(single(b)), "rank bigint, other bigint, digest bigint, before bigint, string binary"
    )
    later = strings.withColumn("low", F.min("rank").over(Window.partitionBy("string"))).where("rank > low")
    repeats = repeats.union(later.select(*owner, "digest", "before", "before"))
    repeats = repeats.groupBy(*owner).agg(F.collect_list(F.struct("digest", "most", "least")).alias("repeats"))
    # The same shuffle of the texts serves all joins.
    return slim.join(marks, owner, "left").join(repeats, owner, "left").select("id", "body", asked(COPY), "repeats").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    )
