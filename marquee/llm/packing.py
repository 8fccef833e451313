"""Packing tokenised documents into sequences of fixed capacity.

Documents longer than a sequence are cut into full pieces (the first may be
shorter).  How pieces share sequences depends only on their lengths, so the
plan is made on the histogram of lengths, which has at most ``capacity``
entries however large the corpus is:

* lengths above a third of the capacity are matched greedily, the longest
  with the longest that still fits, at most two to a sequence;
* shorter ones go, longest first, into the tightest gap that holds them.

The plan says, per length, which run of pieces goes to which run of sequences
and at what offset.  Pieces are numbered within their length in Spark, and
each finds its place from its number; no task needs to see more than its own.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.config import cut_lineage, scratch_dir
from marquee.llm.tokens import encoder

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenised_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The token ids of every document in pieces of at most ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit ids; ``start`` counts the
    document's ids before the piece.  A null or empty text is its end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode_all
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc, ids in zip(part["id"].to_pylist(), encode(part["text"].to_pylist(), end_id)):
                    total = len(ids) // 4
                    ends = range(total % capacity or capacity, total + 1, capacity)
                    start = 0
                    for piece, end in enumerate(ends):
                        rows.append((doc, piece, start, end - start, ids[4 * start : 4 * end]))
                        start = end
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    slim = docs.select(docs[id].cast("bigint").alias("id"), docs[text].alias("text"))
    return slim.mapInArrow(cut, PIECES)


def packing_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    One row per run: pieces ``first`` to ``first + n - 1`` of ``length`` go to
    sequences ``sequence`` to ``sequence + n - 1``, each at ``offset``.
    """
    left = {length: n for length, n in sorted(counts.items()) if n}
    used: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> runs of (first sequence, number)
    open_gaps: list[int] = []  # gaps that have runs, ascending
    runs, sequences = [], 0

    def place(length: int, sequence: int, n: int, gap: int) -> None:
        runs.append((length, used[length], n, sequence, capacity - gap))
        used[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap:
            if not gaps[gap]:
                bisect.insort(open_gaps, gap)
            gaps[gap].append((sequence, n))

    large = [length for length in left if 3 * length > capacity]
    for length in reversed(large):
        while left[length]:
            fits = large[: bisect.bisect_right(large, min(length, capacity - length))]
            other = next((x for x in reversed(fits) if left[x] > (x == length)), None)
            if other is None:
                n = left[length]
            else:
                n = left[length] // 2 if other == length else min(left[length], left[other])
            place(length, sequences, n, capacity)
            gap = capacity - length
            if other is not None:
                place(other, sequences, n, gap)
                gap -= other
            leave(gap, sequences, n)
            sequences += n

    for length in [x for x in reversed(left) if 3 * x <= capacity]:
        while left[length]:
            at = bisect.bisect_left(open_gaps, length)
            if at == len(open_gaps):  # nothing is open that holds it: open whole sequences
                per_sequence = capacity // length
                n = -(-left[length] // per_sequence)
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = open_gaps[at]
            sequence, n = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(at)
            taken = min(n, left[length])
            place(length, sequence, taken, gap)
            leave(gap - length, sequence, taken)
            if taken < n:
                leave(gap, sequence + taken, n - taken)
    return pd.DataFrame(runs, columns=["length", "first", "n", "sequence", "offset"])


def pack(pieces: DataFrame, capacity: int = 1024, buckets: int | None = None) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    other columns pass through.  Sequences are filled from offset 0 without gaps.
    """
    spark = pieces.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: encoding is costly, and the counts need only two of the columns.
    path = scratch_dir(spark, "packing")
    pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))).write.parquet(path)
    pieces = spark.read.parquet(path)

    # Number the pieces of a length bucket by bucket, so that a common length is shared out.
    counts = cut_lineage(pieces.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    numbered = pieces.withColumn("_number", F.row_number().over(within) - 1).join(starts, ["length", "_bucket"])
    numbered = numbered.withColumn("_number", F.col("_number") + F.col("_before"))

    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = packing_plan(histogram, capacity)
    runs = {length: run.to_numpy("int64") for length, run in plan.groupby("length")}

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), "int64")
        for value, rows in length.groupby(length).indices.items():
            run, wanted = runs[value], number.to_numpy()[rows]
            run = run[np.searchsorted(run[:, 1], wanted, "right") - 1]
            out[rows, 0] = run[:, 3] + wanted - run[:, 1]
            out[rows, 1] = run[:, 4]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place("length", "_number"))
    return placed.select(
        *[c for c in pieces.columns if c != "_bucket"], "_place.sequence_id", "_place.offset"
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every document's token ids, cut into pieces and placed in sequences."""
    return pack(tokenised_pieces(docs, tokenizer, capacity, end_id), capacity)
