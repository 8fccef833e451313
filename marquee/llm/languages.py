"""Language identification with Bloom filters that hold all languages at once.

Texts are lower-cased, cut at everything but letters, and read as overlapping
runs of five UTF-8 bytes.  A run belongs to each language in which it is typical,
that is at least half as frequent as in the language where it is most frequent.

One bit-sliced filter keeps these sets: every slot has a bit for each language.
The slots of a run, combined by AND, give all the languages that contain it.  Per
text and language such runs are counted, less those expected by chance from the
share of slots that are filled; the language with the largest count wins.  Its
score is its share of the counts of all languages.

A text that is null or has no letter is ``und`` with score 0.  One in which no
known run occurs gets the language with most labelled documents and score 0.
Repeated rows are judged one by one.  Without labelled texts every text is
``und``; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
RUN = 5
HASHES, SLOTS = 3, 1 << 21
#: The filters are learnt from about so many labelled documents of a language at most.
SAMPLE = 5000
#: Bytes of text looked at together.
CHUNK = 1 << 21

_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def _pieces(texts: Iterable[str | None]) -> Iterator[tuple[int, bytes]]:
    """Each text's words between single spaces, cut so that no run is lost."""
    for number, text in enumerate(texts):
        body = b" " + b" ".join((text or "").lower().encode(errors="ignore").translate(_LETTERS).split()) + b" "
        for at in range(0, len(body) - RUN + 1, CHUNK):
            yield number, body[at : at + CHUNK + RUN - 1]


def byte_runs(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs as whole numbers, with the number of the text that each is from."""
    def joined():
        body = np.frombuffer(b"".join(piece for _, piece in held), np.uint8)
        sizes = np.array([len(piece) for _, piece in held])
        runs = np.zeros(len(body) - RUN + 1, np.uint64)
        for k in range(RUN):
            runs = runs << np.uint64(8) | body[k : len(body) - RUN + 1 + k]
        # Runs across the border of two pieces belong to neither.
        inside = np.ones(len(runs), bool)
        for end in np.cumsum(sizes)[:-1]:
            inside[end - RUN + 1 : end] = False
        return runs[inside], np.repeat([number for number, _ in held], sizes - RUN + 1)

    held, size = [], 0
    for number, piece in _pieces(texts):
        held.append((number, piece))
        size += len(piece)
        if size >= CHUNK:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def _slots(runs: np.ndarray, k: int) -> np.ndarray:
    return (runs * _FACTORS[k] >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """``slices[slot]`` holds one bit per language, in the order of ``languages``."""

    languages: tuple[str, ...]
    slices: np.ndarray

    def votes(self, texts: list[str | None]) -> np.ndarray:
        """Per text and language, the runs it contains, corrected for chance."""
        found = np.zeros((len(texts), len(self.languages)))
        total = np.zeros(len(texts))
        for runs, owner in byte_runs(texts):
            bits = self.slices[_slots(runs, 0)]
            for k in range(1, HASHES):
                bits &= self.slices[_slots(runs, k)]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            own = owner[starts]
            np.add.at(total, own, np.diff(starts, append=len(owner)))
            for n in range(len(self.languages)):
                inside = bits[:, n // 8] >> np.uint8(n % 8) & np.uint8(1)
                np.add.at(found[:, n], own, np.add.reduceat(inside, starts, dtype=np.int64))
        chance = self._filled() ** HASHES
        return np.maximum(0, found - total[:, None] * chance) / np.maximum(1 - chance, 1e-9)

    def _filled(self) -> np.ndarray:
        n = np.arange(len(self.languages))
        return np.array([np.mean(self.slices[:, i // 8] >> np.uint8(i % 8) & np.uint8(1)) for i in n])


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = np.array(batch["number"].to_pylist())
        for runs, owner in byte_runs(batch["text"].to_pylist()):
            both, times = np.unique(runs | language[owner].astype(np.uint64) << np.uint64(8 * RUN), return_counts=True)
            run, number = both & np.uint64((1 << 8 * RUN) - 1), both >> np.uint64(8 * RUN)
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (run, number, times)], ["run", "number", "times"])


def fit_filters(docs: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang", sample: int = SAMPLE) -> LanguageFilters:
    """Learn the filters from labelled ``docs``; rows without text or label are left out.

    Of each language about ``sample`` documents are read at most, those whose id
    has a hash below a limit.  The driver receives the filter's slots, at most ``SLOTS`` rows.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        F.xxhash64(docs[id]).alias("place"), docs[text].alias("text"), docs[language].cast("string").alias("language")
    ).where("text is not null and language is not null")
    sizes = sorted(labelled.groupBy("language").count().collect(), key=lambda r: (-r["count"], r.language))
    languages = tuple(r.language for r in sizes)
    slices = np.zeros((SLOTS, max(1, -(-len(languages) // 8))), np.uint8)
    if not languages:
        return LanguageFilters(languages, slices)

    number = (F.array_position(F.lit(list(languages)), F.col("language")) - 1).cast("int")
    limits = F.lit([min(1.0, sample / r["count"]) for r in sizes])
    # Hashes are spread evenly, so this picks documents where they lie and moves no others.
    chosen = labelled.withColumn("number", number).where(F.col("place") / 2.0**64 + 0.5 <= F.element_at(limits, F.col("number") + 1))
    texts = chosen.select("number", "text").repartition(4 * spark.sparkContext.defaultParallelism)
    counts = texts.mapInArrow(_count_runs, "run long, number long, times long").groupBy("run", "number").agg(F.sum("times").alias("times"))

    totals = counts.groupBy("number").agg(F.sum("times").alias("total"))
    shares = counts.join(F.broadcast(totals), "number").select("run", F.struct((F.col("times") / F.col("total")).alias("share"), "number").alias("held"))
    # At most one entry per language and run.
    held = shares.groupBy("run").agg(F.collect_list("held").alias("held"), F.max("held.share").alias("most"))
    typical = F.transform(F.filter("held", lambda h: h["share"] * 2 >= F.col("most")), lambda h: h["number"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, numbers = batch["run"].to_numpy().astype(np.uint64), batch["number"].to_numpy()
            for k in range(HASHES):
                both = np.unique(_slots(runs, k) << 16 | numbers)
                yield pa.RecordBatch.from_arrays([pa.array(both >> 16), pa.array(both & 0xFFFF)], ["slot", "number"])

    filled = held.select("run", F.explode(typical).alias("number")).mapInArrow(fill, "slot long, number long")
    mask = filled.groupBy("slot").agg(F.collect_set("number").alias("numbers")).toArrow()
    where, members = mask["slot"].to_numpy(), mask["numbers"].combine_chunks()
    slot, member = np.repeat(where, members.value_lengths().to_numpy()), members.flatten().to_numpy()
    np.bitwise_or.at(slices, (slot, member // 8), (1 << member % 8).astype(np.uint8))
    return LanguageFilters(languages, slices)


def identify(docs: DataFrame, filters: LanguageFilters, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``language`` and ``score`` of the whole text of every document."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.array(batch["letters"].to_pylist(), bool) & bool(filters.languages)
            names, scores = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
            if known.any():
                votes = filters.votes(batch.filter(pa.array(known))["text"].to_pylist())
                names[known] = np.array(filters.languages, object)[votes.argmax(axis=1)]
                scores[known] = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.string()), pa.array(scores)], ["id", "language", "score"])

    letters: Column = F.coalesce(docs[text].rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(docs[id].cast("bigint").alias("id"), docs[text].alias("text"), letters.alias("letters"))
    return rows.mapInArrow(judge, "id bigint, language string, score double")
