"""Token ids in binary files of compressed byte planes.

A file holds the ids of consecutive documents.  They are cut into chunks of a
fixed number of ids; each chunk is transposed into its four byte planes, and
each plane is compressed on its own, so the mostly empty high bytes cost next
to nothing.  An index at the end lists every chunk and every document:

    magic | planes of chunk 0 | planes of chunk 1 | ... | index | its length | magic

The index is compressed and holds the number of chunks, five unsigned 64-bit
numbers per chunk (ids and the size of each plane), and the identifier and
number of ids of each document.  All numbers are little-endian.

Files are written by Spark tasks to any folder that all of them can reach,
under a new name per attempt; only the files named in the returned manifest
count, so repeated or lost tasks leave the result whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.config import cut_lineage
from marquee.llm.tokens import encoder

MAGIC = b"IDPLANES"
CHUNK_IDS = 1 << 16
NO_ID = np.iinfo("<i8").min  # stands for a null identifier in a file


def _planes(ids: bytes, level: int) -> list[bytes]:
    planes = np.frombuffer(ids, "u1").reshape(-1, 4).T
    return [zstandard.compress(np.ascontiguousarray(plane), level) for plane in planes]


def _from_planes(planes: list[bytes], n: int) -> bytes:
    stacked = [np.frombuffer(zstandard.decompress(plane, max_output_size=n), "u1") for plane in planes]
    return np.stack(stacked, axis=1).tobytes()


class Writer:
    """Writes one file; memory is bounded by a chunk and the index."""

    def __init__(self, out, chunk_ids: int = CHUNK_IDS, level: int = 3):
        self._out, self._size, self._level = out, 4 * chunk_ids, level
        self._open, self._chunks, self._docs = bytearray(), [], []
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._docs.append((NO_ID if doc_id is None else doc_id, len(ids) // 4))
        self._open += ids
        full = len(self._open) - len(self._open) % self._size
        for at in range(0, full, self._size):
            self._chunk(bytes(self._open[at : at + self._size]))
        del self._open[:full]

    def _chunk(self, ids: bytes) -> None:
        planes = _planes(ids, self._level)
        self._chunks.append((len(ids) // 4, *map(len, planes)))
        self._out.write(b"".join(planes))

    def close(self) -> None:
        if self._open:
            self._chunk(bytes(self._open))
        parts = ([len(self._chunks)], self._chunks, self._docs)
        index = zstandard.compress(b"".join(np.array(x, "<i8").tobytes() for x in parts), self._level)
        self._out.write(index + len(index).to_bytes(8, "little") + MAGIC)


def read_file(source) -> Iterator[tuple[int | None, bytes]]:
    """The documents of an open file in order, one chunk in memory at a time."""
    size = source.size()
    source.seek(size - 16)
    tail = source.read(16)
    source.seek(0)
    if source.read(8) != MAGIC or tail[8:] != MAGIC:
        raise ValueError("not a token file")
    length = int.from_bytes(tail[:8], "little")
    source.seek(size - 16 - length)
    index = np.frombuffer(zstandard.ZstdDecompressor().decompress(source.read(length)), "<i8")
    n = int(index[0])
    chunks, docs = index[1 : 1 + 5 * n].reshape(-1, 5).tolist(), index[1 + 5 * n :].reshape(-1, 2).tolist()
    source.seek(len(MAGIC))
    ready, following = bytearray(), iter(chunks)
    for doc_id, count in docs:
        while len(ready) < 4 * count:
            ids, *sizes = next(following)
            ready += _from_planes([source.read(s) for s in sizes], ids)
        yield (None if doc_id == NO_ID else doc_id), bytes(ready[: 4 * count])
        del ready[: 4 * count]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text and write the ids in ascending order of ``id``.

    ``folder`` is a URI that every executor can write to.  Each document's ids
    end with ``end_id``; a null or empty text is that id alone.  Returns the
    manifest: ``path``, ``start`` (ids in earlier files), ``n_ids``, ``n_docs``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, out, n_ids, n_docs = encoder(tokenizer).encode_all, None, 0, 0
        files, base = FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.ids"
        for batch in batches:
            if out is None and batch.num_rows:
                files.create_dir(base, recursive=True)
                out = files.open_output_stream(f"{base}/{name}")
                writer = Writer(out)
            texts = (body.as_py() for body in batch["text"])
            for doc_id, ids in zip(batch["id"].to_pylist(), encode(texts, end_id)):
                writer.add(doc_id, ids)
                n_ids += len(ids) // 4
                n_docs += 1
        if out is not None:
            writer.close()
            out.close()
            row = {"part": TaskContext.get().partitionId(), "path": f"{folder}/{name}", "n_ids": n_ids, "n_docs": n_docs}
            yield pa.RecordBatch.from_pylist([row])

    slim = docs.select(docs[id].cast("bigint").alias("id"), docs[text].alias("text"))
    ordered = slim.repartitionByRange("id").sortWithinPartitions("id")
    # One row per file; kept, as computing it again would write the files again.
    manifest = cut_lineage(ordered.mapInArrow(write, "part bigint, path string, n_ids bigint, n_docs bigint"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids", "n_docs")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                files, name = FileSystem.from_uri(path)
                with files.open_input_file(name) as source:
                    rows, held = [], 0
                    for doc_id, ids in read_file(source):
                        rows.append({"doc_id": doc_id, "start": start, "ids": ids})
                        start += len(ids) // 4
                        held += len(ids)
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    # With a number given, Spark doesn't merge the small partitions of this short list.
    spread = manifest.select("path", "start").repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, ids binary")
