"""Token ids of a corpus in binary files of packed 64-bit words.

A data set is a folder with a ``manifest`` table and one file per range of
document ids, in ascending order.  A file holds

    magic | packed words | block starts | document ids | has an id | document starts | footer

where block starts count words and document starts count token ids, so a
reader gets any document from the few blocks that hold it.  The footer has the
numbers of ids, blocks and documents and the magic.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstrip.llm.packed_ints import BLOCK, pack, unpack
from gridstrip.llm.storage import file_system
from gridstrip.llm.words import TextEncoder

MAGIC = b"TOKENS8B"
#: Ids that are packed or unpacked at once.
CHUNK = 256 * BLOCK
#: Encoders of this Python worker by tokenizer file; later tasks reuse known words.
_encoders: dict[str, TextEncoder] = {}


def _write_file(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int | None) -> Iterator[pa.RecordBatch]:
    """Encode one range of documents into a file and return its manifest row.

    Each attempt writes a file of its own; only those of attempts that Spark
    accepts are in the manifest.
    """
    part = TaskContext.get().partitionId()
    encoder = _encoders.setdefault(tokenizer, TextEncoder(tokenizer))
    name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens"
    system, root = file_system(folder)
    doc_ids, has_id, lengths, per_block = [], [], [], []
    waiting: list[np.ndarray] = []
    n_waiting = 0
    out = None
    for batch in batches:
        if out is None:
            out = system.open_output_stream(f"{root}/{name}")
            out.write(MAGIC)
        for start in range(0, batch.num_rows, 500):
            own = batch.slice(start, 500)
            counts, ids = encoder.encode(own.column("text").to_pylist())
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
            has_id.append(own.column("id").is_valid().to_numpy(zero_copy_only=False))
            doc_ids.append(own.column("id").fill_null(0).to_numpy())
            lengths.append(counts)
            waiting.append(ids)
            n_waiting += len(ids)
            if n_waiting >= CHUNK:
                ids = np.concatenate(waiting)
                whole = n_waiting // BLOCK * BLOCK
                words, sizes = pack(ids[:whole])
                out.write(words.tobytes())
                per_block.append(sizes)
                waiting, n_waiting = [ids[whole:]], n_waiting - whole
    if out is None:
        return
    words, sizes = pack(np.concatenate(waiting))
    out.write(words.tobytes())
    sums = lambda arrays: np.concatenate([[0], np.cumsum(np.concatenate(arrays))]).astype(np.uint64)
    blocks, starts, ids = sums([*per_block, sizes]), sums(lengths), np.concatenate(doc_ids)
    for x in (blocks, ids.astype(np.int64), np.concatenate(has_id).astype(np.uint8), starts, np.array([starts[-1], len(blocks) - 1, len(ids)], np.uint64)):
        out.write(x.tobytes())
    out.write(MAGIC)
    out.close()
    yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_docs": [len(ids)], "n_ids": [int(starts[-1])]})


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them to ``folder`` in ascending order of ``id_col``.

    ``end_id`` is appended to every document.  Null texts count as empty; null
    ids come first; rows that repeat an id follow one another.  Other columns
    are not written.  The executors need to see ``folder`` and ``tokenizer``.
    """
    system, root = file_system(folder)
    system.create_dir(root)
    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(lambda batches: _write_file(batches, folder, tokenizer, end_id), "part long, file string, n_docs long, n_ids long")
        .write.parquet(f"{folder}/manifest")
    )


class TokenFile:
    """Random access to one file."""

    def __init__(self, path: str) -> None:
        system, at = file_system(path)
        self.file = system.open_input_file(at)
        size = self.file.size()
        footer = self.file.read_at(32, size - 32)
        if footer[24:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        self.n_ids, blocks, docs = np.frombuffer(footer[:24], np.uint64).astype(int).tolist()
        parts = [(blocks + 1, np.uint64), (docs, np.int64), (docs, np.uint8), (docs + 1, np.uint64)]
        at = size - 32 - sum(n * np.dtype(t).itemsize for n, t in parts)
        read = []
        for n, t in parts:
            read.append(np.frombuffer(self.file.read_at(n * np.dtype(t).itemsize, at), t))
            at += n * np.dtype(t).itemsize
        self.blocks, self.doc_ids, self.has_id, self.starts = read[0].astype(np.int64), read[1], read[2].astype(bool), read[3].astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The token ids from ``start`` to before ``stop``."""
        if start == stop:
            return np.empty(0, np.uint64)
        first, last = start // BLOCK, -(-stop // BLOCK)
        a, b = self.blocks[first], self.blocks[last]
        words = np.frombuffer(self.file.read_at(int(b - a) * 8, len(MAGIC) + int(a) * 8), np.uint64)
        return unpack(words, np.diff(self.blocks[first : last + 1]), stop - first * BLOCK)[start - first * BLOCK :]


def _read_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            f = TokenFile(f"{folder}/{row['file']}")
            i, n = 0, len(f.doc_ids)
            while i < n:
                j = max(i + 1, int(np.searchsorted(f.starts, f.starts[i] + CHUNK, "right")) - 1)
                raw = f.ids(int(f.starts[i]), int(f.starts[j])).astype("<u4")
                offsets = ((f.starts[i : j + 1] - f.starts[i]) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(f.doc_ids[i:j], mask=~f.has_id[i:j]),
                        pa.array(f.starts[i:j] + row["start"]),
                        pa.array(np.diff(f.starts[i : j + 1])),
                        pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(offsets), pa.py_buffer(raw)]),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                i = j


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a data set: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    manifest = spark.read.schema("part long, file string, n_docs long, n_ids long").parquet(f"{folder}/manifest")
    # One row per file, so the running sum is small.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = manifest.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    return files.repartition(max(1, manifest.count())).mapInArrow(
        lambda batches: _read_files(batches, folder), "doc_id long, start long, n_tokens long, ids binary"
    )
