"""Substring duplicates by content-defined chunks.

A gear hash rolls over the bytes of a text; where its upper bits are zero, a
chunk ends.  The hash sees only the last 32 bytes, so an insertion moves the
boundaries next to it and no others, and a passage copied into another text
falls into the same chunks there.  Chunks are compared by a 128-bit digest.  The
chunks at both ends of a passage hold other text too, so a run of chunks that
all occurred earlier is extended byte by byte, and cut out if it is then long
enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridstrip.llm.storage import stored
from gridstrip.llm.suffix_merge import common_prefix

#: One boundary in 2^BITS bytes on average, none within LEAST bytes of another.
BITS = 5
LEAST = 16
MOST = 512
#: So many equal bytes before a boundary make it one in both texts.
SIGHT = 32 + LEAST
#: Shorter repeated passages stay.
RUN_BYTES = 128
GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, np.uint32)
BATCH_BYTES = 1 << 22


def boundaries(data: np.ndarray) -> np.ndarray:
    """Where chunks of ``data`` end, its own end included."""
    n = len(data)
    # The gear hash h(i) = 2 h(i - 1) + g(i) is a sum over the last 32 bytes,
    # which five doublings build for all positions at once.
    h = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        shifted = h[:-step] << np.uint32(step)
        h = h.copy()
        h[step:] += shifted
    cuts = np.flatnonzero(h < np.uint32(1 << (32 - BITS))) + 1
    # Of boundaries close together, the first stays: a rule that looks only at
    # the text before them.
    cuts = cuts[np.diff(cuts, prepend=-LEAST) >= LEAST]
    cuts = np.unique(np.concatenate([[0], cuts, [n]]))
    gaps = np.diff(cuts)
    extra = [np.arange(cuts[i] + MOST, cuts[i + 1], MOST) for i in np.flatnonzero(gaps > MOST)]
    return np.unique(np.concatenate([cuts[1:], *extra])).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows = batch.column("id").to_pylist(), []
        starts, sizes, digests, size = [], [], [], 0

        def out() -> pa.RecordBatch:
            counts = np.array([len(s) for _, s in rows])
            words = np.frombuffer(b"".join(digests), ">i8").astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in rows], pa.int64()).take(pa.array(np.repeat(np.arange(len(rows)), counts))), pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(sizes).astype(np.int32)), pa.array(words[::2]), pa.array(words[1::2])],
                ["id", "start", "size", "h1", "h2"],
            )

        for doc_id, text in zip(ids, batch.column("text")):
            raw = (text.as_py() or "").encode()
            if not raw:
                continue
            ends = boundaries(np.frombuffer(raw, np.uint8))
            begins = np.concatenate([[0], ends[:-1]])
            digests += [xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
            starts.append(begins)
            sizes.append(ends - begins)
            rows.append((doc_id, ends))
            size += len(raw)
            if size > BATCH_BYTES:
                yield out()
                rows, starts, sizes, digests, size = [], [], [], [], 0
        if rows:
            yield out()


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Chunks (id, start, size in bytes) whose content occurs earlier: in a smaller id, or further up.

    ``source`` and ``at`` are the id and start of the first occurrence.
    """
    chunks = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_chunks, "id long, start int, size int, h1 long, h2 long")
    # Most chunks occur once.  Half of the digest finds the others, so that
    # only they are sorted by position.
    often = chunks.groupBy("h1").count().filter("count > 1").select("h1")
    shared = stored(chunks.join(often, "h1", "left_semi"), "shared-chunks")
    first = shared.groupBy("h1", "h2").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return shared.join(first, ["h1", "h2"]).filter(F.struct("id", "start") > F.col("first")).select("id", "start", "size", F.col("first.id").alias("source"), F.col("first.start").alias("at"))


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Known chunks in a row that follow each other in their source too, with the bytes around them.

    A match ends within the next chunk, and at most SIGHT bytes before the
    previous one: otherwise that chunk would be equal as well.
    """
    for batch in batches:
        rows = []
        for doc_id, text, chunks in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "chunks"))):
            raw = (text or "").encode()
            if not raw:
                continue
            ends = np.concatenate([[0], boundaries(np.frombuffer(raw, np.uint8))])
            runs: list[list[int]] = []
            for c in sorted(chunks, key=lambda c: c["start"]):
                start, stop = c["start"], c["start"] + c["size"]
                if runs and runs[-1][1] == start and runs[-1][2] == c["source"] and runs[-1][3] - runs[-1][0] == c["at"] - start:
                    runs[-1][1] = stop
                else:
                    runs.append([start, stop, c["source"], c["at"]])
            for start, stop, source, at in runs:
                before = int(ends[max(0, np.searchsorted(ends, start) - 1)]) - SIGHT
                after = int(ends[min(len(ends) - 1, np.searchsorted(ends, stop) + 1)])
                rows.append((doc_id, start, stop, source, at, raw[max(0, before) : start], raw[stop:after]))
        if rows:
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["id", "start", "stop", "source", "at", "before", "after"])


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many bytes around each match equal those around its source."""
    for batch in batches:
        before, after, source_before, source_after = (batch.column(c).to_pylist() for c in ("before", "after", "source_before", "source_after"))
        back = [common_prefix(x[::-1], y[::-1]) for x, y in zip(before, source_before)]
        ahead = [common_prefix(x, y) for x, y in zip(after, source_after)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "start", "stop")), pa.array(back, pa.int32()), pa.array(ahead, pa.int32())], ["id", "start", "stop", "back", "ahead"])


def extended_matches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Matches (id, start, stop) with earlier text, and the equal bytes ``back`` and ``ahead`` of them."""
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # The chunks of one document; no more than its own length allows.
    chunks = repeated_chunks(docs, id_col, text_col).groupBy("id").agg(F.collect_list(F.struct("start", "size", "source", "at")).alias("chunks"))
    matches = stored(texts.join(chunks, "id").mapInArrow(_matches, "id long, start int, stop int, source long, at int, before binary, after binary"), "chunk-matches")
    raw, first = F.col("text").cast("binary"), F.greatest(F.lit(0), F.col("at") - F.octet_length("before"))
    around = matches.join(texts.withColumnRenamed("id", "source"), "source").select(
        "id", "start", "stop", "before", "after",
        raw.substr(first + 1, F.col("at") - first).alias("source_before"),
        raw.substr(F.col("at") + F.col("stop") - F.col("start") + 1, F.octet_length("after")).alias("source_after"),
    )
    return around.mapInArrow(_extended, "id long, start int, stop int, back int, ahead int")


def _cut(batches: Iterator[pa.RecordBatch], schema: pa.Schema, text_col: str, run_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = [], []
        for text, matches in zip(batch.column(text_col).to_pylist(), batch.column("_matches").to_pylist()):
            known: list[list[int]] = []
            for m in sorted(matches or [], key=lambda m: m["start"]):
                if known and known[-1][1] == m["start"]:
                    known[-1][1:] = m["stop"], m["ahead"]
                else:
                    known.append([m["start"] - m["back"], m["stop"], m["ahead"]])
            runs: list[list[int]] = []
            for start, stop, ahead in known:
                if stop + ahead - start < run_bytes:
                    continue
                if runs and start <= runs[-1][1]:
                    runs[-1] = [min(start, runs[-1][0]), max(stop + ahead, runs[-1][1])]
                else:
                    runs.append([start, stop + ahead])
            if runs:
                raw = text.encode()
                # A cut never splits a character.
                inside = lambda i: i < len(raw) and raw[i] & 0xC0 == 0x80
                for r in runs:
                    while inside(r[0]):
                        r[0] += 1
                    while inside(r[1]):
                        r[1] -= 1
                edges = [0, *(x for r in runs for x in r), len(raw)]
                text = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            texts.append(text)
            spans.append([{"start": a, "stop": b} for a, b in runs])
        new = {text_col: pa.array(texts, pa.string()), "removed": pa.array(spans, schema.field("removed").type)}
        yield pa.RecordBatch.from_arrays([new[f.name] if f.name in new else batch.column(f.name) for f in schema], schema=schema)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run_bytes: int = RUN_BYTES) -> DataFrame:
    """Documents without passages that occur earlier in the corpus.

    The first occurrence, by id and then position, stays.  Adds ``removed``,
    the byte spans cut from the input text (start, stop), in place of a column
    of that name; all other columns and rows are kept.  Null and empty texts
    stay as they are, and so do texts without an id.  Ids are integers; rows
    that repeat an id share their cuts.  An empty table gives no rows.
    """
    kept = [f for f in docs.schema if f.name != "removed"]
    spans = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))
    schema = T.StructType([*kept, T.StructField("removed", spans)])
    # At most one match for each chunk of the document.
    matches = extended_matches(docs, id_col, text_col).groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("start", "stop", "back", "ahead")).alias("_matches"))
    joined = docs.select(*(F.col(f"`{f.name}`") for f in kept)).join(matches, F.col(id_col) == F.col("_id"), "left").drop("_id")
    arrow = to_arrow_schema(schema)
    return joined.mapInArrow(lambda batches: _cut(batches, arrow, text_col, run_bytes), schema)
