"""Repeated byte strings of a corpus, by a distributed merge sort of its suffixes.

Not every suffix is sorted.  Each 400-byte window names an anchor in its first
bytes, the place with the smallest hash there, so equal windows name the same
place, and it is enough to compare the surroundings of anchors: the bytes that
windows naming them can hold.

1. Anchors whose following bytes occur once in the corpus drop out.
2. A surrounding that occurs twice is repeated from end to end.  One example of
   each distinct surrounding goes on, as a partner for others.
3. Each task sorts the suffixes at its examples and sends them out as front-coded
   runs, one per part of the key space.
4. A loser tree merges the runs of a part.  The prefixes that neighbours share
   come with the merge; they split the suffixes into nested classes.  Sorting a
   class by the bytes before the anchors shows how far matches reach back.
5. The matches of at least the wanted length are cut from the texts.

Where very many distinct surroundings have the same bytes behind their anchor,
steps 1 and 2 are repeated with eight of their windows at a time, then with single
ones.  Fewer windows share a longer string, so groups fall apart, or are equal from
end to end, as single windows always are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridstrip.llm.storage import stored
from gridstrip.llm.suffix_merge import common_prefix, front_code, merge, read_run

#: A window names an anchor among its first REACH positions by a hash of SPAN bytes.
REACH = 128
SPAN = 32
GEAR = np.random.default_rng(400).integers(0, 1 << 32, 256, np.uint32)
RUN_BYTES = 1 << 25
#: More distinct surroundings with the same bytes behind their anchor are split before they are merged.
CROWD = 1000
#: How many windows a surrounding can have at first, and after each split.
WIDTHS = (REACH, 8, 1)
PLACES = "id long, at int, start int, stop int, key long, around long"


def named_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """The position that each window of ``length`` bytes names."""
    windows = len(data) - length + 1
    if windows <= 0:
        return np.empty(0, np.int64)
    h = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        ahead = h[step:] << np.uint32(step)
        h = h.copy()
        h[:-step] += ahead
    # The hash before the position: the first of equal ones is the smallest.
    keys = (h[: windows + REACH - 1].astype(np.uint64) << np.uint64(32)) | np.arange(windows + REACH - 1, dtype=np.uint64)
    step = 1
    while step < REACH:
        keys = np.minimum(keys[:-step], keys[step:])
        step *= 2
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _hashed(doc_id: int, raw: bytes, at: np.ndarray, starts: np.ndarray, stops: np.ndarray, shared: int) -> pa.RecordBatch:
    """Surroundings with a hash of each and a key: a hash of the ``shared`` bytes that all its windows hold."""
    keys = [xxhash.xxh3_64_intdigest(raw[p : p + shared]) for p in at.tolist()]
    around = [xxhash.xxh3_64_intdigest(raw[x:y], p - x) for p, x, y in zip(at.tolist(), starts.tolist(), stops.tolist())]
    hashes = [pa.array(np.array(h, np.uint64).view(np.int64)) for h in (keys, around)]
    places = [pa.array(x.astype(np.int32)) for x in (at, starts, stops)]
    return pa.RecordBatch.from_arrays([pa.array([doc_id] * len(at), pa.int64()), *places, *hashes], ["id", "at", "start", "stop", "key", "around"])


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All anchors, each with the bytes (start, stop) of the windows that name it."""
    for batch in batches:
        for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            raw = text.as_py().encode()
            named = named_anchors(np.frombuffer(raw, np.uint8), length)
            at, first = np.unique(named, return_index=True)
            last = np.append(first[1:], len(named)) - 1
            yield _hashed(doc_id, raw, at, first, last + length, length - REACH + 1)


def _split(batches: Iterator[pa.RecordBatch], length: int, splits: int) -> Iterator[pa.RecordBatch]:
    """Surroundings split once more; ``at`` is where the last window of each can start."""
    wide, width = WIDTHS[splits - 1 : splits + 1]
    for batch in batches:
        for doc_id, text, places in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "places"))):
            at, starts, stops = np.array([(q, x["start"], x["stop"]) for x in places for q in range(x["at"], x["at"] - wide, -width)]).T
            first, last = np.maximum(starts, at - width + 1), np.minimum(stops - length, at)
            own = first <= last
            yield _hashed(doc_id, text.encode(), at[own], first[own], last[own] + length, length - width + 1)


def _sorted_runs(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Front-coded runs of suffixes, each with the bytes before it.

    Surroundings that were split equally often have ``parts`` parts of their own.
    """
    by_part: dict[int, list[tuple[bytes, bytes, int, int, bool]]] = defaultdict(list)
    size = 0

    def runs() -> Iterator[pa.RecordBatch]:
        for part, own in by_part.items():
            own.sort()
            rights, lefts, ids, at, twice = zip(*own)
            shared, rest, sizes = front_code(rights)
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part], pa.int32()),
                    "shared": pa.array([shared], pa.list_(pa.int32())),
                    "sizes": pa.array([sizes], pa.list_(pa.int32())),
                    "rest": pa.array([zstandard.compress(rest)], pa.binary()),
                    "before": pa.array([zstandard.compress(b"".join(lefts))], pa.binary()),
                    "befores": pa.array([[len(left) for left in lefts]], pa.list_(pa.int32())),
                    "ids": pa.array([ids], pa.list_(pa.int64())),
                    "at": pa.array([at], pa.list_(pa.int32())),
                    "twice": pa.array([twice], pa.list_(pa.bool_())),
                }
            )

    for batch in batches:
        for doc_id, text, places in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "places"))):
            raw = text.encode()
            for place in places:
                p, splits = place["at"], place["splits"]
                shared = length - WIDTHS[splits] + 1
                part = splits * parts + xxhash.xxh3_64_intdigest(raw[p : p + shared]) % parts
                by_part[part].append((raw[p : place["stop"]], raw[place["start"] : p][::-1], doc_id, p, place["twice"]))
                size += length + REACH
                if size > RUN_BYTES:
                    yield from runs()
                    by_part.clear()
                    size = 0
    yield from runs()


def pieces(joined: bytes, sizes: list[int]) -> Iterator[bytes]:
    at = 0
    for size in sizes:
        yield joined[at : at + size]
        at += size


def reaches(rights: list[bytes], shared: list[int], lefts: list[bytes], length: int) -> list[tuple[int, int]]:
    """How far repeated strings of ``length`` bytes reach before and behind each suffix; (0, 0) without any.

    ``shared`` has the common prefix with the suffix before.  Classes of
    suffixes with ever shorter common prefixes are gone through; within one,
    the best partner by the bytes before stands next to a suffix once they are
    sorted by those.
    """
    best = [(0, 0)] * len(rights)
    for depth in sorted({n for n in shared[1:] if n > length - REACH}, reverse=True):
        first = 0
        for i in range(1, len(rights) + 1):
            if i < len(rights) and shared[i] >= depth:
                continue
            if i - first > 1 and depth in shared[first + 1 : i]:
                order = sorted(range(first, i), key=lefts.__getitem__)
                for x, y in zip(order, order[1:]):
                    back = common_prefix(lefts[x], lefts[y])
                    if back + depth >= length:
                        for k in (x, y):
                            best[k] = (max(best[k][0], back), max(best[k][1], depth))
            first = i
    return best


def _merged(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans (id, start, stop) from all runs of each part; parts come one after another."""

    def spans(part: int, rows: list[dict]) -> Iterator[pa.RecordBatch]:
        places = [iter(zip(r["ids"], r["at"], r["twice"])) for r in rows]
        befores = [pieces(zstandard.decompress(r["before"]), r["befores"]) for r in rows]
        found: list[tuple[int, int, int]] = []
        group: list[tuple] = []

        def close() -> None:
            if len(group) > 1:
                shared, rights, lefts, own = zip(*group)
                for (back, ahead), (doc_id, at, twice) in zip(reaches(rights, shared, lefts, length), own):
                    # Surroundings that occur twice are known to be repeated as a whole.
                    if ahead and not twice:
                        found.append((doc_id, at - back, at + ahead))

        for shared, right, run in merge([read_run(r["shared"], zstandard.decompress(r["rest"]), r["sizes"]) for r in rows]):
            if shared <= length - WIDTHS[part // parts]:
                close()
                group = []
            group.append((shared, right, next(befores[run]), next(places[run])))
        close()
        if found:
            ids, starts, stops = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())], ["id", "start", "stop"])

    part, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] != part and rows:
                yield from spans(part, rows)
                rows = []
            part = row["part"]
            rows.append(row)
    if rows:
        yield from spans(part, rows)


def compare_surroundings(places: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Spans repeated from end to end, and examples of the other surroundings with a shared key: few of a key, and crowded ones."""
    keys = places.groupBy("key").agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
    shared = stored(keys.filter("n > 1").select("key", (F.col("least") != F.col("most")).alias("mixed")), "suffix-keys")
    found = stored(places.join(shared, "key"), "shared-surroundings")
    mixed = found.filter("mixed")
    # Any place of a surrounding can be its example; all columns come from the same row.
    example = [F.first(c).alias(c) for c in ("id", "at", "start", "stop")]
    examples = stored(mixed.groupBy("key", "around").agg((F.count("*") > 1).alias("twice"), *example), "surroundings")
    whole = found.filter("not mixed").unionByName(mixed.join(examples.filter("twice"), ["key", "around"], "left_semi"))
    crowded = stored(examples.groupBy("key").count().filter(F.col("count") > CROWD).select("key"), "crowded-keys")
    return whole.select("id", "start", "stop"), examples.join(crowded, "key", "left_anti"), examples.join(crowded, "key", "left_semi")


def _with_places(texts: DataFrame, places: DataFrame, *columns: str) -> DataFrame:
    """Texts with their places; as many as the text has anchors, or more where surroundings were split."""
    own = places.groupBy("id").agg(F.collect_list(F.struct("at", "start", "stop", *columns)).alias("places"))
    return texts.join(stored(own, "suffix-places"), "id")


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte spans (id, start, stop) whose every byte lies in a string of ``length`` bytes that starts elsewhere too.

    The spans of a document may overlap; together they hold all such bytes.
    """
    if length < 2 * REACH + SPAN:
        raise ValueError(f"length must be at least {2 * REACH + SPAN}")
    texts = docs.filter(F.col(id_col).isNotNull() & (F.octet_length(text_col) >= length)).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    places = texts.mapInArrow(lambda batches: _surroundings(batches, length), PLACES)
    spans, few, crowded = compare_surroundings(places)
    few, splits = few.withColumn("splits", F.lit(0)), 0
    while not crowded.isEmpty():
        splits += 1
        places = _with_places(texts, crowded).mapInArrow(partial(_split, length=length, splits=splits), PLACES)
        whole, less, crowded = compare_surroundings(places)
        spans, few = spans.unionByName(whole), few.unionByName(less.withColumn("splits", F.lit(splits)))

    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = _with_places(texts, few, "splits", "twice").mapInArrow(
        lambda batches: _sorted_runs(batches, length, parts),
        "part int, shared array<int>, sizes array<int>, rest binary, before binary, befores array<int>, ids array<long>, at array<int>, twice array<boolean>",
    )
    merged = runs.repartition("part").sortWithinPartitions("part").mapInArrow(lambda batches: _merged(batches, length, parts), "id long, start int, stop int")
    return spans.unionByName(merged)


def cut_repeated_bytes(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``removed`` (spans) and ``kept`` (the remaining bytes) of every document.

    Removes each byte covered by a string of ``length`` bytes that also starts
    anywhere else in the corpus, the same document included; so no occurrence
    stays.  Strings never cross documents, are judged on the input and may
    overlap.  Null texts count as empty; texts without an id stay whole; ids
    are integers and must be unique.  An empty table gives no rows.
    """
    spans = stored(repeated_spans(docs, length, id_col, text_col), "repeated-spans")
    own = spans.groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    joined = docs.select(F.col(id_col), F.col(text_col).alias("_text")).join(own, F.col(id_col) == F.col("id"), "left").select(id_col, "_text", "spans")
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))
    schema = T.StructType([docs.schema[id_col], T.StructField("n_bytes", T.LongType()), T.StructField("removed", span), T.StructField("kept", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column("_text").to_pylist(), batch.column("spans").to_pylist()):
                raw, runs = (text or "").encode(), []
                for x in sorted((s["start"], s["stop"]) for s in found or []):
                    if runs and x[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], x[1])
                    else:
                        runs.append([*x])
                edges = [0, *(x for r in runs for x in r), len(raw)]
                sizes.append(len(raw))
                removed.append([{"start": a, "stop": b} for a, b in runs])
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, arrow.field("removed").type), pa.array(kept, pa.binary())], schema=arrow)

    return joined.mapInArrow(cut, schema)
