"""Byte-pair encoding through a table of distinct words, and decoding through the vocabulary.

1. Texts are split into words and cut into blocks; a block stores its distinct
   words once and each text as codes into them.
2. The distinct words of all blocks are shuffled by a hash of the word, so that
   every word of the corpus is encoded once, by one task.
3. The ids are written per block, and each block joins its own to its texts by
   position.

A frequent word moves once per block, not once per occurrence, and texts do not
move at all.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridstrip.llm.storage import file_system, fresh_path, stored
from gridstrip.llm.words import WordCodes, WordEncoder, load_tokenizer, spread

#: A block ends after the text that takes it over either bound.
BLOCK_BYTES = 1 << 25
BLOCK_WORDS = 500_000
#: Texts whose ids are spelled out at once.
ROWS = 200


def planes(packed: bytes) -> bytes:
    """All first bytes of 32-bit codes, then all second ones, and so on; such runs compress well."""
    return np.frombuffer(packed, np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(stored_codes: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(stored_codes, np.uint8).reshape(4, -1).T.tobytes(), np.uint32)


def steps(ascending: np.ndarray) -> bytes:
    """Ascending codes as the distances between them."""
    return planes(np.diff(ascending, prepend=np.uint32(0)).astype(np.uint32).tobytes())


def _code_blocks(batches: Iterator[pa.RecordBatch], schema: pa.Schema, parts: int) -> Iterator[pa.RecordBatch]:
    """Texts as word codes; after the texts of a block, its distinct words by part of their hash."""
    task, done = TaskContext.get().partitionId(), 0
    words, size = WordCodes(), 0

    def rows(columns: dict, n: int) -> pa.RecordBatch:
        columns["block"] = pa.array([(task << 32) + done] * n, pa.int64())
        return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def close() -> pa.RecordBatch:
        part = np.array([zlib.crc32(w.encode()) for w in words.words]) % parts
        order = np.argsort(part, kind="stable").astype(np.uint32)
        found, starts = np.unique(part[order], return_index=True)
        runs = np.split(order, starts[1:])
        joined = ["\n".join([words.words[i] for i in run]) for run in runs]
        return rows({"part": pa.array(found, pa.int32()), "words": pa.array(joined, pa.string()), "codes": pa.array([steps(r) for r in runs], pa.binary())}, len(runs))

    for batch in batches:
        texts = batch.column("_text")
        kept = batch.select([f.name for f in schema if f.name in batch.schema.names])
        first = 0
        packed: list[bytes] = []
        for i in range(len(texts)):
            packed.append(planes(words.pack(texts[i].as_py())))
            size += len(packed[-1])
            full = size > BLOCK_BYTES or len(words.words) > BLOCK_WORDS
            if full or i == len(texts) - 1:
                own = kept.slice(first, i + 1 - first)
                yield rows({n: own.column(n) for n in own.schema.names} | {"codes": pa.array(packed, pa.binary())}, len(packed))
                first, packed = i + 1, []
            if full:
                yield close()
                words, size, done = WordCodes(), 0, done + 1
    if words.words:
        yield close()


def _encode_words(batches: Iterator[pa.RecordBatch], path: str, kind: str) -> Iterator[pa.RecordBatch]:
    """The ids of the words of each (block, part) row; all rows of a part are in the same partition."""
    encoder = WordEncoder(path)
    known: dict[str, bytes] = {}
    for batch in batches:
        for block, text, codes in zip(*(batch.column(c).to_pylist() for c in ("block", "words", "codes"))):
            words = text.split("\n")
            if new := [w for w in words if w not in known]:
                counts, flat = encoder.encode(new)
                raw = flat.astype(kind).tobytes()
                width = len(raw) // max(1, len(flat))
                ends = (np.cumsum(counts) * width).tolist()
                known.update((w, raw[e - width * n : e]) for w, n, e in zip(new, counts.tolist(), ends))
            ids = [known[w] for w in words]
            sizes = np.array([len(x) for x in ids], np.int32) // np.dtype(kind).itemsize
            yield pa.RecordBatch.from_pydict({"block": [block], "codes": [codes], "sizes": [planes(sizes.tobytes())], "ids": [b"".join(ids)]})


def _read_words(folder: str, block: int, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the ids of each word of a block start, how many there are, and all ids."""
    system, root = file_system(folder)
    found = system.get_file_info(fs.FileSelector(f"{root}/block={block}", allow_not_found=True))
    tables = [pq.read_table(f.path, filesystem=system, partitioning=None) for f in found if f.path.endswith(".parquet")]
    if not tables:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)
    codes, sizes, ids = (pa.concat_tables(tables).column(c).to_pylist() for c in ("codes", "sizes", "ids"))
    order = np.concatenate([np.cumsum(from_planes(x), dtype=np.int64) for x in codes])
    per_word = np.concatenate([from_planes(x) for x in sizes]).astype(np.int64)
    starts, counts = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    starts[order], counts[order] = np.cumsum(per_word) - per_word, per_word
    return starts, counts, np.frombuffer(b"".join(ids), kind).astype(np.int32)


def _join_ids(batches: Iterator[pa.RecordBatch], folder: str, kind: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The ids of texts, from the ids of their block's words by position."""
    block = None
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(blocks)) + 1, [len(blocks)]])
        for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if first == last:
                continue
            if blocks[first] != block:
                block = int(blocks[first])
                starts, counts, flat = _read_words(folder, block, kind)
            for at in range(first, last, ROWS):
                own = batch.slice(at, min(ROWS, last - at))
                codes = [from_planes(x) for x in own.column("codes").to_pylist()]
                every = np.concatenate(codes).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(counts[every])])
                offsets = ends[np.cumsum([0] + [len(c) for c in codes])]
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat[spread(starts[every], counts[every])], pa.int32()))
                yield pa.RecordBatch.from_arrays([lists if f.name == "ids" else own.column(f.name) for f in schema], schema=schema)


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Token ids of whole texts: all columns but the text, and ``ids`` (array of int).

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    A null or empty text has no ids.  Repeated rows stay repeated; a column
    named ``ids`` is replaced.  An empty table gives no rows.
    """
    kept = [f for f in docs.schema if f.name not in (text_col, "ids")]
    named = [T.StructField(f"_{i}", f.dataType) for i, f in enumerate(kept)]
    plain = docs.select(*(F.col(f"`{f.name}`").alias(f"_{i}") for i, f in enumerate(kept)), F.col(text_col).alias("_text"))
    new = (("block", T.LongType()), ("part", T.IntegerType()), ("codes", T.BinaryType()), ("words", T.StringType()))
    blocks = T.StructType([*named, *(T.StructField(n, t) for n, t in new)])
    arrow, spark = to_arrow_schema(blocks), docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    coded = stored(plain.mapInArrow(lambda batches: _code_blocks(batches, arrow, parts), blocks), "word-codes")
    kind = "uint16" if load_tokenizer(tokenizer).get_vocab_size() <= 1 << 16 else "uint32"
    words = coded.filter("words is not null").select("block", "part", "words", "codes").repartition("part")
    encoded = words.mapInArrow(lambda batches: _encode_words(batches, tokenizer, kind), "block long, codes binary, sizes binary, ids binary")
    folder = fresh_path(spark, "word-ids")
    encoded.repartition("block").write.option("compression", "zstd").partitionBy("block").parquet(folder)
    out = T.StructType([*named, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    out_arrow = to_arrow_schema(out)
    texts = coded.filter("words is null").drop("part", "words")
    joined = texts.mapInArrow(lambda batches: _join_ids(batches, folder, kind, out_arrow), out)
    return joined.select(*(F.col(f"_{i}").alias(f.name) for i, f in enumerate(kept)), "ids")


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the vocabulary pieces of ``ids_col`` joined as the tokenizer's own decoder does.

    The id-to-piece table is the vocabulary, whose size the tokenizer file
    fixes, so each task holds it and joins by position.  Ids outside it have
    no piece.  Null ids give an empty text.
    """
    schema = T.StructType([*(f for f in encoded.schema if f.name != "decoded"), T.StructField("decoded", T.StringType())])
    arrow = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = load_tokenizer(tokenizer)
        if tok.decoder is not None:
            raise ValueError("only tokenizers that join pieces by spaces are supported")
        pieces = pa.array([tok.id_to_token(i) for i in range(tok.get_vocab_size())], pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                own = batch.slice(start, ROWS)
                ids = own.column(ids_col).fill_null([])
                sizes = pa.compute.list_value_length(ids).to_numpy()
                joined = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pieces.take(ids.flatten()))
                text = pa.compute.binary_join(joined, " ")
                yield pa.RecordBatch.from_arrays([text if f.name == "decoded" else own.column(f.name) for f in arrow], schema=arrow)

    return encoded.mapInArrow(decode, schema)
