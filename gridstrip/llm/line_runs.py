"""Repeated runs of lines, found in a suffix array over line numbers.

Every repeated line gets a number, so a document is a sequence of numbers and
each line starts a suffix.  Prefix doubling sorts the suffixes: a suffix's rank
by its first 2k lines follows from its rank by k lines and that of the suffix k
lines on.  Only suffixes that still share their rank go on, which most lines of
a corpus never do.

A run counts by its words.  From each line, the shortest window with enough
words is taken forwards and backwards; these windows cover every longer run, so
a line lies in a repeated run exactly if it lies in a repeated window.  Ranks
double until they are as long as the longest window, or none is shared.  A
window of k to 2k lines is named by the ranks of its first and last k lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridstrip.llm.exact_dedup import WHITE_SPACE
from gridstrip.llm.storage import stored


def ranked(suffixes: DataFrame) -> DataFrame:
    """Suffixes with the ``rank`` of their keys ``a`` and ``b`` in place of these; those that no other equals go.

    Ids that grow along a global sort are ranks with gaps and need no counting
    pass.
    """
    shared = suffixes.groupBy("a", "b").count().filter("count > 1").select("a", "b")
    ranks = stored(shared.orderBy("a", "b").withColumn("rank", F.monotonically_increasing_id()), "line-ranks")
    return suffixes.join(ranks, ["a", "b"]).drop("a", "b")


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that repeat an id with another text; ordered by id."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def shortest_windows(line: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First entry and number of lines of the shortest windows with ``min_words`` words, from and up to each line.

    ``line`` has increasing line numbers; windows do not reach over gaps.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    each = np.arange(len(line))
    first = np.concatenate([each, np.searchsorted(total, total[1:] - min_words, "right") - 1])
    stop = np.concatenate([np.searchsorted(total, total[:-1] + min_words, "left"), each + 1])
    whole = (first >= 0) & (stop <= len(line))
    first, stop = first[whole], stop[whole]
    first, stop = np.unique(np.stack([first, stop]), axis=1)
    joined = line[stop - 1] - line[first] == stop - 1 - first
    return first[joined], (stop - first)[joined]


def _with_windows(batches: Iterator[pa.RecordBatch], schema: pa.Schema, min_words: int) -> Iterator[pa.RecordBatch]:
    """The lines of each document, one row each, with the sizes of the windows that start there."""
    for batch in batches:
        own = batch.column("lines")
        doc = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
        line, words, rank = (own.flatten().field(c).to_numpy() for c in ("line", "words", "rank"))
        # Documents lie far apart, so no window reaches from one into the next.
        first, sizes = shortest_windows(line + (doc << 32), words, min_words)
        ends = np.searchsorted(first, np.arange(len(line) + 1)).astype(np.int32)
        windows = pa.ListArray.from_arrays(pa.array(ends), pa.array(sizes.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(doc)), pa.array(line), pa.array(rank), windows.cast(schema.field("windows").type)], schema=schema)


def _covered(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The lines that the windows of each document cover."""
    for batch in batches:
        removed = []
        for own in batch.column("found"):
            line, size = (own.values.field(c).to_numpy() for c in ("line", "size"))
            edges = np.zeros((line + size).max() + 1, np.int64)
            np.add.at(edges, line, 1)
            np.add.at(edges, line + size, -1)
            removed.append(np.flatnonzero(np.cumsum(edges)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(removed, schema.field("_removed").type)], schema=schema)


def repeated_windows(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """Windows (id, line, size) of ``min_words`` words that occur earlier; together they cover all such runs."""
    line = docs.filter(F.col(id_col).isNotNull()).select(row_key(id_col, text_col).alias("id"), F.posexplode(lines_of(F.col(text_col))).alias("line", "text"))
    # Words past the wanted number change nothing, so counting stops there.
    words = F.size(F.array_remove(F.split("text", WHITE_SPACE, min_words + 2), "")).alias("words")
    # Two hashes number the lines; 128 bits keep different lines apart.
    found = ranked(line.select("id", "line", words, F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")))
    # No more entries than the document has lines.
    by_doc = found.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("line", "words", "rank"))).alias("lines"))
    schema = T.StructType([by_doc.schema["id"], T.StructField("line", T.IntegerType()), T.StructField("rank", T.LongType()), T.StructField("windows", T.ArrayType(T.IntegerType()))])
    arrow = to_arrow_schema(schema)
    found = stored(by_doc.mapInArrow(lambda batches: _with_windows(batches, arrow, min_words), schema), "line-suffixes")
    longest = found.agg(F.max(F.array_max("windows"))).first()[0] or 0
    known, named = 1, []
    while True:
        window = found.select("id", "line", "rank", F.explode("windows").alias("size")).filter(F.col("size").between(known, 2 * known - 1))
        if known == 1:
            named.append(window.withColumn("last", F.col("rank")))
        else:
            last = found.select("id", (F.col("line") + known).alias("stop"), F.col("rank").alias("last"))
            named.append(window.withColumn("stop", F.col("line") + F.col("size")).join(last, ["id", "stop"]).drop("stop"))
        if 2 * known > longest or found.isEmpty():
            break
        ahead = found.select("id", (F.col("line") - known).alias("line"), F.col("rank").alias("b"))
        # A suffix that ends or meets a unique line within the step equals no other.
        found = stored(ranked(found.withColumnRenamed("rank", "a").join(ahead, ["id", "line"])), "line-suffixes")
        known *= 2
    windows = named[0]
    for more in named[1:]:
        windows = windows.unionByName(more)
    key = ["size", "rank", "last"]
    # Written, so that the join may split the rows of a very common line.
    first = stored(windows.groupBy(*key).agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "line-runs")
    return windows.join(first, key).filter(F.struct("id", "line") > F.col("first")).select("id", "line", "size")


def drop_line_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5) -> DataFrame:
    """Documents without runs of lines that occur earlier in the corpus and have ``min_words`` or more words.

    A single line can be a run; blank and short lines go only as part of a
    longer one.  The first occurrence, by id and then line, stays.  Adds
    ``removed_lines``, the numbers (from 0) of the lines taken out, in place of
    a column of that name; other columns and all rows are kept.  Lines are
    compared whole.  Null texts count as one empty line and stay null; texts
    without an id stay as they are; rows that repeat an id and its text share
    their cuts.  An empty table gives no rows.
    """
    later = repeated_windows(docs, id_col, text_col, min_words)
    # At most two entries for each line of the document.
    by_doc = later.groupBy("id").agg(F.collect_list(F.struct("line", "size")).alias("found"))
    schema = T.StructType([by_doc.schema["id"], T.StructField("_removed", T.ArrayType(T.IntegerType()))])
    arrow = to_arrow_schema(schema)
    marks = by_doc.mapInArrow(lambda batches: _covered(batches, arrow), schema).select(F.col("id.id").alias("_id"), F.col("id.text").alias("_hash"), "_removed")
    joined = docs.drop("removed_lines").join(marks, (F.col(id_col) == F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash")), "left")
    lines = lines_of(F.col(text_col))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
    text = F.when(F.col("_removed").isNull() | F.col(text_col).isNull(), F.col(text_col)).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce("_removed", F.array().cast("array<int>")).alias("removed_lines"))
