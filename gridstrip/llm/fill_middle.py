"""Fill-in-the-middle training texts: a document is cut at two places and its parts change places.

Cuts never split a word: a text is a row of units, each a whole run of the
letters A to Z or one other character.  Where the units lie is never spelled
out.  Every byte of a text gets one of four classes, a wavelet matrix counts
classes before any byte, and the counts of the two classes that begin a unit
add up to the units before it.  Bisection on that sum finds the byte of a cut,
for all texts of a batch at once; a third class tells characters from bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstrip.llm.text_bytes import slices, utf8
from gridstrip.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of bytes.
INSIDE_CHARACTER, NEXT_LETTER, FIRST_LETTER, OTHER = range(4)


def byte_classes(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that start at ``edges``."""
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    after_letter = np.zeros(len(data), bool)
    after_letter[1:] = letter[:-1]
    after_letter[edges[:-1][edges[:-1] < len(data)]] = False
    classes = np.where(letter, np.where(after_letter, NEXT_LETTER, FIRST_LETTER), OTHER).astype(np.uint8)
    classes[(data & 0xC0) == 0x80] = INSIDE_CHARACTER
    return classes


def cut_places(texts: pa.Array, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the characters before its first and its second cut.

    With n units, the cuts lie after the smaller and the larger of ``one`` and
    ``two`` modulo n + 1.
    """
    data, edges = utf8(texts)
    matrix = WaveletMatrix(byte_classes(data, edges), 2)
    units = lambda at: matrix.rank(FIRST_LETTER, at) + matrix.rank(OTHER, at)
    start, end = edges[:-1], edges[1:]
    base = units(start)
    n = units(end) - base
    a, b = one % (n + 1), two % (n + 1)
    chars = lambda at: at - matrix.rank(INSIDE_CHARACTER, at)

    def cut(after: np.ndarray) -> np.ndarray:
        # The last byte position with no more than so many units before it.
        low, high = start.copy(), end.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = units(middle) - base <= after
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return chars(low) - chars(start)

    return n, cut(np.minimum(a, b)), cut(np.maximum(a, b))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "first", "second")]))
def _cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    one, two = (x.to_numpy(zero_copy_only=False) for x in (one, two))
    found = [cut_places(texts.slice(at, size), one[at : at + size], two[at : at + size]) for at, size in slices(texts)]
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "first", "second"])


def fill_in_middle(
    docs: DataFrame, moved_percent: int = 90, suffix_first_percent: int = 20, seed: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the text to train on.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) for
    ``suffix_first_percent`` of the texts that change, or ``plain``: the text
    as it is, with null lengths.  Plain are 100 - ``moved_percent`` percent of
    the texts, all empty ones and those that hold a marker themselves.  The
    draws depend on ``seed`` and the id alone, so equal ids are cut alike.
    A null text counts as empty and a null id as an empty one.  Columns with
    the names of added ones are replaced, all others stay; an empty table
    gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (
        F.when((text == "") | marked | (draw(2) % 100 >= moved_percent), "plain")
        .when(draw(3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cut = docs.withColumn("_cut", _cuts(text, draw(0), draw(1))).withColumn("form", form)
    first, second = F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    prefix, middle = F.substr(text, F.lit(1), first), F.substr(text, first + 1, second - first)
    suffix = F.substr(text, second + 1)
    moved = F.col("form") != "plain"
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text)
    )
    return cut.withColumns(
        {
            "n": F.col("_cut.n"),
            "prefix_chars": F.when(moved, F.col("_cut.first")),
            "middle_chars": F.when(moved, F.col("_cut.second") - F.col("_cut.first")),
            "output": output,
        }
    ).drop("_cut")


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
