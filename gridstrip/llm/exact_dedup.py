"""Exact duplicates through an extendible-hash index on shared files.

Every text gets a 64-bit key.  The index files hold the keys that several
rows share, one folder per bucket; a bucket is a range of keys, and the
directory that maps the leading key bits to buckets doubles until no bucket is
overfull.  The index tells which rows may have copies; these are grouped by key
and actual bytes, so two texts whose keys collide stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstrip.llm.storage import fresh_path, stored

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Leading key bits that the directory may use; 2^16 buckets of BUCKET_KEYS keys.
MAX_DEPTH = 16
BUCKET_KEYS = 1_000_000


def normal_text(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def split_directory(counts: dict[int, int], bits: int, capacity: int) -> list[tuple[int, int]]:
    """The buckets of an extendible-hash directory as (local depth, prefix) pairs.

    ``counts`` has the number of keys per value of the ``bits`` leading key
    bits.  An overfull bucket splits on its next bit, until ``bits`` are used.
    """
    sums = [dict(counts)]
    for _ in range(bits):
        halved: dict[int, int] = {}
        for prefix, n in sums[-1].items():
            halved[prefix >> 1] = halved.get(prefix >> 1, 0) + n
        sums.append(halved)
    buckets, todo = [], [(0, 0)]
    while todo:
        depth, prefix = todo.pop()
        if depth == bits or sums[bits - depth].get(prefix, 0) <= capacity:
            buckets.append((depth, prefix))
        else:
            todo += [(depth + 1, 2 * prefix + 1), (depth + 1, 2 * prefix)]
    return buckets


def write_index(keys: DataFrame, bucket_keys: int = BUCKET_KEYS, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Write distinct ``key`` rows as bucket files and return the index (key, bucket)."""
    spark = keys.sparkSession
    bits = min(max_depth, max(1, (4 * keys.count() // bucket_keys).bit_length()))
    slot = F.shiftrightunsigned("key", 64 - bits).cast("int").alias("slot")
    counts = {r["slot"]: r["count"] for r in keys.groupBy(slot).count().collect()}
    directory = [
        (s, (1 << depth) + prefix)
        for depth, prefix in split_directory(counts, bits, bucket_keys)
        for s in range(prefix << (bits - depth), (prefix + 1) << (bits - depth))
    ]
    # At most 2^max_depth rows of two integers.
    slots = F.broadcast(spark.createDataFrame(directory, "slot int, bucket int"))
    owned = keys.select("key", slot).join(slots, "slot").drop("slot")
    path = fresh_path(spark, "hash-index")
    owned.repartition("bucket").write.partitionBy("bucket").parquet(path)
    return spark.read.schema("key long, bucket int").parquet(path)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per document with the copy that stays in its place.

    Texts are equal when they are identical after every run of white space
    became one space; a null text counts as empty.  Returns ``id_col``,
    ``keep_id`` (smallest id of the equal texts), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  Other columns are not read.  Rows
    that repeat an id count one by one and share a verdict; null ids are never
    ``keep_id`` unless the group has no other.  An empty table gives no rows.
    """
    source = docs.select(F.col(id_col).alias("id"), normal_text(F.col(text_col)).alias("norm"))
    rows = stored(source.select("id", F.xxhash64("norm").alias("key"), F.sha2("norm", 256).alias("text_sha256")), "text-keys")
    shared = rows.groupBy("key").count().filter("count > 1").select("key")
    index = write_index(shared, bucket_keys)
    # Partial aggregation keeps one row per text and map task, so a text that
    # fills a third of the table is shuffled as a few rows.
    chains = stored(
        source.withColumn("key", F.xxhash64("norm"))
        .join(index, "key", "left_semi")
        .groupBy("key", "norm")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size"),
        "text-chains",
    )
    return rows.join(chains, ["key", "text_sha256"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group with equal texts, all columns kept.

    The row with the smallest id stays; ids may be null or repeat.
    """
    found = find_copies(docs, id_col, text_col).groupBy(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha"), "kept").count()
    # Rows to drop, and rows that repeat both id and text, of which one stays.
    marked = stored(found.filter(~F.col("kept") | (F.col("count") > 1)).select("_id", "_sha", "kept"), "text-copies")
    same = docs[id_col].eqNullSafe(F.col("_id")) & (F.sha2(normal_text(docs[text_col]), 256) == F.col("_sha"))
    single = docs.join(marked, same, "left_anti")
    repeated = marked.filter("kept")
    if repeated.isEmpty():
        return single
    return single.unionByName(docs.join(repeated, same).dropDuplicates(["_sha"]).select(*(docs[f"`{c}`"] for c in docs.columns)))
