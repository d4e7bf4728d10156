"""Near duplicates: SetSketch bands find candidates, full shingle sets decide.

1. Every text becomes a set of word shingles and a sketch.  Texts with the same
   set form a class and are treated as one from here on.
2. Classes that agree in a band of registers share a bucket.  Instead of all
   pairs of a bucket, its members are compared with a hub, the same one in all
   buckets that hold it; most groups of copies connect that way.
3. Members of different components that share a hub may still be linked.  What
   two texts have in common is at most what the hub shares with either of them
   and what both have besides.  So a text outside the hub's main component needs
   a number of edits in common with a partner, and it looks for partners by its
   rarest edits only: as many as must hold one of those in common.

A large group of copies never meets itself pair by pair.  Candidates are found
by chance: two texts at the threshold share a band of the sketch, or one with
the same hub, in nearly all cases but not in every one.  A pair that meets is
decided on its full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstrip.llm import set_sketch as sketch
from gridstrip.llm.components import components
from gridstrip.llm.storage import stored

#: Set sizes whose logarithms to this base have the same integer part are compared.
SIZE_STEP = 1.05
#: Pairs whose likely similarity is this far below the threshold are not compared in full: six standard errors.
MARGIN = 0.2
#: Rows with two whole sets that a Python worker gets at once.
WIDE_ROWS = 500


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    known = sketch.WordHashes()
    for batch in batches:
        sets = [sketch.shingles(t.as_py(), size, known) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([sketch.bands(sketch.registers(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            ["id", "n_shingles", "digest", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    known = sketch.WordHashes()
    for batch in batches:
        sets = [sketch.shingles(t.as_py(), size, known) for t in batch.column("text")]
        arrays = [pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([sketch.registers(s).tobytes() for s in sets], pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *arrays], ["id", "items", "registers"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets share at least ``percent`` of their union."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b = ([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("items_a", "items_b"))
        na, nb = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        ra, rb = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, sketch.REGISTERS) for c in ("registers_a", "registers_b"))
        good = sketch.likely_similarity(ra, rb, na, nb) >= percent / 100 - MARGIN
        for i in np.flatnonzero(good):
            both = np.sort(np.concatenate([a[i], b[i]]))
            shared = int((both[1:] == both[:-1]).sum())
            good[i] = 100 * shared >= percent * (na[i] + nb[i] - shared)
        yield batch.select(["a", "b"]).filter(pa.array(good))


def _beside_hubs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Whether each text is linked with its hub, how much they share, and what it has besides.

    The shingles besides are cut to 32 bits; should two fall together, a pair is
    compared in vain.
    """
    for batch in batches:
        linked, sizes, common, besides = [], [], [], []
        for hub, own in zip(batch.column("items_hub").to_pylist(), batch.column("items").to_pylist()):
            hub, own = np.frombuffer(hub, np.uint64), np.frombuffer(own, np.uint64)
            known = hub[np.minimum(np.searchsorted(hub, own), len(hub) - 1)] == own
            shared = int(known.sum())
            linked.append(100 * shared >= percent * (len(hub) + len(own) - shared))
            sizes.append(len(own))
            common.append(shared)
            besides.append((own[~known] >> np.uint64(32)).astype(np.uint32).view(np.int32))
        columns = [pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()), pa.array(common, pa.int64()), pa.array(besides, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays([batch.column("hub"), batch.column("id"), *columns], ["hub", "id", "linked", "n", "common", "besides"])


def hub_members(buckets: DataFrame) -> DataFrame:
    """Each member (id) with its bucket's ``hub``, the member that meets most others in all buckets.

    The text that copies were made from agrees with them more often than they
    agree with each other, so it comes out as the hub.
    """
    sizes = buckets.groupBy("bucket").count()
    met = buckets.join(sizes, "bucket").groupBy("id").agg(F.sum("count").alias("met"))
    hubs = buckets.join(met, "id").groupBy("bucket").agg(F.min(F.struct(-F.col("met"), "id"))["id"].alias("hub"))
    return buckets.join(hubs, "bucket").filter("id <> hub").select("hub", "id").distinct()


def crossing_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members of a hub from different components that may share ``percent`` of their union.

    Two sets of n and m shingles need (n + m) * percent / (100 + percent) in
    common.  They have at most the smaller ``common`` (shared with the hub) and
    the shingles that both have in ``besides``.
    """
    about = ["id", "component", "n", "common"]
    side = lambda df, x, *keys: df.select(*keys, *(F.col(c).alias(f"{c}_{x}") for c in about))
    needed = (F.col("n_x") + F.col("n_y")) * percent
    pair = [F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b")]
    step = lambda x: F.floor(F.log(x) / float(np.log(SIZE_STEP)))
    largest = members.groupBy("hub", "component").count().groupBy("hub").agg(F.max_by("component", F.struct("count", "component")).alias("main"))

    # By shingles that the hub lacks and that several components have.  With a
    # partner from a class of sizes, a text must share at least ``least`` of
    # them; so one of those is among all but the least - 1 most frequent ones.
    items = members.select("hub", *about, F.explode("besides").alias("item"))
    often = items.groupBy("hub", "item", "component").count().groupBy("hub", "item").agg(F.sum("count").alias("often"), F.count("*").alias("kinds"))
    mixed = stored(items.join(often.filter("kinds > 1").drop("kinds"), ["hub", "item"]).join(largest, "hub").withColumn("size", step(F.col("n"))), "shared-edits")
    own = Window.partitionBy("hub", "id")
    apart = mixed.filter("component <> main").withColumns({"left": F.count("*").over(own), "place": F.row_number().over(own.orderBy("often", "item"))})
    sizes = F.sequence(step(F.col("n") * percent / 100 * (1 - 1e-9)), step(F.col("n") * 100 / percent * (1 + 1e-9)))
    least = F.ceil((F.col("n") + F.pow(F.lit(SIZE_STEP), F.col("size"))) * percent / (100 + percent) - F.col("common") - 1e-6)
    looking = apart.drop("size").withColumn("size", F.explode(sizes)).withColumn("least", F.greatest(least, F.lit(1))).filter("place <= left - least + 1")
    met = side(looking, "x", "hub", "item", "size", "main", "least").join(side(mixed, "y", "hub", "item", "size"), ["hub", "item", "size"])
    met = met.filter((F.col("component_x") != F.col("component_y")) & ((F.col("component_y") == F.col("main")) | (F.col("id_x") < F.col("id_y"))))
    smaller = F.least("common_x", "common_y")
    by_edits = met.groupBy("hub", *pair).agg(F.count("*").alias("both"), F.first("least").alias("least"), F.first(needed).alias("needed"), F.first(smaller).alias("smaller"))
    # Up to least - 1 more may be among the frequent ones.
    by_edits = by_edits.filter((100 + percent) * (F.col("smaller") + F.col("both") + F.col("least") - 1) >= F.col("needed"))

    # Without one: only sizes that leave enough in common with the hub.  One of
    # the two is not linked with the hub, so its partner is smaller than the hub.
    least, most = F.col("n") * percent / 100, F.col("common") * (100 + percent) / percent - F.col("n")
    able = members.filter(most >= least)
    reach = able.filter("component <> hub_component").withColumn("size", F.explode(F.sequence(step(least * (1 - 1e-9)), step(most * (1 + 1e-9)))))
    by_size = side(reach, "x", "hub", "size").join(side(able.withColumn("size", step(F.col("n"))), "y", "hub", "size"), ["hub", "size"])
    by_size = by_size.filter((F.col("component_x") != F.col("component_y")) & ((100 + percent) * smaller >= needed))
    return by_edits.select("a", "b").union(by_size.select(*pair)).distinct()


def near_groups(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id of its group.

    Documents are linked when their sets of distinct word shingles have at
    least ``similarity`` (whole percents) of their union in common; groups are
    what links connect.  A text with fewer words is one shingle; null texts and
    texts without words have none and are linked with nothing, and so is a row
    without an id, whose ``component_id`` is null.  Ids are integers; rows that
    repeat one belong together.  An empty table gives no rows.
    """
    percent = round(100 * similarity)
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = stored(
        plain.mapInArrow(lambda batches: _sketches(batches, shingle_words), "id long, n_shingles long, digest binary, bands array<long>"), "set-sketches"
    )
    classes = stored(found.filter("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("first"), F.first("bands").alias("bands")), "set-classes")
    members = classes.select(F.col("first").alias("id"), F.explode("bands").alias("bucket"))
    often = members.groupBy("bucket").count().filter("count > 1").select("bucket")
    buckets = stored(members.join(often, "bucket", "left_semi").distinct(), "near-buckets")
    candidates = stored(buckets.select("id").distinct(), "near-candidates")
    sets = stored(plain.join(candidates, "id", "left_semi").mapInArrow(lambda batches: _sets(batches, shingle_words), "id long, items binary, registers binary"), "shingle-sets", WIDE_ROWS)

    side = lambda x: sets.select(F.col("id").alias(x), F.col("items").alias(f"items_{x}"), F.col("registers").alias(f"registers_{x}"))
    with_hubs = hub_members(buckets).join(sets.select("id", "items"), "id").join(side("hub").drop("registers_hub"), "hub")
    beside = stored(
        with_hubs.mapInArrow(lambda batches: _beside_hubs(batches, percent), "hub long, id long, linked boolean, n long, common long, besides array<int>"), "hub-members", WIDE_ROWS
    )
    links = beside.filter("linked").select(F.col("hub").alias("a"), F.col("id").alias("b"))
    groups = components(links)
    of_hubs = groups.select(F.col("id").alias("hub"), F.col("component").alias("hub_component"))
    labelled = beside.join(groups, "id", "left").join(of_hubs, "hub", "left").withColumns(
        {"component": F.coalesce("component", "id"), "hub_component": F.coalesce("hub_component", "hub")}
    )
    pairs = stored(crossing_pairs(labelled, percent), "crossing-pairs")
    more = stored(pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(lambda batches: _linked(batches, percent), "a long, b long"), "near-links", WIDE_ROWS)
    if not more.isEmpty():
        groups = components(links.union(more))
    rooted = classes.select("digest", "first").join(groups, F.col("first") == F.col("id"), "left").select("digest", F.coalesce("component", "first").alias("component"))
    return found.join(rooted, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without all but the first of each group of near copies; all columns are kept."""
    groups = near_groups(docs, shingle_words, similarity, id_col, text_col)
    later = groups.filter(F.col("component_id") < F.col(id_col)).select(F.col(id_col).alias("_later"))
    return docs.join(later, F.col(id_col) == F.col("_later"), "left_anti")
