"""Self-join of documents by the Jaccard similarity of their word shingles.

The Jaccard distance is a metric, but most documents share nothing and lie at distance one from
every pivot, where the triangle inequality cannot separate them. The space is therefore first cut
into neighbourhoods: sets meet where a few of their smallest shingles agree under one of many random
orders. Two sets at the threshold miss each other in all of them with a chance of one in ten billion.

Within each neighbourhood, a pivot is compared with all members. Members linked to the same pivot
are connected already, so only pairs between different components remain; the triangle inequality
over the distances to the pivot drops many of them, and the rest is compared exactly. Neighbourhoods
that stay crowded and divided, as around a passage that many documents quote, are cut once more by
their rarest shingles, which loses no pair at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbeat.llm.common import map_texts, mix, stored, window_hashes, word_hashes
from reelbeat.operators.graph import connected_components
from reelbeat.tables import load
SHINGLE_WORDS = 5
# Two sets link when their intersection is at least this many hundredths of their union.
LEAST_PERCENT = 75
# Neighbourhoods of a set, and the number of smallest shingles that have to agree in each.
PLACES, AGREEING = 60, 4
# Members of a neighbourhood that are compared without a finer cut.
CROWDED = 32
# Shingles that are ordered at a time, which bounds memory for very long texts.
ORDERED = 8_192
# Bits of the fixed-size filter of documents whose sets are needed.
FILTER_BITS = 24


ORDERS = np.random.default_rng(3).integers(0, 1 << 63, PLACES * AGREEING, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """The distinct shingle hashes of a text, in ascending order."""
    return np.unique(window_hashes(word_hashes(text), SHINGLE_WORDS))


def places(found: np.ndarray) -> np.ndarray:
    """The keys of the neighbourhoods of a non-empty set.

    Multiplying hashes by an odd number puts them in another random order.
    """
    smallest = np.full(len(ORDERS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), ORDERED):
        smallest = np.minimum(smallest, np.multiply.outer(ORDERS, found[start : start + ORDERED]).min(axis=1))
    keys = np.arange(PLACES, dtype=np.uint64)
    for column in smallest.reshape(AGREEING, PLACES):
        keys = mix(keys ^ column)
    return keys


def describe_sets(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, keys`` of every document; the last two are NULL for empty sets.

    ``set_id`` is a 64-bit hash of the set; equal sets are joined as one.
    """

    def run(texts: list[str]) -> dict[str, object]:
        sizes, ids, keys = [], [], []
        for text in texts:
            found = shingles(text)
            sizes.append(len(found))
            whole = np.array([np.bitwise_xor.reduce(mix(found)) ^ found.sum() ^ np.uint64(len(found))], np.uint64)
            ids.append(int(mix(whole).view(np.int64)[0]) if len(found) else None)
            keys.append(places(found).view(np.int64) if len(found) else None)
        return {"n_shingles": sizes, "set_id": pd.array(ids, dtype="Int64"), "keys": pd.Series(keys, dtype=object)}

    return map_texts(documents, "doc_id long, n_shingles long, set_id long, keys array<long>", run, ["doc_id"])


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """``key, set_id, n, room, earlier, pivot`` of all neighbourhoods with several sets.

    The smallest set id is the pivot. ``room`` is the most shingles that a set can share with another
    one, here all of them; ``earlier`` lists neighbourhoods in which a pair would have met before.

    Keys are aggregated before the shuffle and only shared ones are joined back, so a neighbourhood
    with a large part of all documents is never gathered in one task.
    """
    keyed = sets.select(F.explode("keys").alias("key"), "set_id", F.col("n_shingles").alias("n"))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last")).where("pivot != last")
    return keyed.join(shared.drop("last"), "key").distinct().withColumns({"room": F.col("n"), "earlier": F.array().cast("array<long>")})


def similarity(a: Column, b: Column) -> tuple[Column, Column]:
    """Sizes of the intersection and the union of two arrays without repeats."""
    both = F.size(F.array_intersect(a, b))
    return both, F.size(a) + F.size(b) - both


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, distance, linked`` of the distinct pairs of set ids ``a, b``."""
    first, second = (sets.select(F.col("set_id").alias(k), F.col("shingles").alias(f"{k}_set")) for k in "ab")
    joined = pairs.distinct().join(first, "a").join(second, "b")
    both, union = similarity(F.col("a_set"), F.col("b_set"))
    measured = joined.select("a", "b", both.alias("both"), union.alias("union"))
    return measured.select("a", "b", (1 - F.col("both") / F.col("union")).alias("distance"), (100 * F.col("both") >= LEAST_PERCENT * F.col("union")).alias("linked"))


def can_link(a: str, b: str) -> Column:
    """Whether two sets have room for the overlap that a link needs: ``p / (100 + p)`` of both sizes."""
    sizes = F.col(f"{a}n") + F.col(f"{b}n")
    return (100 + LEAST_PERCENT) * F.least(f"{a}room", f"{b}room") >= LEAST_PERCENT * sizes


def needed_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id, shingles`` of ``wanted`` (``set_id, doc_id``), read again from the texts.

    A filter of fixed size tells each task which documents are needed, so other texts are skipped
    and none are shuffled. The few that pass by chance are dropped by the join.
    """
    spread = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS)
    marks = wanted.select(spread.alias("at")).distinct().groupBy(F.shiftright("at", 5).alias("word")).agg(F.sum(F.expr("shiftleft(1L, cast(at % 32 as int))")).alias("bits"))
    table = marks.toPandas()
    words = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    words[table["word"].to_numpy(np.int64)] = table["bits"].to_numpy(np.int64)
    shared = documents.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["at"].to_numpy(np.int64)
            batch = batch[(shared.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1 > 0]
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                sets = [shingles(t or "").view(np.int64) for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "shingles": pd.Series(sets, index=part.index, dtype=object)})

    read = documents.select("doc_id", spread.alias("at"), "text").mapInPandas(run, "doc_id long, shingles array<long>")
    return read.dropDuplicates(["doc_id"]).join(wanted, "doc_id").select("set_id", "shingles")


def pair_up(near: DataFrame, measured: DataFrame, components: DataFrame, largest: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Pairs that share a neighbourhood but no component yet, and the sets of too crowded ones.

    In each neighbourhood, members of its main component only meet those outside it, and only where
    the triangle inequality over the distances to the pivot allows a link. Neighbourhoods that are
    still divided and have more than ``largest`` members are left to a finer cut.
    """
    to_pivot = measured.select(F.col("a").alias("pivot"), F.col("b").alias("set_id"), "distance")
    placed = near.join(components, "set_id").join(to_pivot, ["pivot", "set_id"], "left")
    placed = placed.withColumn("distance", F.when(F.col("set_id") == F.col("pivot"), 0.0).otherwise(F.col("distance")))
    divided = (
        placed.groupBy("key")
        .agg(F.min("component").alias("first"), F.max("component").alias("last"), F.coalesce(F.min_by("component", "distance"), F.min("component")).alias("main"), F.count(F.lit(1)).alias("size"))
        .where("first != last")
        .select("key", "main", (F.col("size") > largest if largest else F.lit(False)).alias("crowded"))
    )
    members = placed.join(divided, "key")
    open_members = members.where(~F.col("crowded"))
    a, b = open_members.where(F.col("component") != F.col("main")).alias("a"), open_members.alias("b")
    once = (F.col("b.component") == F.col("b.main")) | (F.col("a.set_id") < F.col("b.set_id"))
    window = F.coalesce(F.abs(F.col("a.distance") - F.col("b.distance")) <= 1 - LEAST_PERCENT / 100 + 1e-9, F.lit(True))
    apart = (F.col("a.key") == F.col("b.key")) & (F.col("a.component") != F.col("b.component"))
    first_meeting = ~F.arrays_overlap("a.earlier", "b.earlier")
    pairs = a.join(b, apart & once & window & can_link("a.", "b.") & first_meeting).select(
        F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")
    )
    return pairs, members.where("crowded").select("set_id").distinct()


def rarest_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Finer neighbourhoods of ``sets``, in the form of :func:`neighbourhoods`: those that share a rare shingle.

    With the shingles of every set in one order, two sets with the required overlap share one of
    their first quarter. Ordered by how many of the given sets hold them, shingles of a passage that
    all of them contain come last and bring no sets together. At the first shingle that two sets share,
    their overlap has only the ``room`` from there on.
    """
    held = sets.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("key"))
    holders = held.groupBy("key").agg(F.count(F.lit(1)).alias("holders"), F.min("set_id").alias("pivot"))
    order = Window.partitionBy("set_id").orderBy("holders", "key")
    first = F.col("n") - F.ceil(F.col("n") * LEAST_PERCENT / 100) + 1
    ranked = held.join(holders, "key").withColumn("at", F.row_number().over(order)).withColumn("room", F.col("n") - F.col("at") + 1)
    kept = (F.col("at") <= first) & (F.col("holders") > 1)
    before = F.collect_list("key").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return ranked.where(kept).select("key", "set_id", F.col("n").cast("long").alias("n"), "room", before.alias("earlier"), "pivot")


def unresolved_pairs(near: DataFrame, measured: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs that could still link different components, without those measured before."""
    pairs, crowded = pair_up(near, measured, components, CROWDED)
    finer = stored(rarest_neighbourhoods(sets.join(stored(crowded, "crowded"), "set_id", "left_semi")), "finer")
    more, _ = pair_up(finer, measured, components)
    return pairs.unionByName(more).distinct().join(measured.select("a", "b"), ["a", "b"], "left_anti")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of documents linked by similar shingle sets.

    ``component_id`` is the smallest ``doc_id`` reachable through links. NULL texts and texts
    without words have an empty set and stand alone; a text of fewer than five words is one shingle.
    Rows that repeat a ``doc_id`` are repeated in the result.
    """
    described = stored(describe_sets(documents), "sets")
    classes = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    near = stored(neighbourhoods(described.where("set_id is not null")), "near")
    wanted = near.select("set_id").distinct().join(classes, "set_id").select("set_id", F.col("first_id").alias("doc_id"))
    sets = stored(needed_sets(documents, wanted), "shingles")

    sizes = near.select(F.col("set_id").alias("pivot"), F.col("n").alias("pivot_n"), F.col("room").alias("pivot_room")).distinct()
    to_pivots = near.select("set_id", "n", "room", "pivot").where("set_id != pivot").distinct()
    pairs = (
        to_pivots.join(sizes, "pivot")
        .where(can_link("", "pivot_"))
        .select(F.least("pivot", "set_id").alias("a"), F.greatest("pivot", "set_id").alias("b"))
    )
    measured = stored(compare(pairs, sets), "measured")
    nodes = sets.select(F.col("set_id").alias("node"))
    links = measured.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    components = connected_components(nodes, links).select(F.col("node").alias("set_id"), "component").checkpoint()
    late = compare(unresolved_pairs(near, measured, components, sets), sets).where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    merged = connected_components(nodes, components.select(F.col("set_id").alias("src"), F.col("component").alias("dst")).unionByName(late))
    grouped = merged.select(F.col("node").alias("set_id"), "component").join(classes, "set_id")
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("smallest"))
    owner = classes.join(grouped.join(smallest, "component").select("set_id", "smallest"), "set_id", "left").select(
        F.col("set_id").alias("of"), F.coalesce("smallest", "first_id").alias("smallest")
    )
    return described.join(owner, F.col("set_id") == F.col("of"), "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))
