"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in shuffled order. A document's virtual finish time is the number
of words its source has handed out by then, divided by the source's target. One unit of virtual time
therefore hands out every target, so ordering all documents by finish time and stopping at time one
spends the total budget. A source whose target exceeds its size goes through its queue again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbeat.session import checkpoint_root
from reelbeat.tables import load

# Characters that separate words: the space and the control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Documents of one source that are summed in order by one task.
QUEUE_PART = 2_000


def word_count(text: str | Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """``source, source_size, target``: how many words each source should give.

    Sources in code-point order (NULL last) take the ``weights`` in turn, over and over, and share
    the total size by them. No target exceeds ``most_repeats`` times its source's size; what is cut
    off there is shared among the others by weight. With sources sorted by the level at which they
    fill up, the common level of the rest follows from running sums.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(every) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(whole)["level"])
        .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))
    )


def fair_queue(sizes: DataFrame, targets: DataFrame, most_repeats: int = 3, seed: int = 11) -> DataFrame:
    """Per row of ``sizes`` (``doc_id, source, size``): its ``finish`` time, its source's numbers and ``copies``.

    A source's running sum is taken in two steps, so a source that holds most documents is still
    summed by many tasks: inside parts of its shuffled queue, and over the totals of the parts.
    The document at time one rarely ends there exactly; the largest later one that still fits is
    added, so each source ends just below its target.
    """
    parts = max(1, sizes.count() // QUEUE_PART)
    turn = F.xxhash64(F.lit(seed), "doc_id")
    queued = (
        sizes.withColumn("turn", turn)
        .withColumn("part", F.floor((F.col("turn") / 2.0**64 + 0.5) * parts).cast("long"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
    )
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        queued.groupBy("source", "part")
        .agg(F.sum("size").alias("part_size"))
        .select(F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("source", "part").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    timed = (
        queued.withColumn("handed", F.sum("size").over(inside))
        .join(offsets, (F.col("part") == F.col("at")) & F.col("source").eqNullSafe(F.col("of")))
        .withColumn("handed", F.col("handed") + F.col("offset"))
        .withColumn("finish", F.when(F.col("target") > 0, F.col("handed") / F.col("target")).otherwise(0.0))
        # Later rounds finish one source size after each other.
        .withColumn("rounds", F.floor((F.col("target") - F.col("handed")) / F.greatest("source_size", F.lit(1))) + 1)
        # Documents without words take no budget: each stays once.
        .withColumn("copies", F.when(F.col("size") == 0, 1).otherwise(F.least(F.greatest("rounds", F.lit(0)), F.lit(most_repeats))).cast("int"))
        .select("doc_id", "source", "size", "source_size", "target", "finish", "copies", "turn")
    )
    short = timed.groupBy("source").agg((F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("short"))
    fits = (F.col("size") > 0) & (F.col("size") <= F.col("short")) & (F.col("copies") < most_repeats)
    extra = (
        timed.join(short.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where(fits)
        .groupBy("source")
        .agg(F.max(F.struct("size", "turn", "doc_id"))["doc_id"].alias("extra"))
    )
    return (
        timed.join(extra.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("copies", F.col("copies") + F.coalesce((F.col("doc_id") == F.col("extra")).cast("int"), F.lit(0)))
        .select("doc_id", "source", "size", "source_size", "target", "finish", "copies")
    )


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size``, one row per ``doc_id``, kept in the shared checkpoint folder.

    Texts are read once for all later steps.
    """
    checkpoint_root(documents.sparkSession)
    return documents.select("doc_id", "source", word_count("text").alias("size")).dropDuplicates(["doc_id"]).checkpoint()


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """The mixed corpus: the columns of ``documents``, each row as often as the mix takes it.

    Rows come range-sorted by virtual finish time, so any leading part of the output has the same
    mix. Documents with an empty or NULL text take no budget and stay, once each. Rows that share a ``doc_id``
    are taken alike.
    """
    sizes = document_sizes(documents)
    queue = fair_queue(sizes, source_targets(sizes, weights, most_repeats), most_repeats)
    taken = queue.where("copies > 0").select(
        F.col("doc_id").alias("mixed_id"),
        F.posexplode(F.array_repeat("finish", F.col("copies"))).alias("round", "finish_time"),
        (F.col("source_size") / F.greatest("target", F.lit(1.0))).alias("round_time"),
    )
    rows = documents.select(F.col("doc_id").alias("of_id"), F.struct(*(documents[c] for c in documents.columns)).alias("document"))
    return (
        rows.join(taken, F.col("of_id") == F.col("mixed_id"))
        .orderBy(F.col("finish_time") + F.col("round") * F.col("round_time"), "of_id")
        .select("document.*")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every stored document."""
    sizes = document_sizes(load(spark, data_dir, "documents"))
    queue = fair_queue(sizes, source_targets(sizes))
    return queue.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "finish")
