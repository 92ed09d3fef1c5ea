"""Spelling variants: words one edit apart, grouped under the form that is used most.

Two words one edit apart agree on all but one place, so of two halves of the longer word one is
found whole in the other word, moved by one place at most. Words meet where they share such a half;
the exact distance is computed only for words that meet. A half that many words share (``inter``,
``tion``) would pair them all, so those words meet again under finer pieces: the half together with
the rest of the word but for a single place. Few words can agree on that much, whatever the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbeat.llm.common import stored

NO_LETTERS = "[^A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words under one half that are compared directly.
CROWD = 16


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z, and no other letters, in lower case."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def letter_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of letters in the whole texts, A-Z lower-cased; NULL texts have none."""
    runs = documents.select("doc_id", F.explode(F.split("text", NO_LETTERS)).alias("run")).where("run != ''")
    return runs.select("doc_id", lower_ascii(F.col("run")).alias("word"))


def count_words(runs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n`` of the values of ``runs.word`` that are long and frequent enough."""
    long_enough = runs.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _pieces(words: DataFrame, places: Column) -> DataFrame:
    """What is left of each word without the places ``from`` to ``to`` of the longer word of a pair.

    A word takes part as the longer one (``size`` is its own length) and as one that lacks a place
    (``size`` is one more). Equal ``key`` values mean equal remainders.
    """
    missing = F.col("size") - F.char_length("word")
    cut = words.withColumn("place", F.explode(places)).select("word", "n", "size", "place.from", "place.to")
    rest = F.expr("substring(word, to + 1 - (size - char_length(word)))")
    return cut.select(
        "word",
        "n",
        "size",
        "from",
        "to",
        (missing == 1).alias("short"),
        F.xxhash64("size", "from", "to", F.expr("left(word, from)"), rest).alias("key"),
    )


def _compare(pieces: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` of the words under one key that are one edit apart, each pair once.

    The edit of a pair lies where the two words first differ, which only one of its keys leaves out.
    """
    groups = pieces.groupBy("key", "to").agg(F.collect_list(F.struct("word", "n", "short")).alias("members")).where(F.size("members") > 1)
    met = groups.select("to", "members", F.explode("members").alias("a")).where("not a.short").select("to", "a", F.explode("members").alias("b"))
    return met.where(
        "(b.short or a.word < b.word) and left(a.word, to) != left(b.word, to) and levenshtein(a.word, b.word, 1) = 1"
    ).selectExpr("a.word", "a.n", "b.word as other", "b.n as other_n")


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` of all pairs of ``words`` (``word, n``) exactly one edit apart, each once.

    An edit inserts, deletes or replaces one code point. Words must be distinct.
    """
    sized = words.select("word", "n", F.explode(F.expr("array(char_length(word), char_length(word) + 1)")).alias("size"))
    halves = _pieces(sized, F.expr("array(struct(0 as from, size div 2 as to), struct(size div 2 as from, size as to))"))
    crowds = halves.groupBy("key").agg(F.count(F.lit(1)).alias("met"), F.min("short").alias("all_short"))
    halves = stored(halves.join(crowds.where("met > 1 and not all_short").drop("all_short"), "key"), "word_halves")
    crowded = F.col("met") > CROWD
    finer = _pieces(
        halves.where(crowded).select("word", "n", "size", F.expr("sequence(int(from), int(to) - 1)").alias("at")),
        F.expr("transform(at, p -> struct(p as from, p + 1 as to))"),
    )
    return _compare(halves.where(~crowded)).unionByName(_compare(finer))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of the chain that starts at each word of ``forms`` (``word, form``).

    Every round doubles the number of steps taken. Counts at least double along a chain, so chains
    are short.
    """
    reached = stored(forms.selectExpr("word", "form as root"), "forms")
    while True:
        onward = reached.selectExpr("word as root", "root as further")
        moved = stored(reached.join(onward, "root", "left"), "forms")
        reached = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return reached


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every row of ``words`` (``word, n``; words distinct).

    ``form`` is the most frequent word one edit away (ties: the smallest by code point) if it is at
    least ``times`` as frequent, else NULL. ``root`` follows forms to the last one and is the word
    itself where it has none. ``n_near`` counts the words one edit away. ``times`` must be above 1.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = near_pairs(words)
    both = pairs.select("word", "other", "other_n").unionByName(pairs.selectExpr("other as word", "word as other", "n as other_n"))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    near = near.selectExpr("word", "n_near", "best.other as form", "-best.col1 as form_n")
    frequent = F.col("form_n") >= times * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("form_n")).alias("form_n"),
        ),
        "variants",
    )
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
