"""Finding the films meant by mistyped titles, by edit distance and without comparing all pairs.

A title is cut into some parts more than the mistakes allowed. Every mistake touches one part, so most
parts of the right film's title stand unchanged in the typed one, moved by no more places than there are
mistakes. Both sides are joined on all the unchanged parts together, and only titles that share them are
compared. Typed titles without mistakes are looked up first, then those with one mistake, and so on:
the more mistakes, the more ways to leave parts out, and the fewer titles still to be found.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbeat.functions import strip_space
from reelbeat.session import checkpoint_root

# Parts of a title that stay unchanged whatever the mistakes.
UNCHANGED = 3


def title_form(title: str | Column) -> Column:
    """The compared form of a title: without surrounding white space and in lower case."""
    return F.lower(strip_space(title))


def _layouts(mistakes: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """All ``(longer, ((part, shift), ...))``: how far each unchanged part can have moved in a typed title
    that is ``longer`` than the film's by so many characters."""
    steps = [s for s in product(range(-mistakes, mistakes + 1), repeat=mistakes) if sum(map(abs, s)) <= mistakes]
    found = set()
    for changed in combinations(range(mistakes + UNCHANGED), mistakes):
        kept = [i for i in range(mistakes + UNCHANGED) if i not in changed]
        for step in steps:
            found.add((sum(step), tuple((i, sum(s for c, s in zip(changed, step, strict=True) if c < i)) for i in kept)))
    return sorted(found)


def _with_key(titles: DataFrame, layouts: list[tuple[int, tuple[tuple[int, int], ...]]], mistakes: int) -> DataFrame:
    """``titles`` (``form``) once per layout, with a hash of the film title's length and of the unchanged parts."""
    choices = F.array(*[
        F.struct(F.lit(longer).alias("longer"), F.array(*[F.struct(F.lit(i).alias("part"), F.lit(s).alias("shift")) for i, s in kept]).alias("kept"))
        for longer, kept in layouts
    ])
    length = F.length("form") - F.col("layout.longer")

    def text(kept: Column) -> Column:
        start, end = (F.floor(length * (kept["part"] + i) / (mistakes + UNCHANGED)).cast("int") for i in (0, 1))
        return F.struct(kept["part"], F.substring("form", start + kept["shift"] + 1, end - start))

    laid = titles.select("form", F.explode(choices).alias("layout")).where(length >= 0)
    return laid.select("form", F.xxhash64(length, F.transform("layout.kept", text)).alias("key")).distinct()


def _at_distance(asked: DataFrame, films: DataFrame, mistakes: int) -> DataFrame:
    """``asked, form``: pairs of ``asked`` and ``films`` (each ``form``) that are at most ``mistakes`` apart."""
    if mistakes == 0:
        return asked.join(films, "form").select(F.col("form").alias("asked"), "form")
    layouts = _layouts(mistakes)
    still = [(longer, kept) for longer, kept in layouts if longer == 0 and all(s == 0 for _, s in kept)]
    typed = _with_key(asked, layouts, mistakes).withColumnRenamed("form", "asked")
    # The keys are many times larger than the titles that they come from: too large to broadcast.
    pairs = typed.join(_with_key(films, still, mistakes).hint("merge"), "key")
    return pairs.where(F.levenshtein("asked", "form", mistakes) >= 0).select("asked", "form").distinct()


def match_titles(typed: DataFrame, movies: DataFrame, max_distance: int = 2) -> DataFrame:
    """``typed_title, movieId, title, distance``: the films nearest to each text of ``typed`` (``title``).

    ``distance`` is the least number of inserted, deleted and replaced characters between both titles,
    letter case and surrounding white space aside. All films at the smallest distance are listed if it
    is at most ``max_distance``; other texts, and NULL, have no row. Repeated rows change nothing.
    """
    checkpoint_root(typed.sparkSession)
    asked = typed.where("title is not null").select(F.col("title").alias("typed_title"), title_form("title").alias("asked")).distinct()
    films = movies.where("title is not null").select("movieId", "title", title_form("title").alias("form")).distinct()
    # A fixed number of tasks: titles are small before their keys are made, and would end up in one task.
    tasks = int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forms = films.select("form").repartition(tasks, "form").distinct()
    left = asked.select(F.col("asked").alias("form")).repartition(tasks, "form").distinct()
    found = []
    for mistakes in range(max_distance + 1):
        near = _at_distance(left, forms, mistakes).checkpoint()
        found.append(near.withColumn("distance", F.lit(mistakes)))
        left = left.join(near.select(F.col("asked").alias("form")).hint("merge"), "form", "left_anti")
    near = reduce(DataFrame.unionByName, found)
    return near.join(asked, "asked").join(films, "form").select("typed_title", "movieId", "title", "distance")
