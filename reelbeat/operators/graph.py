"""Connected components of large graphs with DataFrame joins, and the artist collaboration graph:
its communities and the influence of each artist.

Components are found by alternating two steps that rewire edges towards smaller nodes. The large
step links every larger neighbour of a node to the smallest node around it, the small step links
the node itself and its smaller neighbours there. Both keep the components, and the edges end up as
one star per component after a number of rounds that grows with the logarithm of its size, also for
long chains. Edges are checkpointed to the shared checkpoint folder every round, so lineage stays
short and a lost executor only repeats one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbeat.functions import artist_names
from reelbeat.operators.tracks import dedupe_tracks
from reelbeat.session import checkpoint_root, work_dir


def _rewire(links: DataFrame) -> DataFrame:
    """Edges ``node, low`` from the neighbours in ``links`` (``node, other``) to the smallest one around."""
    lowest = links.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return links.join(lowest, "node")


def _round(edges: DataFrame) -> DataFrame:
    """One large and one small step over edges ``node, other`` with ``node > other``."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    large = _rewire(both).where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
    small = _rewire(large)
    down = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
    return down.where(F.col("node") != F.col("other")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` where ``component`` is the smallest node of the node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src, dst`` (direction, loops and repeats do not
    matter). Nodes compare by their natural order (code-point order for strings).
    """
    checkpoint_root(nodes.sparkSession)
    ends = F.col("src") != F.col("dst")
    stars = edges.where(ends).select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other")).distinct().checkpoint()
    print_of = [F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))]
    before = stars.agg(*print_of).first()
    while before[0]:
        stars = _round(stars).checkpoint()
        after = stars.agg(*print_of).first()
        if after == before:
            break
        before = after
    return (
        nodes.select("node")
        .distinct()
        .join(stars, "node", "left")
        .select("node", F.coalesce("other", "node").alias("component"))
    )


def artist_collaboration_components(tracks: DataFrame) -> DataFrame:
    """Communities of artists credited together: ``artist, component, size``.

    Names are the quoted runs of ``artists``. Each track links its names as a star around its
    smallest name (enough for connectivity, and linear in the names of a track), and a solo
    artist is a component of one. ``component`` is the smallest name of the component.
    """
    credits = tracks.select(F.array_sort(F.array_distinct(artist_names("artists"))).alias("names")).where(
        F.size("names") > 0
    ).distinct()
    nodes = credits.select(F.explode("names").alias("node"))
    edges = credits.where(F.size("names") > 1).select(
        F.col("names")[0].alias("src"), F.explode(F.slice("names", F.lit(2), F.size("names"))).alias("dst")
    )
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("artist"), "component", "size")


def _shared_tracks(tracks: DataFrame) -> DataFrame:
    """``artist, partner, shared``: tracks that credit both names, for every ordered pair of names.

    Tracks with the same names are counted before their names are paired.
    """
    credits = dedupe_tracks(tracks).select(F.array_sort(F.array_distinct(artist_names("artists"))).alias("names"))
    groups = credits.where(F.size("names") > 1).groupBy("names").agg(F.count(F.lit(1)).alias("n"))
    return (
        groups.select("names", "n", F.explode("names").alias("artist"))
        .select("artist", F.explode("names").alias("partner"), "n")
        .where("artist != partner")
        .groupBy("artist", "partner")
        .agg(F.sum("n").alias("shared"))
    )


def _received(links: DataFrame, state: DataFrame) -> DataFrame:
    """``artist, received``: what each partner passes on of the influence they have ``now``.

    The join is merged: broadcast in each of some 40 steps, the artists would all pass through Spark's driver.
    """
    givers = state.select(F.col("artist").alias("partner"), "now").hint("merge")
    return links.join(givers, "partner").select("artist", (F.col("share") * F.col("now")).alias("received"))


def artist_influence(tracks: DataFrame, passed_on: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """Standing of each artist in the collaboration network: ``artist, influence, partners``.

    Every artist passes the share ``passed_on`` of their influence to their partners, by the number of
    shared tracks; the rest is spread evenly. Influences add up to 1. Artists who only work alone have
    no row.

    Collaboration works both ways, so each step can be aimed past its plain result by a known factor
    (Chebyshev's method): some 40 steps reach the tolerance where plain repetition takes about 130.
    Each step's result is written to the shared folder, so a lost executor only repeats one step.
    """
    spark, root = tracks.sparkSession, work_dir(tracks.sparkSession, "artist_influence")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    shared = kept(_shared_tracks(tracks), "shared")
    artists = kept(shared.groupBy("artist").agg(F.sum("shared").alias("all"), F.count(F.lit(1)).alias("partners")), "artists")
    total = artists.count()
    if total == 0:
        return artists.select("artist", F.lit(0.0).alias("influence"), "partners")
    givers = artists.select(F.col("artist").alias("partner"), "all")
    links = kept(shared.join(givers, "partner").select("artist", "partner", (passed_on * F.col("shared") / F.col("all")).alias("share")), "links")

    state = artists.select("artist", F.lit(1.0 / total).alias("now"), F.lit(0.0).alias("before"))
    shrink = passed_on / (1 + math.sqrt(1 - passed_on**2))
    aim = 1.0
    for step in range(math.ceil(math.log(tolerance / 2) / math.log(shrink))):
        if step:
            aim = 1 / (1 - passed_on**2 * aim / (2 if step == 1 else 4))
        given = _received(links, state)
        both = state.unionByName(given, allowMissingColumns=True).groupBy("artist").agg(
            F.coalesce(F.sum("received"), F.lit(0.0)).alias("received"), F.max("now").alias("now"), F.max("before").alias("before")
        )
        plain = F.col("received") + (1 - passed_on) / total
        state = kept(both.select("artist", (aim * (plain - F.col("before")) + F.col("before")).alias("next"), "now").toDF("artist", "now", "before"), f"step{step}")
    return state.join(artists, "artist").select("artist", F.col("now").alias("influence"), "partners")
