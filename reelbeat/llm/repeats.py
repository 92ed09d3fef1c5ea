"""Removing passages that also stand elsewhere: every string of 400 bytes that a corpus holds twice.

Equal strings have to meet in one task although they can start anywhere. So each 400-byte window of
a text is filed under its *anchor*, the 100-byte run inside it with the smallest hash; equal windows
have equal anchors. Neighbouring windows mostly share theirs and travel together, as one section of
text. Sections are then settled by the cheapest exact means:

* an anchor met once: none of its windows repeats
* equal sections: all their windows repeat
* different sections under one anchor: texts of whole anchors are put together into shards, a suffix
  array sorts each shard, and windows whose common prefix with a neighbour is long enough repeat
* an anchor with too many different sections for one shard: its windows are compared by fingerprints
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelbeat.llm.common import mix, stored
from reelbeat.llm.suffixes import common_prefixes, suffix_array
from reelbeat.tables import load

WINDOW = 400
ANCHOR = 100
# Bytes looked at together, bytes sorted together, and different sections of an anchor sorted together.
PART_BYTES = 1 << 20
SHARD_BYTES = 1 << 20
CROWD = 1000
SECTION = "doc_id long, start long, windows int, anchor long, content long"
PLACES = "doc_id long, start long, windows long"


def run_hashes(data: np.ndarray, width: int, seed: int) -> np.ndarray:
    """64-bit hashes of all runs of ``width`` bytes, from differences of one running sum."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    base = 0x9E3779B97F4A7C15 + 8 * seed
    letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1))
    power, inverse = np.full(len(data), base, np.uint64), np.full(len(data), pow(base, -1, 1 << 64), np.uint64)
    power[0] = inverse[0] = 1
    sums = np.cumsum(letters[data] * np.multiply.accumulate(power))
    runs = sums[width - 1 :].copy()
    runs[1:] -= sums[:-width]
    return mix(runs * np.multiply.accumulate(inverse)[: len(runs)])


def anchors(data: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchor of each window of ``data`` starts, and the hash of the run at each place.

    Of equal hashes the leftmost counts, so that the choice depends on the bytes of a window alone.
    """
    hashes = run_hashes(data, anchor, 1)
    span, bits = window - anchor + 1, np.uint64((1 << 22) - 1)
    ranked = (hashes & ~bits) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.append(ranked, np.full(-len(ranked) % span, ~np.uint64(0))).reshape(-1, span)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(hashes) - span + 1
    return (np.minimum(behind[:count], ahead[span - 1 : span - 1 + count]) & bits).astype(np.int64), hashes


def _parts(numbers: np.ndarray, texts: list[bytes], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts put together up to ``PART_BYTES``: bytes, and the text number and offset of each window start.

    Starts whose window would leave its text have number -1. Longer texts are cut so that every
    window is in exactly one part.
    """
    pieces: list[tuple[int, int, bytes]] = []
    held = 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(p) for *_, p in pieces])
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        whole = inside + window <= np.repeat(sizes, sizes)
        owner = np.where(whole, np.repeat([n for n, *_ in pieces], sizes), -1)
        return np.frombuffer(b"".join(p for *_, p in pieces), np.uint8), owner, inside + np.repeat([s for _, s, _ in pieces], sizes)

    for number, text in zip(numbers, texts, strict=True):
        for start in range(0, len(text) - window + 1, PART_BYTES):
            pieces.append((number, start, text[start : start + PART_BYTES + window - 1]))
            held += len(pieces[-1][2])
            if held >= PART_BYTES:
                yield joined()
                pieces, held = [], 0
    if pieces:
        yield joined()


def utf8(text: object) -> bytes:
    """``text`` in UTF-8; what is no text is empty."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def sections(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, start, windows, anchor, content`` of all runs of windows with one anchor.

    ``start`` is the offset of the first window; ``anchor`` and ``content`` are hashes of the anchor
    and of all bytes of the section.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(np.int64)
            for data, owner, offset in _parts(np.arange(len(ids)), [utf8(t) for t in batch["text"]], window):
                at, hashes = anchors(data, window, anchor)
                owner, offset = owner[: len(at)], offset[: len(at)]
                first = np.append(True, (at[1:] != at[:-1]) | (owner[1:] != owner[:-1]))
                edges = np.append(np.flatnonzero(first), len(at))
                begin, end = edges[:-1], edges[1:]
                begin, end = begin[owner[begin] >= 0], end[owner[begin] >= 0]
                raw = data.tobytes()
                yield pd.DataFrame(
                    {
                        "doc_id": ids[owner[begin]],
                        "start": offset[begin],
                        "windows": (end - begin).astype(np.int32),
                        "anchor": hashes[at[begin]].view(np.int64),
                        "content": np.array([xxh3_64_intdigest(raw[b : e + window - 1]) for b, e in zip(begin.tolist(), end.tolist(), strict=True)], np.uint64).view(np.int64),
                    }
                )

    return documents.select("doc_id", "text").mapInPandas(run, SECTION)


def repeated_windows(texts: list[bytes], window: int) -> list[np.ndarray]:
    """For each text, which of its windows also starts elsewhere in ``texts``; found with a suffix array."""
    sizes = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\0".join(texts) + b"\0\0", np.uint8).astype(np.uint16) + np.uint16(2)
    ends = np.cumsum(sizes)
    data[ends - 1] = 1  # below every byte
    data[-1] = 0
    before, shared = common_prefixes(data, suffix_array(data))
    inside = np.append(np.repeat(ends, sizes) - 1 - np.arange(ends[-1]) >= window, False)
    later = np.flatnonzero(inside & (shared >= window))
    repeated = np.zeros(len(data), bool)
    repeated[later] = repeated[before[later]] = True
    return [repeated[e - n : e - window] for e, n in zip(ends, sizes, strict=True)]


def _sorted_shards(texts: DataFrame, window: int) -> DataFrame:
    """The places of repeated windows among ``texts`` (``anchor, doc_id, start, text``), anchor by anchor."""

    def settle(rows: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        found = []
        for (doc_id, start, _), repeats in zip(rows, repeated_windows([t for *_, t in rows], window), strict=True):
            edges = np.flatnonzero(np.diff(np.concatenate(([0], repeats, [0])))).reshape(-1, 2)
            found += [(doc_id, start + a, b - a) for a, b in edges.tolist()]
        return pd.DataFrame(found, columns=["doc_id", "start", "windows"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple[int, int, bytes]] = []
        held, latest = 0, None
        for batch in batches:
            for anchor, doc_id, start, text in zip(batch["anchor"], batch["doc_id"], batch["start"], batch["text"], strict=True):
                if held >= SHARD_BYTES and anchor != latest:
                    yield settle(rows)
                    rows, held = [], 0
                rows.append((doc_id, start, text))
                held, latest = held + len(text), anchor
        if rows:
            yield settle(rows)

    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(run, PLACES)


def _fingerprinted(texts: DataFrame, window: int) -> DataFrame:
    """The places of repeated windows among ``texts``, by two hashes of each: its anchor's and its own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own = run_hashes(np.frombuffer(row.text, np.uint8), window, 2).view(np.int64)
                yield pd.DataFrame({"anchor": row.anchor, "own": own, "doc_id": row.doc_id, "start": row.start + np.arange(len(own))})

    windows = texts.select("anchor", "doc_id", "start", "text").mapInPandas(run, "anchor long, own long, doc_id long, start long")
    twice = windows.groupBy("anchor", "own").agg(F.count(F.lit(1)).alias("met")).where("met > 1").drop("met")
    return windows.join(twice, ["anchor", "own"]).select("doc_id", "start", F.lit(1).cast("long").alias("windows"))


def repeated_places(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, start, windows``: runs of starts whose ``window`` bytes also start elsewhere.

    Runs can lie side by side but do not overlap. ``documents`` needs whole-number ``doc_id`` and
    ``text``; rows with the same ``doc_id`` must have the same text.
    """
    found = stored(sections(documents, window, anchor), "sections")
    contents = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("met"), (F.min("content") != F.max("content")).alias("varied"))
    # Stored first: Spark splits the rows of a very frequent anchor only if both sides come straight from a shuffle.
    contents = stored(contents.where("met > 1").drop("met"), "shared_anchors")
    met = stored(found.join(contents, "anchor"), "shared_sections")
    kinds = met.where("varied").groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "start", "windows")).alias("at")
    )
    kinds = stored(kinds, "section_kinds")
    copies = met.where("varied").join(kinds.where("times > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    same = met.where("not varied").unionByName(copies).select("doc_id", "start", F.col("windows").cast("long").alias("windows"))
    crowds = kinds.groupBy("anchor").agg((F.count(F.lit(1)) > CROWD).alias("crowded"))
    wanted = kinds.join(crowds, "anchor").select("anchor", "crowded", "at.*").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "crowded", "start", "windows")).alias("wanted"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["wanted"], strict=True):
                raw = utf8(text)
                rows = [(p["anchor"], p["crowded"], doc_id, p["start"], raw[p["start"] : p["start"] + p["windows"] + window - 1]) for p in places]
                yield pd.DataFrame(rows, columns=["anchor", "crowded", "doc_id", "start", "text"])

    one_each = documents.select("doc_id", "text").join(wanted, "doc_id")
    texts = stored(one_each.mapInPandas(cut, "anchor long, crowded boolean, doc_id long, start long, text binary").distinct(), "section_texts")
    sorted_places = _sorted_shards(texts.where("not crowded"), window)
    return same.unionByName(sorted_places).unionByName(_fingerprinted(texts.where("crowded"), window))


def remove_repeats(documents: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` of every row of ``documents``.

    Bytes of the UTF-8 text covered by a ``window``-byte string that also starts elsewhere, in the
    same text or another, are removed; ``kept`` holds the others. ``n_spans`` counts the unbroken
    runs removed. NULL texts are read as empty. Of repeated rows each counts as elsewhere to the others.
    """
    places = repeated_places(documents, window, anchor)
    per_text = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("places"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"], strict=True):
                raw, spans = utf8(text), []
                for start, windows in sorted((p["start"], p["windows"]) for p in (places if places is not None else ())):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], start + windows + window - 1)
                    else:
                        spans.append([start, start + windows + window - 1])
                edges = [0, *(e for span in spans for e in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((doc_id, len(raw), len(raw) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return documents.select("doc_id", "text").join(per_text, "doc_id", "left").mapInPandas(run, schema)


def strip_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all stored documents, as sizes and checksums."""
    return remove_repeats(load(spark, data_dir, "documents")).drop("kept")
