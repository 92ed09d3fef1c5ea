"""Helpers shared by the corpus operators: word ids, bounded training samples, score calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelbeat.session import work_dir

# Rows of one Arrow batch handed to Python; small, because single texts can be very long.
BATCH_ROWS = 2000


class WordTable(dict):
    """Word -> row number, where each new word is described once by ``describe(word)``.

    Text repeats its words, so per-word work (hashing, scoring, parsing) is done once and the
    per-occurrence work is an array lookup. The table is emptied between batches once it holds
    ``limit`` words, which bounds memory on any corpus.
    """

    def __init__(self, describe: Callable[[object], object], dtype: type = np.float64, limit: int = 400_000):
        super().__init__()
        self.describe, self.dtype, self.limit = describe, dtype, limit
        self._new: list[object] = []
        self._rows: np.ndarray | None = None
        self._size = 0

    def __missing__(self, word):
        row = self._size + len(self._new)
        self._new.append(self.describe(word))
        self[word] = row
        return row

    def ids(self, words: Iterable) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.int64)

    def rows(self) -> np.ndarray:
        """One array row per word seen so far."""
        if self._new:
            new = np.array(self._new, self.dtype)
            need = self._size + len(new)
            if self._rows is None:
                self._rows = np.empty((max(1024, need), *new.shape[1:]), dtype=new.dtype)
            elif need > len(self._rows):
                grown = np.empty((2 * need, *new.shape[1:]), dtype=new.dtype)
                grown[: self._size] = self._rows[: self._size]
                self._rows = grown
            self._rows[self._size : need] = new
            self._size, self._new = need, []
        return self._rows

    def trim(self) -> None:
        """Start afresh when the table has reached its limit."""
        if len(self) > self.limit:
            self.clear()
            self._new, self._rows, self._size = [], None, 0


_kept: dict[str, object] = {}


def worker_table(key: str, make: Callable[[], object]) -> object:
    """What ``make()`` gives, kept by the worker process for its later tasks with the same ``key``.

    Functions sent to workers bring fresh copies of the variables they name, so such a table has to
    live here, in an imported module. Only the latest one is kept, which bounds memory.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that their order tells nothing about their origin."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space, with A-Z lower-cased."""
    return np.fromiter(map(xxh3_64_intdigest, text.encode("utf-8", "replace").lower().split()), dtype=np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` neighbours; a shorter, non-empty sequence is one run."""
    width = min(width, len(hashes)) or 1
    count = len(hashes) - width + 1 if len(hashes) else 0
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return mix(out)


def id_fold(doc_id: str, folds: int):
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``per_class`` labelled documents of each class.

    ``labels`` holds ``doc_id`` and the 0/1 column ``label``. The sample is the rows with the
    smallest hash of their id, so reruns agree. Only ids and labels are sorted; the bounded id
    list is then broadcast to the scan of ``documents``, so texts are never shuffled.
    """
    picked = None
    for value in (0, 1):
        one = (
            labels.where(F.col(label) == value)
            .select("doc_id", F.lit(value).alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(per_class)
        )
        picked = one if picked is None else picked.unionByName(one)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def f1_cut(values: np.ndarray, labels: np.ndarray) -> float:
    """The cut whose upper side matches label 1 best by F1; halfway between the values beside it.

    Without both classes there is nothing to separate, and the cut is the median value.
    """
    values, labels = np.asarray(values, float), np.asarray(labels, int)
    if len(values) == 0:
        return 0.0
    if labels.min() == labels.max():
        return float(np.median(values))
    order = np.argsort(-values, kind="stable")
    v, hit = values[order], np.cumsum(labels[order])
    f1 = 2 * hit / (np.arange(1, len(v) + 1) + labels.sum())
    last = np.append(v[1:] != v[:-1], True)  # equal values stay on one side
    best = int(np.argmax(np.where(last, f1, -1)))
    below = v[best + 1] if best + 1 < len(v) else v[best] - 1.0
    return float((v[best] + below) / 2)


def squash(values: np.ndarray, cut: float, scale: float, at_cut: float) -> np.ndarray:
    """Map raw values to 0..1 so that ``cut`` becomes ``at_cut`` and larger values score higher."""
    z = (np.asarray(values, float) - cut) / max(scale, 1e-9) + np.log(at_cut / (1 - at_cut))
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def map_texts(
    df: DataFrame, schema: str, score: Callable[[list[str]], dict[str, object]], keep: list[str]
) -> DataFrame:
    """Apply ``score`` to batches of texts (NULL read as empty); ``keep`` columns pass through."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.iloc[at : at + BATCH_ROWS]
                texts = [t if isinstance(t, str) else "" for t in part["text"]]
                yield pd.DataFrame({**{c: part[c].to_numpy() for c in keep}, **score(texts)})

    return df.select(*dict.fromkeys([*keep, "text"])).mapInPandas(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage, survives lost executors, and lets the planner see the true size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
