"""Finding benchmark questions in training text, also with their numbers, names or units changed.

Texts are canonicalised: a number, a name or a unit becomes a typed placeholder, other words are
lower-cased. Windows of the canonical words are hash-joined with those of the benchmark. A question
counts as found when the document holds enough of its windows in the question's order, and when
every value of the question was replaced by the same value wherever it occurs. Windows that are mostly
numbers and units would fit too much with other values, so they are looked for with their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelbeat.llm.common import WordTable, window_hashes, worker_table
from reelbeat.tables import load

WINDOW = 8
# Share of a question's windows that a document has to hold.
LEAST_SHARE = 0.5
# Questions with fewer words than this say too little to look for.
LEAST_WORDS = 4
# Bits of the filter that tells which windows can occur in the benchmark; its size is fixed.
FILTER_BITS = 24
# Documents whose words are handled as one array.
PART_ROWS = 400
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*(?:%|st|nd|rd|th|e[+-]?\d+)?$", re.I)
# Common units of length, area, mass, volume, time, speed, temperature, energy, data and money.
UNITS = frozenset(
    "mm cm m km inch inches foot feet ft yard yards mile miles metre metres meter meters centimetre centimetres "
    "centimeter centimeters kilometre kilometres kilometer kilometers acre acres hectare hectares mg g kg gram grams "
    "kilogram kilograms tonne tonnes ton tons ounce ounces oz pound pounds lb lbs ml l litre litres liter liters gallon "
    "gallons pint pints cup cups second seconds sec minute minutes min hour hours hr hrs day days week weeks month months "
    "year years mph kmh km/h m/s degree degrees celsius fahrenheit kelvin joule joules watt watts kw kwh volt volts amp "
    "amps newton newtons byte bytes kb mb gb tb cent cents dollar dollars euro euros usd eur gbp percent".split()
)
TRIM = "\"'()[]{}<>.,;:!?*_`|“”‘’«»…"
# What a word can stand for, and flags: a sentence ends after it; it is no word; it is one letter.
NAME, PLAIN, NUMERIC, UNIT, ENDS, EMPTY, LETTER = 1, 2, 4, 8, 16, 32, 64
LINE_END = "\u2029"


def describe(word: str) -> tuple[int, int]:
    """Hash and kind of one word."""
    if word.isalpha() and word.islower() and word not in UNITS:  # most words
        return xxh3_64_intdigest(word), PLAIN if len(word) > 1 else PLAIN | LETTER
    core = word.strip(TRIM)
    ends = ENDS if word.rstrip("\"')]}”’»")[-1:] in (".", "!", "?", ":", LINE_END) else 0
    if not core or core == LINE_END:
        return 0, EMPTY | ends
    low = core.lower()
    kind = NUMERIC if NUMBER.match(core) else PLAIN
    if low in UNITS:
        kind |= UNIT
    if len(core) == 1:
        kind |= LETTER
    if core[0].isupper() and not core.isupper():
        kind |= NAME
    return xxh3_64_intdigest(low), kind | ends


class Canonical:
    """The words of several texts in a row, with their placeholders.

    A number is a slot; so is a unit, where a single letter needs a number before it; so is a
    capitalised word that does not start a sentence or line.
    """

    def __init__(self, texts: list[str], table: WordTable):
        words = [t.replace("\n", f" {LINE_END} ").split() for t in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        ids = table.ids(chain.from_iterable(words))
        rows = table.rows()[ids] if len(ids) else np.zeros((0, 2), np.uint64)
        kinds, text = rows[:, 1].astype(np.uint8), np.repeat(np.arange(len(texts)), sizes)
        starts = np.ones(len(ids), bool)
        starts[1:] = ((kinds[:-1] & ENDS) > 0) | (text[1:] != text[:-1])
        real = (kinds & EMPTY) == 0
        self.text, self.values, kinds, starts = text[real], rows[real, 0], kinds[real], starts[real]
        self.first = np.searchsorted(self.text, np.arange(len(texts) + 1))
        number, unit, name = (kinds & NUMERIC) > 0, (kinds & UNIT) > 0, (kinds & NAME) > 0
        after_number = np.zeros(len(kinds), bool)
        after_number[1:] = number[:-1] & (self.text[1:] == self.text[:-1])
        unit &= after_number | ((kinds & LETTER) == 0)
        name &= ~starts & ~number & ~unit
        self.plain = np.where(number, np.uint64(NUMERIC), np.where(unit, np.uint64(UNIT), self.values))
        self.typed = np.where(name, np.uint64(NAME), self.plain)
        self.slots, self.names, self.amounts = np.cumsum(number | unit | name), np.cumsum(name), np.cumsum(number | unit)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes and starts of all windows of ``width`` words of one text, and which are verbatim.

        Windows that hold names occur in both forms, so text in other letter case is found too. Those
        that are mostly numbers and units occur with their actual values.
        """
        if len(self.values) < width:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
        slots, names, amounts = (np.concatenate((c[width - 1 : width], c[width:] - c[:-width])) for c in (self.slots, self.names, self.amounts))
        whole = self.text[width - 1 :] == self.text[: len(self.text) - width + 1]
        usable, also = np.flatnonzero(whole & (slots <= width // 2)), np.flatnonzero(whole & (names > 0))
        typed = window_hashes(self.typed, width)[usable]
        plain = window_hashes(self.plain, width)[also] if len(also) else np.zeros(0, np.uint64)
        filled = np.flatnonzero(whole & (amounts > width // 2))
        exact = window_hashes(self.values, width)[filled] if len(filled) else np.zeros(0, np.uint64)
        starts = np.concatenate((usable, also, filled))
        return np.concatenate((typed, plain, exact)), starts, np.arange(len(starts)) >= len(usable) + len(also)

    def table(self, numbers: np.ndarray, width: int, passes: np.ndarray | None = None) -> pd.DataFrame:
        """The windows, of those that pass the filter, as rows of ``WINDOW_SCHEMA``."""
        hashes, starts, exact = self.windows(width)
        if passes is not None:
            bit = hashes >> np.uint64(64 - FILTER_BITS)
            passed = (passes[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
            hashes, starts, exact = hashes[passed], starts[passed], exact[passed]
        text = self.text[starts]
        total, free = (np.bincount(self.text[np.unique(s)], minlength=len(numbers))[text] for s in (starts, starts[~exact]))
        held = pd.Series([self.values[s : s + width].view(np.int64) for s in starts], dtype=object)
        at = starts - self.first[text]
        return pd.DataFrame({"id": np.asarray(numbers)[text], "window": hashes.view(np.int64), "width": width, "at": at, "exact": exact, "total": total, "free": free, "values": held})


# ``total`` counts the places of a text's windows, ``free`` those of windows that fit other values too.
WINDOW_SCHEMA = "id long, window long, width int, at int, exact boolean, total int, free int, values array<long>"


def question_windows(questions: DataFrame) -> DataFrame:
    """All windows of the benchmark (``item_id, text``); a short question is one window."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = WordTable(describe, np.uint64)
        for batch in batches:
            for number, text in zip(batch["id"], batch["text"], strict=True):
                words = Canonical([text or ""], table)
                if len(words.values) >= LEAST_WORDS:
                    yield words.table(np.array([number]), min(WINDOW, len(words.values)))

    return questions.select(F.col("item_id").cast("long").alias("id"), "text").mapInPandas(run, WINDOW_SCHEMA)


def window_filter(questions: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for every window of the benchmark."""
    top = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    table = questions.select(top.alias("bit")).groupBy(F.shiftright("bit", 3).alias("at")).agg(F.collect_set(F.col("bit") % 8).alias("bits")).toPandas()
    passes = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for at, bits in zip(table["at"], table["bits"], strict=True):
        passes[at] = sum(1 << int(b) for b in bits)
    return passes


def document_windows(documents: DataFrame, passes: np.ndarray, widths: list[int]) -> DataFrame:
    """Windows of the whole texts that can occur in the benchmark; all others stay in their task."""
    shared = documents.sparkSession.sparkContext.broadcast(passes)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = worker_table("described words", lambda: WordTable(describe, np.uint64))
        for batch in batches:
            for at in range(0, len(batch), PART_ROWS):
                part = batch.iloc[at : at + PART_ROWS]
                table.trim()
                words = Canonical([t or "" for t in part["text"]], table)
                for width in widths:
                    yield words.table(part["id"].to_numpy(), width, shared.value)

    return documents.select(F.col("doc_id").cast("long").alias("id"), "text").mapInPandas(run, WINDOW_SCHEMA)


def match_questions(documents: DataFrame, questions: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id, item_id, share, replaced``: documents that hold a benchmark question.

    ``share`` is the part of the question's windows that was found, of all or of those that fit other
    values too, whichever is larger; ``replaced`` is the number of its values that the document states
    otherwise. Windows found at one distance from their place in the question belong together; where a
    value of the question would stand for two different ones, they are not the question and do not
    count. NULL and empty texts match nothing, and questions of fewer than four words are not looked
    for. Repeated rows of a document or question count once.
    """

    def part(found: str, of: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(found)))) / F.greatest(F.max(of), F.lit(1))

    asked = question_windows(questions)
    widths = [r["width"] for r in asked.select("width").distinct().collect()]
    if not widths:
        return documents.sparkSession.createDataFrame([], "doc_id long, item_id long, share double, replaced int")
    held = document_windows(documents, window_filter(asked), widths)
    q, d = asked.alias("q"), held.alias("d")
    return (
        d.join(q, (F.col("d.window") == F.col("q.window")) & (F.col("d.width") == F.col("q.width")))
        .groupBy(F.col("d.id").alias("doc_id"), F.col("q.id").alias("item_id"), (F.col("d.at") - F.col("q.at")).alias("distance"))
        .agg(
            F.max("q.total").alias("total"),
            F.max("q.free").alias("free"),
            F.collect_set("q.at").alias("found"),
            F.collect_set(F.when(~F.col("q.exact"), F.col("q.at"))).alias("found_free"),
            F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("q.values").alias("asked"), F.col("d.values").alias("told"))))).alias("pairs"),
        )
        .where(F.size("pairs") == F.size(F.array_distinct(F.col("pairs.asked"))))
        .groupBy("doc_id", "item_id")
        .agg(
            F.greatest(part("found", "total"), part("found_free", "free")).alias("share"),
            F.max(F.size(F.filter("pairs", lambda p: p["asked"] != p["told"]))).alias("replaced"),
        )
        .where(F.col("share") >= least_share)
    )


def find_contaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents that hold a question of the stored benchmark."""
    return match_questions(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
