"""Toxic passages as maximum-scoring segments of a text.

Each word has a score: how much more often it occurs in toxic documents, as a log-odds ratio under
a Dirichlet prior that keeps rare words near zero. Words outside the vocabulary fall back to their
longest known beginning, and all others score slightly below zero. One linear scan then finds every
maximal segment whose total score is positive, and extreme-value statistics tell how often a clean
text of the same length would hold segments that good by chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbeat.llm.common import (
    WordTable,
    f1_cut,
    id_fold,
    labelled_sample,
    map_texts,
    squash,
    stored,
    window_hashes,
    word_hashes,
)
from reelbeat.tables import load

# Score of a document that lies exactly on the learned cut.
REJECT_SCORE = 0.3
WORD = re.compile(r"\w+")
# Lengths of the word beginnings that stand in for unknown words, longest first.
STEMS = (7, 6, 5, 4)
# Documents scored together where all columns are kept; bounds the memory of a task.
PART_ROWS = 500
# Score of a word that tells nothing; it has to be negative for segments to end.
DRIFT = -0.25


def terms(text: str) -> set[str]:
    """The distinct words of a text and their beginnings (marked by a final ``*``)."""
    words = set(WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)``, end exclusive, in linear time.

    Candidates are kept on a stack with the running total before and after them. A new candidate
    joins back to the nearest earlier one that began lower, unless that one already ended higher.
    """
    totals = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[list[float]] = []  # start, end, total before, total after, stack index that began lower
    for at in np.flatnonzero(np.asarray(scores) > 0):
        start, end, before, after = int(at), int(at) + 1, float(totals[at]), float(totals[at + 1])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append([start, end, before, after, j])
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
    return [(int(s), int(e), a - b) for s, e, b, a, _ in found]


@dataclass
class ToxicityModel:
    """Term scores, the extreme-value parameters of clean text, and the cut on evidence."""

    scores: dict[str, float]
    rate: float = 1.0  # decay of the chance of a segment per unit of score
    density: float = 0.01  # chance segments per word
    cut: float = 1.0
    scale: float = 1.0

    def word_score(self, word: str) -> float:
        if word in self.scores:
            return self.scores[word]
        for n in STEMS:
            if len(word) >= n and word[:n] + "*" in self.scores:
                return self.scores[word[:n] + "*"]
        return DRIFT

    def passages(self, words: int, found: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
        """Segments with the number of equally good ones expected by chance in so long a text."""
        return [(s, e, self.density * words * math.exp(-min(self.rate * v, 600))) for s, e, v in found]

    def evidence(self, words: int, found: list[tuple[int, int, float]]) -> float:
        """How surprising the best r segments are together, for the most surprising r (nats)."""
        expected = sorted(x for *_, x in self.passages(words, found))
        return max([0.0, *(e - r * math.log(max(e, 1e-300)) + math.lgamma(r + 1) for r, e in enumerate(expected, 1) if e < r)])

    def scan(self, texts: list[str], table: WordTable) -> list[tuple[int, list[tuple[int, int, float]]]]:
        """Word count and segments of each text."""
        table.trim()
        ids = [table.ids(WORD.findall(t.lower())) for t in texts]
        scores = table.rows()
        return [(len(i), segments(scores[i]) if len(i) else []) for i in ids]

    def score(self, texts: list[str], table: WordTable) -> np.ndarray:
        return squash([self.evidence(*x) for x in self.scan(texts, table)], self.cut, self.scale, REJECT_SCORE)


def log_odds(counts: pd.DataFrame, toxic_total: float, clean_total: float, prior: float = 20.0) -> pd.DataFrame:
    """Log-odds ratio of each term between the classes, and how sure the term's surplus is.

    ``counts`` has ``term, toxic, clean`` (documents that hold the term). The prior spreads
    ``prior`` documents over both classes in the term's overall proportion. ``surplus`` is the
    number of standard deviations by which toxic documents hold the term more often than by chance.
    """
    held = counts["toxic"] + counts["clean"]
    both, share = held / max(1.0, toxic_total + clean_total), toxic_total / max(1.0, toxic_total + clean_total)
    t, c = counts["toxic"] + prior * both + 0.01, counts["clean"] + prior * both + 0.01
    odds = np.log(t / np.maximum(toxic_total + prior - t, 0.5)) - np.log(c / np.maximum(clean_total + prior - c, 0.5))
    return counts.assign(odds=odds, surplus=(counts["toxic"] - share * held) / np.sqrt(held * share * (1 - share) + 1e-9))


def calibrate(model: ToxicityModel, scanned: list[tuple[int, list[tuple[int, int, float]]]], labels: np.ndarray, counts: pd.DataFrame) -> None:
    """Set the extreme-value parameters from clean texts, and the cut from both classes."""
    clean = [x for x, label in zip(scanned, labels, strict=True) if label == 0]
    words = max(1, sum(n for n, _ in clean))
    kept = counts[counts["term"].isin(model.scores.keys())]
    chance, value = (kept["clean"].to_numpy() + 0.05) / words, kept["term"].map(model.scores).to_numpy()
    low, high = 1e-3, 20.0
    for _ in range(60):  # the rate at which exponentiated scores average one
        rate = (low + high) / 2
        mean = (chance * np.exp(np.minimum(rate * value, 600))).sum() + (1 - min(0.99, chance.sum())) * math.exp(rate * DRIFT)
        low, high = (rate, high) if mean < 1 else (low, rate)
    model.rate = low
    best = [(n, max((v for *_, v in found), default=0.0)) for n, found in clean if n]
    model.density = len(best) / max(1e-9, sum(n * math.exp(-min(600, model.rate * v)) for n, v in best)) if best else 0.01
    raw = np.array([model.evidence(*x) for x in scanned])
    # A text without any evidence is never toxic, also where too few labels taught no words.
    model.cut = max(1.0, f1_cut(raw, labels)) if len(labels) and 0 < labels.mean() < 1 else 1e9
    model.scale = max(1.0, model.cut / 3)


def first_of_copies(sample: DataFrame) -> DataFrame:
    """One document per label and smallest hash of its word triples, which most near copies share.

    Without this, the words of one much-copied toxic text would all look toxic.
    """

    @F.pandas_udf("long")
    def smallest(texts: pd.Series) -> pd.Series:
        hashes = [window_hashes(word_hashes(t or ""), 3) for t in texts]
        return pd.Series([int(h.min() >> np.uint64(1)) if len(h) else 0 for h in hashes])

    return sample.withColumn("sketch", smallest("text")).dropDuplicates(["label", "sketch"]).drop("sketch")


def term_counts(sample: DataFrame) -> DataFrame:
    """``term, toxic, clean``: labelled documents that hold each term, counted before the shuffle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch["text"], batch["label"], strict=True):
                seen[label].update(terms(text or ""))
            yield pd.DataFrame({"term": list(seen[0]), "toxic": 0, "clean": list(seen[0].values())})
            yield pd.DataFrame({"term": list(seen[1]), "toxic": list(seen[1].values()), "clean": 0})

    return (
        sample.select("text", "label")
        .mapInPandas(count, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def vocabulary(counts: pd.DataFrame, toxic_total: int, clean_total: int, least_surplus: float = 5.0) -> dict[str, float]:
    """Scores of the terms that clearly belong to toxic documents."""
    rated = log_odds(counts, toxic_total, clean_total)
    kept = rated[(rated["surplus"] >= least_surplus) & (rated["odds"] > 3)]
    return dict(zip(kept["term"], kept["odds"].clip(upper=8.0), strict=True))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 8_000, most_terms: int = 50_000) -> ToxicityModel:
    """Learn from at most ``per_class`` documents of each label (``labels``: ``doc_id, toxic``).

    At most ``most_terms`` terms come to the driver: those most over-represented in toxic documents.
    """
    sample = stored(labelled_sample(documents, labels, "toxic", per_class), "toxicity_sample")
    distinct = first_of_copies(sample)
    sizes = {r["label"]: r["n"] for r in distinct.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    share = toxic / max(1, toxic + clean)
    surplus = (F.col("toxic") - share * (F.col("toxic") + F.col("clean"))) / F.sqrt(F.col("toxic") + F.col("clean"))
    counts = term_counts(distinct).where("toxic >= 3").orderBy(surplus.desc(), "term").limit(most_terms).toPandas()
    model = ToxicityModel(vocabulary(counts, toxic, clean))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scan(texts: list[str]) -> dict[str, object]:
        found = shared.value.scan(texts, WordTable(shared.value.word_score))
        return {"words": [n for n, _ in found], "values": [[v for *_, v in s] for _, s in found]}

    rows = map_texts(sample, "doc_id long, label int, words long, values array<double>", scan, ["doc_id", "label"]).toPandas()
    scanned = [(int(n), [(0, 0, v) for v in values]) for n, values in zip(rows["words"], rows["values"], strict=True)]
    calibrate(model, scanned, rows["label"].to_numpy(), counts)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages`` of every document from its whole text.

    ``passages`` lists the word ranges (end exclusive) of segments expected less than once in a
    hundred clean texts of the same length. NULL and empty texts have none and score lowest.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    tables: list[WordTable] = []

    def score(texts: list[str]) -> dict[str, object]:
        model = shared.value
        if not tables:
            tables.append(WordTable(model.word_score))
        scanned = model.scan(texts, tables[0])
        toxic = [[{"start": s, "end": e} for s, e, chance in model.passages(*x) if chance < 0.01] for x in scanned]
        return {"score": squash([model.evidence(*x) for x in scanned], model.cut, model.scale, REJECT_SCORE), "passages": toxic}

    schema = "doc_id long, score double, passages array<struct<start: int, end: int>>"
    return map_texts(documents, schema, score, ["doc_id"])


def keep_clean(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``documents``, all columns as they are, whose text the model does not reject."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    tables: list[WordTable] = []

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        if not tables:
            tables.append(WordTable(shared.value.word_score))
        parts = [texts.iloc[at : at + PART_ROWS] for at in range(0, len(texts), PART_ROWS)]
        return pd.Series(np.concatenate([shared.value.score([t or "" for t in part], tables[0]) for part in parts] or [[]]), dtype=float)

    return documents.where(toxicity("text") < REJECT_SCORE)


def flag_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from three of four folds of the labelled ones."""
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = fit_toxicity(documents, labels.where(id_fold("doc_id", 4) != 2))
    return score_toxicity(documents, model).select(
        "doc_id",
        (id_fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"),
        "passages",
    )
