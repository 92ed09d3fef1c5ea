"""Document quality by Bradley-Terry ranking.

Every pair of a preferred and a rejected document says that the first should score higher. The
model is linear in the features of a text, so the chance that document *a* beats *b* is the
logistic function of ``weights . (features(a) - features(b))``, and the weights are learned from
feature differences alone. Ranking scores have no natural zero: documents are accepted above a
quantile of the scores of the training rows, chosen where it separates the labels best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbeat.llm.common import f1_cut, id_fold, labelled_sample, map_texts, squash
from reelbeat.tables import load

# Score of a document that lies exactly on the acceptance quantile.
ACCEPT_SCORE = 0.3


def _byte_classes() -> np.ndarray:
    """Class of each byte: letters by case, digits, white space, and punctuation by use."""
    kind = np.full(256, 11, np.uint8)  # the rest of ASCII
    kind[128:] = 1  # bytes of letters outside ASCII
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".", ",;:", "!?", "'\"()-"]
    for number, group in zip([0, 2, 3, 4, 5, 6, 7, 8, 9], groups, strict=True):
        kind[[ord(c) for c in group]] = number
    kind[[ord(c) for c in "|<>{}[]=/\\_"]] = 10
    return kind


BYTE_CLASS = _byte_classes()
CLASSES = 12


def text_features(text: str) -> np.ndarray:
    """Numbers that describe how a whole text is written.

    Square-rooted shares of neighbouring character classes show shouting, symbol noise and
    tables; the distinct share of words and lines shows repetition. An empty text is all zeros.
    """
    raw = text.encode("utf-8", "replace")
    out = np.zeros(CLASSES * CLASSES + 5)
    if not raw:
        return out
    kinds = BYTE_CLASS[np.frombuffer(raw, np.uint8)]
    pairs = np.bincount(kinds[:-1] * np.uint8(CLASSES) + kinds[1:], minlength=CLASSES * CLASSES)
    out[: CLASSES * CLASSES] = np.sqrt(pairs / max(1, len(kinds) - 1))
    words, lines = raw.split(), raw.split(b"\n")
    distinct = len(set(words))
    out[-5:] = (
        np.log1p(len(words)) / 10,
        distinct / max(1, len(words)),
        np.log1p(distinct) / max(1.0, np.log1p(len(words))),
        len(set(lines)) / len(lines),
        min(len(raw) / max(1, len(words)), 40) / 40,
    )
    return out


@dataclass
class QualityModel:
    """Weights on standardised features, the raw acceptance cut and the spread around it."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    scale: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -8, 8) @ self.weights

    def score(self, texts: list[str]) -> np.ndarray:
        features = np.array([text_features(t) for t in texts]).reshape(len(texts), -1)
        return squash(self.raw(features), self.cut, self.scale, ACCEPT_SCORE)


def fit_ranking(features: np.ndarray, labels: np.ndarray, pairs: int = 60_000, ridge: float = 3e-4) -> QualityModel:
    """Fit Bradley-Terry weights to preference pairs drawn from labelled feature rows.

    Each pair holds one row of label 1 and one of label 0; Newton steps minimise the logistic
    loss of their feature differences. With one class only there is nothing to rank: every text is
    rejected if all rows were, and accepted otherwise.
    """
    features, labels = np.asarray(features, float), np.asarray(labels, int)
    width = features.shape[1] if features.size else len(text_features(""))
    if len(labels) == 0 or labels.min() == labels.max():
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 1.0 if len(labels) and labels.max() == 0 else -1.0, 1.0)
    mean, spread = features.mean(0), features.std(0) + 1e-3
    x = np.clip((features - mean) / spread, -8, 8)
    draw = np.random.default_rng(7)
    difference = x[draw.choice(np.flatnonzero(labels == 1), pairs)] - x[draw.choice(np.flatnonzero(labels == 0), pairs)]
    weights = np.zeros(width)
    for _ in range(12):
        chance = 1 / (1 + np.exp(np.clip(difference @ weights, -40, 40)))  # of the wrong order
        gradient = difference.T @ chance / pairs - ridge * weights
        curve = (difference * (chance * (1 - chance))[:, None]).T @ difference / pairs
        step = np.linalg.solve(curve + ridge * np.eye(width), gradient)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    raw = x @ weights
    # The quantile of the training scores that separates the labels best, judged on the rarer one.
    cut = -f1_cut(-raw, 1 - labels) if labels.mean() > 0.5 else f1_cut(raw, labels)
    return QualityModel(mean, spread, weights, cut, float(np.subtract(*np.percentile(raw, [75, 25]))) / 2 + 1e-6)


def fit_quality(documents: DataFrame, labels: DataFrame, per_class: int = 8_000) -> QualityModel:
    """Learn from at most ``per_class`` documents of each label (``labels``: ``doc_id, quality``)."""
    sample = labelled_sample(documents, labels, "quality", per_class)

    def featurise(texts: list[str]) -> dict[str, object]:
        return {"features": [text_features(t).astype(np.float32) for t in texts]}

    rows = map_texts(sample, "doc_id long, label int, features array<float>", featurise, ["doc_id", "label"]).toPandas()
    rows = rows.sort_values("doc_id")
    return fit_ranking(np.array(rows["features"].tolist()), rows["label"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every document from its whole text; NULL and empty texts score as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(documents, "doc_id long, score double", lambda texts: {"score": shared.value.score(texts)}, ["doc_id"])


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from four of five folds of the labelled ones."""
    documents, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = fit_quality(documents, labels.where(id_fold("doc_id", 5) != 0))
    return score_quality(documents, model).select(
        "doc_id",
        (id_fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"),
    )
