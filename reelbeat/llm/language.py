"""Language of a text by its words, with shorter and shorter character runs for unknown ones.

A word seen in training scores each language by its log frequency there. An unseen word is scored
by its character runs of four letters; runs that no language knows are dropped, and when none is
left the next shorter length is tried. Scores add up over the text.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelbeat.llm.common import WordTable, id_fold, map_texts
from reelbeat.tables import load

# Number signs that count as word characters, such as fractions and Roman numerals.
NUMBER_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isdecimal() and not c.isalpha())
# Runs of letters of any alphabet.
WORD = re.compile(rf"[^\W\d_{re.escape(NUMBER_SIGNS)}]+")
# The same and number signs, which are rare: many times faster, as no character is looked up among the signs.
WORD_OR_SIGN = re.compile(r"[^\W\d_]+")
RUNS = (4, 3, 2, 1)
UNKNOWN = "und"


def words_of(text: str) -> list[str]:
    """The runs of letters of a text, in lower case."""
    text = text.lower()
    found = WORD_OR_SIGN.findall(text)
    return found if "".join(found).isalpha() else WORD.findall(text)


def runs(word: str, length: int) -> list[str]:
    """The character runs of a word with a space at either end; ``length`` 1 has letters only."""
    padded = f" {word} " if length > 1 else word
    return [padded[i : i + length] for i in range(len(padded) - length + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language (in the order of ``languages``) of words and character runs."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    runs: dict[str, tuple[float, ...]]

    def word_scores(self, word: str) -> tuple[float, ...]:
        if word in self.words:
            return self.words[word]
        for length in RUNS:
            known = [self.runs[r] for r in runs(word, length) if r in self.runs]
            if known:
                return tuple([sum(column) / len(known) for column in zip(*known, strict=True)])
        return (0.0,) * len(self.languages)

    def predict(self, texts: list[str], table: WordTable) -> dict[str, object]:
        """``lang_pred`` and ``score`` (the share of belief in it) of each text."""
        table.trim()
        ids = [table.ids(words_of(t)) for t in texts]
        rows = table.rows()
        best, score = [], []
        for i in ids:
            if len(i) == 0 or not self.languages:
                best.append(UNKNOWN)
                score.append(0.0)
                continue
            total = rows[i].sum(axis=0, dtype=np.float64)
            top = int(total.argmax())
            best.append(self.languages[top])
            score.append(float(1 / np.exp(total - total[top]).sum()))
        return {"lang_pred": best, "score": score}


def build_model(counts: pd.DataFrame) -> LanguageModel:
    """Log frequencies from ``lang, word, n``; absent entries count half an occurrence."""
    languages = sorted(counts["lang"].unique())
    column = {lang: i for i, lang in enumerate(languages)}
    words: dict[str, np.ndarray] = {}
    parts: dict[int, dict[str, np.ndarray]] = {n: {} for n in RUNS}
    for lang, word, n in zip(counts["lang"], counts["word"], counts["n"], strict=True):
        words.setdefault(word, np.zeros(len(languages)))[column[lang]] += n
        for length in RUNS:
            for run in runs(word, length):
                parts[length].setdefault(run, np.zeros(len(languages)))[column[lang]] += n

    def logs(table: dict[str, np.ndarray]) -> dict[str, tuple[float, ...]]:
        counts = np.array(list(table.values())).reshape(len(table), len(languages)) + 0.5
        return dict(zip(table, map(tuple, np.log(counts / counts.sum(axis=0)).tolist()), strict=True))

    return LanguageModel(languages, logs(words), {k: v for t in parts.values() for k, v in logs(t).items()})


def fit_language(documents: DataFrame, per_language: int = 1_500, most_words: int = 20_000) -> LanguageModel:
    """Learn from ``text`` and non-null ``lang`` of at most ``per_language`` documents per language.

    Words are counted inside tasks first; the ``most_words`` most frequent of each language form
    the model, so its size does not depend on the corpus.
    """
    known = documents.where("lang is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.withColumn("at", F.row_number().over(order)).where(F.col("at") <= per_language).select("doc_id")
    sample = documents.select("doc_id", "lang", "text").join(F.broadcast(picked), "doc_id", "left_semi")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                seen: Counter = Counter()
                for text in texts.dropna():
                    seen.update(words_of(text))
                yield pd.DataFrame({"lang": lang, "word": list(seen), "n": list(seen.values())})

    top = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    counts = (
        sample.select("lang", "text")
        .mapInPandas(count, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .withColumn("at", F.row_number().over(top))
        .where(F.col("at") <= most_words)
        .select("lang", "word", "n")
    )
    return build_model(counts.toPandas())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document from its whole text.

    A NULL text or one without letters is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    tables: list[WordTable] = []

    def predict(texts: list[str]) -> dict[str, object]:
        if not tables:
            tables.append(WordTable(shared.value.word_scores))
        return shared.value.predict(texts, tables[0])

    return map_texts(documents, "doc_id long, lang_pred string, score double", predict, ["doc_id"])


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learned from four of five folds."""
    documents = load(spark, data_dir, "documents")
    model = fit_language(documents.where(id_fold("doc_id", 5) != 0))
    return identify(documents, model).select("doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
