"""Spelling variants and source comparison against plain Python; the words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from reelbeat.llm import divergence, spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def variants_by_hand(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n, len(near[w]), counts.get(form[w]))
    return out


@pytest.mark.parametrize("letters", ["ab", "abcdé"])
def test_variants_match_brute_force(spark, letters):
    draw = random.Random(4)
    stem = "interstelar"
    words = {"".join(draw.choices(letters, k=draw.randint(5, 9))) for _ in range(500)}
    words |= {stem + "".join(draw.choices(letters, k=3)) for _ in range(60)} | {"".join(draw.choices(letters, k=3)) + stem for _ in range(60)}
    counts = {w: int(3 * 1.7 ** draw.randint(0, 14)) for w in sorted(words)}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == variants_by_hand(counts)
    assert len(found) == len(counts)


def test_words_of_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "12 !"), (4, "École ÉCOLE l'École Straße"), (5, "again " * 50_000), (5, "again")]
    documents = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'x' as word", "1 as n")
    runs = spelling.letter_runs(documents)
    counts = {r["word"]: r["n"] for r in spelling.count_words(runs, 1, 1).collect()}
    assert counts == {"École": 3, "l": 1, "straße": 1, "again": 50_001}
    assert spelling.group_variants(spelling.count_words(runs.limit(0))).count() == 0


def compare_by_hand(documents: list[tuple], min_docs: int) -> set[tuple]:
    """All rows of the comparison from its definition, with every word of every pair in turn."""
    uses, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in documents:
        lang, source = lang or "", source or ""
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        uses[lang, source].update(words)
        held[lang].update(set(words))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [w for w, n in held[lang].items() if n >= min_docs]
        everywhere = sum((uses[lang, s] for s in names), Counter())

        def shares(counter: Counter, kept: list[str] = kept) -> dict[str, int]:
            total = sum(counter[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (counter[w] + 2) // total for w in kept}

        of_lang = shares(everywhere)
        for s in names:
            p = shares(uses[lang, s])
            pairs = [(-sum((p[w] - q[w]) ** 2 // (p[w] + q[w]) for w in kept), o) for o in names - {s} for q in [shares(uses[lang, o])]]
            terms = [(-((p[w] - of_lang[w]) ** 2 // (p[w] + of_lang[w])), w) for w in kept if uses[lang, s][w] and p[w] > of_lang[w]]
            out |= {(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", w, -v, i) for i, (v, w) in enumerate(sorted(terms)[:10], 1)}
    return out


def test_source_comparison_matches_brute_force(spark):
    draw = random.Random(5)
    words = ["The", "the", "É", "é", "naïve", "l'eau", "x1y", "日本", "THEN", "½", *"abcdefghijklmnop"]
    rows = [
        (" ".join(draw.choices(words, weights=range(1, len(words) + 1), k=draw.randint(0, 30))), draw.choice(["en", "fr", None]), draw.choice(["a", "b", "Z", None]))
        for _ in range(150)
    ]
    rows += [(None, "en", "a"), ("", "de", "a"), ("once only", "de", "b"), ("\t 12", "it", "a"), ("the " * 20_000, "en", "long")]
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, item string, n int")
    found = divergence.compare_sources(documents, min_docs=5).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == compare_by_hand(rows, 5)


def test_source_comparison_of_an_empty_table(spark):
    assert divergence.compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
