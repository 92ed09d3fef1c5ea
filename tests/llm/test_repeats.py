"""Repeated passages: suffix arrays and removed bytes against plain Python; texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from reelbeat.llm import repeats, suffixes


@pytest.mark.parametrize("few_letters", [0, 1000])
def test_suffix_arrays_and_common_prefixes(monkeypatch, few_letters):
    monkeypatch.setattr(suffixes, "FEW_LETTERS", few_letters)
    draw = random.Random(1)
    for _ in range(200):
        letters = draw.choices(range(1, draw.choice([2, 3, 4, 20])), k=draw.randint(0, 40)) * draw.randint(1, 3)
        text = [*letters, 0]
        order = suffixes.suffix_array(np.array(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before, shared = suffixes.common_prefixes(np.array(text), order)
        for i, j in zip(order[1:].tolist(), order[:-1].tolist(), strict=True):
            assert before[i] == j
            assert text[i : i + shared[i]] == text[j : j + shared[i]] and text[i + shared[i]] != text[j + shared[i]]


def removed_by_hand(texts: list[str | None], window: int) -> list[tuple]:
    """Sizes and checksum of every text from a table of all windows."""
    raws = [(t or "").encode() for t in texts]
    met = Counter(raw[i : i + window] for raw in raws for i in range(len(raw) - window + 1))
    out = []
    for raw in raws:
        gone = bytearray(len(raw))
        for i in range(len(raw) - window + 1):
            if met[raw[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("crowd", [1000, 3])
def test_removed_bytes_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    draw = random.Random(2)

    def noise(n: int) -> str:
        return "".join(draw.choices("abcdefg é\0\n", k=n))

    passages = [noise(n) for n in (50, 79, 80, 81, 120, 300, 900)]
    texts: list[str | None] = [None, "", "short", "x" * 700, "x" * 80, "ab" * 300, noise(8000), noise(79), passages[3]]
    for _ in range(120):
        texts.append("".join(draw.choice([noise(draw.randint(0, 150)), draw.choice(passages), draw.choice(passages)[5:]]) for _ in range(draw.randint(1, 8))))
    texts += texts[20:25] + ["y" + texts[30][1:], texts[31][:-1]]
    documents = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, start int, anchor string")
    found = {r["doc_id"]: r for r in repeats.remove_repeats(documents, window=80, anchor=20).collect()}
    assert len(found) == len(texts)
    for i, wanted in enumerate(removed_by_hand(texts, 80)):
        assert tuple(found[i])[1:5] == wanted
        assert hashlib.sha256(found[i]["kept"]).hexdigest() == wanted[3]


def test_every_window_is_in_one_part(monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 100)
    texts = [bytes(random.Random(i).choices(range(256), k=n)) for i, n in enumerate([0, 29, 30, 31, 99, 100, 128, 129, 130, 1000])]
    found = []
    for data, owner, offset in repeats._parts(np.arange(len(texts)), texts, 30):
        found += [(n, at) for n, at in zip(owner.tolist(), offset.tolist(), strict=True) if n >= 0]
        assert all(data[i : i + 30].tobytes() == texts[n][at : at + 30] for i, (n, at) in enumerate(zip(owner, offset, strict=True)) if n >= 0)
    assert sorted(found) == [(n, at) for n, t in enumerate(texts) for at in range(len(t) - 29)]


def test_repeated_rows_and_empty_tables(spark):
    text = "".join(random.Random(3).choices("abcdef ", k=600))
    documents = spark.createDataFrame([(1, text), (1, text), (2, "other")], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in repeats.remove_repeats(documents).collect()) == [0, 600, 600]
    assert repeats.remove_repeats(documents.limit(0)).count() == 0
