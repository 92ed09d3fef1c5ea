"""Document fingerprints from closed syncmers.

A run of characters is an anchor when the smallest of its inner runs lies at either end. That
depends on the run alone, so the same passage has the same anchors wherever it stands. A fingerprint
keeps a fixed share of the anchors, those with the smallest hashes, and their positions, so it grows
with the text and shows a changed passage in a long one too. Two texts are alike as far as they share
anchors in the same order.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np

from reelbeat.llm.common import mix, window_hashes

RUN, INNER = 16, 6
# Anchors with a hash below this are kept, one in sixteen; of short texts at least so many.
KEPT_BELOW = 2**32 // 16
LEAST_ANCHORS = 48
# Hexadecimal digits of an anchor's hash and of its position, which is kept in steps of four; they hold any string's.
HASH_DIGITS, PLACE_DIGITS, PLACE_STEP = 8, 8, 4


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of all closed syncmers; a text shorter than a run is one anchor."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(points) < RUN:
        return window_hashes(points, RUN), np.zeros(min(1, len(points)), np.int64)
    inner = window_hashes(points, INNER)
    span = RUN - INNER  # from the first inner run to the last
    lowest, reach = inner, 1
    while reach * 2 <= span + 1:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), reach * 2
    count = len(inner) - span
    lowest = np.minimum(lowest[:count], lowest[span + 1 - reach :][:count])
    at = np.flatnonzero((inner[:count] == lowest) | (inner[span:] == lowest))
    half = span // 2
    return mix(inner[at] ^ mix(inner[at + half] ^ mix(inner[at + span]))), at


def fingerprint(text: str) -> str:
    """The kept anchors of a whole text in ascending order of hash; empty for an empty text."""
    hashes, places = anchors(text)
    found, first = np.unique(hashes >> np.uint64(32), return_index=True)
    kept = max(LEAST_ANCHORS, int(np.searchsorted(found, np.uint64(KEPT_BELOW))))
    return "".join(f"{h:08x}{p // PLACE_STEP:08x}" for h, p in zip(found[:kept].tolist(), places[first[:kept]].tolist(), strict=True))


def complete_to(hashes: dict[int, int]) -> int:
    """The hash up to which a fingerprint holds all anchors of its text."""
    return max(KEPT_BELOW - 1, *hashes) if len(hashes) >= LEAST_ANCHORS else 2**32


def likeness(one: str, other: str) -> float:
    """Estimated share of common anchors (0 to 1) that stand in the same order in both texts.

    Only hashes up to which both fingerprints are complete are compared, which makes the share
    unbiased. Two empty texts are alike, an empty and another one are not.
    """
    if one == other:
        return 1.0
    size = HASH_DIGITS + PLACE_DIGITS
    a, b = ({int(f[i : i + HASH_DIGITS], 16): int(f[i + HASH_DIGITS : i + size], 16) for i in range(0, len(f), size)} for f in (one, other))
    last = min(complete_to(a), complete_to(b))
    smallest = [h for h in a.keys() | b.keys() if h <= last]
    tails: list[int] = []  # last places of the longest rising sequences
    for _, place in sorted((a[h], b[h]) for h in smallest if h in a and h in b):
        i = bisect_left(tails, place + 1)
        tails[i : i + 1] = [place]
    return len(tails) / len(smallest)
