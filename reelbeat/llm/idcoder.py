"""Adaptive context-mixing range coder for blocks of token ids.

Three predictions are made for every id: the id that last followed the previous two (order 2), the
id that last followed the previous one (order 1), and the frequencies of all ids so far (order 0).
How often each prediction held, given how long both have been holding, sets the probabilities that
drive the arithmetic coder. Encoder and decoder learn alike from the ids already coded, and start
afresh with every block.

Python codes no id alone: a block is cut into many equally long lanes that are coded side by side,
one id of every lane per step, with one shared model that learns after each step.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDB1"
HEADER = struct.Struct("<4sIIIII")  # magic, ids, lanes, alphabet, bytes of the body, CRC-32 of the ids
MOST_LANES, LEAST_STEPS = 8192, 64
CONTEXT_BITS = 18
HELD = 8  # a run of right predictions counts as less than this many
SHARE_BITS = 16
GAIN = 24  # weight of one occurrence against the initial weight 1 of every id
WORD, LOW, SHARE = np.uint64(32), np.uint64(0xFFFFFFFF), np.uint64(SHARE_BITS)


class Model:
    """The shared predictions, for one step of all lanes at a time.

    ``memory1`` and ``memory2`` hold, for each context of one or two ids, the id that followed last,
    times ``HELD``, plus how many times in a row that prediction was right.
    """

    def __init__(self, lanes: int, alphabet: int):
        self.alphabet = alphabet
        self.counts = np.ones(alphabet, np.int64)
        self.memory1, self.memory2 = np.zeros(alphabet, np.int64), np.zeros(1 << CONTEXT_BITS, np.int64)
        self.outcomes = np.tile(np.array([4, 2, 4], np.int64), (HELD * HELD * 2, 1))
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.predict()

    def predict(self) -> None:
        self.context = (self.before * 40503 + self.last * 10007) & ((1 << CONTEXT_BITS) - 1)
        self.found2, self.found1 = self.memory2.take(self.context), self.memory1.take(self.last)
        self.guess2, self.guess1 = self.found2 // HELD, self.found1 // HELD
        self.state = ((self.found2 % HELD * HELD + self.found1 % HELD) * 2 + (self.guess2 == self.guess1)) * 3
        # Shares of the three outcomes in each state, in units of 2 ** -SHARE_BITS and at least one unit.
        ends = np.cumsum(self.outcomes, axis=1)
        ends = ends * ((1 << SHARE_BITS) - 3) // ends[:, 2:] + np.arange(1, 4)
        self.ends, self.sizes = ends.ravel().astype(np.uint64), np.diff(ends, axis=1, prepend=0).ravel().astype(np.uint64)
        self.id_ends = np.cumsum(self.counts)

    def outcome(self, ids: np.ndarray) -> np.ndarray:
        """0: the order-2 prediction holds, 1: only the order-1 prediction does, 2: neither."""
        return np.where(ids == self.guess2, 0, 2 - (ids == self.guess1))

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        self.outcomes += 8 * np.bincount(self.state + outcome, minlength=self.outcomes.size).reshape(-1, 3)
        self.outcomes[self.outcomes.sum(axis=1) > 1 << 20] //= 2
        np.maximum(self.outcomes, 1, out=self.outcomes)
        self.counts += GAIN * np.bincount(ids, minlength=self.alphabet)
        if self.id_ends[-1] > 1 << 28:
            self.counts = (self.counts + 1) // 2
        fresh = ids * HELD
        for memory, at, found, guess in ((self.memory2, self.context, self.found2, self.guess2), (self.memory1, self.last, self.found1, self.guess1)):
            memory[at] = np.where(ids == guess, np.minimum(found + 1, fresh + HELD - 1), fresh)
        self.before, self.last = self.last, ids
        self.predict()


class Interval:
    """The coding interval of every lane, as its lower end and width."""

    def __init__(self, lanes: int):
        self.low, self.width = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)

    def narrow(self, lanes: np.ndarray | slice, begin: np.ndarray, size: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Narrow to the part ``begin .. begin + size``, in ``unit`` steps; the lanes that need a new word.

        Where the upper half of the interval's ends still differs although it is narrow, the width is
        cut so that the upper half is settled, which spares carrying.
        """
        low, width = self.low[lanes] + begin * unit, size * unit
        full = np.flatnonzero(width <= LOW)
        lo, wi = low[full], width[full]
        split = (lo >> WORD) != ((lo + wi - np.uint64(1)) >> WORD)
        width[full] = np.where(split, LOW + np.uint64(1) - (lo & LOW), wi) << WORD
        self.settled = lo >> WORD
        low[full] = lo << WORD
        self.low[lanes], self.width[lanes] = low, width
        return full


def encode_ids(ids: np.ndarray) -> bytes:
    """One block: header, number of words per lane, and the words of each lane in turn."""
    ids = np.ascontiguousarray(ids, np.uint32)
    lanes = int(np.clip(len(ids) // LEAST_STEPS, 1, MOST_LANES))
    steps = -(-len(ids) // lanes)
    alphabet = int(ids.max()) + 1 if len(ids) else 1
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model, interval, every = Model(lanes, alphabet), Interval(lanes), np.arange(lanes)
    owners, words = [], []

    for row in grid:
        outcome = model.outcome(row)
        at = model.state + outcome
        size = model.sizes.take(at)
        owners.append(interval.narrow(slice(None), model.ends.take(at) - size, size, interval.width >> SHARE))
        words.append(interval.settled.astype(np.uint32))
        missed = np.flatnonzero(outcome == 2)
        if len(missed):
            ids_missed = row[missed]
            size, end = model.counts.take(ids_missed).astype(np.uint64), model.id_ends.take(ids_missed).astype(np.uint64)
            unit = interval.width[missed] // np.uint64(model.id_ends[-1])
            owners.append(missed[interval.narrow(missed, end - size, size, unit)])
            words.append(interval.settled.astype(np.uint32))
        model.learn(row, outcome)
    owners.append(every)
    words.append(((interval.low + LOW) >> WORD).astype(np.uint32))
    owner = np.concatenate(owners)
    stream = np.concatenate(words)[np.argsort(owner, kind="stable")]
    body = np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + stream.astype("<u4").tobytes()
    return HEADER.pack(MAGIC, len(ids), lanes, alphabet, len(body), zlib.crc32(ids.astype("<u4").tobytes())) + body


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of one block; an error if it is cut short or its checksum differs."""
    magic, count, lanes, alphabet, size, checksum = HEADER.unpack_from(block)
    if magic != MAGIC or len(block) != HEADER.size + size:
        raise ValueError("not a whole block of token ids")
    steps = -(-count // lanes)
    lengths = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    stream = np.concatenate((np.frombuffer(block, "<u4", -1, HEADER.size + 4 * lanes), np.zeros(2, np.uint32))).astype(np.uint64)
    ends = np.cumsum(lengths)
    at = ends - lengths
    model, interval, every = Model(lanes, alphabet), Interval(lanes), np.arange(lanes)

    def take(which: np.ndarray) -> np.ndarray:
        here = at[which]
        at[which] = here + 1
        return np.where(here < ends[which], stream[np.minimum(here, len(stream) - 1)], np.uint64(0))

    code = (take(every) << WORD) | take(every)
    rows = np.empty((steps, lanes), np.int64)
    for row in rows:
        unit = interval.width >> SHARE
        value = code - interval.low
        outcome = (value >= model.ends.take(model.state) * unit).astype(np.int64) + (value >= model.ends.take(model.state + 1) * unit)
        part = model.sizes.take(model.state + outcome)
        full = interval.narrow(slice(None), model.ends.take(model.state + outcome) - part, part, unit)
        code[full] = (code[full] << WORD) | take(full)
        row[:] = np.where(outcome == 0, model.guess2, model.guess1)
        missed = np.flatnonzero(outcome == 2)
        if len(missed):
            unit = interval.width[missed] // np.uint64(model.id_ends[-1])
            value = ((code[missed] - interval.low[missed]) // unit).astype(np.int64)
            order = np.argsort(value)  # neighbours in order are found faster
            found = np.empty(len(missed), np.int64)
            found[order] = np.minimum(np.searchsorted(model.id_ends, value[order], side="right"), alphabet - 1)
            part, end = model.counts.take(found).astype(np.uint64), model.id_ends.take(found).astype(np.uint64)
            full = missed[interval.narrow(missed, end - part, part, unit)]
            code[full] = (code[full] << WORD) | take(full)
            row[missed] = found
        model.learn(row.copy(), outcome)
    ids = rows.T.reshape(-1)[:count].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("the checksum of a block of token ids differs")
    return ids
