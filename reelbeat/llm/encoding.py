"""Tokenizing a corpus into compressed files of token ids, and reading them back.

A file row is one block of whole documents, by default in ascending ``doc_id`` order: their ids, coded by
:mod:`reelbeat.llm.idcoder` and closed by an end id each, with the ``doc_id`` and length of every
document. Blocks are independent, so any of them can be read, checked or written again alone.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelbeat.llm.common import worker_table
from reelbeat.llm.idcoder import decode_ids, encode_ids
from reelbeat.session import work_dir
from reelbeat.tables import load

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1_000_000
# Documents tokenized together.
PART_ROWS = 500
BLOCK_SCHEMA = "part int, block int, doc_ids array<long>, lengths array<int>, n_ids long, ids binary"
# A space after other white space can belong to a longer run of it.
LONG_GAP = re.compile(r"\s ")
GAP = re.compile(r"(?<=\S)(?= )")


class PieceTable(dict):
    """Token ids of text pieces, so that a repeated piece is tokenized once per worker.

    The byte-level tokenizer never joins characters across a space that follows a visible
    character, so a text is cut there and the ids of its pieces are put together. Emptied when it
    holds ``limit`` pieces.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 600_000):
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.flat, self.ends = np.zeros(1 << 16, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32), np.zeros(1 << 16, np.int64)

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = number = len(self)
        return number

    def add_new(self) -> None:
        """Tokenize the pieces met since the last call."""
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(self.new, add_special_tokens=False)]
        size = len(self) - len(self.new)
        used = int(self.ends[size])
        ends = used + np.cumsum([len(c) for c in coded])
        while len(self) >= len(self.ends):
            self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
        while ends[-1] > len(self.flat):
            self.flat = np.concatenate((self.flat, np.zeros_like(self.flat)))
        self.ends[size + 1 : len(self) + 1] = ends
        self.flat[used : ends[-1]] = np.fromiter(chain.from_iterable(coded), self.flat.dtype, int(ends[-1]) - used)
        self.new = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, an end id after each, and the length of each."""
        if len(self) > self.limit:
            self.reset()
        cut = [GAP.split(t) if LONG_GAP.search(t) else t.replace(" ", "\0 ").split("\0") if "\0" not in t else GAP.split(t) for t in texts]
        at = np.fromiter(map(self.__getitem__, chain.from_iterable(cut)), np.int64)
        if self.new:
            self.add_new()
        lengths = self.ends[at + 1] - self.ends[at]
        owner = np.repeat(np.arange(len(texts)), [len(pieces) for pieces in cut])
        sizes = np.bincount(owner, weights=lengths, minlength=len(texts)).astype(np.int64)
        before = np.cumsum(lengths) - lengths
        ids = self.flat[np.repeat(self.ends[at] - before, lengths) + np.arange(int(lengths.sum()))]
        return np.insert(ids, np.cumsum(sizes), END_ID), sizes + 1


def piece_table(tokenizer_json: str) -> PieceTable:
    """The table of this worker process for a tokenizer, filled further by each task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return worker_table(f"pieces {zlib.crc32(tokenizer_json.encode())}", lambda: PieceTable(Tokenizer.from_str(tokenizer_json)))


def write_tokens(
    documents: DataFrame, path: str, tokenizer_json: str, block_ids: int = BLOCK_IDS, order: tuple[str, ...] = ("doc_id",)
) -> None:
    """Write the token ids of all texts to ``path``; NULL and empty texts hold the end id alone.

    Documents are range-partitioned by the columns of ``order``, so files and blocks follow each
    other in that order. A block closes with the document that fills it. Repeated rows are written
    as often as they occur.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = piece_table(shared.value)
        part, block, waiting, held = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pd.DataFrame:
            numbers, sizes, ids = (np.concatenate(x) for x in zip(*waiting, strict=True))
            return pd.DataFrame({"part": [part], "block": [block], "doc_ids": [numbers], "lengths": [sizes], "n_ids": [len(ids)], "ids": [encode_ids(ids)]})

        for batch in batches:
            for start in range(0, len(batch), PART_ROWS):
                rows = batch.iloc[start : start + PART_ROWS]
                ids, sizes = table.encode([t or "" for t in rows["text"]])
                waiting.append((rows["doc_id"].to_numpy(np.int64), sizes.astype(np.int32), ids))
                held += len(ids)
                if held >= block_ids:
                    yield close()
                    block, waiting, held = block + 1, [], 0
        if waiting:
            yield close()

    places = [F.col(c).alias(f"place{i}") for i, c in enumerate(order)]
    placed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *places)
    by_place = [f"place{i}" for i in range(len(order))]
    ordered = placed.repartitionByRange(*by_place).sortWithinPartitions(*by_place).select("doc_id", "text")
    ordered.mapInPandas(run, BLOCK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, on request, ``ids`` of every written document.

    ``start`` is the number of ids before the document. It adds up the sizes of earlier parts, of
    earlier blocks in its part, and of earlier documents in its block.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    parts = sizes.select(F.col("part").alias("of_part"), (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("part_start"))
    offsets = blocks.select(
        F.col("part").alias("of_part"),
        F.col("block").alias("of_block"),
        (F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).alias("block_start"),
    ).join(parts, "of_part")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = decode_ids(row.ids)
                ends = np.cumsum(row.lengths, dtype=np.int64)
                texts = [ids[e - n : e] for e, n in zip(ends, row.lengths, strict=True)]
                out = {"part": row.part, "block": row.block, "doc_id": row.doc_ids, "inside": ends - row.lengths, "n_tokens": row.lengths}
                out |= {"ids_crc32": [zlib.crc32(t.astype("<u4").tobytes()) for t in texts]}
                yield pd.DataFrame(out | ({"ids": [t.astype(np.int32) for t in texts]} if with_ids else {}))

    schema = "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    read = blocks.mapInPandas(run, schema)
    return read.join(offsets, (F.col("part") == F.col("of_part")) & (F.col("block") == F.col("of_block"))).select(
        "doc_id", (F.col("part_start") + F.col("block_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )


def tokenizer_text(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file ``name`` of ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def store_tokens(documents: DataFrame, tokenizer_folder: str | None = None, order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Write ``documents`` as token files in the shared work folder; what the files hold, without the ids."""
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "tokens")
    write_tokens(documents, path, tokenizer_text(tokenizer_folder), order=order)
    return read_tokens(spark, path, with_ids=False)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all stored documents, read back."""
    return store_tokens(load(spark, data_dir, "documents"))
