"""Packing of documents into training sequences of a fixed length.

Bounded-space online best fit: each piece goes to the open sequence with the least free space
that still holds it. A bitset keyed by free space finds it in one step. A fixed number of
sequences is open at a time; when one too many is, the fullest closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm.tokens import encoder

#: Sequences that a task keeps open (some 40 bytes each).
OPEN = 1 << 18


class BestFit:
    """Places lengths into bins of ``size``, of which at most ``most`` are open."""

    def __init__(self, size: int, most: int = OPEN):
        self.size, self.most = size, most
        self.free = 0  # bit f is set if an open bin has f places free
        self.bins: list[list[int]] = [[] for _ in range(size + 1)]
        self.open = self.used = 0

    def place(self, length: int) -> tuple[int, int]:
        """(bin, offset) of the next piece, 1 to ``size`` long."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            bin_id = self._take(free)
        else:
            free, bin_id = self.size, self.used
            self.used += 1
        if left := free - length:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            self.bins[left].append(bin_id)
            self.free |= 1 << left
            self.open += 1
        return bin_id, self.size - free

    def _take(self, free: int) -> int:
        bin_id = self.bins[free].pop()
        if not self.bins[free]:
            self.free ^= 1 << free
        self.open -= 1
        return bin_id


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids with ``end_id`` behind
    them, cut only where they are more than ``size``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = encoder(tokenizer)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].tolist(), texts.encode(batch["text"]), strict=True):
                ids = np.concatenate((ids, end))
                for piece, start in enumerate(range(0, len(ids), size)):
                    part = ids[start : start + size]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """One row for each piece of a document with its place: (doc_id, piece, start, length,
    ids_crc32, sequence_id, offset).

    Only lengths are shuffled. Each task packs the pieces dealt to it, the longest first, so
    that short ones fill what long ones leave; it wastes at most the room in its last sequences.
    A null text counts as empty: one piece with the end id. Rows with a null doc_id are left
    out, other columns ignored, equal rows packed each; an empty table gives no rows.
    """
    pieces = token_pieces(docs.where("doc_id is not null"), tokenizer, end_id, size)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fit, task = BestFit(size), None
        for batch in batches:
            if task is None and len(batch):
                task = int(batch["task"].iloc[0])
            found = np.array([fit.place(n) for n in batch["length"].tolist()], dtype=np.int64).reshape(-1, 2)
            # Task in the high bits: the number is unique among all tasks.
            yield batch.drop(columns="task").assign(sequence_id=((task or 0) << 40) + found[:, 0], offset=found[:, 1])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    dealt = pieces.repartition("doc_id", "piece").withColumn("task", F.spark_partition_id())
    return dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInPandas(place, schema)
