"""Harmonic packing of documents into training sequences.

Piece lengths fall into classes by reciprocals of the capacity: class k holds
pieces of at most capacity / k tokens, and every sequence of class k takes
exactly k of them. A task therefore fills its sequences on its own, without
looking at lengths elsewhere. Documents may be cut: one whose remainder would
leave much of its place empty gives up a piece that fits the next class exactly.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.pieces import PieceTable, spaced_pieces
from rivulet.llm.text import starts_of, text_blocks
from rivulet.llm.word_tokens import WordTokens
from rivulet.sources.tables import load

CAPACITY = 4096

#: Share of a document's tokens that may be left empty beside its last piece.
WASTE = 1 / 32

END_OF_TEXT = 2

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "padded_length long")


def cut(tokens: int, capacity: int = CAPACITY, waste: float = WASTE) -> list[tuple[int, int]]:
    """Lengths and classes of the pieces that a document of ``tokens`` tokens is cut into."""
    pieces = [(capacity, 1)] * (tokens // capacity)
    left = tokens % capacity
    while left:
        fits = capacity // left
        if capacity // fits - left <= waste * tokens:
            pieces.append((left, fits))
            break
        pieces.append((capacity // (fits + 1), fits + 1))
        left -= capacity // (fits + 1)
    return pieces


class Packer:
    """Fills the sequences of one task and lists the pieces of each one that is full."""

    def __init__(self, worker: int, capacity: int = CAPACITY):
        self.capacity, self.next_id = capacity, worker << 33
        self.open: dict[int, list] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        start = 0
        for length, fits in cut(len(ids), self.capacity):
            # Copied, as a piece that waits must not keep the whole document in memory.
            self.open[fits].append((doc_id, start, ids[start : start + length].copy(), len(ids)))
            start += length
            if len(self.open[fits]) == fits:
                self.close(self.open.pop(fits), self.capacity)

    def close(self, pieces: list, padded: int) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, self.next_id,
                              offset, padded))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Fill sequences with what classes have left over, cutting where one is full.

        The last tokens make sequences whose lengths are powers of two, which
        need no padding.
        """
        waiting = [p for fits in sorted(self.open) for p in self.open[fits]][::-1]
        self.open.clear()
        left = sum(len(p[2]) for p in waiting)
        while left:
            room = padded = min(self.capacity, 1 << left.bit_length() - 1)
            pieces = []
            while room:
                doc_id, start, ids, total = waiting.pop()
                if len(ids) > room:
                    waiting.append((doc_id, start + room, ids[room:], total))
                    ids = ids[:room]
                pieces.append((doc_id, start, ids, total))
                room -= len(ids)
            self.close(pieces, padded)
            left -= padded

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(names))], names)


def pack(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all whole texts into sequences of at most 4096 tokens.

    One row per piece: the document, its part (``start``, ``length``, the CRC-32
    of its ids as little-endian 32-bit numbers, and the document's tokens with
    the end token), and where it lies (``sequence_id``, ``offset``,
    ``padded_length`` of the sequence). ``tokenizer_path`` names a tokenizers
    file (default: ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``), read here and
    sent along (1.7 MB). A null or empty text is one end token. Rows with equal
    ids are packed as separate documents.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()

    def run(batches):
        table, packer = PieceTable(WordTokens(definition).encode), Packer(TaskContext.get().partitionId())
        for rows, texts in text_blocks(batches):
            pieces = [spaced_pieces(t.decode()) for t in texts]
            numbers = table.numbers([p for text in pieces for p in text])
            starts = starts_of([len(p) for p in pieces])
            for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), starts[:-1], starts[1:]):
                packer.add(doc_id, np.append(table.tokens(numbers[a:b]), np.int32(END_OF_TEXT)))
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into training sequences."""
    return pack(load(spark, folder, "documents"))
