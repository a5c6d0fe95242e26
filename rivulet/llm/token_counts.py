"""Exact byte-pair token counts by rank-synchronous merging of whole arrays.

Byte-pair encoding merges, in each pre-token, the adjacent pair of lowest rank,
again and again. Here all pre-tokens of a block lie end to end in one array of
symbols. Every step finds the lowest rank of each pre-token and merges that pair
in all of them at once, so the number of steps is that of the pre-token with
most merges, not the number of merges.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.pieces import PieceTable, spaced_pieces
from rivulet.llm.text import starts_of, sum_runs, text_blocks
from rivulet.sources.tables import load

#: The split pattern of byte-level vocabularies.
PRE_TOKENS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

NO_MERGE = np.int64(2**40)

#: Tokens above which a document is flagged.
TOKEN_LIMIT = 512


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes are
    numbered from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return [chr(b) if b in plain else chr(256 + others.index(b)) for b in range(256)]


class Merger:
    """The merges of a byte-level vocabulary as arrays."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        vocabulary = described["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        key = np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in pairs] + [2**62], np.int64)
        self.order = np.argsort(key, kind="stable")
        self.keys = key[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs] + [-1], np.int64)
        self.of_byte = np.array([vocabulary[c] for c in byte_characters()], np.int64)
        special = [t["content"] for t in described.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.order[at], NO_MERGE)

    def surviving(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Number of symbols left of each pre-token when no pair can be merged."""
        counts = np.array([len(p) for p in pre_tokens], np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        owner = np.repeat(np.arange(len(pre_tokens)), counts)
        rank = self.pair_ranks(symbols, owner, np.arange(len(symbols)), np.full(len(symbols), NO_MERGE))
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lengths = np.diff(np.append(first, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), lengths)
            going = lowest < NO_MERGE
            symbols, owner, rank, lowest = symbols[going], owner[going], rank[going], lowest[going]
            merge = np.flatnonzero(rank == lowest)
            if not len(merge):
                break
            # In a run such as "aaa" the pairs overlap: every second one is merged, from the left.
            run = np.concatenate(([True], np.diff(merge) != 1))
            merge = merge[(np.arange(len(merge)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            np.subtract.at(counts, owner[merge], 1)
            symbols[merge] = self.merged[rank[merge]]
            stays = np.ones(len(symbols), bool)
            stays[merge + 1] = False
            place = np.cumsum(stays) - 1
            symbols, owner, rank = symbols[stays], owner[stays], rank[stays]
            changed = place[merge]
            rank = self.pair_ranks(symbols, owner, np.concatenate((changed, changed[changed > 0] - 1)), rank)
        return counts

    def pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """``rank`` with the pairs that start at ``at`` looked up; the last symbol of a pre-token has none."""
        rank[at] = NO_MERGE
        at = at[at < len(symbols) - 1]
        at = at[owner[at] == owner[at + 1]]
        rank[at] = self.ranks(symbols[at], symbols[at + 1])
        return rank

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. The name of a special token inside a text is that one token."""
        pre_tokens, per_text, named = [], [], []
        for text in texts:
            parts = self.special.split(text) if self.special and "<" in text else [text]
            found = [p.encode() for part in parts for p in PRE_TOKENS.findall(part)]
            pre_tokens += found
            per_text.append(len(found))
            named.append(len(parts) - 1)
        return sum_runs(self.surviving(pre_tokens), starts_of(per_text)) + named


def count_tokens(docs: DataFrame, definition_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every whole text: ``doc_id``, ``n_bytes``, ``n_tokens``.

    ``definition_path`` names a byte-level tokenizer file (default:
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``); it is read here and travels
    with the tasks (1.6 MB). Counts equal those of the ``tokenizers`` library.
    A null text counts as empty. Repeated rows give repeated results.
    """
    with open(definition_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()

    def run(batches):
        merger = Merger(definition)

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            return np.zeros(0, np.int32), merger.count(pieces)

        # Only the first piece of a text has no space before it.
        table = PieceTable(encode)
        for rows, texts in text_blocks(batches):
            pieces, per_text = [], []
            for t in texts:
                first, *rest = spaced_pieces(t.decode())
                pieces.append(first)
                pieces += [" " + r for r in rest]
                per_text.append(1 + len(rest))
            numbers = table.numbers(pieces)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "n_bytes": [len(t) for t in texts],
                "n_tokens": sum_runs(table.lengths[numbers], starts_of(per_text)),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the ``documents`` table, flagging documents over the limit."""
    return count_tokens(load(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
