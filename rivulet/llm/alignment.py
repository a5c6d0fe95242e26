"""Aligning the tokens of two vocabularies by how often they end together.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
the two are linked, and how often a pair of ids is linked in the whole corpus
tells how well the two tokens stand for each other.

Counting uses one dense vector of counts per task. Tokens that end together end in
the same bytes, so one of them is the other's ending. Only pairs like this can
occur, and there are fewer of them than the vocabularies have bytes. A minimal
perfect hash numbers exactly these pairs without gaps; stored keys verify each
lookup. The tasks' vectors are added up in a tree, and a second pass aligns the
documents again and looks up the counts of their links.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.pieces import PieceTable, spaced_pieces
from rivulet.llm.text import mixed, starts_of, sum_runs, text_blocks
from rivulet.llm.token_counts import PRE_TOKENS, byte_characters
from rivulet.sources.tables import load

#: Counts in one row of a vector on its way through the tree, and vectors added up by one node.
SLICE, FAN_IN = 8192, 64

#: Characters above which a piece of text is encoded on its own.
LONG_PIECE = 2000

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


class PairNumbers:
    """A minimal perfect hash of pairs of ids: each of ``n`` known pairs has its own number below ``n``.

    Each level hashes the keys left over into twice as many places; keys alone in
    theirs are numbered by its rank among such places, the others go on.
    """

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels = np.zeros(len(keys), np.uint64), []
        left, given = np.unique(keys), 0
        while len(left):
            salt, size = mixed(np.array([len(self.levels) + 1], np.uint64))[0], 2 * len(left)
            at = self.places(left, salt, size)
            alone = np.bincount(at, minlength=size) == 1
            number = np.where(alone, np.cumsum(alone) - 1 + given, -1).astype(np.int32)
            placed = number[at] >= 0
            self.keys[number[at[placed]]] = left[placed]
            self.levels.append((salt, number))
            given, left = given + int(placed.sum()), left[~placed]

    @staticmethod
    def places(keys: np.ndarray, salt: np.uint64, size: int) -> np.ndarray:
        return (mixed(keys ^ salt) % np.uint64(size)).astype(np.int64)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The number of each pair. A pair that isn't known is an error."""
        out = np.full(len(keys), -1, np.int64)
        for salt, number in self.levels:
            left = np.flatnonzero(out < 0)
            out[left] = number[self.places(keys[left], salt, len(number))]
        if (out < 0).any() or (self.keys[out] != keys).any():
            raise ValueError("tokens that end together differ in their last bytes")
        return out


class Vocabularies:
    """The bytes of all tokens of two vocabularies: byte-level pairs (A) and pieces with byte fallback (B)."""

    def __init__(self, definition: str, model: bytes):
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        described = json.loads(definition)
        special = {t["id"] for t in described["added_tokens"]}
        named = {i: token for token, i in described["model"]["vocab"].items() if i not in special}
        self.bytes_a = [bytes(byte_of[c] for c in named.get(i, "")) for i in range(max(named) + 1)]
        self.definition, self.model, b = definition, model, sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_b = [b"" if b.is_control(i) or b.is_unknown(i) else
                        bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                        b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())]

    def possible_pairs(self) -> np.ndarray:
        """Every pair of ids in which one token ends in the other's bytes, as ``a << 32 | b``."""
        ids_a, ids_b = defaultdict(list), defaultdict(list)
        for ids, tokens in ((ids_a, self.bytes_a), (ids_b, self.bytes_b)):
            for i, token in enumerate(tokens):
                ids[token].append(i)
        pairs = [(a, b) for a, token in enumerate(self.bytes_a) for k in range(len(token)) for b in ids_b.get(token[k:], ())]
        pairs += [(a, b) for b, token in enumerate(self.bytes_b) for k in range(1, len(token)) for a in ids_a.get(token[k:], ())]
        a, b = np.array(pairs, np.uint64).T
        return a << np.uint64(32) | b


class AlignedPieces(PieceTable):
    """Links of pieces of text, each aligned once; the table's token ids are numbers of linked pairs.

    Neither vocabulary has a token that goes on past a space between two other
    characters, so both have a token end before it and pieces align on their own.
    ``written`` tells whether to write down the groups of each piece as well.
    """

    def __init__(self, vocabularies: Vocabularies, pairs: PairNumbers, written: bool = False):
        self.a = tiktoken.Encoding("A", pat_str=PRE_TOKENS.pattern, special_tokens={},
                                   mergeable_ranks={t: i for i, t in enumerate(vocabularies.bytes_a) if t})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.model)
        self.pairs, self.bytes_b, self.definition = pairs, vocabularies.bytes_b, vocabularies.definition
        self.length_a, self.length_b = (np.array([len(t) for t in tokens]) for tokens in (vocabularies.bytes_a, self.bytes_b))
        # How an id is written inside a group's half and at its end.
        self.strings = [b"%d%s" % (i, end) for n, last in ((len(self.length_a), b"|"), (len(self.length_b), b";"))
                        for i in range(n) for end in (b",", last)] if written else None
        super().__init__(self.align)

    def clear(self) -> None:
        super().clear()
        self.n_a, self.n_b, self.whole = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        self.groups: list[bytes] = []

    @cached_property
    def tokenizer(self) -> Tokenizer:
        whole = Tokenizer.from_str(self.definition)
        whole.encode_special_tokens = True
        return whole

    def ids_a(self, pieces: list[str]) -> np.ndarray:
        """A's ids of all pieces, each after a space.

        They are encoded as one text, which ends where a piece ends in white space,
        as that would join the next one's. Long pieces go to another library, as
        this one fails on very long runs of white space.
        """
        found, start = [], 0
        for i, piece in enumerate([*pieces, None]):
            alone = piece is not None and len(piece) > LONG_PIECE
            end = i + 1 if piece and not alone and piece[-1].isspace() else i
            if (end > i or alone or piece is None) and end > start:
                found.append(self.a.encode_to_numpy(" " + " ".join(pieces[start:end])))
            if alone:
                found.append(np.array(self.tokenizer.encode(" " + piece, add_special_tokens=False).ids))
            if end > i or alone:
                start = i + 1
        return np.concatenate(found).astype(np.int64)

    def align(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pair numbers of the links of each piece, taken with a space before it, and how many it has.

        A piece that B doesn't give back byte by byte has none and isn't ``whole``.
        """
        texts = [b" " + p.encode() for p in pieces]
        sizes, ids_a, found_b = np.array([len(t) for t in texts]), self.ids_a(pieces), self.b.encode(pieces, num_threads=1)
        n_a = np.diff(np.searchsorted(np.cumsum(self.length_a[ids_a]), np.cumsum(sizes), side="right"), prepend=0)
        n_b = np.array([len(b) for b in found_b], np.int64)
        ids_b = np.fromiter(chain.from_iterable(found_b), np.int64, int(n_b.sum()))
        whole = sum_runs(self.length_b[ids_b], starts_of(n_b)) == sizes
        if not whole.all() or b"".join(map(self.bytes_b.__getitem__, ids_b.tolist())) != b"".join(texts):
            whole = np.array([t == b"".join(map(self.bytes_b.__getitem__, b)) for t, b in zip(texts, found_b)])
            ids_a, ids_b = ids_a[np.repeat(whole, n_a)], ids_b[np.repeat(whole, n_b)]
            n_a, n_b = n_a * whole, n_b * whole
        # All pieces lie end to end in both arrays, so an end names its piece as well.
        _, at_a, at_b = np.intersect1d(np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b]),
                                       assume_unique=True, return_indices=True)
        links = np.diff(np.searchsorted(at_a, np.cumsum(n_a)), prepend=0)
        if self.strings:
            self.groups += self.write(ids_a, at_a, ids_b, at_b, links)
        self.n_a, self.n_b = np.append(self.n_a, n_a), np.append(self.n_b, n_b)
        self.whole = np.append(self.whole, whole)
        return self.pairs.of(ids_a[at_a].astype(np.uint64) << np.uint64(32) | ids_b[at_b].astype(np.uint64)), links

    def write(self, ids_a: np.ndarray, at_a: np.ndarray, ids_b: np.ndarray, at_b: np.ndarray, links: np.ndarray) -> list[bytes]:
        """The groups of each piece; ``at_a`` and ``at_b`` are the last tokens of each group, ``links`` their number per piece."""
        codes = np.zeros(len(ids_a) + len(ids_b), np.int64)
        # In the order written, A's half of a group comes after all earlier groups, B's half after A's.
        i, j = np.arange(len(ids_a)), np.arange(len(ids_b))
        group = np.searchsorted(at_a, i)
        codes[i + np.append(0, at_b + 1)[group]] = 2 * ids_a + np.isin(i, at_a, assume_unique=True)
        place_b = j + at_a[np.searchsorted(at_b, j)] + 1
        codes[place_b] = 2 * (len(self.length_a) + ids_b) + np.isin(j, at_b, assume_unique=True)
        written = list(map(self.strings.__getitem__, codes.tolist()))
        ends = np.append(0, at_a + at_b + 2)[np.cumsum(links)].tolist()
        return [b"".join(written[i:j]) for i, j in zip([0, *ends], ends)]

    def texts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Blocks of documents with the numbers of their pieces and where each document's begin.
        A document without text, or with a piece that isn't whole, has none."""
        for rows, texts in text_blocks(batches):
            pieces = [spaced_pieces(t.decode()) if t else [] for t in texts]
            numbers = self.numbers([p for text in pieces for p in text])
            starts = starts_of([len(p) for p in pieces])
            whole = sum_runs(~self.whole[numbers], starts) == 0
            yield rows, numbers[np.repeat(whole, np.diff(starts))], starts_of(np.diff(starts) * whole)


def slices(counts: np.ndarray, task: int) -> pa.RecordBatch:
    """The parts of a count vector that aren't all zero."""
    parts = [(i // SLICE, counts[i : i + SLICE]) for i in range(0, len(counts), SLICE) if counts[i : i + SLICE].any()]
    return pa.RecordBatch.from_pydict({
        "node": pa.array([task] * len(parts), pa.int64()), "slice": pa.array([i for i, _ in parts], pa.int64()),
        "counts": pa.array([c.tobytes() for _, c in parts], pa.binary())})


def tree_sum(vectors: DataFrame, levels: int = 2) -> DataFrame:
    """Add up vectors given in slices: first those of up to ``FAN_IN`` neighbouring tasks, then of these
    groups, and so on; the last level adds up all that are left. A task holds one slice at a time."""

    def add(batches):
        key, total = None, None
        for batch in batches:
            for node, part, counts in zip(*(batch.column(c).to_pylist() for c in ("node", "slice", "counts"))):
                if key != (node, part):
                    if key:
                        yield row(key, total)
                    key, total = (node, part), np.frombuffer(counts, np.int64).copy()
                else:
                    total += np.frombuffer(counts, np.int64)
        if key:
            yield row(key, total)

    def row(key, total):
        return pa.RecordBatch.from_pydict({"node": [key[0]], "slice": [key[1]], "counts": [total.tobytes()]})

    for level in range(levels):
        node = F.lit(0).cast("long") if level == levels - 1 else F.floor(F.col("node") / FAN_IN)
        vectors = vectors.withColumn("node", node).repartition("node", "slice").sortWithinPartitions("node", "slice") \
            .mapInArrow(add, vectors.schema)
    return vectors


def align_tokens(docs: DataFrame, definition_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Align the tokens of every whole text in two vocabularies: columns of ``ALIGNED``.

    A is a byte-level vocabulary (a tokenizers file, default ``byte_bpe_50k.json``
    in ``$TOKENIZER_DIR``), B one of pieces with byte fallback (a sentencepiece
    model, default ``piece_bpe_32k.model``). Both read the text with one space
    before it; names of special tokens inside a text are plain text.

    ``n_a`` and ``n_b`` count its tokens, ``n_links`` the places where tokens of
    both end together, which also cut them into ``n_groups`` groups. The count of
    a pair of ids is how often it is linked in all of ``docs``; ``count_sum`` adds
    up the counts of a text's links, and ``n_best`` is how many of them have the
    highest count of their B id. ``groups_sha256`` digests the groups, written
    ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that B doesn't give back byte by byte, has no
    tokens: all its numbers are 0 and the digest is empty. Repeated rows count
    each time and have a result each.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(definition_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(model_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    vocabularies = Vocabularies(definition, model)
    pairs = PairNumbers(vocabularies.possible_pairs())
    size = len(pairs.keys)

    def count(batches):
        table = AlignedPieces(vocabularies, pairs)
        counts = np.zeros(size, np.int64)
        for _, numbers, _ in table.texts(batches):
            times = np.bincount(numbers, minlength=len(table.lengths))
            counts += np.bincount(table.ids, weights=np.repeat(times, table.lengths), minlength=size).astype(np.int64)
        yield slices(counts, TaskContext.get().partitionId())

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    total = np.zeros(size, np.int64)
    # At most one row per slice: the vector is as long as the vocabularies allow, whatever the corpus.
    for part in tree_sum(texts.mapInArrow(count, "node long, slice long, counts binary")).collect():
        found = np.frombuffer(part["counts"], np.int64)
        total[part["slice"] * SLICE : part["slice"] * SLICE + len(found)] = found
    id_b = (pairs.keys & np.uint64(2**32 - 1)).astype(np.int64)
    highest = np.zeros(int(id_b.max()) + 1, np.int64)
    np.maximum.at(highest, id_b, total)
    best = total == highest[id_b]

    def look_up(batches):
        table = AlignedPieces(vocabularies, pairs, written=True)
        for rows, numbers, starts in table.texts(batches):
            links = starts_of(table.lengths)
            per_piece = {"n_a": table.n_a, "n_b": table.n_b, "n_groups": table.lengths, "n_links": table.lengths,
                         "n_best": sum_runs(best[table.ids], links), "count_sum": sum_runs(total[table.ids], links)}
            groups = list(map(table.groups.__getitem__, numbers.tolist()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), **{name: sum_runs(of[numbers], starts) for name, of in per_piece.items()},
                "groups_sha256": [hashlib.sha256(b"".join(groups[i:j])[:-1]).hexdigest() if j > i else ""
                                  for i, j in zip(starts[:-1].tolist(), starts[1:].tolist())],
            })

    return texts.mapInArrow(look_up, ALIGNED)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of the ``documents`` table."""
    return align_tokens(load(spark, folder, "documents"))
