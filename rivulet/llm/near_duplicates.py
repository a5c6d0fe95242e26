"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's signature has 28 MinHash values of 16 bits. It is split into 7 chunks
of 4 values. If two signatures differ in at most 13 values, then by the pigeonhole
principle at least one chunk differs in at most one: each chunk is looked up four
times, every time without one of its values. All pairs within that distance meet.

Pairs that differ in up to 17 values meet as well if one chunk agrees well enough,
and are candidates too. At a shingle similarity of 0.8 signatures differ in 6 values
on average; no chunk matches in one pair of 150,000, and over 17 values differ in one
of two million. Candidates are confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.groups import across, block_pairs, edges_of, map_pairs, shared_buckets
from rivulet.llm.text import mixed, starts_of, text_blocks, words
from rivulet.operators.components import connected_components
from rivulet.session import staged
from rivulet.sources.tables import load

CHUNKS, CHUNK_VALUES = 7, 4
VALUES = CHUNKS * CHUNK_VALUES

#: Values in which the signatures of candidates may differ.
DISTANCE = 17

#: Numbers of 64 bits in the bitmap of candidates. It has the same size for any number of documents.
BITMAP_WORDS = 1 << 18

#: Rows of a block when signatures and when full texts are compared, and rows up
#: to which small groups of signatures are compared in one step.
SIGNATURE_BLOCK, TEXT_BLOCK, SIGNATURE_STEP = 1000, 250, 200

ODD = np.uint64(0x9E3779B97F4A7C15)

SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature binary, keys array<long>"


class WordHashes(dict):
    """64-bit hashes of words, each worked out once."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, found: list[bytes]) -> np.ndarray:
        if len(self) > 500_000:
            self.clear()
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def shingles(text: bytes, width: int, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of ``width`` words as sorted 64-bit hashes.

    A shorter text is one shingle, one without words has none.
    """
    h = hashes.of(words(text))
    n = max(min(len(h), 1), len(h) - width + 1)
    found = np.zeros(n, np.uint64)
    for i in range(min(width, len(h))):
        found = mixed(found * ODD + h[i : i + n])
    return np.unique(found)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set fingerprint, signature and lookup keys of every whole text."""

    def run(batches):
        hashes = WordHashes()
        salts = mixed(np.arange(1, VALUES + 1, dtype=np.uint64))
        for rows, texts in text_blocks(batches):
            sets = [shingles(t, width, hashes) for t in texts]
            sizes = np.array([len(s) for s in sets])
            some = np.flatnonzero(sizes)
            values = np.zeros((len(sets), VALUES), np.uint64)
            prints = np.zeros((len(sets), 2), np.uint64)
            if len(some):
                everything, first = np.concatenate(sets), starts_of(sizes[some])[:-1]
                for i, salt in enumerate(salts):
                    values[some, i] = np.minimum.reduceat(mixed(everything ^ salt), first)
                prints[some, 0] = np.add.reduceat(everything, first)
                prints[some, 1] = np.add.reduceat(mixed(everything), first)
            signature = mixed(values).astype(np.uint16)
            keys = []
            for chunk in range(CHUNKS):
                for left_out in range(CHUNK_VALUES):
                    key = np.full(len(sets), chunk * CHUNK_VALUES + left_out, np.uint64)
                    for i in range(CHUNK_VALUES):
                        if i != left_out:
                            key = key << np.uint64(16) | signature[:, chunk * CHUNK_VALUES + i]
                    keys.append(key.view(np.int64))
            offsets = np.concatenate(([0], np.cumsum((sizes > 0) * len(keys)))).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "n_shingles": sizes,
                "set_a": prints[:, 0].view(np.int64) if len(sets) else [],
                "set_b": prints[:, 1].view(np.int64) if len(sets) else [],
                "signature": [s.tobytes() for s in signature],
                "keys": pa.ListArray.from_arrays(offsets, np.stack(keys, axis=1)[some].ravel()),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SKETCH)


def candidate_edges(distinct: DataFrame) -> DataFrame:
    """Connect documents with different shingle sets whose signatures are within the distance."""
    rows = shared_buckets(distinct.select("doc_id", F.explode("keys").alias("key")), "doc_id") \
        .join(distinct.select("doc_id", "signature"), "doc_id")

    def compare(table: pa.Table) -> pa.RecordBatch:
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
        differ = np.zeros((len(signature),) * 2, np.uint8)
        for value in signature.T:
            differ += value[:, None] != value[None, :]
        return edges_of(table.column("doc_id").to_numpy(), (differ <= DISTANCE) & across(table))

    blocks = block_pairs(rows, "key", "doc_id", SIGNATURE_BLOCK)
    return map_pairs(blocks.select("pair", "side", "same", "doc_id", "signature"), compare, "a long, b long",
                     SIGNATURE_STEP)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of any two sets, as products of 0/1 columns, a slice of columns at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1  # all others lie in one set alone
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        here = slice(*np.searchsorted(column, [start, start + 4096]))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[here], column[here] - start] = 1
        out += part @ part.T
    return out


def possible_members(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most rows whose ``doc_id`` isn't the ``node`` of a row of ``ids``.

    Each id sets one bit of a bitmap that all tasks get (at most ``BITMAP_WORDS``
    rows). Rows whose bit another id has set stay too, so a join must follow; it
    only has fewer texts to move.
    """
    def place(c: str) -> Column:
        return F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(64 * BITMAP_WORDS))

    bits = ids.select(place("node").alias("at")).groupBy(F.floor(F.col("at") / 64).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("_bits"))
    placed = docs.withColumn("_at", place("doc_id")).withColumn("_of", F.floor(F.col("_at") / 64))
    return placed.join(F.broadcast(bits), F.col("_of") == F.col("_word")) \
        .filter("getbit(_bits, cast(_at % 64 as int)) = 1").select(*docs.columns)


def confirmed_edges(docs: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges between documents of one candidate component whose full shingle sets are similar enough."""
    counted = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    rows = possible_members(docs.select(F.col("doc_id").cast("long"), "text"), candidates).join(
        candidates.join(counted, "component").withColumnRenamed("node", "doc_id"), "doc_id")

    def compare(table: pa.Table) -> pa.RecordBatch:
        hashes = WordHashes()
        sets = [shingles(t or b"", width, hashes) for t in table.column("text").cast(pa.binary()).to_pylist()]
        sizes, shared = np.array([len(s) for s in sets], float), shared_counts(sets)
        union = sizes[:, None] + sizes[None, :] - shared
        return edges_of(table.column("doc_id").to_numpy(), (100 * shared >= percent * union) & across(table))

    blocks = block_pairs(rows, "component", "doc_id", TEXT_BLOCK)
    return map_pairs(blocks.select("pair", "side", "same", "doc_id", "text"), compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` % of their union. ``component_id`` is the smallest
    ``doc_id`` reachable over links; only that document is kept. Null and empty
    texts are linked with nothing. Repeated rows of one ``doc_id`` are one
    document, represented by the largest of their texts' sets.
    """
    found = staged(sketches(docs, width), "sketches")
    sets = ["n_shingles", "set_a", "set_b"]
    # Documents with equal sets are linked through the smallest of them, which stands for all.
    groups = staged(found.filter("n_shingles > 0").groupBy(*sets).agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "equal-sets")
    copies = found.select("doc_id", *sets).join(groups.filter("copies > 1"), sets).select("doc_id", "first")
    distinct = found.join(groups.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    candidates = connected_components(candidate_edges(distinct))
    links = confirmed_edges(docs, candidates, width, percent).union(copies)
    classes = connected_components(links)
    joined = found.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")) \
        .join(classes, F.col("doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table on 4-word shingles."""
    return near_duplicates(load(spark, folder, "documents"), width=4)
