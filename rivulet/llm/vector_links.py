"""Near-duplicate vectors by rotated binary codes with correction factors.

Vectors are turned by random rotations and kept as the signs of the result. The
sign vector points nearly where the rotated vector does; how nearly is stored
with it as a factor. Divided by that factor, the product of a code with another
rotated vector estimates their cosine without bias, with a known spread. Only
pairs whose upper confidence bound reaches the threshold are worked out exactly.

Runs of code bits also serve as lookup keys, so that only vectors that agree in
at least one run meet.
"""

from __future__ import annotations

from functools import lru_cache
from math import ceil, log, log2, acos, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.groups import across, block_pairs, edges_of, map_pairs, shared_buckets
from rivulet.operators.components import connected_components
from rivulet.session import staged
from rivulet.sources.tables import load

#: Share of pairs exactly at the threshold that no lookup key brings together.
MISSED = 0.002

#: Standard deviations of the confidence bound.
CONFIDENCE = 5.0

#: Rows of a block, and rows up to which small groups are compared in one step.
BLOCK_ROWS, STEP_ROWS = 1000, 200


@lru_cache(maxsize=8)
def rotations(dimensions: int, bits: int, seed: int = 4) -> np.ndarray:
    """Random rotations side by side, with at least ``bits`` columns. A task needs the same ones for every bucket."""
    rng = np.random.default_rng(seed)
    turns = [np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0] for _ in range(ceil(bits / dimensions))]
    return np.concatenate(turns, axis=1)


def key_shape(rows: int, threshold: float) -> tuple[int, int]:
    """Bits of a lookup key and number of keys for a group of ``rows`` vectors.

    Keys grow with the logarithm of the rows, so that a bucket of unlike vectors
    stays small. Their number follows from the chance that two vectors at the
    threshold agree in a bit.
    """
    bits = max(12, ceil(log2(max(rows, 1) / 256)))
    agree = (1 - acos(threshold) / pi) ** bits
    return bits, ceil(log(MISSED) / log(1 - agree))


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as unit rows in double precision; zeros after shorter ones leave cosines as they are."""
    lengths = np.asarray(pc.list_value_length(column))
    rows = np.zeros((len(column), lengths.max()))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.asarray(pc.list_flatten(column))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def similar(vectors: np.ndarray, threshold: float, wanted: np.ndarray) -> np.ndarray:
    """Which ``wanted`` pairs have a cosine of at least ``threshold``."""
    turned = vectors @ rotations(vectors.shape[1], 256)
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    size = turned.shape[1]
    codes = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(size)
    factor = (codes * turned).sum(axis=1)
    estimate = (codes @ turned.T) / factor[:, None]
    spread = np.sqrt((1 - factor**2) / factor**2 / max(vectors.shape[1] - 1, 1))
    first, second = np.nonzero(np.triu(wanted & (estimate + CONFIDENCE * spread[:, None] >= threshold), 1))
    out = np.zeros(wanted.shape, bool)
    for start in range(0, len(first), 20_000):
        a, b = first[start : start + 20_000], second[start : start + 20_000]
        exact = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
        out[a[exact], b[exact]] = out[b[exact], a[exact]] = True
    return out


def with_keys(distinct: DataFrame, bits: int, keys: int) -> DataFrame:
    """Add the array ``keys``: runs of code bits together with the vector's ``pool``."""

    def run(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch.column("embedding")).to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                turn = rotations(int(length), bits * keys)[:, : bits * keys]
                signs = (unit_rows(rows.column("embedding")) @ turn >= 0).reshape(-1, keys, bits)
                runs = signs.astype(np.int64) @ (1 << np.arange(bits, dtype=np.int64))
                offsets = np.arange(0, runs.size + 1, keys, dtype=np.int32)
                yield pa.RecordBatch.from_pydict({"vec_id": rows.column("vec_id"), "pool": rows.column("pool"),
                                                  "runs": pa.ListArray.from_arrays(offsets, runs.ravel())})

    coded = distinct.select("vec_id", "pool", "embedding").mapInArrow(run, "vec_id long, pool long, runs array<long>")
    return coded.select("vec_id", F.posexplode("runs").alias("number", "run"), "pool") \
        .select("vec_id", F.xxhash64("pool", "number", "run").alias("key"))


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """One row per vector: ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal ``label`` are linked when their cosine is at least
    ``threshold``. A null label, and a vector that is null, zero or holds a
    null, infinite or undefined number, is linked with nothing; neither are
    vectors of different lengths. ``component_id`` is the smallest ``vec_id``
    reachable, and only that vector is kept. Repeated rows are linked as copies
    of each other and then reported once per ``vec_id``.
    """
    ids = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = ids.filter("label is not null and embedding is not null").filter(finite) \
        .filter(F.exists("embedding", lambda x: x != 0)).withColumn("pool", F.xxhash64("label", F.size("embedding")))
    # Equal vectors are linked through the smallest of them, which stands for all.
    equal = staged(usable.groupBy("pool", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "equal-vectors")
    repeated = equal.filter("copies > 1").withColumnRenamed("vec_id", "first")
    members = usable.join(repeated, ["pool", "embedding"]).select("vec_id", "first")

    largest = equal.groupBy("pool").count().agg(F.max("count")).first()[0] or 0
    shared = shared_buckets(with_keys(equal, *key_shape(largest, threshold)), "vec_id")

    def connect(table: pa.Table) -> pa.RecordBatch:
        return edges_of(table.column("vec_id").to_numpy(),
                        similar(unit_rows(table.column("embedding")), threshold, across(table)))

    blocks = block_pairs(shared.join(equal.select("vec_id", "embedding"), "vec_id"), "key", "vec_id", BLOCK_ROWS)
    found = staged(connected_components(map_pairs(blocks.select("pair", "side", "same", "vec_id", "embedding"), connect,
                                                  "a long, b long", STEP_ROWS)), "vector-components")

    def count(table: pa.Table) -> pa.RecordBatch:
        links = similar(unit_rows(table.column("embedding")), threshold, across(table))
        return pa.RecordBatch.from_pydict({"vec_id": table.column("vec_id").to_numpy(),
                                           "others": links @ table.column("copies").to_numpy()})

    # Within a component every pair is looked at once, so links can be counted.
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    together = found.join(sizes, "component").withColumnRenamed("node", "vec_id").join(equal.drop("pool"), "vec_id")
    pairs = block_pairs(together, "component", "vec_id", BLOCK_ROWS)
    links = map_pairs(pairs.select("pair", "side", "same", "vec_id", "embedding", "copies"), count,
                      "vec_id long, others long", STEP_ROWS).groupBy("vec_id").agg(F.sum("others").alias("others"))

    of_first = equal.join(links, "vec_id", "left").join(found.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        F.col("vec_id").alias("first"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    first_of = members.groupBy("vec_id").agg(F.min("first").alias("first"))
    return ids.select("vec_id").distinct().join(first_of, "vec_id", "left") \
        .withColumn("first", F.coalesce("first", "vec_id")).join(of_first, "first", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the ``embeddings`` table."""
    return link_vectors(load(spark, folder, "embeddings"))
