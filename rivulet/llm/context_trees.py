"""Scoring texts by context-tree weighting over bytes.

Each byte is predicted bit by bit. A bit's probability depends on the bits
before it in the byte and on up to five bytes before that. Every context, from
the empty one to the longest, keeps a Krichevsky-Trofimov estimate (zeros and
ones seen, half added to each), and context-tree weighting mixes the estimates
of all depths by how well each predicted the training text.

The statistics are counts of runs of six bytes over all training texts. Spark
adds them up and works out the mixed probability of every run that occurs in any
text. Scoring then sums these values. The most frequent runs and words travel to
the tasks in tables of fixed size; the others are joined.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.language import held_out
from rivulet.llm.text import mixed, starts_of, sum_runs, text_blocks, words
from rivulet.session import staged
from rivulet.sources.tables import load

DEPTH = 5
END = b"\n"

#: Entries of the tables that every task gets: 24 MB of runs and about 10 MB of words.
FREQUENT_RUNS, FREQUENT_WORDS = 2_000_000, 400_000

#: A task merges its counts of runs when it holds so many, and later twice as many as different ones.
MERGED_RUNS = 1_500_000


def byte_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The run at each byte of the texts, and the number of bytes per text.

    A text is its words with single spaces between them and an end. A run is the
    byte in the lowest place and the five before it above, nearest first; before
    a text there are ends.
    """
    joined = [END * DEPTH + b" ".join(t) + END for t in texts]
    data = np.frombuffer(b"".join(joined), np.uint8).astype(np.int64)
    run = data.copy()
    for back in range(1, DEPTH + 1):
        run[back:] |= data[:-back] << (8 * back)
    lengths = np.array([len(j) for j in joined])
    first = starts_of(lengths)[:-1]
    inside = np.ones(len(run), bool)
    for i in range(DEPTH):
        inside[first + i] = False
    return run[inside], lengths - DEPTH


def added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys."""
    every, weight = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, weight = every[order], weight[order]
    first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))) if len(every) else np.zeros(0, np.int64)
    return every[first], np.add.reduceat(weight, first) if len(first) else weight


def count_text(docs: DataFrame) -> DataFrame:
    """Words and byte runs of all texts with their counts in training texts.

    Rows have either ``word`` or ``run``. Runs that only held-out texts have
    count 0. Each task adds up its own texts first.
    """

    def run(batches):
        found: Counter = Counter()
        keys, counts, size, most = [], [], 0, MERGED_RUNS
        for rows, texts in text_blocks(batches):
            training = np.array(rows.column("training").to_pylist(), bool)
            split = [words(t) for t in texts]
            for t, use in zip(split, training):
                if use:
                    found.update(t)
                    found[END] += 1
            runs, lengths = byte_runs(split)
            use = np.repeat(training, lengths)
            for part, weight in ((runs[use], 1), (runs[~use], 0)):
                key, count = np.unique(part, return_counts=True)
                keys.append(key)
                counts.append(count * weight)
                size += len(key)
            if size > most:
                key, count = added(keys, counts)
                keys, counts, size, most = [key], [count], len(key), max(MERGED_RUNS, 2 * len(key))
        if keys:
            key, count = added(keys, counts)
            for i in range(0, len(key), 100_000):
                part = key[i : i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.nulls(len(part), pa.binary()), pa.array(part),
                                                  pa.array(count[i : i + 100_000])], ["word", "run", "n"])
        listed = list(found.items())
        for i in range(0, len(listed), 100_000):
            part = listed[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in part], pa.binary()), pa.nulls(len(part), pa.int64()),
                                              pa.array([n for _, n in part], pa.int64())], ["word", "run", "n"])

    return docs.select("text", "training").mapInArrow(run, "word binary, run long, n long")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series above 8."""
    shift = np.zeros_like(x)
    for i in range(8):
        shift += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimate gives to all bits seen in a context."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def mixing_share(own: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    """Weight of a context's own estimate against those of longer contexts."""
    return 1 / (1 + np.exp(np.clip(deeper - own, -700, 700)))


class Level:
    """All contexts of one depth for one bit of a byte, given a run per row."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray, depth: int, bit: int):
        byte = runs & 255
        #: The bits before this one, with a leading 1 that tells how many there are.
        self.prefix = 1 << bit | byte >> (8 - bit)
        value = byte >> (7 - bit) & 1
        context = (runs >> 8) & ((1 << 8 * depth) - 1)
        _, self.first, self.node = np.unique(context << 8 | self.prefix, return_index=True, return_inverse=True)
        total = np.bincount(self.node, counts)
        ones = np.bincount(self.node, counts * value)
        self.zeros, self.ones, self.seen = total - ones, ones, total > 0
        self.estimate = (np.where(value == 1, ones[self.node], self.zeros[self.node]) + 0.5) / (total[self.node] + 1)


def bottom_up(runs: np.ndarray, counts: np.ndarray, bit: int) -> tuple[Level, np.ndarray, np.ndarray]:
    """Mix the longest contexts down to depth 2: the depth-2 contexts, their log weighted probability, and each row's prediction."""
    level = Level(runs, counts, DEPTH, bit)
    weighted = block_probability(level.zeros, level.ones)
    prediction = level.estimate
    for depth in range(DEPTH - 1, 1, -1):
        above = Level(runs, counts, depth, bit)
        deeper = np.bincount(above.node[level.first], weighted, minlength=len(above.zeros))
        own = block_probability(above.zeros, above.ones)
        share = mixing_share(own, deeper)[above.node]
        # A context that training never saw ends the path.
        mix = np.where(level.seen[level.node], share * above.estimate + (1 - share) * prediction, above.estimate)
        level, weighted, prediction = above, np.logaddexp(own, deeper) - np.log(2), mix
    return level, weighted, prediction


class TopContexts:
    """The contexts of one byte and of none: at most 256 x 255, whatever the corpus."""

    def __init__(self, rows: list):
        self.zeros, self.ones, deeper = (np.zeros((2, 256, 256)) for _ in range(3))
        for last, prefix, zeros, ones, weighted in rows:
            self.zeros[1, last, prefix], self.ones[1, last, prefix], deeper[1, last, prefix] = zeros, ones, weighted
        self.zeros[0], self.ones[0] = self.zeros[1].sum(axis=0), self.ones[1].sum(axis=0)
        own = block_probability(self.zeros, self.ones)
        deeper[0] = np.where(self.zeros[1] + self.ones[1] > 0, np.logaddexp(own[1], deeper[1]) - np.log(2), 0).sum(axis=0)
        self.share = mixing_share(own, deeper)

    def mix(self, runs: np.ndarray, bit: int, seen: np.ndarray, prediction: np.ndarray) -> np.ndarray:
        """Carry predictions of depth 2 up to the root."""
        byte = runs & 255
        prefix, value = 1 << bit | byte >> (8 - bit), byte >> (7 - bit) & 1
        for depth in (1, 0):
            at = (depth, runs >> 8 & 255 if depth else 0, prefix)
            zeros, ones, share = self.zeros[at], self.ones[at], self.share[at]
            estimate = (np.where(value == 1, ones, zeros) + 0.5) / (zeros + ones + 1)
            prediction = np.where(seen, share * estimate + (1 - share) * prediction, estimate)
            seen = zeros + ones > 0
        return prediction


def run_values(runs: DataFrame) -> DataFrame:
    """The log10 probability of the last byte of every run, after the bytes before it: ``run``, ``n``, ``value``.

    Runs that share their two nearest context bytes go to one task, which can
    mix all deeper contexts on its own.
    """
    placed = runs.repartition(F.shiftright("run", 8).bitwiseAND(0xFFFF))

    def whole(batches) -> tuple[np.ndarray, np.ndarray]:
        held = [(b.column("run").to_numpy(), b.column("n").to_numpy()) for b in batches]
        return tuple(np.concatenate(c) if held else np.zeros(0, np.int64) for c in (zip(*held) if held else ((), ())))

    def summarise(batches):
        keys, counts = whole(batches)
        for bit in range(8 if len(keys) else 0):
            level, weighted, _ = bottom_up(keys, counts, bit)
            seen = np.flatnonzero(level.seen)
            first = level.first[seen]
            yield pa.RecordBatch.from_pydict({
                "last": keys[first] >> 8 & 255, "prefix": level.prefix[first], "zeros": level.zeros[seen],
                "ones": level.ones[seen], "weighted": weighted[seen]})

    summed = placed.mapInArrow(summarise, "last long, prefix long, zeros double, ones double, weighted double") \
        .groupBy("last", "prefix").agg(F.sum("zeros"), F.sum("ones"), F.sum("weighted"))
    top = TopContexts(summed.collect())

    def evaluate(batches):
        keys, counts = whole(batches)
        if len(keys):
            value = np.zeros(len(keys))
            for bit in range(8):
                level, _, prediction = bottom_up(keys, counts, bit)
                value += np.log10(top.mix(keys, bit, level.seen[level.node], prediction))
            yield pa.RecordBatch.from_pydict({"run": keys, "n": counts, "value": value})

    return placed.mapInArrow(evaluate, "run long, n long, value double")


class Lookup:
    """Values by 64-bit key for whole arrays of keys: three hash tables, then a sorted rest."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        for salt in range(3):
            bits = max(4, len(keys).bit_length())
            filled, first = np.unique(self.slots(keys, salt, bits), return_index=True)
            held, value = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.float32)
            held[filled], value[filled] = keys[first], values[first]
            self.tables.append((bits, held, value))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], values[rest]
        order = np.argsort(keys)
        self.rest, self.rest_values = np.append(keys[order], 2**62), np.append(values[order], 0)

    @staticmethod
    def slots(keys: np.ndarray, salt: int, bits: int) -> np.ndarray:
        return (mixed(keys.view(np.uint64) + np.uint64(salt << 56)) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and the places of keys without one."""
        out = np.zeros(len(keys))
        left = np.arange(len(keys))
        for salt, (bits, held, value) in enumerate(self.tables):
            slot = self.slots(keys[left], salt, bits)
            hit = held[slot] == keys[left]
            out[left[hit]] = value[slot[hit]]
            left = left[~hit]
        at = np.searchsorted(self.rest, keys[left])
        hit = self.rest[at] == keys[left]
        out[left[hit]] = self.rest_values[at[hit]]
        return out, left[~hit]


def score_texts(docs: DataFrame, frequent_runs: int = FREQUENT_RUNS, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Score every whole text with a model of the rows whose column ``training`` is true.

    Returns per row ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (words on their own, half added to every
    count) and ``score`` (context-tree weighting); both are log10 probabilities
    of the lower-cased words and an end. A null text is empty: one end. Repeated
    rows are scored, and learned from, one by one. Without training texts, words
    are all unknown and bits even.
    """
    counted = staged(count_text(docs), "text-counts")
    of_words = staged(counted.filter("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    of_runs = staged(run_values(counted.filter("run is not null").groupBy("run").agg(F.sum("n").alias("n"))), "run-values")
    total, kinds = of_words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    common = of_words.orderBy(F.desc("n"), "word").limit(frequent_words).toArrow()
    numbers = {w: i for i, w in enumerate(common.column("word").to_pylist())}
    logs = np.log10(np.append(common.column("n").to_numpy(), 0) + 0.5)
    often = of_runs.orderBy(F.desc("n"), "run").limit(frequent_runs).toArrow()
    context = docs.sparkSession.sparkContext
    tables = context.broadcast((numbers, logs, often.column("run").to_numpy(), often.column("value").to_numpy().astype(np.float32)))

    def run(batches):
        numbers, logs, keys, values = tables.value
        lookup = Lookup(keys, values)
        row = TaskContext.get().partitionId() << 33
        for rows, texts in text_blocks(batches):
            split = [words(t) + [END] for t in texts]
            sizes = np.array([len(s) for s in split])
            flat = [w for s in split for w in s]
            number = np.fromiter((numbers.get(w, -1) for w in flat), np.int64, len(flat))
            rare = np.flatnonzero(number < 0)
            base = np.where(number < 0, 0, logs[number])
            runs, lengths = byte_runs([s[:-1] for s in split])
            value, unknown = lookup.find(runs)
            ids = row + np.arange(len(texts))
            row += len(texts)
            starts, none = starts_of(sizes), pa.nulls(len(texts), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "row": ids, "doc_id": rows.column("doc_id"), "training": rows.column("training"), "n_tokens": sizes,
                "n_known": sum_runs(number >= 0, starts), "base": sum_runs(base, starts),
                "score": sum_runs(value, starts_of(lengths)), "word": pa.nulls(len(texts), pa.binary()), "run": none})
            # What the tables lack is looked up by joins.
            for places, per_text, kind in ((rare, sizes, "word"), (unknown, lengths, "run")):
                n = len(places)
                if n:
                    owner = np.searchsorted(starts_of(per_text), places, side="right") - 1
                    found = {"word": pa.nulls(n, pa.binary()), "run": pa.nulls(n, pa.int64())}
                    found[kind] = pa.array([flat[i] for i in places], pa.binary()) if kind == "word" else pa.array(runs[places])
                    yield pa.RecordBatch.from_pydict({
                        "row": ids[owner], "doc_id": pa.nulls(n, pa.int64()), "training": pa.nulls(n, pa.bool_()),
                        "n_tokens": np.zeros(n, np.int64), "n_known": np.zeros(n, np.int64), "base": np.zeros(n),
                        "score": np.zeros(n), **found})

    parts = staged(docs.select("doc_id", "text", "training").mapInArrow(
        run, "row long, doc_id long, training boolean, n_tokens long, n_known long, base double, score double, "
             "word binary, run long"), "text-scores")
    own = parts.filter("word is null and run is null").drop("word", "run")
    by_word = parts.filter("word is not null").select("row", "word").join(of_words, "word", "left").groupBy("row").agg(
        F.count("n").alias("known_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("base_rare"))
    by_run = parts.filter("run is not null").select("row", "run").join(of_runs, "run").groupBy("row").agg(
        F.sum("value").alias("score_rare"))
    zero = F.lit(0.0)
    each = F.log10(F.lit(total + 0.5 * (kinds + 1)))
    return own.join(by_word, "row", "left").join(by_run, "row", "left").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("known_rare", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base_rare", zero) - F.col("n_tokens") * each).alias("base_score"),
        (F.col("score") + F.coalesce("score_rare", zero)).alias("score"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table by a model of four fifths of it."""
    docs = load(spark, folder, "documents")
    return score_texts(docs.select(F.col("doc_id").cast("long"), "text", (~held_out(folds=5)).alias("training")))
