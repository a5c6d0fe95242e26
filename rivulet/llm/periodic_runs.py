"""Periodic runs in texts: stretches of words that repeat themselves at a fixed distance.

A run with period ``q`` shows as a diagonal of matches: word after word equals
the one ``q`` places earlier. Texts are read once from left to right; at each
place the latest earlier occurrence extends the match length of its lag, and when
the lag changes, the diagonal has ended and gives a run if it is long enough.

A frequent word has very many earlier occurrences, nearly all of no use. Places
are therefore compared by windows of words instead of single ones. Where a window
is as long as a run's period, the latest earlier occurrence inside the run lies
exactly one period back, as a nearer one would give the run a smaller period. One
diagonal at a time is then enough for all periods up to the window's length, and
longer periods are found with windows of twice the length. A text of ``n`` words
takes about ``log n`` such passes, however repetitive it is; most take one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.near_duplicates import ODD, WordHashes
from rivulet.llm.text import mixed, starts_of, text_blocks, words

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3

#: Words of the shortest window: the fewest matches that a run has on its diagonal.
WINDOW = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS

RUNS = "array<struct<start: long, length: long, period: long>>"
RUN_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def wider(names: np.ndarray, by: int) -> np.ndarray:
    """Names of windows that are ``by`` words longer, from those of two overlapping ones."""
    return mixed(names[: max(len(names) - by, 0)] * ODD + names[by:])


def window_names(codes: np.ndarray) -> np.ndarray:
    """A number for the ``WINDOW`` words from each place on; equal windows have equal numbers."""
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        codes, width = wider(codes, step), width + step
    return codes


def lags(names: np.ndarray) -> np.ndarray:
    """Distance from each place to the latest earlier one with the same name; 0 without one."""
    order = np.argsort(names, kind="stable")
    again = np.flatnonzero(names[order[1:]] == names[order[:-1]]) + 1
    out = np.zeros(len(names), np.int64)
    out[order[again]] = order[again] - order[again - 1]
    return out


def runs_of(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of one text, given a number per word: (start, length, period), by start and period."""
    found, names, width, shortest = [], window_names(codes), WINDOW, 0
    while len(names) and LEAST_PERIODS * shortest < len(codes):
        lag = lags(names)
        if not lag.any():
            break
        first = np.flatnonzero(np.concatenate(([True], lag[1:] != lag[:-1])))
        last, period = np.append(first[1:], len(lag)) - 1, lag[first]
        length = last + width - first + period
        long = (period > shortest) & (period <= width) & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        found += zip((first - period)[long].tolist(), length[long].tolist(), period[long].tolist())
        names, width, shortest = wider(names, width), 2 * width, width
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of several texts hold a window of words twice; only these can have runs."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    # The number of the text is part of each word's, so that windows match inside one text only.
    names = window_names(mixed(codes + text.astype(np.uint64) * ODD))
    again = np.flatnonzero(lags(names))
    again = again[text[again] == text[again + WINDOW - 1]]
    return np.unique(text[again])


def collapse(found: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run its first period stays."""
    edge = np.zeros(len(found) + 1, np.int64)
    for start, length, period in runs:
        edge[start + period] += 1
        edge[start + length] -= 1
    return [found[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``runs`` and ``collapsed``.

    A run is a stretch of at least 24 words that repeats itself three times or
    more: words one period apart are equal, the period is the smallest such
    distance, and no neighbouring word continues it. ``runs`` lists start (word
    number from 0), length and period; runs may overlap. ``collapsed`` is the
    text's words joined by single spaces, without those that a run repeats after
    its first period. A null, empty or blank text has no runs and collapses to an
    empty one. Each row has its own result, also where rows or ids are repeated.
    """

    def run(batches):
        hashes = WordHashes()
        for rows, texts in text_blocks(batches):
            split = [words(t, lower=False) for t in texts]
            starts = starts_of([len(w) for w in split])
            codes = hashes.of([w for text in split for w in text])
            runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
            for i in repeating(codes, starts):
                runs[i] = runs_of(codes[starts[i] : starts[i + 1]])
                if runs[i]:
                    split[i] = collapse(split[i], runs[i])
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "runs": pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], RUN_TYPE),
                "collapsed": pa.array([b" ".join(w) for w in split], pa.binary()).cast(pa.string()),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest ratio of length to period
    (``exponent_milli``, in thousandths); ties go to the smallest start, then
    period. Its columns are null without a run. See :func:`periodic_runs`.
    """
    def before(a, b):
        longer = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(longer != 0, F.signum(longer)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])) \
            .otherwise(F.signum(a["period"] - b["period"])).cast("int")

    best = F.get(F.array_sort("runs", before), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
