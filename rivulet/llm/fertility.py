"""Quality rules from tokeniser fertility.

A public sub-word vocabulary splits ordinary prose of a language into tokens of
a typical length and variety. Text that is not prose of that language (symbol
noise, shouting, encoded data, one phrase over and over) gives shorter tokens,
more byte fallbacks or an unusual token entropy. Each document gets these three
measures, and is rejected when they lie far outside what is usual in the band of
its language (its script, when the language is unknown) and length class.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text import starts_of, sum_runs, text_blocks
from rivulet.session import staged
from rivulet.sources.tables import load

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"

#: First code point of each range of letters, and the script it counts as.
SCRIPTS = [(0, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"), (0x590, "hebrew"),
           (0x600, "arabic"), (0x900, "indic"), (0xE00, "thai"), (0xE80, "other"), (0x3040, "kana"),
           (0x3100, "other"), (0x3400, "han"), (0xAC00, "hangul"), (0xD7B0, "other")]

METRICS = ("chars_per_token", "byte_share", "token_entropy")

#: Least quartile distance, so that a band of near-equal texts keeps its ordinary ones.
LEAST_SPREAD = {"chars_per_token": 0.04, "byte_share": 0.01, "token_entropy": 0.2}

MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, byte_share double, token_entropy double, band string")


def main_script(text: str) -> str:
    """The block that most letters of ``text`` belong to."""
    points = np.frombuffer("".join(re.findall(r"[^\W\d_]+", text)).encode("utf-32-le"), np.uint32)
    if not len(points):
        return "none"
    found = np.searchsorted([first for first, _ in SCRIPTS], points, side="right") - 1
    return SCRIPTS[np.bincount(found).argmax()][1]


def repeated_words(texts: list[list[bytes]], width: int = 5) -> np.ndarray:
    """Per text, the words inside windows of ``width`` words that the text holds twice or more."""
    starts = starts_of([len(t) for t in texts])
    out = np.zeros(len(texts), np.int64)
    n = int(starts[-1])
    if n < width:
        return out
    codes = np.fromiter((hash(w) for t in texts for w in t), np.int64, n).view(np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    key = owner[: n - width + 1].astype(np.uint64)
    for i in range(width):
        key = key * np.uint64(0x9E3779B97F4A7C15) + codes[i : n - width + 1 + i]
        key ^= key >> np.uint64(29)
    at = np.flatnonzero(owner[: n - width + 1] == owner[width - 1 :])
    key = key[at]
    ordered = np.sort(key)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return out
    place = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
    at = at[twice[place] == key]
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + width, -1)
    return sum_runs(np.cumsum(edge[:-1]) > 0, starts)


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def token_measures(pieces: list[list[int]], is_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: number of tokens, share of byte-fallback tokens, entropy of its tokens in bits."""
    counts = np.array([len(p) for p in pieces], np.int64)
    starts, some = starts_of(counts), np.maximum(counts, 1)
    ids = np.fromiter((i for p in pieces for i in p), np.int64, int(starts[-1]))
    fallback = sum_runs(is_byte[ids], starts) / some
    key = np.sort(np.repeat(np.arange(len(pieces)), counts) * len(is_byte) + ids)
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(key)))
    log_sum = np.bincount(key[first] // len(is_byte), weights=times * np.log2(times), minlength=len(pieces))
    return counts, fallback, np.maximum(np.log2(some) - log_sum / some, 0.0)


def measure(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Word, line and token measures of every whole text: columns of ``MEASURES``.

    ``model_path`` names a sentencepiece model with byte fallback (default:
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``). It is read once here and
    travels with the task (half a megabyte), so executors need no copy.
    A null or empty text has zero counts and measures. ``band`` is the column
    ``lang`` where ``docs`` has it and it is not null, else the text's script.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()

    def run(batches):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
        for rows, texts in text_blocks(batches):
            split = [t.split() for t in texts]
            strings = [t.decode() for t in texts]
            chars = np.array([len(s) for s in strings])
            n_tokens, fallback, entropy = token_measures(pieces.encode(strings, num_threads=1), is_byte)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "n_words": [len(w) for w in split],
                "word_chars": chars - [sum(t.count(c) for c in SPACES) for t in texts],
                "n_symbols": [sum(t.count(c) for c in SYMBOLS) for t in texts],
                "n_dup_lines": [duplicate_lines(t) for t in texts],
                "n_repeat_words": repeated_words(split),
                "n_tokens": n_tokens,
                "chars_per_token": chars / np.maximum(n_tokens, 1),
                "byte_share": fallback,
                "token_entropy": entropy,
                "band": [lang or ("latin" if len(t) < 1.3 * n else main_script(s))
                         for lang, t, s, n in zip(rows.column("lang").to_pylist(), texts, strings, chars)],
            })

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select(F.col("doc_id").cast("long"), "text", lang.alias("lang")).mapInArrow(run, MEASURES)


def usual_ranges(measured: DataFrame, least: int = 30) -> DataFrame:
    """The quartiles of each measure per ``band`` and ``length_class``.

    Documents with equal measures (copies) count once, so that a large group of
    copies does not set the range. A band with under ``least`` different
    documents takes the quartiles of its length class over all bands.
    """
    once = measured.filter("not base_failed").select("band", "length_class", *METRICS).distinct()
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000) for m in METRICS]
    own = once.groupBy("band", "length_class").agg(
        F.count(F.lit(1)).alias("n"), *[q.alias(f"own_{m}") for m, q in zip(METRICS, quartiles)])
    overall = once.groupBy("length_class").agg(*[q.alias(f"all_{m}") for m, q in zip(METRICS, quartiles)])
    return own.join(overall, "length_class").select("band", "length_class", *[
        F.when(F.col("n") >= least, F.col(f"own_{m}")).otherwise(F.col(f"all_{m}")).alias(f"usual_{m}")
        for m in METRICS])


def deviation(measure: str) -> Column:
    """Signed distance from the usual range, in quartile distances; 0 inside it."""
    value, low, high = F.col(measure), F.col(f"usual_{measure}")[0], F.col(f"usual_{measure}")[1]
    spread = F.greatest(high - low, F.lit(LEAST_SPREAD[measure]))
    return F.when(value < low, (value - low) / spread).when(value > high, (value - high) / spread).otherwise(0.0)


def fertility_verdicts(docs: DataFrame, model_path: str | None = None, alone: float = 5.0,
                       together: float = 1.0) -> DataFrame:
    """One row per row of ``docs``: its measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in
    5-word windows that occur twice or more in the text. Otherwise the document
    is rejected when one measure lies more than ``alone`` quartile distances
    outside its band's usual range, or when characters per token and token
    entropy both lie more than ``together`` below it. A null text fails.
    Repeated rows are judged one by one and get equal verdicts.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # Fertility and entropy vary more in short texts: one class per factor of four.
    length_class = F.floor(F.log(4.0, F.greatest("n_tokens", F.lit(1)))).cast("int")
    measured = staged(measure(docs, model_path).withColumns({"base_failed": failed, "length_class": length_class}),
                      "fertility")
    off = {m: deviation(m) for m in METRICS}
    unusual = (off["chars_per_token"] < -together) & (off["token_entropy"] < -together)
    for m in METRICS:
        unusual |= F.abs(off[m]) > alone
    judged = measured.join(usual_ranges(measured), ["band", "length_class"], "left")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False))).alias("kept"),
                         "n_tokens", *METRICS, "band")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Fertility verdicts for the ``documents`` table of a folder."""
    return fertility_verdicts(load(spark, folder, "documents"))
