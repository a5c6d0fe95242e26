"""Language identification with hyperdimensional profiles.

Every letter gets a random +1/-1 vector. An n-gram binds its letters by
multiplying them element by element after rotating each by its place, so that
"the" and "het" differ. A text bundles (adds) the vectors of its n-grams, a
language prototype bundles the texts of that language, and the cosine between
the two says how alike they are.

Binding is exact per n-gram and bundling is linear, so a text is handled as
n-gram counts times a table of n-gram vectors, one matrix product per block.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text import text_blocks
from rivulet.sources.tables import load

#: Length of a vector and letters of an n-gram.
DIMENSIONS, LETTERS = 1024, 3

#: Bits that tell letters apart. Letters are numbered by a hash of their code
#: point, which bounds the n-gram table for any number of scripts.
LETTER_BITS = 7

UNKNOWN = "und"

#: Texts of this many characters in a learned language have at least this cosine with it.
#: Shorter ones hold too few n-grams to tell.
LONG_TEXT, LEAST_SCORE = 200, 0.5


def letter_codes() -> np.ndarray:
    """Number of each code point: 0 for anything but a letter, which separates words."""
    codes = np.zeros(0x110000, np.uint8)
    mask = (1 << LETTER_BITS) - 1
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            low = ord(c.lower()[0])
            codes[point] = 1 + (low - 96 if 97 <= low <= 122 else 26 + low * 0x9E3779B1 % 2**32 % (mask - 26))
    return codes


def letter_vectors(seed: int = 5) -> np.ndarray:
    """A random +1/-1 vector per letter number; the word boundary has one too."""
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (1 << LETTER_BITS, DIMENSIONS))


def gram_vectors(grams: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Bind each n-gram: the product of its letters' vectors, each rotated by its place."""
    out = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(LETTERS):
        code = (grams >> (LETTER_BITS * place)) & ((1 << LETTER_BITS) - 1)
        out *= np.roll(letters, place, axis=1)[code]
    return out


def gram_counts(texts: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, n-gram, count) of all whole texts. Runs of non-letters count as one
    boundary, and every text has one on each side, whatever texts lie beside it."""
    strings = [f" {t.decode()} " for t in texts]
    points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in strings])
    code = codes[points].astype(np.int64)
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] > 0) | (code[:-1] > 0) | (owner[1:] != owner[:-1])
    code, owner = code[keep], owner[keep]
    if len(code) < LETTERS:
        return (np.zeros(0, np.int64),) * 3
    n = len(code) - LETTERS + 1
    gram = np.zeros(n, np.int64)
    for place in range(LETTERS):
        gram |= code[place : place + n] << (LETTER_BITS * place)
    inside = owner[:n] == owner[LETTERS - 1 :]
    key, count = np.unique(owner[:n][inside] << (LETTER_BITS * LETTERS) | gram[inside], return_counts=True)
    return key >> (LETTER_BITS * LETTERS), key & ((1 << LETTER_BITS * LETTERS) - 1), count


def learn_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """Bundle all labelled texts into one unit vector per language.

    Tasks add up n-gram counts per language; what reaches the driver is one
    vector of ``DIMENSIONS`` numbers per language and partition, summed by Spark.
    Each text weighs the same, whatever its length. Rows without a label or
    text are not used.
    """

    def run(batches):
        codes, letters = letter_codes(), letter_vectors()
        sums: dict[str, np.ndarray] = {}
        for rows, texts in text_blocks(batches):
            for lang, vector in zip(rows.column("lang").to_pylist(), text_vectors(texts, codes, letters)):
                sums[lang] = sums.get(lang, 0) + vector
        for lang, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": range(DIMENSIONS),
                                              "value": vector.astype(float)})

    labelled = docs.filter("lang is not null and text is not null").select("text", F.col("lang").cast("string"))
    sums = labelled.mapInArrow(run, "lang string, place long, value double").groupBy("lang", "place").agg(
        F.sum("value").alias("value"))
    vectors: dict[str, np.ndarray] = {}
    for lang, place, value in sums.collect():
        vectors.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return {k: v / np.linalg.norm(v) for k, v in sorted(vectors.items()) if v.any()}


def text_vectors(texts: list[bytes], codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The unit vector of each text; zero for a text without letters."""
    owner, gram, count = gram_counts(texts, codes)
    kinds, column = np.unique(gram, return_inverse=True)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if not len(kinds):
        return out
    vectors = gram_vectors(kinds, letters).astype(np.float32)
    step = max(1, 20_000_000 // len(kinds))  # at most 80 MB of counts at once
    for start in range(0, len(texts), step):
        here = slice(*np.searchsorted(owner, [start, start + step]))
        counts = np.zeros((min(step, len(texts) - start), len(kinds)), np.float32)
        counts[owner[here] - start, column[here]] = count[here]
        out[start : start + step] = counts @ vectors
    # A text whose letters are all boundaries has no n-gram with a letter.
    size = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, size, out=out, where=size > 0)


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The most alike language of every whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the cosine with the
    prototype, 0 to 1) and ``in_language``: false for a text without letters, and
    for a long one that is like none of the languages. A null text and one without letters
    give ``und`` and 0, as does every text when there is no prototype. Equal
    cosines go to the first language in code-point order. Only the text is
    looked at.
    """
    names = list(prototypes)
    matrix = np.array([prototypes[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    def run(batches):
        codes, letters = letter_codes(), letter_vectors()
        for rows, texts in text_blocks(batches):
            has_letter = np.array([any(c.isalpha() for c in t.decode()) for t in texts])
            known = has_letter & bool(names)
            if names:
                cosines = text_vectors(texts, codes, letters) @ matrix.T
                best = cosines.argmax(axis=1)
                score = np.clip(cosines[np.arange(len(texts)), best], 0, 1)
            else:
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "lang_pred": [names[b] if k else UNKNOWN for b, k in zip(best, known)],
                "score": np.where(known, score, 0.0).astype(float),
                "in_language": has_letter & ((score >= LEAST_SCORE) | ([len(t) < LONG_TEXT for t in texts]) | (not names)),
            })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, in_language boolean")


def held_out(folds: int = 3, fold: int = 1) -> Column:
    """Whether a document belongs to the part that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from the labels of two thirds of it."""
    docs = load(spark, folder, "documents")
    found = identify(docs, learn_prototypes(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
