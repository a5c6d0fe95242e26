"""Reading whole texts in tasks: words and bounded blocks of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

#: Text handled by one numpy step. A single longer document forms its own block.
BLOCK_BYTES = 4_000_000


def words(text: bytes, lower: bool = True) -> list[bytes]:
    """Runs of characters other than space and U+0009 to U+000D; A-Z lower-cased on request."""
    return (text.translate(LOWER) if lower else text).split()


def text_blocks(batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``max_bytes`` of the ``text`` column.

    Yields each slice with its texts as UTF-8 bytes; a null text is empty.
    """
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            if size and size + len(t) > max_bytes:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(t)
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs with these lengths, with the total at the end."""
    return np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)


def sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each run ``starts[i]:starts[i + 1]``; an empty run gives 0."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[starts[1:]] - total[starts[:-1]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
