"""Tokenising whole texts by way of the distinct pieces they are made of.

Sub-word vocabularies split at white space first, so a text's tokens are those
of its pieces one after the other. A task tokenises each distinct piece once and
looks the rest up.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

from rivulet.llm.text import starts_of

#: Distinct pieces a task remembers before it starts afresh; results don't depend on it.
MOST_PIECES = 400_000

#: A space that stands alone between other characters.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
BESIDE_SPACE = re.compile(r"\s\s")


def spaced_pieces(text: str) -> list[str]:
    """Cut ``text`` at spaces that stand alone; joining with a space gives it back."""
    if text[:1].isspace() or text[-1:].isspace() or BESIDE_SPACE.search(text):
        return LONE_SPACE.split(text)
    return text.split(" ")


class PieceTable:
    """Token ids of pieces, kept in one array and looked up by piece.

    ``encode`` turns a list of pieces into their token ids, all in one array,
    and the number of tokens of each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = MOST_PIECES):
        self.encode, self.most = encode, most
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def numbers(self, pieces: list[str]) -> np.ndarray:
        """The table's number of each piece, after adding those it lacks."""
        new = list(set(pieces).difference(self.index))
        if len(self.index) + len(new) > self.most and self.index:
            self.clear()
            new = list(set(pieces))
        if new:
            ids, lengths = self.encode(new)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
            self.starts = starts_of(self.lengths)
        return np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))

    def tokens(self, numbers: np.ndarray) -> np.ndarray:
        """The token ids of these pieces, one after the other."""
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.arange(total) + np.repeat(self.starts[numbers] - ends + lengths, lengths)]
