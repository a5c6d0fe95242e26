"""Token ids of many short texts under a byte-pair vocabulary with word ends.

Such a vocabulary has two kinds of tokens, for the inside and for the end of a word.
Here the end is one more byte, which the last one of a word takes up before any other
merge. With that, an encoder for plain byte-level vocabularies gives the same tokens,
and takes all texts in one call; this is several times as fast as calling the
tokenizers library for each.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cached_property

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from rivulet.llm.token_counts import byte_characters

#: The byte that ends a word, and the character between two texts.
WORD_END, TEXT_END = "\x00", "\x01"

#: What only the library reads as it should: both characters above, and the capital
#: whose small letter depends on its place in the word.
UNUSUAL = f"[{WORD_END}{TEXT_END}Σ]"


class WordTokens:
    """Encodes texts as the tokenizers library does with the same definition.

    Definitions of another kind than described above go to the library altogether.
    """

    def __init__(self, definition: str):
        self.definition, described = definition, json.loads(definition)
        steps = [[part["type"] for part in (described.get(name) or {}).get(parts, ())]
                 for name, parts in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        split = (described.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0].get("pattern", {}).get("Regex")
        self.encoder = None
        if described["model"].get("end_of_word_suffix") == "</w>" and split and \
                steps == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]:
            self.words = regex.compile(f"{TEXT_END}|{split.replace('[^', f'[^{TEXT_END}')}")
            special = [regex.escape(t["content"]) for t in described.get("added_tokens", ())]
            self.unusual = regex.compile("|".join([UNUSUAL, *special]))
            self.learn(described["model"])

    def learn(self, model: dict) -> None:
        """Set up the encoder: single bytes, those that end a word, then the merges in their order."""
        vocabulary, characters = model["vocab"], byte_characters()
        byte_of = {c: bytes([b]) for b, c in enumerate(characters)}
        merged = [m[0] + m[1] if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        tokens = characters + [c + "</w>" for c in characters] + merged
        written = [b"".join(map(byte_of.__getitem__, t.removesuffix("</w>"))) + (b"\x00" if t.endswith("</w>") else b"")
                   for t in tokens]
        self.ids = np.array([vocabulary[t] for t in tokens], np.int64)
        self.text_end = vocabulary[characters[ord(TEXT_END)] + "</w>"]
        self.encoder = tiktoken.Encoding("words", pat_str=rf"[^{WORD_END}]*{WORD_END}", special_tokens={},
                                         mergeable_ranks={t: i for i, t in enumerate(written)})

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has."""
        if not self.encoder:
            return self.by_library(texts)
        joined = TEXT_END.join(texts)
        odd = [i for i, t in enumerate(texts) if self.unusual.search(t)] \
            if joined.count(TEXT_END) >= len(texts) or self.unusual.search(joined.replace(TEXT_END, " ")) else []
        if odd:
            usual = np.setdiff1d(np.arange(len(texts)), odd)
            return self.in_place([(usual, self.encode([texts[i] for i in usual])),
                                  (np.array(odd), self.by_library([texts[i] for i in odd]))], len(texts))
        if not texts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        words = self.words.findall(unicodedata.normalize("NFC", joined).lower() + TEXT_END)
        found = self.ids[self.encoder.encode_to_numpy(WORD_END.join(words) + WORD_END)]
        ends = found == self.text_end
        return found[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def by_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.array([len(i) for i in found], np.int64)
        return np.fromiter((i for ids in found for i in ids), np.int64, int(lengths.sum())), lengths

    @staticmethod
    def in_place(parts: list[tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]], total: int) -> tuple[np.ndarray, np.ndarray]:
        """Put the results of several parts of the texts back in the order of the texts."""
        lengths = np.zeros(total, np.int64)
        for at, (_, n) in parts:
            lengths[at] = n
        text = np.concatenate([np.repeat(at, n) for at, (_, n) in parts])
        return np.concatenate([ids for _, (ids, _) in parts])[np.argsort(text, kind="stable")], lengths
