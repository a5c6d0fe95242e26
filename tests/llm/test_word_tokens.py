"""Fast word-level token ids against the tokenizers library."""

from __future__ import annotations

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from rivulet.llm.word_tokens import WordTokens


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def agree(definition: str, texts: list[str], fast: bool = True) -> None:
    library = Tokenizer.from_str(definition)
    tokens = WordTokens(definition)
    assert bool(tokens.encoder) == fast
    ids, lengths = tokens.encode(texts)
    want = [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    assert lengths.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


def test_ids_equal_the_library(definition, data_root):
    import pyarrow.parquet as pq

    texts = [t for t in pq.read_table(f"{data_root}/sf0.01/documents.parquet").column("text").to_pylist() if t]
    agree(definition, texts + sorted({w for t in texts for w in t.split(" ")}))


def test_unusual_texts(definition):
    rng = random.Random(2)
    letters = "aB9 .'sΣσİßé́Å日本🙂\x00\x01\n  ǅ<|>"
    made_up = ["".join(rng.choice(letters) for _ in range(rng.randrange(12))) for _ in range(3000)]
    agree(definition, ["", " ", "ΟΔΟΣ", "a<|endoftext|>b", "<|startoftext|>", "don't I'LL", "x" * 50_000, "\x01", "\x00"] + made_up)
    agree(definition, [])


def test_other_kinds_of_vocabulary_go_to_the_library(definition):
    described = json.loads(definition)
    described["normalizer"] = None
    agree(json.dumps(described), ["Some Text", "ÉTÉ", ""], fast=False)
