"""Token alignment against a direct alignment of each whole text with the two libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from rivulet.llm.alignment import PairNumbers, align_tokens
from rivulet.llm.token_counts import byte_characters


def aligned_by_definition(texts: list[str | None]) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = {c: i for i, c in enumerate(byte_characters())}
    documents = []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            documents.append(None)
            continue
        end_a = dict(zip(np.cumsum([len(t) for t in bytes_a]).tolist(), range(len(ids_a))))
        end_b = dict(zip(np.cumsum([len(t) for t in bytes_b]).tolist(), range(len(ids_b))))
        links, groups, i, j = [], [], 0, 0
        for end in sorted(end_a.keys() & end_b.keys()):
            links.append((ids_a[end_a[end]], ids_b[end_b[end]]))
            groups.append(",".join(map(str, ids_a[i : end_a[end] + 1])) + "|" + ",".join(map(str, ids_b[j : end_b[end] + 1])))
            i, j = end_a[end] + 1, end_b[end] + 1
        documents.append((len(ids_a), len(ids_b), links, ";".join(groups)))
    counts = Counter(link for d in documents if d for link in d[2])
    highest: dict = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [(0,) * 6 + ("",) if d is None else
            (d[0], d[1], len(d[2]), len(d[2]), sum(counts[x] == highest[x[1]] for x in d[2]), sum(counts[x] for x in d[2]),
             hashlib.sha256(d[3].encode()).hexdigest()) for d in documents]


ODD_TEXTS = [None, "", " ", "  ", "\n", "a", " a  b ", "x▁y and more", "<|endoftext|> <s> </s> <unk> <0x0A>", "tab\there\r\nnext",
             "日本語のテキスト と 한국어", "naïve café ÅÄÖ", "🙂🙂 👩‍👩‍👧", " no break 　wide", "\x00 nul \x1c sep",
             "don't we'll I'd", "12345 6,789.00", "a" * 3000, "word " * 500, "gap" + " " * 500_000 + "end", "x \n" * 900, "́combining é", "don't we'll I'd"]


def test_alignment_equals_whole_texts(spark, data_root):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(120).collect()]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, n_a string, node int")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs.repartition(5)).collect()}
    want = aligned_by_definition(texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == want[i], (i, text)


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_are_numbered_without_gaps():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**62, 50_000).astype(np.uint64))
    numbers = PairNumbers(keys)
    assert sorted(numbers.of(keys)) == list(range(len(keys)))
    with pytest.raises(ValueError):
        numbers.of(np.array([2**63], np.uint64))
