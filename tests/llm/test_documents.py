"""Operators on documents against direct computations over small, odd inputs.

All texts, addresses and licence notices here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import context_trees, fertility, language, licenses, mixing, near_duplicates, packing, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, extra string"
PROSE = {
    "en": "the quick brown fox and the lazy dog went over this hill with that other thing they were told about".split(),
    "de": "der schnelle braune fuchs und die faule katze gingen nicht über den berg mit einem schönen großen baum".split(),
}


def prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(PROSE[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = [(i, prose(rng, "en" if i % 3 else "de", rng.randint(12, 300)), "en" if i % 3 else "de", f"s{i % 4}", "x")
           for i in range(120)]
    base = out[5][1].split()
    for i in range(120, 140):  # exact copies and near copies of one text
        changed = base if i % 2 else [*base[: i - 100], "changed", *base[i - 99 :]]
        out.append((i, " ".join(changed), "en", None, None))
    odd = [None, "", " \n ", "word", "one two three", "12 34 %% 56", "日本語 テキスト", "a b <|endoftext|> c",
           "tab\tand\x0bother\x0cspace\r\nlines\nlines\n", "again " * 3000, "Long " + "word" * 5000]
    out += [(200 + i, t, None, "s9", None) for i, t in enumerate(odd)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def lower_words(text):
    table = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    return (text or "").encode().translate(table).split()


def test_quality_measures_and_verdicts(docs, rows):
    found = by_id(fertility.fertility_verdicts(docs))
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        r, words = found[doc_id], (text or "").encode().split()
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").encode().split(b"\n") if x.split()]
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(repeated))
        assert r["word_chars"] == sum(len(w.decode()) for w in words)
        assert r["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_symbol_noise_is_rejected_and_prose_kept(spark):
    rng = random.Random(8)
    clean = [(i, " ".join("".join(rng.choice(["an", "ber", "tion", "ed", "or", "the"]) for _ in range(rng.randint(1, 4)))
                          for _ in range(200))) for i in range(200)]
    noisy = [(1000 + i, " ".join(w + "&&&" for w in t.split())) for i, t in clean[:10]]
    found = by_id(fertility.fertility_verdicts(spark.createDataFrame(clean + noisy, "doc_id long, text string")))
    assert sum(found[i]["kept"] for i, _ in clean) >= 195
    assert not any(found[i]["kept"] for i, _ in noisy)


def test_language_on_held_out_texts(docs, rows, empty):
    training = docs.filter(~language.held_out())
    found = by_id(language.identify(docs, language.learn_prototypes(training)))
    assert len(found) == len(rows)
    judged = [r for r in rows if r[0] < 120 and zlib.crc32(str(r[0]).encode()) % 3 == 1]
    assert len(judged) > 20 and all(found[r[0]]["lang_pred"] == r[2] for r in judged)
    for doc_id, text, *_ in rows:
        r = found[doc_id]
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= r["score"] <= 1
    assert by_id(language.identify(docs, language.learn_prototypes(empty)))[0]["lang_pred"] == "und"


def brute_classes(rows, width, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        w = lower_words(text)
        sets[doc_id] = {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    parent = {d: d for d in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_equal_brute_force(docs, rows, width):
    found = {r["doc_id"]: tuple(r)[1:] for r in near_duplicates.near_duplicates(docs, width).collect()}
    want = brute_classes(rows, width, 80)
    assert found == want and len({v[1] for v in want.values()}) < len(want)


def test_near_duplicates_across_blocks(spark, rows, monkeypatch):
    """A group larger than a block is compared block by block, with the same result."""
    monkeypatch.setattr(near_duplicates, "SIGNATURE_BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "TEXT_BLOCK", 3)
    some = rows[100:140]
    found = near_duplicates.near_duplicates(spark.createDataFrame(some, SCHEMA), 4).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == brute_classes(some, 4, 80)


def test_token_counts_equal_the_library(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = by_id(token_counts.count_tokens(docs))
    for doc_id, text, *_ in rows:
        assert found[doc_id]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids)
        assert found[doc_id]["n_bytes"] == len((text or "").encode())


def test_merging_equals_the_library_on_random_strings():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        merger = token_counts.Merger(f.read())
    rng = random.Random(1)
    texts = ["".join(rng.choice(" \n\t aab'sS12é<|>endoftext日　") for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert merger.count(texts).tolist() == want


def test_packing_covers_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {r[0]: [*library.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack(docs).collect():
        part = np.array(ids[p["doc_id"]][p["start"] : p["start"] + p["length"]], "<u4")
        assert len(part) == p["length"] > 0 and zlib.crc32(part.tobytes()) == p["ids_crc32"]
        assert p["doc_tokens"] == len(ids[p["doc_id"]])
        pieces[p["doc_id"]].append((p["start"], p["length"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"], p["padded_length"]))
    assert pieces.keys() == ids.keys()
    for runs, total in [(sorted(v), len(ids[k])) for k, v in pieces.items()]:
        assert [s for s, _ in runs] == [sum(n for _, n in runs[:i]) for i in range(len(runs))]
        assert sum(n for _, n in runs) == total
    padding = 0
    for runs in map(sorted, sequences.values()):
        used = sum(n for _, n, _ in runs)
        assert [o for o, _, _ in runs] == [sum(n for _, n, _ in runs[:i]) for i in range(len(runs))]
        assert used <= runs[0][2] <= 4096
        padding += runs[0][2] - used
    assert padding <= 0.05 * sum(map(len, ids.values()))


@pytest.mark.parametrize("tokens", [1, 63, 64, 65, 1000, 1366, 2047, 2048, 2049, 4095, 4096, 4097, 50_000])
def test_cut_pieces_fit_their_class(tokens):
    pieces = packing.cut(tokens)
    assert sum(n for n, _ in pieces) == tokens
    assert all(0 < n * k <= 4096 for n, k in pieces)


def test_mix_reaches_targets(spark, docs, rows):
    size = {r[0]: len(lower_words(r[1])) for r in rows}
    sized = mixing.sizes(docs)
    assert {r["doc_id"]: r["size"] for r in sized.collect()} == size
    targets = {r["source"]: r for r in mixing.source_targets(sized).collect()}
    assert math.isclose(sum(t["target"] for t in targets.values()), sum(t["source_size"] for t in targets.values()))
    order = sorted(s for s in targets if s) + [None]
    level = {s: targets[s]["target"] / (i % 3 + 1) for i, s in enumerate(order)}
    for s, t in targets.items():
        full = math.isclose(t["target"], 3 * t["source_size"])
        assert t["target"] <= 3 * t["source_size"] + 1e-6
        assert full or math.isclose(level[s], max(level.values()))
    mixed = mixing.mix(docs, block_words=100, shard_blocks=8).collect()
    assert sorted(map(tuple, mixed)) == sorted(map(tuple, mixing.mix(docs, block_words=100, shard_blocks=8).collect()))
    taken, per_doc, shards = Counter(), Counter(), defaultdict(list)
    for r in mixed:
        taken[r["source"]] += r["words"]
        per_doc[r["doc_id"]] += r["words"]
        shards[r["shard"]].append(r["place"])
    assert len(shards) > 4 and all(sorted(p) == list(range(len(p))) for p in shards.values())
    assert all(abs(taken[s] - t["target"]) <= 1 for s, t in targets.items())
    assert all(n <= 3 * size[d] for d, n in per_doc.items())


def test_mixed_documents_are_whole(spark):
    """Sources of one document each: the one that reaches its target early still gives its whole text."""
    texts = {i: f"first line {i}\n\n  second\tline\n" * 20 for i in range(3)}
    docs = spark.createDataFrame([(i, t, "en", f"site{i}", None) for i, t in texts.items()], SCHEMA)
    assert any(r["words"] < r["size"] for r in mixing.mix(docs).collect())
    mixed = mixing.mixed_documents(docs).collect()
    assert {r["doc_id"] for r in mixed} == set(texts) and all(r["text"] == texts[r["doc_id"]] for r in mixed)


def test_mix_takes_rows_without_an_id_or_with_a_repeated_one(spark):
    """All weigh in one source, whose target is its size: every row is taken once."""
    texts = [(None, "a b c"), (None, "d e"), (None, "d e"), (7, "f g h i"), (7, "j"), (8, "k l")]
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in texts], SCHEMA)
    taken = [(r["doc_id"], r["text"]) for r in mixing.mixed_documents(docs).collect()]
    assert Counter(taken) == Counter(texts)


def test_block_split_is_hypergeometric(spark):
    """Blocks of a source that go to one side follow the distribution of draws without replacement."""
    population, marked, draws = 60, 20, 25
    found = spark.range(20_000).select(mixing.drawn(
        F.lit(population), F.lit(marked).cast("long"), F.lit(draws).cast("long"), F.col("id")).alias("k")).groupBy("k").count()
    total = math.comb(population, draws)
    for k, n in found.collect():
        want = math.comb(marked, k) * math.comb(population - marked, draws - k) / total
        assert abs(n / 20_000 - want) < 5 * math.sqrt(want / 20_000) + 1e-3


def test_context_trees_against_base_and_probabilities(docs, rows):
    marked = docs.withColumn("training", F.col("doc_id") % 5 != 1)
    whole = by_id(context_trees.score_texts(marked))
    joined = by_id(context_trees.score_texts(marked, frequent_runs=50, frequent_words=5))
    counts = Counter(w for r in rows if r[0] % 5 != 1 for w in [*lower_words(r[1]), b"\n"])
    total, kinds = sum(counts.values()), len(counts)
    better = 0
    for doc_id, text, *_ in rows:
        words, r = [*lower_words(text), b"\n"], whole[doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert r["score"] < 0
        assert joined[doc_id]["n_known"] == r["n_known"]
        assert math.isclose(joined[doc_id]["score"], r["score"], rel_tol=1e-5)
        assert math.isclose(joined[doc_id]["base_score"], base, rel_tol=1e-9)
        better += doc_id < 120 and doc_id % 5 == 1 and r["score"] > r["base_score"]
    assert better >= 20


def test_context_tree_predictions_add_up(spark):
    """Over all 256 next bytes, a context's probabilities sum to 1."""
    context = int.from_bytes(b"\x00abcde", "little") & ~255
    seen = [(context | b, 5 + b % 3) for b in b"xyz"]
    other = [(int.from_bytes(b"q" + c, "little"), 4) for c in (b"abcdf", b"abxyz", b"zzzzz")]
    rest = [(context | b, 0) for b in range(256) if b not in b"xyz"]
    found = context_trees.run_values(spark.createDataFrame(seen + other + rest, "run long, n long")).collect()
    total = sum(10 ** r["value"] for r in found if r["run"] & ~255 == context)
    assert math.isclose(total, 1, rel_tol=1e-9)


def test_license_templates(spark):
    mit = " ".join(dict(licenses.TEMPLATES[:1])["mit"].replace("<<any 8>>", "authors").split())
    mit = mit.replace("<<optional>>", "").replace("<<end>>", "").replace("<<any 12>>", "2020 Some Body")
    texts = [(1, mit), (2, mit.replace("free of charge", "for a fee")), (3, "x Released under the terms of the MIT License."),
             (4, "Licensed under CC BY-NC 4.0. All rights reserved, all rights reserved"), (5, None), (6, ""), (7, "mit licence"),
             (8, "This work is licensed under the GNU General Public License, version 3.")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [found[i]["labels"] for i in range(1, 9)] == ["mit", "", "mit", "cc-by,cc-by-nc-4.0,reserved", "", "", "", "gpl,gpl-3.0"]
    assert tuple(found[4])[1:5] == (13, 3, 2, 10)
    assert found[5]["first_word"] is None and found[5]["n_words"] == 0


@pytest.mark.parametrize("notice, labels", [
    ("Licensed under a Creative Commons Attribution 4.0 International License", "cc-by-4.0"),
    ("available under the Creative Commons Attribution-ShareAlike License 3.0;", "cc-by-sa,cc-by-sa-3.0"),
    ("under the terms of the Creative Commons Attribution Non-Commercial No Derivative Works 2.5 licence", "cc-by-nc-nd-2.5"),
    ("distributed under the terms of the Creative Commons Attribution License, which permits", "cc-by"),
    ("licensed under CC BY-NC-SA 3.0", "cc-by-nc-sa-3.0"),
    ("To the extent possible under law, A. Body has waived all copyright and related or neighboring rights to it", "cc0-1.0"),
    ("released under CC0 1.0 Universal", "cc0-1.0"),
    ("""you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by
     the Free Software Foundation; either version 2.1 of the License""", "lgpl,lgpl-2.1"),
    ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3",
     "agpl,agpl-3.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("released under the Unlicense", "unlicense"),
    ("They work under pressure; photographers in the creative commons give attribution 4.0 times", ""),
])
def test_license_notices(notice, labels):
    found = licenses.normal_words(notice.encode())
    joined = b" " + b" ".join(found) + b" "
    automata = [(label, licenses.Automaton(t)) for label, t in licenses.TEMPLATES]
    assert ",".join(sorted({label for label, a in automata if a.anchor in joined and a.accepts(found)})) == labels


def test_empty_tables(empty):
    assert fertility.fertility_verdicts(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0
    assert packing.pack(empty).count() == 0
    assert token_counts.count_tokens(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
    assert context_trees.score_texts(empty.withColumn("training", F.lit(True))).count() == 0


def test_language_vectors_do_not_depend_on_neighbours():
    import numpy as np

    codes, letters = language.letter_codes(), language.letter_vectors()
    texts = [b"ab", b"", b"a", b"12 ab cd!", "é b".encode(), b"ab"]
    together = language.text_vectors(texts, codes, letters)
    for text, vector in zip(texts, together):
        assert np.array_equal(language.text_vectors([text], codes, letters)[0], vector)
        assert vector.any() == any(c.isalpha() for c in text.decode())


def test_many_license_phrases_in_a_long_text(spark):
    n = 400_000
    found = licenses.scan_licenses(spark.createDataFrame([(1, "cc by " * n)], "doc_id long, text string")).first()
    assert (found.n_words, found.n_base, found.first_word, found.last_word) == (2 * n, n, 0, 2 * n - 2)


def test_noise_is_in_no_language(spark, rows):
    """Made-up noise: one word over and over, and encoded data. Without prototypes only texts without letters are."""
    docs = spark.createDataFrame([(1, "hent " * 200), (2, "x9f3 q1z7 " * 80), (3, "hent"), (4, "12 !"), (5, None)], "doc_id long, text string")
    learned = language.learn_prototypes(spark.createDataFrame(rows, SCHEMA))
    found = {r.doc_id: r.in_language for r in language.identify(docs, learned).collect()}
    assert found == {1: False, 2: False, 3: True, 4: False, 5: False}
    assert {r.doc_id for r in language.identify(docs, {}).collect() if r.in_language} == {1, 2, 3}
    prose = spark.createDataFrame([r for r in rows if r[1] and r[2] and len(set(r[1].split())) > 60], SCHEMA)
    assert language.identify(prose, learned).filter("not in_language").count() == 0
