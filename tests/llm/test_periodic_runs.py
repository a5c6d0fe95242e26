"""Periodic runs against their definition, tried for every period."""

from __future__ import annotations

import hashlib
import random

from rivulet.llm.periodic_runs import periodic_runs, run_summaries


def runs_by_definition(found: list[str]) -> list[tuple[int, int, int]]:
    out = {}
    for period in range(1, len(found) // 3 + 1):
        end = 0
        for i in range(period, len(found) + 1):
            if i < len(found) and found[i] == found[i - period]:
                end = end or i
                continue
            if end:
                start, length = end - period, i - end + period
                if length >= max(24, 3 * period):
                    out.setdefault((start, length), period)
            end = 0
    return sorted((start, length, period) for (start, length), period in out.items())


def collapsed_by_definition(found: list[str], runs) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(found) if i not in gone)


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n", "one", "a " * 23, "a " * 24, "a\tb\n" * 200, "ä b ä c " * 9]
    for letters in (2, 3, 50):
        for n in (30, 60, 400):
            for _ in range(25):
                base = [f"w{rng.randrange(letters)}" for _ in range(n)]
                # Loops of all lengths, also one inside the period of another.
                for _ in range(rng.randrange(4)):
                    a, p = rng.randrange(n), rng.randrange(1, 40)
                    for i in range(a + p, min(n, a + p * rng.randrange(2, 9) + rng.randrange(p))):
                        base[i] = base[i - p]
                texts.append(" ".join(base))
    inner = ["x"] * 40 + [f"y{i}" for i in range(30)]
    return texts + [" ".join(inner * 4), " ".join(f"u{i}" for i in range(500)) + " z" * 30, texts[-1], texts[-1]]


def test_runs_equal_their_definition(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, best string")
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    some = 0
    for i, text in enumerate(texts):
        found = (text or "").split()
        want = runs_by_definition(found)
        assert [tuple(r) for r in got[i].runs] == want, (i, text)
        assert got[i].collapsed == collapsed_by_definition(found, want)
        some += len(want)
    assert some > 50


def test_summaries_name_the_most_repetitive_run(spark):
    texts = ["a b " * 15 + "c " * 40, "q " + "a b c " * 8, None, "a " * 24 + "b " + "c " * 24]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in run_summaries(docs).collect()}
    assert tuple(got[0])[1:6] == (2, 30, 40, 1, 40_000)
    assert tuple(got[1])[1:6] == (1, 1, 24, 3, 8_000)
    assert got[1].runs_sha256 == hashlib.sha256(b"1,24,3\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"q a b c").hexdigest()
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
    assert got[2].runs_sha256 == got[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[3].n_runs == 2 and got[3].start == 0


def test_no_documents(spark):
    assert run_summaries(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_long_repetitive_text_takes_few_passes(spark):
    docs = spark.createDataFrame([(1, "a " * 300_000), (2, "a b " * 200_000)], "doc_id long, text string")
    got = {r.doc_id: [tuple(x) for x in r.runs] for r in periodic_runs(docs).collect()}
    assert got == {1: [(0, 300_000, 1)], 2: [(0, 400_000, 2)]}
