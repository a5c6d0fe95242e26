"""Vector links against brute force, archives as exact round trips, and the pipeline's stages.

All vectors, pages and damaged archives here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io

import numpy as np
import pytest

from rivulet.llm import archives, vector_links
from rivulet.session import run_folder


def brute_links(rows, threshold=0.93):
    usable = [(i, np.array(v, float), label) for i, v, label in rows
              if v and label is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    links, parent = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for n, (a, x, la) in enumerate(usable):
        for b, y, lb in usable[n + 1 :]:
            if la == lb and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                links[a] += 1
                links[b] += 1
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: (links[i], find(i), find(i) == i) for i in links}


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(32).astype(np.float32).tolist(), i % 2) for i in range(60)]
    base = np.array(rows[3][1])
    rows += [(100 + i, (base + 0.15 * rng.standard_normal(32)).astype(np.float32).tolist(), 1) for i in range(30)]
    rows += [(200 + i, rows[7][1], 1) for i in range(5)]
    nan, inf = float("nan"), float("inf")
    return rows + [(300, None, 1), (301, [0.0] * 32, 1), (302, [None] + [1.0] * 31, 1), (303, [nan] * 32, 1),
                   (304, [inf] * 32, 1), (305, rows[3][1], None), (306, [], 1), (307, [1.0, 2.0], 1), (308, [2.0, 4.0], 1)]


@pytest.mark.parametrize("block", [1000, 7])
def test_vector_links_equal_brute_force(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block)
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    assert {r["vec_id"]: tuple(r)[1:] for r in vector_links.link_vectors(table).collect()} == brute_links(vectors)


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(6)
    x = rng.standard_normal((300, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    turned = x @ vector_links.rotations(64, 256)
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    codes = np.where(turned >= 0, 1.0, -1.0) / 16
    factor = (codes * turned).sum(axis=1)
    error = (codes @ turned.T) / factor[:, None] - x @ x.T
    spread = np.sqrt((1 - factor**2) / factor**2 / 63)[:, None]
    assert abs(error.mean()) < 0.003 and (np.abs(error) < vector_links.CONFIDENCE * spread).all()


def test_no_vectors(spark):
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_archive_round_trip(spark):
    long = "<p>" + "same content " * 20 + "é</p>"
    rows = [(i, f"https://a.example/{i}?q=ä b", f"<html>page {i} " + "text " * i) for i in range(40)]
    rows += [(50, "https://a.example", long), (51, None, long), (45, "x\r\ny", long), (60, "u", None), (61, "u", ""), (62, "u", "short"),
             (63, "u", "short"), (64, "u", "\r\n\r\n" * 50), (65, "u", "Long " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    written = archives.write_archives(pages, run_folder(spark, "test-archives"))
    found = {r["page_id"]: tuple(r)[1:] for r in archives.read_archives(written).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        content = (html or "").encode()
        revisit = html == long and page != 45
        assert found[page] == (len(content), hashlib.sha256(content).hexdigest(), "revisit" if revisit else "response",
                               45 if revisit else None)


@pytest.mark.parametrize("count", [0, 1, 500])
def test_reader_gives_back_records(count):
    records = [archives.page_record(i, "u", f"content {i} ".encode() * 30, None) for i in range(count)]
    out = io.BytesIO()
    assert archives.write_archive(out, records) == count
    assert (out.getvalue()[:4] == b"\x5d\x2a\x4d\x18") == (count == 500)
    out.seek(0)
    assert [r.headers["warc-record-id"] for r in archives.read_archive(out)] == [f"<urn:page:{i}>" for i in range(count)]


def test_damaged_archives_are_refused():
    out = io.BytesIO()
    archives.write_archive(out, [archives.page_record(1, "u", b"content", None)])
    with pytest.raises(archives.ArchiveError):
        list(archives.read_archive(io.BytesIO(out.getvalue()[:-9])))
    good = archives.page_record(1, "u", b"content", None)
    for bad in (b"HTTP/1.1 200\r\n\r\n", good[:-1], good.replace(b"WARC-Date: ", b"Date: "), good.replace(b"WARC-Type:", b"WARC-Type")):
        with pytest.raises(archives.ArchiveError):
            archives.parse_record(bad)


def test_pipeline_stages(spark, odd):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.staged(stage(spark, docs, odd), name)
        assert kept.count() > 0
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns
        docs = kept


def test_unlabelled_documents_pass_the_language_stage(spark):
    import corpus_pipeline

    texts = [(1, "plain words", None), (2, None, None), (3, "12 % 34", None), (4, "日本語", None), (None, "", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.language_id(spark, docs, "").collect()} == {1, 4, None}
