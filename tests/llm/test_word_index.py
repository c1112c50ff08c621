"""Benchmark passages against a plain search, over made-up texts."""

import re

import pytest

from footfall.llm import word_index
from footfall.llm.word_index import find_passages

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id BIGINT, text STRING, doc_id STRING"


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, length, slop):
    """Hit words, items with an exact window, and items that only come near."""
    own, hit, exact, near = words(text), set(), set(), set()
    places = {}
    for i, word in enumerate(own):
        places.setdefault(word, []).append(i)
    for item, body in items:
        asked = words(body)
        size = min(length, len(asked))
        for at in range(len(asked) - size + 1 if size else 0):
            window = asked[at:at + size]
            for start in range(len(own) - size + 1):
                if own[start:start + size] == window:
                    hit |= set(range(start, start + size))
                    exact.add(item)
                elif all(any(abs(p - start - i) <= slop for p in places.get(word, ())) for i, word in enumerate(window)):
                    near.add(item)
    return len(own), len(hit), exact, near - exact


@pytest.fixture(scope="module")
def items(passages, odd_rows):
    texts = [" ".join(odd_rows[3][1].split()[18:40]), odd_rows[6][1][:900], "ONE", "", None, "x x x", passages(25), "naïve Été",
             " ".join(reversed(odd_rows[5][1].split()[:12])), " ".join(odd_rows[5][1].split()[4:14][i ^ 1] for i in range(10)),
             "x " * 30, odd_rows[6][1][:900]]
    return list(enumerate(texts))


@pytest.mark.parametrize(("slop", "chars"), [(0, 1 << 20), (2, 1 << 20), (2, 500)])
def test_passages_equal_a_plain_search(spark, odd_docs, odd_rows, items, monkeypatch, slop, chars):
    monkeypatch.setattr(word_index, "BLOCK_CHARS", chars)
    monkeypatch.setattr("footfall.llm.batches.PASS_BLOCKS", 3)
    found = find_passages(odd_docs, spark.createDataFrame([(*i, "x") for i in items], ITEMS), slop=slop)
    assert found.columns == ["doc_id", "n_words", "n_hit", "matches"]
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, sorted({m.item for m in r.matches if m.exact}),
                  sorted({m.item for m in r.matches if not m.exact})) for r in found.collect())
    want = []
    for row in odd_rows:
        n, hit, exact, near = plain(row[1], items, 10, slop)
        want.append((str(row[0]), n, hit, sorted(exact), sorted(near) if slop else []))
    assert got == sorted(want)
    assert any(w[3] for w in want) and (not slop or any(w[4] for w in want))


def test_matches_point_at_the_words(spark, odd_docs, odd_rows, items):
    texts = {r[0]: r[1] for r in odd_rows[:17]}
    asked = dict(items)
    found = find_passages(odd_docs.filter("doc_id <> 5"), spark.createDataFrame([(*i, "x") for i in items], ITEMS))
    matches = [(r.doc_id, m) for r in found.collect() for m in r.matches]
    assert matches
    for doc, m in matches:
        assert " ".join(words(texts[doc])[m.start:m.start + 10]) in " ".join(words(asked[m.item])) or m.item in (2, 5, 7)


def test_no_documents_or_no_items(spark, odd_docs, no_docs, odd_rows, items):
    none = spark.createDataFrame([], ITEMS)
    assert find_passages(no_docs, none).count() == 0
    found = find_passages(odd_docs, none).collect()
    assert len(found) == len(odd_rows) and all(r.n_hit == 0 and r.matches == [] for r in found)


def test_every_word_and_window_is_counted(odd_rows, items):
    texts, asked = [(r[1] or "").encode() for r in odd_rows], [(i[1] or "").encode() for i in items]
    windows = word_index.Windows(asked, 10)
    words_, sizes = word_index.split_words(texts)
    assert sizes.tolist() == [len(words(r[1])) for r in odd_rows]
    assert [w.decode() for w in words_.to_pylist()] == [w for r in odd_rows for w in words(r[1])]
    assert len(windows.item) == sum(max(len(words(i[1])) - 9, 1) if words(i[1]) else 0 for i in items)


def test_items_with_many_different_words_are_found(spark):
    text = " ".join(f"w{i}" for i in range(60_000))
    found = find_passages(spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING"),
                          spark.createDataFrame([(1, text, "x")], ITEMS)).select("n_words", "n_hit").first()
    assert tuple(found) == (60_000, 60_000)
