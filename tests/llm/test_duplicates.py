"""Passage and near-copy removal against direct comparison of all windows and all pairs."""

from collections import Counter

import pytest

from footfall.llm.components import component_roots
from footfall.llm.simhash import close_links, drop_near_duplicates, fingerprint, near_duplicates
from footfall.llm.substring_dedup import remove_repeats


@pytest.mark.parametrize(("length", "prefix", "group_size"), [(35, 12, 1 << 19), (35, 12, 30), (6, 2, 1 << 19), (6, 2, 8)])
def test_every_repeated_window_goes(odd_docs, odd_rows, length, prefix, group_size):
    words = [(r[1] or "").encode().split() for r in odd_rows]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    want = Counter()
    for row, w in zip(odd_rows, words, strict=True):
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for j in range(i, i + length)}
        left = b" ".join(x for j, x in enumerate(w) if j not in gone).decode() if gone else row[1]
        want[row[0], left, len(w), len(gone)] += 1
    got = remove_repeats(odd_docs, length=length, prefix=prefix, group_size=group_size)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "n_removed"]
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()) == want


@pytest.mark.parametrize(("length", "prefix", "group_size"), [(35, 12, 1 << 19), (35, 12, 30), (6, 2, 8)])
def test_first_copy_of_every_window_stays(odd_docs, odd_rows, length, prefix, group_size):
    rows = sorted(odd_rows, key=lambda r: (r[0] is None, r[0] or 0))
    # The two rows with id 5 are told apart by their texts, which share nothing.
    words = [(r[1] or "").encode().split() for r in rows]
    windows = [[tuple(w[i:i + length]) for i in range(len(w) - length + 1)] for w in words]
    seen, met, want = Counter(x for ws in windows for x in ws), set(), Counter()
    for row, w, ws in zip(rows, words, windows, strict=True):
        gone, stays = set(), set()
        for i, x in enumerate(ws):
            if seen[x] > 1:
                (gone if x in met else stays).update(range(i, i + length))
                met.add(x)
        gone -= stays
        left = b" ".join(x for j, x in enumerate(w) if j not in gone).decode() if gone else row[1]
        want[row[0], left, len(w), len(gone)] += 1
    got = remove_repeats(odd_docs, length=length, prefix=prefix, keep_first=True, group_size=group_size).collect()
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got) == want


def test_passages_are_compared_by_words_and_not_by_hashes(spark):
    # Two made-up words of 4,096 letters whose polynomial hashes are equal for any odd factor.
    twins = ["".join("ab"[(i.bit_count() + flip) % 2] for i in range(4096)) for flip in (0, 1)]
    rows = [(i, " ".join([word, *map(str, range(40))][:36])) for i, word in enumerate(twins)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {(r.doc_id, r.text) for r in got} == {(i, word) for i, word in enumerate(twins)}


def components(prints, distance=4):
    """Smallest reachable id of each row, by comparing all pairs."""
    root = list(range(len(prints)))
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            for j, (_, b) in enumerate(prints):
                if (a ^ b).bit_count() <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    ids = {}
    for (own, _), r in zip(prints, root, strict=True):
        ids[r] = min((x for x in (ids.get(r), own) if x is not None), default=None)
    return [ids[r] for r in root]


def test_near_duplicates_match_all_pairs(odd_docs, odd_rows):
    prints = [(r[0], fingerprint((r[1] or "").encode())) for r in odd_rows]
    want = Counter((own, p, c) for (own, p), c in zip(prints, components(prints), strict=True))
    got = near_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want


def test_one_document_of_each_group_stays(odd_docs, odd_rows):
    prints = [(r[0], fingerprint((r[1] or "").encode())) for r in odd_rows]
    extra = {own for (own, _), c in zip(prints, components(prints), strict=True) if own is not None and own != c}
    kept = drop_near_duplicates(odd_docs)
    assert set(kept.columns) == set(odd_docs.columns)
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r[0] for r in odd_rows if r[0] not in extra)


@pytest.mark.parametrize(("crowd", "distance"), [(16384, 4), (3, 4), (3, 3)])
def test_close_links_join_a_crowd(spark, crowd, distance):
    # Neighbours in this chain are one bit apart, and far ones share many blocks.
    chain = [(1 << i) - 1 for i in range(30)]
    far = [0x5555 << 40, 0x3333 << 44]
    links = close_links(spark.createDataFrame([(p,) for p in chain + far], "print BIGINT"), distance, crowd)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    assert roots == {p: 0 for p in chain[1:]}


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(7, 7), (None, 3), (6, 5)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()}
    assert roots == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(6, 60)}


def test_empty_tables(no_docs):
    assert remove_repeats(no_docs).count() == near_duplicates(no_docs).count() == drop_near_duplicates(no_docs).count() == 0
