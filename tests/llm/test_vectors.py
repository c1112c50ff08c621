"""Vector codes and hard negatives against plain loops over made-up vectors."""

import numpy as np
import pytest

from footfall.llm import vector_codes
from footfall.llm.hard_negatives import mine
from footfall.llm.vector_codes import compress

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, error STRING, id STRING"


def vectors(n, size=16, seed=4):
    random = np.random.default_rng(seed)
    points = random.normal(size=(5, size))[random.integers(0, 5, n)] + random.normal(size=(n, size)) / 3
    points[n // 2:n // 2 + 9] = points[0]  # copies, for ties
    labels = random.integers(0, 4, n)
    return [(i, [float(np.float32(x)) for x in row], None if i % 31 == 0 else int(label), "x", "y")
            for i, (row, label) in enumerate(zip(points, labels))]


ODD = [(9001, None, 1, "x", "y"), (9002, [float("nan")] * 16, 1, "x", "y"), (9003, [None] * 16, 1, "x", "y"),
       (9004, [float("inf")] * 16, 1, "x", "y"), (9005, [1.0], 1, "x", "y"), (9006, [], 1, "x", "y")]


def plain_codes(rows, parts, entries, rounds, scale):
    whole = [[int(np.floor(np.float64(x) * scale)) for x in vector] for _, vector, *_ in sorted(rows, key=lambda r: r[0])]
    width = len(whole[0]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut:
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(groups[i]) for c in zip(*groups[i])) if i in groups else entry
                        for i, entry in enumerate(book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return [(bytes(i for _, i in f), sum(e for e, _ in f)) for f in found], books


@pytest.mark.parametrize(("n", "entries"), [(700, 16), (700, 40), (9, 16), (1, 16)])
def test_codes_equal_a_plain_search(spark, n, entries):
    rows = vectors(n)
    codes, books = compress(spark.createDataFrame(rows + ODD[:5 if n > 1 else 4], SCHEMA).repartition(3), parts=4, entries=entries)
    want, want_books = plain_codes(rows, 4, entries, 6, 4096)
    assert [(bytes(r.entry), r.error) for r in codes.orderBy("vec_id").collect()] == want
    assert books.tolist() == [[list(entry) for entry in book] for book in want_books]


def test_most_parts_need_no_distances(monkeypatch):
    random = np.random.default_rng(2)
    parts = random.integers(-4000, 4000, size=(3000, 4, 8))
    books = parts[:16].transpose(1, 0, 2).copy()
    near, error, _ = vector_codes.assign(parts, books, 4)
    moved = random.integers(-9, 9, size=books.shape)
    compared = []
    ranked = vector_codes._ranked
    monkeypatch.setattr(vector_codes, "_ranked", lambda flat, *rest: compared.append(len(flat)) or ranked(flat, *rest))
    again, error, depth = vector_codes.assign(parts, books + moved, 4, near, np.sqrt((moved ** 2).sum(axis=-1)))
    assert sum(compared) == depth[1:].sum() < 0.2 * 3000 * 4
    squared = ((parts[:, :, None] - (books + moved)) ** 2).sum(axis=-1)
    assert (again.entry == squared.argmin(axis=-1)).all() and (error == squared.min(axis=-1)).all()


def test_codes_of_empty_tables_and_of_vectors_that_cannot_be_cut(spark):
    none = spark.createDataFrame(ODD[:4], SCHEMA)
    codes, books = compress(none)
    assert codes.columns == ["vec_id", "label", "entry", "error"] and codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress(spark.createDataFrame(vectors(3, size=10), SCHEMA))


def plain_negatives(rows, scale=256):
    whole = {i: (label, [int(np.floor(np.float64(x) * scale)) for x in v]) for i, v, label, *_ in rows if label is not None}
    for anchor in (i for i in whole if i % 20 == 0):
        label, own = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other == label) for i, (other, v) in whole.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fit = [(n, i) for n, i, same in scored if not same and 30 * -p <= 100 * -n <= 90 * -p][:10]
            yield from ((anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, 1))


@pytest.mark.parametrize("scale", [256, 1])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, scale):
    monkeypatch.setattr("footfall.llm.hard_negatives.BLOCK_ANCHORS", 7)
    monkeypatch.setattr("footfall.llm.batches.PASS_BLOCKS", 2 if scale == 1 else 16)
    rows = vectors(600)
    odd = [*ODD[:5], (None, rows[0][1], 1, "x", "y")]
    found = mine(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), lambda i: i % 20 == 0, scale=scale)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows, scale))


def test_few_rows_have_few_negatives(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, "x", "y"), (1, [1.0, 0.0], 1, "x", "y"), (2, [0.5, 0.0], 2, "x", "y")], SCHEMA)
    assert [tuple(r) for r in mine(few, lambda i: i == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert mine(few.filter("vec_id < 2"), lambda i: i == 0).count() == 0
    assert mine(few.limit(0), lambda i: i == 0).count() == 0
