"""Quality rules against plain Python, and the classifier on labels held out from training."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import quality_classifier as classifier
from footfall.llm import quality_rules as rules
from footfall.llm.bags import BLOCK_BYTES, AttentionClassifier, blocks, passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    words = WORD.findall(text or "")
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_measures_match_plain_python(spark, odd_docs, odd_rows, passages):
    line = passages(12)
    more = [(100, "\n".join([line, passages(9), line, "", "", line]), "en", "s", 1, "x"),
            (101, " ".join(w + "###" for w in passages(40).split()), "en", "s", 1, "x"), (102, passages(60).upper(), "en", "s", 1, "x")]
    found = rules.measure_documents(odd_docs.union(spark.createDataFrame(more, odd_docs.schema))).collect()
    assert Counter((r.doc_id, *r[1:7]) for r in found) == Counter((r[0], *measured(r[1])) for r in [*odd_rows, *more])
    failed = {r.doc_id: r.failed_rule for r in found}
    assert failed[101] == "symbols" and all(r.kept == (r.failed_rule is None) for r in found)


def test_rule_order_changes_no_verdict(odd_docs, no_docs):
    metrics, names = rules.measures(F.col("text")), list(rules.RULES)
    kept = [sorted(map(str, odd_docs.filter(rules.first_failed(metrics, order).isNull()).collect()))
            for order in (names, names[::-1])]
    assert kept[0] == kept[1] == sorted(map(str, rules.keep_good(odd_docs).collect()))
    assert rules.keep_good(no_docs).count() == rules.measure_documents(no_docs).count() == 0


@pytest.fixture(scope="module")
def labelled(spark, passages):
    # Made-up documents; the poor ones have a passage of junk among good ones.
    rows = []
    for i in range(600):
        junk = " ".join(w + "%%$" for w in passages(60).split()) if i % 4 == 0 else passages(60)
        rows.append((i, passages(80) + " " + junk + " " + passages(80), int(i % 4 != 0)))
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, quality INT").repartition(4)


def test_held_out_documents_are_recognised(labelled):
    docs, labels = labelled.drop("quality"), labelled.drop("text")
    model = classifier.train(docs, labels)
    scored = classifier.score(docs, model).join(labels, "doc_id").filter(classifier.held_out(F.col("doc_id")))
    right = scored.select(F.avg(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert scored.count() > 100 and right > 0.95
    again = classifier.train(docs.repartition(7), labels)
    assert all((model.weights[k] == again.weights[k]).all() for k in model.weights)


def test_classifier_on_odd_rows(spark, odd_docs, odd_rows, no_docs, labelled):
    labels = spark.createDataFrame([(1, 1), (1, 1), (3, 0), (None, 1), (4, None), (77, 1)], "doc_id BIGINT, quality INT")
    model = classifier.train(odd_docs, labels)
    scored = classifier.score(odd_docs, model)
    assert Counter(r.doc_id for r in scored.collect()) == Counter(r[0] for r in odd_rows)
    assert scored.filter("score between 0 and 1").count() == len(odd_rows)
    assert classifier.keep_good(odd_docs, model, threshold=0).count() == len(odd_rows)
    untrained = classifier.train(no_docs, labels)
    assert {r.score for r in classifier.score(odd_docs, untrained).collect()} == {0.5}
    assert classifier.score(no_docs, model).count() == 0


def plain_score(model, features):
    """The score of one document, one passage at a time."""
    p, codes, powers = model.weights, [], []
    for row in features:
        x = np.clip((row - model.mean) / model.scale, -8, 8)
        h = np.tanh(x @ p["W"][:-1] + p["W"][-1])
        codes.append(h)
        powers.append(np.exp((np.tanh(h @ p["V"]) / (1 + np.exp(-(h @ p["U"])))) @ p["w"]))
    z = sum(power * h for power, h in zip(powers, codes)) / sum(powers)
    return 1 / (1 + np.exp(-(z @ p["c"][:-1] + p["c"][-1])))


def test_scores_match_a_plain_loop_for_texts_of_many_megabytes():
    # Made-up bytes: empty, short and equal texts, and one of several blocks without a space.
    some = np.random.default_rng(3)
    texts = [b"", b"a", b"b c" * 300, b"b c" * 300, some.integers(60, 90, 2 * BLOCK_BYTES + 700, np.uint8).tobytes(), b"end"]
    model = AttentionClassifier()
    assert b"".join(b"".join(block) for block in blocks(texts)) == b"".join(texts)
    assert max(sum(map(len, block)) for block in blocks(texts)) <= BLOCK_BYTES
    assert model.scores(texts) == pytest.approx([plain_score(model, passages([t])[0]) for t in texts], abs=1e-4)
    assert len(model.scores([])) == 0


def test_gradients_match_small_steps():
    some, model = np.random.default_rng(5), AttentionClassifier(hidden=3, gate=2)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    counts, labels = np.array([3, 1, 2]), np.array([1.0, 0.0, 1.0])
    first, x = np.cumsum(counts) - counts, some.normal(size=(6, len(model.mean)))

    def loss():
        score = model._forward(x, first, counts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    found = model._gradients(x, first, counts, labels)
    for name, weights in model.weights.items():
        for at in [tuple(some.integers(0, n) for n in weights.shape) for _ in range(5)]:
            before, losses = weights[at], []
            for step in (1e-5, -1e-5):
                weights[at] = before + step
                losses.append(loss())
            weights[at] = before
            assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, abs=1e-6)


def test_each_rule_rejects_its_texts(spark, passages):
    # Made-up texts that fail one rule each, and one that fails none.
    letters = random.Random(1).choices("abcdef", k=30)
    texts = {"too short": "a few words", "repeated runs": " ".join([passages(12)] * 4),
             "symbols": passages(30).replace(" ", "## "), "word length": " ".join(c * 20 + str(i) for i, c in enumerate(letters)),
             "capitals": " ".join(c.upper() * 3 + d.upper() + str(i) for i, (c, d) in enumerate(zip(letters, letters[1:]))),
             "repeated lines": "\n".join(c * 3 for c in letters), None: passages(60)}
    docs = spark.createDataFrame([(str(name), text) for name, text in texts.items()], "name STRING, text STRING")
    metrics = rules.measures(F.col("text"))
    for row in docs.select("name", *[rule(metrics).alias(name) for name, rule in rules.RULES.items()]).collect():
        assert [name for name in rules.RULES if row[name]] == [name for name in rules.RULES if name == row.name]
