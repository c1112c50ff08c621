import random

import pytest

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, n_words STRING"


@pytest.fixture(scope="session")
def passages():
    """Made-up words; the same every time."""
    rng = random.Random(5)
    return lambda n: " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows(passages):
    """Made-up documents: copies, near copies, shared passages, nulls, empty and long texts, repeated rows and ids."""
    shared, copy, long = passages(60), passages(120), passages(3000)
    texts = [copy, copy, copy + " end", passages(20) + " " + shared + "\n" + passages(30), shared, passages(34),
             long, long + " " + passages(10), None, "", " \n\t ", "one", passages(90) + "  " + passages(5),
             shared + " " + shared, "naïve été 　 日本 " + passages(50), "x " * 200, "<|endoftext|> I'll don't  ''s"]
    rows = [(i, t, None if i % 3 else "en", "s", None if t is None else len(t), "clash") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, passages(40), None, None, None, None), (5, passages(70), "en", "s", 1, "clash")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
