"""Quality rules on whole texts, as a short-circuit cascade of built-in column functions.

Each rule's cost and its share of rejected rows are measured on a sample, and rules run in the order of rejections per
second. A rule is only evaluated for the rows that all earlier ones let through. The order changes the time a run takes,
never which rows are kept.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import cut_lineage

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, WHITE) > 0)
    return _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(words_of_text: Column, window: int = WINDOW) -> Column:
    """Words inside runs of ``window`` words that occur twice or more in the text, the first occurrence included.

    Runs are hashed; sorting the hashes with their positions brings equal runs together, and the union of their words
    follows from the distances between the repeated positions.
    """
    def runs(hashes: Column) -> Column:
        return F.when(F.size(hashes) < window, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(F.size(hashes) - window, F.lit(0))),
                        lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window)))))

    def covered(positions: Column) -> Column:
        steps = F.transform(positions, lambda at, i: F.least(
            F.lit(window), F.coalesce(F.get(positions, i + 1) - at, F.lit(window))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        twins = F.filter(ordered, lambda x, i: (x["h"] == F.get(ordered, i + 1)["h"])
                         | (x["h"] == F.get(ordered, i - 1)["h"]))
        return _let(F.sort_array(F.transform(twins, lambda x: x["at"])), covered)

    def count(hashes: Column) -> Column:
        # Most texts repeat no run; only the others are sorted.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            _let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), repeated))

    return _let(F.transform(words_of_text, lambda w: F.xxhash64(w)), lambda hashes: _let(runs(hashes), count))


def measures(text: Column) -> dict[str, Column]:
    """Counts that rules use, each as an expression of the text; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": _without(text, WHITE).cast("long"),
        "n_symbols": (F.length(text) - _without(text, SYMBOLS)).cast("long"),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(words(text)),
        "n_lines": (F.length(text) - _without(text, "\n") + 1).cast("long"),
        "n_capitals": (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))).cast("long"),
    }


BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Conditions that reject a text, from its measures.
RULES: dict[str, Callable[[Mapping[str, Column]], Column]] = {
    "too short": lambda m: m["n_words"] < 10,
    "repeated runs": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > 3 * m["n_words"],
    "word length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    "repeated lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
}


def order_rules(docs: DataFrame, text: str = "text", rules: Mapping[str, Callable] = RULES,
                sample_rows: int = 500) -> list[str]:
    """Rule names by rejected rows per second, most first, as measured on at most ``sample_rows`` rows.

    The sample is drawn by a share of all rows, so few texts move however many partitions there are. A rule's cost is its
    fastest later run beyond that of a job without a rule, in powers of four, so that small delays don't change the order.
    """
    share = min(1.0, 2 * sample_rows / max(1, docs.count()))
    sample = cut_lineage(docs.select(F.col(text).alias("text")).sample(share, seed=1).limit(sample_rows), "rule-sample")
    metrics, rate = measures(F.col("text")), {}

    def measure(condition: Column) -> tuple[int, float]:
        job, seconds = sample.agg(F.count_if(condition)), []
        for _ in range(4):  # the first run plans and compiles the job
            began = time.perf_counter()
            rejected = job.collect()[0][0]
            seconds.append(time.perf_counter() - began)
        return rejected, min(seconds[1:])

    usual = measure(F.length("text") < 0)[1]
    for name, rule in rules.items():
        rejected, seconds = measure(rule(metrics))
        rate[name] = (rejected + 0.5) / 4 ** round(math.log(max(seconds - usual, usual / 2), 4))
    return sorted(rules, key=rate.get, reverse=True)


def first_failed(metrics: Mapping[str, Column], order: list[str],
                 rules: Mapping[str, Callable] = RULES) -> Column:
    """Name of the first rule that rejects a row, null if none does; later rules aren't evaluated."""
    verdict = F
    for name in order:
        verdict = verdict.when(rules[name](metrics), F.lit(name))
    return verdict.otherwise(F.lit(None).cast("string")) if order else F.lit(None).cast("string")


def measure_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The base measures and verdict of every row: id, the counts, ``base_failed``, ``kept`` and ``failed_rule``.

    A null or empty text has no words and fails. Every row is judged alone, so repeated rows get equal results.
    ``failed_rule`` is the first rule to fail in the measured order, so it can differ between runs; the rest can't.
    """
    metrics = measures(F.col("text"))
    counted = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).select(
        "id", "text", *(metrics[name].alias(name) for name in BASE))
    known = metrics | {name: F.col(name) for name in BASE}
    base = [name for name in RULES if name in ("too short", "repeated runs")]
    order = order_rules(docs, text, {name: rule for name, rule in RULES.items() if name not in base})
    judged = counted.withColumn("failed_rule", first_failed(known, [*base, *order]))
    return judged.select(F.col("id").alias(id_column), *BASE, F.coalesce(F.col("failed_rule").isin(base), F.lit(False))
                         .alias("base_failed"), F.col("failed_rule").isNull().alias("kept"), "failed_rule")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows that no rule rejects, with their columns unchanged."""
    order = order_rules(docs, text)
    return docs.filter(first_failed(measures(F.col(text)), order).isNull())
