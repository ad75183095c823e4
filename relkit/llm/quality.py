"""Rejecting documents of low quality by a cascade of rules.

A document is rejected by the first rule that it fails, so the order of the rules
does not change what is kept, only what it costs. Each rule is timed and its
share of rejections counted on a bounded sample; rules that reject most per
second run first, and later ones are skipped for documents already rejected.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.llm.words import SPACED_WORD, fresh_name, let, spaced_word_array
from relkit.sources.store import new_run_dir, write_table
from relkit.sources.tables import read_shared

#: Documents on which the cost and the effect of the rules are estimated.
SAMPLE_ROWS = 2000

#: A rule gets a text and its words and is true for documents to reject.
Rule = Callable[[Column, Column], Column]


def word_chars(words: Column) -> Column:
    """Code points in all words."""
    return F.length(F.array_join(words, ""))


def symbol_count(text: Column) -> Column:
    """Characters that are rare in prose and common in markup and junk."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[#*$%&|<>]"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.rlike(line, F.lit(SPACED_WORD)))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the document."""
    windows = let(words, lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)),
    ))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_words_in_repeats(w)))


def _words_in_repeats(windows: Column) -> Column:
    """Words covered by the windows of three whose hash occurs more than once."""
    placed = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    again = let(placed, lambda s: F.filter(
        s, lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"]) | (x["hash"] == F.get(s, i + 1)["hash"])
    ))
    return F.size(F.array_distinct(F.flatten(
        F.transform(again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))
    )))


def too_short(text: Column, words: Column) -> Column:
    return F.size(words) < 50


def mostly_repeated(text: Column, words: Column) -> Column:
    return 100 * repeated_words(words) > 50 * F.size(words)


def full_of_symbols(text: Column, words: Column) -> Column:
    return 10 * symbol_count(text) > F.size(words)


def repeats_lines(text: Column, words: Column) -> Column:
    return 10 * repeated_lines(text) > 3 * F.size(F.split(F.coalesce(text, F.lit("")), "\n"))


def odd_word_length(text: Column, words: Column) -> Column:
    return ~word_chars(words).between(3 * F.size(words), 12 * F.size(words))


BASE_RULES: dict[str, Rule] = {"too_short": too_short, "mostly_repeated": mostly_repeated}
RULES: dict[str, Rule] = {
    "full_of_symbols": full_of_symbols,
    "repeats_lines": repeats_lines,
    "odd_word_length": odd_word_length,
}


def order_rules(
    docs: DataFrame, rules: Mapping[str, Rule], *, text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> list[str]:
    """Names of the rules, those that reject most documents per second of run time first."""
    spark = docs.sparkSession
    total = docs.count()
    sample = docs.select(F.col(text_col).alias("text")).sample(min(1.0, 2 * sample_rows / max(total, 1)), seed=1)
    sample = write_table(sample.limit(sample_rows), new_run_dir(spark, "quality_sample"))
    sample = sample.withColumn("words", spaced_word_array(F.col("text")))

    def run(condition: Column) -> tuple[float, int]:
        """Seconds of the faster of two runs, since the first one also compiles, and the texts that it holds for."""
        timed = []
        for _ in range(2):
            began = time.perf_counter()
            found = sample.agg(F.count_if(condition)).first()[0]
            timed.append((time.perf_counter() - began, found))
        return min(timed)

    start_up, _ = run(F.size("words") < 0)  # what every run costs: starting it and splitting the words
    cost = {}
    for name, rule in rules.items():
        seconds, rejections = run(rule(F.col("text"), F.col("words")))
        cost[name] = max(seconds - start_up, 0.001) / (rejections + 0.5)
    return sorted(rules, key=cost.get)


def rejected(rules: Mapping[str, Rule], order: list[str], text: Column, words: Column) -> Column:
    """Whether a document fails a rule; rules after the first failure are not evaluated."""
    verdict = F.lit(False)
    for name in reversed(order):
        verdict = F.when(F.coalesce(rules[name](text, words), F.lit(True)), True).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, *, text_col: str = "text", rules: Mapping[str, Rule] | None = None) -> DataFrame:
    """The documents that pass every rule, with all their columns.

    Missing and empty texts have no words and are rejected as too short; repeated
    rows are judged alike.
    """
    rules = rules or {**BASE_RULES, **RULES}
    order = order_rules(docs, rules, text_col=text_col)
    words = fresh_name(docs.columns, "words")
    judged = docs.withColumn(words, spaced_word_array(F.col(text_col)))
    return judged.where(~rejected(rules, order, F.col(text_col), F.col(words))).drop(words)


def quality_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, whether the base rules reject it, and whether it is kept."""
    order = order_rules(docs, RULES, text_col=text_col)
    text, words = F.col("text"), F.col("words")
    counted = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .withColumn("words", spaced_word_array(text))
        .select(
            "id", "text", "words",
            F.size(words).cast("bigint").alias("n_words"),
            word_chars(words).cast("bigint").alias("word_chars"),
            symbol_count(text).cast("bigint").alias("n_symbols"),
            repeated_lines(text).cast("bigint").alias("n_dup_lines"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"),
        )
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    )
    kept = F.when(F.col("base_failed"), False).otherwise(~rejected(RULES, order, text, words))
    return counted.withColumn("kept", kept).drop("text", "words").withColumnRenamed("id", id_col)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality_report(read_shared(spark, data_dir, "documents"))
