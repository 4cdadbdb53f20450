"""Quality rules as a cascade that stops at the first rule a document fails.

Counts that every document reports are taken first. The further rules cost a
pass over the text each, so their cost and the share they reject are measured
on a sample, and the rule that rejects most for its cost goes first. The order
changes the time spent, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchrank.llm.common import NO_WORD, WORD, written

SYMBOLS = r"[^#*$%&|<>]+"


def _let(value: Column, use) -> Column:
    """`use(value)` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, NO_WORD), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that stand in the text twice or more.

    The windows' hashes are sorted with their places, so equal windows are
    neighbours; each place then adds the words that the place before it doesn't cover.
    """
    windows = F.when(F.size(words) < 3, F.array().cast("array<struct<hash:bigint,at:int>>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))))

    def covered(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: F.coalesce(F.get(ordered, i - 1)["hash"] == x["hash"], F.lit(False))
                         | F.coalesce(F.get(ordered, i + 1)["hash"] == x["hash"], F.lit(False)))
        places = F.sort_array(F.transform(again, lambda x: x["at"]))
        start = F.struct(F.lit(0).cast("bigint").alias("sum"), F.lit(-3).alias("last"))
        return F.aggregate(places, start, lambda a, at: F.struct(
            (a["sum"] + F.least(F.lit(3), at - a["last"])).alias("sum"), at.alias("last")), lambda a: a["sum"])

    return _let(F.sort_array(windows), covered)


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, text and the counts on which the rules rest; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = _let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("n_repeat_words")))
    duplicates = _let(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long"))
    return docs.select(
        "doc_id", text.alias("text"), counts.alias("_counts"),
        F.length(F.regexp_replace(text, NO_WORD, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        duplicates.alias("n_dup_lines"),
    ).select("doc_id", "text", "_counts.n_words", "word_chars", "n_symbols", "n_dup_lines", "_counts.n_repeat_words")


def rules() -> dict[str, Column]:
    """What a document must pass beside the base rule, by name."""
    text, words, chars = F.col("text"), F.col("n_words"), F.col("word_chars")
    return {
        "few symbols": F.col("n_symbols") * 10 <= words,
        "usual word length": chars.between(2 * words, 15 * words),
        "few repeated lines": F.col("n_dup_lines") * 3 <= F.size(F.split(text, "\n")),
        "mostly letters": F.length(F.regexp_replace(text, r"\P{L}+", "")) * 10 >= chars * 6,
        "not shouted": F.length(F.regexp_replace(text, r"\P{Lu}+", "")) * 10 <= chars * 5,
    }


def order_rules(sample: DataFrame, found: dict[str, Column]) -> list[str]:
    """The rules' names, the most rejection for its cost first; ties by name."""
    worth = {}
    for name, passes in found.items():
        began = time.perf_counter()
        rejected = sample.agg(F.avg((~passes).cast("double"))).first()[0] or 0.0
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(found, key=lambda name: (-worth[name], name))


def judge(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Every document's counts, whether it fails the base rule, and whether it is kept.

    Base rule: 50 words at least, and no more than half of them in repeated
    three-word windows. `sample_rows` documents are enough to order the other
    rules; an empty table leaves them in any order.
    """
    found = rules()
    sample = written(measured(docs.limit(sample_rows)), "rule-sample")
    fails = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    cascade = F.when(F.col("base_failed"), False)
    for name in order_rules(sample, found):
        cascade = cascade.when(~found[name], False)
    return measured(docs).withColumn("base_failed", fails).withColumn("kept", cascade.otherwise(True)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
