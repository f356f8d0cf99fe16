"""Quality rules: an ordered list of threshold conjunctions learned from labelled text statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import let, shingle_hashes, words
from tidemark.tables import load

#: Labelled documents that the rules are learned from, at most.
SAMPLE_ROWS = 6000
WINDOW_WORDS = 8
#: Share of rejected labelled documents that must be bad, on rows the rule has not seen.
PRECISION = 0.95
MAX_RULES, MAX_CONDITIONS = 8, 4


def repeated_words(tokens: Column, window: int = WINDOW_WORDS) -> Column:
    """Words that stand in a run of ``window`` words found twice or more in the text, each word once."""

    def covered(hashes: Column) -> Column:
        places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def alike(x: Column, other: Column) -> Column:
            return F.coalesce(x["h"] == other["h"], F.lit(False))

        twice = let(places, lambda p: F.filter(p, lambda x, i: alike(x, F.get(p, i - 1)) | alike(x, F.get(p, i + 1))))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        new = let(starts, lambda s: F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - x, F.lit(window)))))
        return F.aggregate(new, F.lit(0).cast("bigint"), lambda total, n: total + n)

    hashes = shingle_hashes(tokens, window)
    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(covered(h)))
    return F.when(F.size(tokens) < window, F.lit(0).cast("bigint")).otherwise(counted)


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, characters, ""))).cast("bigint")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each text: words, their characters, symbols, repeated lines and words, capitals, distinct words.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty.  The
    counts come out of a generator, which Spark does not push filters on them
    through; pushed filters would count every text again.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tokens", words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.regexp_replace(x, r"^[\x20\x09-\x0D]+", "")) > 0)
    counts = F.struct(
        F.size("tokens").cast("bigint").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("bigint").alias("word_chars"),
        _count(F.col("text"), r"[#*$%&|<>]").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
        _count(F.col("text"), r"\p{Lu}").alias("n_capitals"),
        F.size(F.array_distinct("tokens")).cast("bigint").alias("n_distinct_words"),
    )
    return texts.select("doc_id", F.inline(F.array(counts)))


def measures() -> dict[str, Column]:
    """What the rules may set thresholds on, from the columns of ``text_statistics``; empty texts measure 0.

    None grows with the length of a text alone; so vocabulary compares the
    logarithms of distinct words and words, not their numbers.
    """
    n_words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / n_words,
        "capital_share": F.col("n_capitals") / chars,
        "word_length": F.col("word_chars") / n_words,
        "repeat_share": F.col("n_repeat_words") / n_words,
        "vocabulary": F.ln(F.greatest("n_distinct_words", F.lit(1))) / F.ln(F.greatest("n_words", F.lit(2))),
        "dup_lines_per_word": F.col("n_dup_lines") / n_words,
    }


def fails_limits() -> Column:
    """Under 20 words, or over 30 % of the words in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``measure >= threshold``, or below it."""

    measure: str
    at_least: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.measure] >= self.threshold) == self.at_least

    def column(self) -> Column:
        value = measures()[self.measure]
        return value >= self.threshold if self.at_least else value < self.threshold


def best_condition(table: dict[str, np.ndarray], bad: np.ndarray) -> Condition | None:
    """The condition with the greatest information gain on bad rows; of equal ones, that with the widest gap at its threshold."""
    before = np.log2(bad.mean())
    best, found = (1e-6, 0.0), None
    for name, values in table.items():
        order = np.argsort(values, kind="stable")
        value, hits = values[order], np.cumsum(bad[order])
        cut = np.flatnonzero(value[1:] > value[:-1])
        gap = (value[cut + 1] - value[cut]) / (value[-1] - value[0] or 1)
        for at_least in (True, False):
            covered = len(value) - cut - 1 if at_least else cut + 1
            positive = hits[-1] - hits[cut] if at_least else hits[cut]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(positive > 0, positive * (np.log2(positive / covered) - before), 0)
            for i in np.flatnonzero(gain >= gain.max(initial=1e-6) - 1e-9):
                if (gain[i], gap[i]) > best:
                    best = gain[i], gap[i]
                    found = Condition(name, at_least, float((value[cut[i]] + value[cut[i] + 1]) / 2))
    return found


def all_hold(rule: list[Condition], table: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(table) for c in rule), np.ones(n, bool))


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = PRECISION) -> list[list[Condition]]:
    """Sequential covering: grow a conjunction on two thirds of the rows, prune it on the others, set aside what it covers, go on.

    Stops at the first rule that is not precise enough on the rows kept for pruning.
    """
    held = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES and (left & bad & ~held).any():
        rule: list[Condition] = []
        now = left & ~held
        while len(rule) < MAX_CONDITIONS and not bad[now].all():
            condition = best_condition({k: v[now] for k, v in table.items()}, bad[now])
            if condition is None:
                break
            rule.append(condition)
            now &= condition.holds(table)

        def worth(rule: list[Condition], left: np.ndarray = left) -> float:
            covered = all_hold(rule, table, len(bad)) & left & held
            return (bad[covered].sum() + 1) / (covered.sum() + 2)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule.pop()
        covered = all_hold(rule, table, len(bad)) & left
        seen = covered & held
        if not rule or not seen.any() or bad[seen].mean() < precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The rules in order as one conditional expression: the number of the rule that rejects a text, or null."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(reduce(Column.__and__, [c.column() for c in rule]), i).otherwise(out)
    return out


def learn_from(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[list[Condition]]:
    """Rules from the statistics of at most ``sample_rows`` labelled documents, chosen by hash of the id.

    Those that fail the fixed limits are left out, as no rule need catch them.
    """
    chosen = labels.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select("doc_id", "quality")
    stats = text_statistics(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    rows = stats.select("doc_id", fails_limits().alias("failed"), *[c.alias(name) for name, c in measures().items()]).join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    rows = [r for r in rows if not r["failed"]]
    if not rows:
        return []
    return learn_rules({name: np.array([r[name] for r in rows]) for name in measures()}, np.array([r["quality"] == 0 for r in rows]))


def judge(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """Statistics of every document, whether it fails the fixed limits, the rule that rejects it, and whether it is kept.

    Null and empty texts fail the fixed limits.
    """
    judged = text_statistics(docs).withColumn("base_failed", fails_limits()).withColumn("rule", verdict(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, by rules learned from the labels."""
    docs = load(spark, folder, "documents")
    return judge(docs, learn_from(docs, load(spark, folder, "labels")))
