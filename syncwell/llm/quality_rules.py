"""Rule-based quality filter that runs as a short-circuit cascade.

Every rule has a cost and rejects some share of the documents.  Both are estimated on a bounded
sample, and the rules then run in the order of rejections per second, so that most poor documents
meet one cheap rule and never reach the expensive ones.  The order changes the run time only: a
document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncwell.llm.storage import written
from syncwell.llm.text import SPACE, WORD_CHARACTER, let, window_hashes, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
# Documents that are taken to order the rules, and how often each rule judges them.
SAMPLE_ROWS = 300
REPEATS = 3
# Shorter differences between two jobs are noise.
LEAST_SECONDS = 0.01


def _only(text: Column, characters: str) -> Column:
    """Number of characters of ``text`` that are in the class ``characters``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def word_characters(text: Column) -> Column:
    return F.length(F.regexp_replace(text, SPACE, "")).cast("long")


def symbol_count(text: Column) -> Column:
    return _only(text, SYMBOLS)


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(lines_with_words(text), lambda a: (F.size(a) - F.size(F.array_distinct(a))).cast("long"))


def repeated_words(word_array: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the text.

    Equal windows are neighbours once their hashes are sorted.  The starts of repeated windows, in
    order, then each add the one to three words that the window before them has not covered."""

    def covered(starts: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(
            starts, start,
            lambda a, s: F.struct((a["n"] + F.least(F.lit(3), s - a["last"])).alias("n"), s.alias("last")),
        )["n"]

    def starts_of(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ranked, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])),
            lambda x: x["i"])))

    def of_hashes(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            covered(starts_of(hashes)))

    return let(window_hashes(word_array, 3), of_hashes)


@dataclass(frozen=True)
class Rule:
    """``rejects(text, words)`` says whether the rule rejects a document."""

    name: str
    rejects: Callable[[Column, Column], Column]


def too_short(text: Column, w: Column) -> Column:
    return F.size(w) < MIN_WORDS


def too_repetitive(text: Column, w: Column) -> Column:
    return 100 * repeated_words(w) > 50 * F.size(w)


BASE_RULES = (Rule("too_short", too_short), Rule("too_repetitive", too_repetitive))
STYLE_RULES = (
    Rule("symbols", lambda text, w: 10 * symbol_count(text) > F.size(w)),
    Rule("word_length", lambda text, w: ~word_characters(text).between(2 * F.size(w), 12 * F.size(w))),
    Rule("repeated_lines", lambda text, w: let(
        lines_with_words(text), lambda a: 10 * F.size(F.array_distinct(a)) < 7 * F.size(a))),
    Rule("capitals", lambda text, w: 10 * _only(text, r"\p{Lu}") > 4 * word_characters(text)),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by falling number of rejections per second, measured on about ``sample_rows`` documents.

    The sample comes from all partitions and stays in the shared folder.  A rule's time is that of a job
    over the repeated sample, less the time of the same job without the rule."""
    rows = docs.count()
    if not rows:
        return list(rules)
    sample = written(docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).sample(
        min(1.0, sample_rows / rows), seed=1), "rule-sample")
    repeated = sample.select("text", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))).alias("run"))

    def measured(rejects: Callable[[Column, Column], Column]) -> tuple[int, float]:
        """Rejected rows, and seconds taken."""
        job = repeated.agg(F.count_if(let(words(F.col("text")), lambda w: rejects(F.col("text"), w))))
        job.collect()  # the first run also compiles the rule
        began = time.perf_counter()
        return job.first()[0], time.perf_counter() - began

    _, idle = measured(lambda text, w: F.size(w) < 0)
    gains = {}
    for rule in rules:
        rejected, seconds = measured(rule.rejects)
        gains[rule.name] = rejected / max(seconds - idle, LEAST_SECONDS)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def passes(text: Column, w: Column, rules: Sequence[Rule]) -> Column:
    """False at the first rule, in the given order, that rejects; later rules are not computed."""
    if not rules:
        return F.lit(True)
    cascade = F.when(rules[0].rejects(text, w), False)
    for rule in rules[1:]:
        cascade = cascade.when(rule.rejects(text, w), False)
    return cascade.otherwise(True)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES, text: str = "text") -> DataFrame:
    """Rows of ``docs`` that no rule rejects, with all their columns.

    Null and empty texts have no words and are rejected as too short."""
    ordered = order_rules(docs, rules, text)
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.where(let(words(whole), lambda w: passes(whole, w, ordered)))


def measure(docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and verdict per row: key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed and kept.

    ``base_failed`` marks texts under 50 words or with over half of the words in repeated windows.
    ``kept`` is true if the base rules and ``rules`` accept the text.  Null texts count as empty;
    further columns of ``docs`` are ignored."""
    ordered = order_rules(docs, rules, text)
    whole = F.coalesce(F.col(text), F.lit(""))

    def judged(w: Column) -> Column:
        counts = F.struct(
            F.size(w).cast("long").alias("n_words"), word_characters(whole).alias("word_chars"),
            symbol_count(whole).alias("n_symbols"), duplicate_lines(whole).alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"))

        def verdict(c: Column) -> Column:
            failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
            return F.struct(
                *[c[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                failed.alias("base_failed"), F.when(failed, False).otherwise(passes(whole, w, ordered)).alias("kept"))

        return let(counts, verdict)

    return docs.select(F.col(key), let(words(whole), judged).alias("judged")).select(key, "judged.*")
