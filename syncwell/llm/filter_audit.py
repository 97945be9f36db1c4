"""How text filters interact: what each filter removes in every order of applying them.

A document is reduced to one bit per filter that it fails.  Equal combinations of bits are counted per
part of the corpus, which leaves at most 2 ** filters small rows (cells) per part.  A recursive query
then extends prefixes of filter letters by each unused letter.  It joins every possible cell, carries
the bits that were applied so far, and each level states which cells the new filter keeps, removes or
finds removed already.  The recursion depends on the number of filters alone; the counts of the parts
are joined to its rows afterwards, so one pass over the texts answers all orders.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncwell.llm.text import let, words

# Conditions on a text and its words under which a document fails a filter.
TEXT_FILTERS = {
    "A": lambda text, w: F.size(w) < 200,
    "B": lambda text, w: 100 * F.size(F.array_distinct(w)) < 50 * F.size(w),
    "C": lambda text, w: 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
    "D": lambda text, w: text.rlike("[#$%&*|]"),
}
COPY_FILTER = "E"
# With seven filters the recursion would exceed the number of rows that Spark allows by default.
MAX_FILTERS = 6

METRICS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def count_failures(docs: DataFrame, labels: DataFrame, filters: Mapping = TEXT_FILTERS, key: str = "doc_id",
                   text: str = "text", part: str = "source") -> DataFrame:
    """Documents per part and combination of failed filters: part, cell, n, n_good and n_toxic.

    Bit i of ``cell`` stands for the i-th of ``filters``, and the bit after them for documents whose
    text equals that of any smaller key.  ``labels`` holds the key, quality and toxic; a document is
    good or toxic if any of its labels has a 1 there.  A null text is empty and a null part is "".
    Rows with the same key and text are no copies of each other, and a row without a key is no copy
    of any other row and makes none."""
    def failed(t: Column) -> Column:
        return let(words(t), lambda w: sum(
            (F.when(fails(t, w), 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0)))

    texts = docs.select(F.col(key).alias("key"), F.coalesce(part, F.lit("")).alias("part"),
                        F.coalesce(text, F.lit("")).alias("text"))
    marks = labels.groupBy(F.col(key).alias("key")).agg(
        F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    # Rows without a key find no label; the digest spreads them over the tasks of the join.
    rows = (
        texts.select("key", "part", failed(F.col("text")).alias("cell"), F.sha2("text", 256).alias("digest"))
        .withColumn("spread", F.when(F.col("key").isNull(), F.xxhash64("digest")).otherwise(0))
        .join(marks.withColumn("spread", F.lit(0).cast("long")), ["key", "spread"], "left")
        .withColumn("digest", F.when(F.col("key").isNotNull(), F.col("digest")))
        .select("key", "spread", "part", "cell", "digest", F.coalesce("good", F.lit(0)).alias("good"),
                F.coalesce("toxic", F.lit(0)).alias("toxic")))
    # Copies of one text shrink to a row per part and label before they meet.
    kind = ["digest", "part", "cell", "good", "toxic"]
    kinds = (
        rows.groupBy("key", "spread", *kind).agg(F.count("*").alias("n"))
        .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("key", "n")).alias("first")))
    least = F.min("first.key").over(Window.partitionBy("digest"))
    firsts = F.when(F.col("digest").isNull(), F.col("n")).when(
        F.col("first.key") == F.col("least"), F.col("first.n")).otherwise(0)
    copies = F.lit(1 << len(filters))
    return (
        kinds.withColumn("least", least).withColumn("firsts", firsts)
        .select("part", "good", "toxic", F.inline(F.array(
            F.struct(F.col("cell"), F.col("firsts").alias("n")),
            F.struct(F.col("cell").bitwiseOR(copies).alias("cell"), (F.col("n") - F.col("firsts")).alias("n")))))
        .where("n > 0")
        .groupBy("part", "cell").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("n_good"),
                                     F.sum(F.col("n") * F.col("toxic")).alias("n_toxic")))


def _steps(spark, letters: str) -> DataFrame:
    """One row per prefix of distinct letters and per cell, with what the last filter does to the cell."""
    known = ", ".join(f"named_struct('letter', '{c}', 'bit', {1 << i})" for i, c in enumerate(letters))
    return spark.sql(f"""
        WITH RECURSIVE steps (cell, prefix, letter, kept, removed, redundant, unique_fails, applied) AS (
          SELECT int(id), '', '', 1, 0, 0, 0, 0 FROM range({1 << len(letters)})
          UNION ALL
          SELECT cell, concat(prefix, f.letter), f.letter,
                 int(cell & (applied | f.bit) = 0),
                 int(cell & applied = 0 AND cell & f.bit <> 0),
                 int(cell & applied <> 0 AND cell & f.bit <> 0),
                 int(cell = f.bit),
                 applied | f.bit
          FROM (SELECT cell, prefix, applied, explode(filter(array({known}), f -> applied & f.bit = 0)) AS f
                FROM steps)
        )
        SELECT * FROM steps WHERE prefix <> ''""")


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """What every filter does at its place in every order, per part.

    ``cells`` comes from ``count_failures`` and ``letters`` names its bits in order, six at most.
    Rows: part, filter_order, step (from 1) and documents kept after the step, removed by it,
    redundant (failing, but removed earlier), unique_fails (failing this filter only), good_lost,
    toxic_lost, and shapley: what the step's filter removes, summed over all orders.  A part has all
    its rows, with zeros where nothing happens; an empty corpus has none."""
    if not 0 < len(letters) <= MAX_FILTERS or len(set(letters)) < len(letters):
        raise ValueError(f"between one and {MAX_FILTERS} different letters are needed, not {letters!r}")
    steps = _steps(cells.sparkSession, letters)
    size = F.length("prefix")
    # The steps are the same for any corpus: at most 125,000 short rows.
    prefixes = (
        cells.join(F.broadcast(steps), "cell").groupBy("part", "prefix", "letter").agg(
            *[F.sum(F.col("n") * F.col(m)).alias(m) for m in METRICS[:4]],
            F.sum(F.col("n_good") * F.col("removed")).alias("good_lost"),
            F.sum(F.col("n_toxic") * F.col("removed")).alias("toxic_lost")))
    # One row per part: orders are prefixes of full length, and every order looks up its own prefixes.
    found = prefixes.groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("prefix", F.struct("letter", *METRICS)))).alias("at"),
        F.map_from_entries(F.array(*[F.struct(F.lit(c), F.sum(F.when(
            F.col("letter") == c, F.col("removed") * _orders_after(len(letters), size)).otherwise(0))) for c in letters])
        ).alias("shapley"))
    orders = found.select("part", "at", "shapley", F.explode(
        F.filter(F.map_keys("at"), lambda p: F.length(p) == len(letters))).alias("filter_order"))
    return (
        orders.select("part", "at", "shapley", "filter_order",
                      F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
        .withColumn("now", F.col("at")[F.substring("filter_order", F.lit(1), F.col("step"))])
        .select("part", "filter_order", "step", *[F.col(f"now.{m}") for m in METRICS],
                F.col("shapley")[F.col("now.letter")].alias("shapley")))


def _orders_after(letters: int, size: Column) -> Column:
    """Number of full orders that start with a prefix of ``size`` letters."""
    return F.element_at(F.array(*[F.lit(math.factorial(letters - k)) for k in range(1, letters + 1)]), size)


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  part: str = "source") -> DataFrame:
    """``audit_orders`` of the text filters and the copy filter over all ``docs``."""
    return audit_orders(count_failures(docs, labels, TEXT_FILTERS, key, text, part), "".join(TEXT_FILTERS) + COPY_FILTER)
