"""Toxicity of texts whose offensive words may be disguised.

A disguised word is seen as a clean word sent through a noisy channel that swaps letters for look-alikes
("l0s3r"), repeats them ("looooser") or puts separators between them ("l.o.s.e.r", "l o s e r").  The
Viterbi algorithm finds the most probable clean word under a character trigram model of the corpus.
A text is then scored by the words, and beginnings of words, that mark toxic texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwell.llm.storage import written

# Letters that each look-alike can stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
SEPARATORS = ".-_*~'`,:;/\\ "
# Log probability of a look-alike in place of a letter, of a separator, and of a repeated letter.
SWAP, SEPARATE, REPEAT = -2.0, -0.5, -1.5
TRAINING_ROWS = 10_000
BEGINNING = 4, 5, 6
# Unlike toxic texts that a word must mark, and how many times more often than other texts.
MIN_TEXTS, MIN_RATIO = 10, 10
COUNTED_AT_ONCE = 200_000
REMEMBERED = 500_000

_EDGE = re.compile(r"^[^\w@$!|+€]+|[^\w@]+$")
_DISGUISED = re.compile(r"\w*(?:[\d@$!|+€]|[^\w]\w|(\w)\1\1)")
_SPACED = re.compile(r"(?<!\S)(?:\w ){3,}\w(?!\S)")


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows (word, n): occurrences of every lower-case letter-only word in all texts."""
    def run(batches):
        counts: Counter[str] = Counter()

        def flush():
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                             ["word", "n"])
            counts.clear()

        for batch in batches:
            for t in batch.column(0).to_pylist():
                counts.update((t or "").split())
                if len(counts) > COUNTED_AT_ONCE:
                    yield from flush()
        yield from flush()

    word = F.regexp_replace(F.lower("word"), r"^[^\p{L}]+|[^\p{L}]+$", "")
    return (docs.select(F.col(text)).mapInArrow(run, "word string, n long").select(word.alias("word"), "n")
            .where(F.col("word").rlike(r"^\p{L}+$")).groupBy("word").agg(F.sum("n").alias("n")))


def trigram_model(counts: DataFrame) -> dict[str, float]:
    """Log probability of each character after the two before it, over all words of ``word_counts``.

    ``^`` stands before a word and ``$`` after it.  The alphabet bounds the model's size: trigrams
    with characters outside the Latin letters are left out."""
    marked = F.concat(F.lit("^^"), "word", F.lit("$"))
    grams = counts.where(F.col("word").rlike("^[a-zß-öø-ÿ]+$")).select(
        "n", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("i"), marked.alias("word")).groupBy(
        F.substr("word", "i", F.lit(3)).alias("gram")).agg(F.sum("n").alias("n")).toPandas()
    before: Counter[str] = Counter()
    for gram, n in zip(grams["gram"], grams["n"]):
        before[gram[:2]] += int(n)
    return {g: math.log(n / before[g[:2]]) for g, n in zip(grams["gram"], grams["n"])}


class Restorer:
    """Finds the most probable clean word behind a disguised one."""

    UNSEEN = -12.0

    def __init__(self, model: dict[str, float]):
        self._model = model

    def __call__(self, seen: str, several: bool = False) -> str:
        """The clean word, or with ``several`` the clean words, parted at some of the spaces in ``seen``."""
        # A state is the last two clean characters and the last seen one; it keeps its best history, a
        # chain of characters from the last to the first.
        states = {("^^", ""): (0.0, None)}
        for c in seen.lower():
            new: dict[tuple[str, str], tuple[float, tuple | None]] = {}
            letters = [(x, SWAP) for x in LOOK_ALIKES.get(c, "")] + ([(c, 0.0)] if c.isalpha() else [])
            for (last, previous), (cost, word) in states.items():
                options = [(last[1] + x, cost + p + self._model.get(last + x, self.UNSEEN), (word, x)) for x, p in letters]
                if c in SEPARATORS or not letters:
                    options.append((last, cost + SEPARATE, word))
                if c == previous:
                    options.append((last, cost + REPEAT, word))
                if several and c == " " and last != "^^":
                    options.append(("^^", cost + SEPARATE + self._model.get(last + "$", self.UNSEEN), (word, " ")))
                for state, total, chain in options:
                    if total > new.get((state, c), (-math.inf, None))[0]:
                        new[state, c] = total, chain
            states = new
        return max((cost + self._model.get(last + "$", self.UNSEEN), self._text(word))
                   for (last, _), (cost, word) in states.items())[1]

    @staticmethod
    def _text(chain: tuple | None) -> str:
        characters = []
        while chain:
            chain, x = chain
            characters.append(x)
        return "".join(reversed(characters))


class Words:
    """Distinct restored words of a text with their beginnings; null and empty texts have none."""

    def __init__(self, model: dict[str, float], wanted: set[str] | None = None):
        self._restore, self._wanted, self._known = Restorer(model), wanted, {}

    def _of(self, token: str) -> tuple[str, ...]:
        word = _EDGE.sub("", token)
        forms = {word.lower()}
        if _DISGUISED.match(word):
            forms.add(self._restore(word))
            if " " in word:
                # Spaced letters can be several words, such as an article and an insult.
                forms.update(self._restore(word, several=True).split())
        found = {f for form in forms for f in (form, *(form[:n] + "…" for n in BEGINNING if len(form) > n)) if form}
        return tuple(found if self._wanted is None else found & self._wanted)

    def __call__(self, text: str | None) -> set[str]:
        text, known = text or "", self._known
        if len(known) > REMEMBERED:
            known.clear()
        found: set[str] = set()
        for token in set(text.split()).union(m.group() for m in _SPACED.finditer(text)):
            if token not in known:
                known[token] = self._of(token)
            if known[token]:
                found.update(known[token])
        return found


@dataclass(frozen=True)
class Judge:
    """Adds the log likelihood ratios of the toxic marks among a text's restored words."""

    model: dict[str, float]
    marks: dict[str, float]
    # Log odds of being toxic for a text without marks.
    without: float

    def scorer(self):
        words = Words(self.model, set(self.marks))
        return lambda text: 1 / (1 + math.exp(-min(30.0, self.without + sum(self.marks[w] for w in words(text)))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", rows: int = TRAINING_ROWS) -> Judge:
    """Learns the character model from all ``docs``, and the marks from at most ``rows`` labelled ones,
    chosen by the hash of their key.  Null labels are left out; without labels no text is toxic."""
    model = trigram_model(word_counts(docs, text))
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("key"), "key").limit(rows))
    # At most ``rows`` keys and labels: 12 bytes each.
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def extract(batches):
        words = Words(shared.value)
        for batch in batches:
            found = [sorted(words(t)) for t in batch.column(0).to_pylist()]
            # Copies of a text mostly have the same least hash, and count as one.
            alike = [min((zlib.crc32(w.encode()) for w in f), default=0) for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.string())), pa.array(alike, pa.int64()), batch.column(1)],
                ["words", "alike", "label"])

    found = written(texts.select("text", "label").mapInArrow(extract, "words array<string>, alike long, label int"),
                    "labelled-words")
    sizes = dict(found.groupBy("label").count().collect())
    toxic, good = F.count_distinct(F.when(F.col("label") == 1, F.col("alike"))), F.count_if(F.col("label") == 0)
    marks = (
        found.select("alike", "label", F.explode("words").alias("word")).groupBy("word")
        .agg(toxic.alias("toxic"), good.alias("good"))
        .where((F.col("toxic") >= MIN_TEXTS) & (F.col("toxic") >= MIN_RATIO * F.col("good")))
        .select("word", F.log((F.col("toxic") + 0.5) / (F.col("good") + 0.5))).collect())
    return Judge(model, dict(map(tuple, marks)), math.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 10)))


def score_toxicity(docs: DataFrame, judge: Judge, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, score): the probability that a whole text is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((judge.model, judge.marks, judge.without))

    def run(batches):
        score = Judge(*shared.value).scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([score(t) for t in batch.column(1).to_pylist()], pa.float64())], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, score double").withColumnRenamed("key", key)
