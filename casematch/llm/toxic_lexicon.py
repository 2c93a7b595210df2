"""Toxicity from a weighted lexicon, matched with one Aho-Corasick automaton.

Texts are folded first: lower case, accents dropped, look-alike letters of
other scripts and digits or signs inside words read as the Latin letters they
imitate. Entries are whole words or beginnings of words that toxic texts hold
far more often than others; exceptions are phrases around an entry that other
texts hold at least as often. The longest entry or exception wins at each
place, and an exception weighs nothing. The weights found in a text are divided
by the square root of its length and turned into a probability.

Entries, exceptions and the probability are learned from a bounded sample of
labelled texts; scoring covers every text in full.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casematch.llm.text_arrays import small_batches
from casematch.session import ship_package
from casematch.sources.sinks import store

# Letters of other scripts that look like Latin ones, then digits and signs used in place of letters.
LOOKALIKES = {"а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h",
              "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x",
              "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
              "χ": "x", "ı": "i", "ł": "l", "ø": "o", "đ": "d"}
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
COMBINING = {c: None for c in range(0x300, 0x370)}
TABLE = str.maketrans(LOOKALIKES | SUBSTITUTES) | COMBINING
WORD = re.compile(r"[^\W_]+(?:[@$!][^\W_]+)*")
HAS_LETTER = re.compile(r"[^\W\d_]")

SHORTEST, LONGEST = 3, 12     # letters of a word's beginning that may be an entry


@dataclass(frozen=True)
class Lexicon:
    """Weights of entries (exceptions weigh 0), and the line from a text's weight to its log odds."""
    weights: dict[str, float]
    slope: float = 1.0
    intercept: float = -1.0


def fold(text: str) -> list[str]:
    """The folded words of a text that hold a letter."""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text).translate(COMBINING)
    return [w.translate(TABLE) if not w.isalpha() or not w.isascii() else w
            for w in WORD.findall(text.lower()) if HAS_LETTER.search(w)]


def spaced(words: list[str]) -> str:
    """Words with a space on both sides of each, so that neighbours never share one."""
    return f" {'  '.join(words)} " if words else ""


def beginnings(word: str) -> list[str]:
    """The entries a word can match: itself, and its beginnings."""
    return [f" {word} "] + [f" {word[:n]}" for n in range(SHORTEST, min(len(word), LONGEST + 1))]


def phrases(words: list[str], weights: dict[str, float]) -> set[str]:
    """Every word with an entry, together with the word before it and with the word after it."""
    found = set()
    for i, word in enumerate(words):
        if any(e in weights for e in beginnings(word)):
            found.update(spaced(words[k:k + 2]) for k in (i - 1, i) if 0 <= k < len(words) - 1)
    return found


def automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in weights.items():
        found.add_word(entry, weight)
    if weights:
        found.make_automaton()
    return found


def text_weight(text: str | None, entries: ahocorasick.Automaton) -> float:
    """Weights of all matches over the square root of the number of words (five added)."""
    words = fold(text or "")
    total = sum(w for _, w in entries.iter_long(spaced(words))) if words and len(entries) else 0.0
    return total / (len(words) + 5) ** 0.5


def _class_counts(sample: DataFrame, keys_of) -> DataFrame:
    """Per key that ``keys_of(words)`` gives: texts of the sample that hold it, toxic and other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found[toxic].update(set(keys_of(fold(text or ""))))
            keys = list(found[0] | found[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array([found[1][k] for k in keys], pa.int64()),
                 pa.array([found[0][k] for k in keys], pa.int64())], ["entry", "toxic", "other"])
    return (sample.select("text", "toxic").mapInArrow(run, "entry string, toxic long, other long")
            .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def log_odds(toxic_texts: int, other_texts: int) -> Column:
    """Log ratio of a key's share of toxic texts to its share of the others, half a text added to each."""
    return F.log((F.col("toxic") + 0.5) / (toxic_texts + 1)) - F.log((F.col("other") + 0.5) / (other_texts + 1))


def without_nested(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Entries less those whose texts are nearly all covered by one longer entry: ' tras' next to ' trash '."""
    longer: Counter = Counter()
    for entry, (texts, _) in found.items():
        for n in range(SHORTEST + 1, len(entry)):
            longer[entry[:n]] = max(longer[entry[:n]], texts)
    return {e: weight for e, (texts, weight) in found.items() if texts > 1.2 * longer[e]}


def calibrate(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic regression; one text of each end steadies separable samples."""
    x = np.concatenate([x, [0.0, max(x.max(initial=0.0), 1.0)]])
    y = np.concatenate([y, [0.0, 1.0]])
    design, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(hessian, design.T @ (y - p) - 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, entries: int = 5_000, least_texts: int = 5,
        least_log_odds: float = 2.0, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """The lexicon of the labelled texts with the ``sample_rows`` smallest hashed ids.

    An entry is in at least ``least_texts`` toxic texts and exp(``least_log_odds``)
    times more frequent in them; the ``entries`` with the most evidence are
    taken. Rows without an id or label teach nothing; without toxic texts the
    lexicon is empty and every score is low.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .where("id is not null and toxic in (0, 1)").orderBy(F.xxhash64("id"), "id", "toxic").limit(sample_rows))
    sample = store(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(chosen), "id").repartition(docs.sparkSession.sparkContext.defaultParallelism, "id"),
                   "labelled_texts")
    texts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    odds = log_odds(texts.get(1, 0), texts.get(0, 0))
    found = (_class_counts(sample, lambda words: (e for w in set(words) for e in beginnings(w)))
             .where(F.col("toxic") >= least_texts).withColumn("weight", odds).where(F.col("weight") >= least_log_odds)
             .orderBy((F.col("toxic") * F.col("weight")).desc(), "entry").limit(entries).collect())
    weights = without_nested({r.entry: (r.toxic, r.weight) for r in found})
    harmless = (_class_counts(sample, lambda words: phrases(words, weights))
                .where(F.col("other") >= least_texts).where(odds <= 0)
                .orderBy(F.col("other").desc(), "entry").limit(entries).collect())
    weights |= {r.entry: 0.0 for r in harmless}
    scored = weigh(sample, weights).select("weight", "toxic").toArrow()     # two numbers a row of the sample
    return Lexicon(weights, *calibrate(scored.column("weight").to_numpy(), scored.column("toxic").to_numpy()))


def weigh(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` with the column weight in place of text."""
    other = [c for c in docs.columns if c != "text"]
    fields = [docs.schema[c] for c in other]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = automaton(shared.value)
        for batch in small_batches(batches, "text"):
            found = [text_weight(text.as_py(), entries) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in other] + [pa.array(found, pa.float64())],
                                             [*other, "weight"])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields)
    return docs.mapInArrow(run, f"{schema}, weight double")


def score(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, weight and score (0 to 1) for every row; a null text scores as an empty one."""
    ship_package(docs.sparkSession)
    rows = weigh(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), lexicon.weights)
    odds = F.lit(lexicon.slope) * F.col("weight") + F.lit(lexicon.intercept)
    return rows.select(F.col("id").alias(id_col), "weight", (1 / (1 + F.exp(-odds))).alias("score"))
