"""Language identification by cross-parsing.

A sample of labelled text per language becomes a suffix automaton. A document
is cut, language by language, into the longest phrases that occur in that
language's sample; the language that needs the fewest phrases wins. Automata are
dense transition tables, so a task parses thousands of text pieces in step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casematch.llm.text_arrays import small_batches, text_bytes
from casematch.session import ship_package

LANE = 256   # bytes parsed in one piece; a cut adds at most one phrase in every language


def letters(text: Column) -> Column:
    """Lower-case words without digits, marks and punctuation, one space between them."""
    return F.trim(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}]+", " ")))


def suffix_automaton(codes: list[int], alphabet: int) -> np.ndarray:
    """Transition table (states x alphabet, -1 for none) that accepts every substring of ``codes`` from state 0."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    table = np.full((len(moves), alphabet), -1, np.int32)
    for state, out in enumerate(moves):
        for c, to in out.items():
            table[state, c] = to
    return table


def fit(labelled: DataFrame, rows_per_language: int = 60, sample_bytes: int = 30_000, id_col: str = "doc_id",
        text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray, list[np.ndarray]]:
    """Languages, the code of each byte, and one automaton per language.

    Fitted on a bounded sample: of each language the ``rows_per_language`` rows
    with the smallest hashed ids, evenly shortened to ``sample_bytes`` in all.
    Rows without a language or without letters are not used.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id", "text")
    share = sample_bytes // rows_per_language
    rows = (labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows_per_language)
            .select("lang", "nth", F.substring(letters(F.substring("text", 1, 4 * share)), 1, share).alias("text"))
            .collect())
    texts: dict[str, bytes] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.nth)):
        texts[r.lang] = texts.get(r.lang, b"") + r.text.encode() + b" "
    seen = sorted(set(b"".join(texts.values())))
    code = np.ones(256, np.uint8)            # 1: a byte no sample has; 0: past the end
    code[seen] = np.arange(2, len(seen) + 2)
    return list(texts), code, [suffix_automaton(code[np.frombuffer(t, np.uint8)].tolist(), len(seen) + 2)
                               for t in texts.values()]


def count_phrases(lanes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases that each lane (a column of codes, 0 after its end) is cut into."""
    width = table.shape[1]
    table = table.copy()
    table[:, 0] = 0
    flat, restart = table.ravel(), np.maximum(table[0], 0)
    state = np.zeros(lanes.shape[1], np.int32)
    count = np.zeros(lanes.shape[1], np.int32)
    for codes in lanes:
        state = flat[state * width + codes]
        stuck = state < 0
        count += stuck
        state = np.where(stuck, restart[codes], state)
    return count + 1


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, code, tables = model.value
        for b in small_batches(batches, "text"):
            data, rows = text_bytes(b.column("text"))
            n = np.diff(rows)
            pieces = -(-n // LANE)
            first = np.concatenate([[0], np.cumsum(pieces)])
            owner = np.repeat(np.arange(len(n)), pieces)
            start = rows[owner] + (np.arange(len(owner)) - first[owner]) * LANE
            at = start + np.arange(LANE)[:, None]
            lanes = np.where(at < rows[owner + 1], code[data[np.minimum(at, max(0, len(data) - 1))]], 0) if len(owner) \
                else np.zeros((0, 0), np.int32)
            phrases = np.array([np.bincount(owner, count_phrases(lanes.astype(np.int32), t), len(n)) if len(owner)
                                else np.zeros(len(n)) for t in tables]).reshape(len(tables), len(n))
            best, lang, score = phrases.argmin(axis=0) if len(tables) else np.zeros(len(n), int), [], []
            ordered = np.sort(phrases, axis=0)
            for i in range(len(n)):
                known = n[i] > 0 and bool(languages)
                lang.append(languages[best[i]] if known else "und")
                score.append(1 - ordered[0, i] / ordered[1, i] if known and len(tables) > 1 else float(known))
            yield pa.RecordBatch.from_arrays([b.column("id"), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                             ["id", "lang_pred", "score"])
    return run


def predict(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, lang_pred, score for every row.

    score is 1 - phrases of the winner / phrases of the runner-up, from 0 (a tie,
    which the first language in order wins) to 1. A null text, or one without a
    letter, is ``und`` with score 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    return (docs.select(F.col(id_col).cast("long").alias("id"), letters(F.col(text_col)).alias("text"))
            .mapInArrow(_predict(spark.sparkContext.broadcast(model)), "id long, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
