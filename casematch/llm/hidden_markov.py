"""A hidden Markov language model trained by Baum-Welch and scored exactly.

Hidden states emit word classes (hash buckets), and a class emits its words by
their smoothed corpus frequency. So the parameters have a fixed size, while word
counts cover the whole training text and stay a distributed table. Each training
pass sums expected counts over all partitions. Scores are exact likelihoods of
whole texts by the scaled forward recursion.

Every pass reads the texts again and hashes their words, which costs less than
storing and moving them in another form. Counts of frequent words are broadcast;
only the other words of a text are joined with the word counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casematch.llm.text_arrays import small_batches, word_hashes
from casematch.session import ship_package
from casematch.sources.sinks import store

CLASSES = 1 << 13          # word classes; then come the symbols for unknown words and for the end of a text
UNKNOWN, END = CLASSES, CLASSES + 1
PIECE = 128                # tokens that one training sequence counts
CONTEXT = 16               # further tokens read on both sides of it, so that states settle before it and moves cross its ends
SEED_TEXTS, SEED_LENGTH = 1000, 1 << 14    # most texts, and characters in each, that part the states before training


class Model(NamedTuple):
    """first[state], move[state, next state], emit[symbol, state]."""
    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in small batches, the hashes of all their words and the first word of each row (and the total)."""
    for b in small_batches(batches, "text"):
        hashes, start = word_hashes(b.column("text"))
        yield b, hashes.view(np.int64), start


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, hashes, _ in _hashed(batches):
        words, count = np.unique(hashes, return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words, "c": count})


def with_ends(symbols: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts with END after each, and the new starts."""
    return np.insert(symbols, start[1:], END), start + np.arange(len(start))


def training_pieces(start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First token read, number read, and the span counted (relative to the first) of every piece of the texts."""
    n = np.diff(start)
    per_text = -(-n // PIECE)
    text = np.repeat(np.arange(len(n)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    own = start[text] + nth * PIECE
    done = np.minimum(own + PIECE, start[text + 1])
    first = np.maximum(own - CONTEXT, start[text])
    return first, np.minimum(done + CONTEXT, start[text + 1]) - first, own - first, done - first


def expected_counts(model: Model, symbols: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Forward-backward over pieces of the texts: expected first states, moves and emissions, end to end.

    Every token and every move is counted once, in the piece that owns it. Only the first piece of a text counts a
    first state; the others take theirs from the tokens before them.
    """
    k = len(model.first)
    pieces, sizes, begin, done = training_pieces(start)
    order = np.argsort(-sizes, kind="stable")
    pieces, sizes, begin, done = pieces[order], sizes[order], begin[order], done[order]
    out = [np.zeros(k), np.zeros((k, k)), np.zeros((len(model.emit), k))]
    move, emit = model.move.astype(np.float32), model.emit.astype(np.float32)
    for a in range(0, len(pieces), 2048):   # bounds the memory for the state probabilities
        p, n, own, stop = (x[a:a + 2048] for x in (pieces, sizes, begin, done))
        active = [int((n > t).sum()) for t in range(n[0])]
        seen = [emit[symbols[p[:m] + t]] for t, m in enumerate(active)]
        ahead, scale = [], []
        for t, m in enumerate(active):
            x = seen[t] * (ahead[-1][:m] @ move if t else model.first.astype(np.float32))
            scale.append(x.sum(axis=1, keepdims=True))
            ahead.append(x / scale[-1])
        back, shown = np.ones((active[-1], k), np.float32), []
        for t in range(len(active) - 1, -1, -1):
            m = active[t]
            if len(back) < m:   # pieces that end here
                back = np.concatenate([back, np.ones((m - len(back), k), np.float32)])
            counted = ((own[:m] <= t) & (t < stop[:m])).astype(np.float32)[:, None]
            here = ahead[t] * back * counted
            shown.append((symbols[p[:m] + t], here))
            if t == 0:
                out[0] += here.sum(axis=0)
            else:
                arriving = seen[t] * back / scale[t]
                out[1] += model.move * (ahead[t - 1][:m].T @ (arriving * counted))
                back = arriving @ move.T
        which, weight = (np.concatenate(x) for x in zip(*shown))
        for state in range(k):
            out[2][:, state] += np.bincount(which, weight[:, state], len(model.emit))
    return np.concatenate([x.ravel() for x in out])


def improved(counts: np.ndarray, states: int, unigram: np.ndarray) -> Model:
    """The model that the expected counts give; emissions lean on class frequencies with a weight of 200 tokens."""
    first, move, emit = np.split(counts, [states, states + states * states])
    emit = emit.reshape(-1, states) + 200 * unigram[:, None]
    emit[UNKNOWN] = 0
    emit = emit / emit.sum(axis=0) * (1 - unigram[UNKNOWN])
    emit[UNKNOWN] = unigram[UNKNOWN]    # unknown words are as likely as under plain word counts
    move = move.reshape(states, states) + 0.1
    return Model((first + 0.1) / (first + 0.1).sum(), move / move.sum(axis=1, keepdims=True), emit)


def log_likelihoods(model: Model, symbols: np.ndarray, start: np.ndarray) -> np.ndarray:
    """log10 probability of each symbol sequence by the scaled forward recursion."""
    n = np.diff(start)
    order = np.argsort(-n, kind="stable")
    begin, n = start[:-1][order], n[order]
    scale = np.ones(len(symbols))
    state = np.broadcast_to(model.first, (len(n), len(model.first)))
    active = np.searchsorted(-n, -np.arange(n[0] if len(n) else 0), "left")
    for t, m in enumerate(active):
        at = begin[:m] + t
        state = (state[:m] @ model.move if t else state[:m]) * model.emit[symbols[at]]
        total = state.sum(axis=1)
        scale[at] = total
        state = state / total[:, None]
    sums = np.concatenate([[0.0], np.cumsum(np.log10(scale))])
    return sums[start[1:]] - sums[start[:-1]]


def some_texts(symbols: np.ndarray, start: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of the texts for which ``which`` is true, end to end, and their starts."""
    n = np.diff(start)
    return symbols[np.repeat(which, n)], np.concatenate([[0], np.cumsum(n[which])])


def _sums(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[start])


def _gains(model: Model, class_log: np.ndarray, symbols: np.ndarray, start: np.ndarray) -> np.ndarray:
    """What the order of the word classes adds to each text's score by word counts alone."""
    return log_likelihoods(model, symbols, start) - _sums(class_log[symbols], start)


def score_texts(docs: DataFrame, states: int = 6, passes: int = 2, id_col: str = "doc_id", text_col: str = "text",
                held_col: str = "held_out", listed: int = 1 << 22) -> DataFrame:
    """Train on the rows where ``held_col`` is not true and score all rows.

    Returns ``id_col``, ``held_col``, n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score (log10 probability by
    smoothed word counts) and score (by the model). A null or empty text is only
    an end. Words are compared with A-Z lower-cased. Without training rows both
    models know no word. Words that make up at least one in ``listed`` training
    tokens are broadcast with their counts, so there are at most ``listed`` of
    them; the result does not depend on it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(held_col), F.lit(False)).alias("held"))
    training = rows.where(~F.col("held")).select("id", "text")
    counts = store(training.mapInArrow(_word_counts, "word long, c long").groupBy("word").agg(F.sum("c").alias("c")),
                   "word_counts")
    ends = training.count()
    per_class = np.zeros((2, CLASSES + 2))
    for r in (counts.groupBy(F.col("word").bitwiseAND(CLASSES - 1).alias("k"))
              .agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("v")).collect()):
        per_class[:, r.k] = r.c, r.v
    per_class[:, END] = ends, ends > 0
    total, distinct = per_class.sum(axis=1)
    mass = per_class[0] + 0.5 * per_class[1]
    mass[UNKNOWN] = 0.5
    mass[END] = ends + 0.5
    whole = total + 0.5 * (distinct + 1)
    unigram = mass / mass.sum()

    def learn(batches: Iterator[pa.RecordBatch], model: Model) -> np.ndarray:
        sums = np.zeros(cells)
        for _, hashes, start in _hashed(batches):
            sums += expected_counts(model, *with_ends(hashes & (CLASSES - 1), start))
        return sums

    # Start from random leanings of the states, settled on a few texts; then every pass covers all training text.
    cells = states + states * states + len(unigram) * states
    rng = np.random.default_rng(0)
    model = improved(np.concatenate([np.ones(states), (np.eye(states) * 50 + 1).ravel(),
                                     (unigram[:, None] * 1e4 * rng.gamma(1.0, 1.0, (len(unigram), states))).ravel()]),
                     states, unigram)
    few = (training.where(F.length("text") <= SEED_LENGTH).orderBy(F.xxhash64("id", "text"), "id").limit(SEED_TEXTS)
           .toArrow())
    for _ in range(12 if few.num_rows else 0):
        model = improved(learn(few.to_batches(), model), states, unigram)
    for _ in range(passes):
        now = spark.sparkContext.broadcast(model)

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = learn(batches, now.value)
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pydict({"cell": at, "value": sums[at]})

        sums = np.zeros(cells)
        found = (training.mapInArrow(partial, "cell long, value double").groupBy("cell")
                 .agg(F.sum("value").alias("value")).toArrow())
        sums[found["cell"].to_numpy()] = found["value"].to_numpy()
        model = improved(sums, states, unigram)

    frequent = counts.where(F.col("c") * listed >= int(total)).orderBy("word").toArrow()
    final = spark.sparkContext.broadcast((model, np.log10(np.maximum(mass, 0.5) / whole),
                                          np.append(frequent["word"].to_numpy(), np.iinfo(np.int64).max),
                                          np.append(frequent["c"].to_numpy(), 0)))

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, class_log, listed_words, listed_counts = final.value
        done = TaskContext.get().partitionId() << 40
        for b, hashes, bounds in _hashed(batches):
            words, tokens = np.unique(hashes, return_inverse=True)
            held = b.column("held").to_numpy(zero_copy_only=False).astype(bool)
            at = np.searchsorted(listed_words, words)
            count = np.where(listed_words[at] == words, listed_counts[at], 0)
            symbols, start = with_ends((words & (CLASSES - 1))[tokens], bounds)
            base = np.insert(np.where(count > 0, np.log10((count + 0.5) / whole), 0.0)[tokens], bounds[1:], class_log[END])
            known = np.insert(count[tokens] > 0, bounds[1:], ends > 0)
            rare = np.flatnonzero(count[tokens] == 0)
            text = np.searchsorted(bounds, rare, "right") - 1
            trained = np.bincount(tokens, np.repeat(~held, np.diff(bounds)), len(words)) > 0
            waits = np.bincount(text[~trained[tokens[rare]]], minlength=b.num_rows) > 0
            gain = np.full(len(waits), np.nan)
            gain[~waits] = _gains(model, class_log, *some_texts(symbols, start, ~waits))
            part = np.searchsorted(text, np.arange(len(bounds)))

            def waiting(values: np.ndarray, ends_at: np.ndarray) -> pa.Array:
                return pa.array([values[i:j].tobytes() if w else None
                                 for w, i, j in zip(waits, ends_at[:-1], ends_at[1:])], pa.binary())

            yield pa.RecordBatch.from_pydict({
                "row": done + np.arange(b.num_rows), "id": b.column("id"), "held": b.column("held"),
                "n_tokens": np.diff(start), "n_known": _sums(known, start).astype(np.int64), "base_score": _sums(base, start),
                "gain": pa.array(gain, mask=waits),
                "rare": pa.ListArray.from_arrays(part.astype(np.int32), words[tokens[rare]]),
                "places": waiting((rare - bounds[text]).astype(np.int32), part),
                "symbols": waiting(symbols.astype(np.uint16), start)})
            done += b.num_rows

    def last_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, class_log = final.value[:2]
        for b in small_batches(batches, "symbols"):
            gain = b.column("gain").to_numpy(zero_copy_only=False).copy()
            waits = np.flatnonzero(np.isnan(gain))
            texts = []
            for i in waits.tolist():
                symbols = np.frombuffer(b.column("symbols")[i].as_py(), np.uint16).astype(np.int64)
                places = np.frombuffer(b.column("places")[i].as_py(), np.int32)
                symbols[places[np.isin(b.column("rare")[i].values.to_numpy(), b.column("unknown")[i].values.to_numpy())]] = UNKNOWN
                texts.append(symbols)
            if texts:
                gain[waits] = _gains(model, class_log, np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in ("id", "held", "n_tokens", "n_known", "base_score")),
                 pa.array(b.column("base_score").to_numpy() + gain)],
                names=["id", "held", "n_tokens", "n_known", "base_score", "score"])

    # Counts of the words that are not broadcast come by a join; texts whose words may be unknown are scored after it.
    result = "id long, held boolean, n_tokens long, n_known long, base_score double"
    texts = store(rows.mapInArrow(first_scores, f"row long, {result}, gain double, rare array<long>, "
                                                "places binary, symbols binary"), "first_scores")
    share = F.log10((F.coalesce("c", F.lit(0)) + 0.5) / F.lit(float(whole)))
    added = (texts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
             .groupBy("row").agg(F.sum(share).alias("more"), F.count("c").alias("more_known"),
                                 F.collect_set(F.when(F.col("c").isNull(), F.col("word"))).alias("unknown")))
    scored = (texts.withColumn("rare", F.when(F.col("gain").isNull(), F.col("rare"))).join(added, "row", "left")
              .select("id", "held", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                      (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
                      "gain", "rare", "places", "symbols", "unknown")
              .mapInArrow(last_scores, f"{result}, score double"))
    return scored.select(F.col("id").alias(id_col), F.col("held").alias(held_col), "n_tokens", "n_known",
                         F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")
