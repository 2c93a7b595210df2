"""Texts longer than the parts in which the operators read them."""

import random

import numpy as np
import pyarrow as pa

from casematch.llm import suffix_merge, text_arrays


def letters(n: int, seed: int) -> str:
    return "".join(random.Random(seed).choices("abcdefghij", k=n))   # random letters made up for the test


def test_word_hashes_do_not_depend_on_parts():
    edge = text_arrays.PART
    words = [letters(edge - 3, 1), "Ab", "ab", letters(2 * edge, 2), "é", "ab", *letters(edge, 3)]
    texts = ["", " ".join(words), None, " x\t", "ab"]
    hashes, first = text_arrays.word_hashes(pa.array(texts))
    alone = [text_arrays.word_hashes(pa.array([w]))[0][0] for w in [*words, "x", "ab"]]
    assert hashes.tolist() == alone and alone[1] == alone[2]
    assert np.diff(first).tolist() == [0, len(words), 0, 1, 1]


def test_repeats_across_the_borders_of_pieces(spark):
    edge, passage = suffix_merge.PIECE, letters(300, 4)
    before = letters(edge - 150, 5)
    long = before + passage + letters(edge, 6) + passage[:200] + letters(50, 7)
    other = "é" + passage[50:] + letters(40, 8)
    docs = spark.createDataFrame([(1, long), (2, other), (3, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in suffix_merge.remove_repeats(docs).collect()}
    assert bytes(rows[1].kept_bytes).decode() == long.replace(passage, "").replace(passage[:200], "")
    assert (rows[1].n_removed, rows[1].n_spans) == (500, 2)
    assert bytes(rows[2].kept_bytes).decode() == "é" + other[251:] and rows[2].n_removed == 250
    assert rows[3].n_bytes == 0
