"""Divergences of sources against a plain recomputation over every term, on small rows made up for the test."""

import collections
import random
import re

import pyarrow as pa
import pytest

from casematch.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, p string"
UNIT = 1_000_000_000


def rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["Alpha", "beta", "Élan", "élan", "x", "日本", "don't", "a1b", "tail"] + [f"w{'abcdefgh'[i]}" for i in range(8)]
    out = [(" ".join(rng.choice(words[s:]) for _ in range(rng.randrange(30))), lang, f"s{s}")
           for lang in ("en", "fr", None) for s in range(5) for _ in range(6)]
    out += [(None, "en", "s1"), ("", "en", "no terms"), ("lonely words", "xx", "s1"), ("other", "xx", None), ("beta", "en", None)]
    return [(i, *r, "a", 1, "b") for i, r in enumerate(out + out[:3])]


def expected(data: list[tuple], top: int) -> set[tuple]:
    count, texts, groups = collections.Counter(), collections.Counter(), set()
    for _, text, lang, source, *_ in data:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        count.update((lang, source, t) for t in found)
        texts.update((lang, t) for t in set(found))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (g, t), n in texts.items() if g == lang and n >= 3]
        sources = sorted(s for g, s in groups if g == lang)

        def shares(names):
            n = {t: sum(count[lang, s, t] for s in names) for t in kept}
            return {t: 1 + UNIT * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}
        p, q = {s: shares([s]) for s in sources}, shares(sources)
        for s in sources:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in sources if o != s]
            told = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if count[lang, s, t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", told, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("group_block,term_block", [(32, 1 << 16), (2, 3)])
def test_equals_recomputation_whatever_the_cells(spark, group_block, term_block):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(4)
    got = source_divergence.audit(docs, 4, group_block=group_block, term_block=term_block).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected(rows(), 4)


def test_no_documents_and_no_kept_terms(spark):
    assert source_divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(1, None, None, None), (2, "one", None, "s")], "doc_id long, text string, lang string, source string")
    assert {tuple(r) for r in source_divergence.audit(docs).collect()} == {
        ("", "", "pair", "s", 0, 1), ("", "s", "pair", "", 0, 1)}


def test_texts_of_several_megabytes_are_counted_together():
    text = pa.array(["One two " * 250_000] * 3 + [None, "two"])
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 5, "source": list("aaaab"), "text": text})
    rows = [tuple(r.values()) for b in source_divergence._count_terms([batch]) for r in b.to_pylist()]
    assert sorted(rows) == [("en", "a", "", 0, 0), ("en", "a", "one", 750_000, 3), ("en", "a", "two", 750_000, 3),
                            ("en", "b", "", 0, 0), ("en", "b", "two", 1, 1)]
