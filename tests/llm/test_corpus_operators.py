"""Every corpus operator against a brute-force version on small rows made up for the tests."""

import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from casematch.llm import (byte_bpe, cross_parse, digest_index, fixity, hidden_markov, page_text, quality_rules,
                           shingle_join, source_mix, suffix_merge)

SCHEMA = "doc_id long, text string, lang string, source string, id string, n string, w string"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def made_up_rows() -> list[tuple]:
    """Documents with nulls, copies, near copies, a shared passage, one long text and columns that could clash."""
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma", "delté", "eps", "zeta", "eta", "theta", "io", "kappa", "mu", "nu"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    passage, long = text(60), text(3000)
    texts = [None, "", " \n\t ", "one two", "One TWO", "日本語 🙂", long, long + " more", passage + " x", "y " + passage]
    for _ in range(12):
        base = text(80)
        texts += [base, base, base.replace(" ", "  ", 1), base + " tail end", text(90) + "\n" + passage + "\n" + text(5)]
    return [(i, t, "ab"[i % 2] if i % 5 else None, ["s1", "s2", None][i % 3], "x", "y", "z") for i, t in enumerate(texts)]


ROWS = made_up_rows()
TEXTS = {r[0]: r[1] or "" for r in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens(text: str) -> list[bytes]:
    return text.encode().translate(LOWER).split()


def test_quality_counts(docs, no_docs):
    ratios = quality_rules.log_ratios(docs, docs.where("doc_id % 4 = 0").select("doc_id"))
    got = {r.doc_id: r for r in quality_rules.judge(docs, ratios).collect()}
    for i, text in TEXTS.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for j in range(3)}
        failed = len(w) < 50 or 2 * len(covered) > len(w)
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].base_failed) == (
            len(w), sum(map(len, w)), len(covered), failed)
        assert got[i].kept == (not failed and got[i].llr >= quality_rules.THRESHOLD)
    assert quality_rules.judge(no_docs, quality_rules.log_ratios(no_docs, no_docs.select("doc_id"))).count() == 0


def test_bad_words_keep_their_weight_in_a_large_vocabulary(spark):
    good = [" ".join(f"w{i}x{k}" for k in range(1000)) for i in range(400)]   # words made up for the test
    bad = [" ".join(f"bad{(k * step) % 101}" for k in range(101)) for step in range(1, 6)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string").repartition(8)
    ratios = quality_rules.log_ratios(docs, docs.where("doc_id < 400").select("doc_id"))
    got = {r.doc_id: r.kept for r in quality_rules.judge(docs, ratios).select("doc_id", "kept").collect()}
    assert got == {i: i < 400 for i in range(405)}


def test_digest_index_keeps_largest_id_and_remembers(spark, docs, no_docs, tmp_dir):
    index = digest_index.DigestIndex(spark, tmp_dir, 4)
    groups = collections.defaultdict(list)
    for i, t in TEXTS.items():
        groups[t].append(i)
    for _ in range(2):   # adding a batch again changes nothing
        for r in index.add(docs).collect():
            same = groups[TEXTS[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))
            assert bytes(r.digest) == hashlib.sha256(TEXTS[r.doc_id].encode()).digest()
    later = docs.withColumn("doc_id", F.col("doc_id") + 1000)
    assert index.add(later).where("kept").count() == 0
    assert index.add(no_docs).count() == 0
    assert digest_index.DigestIndex(spark, tmp_dir, 4).table().count() == len(groups)


@pytest.mark.parametrize("length", [200])
def test_repeated_strings_are_removed(docs, no_docs, length):
    count = collections.Counter(b[i:i + length] for b in map(str.encode, TEXTS.values()) for i in range(len(b) - length + 1))
    for r in suffix_merge.remove_repeats(docs, length).collect():
        data = TEXTS[r.doc_id].encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if count[data[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        assert bytes(r.kept_bytes) == bytes(b for b, g in zip(data, gone) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), sum(gone), len(re.findall(b"\1+", gone)))
    assert suffix_merge.remove_repeats(no_docs, length).count() == 0


def test_passage_shared_by_very_many_texts_is_not_merged_in_one_task(spark, monkeypatch):
    rng = random.Random(7)
    letters = lambda n: "".join(rng.choices("abcdefghij", k=n))
    passage = letters(260)
    texts = [letters(150) + passage + letters(150) for _ in range(300)]   # random letters made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    largest, split = [], suffix_merge.split_keys

    def watched(cuts):
        merged, spread = split(cuts)
        sizes = merged.groupBy("side", "key").agg(F.sum(F.octet_length("bytes")).alias("n"))
        largest.append((sizes.agg(F.max("n")).first()[0] or 0, spread.count()))
        return merged, spread

    monkeypatch.setattr(suffix_merge, "split_keys", watched)
    monkeypatch.setattr(suffix_merge, "KEY_BYTES", 1 << 14)
    count = collections.Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for r in suffix_merge.remove_repeats(docs, 200).collect():
        text = texts[r.doc_id]
        gone = {j for i in range(len(text) - 199) if count[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(r.kept_bytes).decode() == "".join(c for j, c in enumerate(text) if j not in gone)
        assert r.n_removed == len(gone) >= 260 and r.n_spans == 1
    assert largest[0][0] <= 1 << 14 and largest[0][1] >= 300


def test_page_text(spark):
    body = "<nav><a href=x>menu</a></nav><div class='ad'>buy now</div><article><h1>A &amp; b</h1><p>first  \n line<br>two" \
           "<p>second &eacute;</article><div class=comments>nice post</div><footer>end</footer>"
    rows = [(1, "http://h/1", f"<html><script>var a='<p>no';</script><body>{body}</body></html>"), (2, None, None),
            (3, "http://h/2", ""), (4, "x", "plain words"), (5, "http://h/1", body)]
    got = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & b\n\nfirst line two\n\nsecond é", 2: "", 3: "", 4: "plain words",
                   5: "A & b\n\nfirst line two\n\nsecond é"}


@pytest.mark.parametrize("tag", ["article", "div class=story"])
def test_article_with_sections_is_whole(tag):
    parts = ["Heading", "intro " * 50, "first " * 170, "second " * 150]
    page = (f"<body><nav>menu</nav><div class=page><{tag}><h1>{parts[0]}</h1><p>{parts[1]}</p><section class=a><p>{parts[2]}</p>"
            f"</section><section class=b><p>{parts[3]}</p></section></{tag.split()[0]}></div></body>")
    path = page_text.best_path(page_text.container_scores(page))
    assert page_text.main_text(page, path) == "\n\n".join(p.strip() for p in parts)


@pytest.mark.parametrize("names", ["layout has-sidebar", "content no-sidebar", "post comments-open", "search"])
def test_wrapper_named_after_its_layout_is_no_aside(names):
    body = "<p>the story</p>" if names != "search" else "<article><p>the story</p></article>"
    page = f"<body><div class='{names}'>{body}</div><div id=comments><article class=comment>nice post</article></div></body>"
    assert [text for _, _, text in page_text.page_blocks(page) if text] == ["the story"]


def test_mix_reaches_targets_and_repeats(docs, no_docs):
    plan = source_mix.plan_mix(docs)
    rows = plan.collect()
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.plan_mix(docs).collect()))
    assert sorted(r.doc_id for r in rows) == sorted(TEXTS)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[ROWS[r.doc_id][3]] += r.taken
        target[ROWS[r.doc_id][3]] = r.target
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", TEXTS[r.doc_id])) and r.taken <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    mixed = source_mix.mix(docs, plan)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in rows)
    assert source_mix.plan_mix(no_docs).count() == 0


def test_mix_moves_carried_documents_without_a_join(docs):
    plan = source_mix.plan_mix(docs, carry=True)
    mixed, joined = source_mix.mix(docs, plan), source_mix.mix(docs, source_mix.plan_mix(docs))
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, joined.collect()))
    assert "SortMergeJoin" not in mixed._jdf.queryExecution().toString()


def test_tokens_match_the_reference_library(docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for r in byte_bpe.encode_texts(docs, path, offsets=True).collect():
        ids = plain.encode_ordinary(TEXTS[r.doc_id])
        assert bytes(r.tokens) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(r.decoded) == TEXTS[r.doc_id].encode() and len(r.char_start) == len(ids)
        assert not ids or (r.char_start[0], r.char_end[-1]) == (0, len(TEXTS[r.doc_id]))


def test_fixity_audit_finds_damage(spark):
    rows = [(a, o * 700, bytes([a, o]) * 350) for a in range(4) for o in range(50)]
    frame = lambda x: spark.createDataFrame(x, "archive long, offset long, content binary")
    other = [(a, o, c if (a, o) != (1, 7000) else c[:-1] + b"!") for a, o, c in rows if (a, o) != (2, 1400)] + [(3, 99999, None)]
    tree = lambda x: fixity.hash_tree(frame(x), 2000, 4)
    assert {tuple(r) for r in fixity.differing_records(tree(rows), tree(other), 2000, 4).collect()} == {
        (1, 7000, "changed"), (2, 1400, "missing"), (3, 99999, "extra")}
    assert fixity.differing_records(tree(rows), tree(rows), 2000, 4).count() == 0


def test_likelihood_sums_over_paths(docs):
    import itertools
    import numpy as np
    rng = np.random.default_rng(1)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = hidden_markov.Model(norm(rng.random(3), 0), norm(rng.random((3, 3)), 1), norm(rng.random((5, 3)), 0))
    symbols = np.array([0, 3, 4, 1, 2])
    brute = [sum(model.first[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])])
                 * np.prod([model.emit[s, k] for s, k in zip(seq, p)]) for p in itertools.product(range(3), repeat=len(seq)))
             for seq in (symbols[:3], symbols[3:])]
    assert hidden_markov.log_likelihoods(model, symbols, np.array([0, 3, 5])) == pytest.approx(np.log10(brute))
    rows = hidden_markov.score_texts(docs.withColumn("held_out", F.col("doc_id") % 5 == 1)).collect()
    known = collections.Counter(w for i, t in TEXTS.items() if i % 5 != 1 for w in [*tokens(t), None])
    for r in rows:
        own = [*tokens(TEXTS[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in known for w in own), sum(known.values()))
        assert r.score < 0


def test_states_are_told_apart_when_a_held_out_text_comes_first(spark):
    rows = [(1, "one two " * 3000, False), (2, "two one one", True)]
    scores = []
    for order in (rows, rows[::-1]):   # each row is a block of its own
        docs = spark.createDataFrame(spark.sparkContext.parallelize(order, 2), "doc_id long, text string, held_out boolean")
        scores.append({r.doc_id: r.score for r in hidden_markov.score_texts(docs).collect()})
    assert scores[0] == pytest.approx(scores[1])


def test_linked_groups(docs, no_docs):
    sets = {}
    for i, t in TEXTS.items():
        w = tokens(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.linked_groups(docs).collect()} == {
        (i, len(s), group[i]) for i, s in sets.items()}
    assert shingle_join.linked_groups(no_docs).count() == 0


def test_languages(spark, no_docs):
    rng = random.Random(5)
    parts = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["str", "eng", "och", "und"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40)), lang)
            for i, lang in enumerate(["xx", "yy"] * 40)] + [(100, None, "xx"), (101, "12 !", None), (102, "", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in cross_parse.predict(docs, cross_parse.fit(docs.where("doc_id < 40"))).collect()}
    assert all(got[i] == lang for i, _, lang in rows[:80]) and {got[100], got[101], got[102]} == {"und"}
    assert {r.lang_pred for r in cross_parse.predict(docs, cross_parse.fit(no_docs)).collect()} == {"und"}
