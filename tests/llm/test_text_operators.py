"""The text corpus operators against brute force on small invented rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from headliner.llm import (byte_bpe, language_model, neighbours, ngram_join, quality_rules, source_mix,
                           substring_dedup, tool_calls, toxicity, url_rules)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts with copies, near copies, shared passages, nulls and odd white space."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "the", "é", "ß"]) for _ in range(rng.randint(1, 4)))
    long = [[word() for _ in range(rng.randint(30, 90))] for _ in range(40)]
    passage = [word() for _ in range(25)]
    near = [[*t[:12], "changed", *t[13:]] for t in long[:8]]
    shared = [[*t[:5], *passage, *t[5:]] for t in long[8:14]]
    made = [" ".join(t) for t in [*long, *long[:4], *near, *shared]]
    return [*made, None, "", "  \n\t ", "one", "Two words", "a\x1cb\x85c\xa0d", "x" * 3000, "a b " * 60]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, None, random.Random(i).choice(["a", "b", None]), None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("kept_text", F.lit("clash"))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_encoding_matches_the_library_and_decodes_to_the_text(docs):
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_repeated_windows_are_removed(docs):
    seen: set[tuple] = set()
    for row in substring_dedup.remove_repeats(docs).orderBy("doc_id").collect():
        w, gone = words(row.text), set()
        for i in range(len(w) - 19):
            window = tuple(w[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        assert row.kept.text.encode() == b" ".join(x for i, x in enumerate(w) if i not in gone)
        assert (row.kept.n_words, row.kept.n_removed) == (len(w), len(gone))


def test_windows_with_partly_equal_codes_stay(spark):
    # Made up for the test: the lower 40 bits of the codes of these two windows agree.
    line = " ".join(f"w{i}" for i in range(18))
    rows = [(1, f"{line} a505 b985"), (2, f"{line} a845 b1549"), (3, f"{line} a505 b985")]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept.n_removed for r in found} == {1: 0, 2: 0, 3: 20}


def test_common_passages_do_not_crowd_a_bucket(spark):
    line, copy = " ".join(f"w{i}" for i in range(12)), " ".join(f"c{i}" for i in range(60))
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(9)), line, *(f"b{i}x{k}" for k in range(9))]))
            for i in range(2_000)] + [(i, copy) for i in range(2_000, 6_000)]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(2)
    found = [r for r in substring_dedup.window_entries(docs, 8).collect() if r.code is not None]
    sizes = collections.Counter()
    for r in found:
        sizes[r.bucket] += len(r.code) // 8
    assert 2_000 * 11 < sum(sizes.values()) < 2_000 * 11 + 41 * 10
    assert max(sizes.values()) < 0.2 * sum(sizes.values())
    left = substring_dedup.remove_repeats(docs.withColumnRenamed("id", "doc_id"))
    assert {r.doc_id: r.kept.n_removed for r in left.collect()} == {i: 60 * (i > 2_000) for i, _ in rows}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_components_of_similar_texts(docs, n, percent):
    sets = {}
    for row in docs.collect():
        w = words((row.text or "").lower() if (row.text or "").isascii() else row.text)
        sets[row.doc_id] = {tuple(w)} if 0 < len(w) < n else {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in ngram_join.similar_documents(docs, n, percent).collect()}
    assert found == {i: (len(s), name[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_always_become_candidates(percent):
    rng, similar, sets = np.random.default_rng(1), 0, []
    common = rng.integers(0, 1 << 62, 30)
    for _ in range(1_000):
        a = np.unique(np.concatenate([rng.integers(0, 1 << 62, int(rng.integers(1, 60))),
                                      rng.permutation(common)[:int(rng.integers(0, 30))]]))
        left = rng.permutation(a)[int(rng.integers(0, len(a) // 4 + 1)):]
        sets += [a, np.unique(np.concatenate([left, rng.integers(0, 1 << 62, int(rng.integers(0, len(a) // 4 + 2)))]))]
    sizes = np.array([len(s) for s in sets])
    gram, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    kept, frequency = ngram_join.shared_grams(gram, owner)
    gram, owner = gram[kept], owner[kept]
    kept = ngram_join.rarest_grams(gram, frequency, owner, sizes[owner], percent)
    chosen = [set() for _ in sets]
    for g, o in zip(gram[kept].tolist(), owner[kept].tolist()):
        chosen[o].add(g)
    for i in range(0, len(sets), 2):
        if ngram_join.enough(len(np.intersect1d(*sets[i:i + 2])), *sizes[i:i + 2], percent):
            similar += 1
            assert chosen[i] & chosen[i + 1]
    assert similar > 100
    assert sum(map(len, chosen)) < 0.3 * sizes.sum()


def test_chains_reach_all_sets_of_like_size():
    gram, owner = np.repeat([5, 7], 50), np.tile(np.arange(50), 2)
    links = ngram_join.chained(gram, owner, np.where(owner < 25, 100, 200) + owner % 25, 90)
    assert links.tolist() == [[i, i + 1] for i in range(49) if i != 24]


def test_quality_counts(docs):
    for row in quality_rules.apply_rules(docs).collect():
        w, lines = words(row.text), [x for x in (row.text or "").split("\n") if words(x)]
        runs = collections.Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if runs[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (row.n_words, row.n_dup_lines, row.n_repeat_words) == (
            len(w), len(lines) - len(set(lines)), len(covered))


def test_language_model_counts_and_beats_single_tokens(docs, texts):
    known = collections.Counter(t for x in texts for t in [*words((x or "")), b""])
    model = language_model.train(docs, 3)
    rows = language_model.score_texts(docs, model).collect()
    total = sum(known.values())
    assert len(rows) == len(texts) and {r.train_tokens for r in rows} == {total}
    assert all(r.n_known == r.n_tokens and math.isfinite(r.score) for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_language_model_keeps_only_its_results_on_disk(docs, texts):
    """Single tokens are scored exactly, and the pairs and tables of the model are freed after scoring."""
    known = collections.Counter(t.lower() for x in texts for t in [*words(x), b""])
    whole = math.log10(sum(known.values()) + len(known) + 1)
    context = docs.sparkSession.sparkContext
    before = set(context._jsc.getPersistentRDDs())
    scored = language_model.score_texts(docs, language_model.train(docs, 3))
    kept = [r for r in context._jsc.sc().getRDDStorageInfo() if r.id() not in before]
    assert len(kept) == 3 and sum(r.diskSize() + r.memSize() for r in kept) < 100 * len(texts)
    by_id = {r.doc_id: r.base_score for r in scored.collect()}
    assert by_id == {i * 3: pytest.approx(sum(math.log10(known[t.lower()] + 1) - whole for t in [*words(x), b""]))
                     for i, x in enumerate(texts)}


def test_language_model_knows_the_order_of_long_words(spark):
    rng = random.Random(5)
    names = [f"word{i:03}" for i in range(200)]
    follows = dict(zip(names, rng.sample(names, len(names))))
    rows, word = [], names[0]
    for i in range(300):
        text = [rng.choice(names)]
        while len(text) < 12:
            text.append(follows[text[-1]])
        rows.append((i, " ".join(text)))
    shuffled = [(i + 1_000, " ".join(rng.sample(t.split(), 12))) for i, t in rows]
    kind = "doc_id long, text string"
    model = language_model.train(spark.createDataFrame(rows, kind), 3)
    found = {r.doc_id: r.score for r in language_model.score_texts(
        spark.createDataFrame(rows + shuffled, kind), model).collect()}
    assert all(found[i] > found[i + 1_000] + 5 for i, _ in rows)


def test_language_model_chances_add_up_to_one(spark):
    learnt = spark.createDataFrame([(1, "red green blue"), (2, "red blue red green"), (3, "green")],
                                   "doc_id long, text string")
    asked = spark.createDataFrame([(i, f"{a} {b}") for i, (a, b) in enumerate(
        (a, b) for a in ("red", "unseen") for b in ("red", "green", "blue", "", "unseen"))], "doc_id long, text string")
    pairs, sweeps = language_model.seated(language_model.widened(language_model.train(learnt, 1), asked))
    bucket = pairs.first()
    chance = language_model.probabilities(bucket, [k.first() for k, _ in sweeps], [t for _, t in sweeps])
    sums = np.bincount(bucket.context, chance, len(bucket.keys))
    every = np.bincount(bucket.context, minlength=len(bucket.keys)) == 5
    assert every.sum() >= 2 and np.allclose(sums[every], 1, atol=1e-5)


def test_mix_meets_its_targets(docs):
    rows = source_mix.schedule(docs).collect()
    by_source = collections.defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    assert sum(r.size * r.copies for r in rows) <= sum(r.size for r in rows)
    for own in by_source.values():
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 2 * max(r.size for r in own)
    assert max(r.copies for r in rows) <= source_mix.MOST_REPEATS
    taken = collections.Counter(r.doc_id for r in source_mix.mix_sources(docs).collect())
    assert taken == {r.doc_id: r.copies for r in rows if r.copies}


def test_neighbours_are_the_true_ones(spark):
    x = np.random.default_rng(1).normal(size=(300, 8)).round(2)
    x[10:20] = x[9]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    hits = 0
    for r in neighbours.nearest_vectors(vectors, vectors.where("id % 20 = 0"), 5).collect():
        score = (x * x[r.query_id]).sum(axis=1)
        score[r.query_id] = -np.inf
        hits += r.vec_id in np.lexsort((np.arange(300), -score))[:5]
    assert hits >= 0.9 * 15 * 5


def test_longest_url_rule_wins(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), (None, "/", "block")]
    urls = {"http://a.org/x/z": "a.org/x", "http://b.a.org/x/y?q": "a.org/x/y", "http://A.ORG/": "org/",
            "http://xorg/": None, "http://a.org": None, "no url": None, None: None}
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    found = url_rules.judge_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.url: r.rule for r in found.collect()} == urls


def test_toxic_words_are_learnt(spark):
    # Made up for the test: "grumbleface" stands for an insult.
    rng = random.Random(2)
    plain = lambda: [rng.choice(["sun", "moon", "tree", "lake", "road", "hill"]) for _ in range(30)]
    rows = [(" ".join([*plain(), *["grumbleface"] * (i % 4 == 0), *plain()]), int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    asked = spark.createDataFrame([("you grumbleface", 1), ("a tree", 0), ("", 0), (None, 0)], "text string, toxic int")
    assert all((r.toxicity >= 0.3) == bool(r.toxic) for r in toxicity.score_texts(asked, lexicon).collect())
    assert toxicity.fit_lexicon(asked.where("toxic = 0")).weights == {}


def test_tool_calls_are_linked_and_checked(spark):
    # Made-up chat messages.
    call = ('{"tool_calls":[{"id":"2","name":"add","arguments":{"b":1,"a":2},"needs":["1"]},'
            '{"id":"1","name":"add","arguments":{"a":"x"}}]}')
    rows = [(1, 1, "assistant", call), (1, 2, "tool", '{"tool_call_id":"2","content":"3"}'),
            (1, 3, "assistant", "plain"), (1, 4, "user", None), (None, None, None, None)]
    parameters = spark.createDataFrame([("add", "a", "integer", True), ("add", "b", "integer", False)],
                                       "tool string, parameter string, kind string, required boolean")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"), parameters).collect()}
    assert (found["1"].step, found["1"].problem) == (1, "type of a")
    assert (found["2"].step, found["2"].problem) == (2, None)
    assert found["2"].json == '{"arguments":{"a":2,"b":1},"id":"2","name":"add","result":"3"}'


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert ngram_join.similar_documents(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert source_mix.mix_sources(none).count() == 0
    assert quality_rules.apply_rules(none).count() == 0
    assert language_model.score_texts(none, language_model.train(none, 1)).count() == 0
    assert hashlib.sha256(b"").hexdigest() == byte_bpe.token_digests(
        spark.createDataFrame([(1, None)], "doc_id long, text string")).first().decoded_sha256
    vectors = neighbours.usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert neighbours.nearest_vectors(vectors, vectors).count() == 0
