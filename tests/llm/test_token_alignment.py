"""Token alignment against both tokenizer libraries and a plain search for common ends."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headliner.llm import token_alignment as TA

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def tokenizers() -> TA.Tokenizers:
    return TA.Tokenizers.load(f"{FOLDER}/{TA.BYTE_LEVEL_FILE}", f"{FOLDER}/{TA.PIECE_FILE}")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts, among them odd white space, special strings and signs of the tokenizers."""
    rng = random.Random(3)
    parts = ["the", "news", "Straße", "日本", "é", "it's", "12345", "!?", "\n", " ", "  ", "\t", "\n  x", "\xa0", "\x85",
             "<|endoftext|>", "<s>", "<0x41>", "🙂", "aaaa", "\r\n", "don't stop", "\x1c", "x" * 150]
    made = ["".join(rng.choice([p, p + " "]) for p in rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)]
    return [None, "", " ", "  ", "a", "a ", " a", "a\n b", "a \n", "\n", f"a {TA.SPACE_SIGN} b", "same words", "same words", *made]


def brute_force(texts: list[str | None]) -> list[tuple]:
    """Ends, groups and links of each whole text, worked out with the libraries."""
    a = Tokenizer.from_file(f"{FOLDER}/{TA.BYTE_LEVEL_FILE}")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/{TA.PIECE_FILE}")
    signs = TA.byte_signs()
    out = []
    for text in texts:
        ids = [], []
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        pieces = [bytes(signs[c] for c in a.id_to_token(i)) for i in ids[0]], [
            bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace(TA.SPACE_SIGN, " ").encode()
            for i in ids[1] for p in [b.id_to_piece(i)]]
        if text and any(b"".join(p) != (" " + text).encode() for p in pieces):
            ids, pieces = ([], []), ([], [])
        groups, links, left = [], [], ([], [], 0, 0)
        i = j = 0
        while i < len(ids[0]) or j < len(ids[1]):
            own_a, own_b, size_a, size_b = left
            if size_a <= size_b:
                own_a, size_a, i = [*own_a, ids[0][i]], size_a + len(pieces[0][i]), i + 1
            else:
                own_b, size_b, j = [*own_b, ids[1][j]], size_b + len(pieces[1][j]), j + 1
            left = own_a, own_b, size_a, size_b
            if size_a == size_b:
                groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
                links.append((own_a[-1], own_b[-1]))
                left = [], [], 0, 0
        out.append((len(ids[0]), len(ids[1]), ";".join(groups), links))
    return out


def test_alignment_equals_that_of_whole_texts(spark, texts, tokenizers):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string") \
        .withColumn("alignment", F.lit("clash")).withColumn("link_a", F.lit(1)).repartition(3)
    found = {r.doc_id: r.alignment for r in TA.align_texts(docs, tokenizers).collect()}
    wanted = brute_force(texts)
    assert sum(w[0] > 0 for w in wanted) > 280
    for i, (n_a, n_b, groups, links) in enumerate(wanted):
        assert (found[i].n_a, found[i].n_b, found[i].groups) == (n_a, n_b, groups), repr(texts[i])
        assert list(zip(found[i].link_a, found[i].link_b)) == links


def test_digests_count_links_over_the_corpus(spark, texts, tokenizers):
    docs = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string")  # ids may repeat
    wanted = brute_force(texts)
    count = collections.Counter(x for w in wanted for x in w[3])
    most = collections.Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    rows = [(7, n_a, n_b, len(links), len(links), sum(count[x] == most[x[1]] for x in links),
             sum(count[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for n_a, n_b, groups, links in wanted]
    assert sorted(map(tuple, TA.alignment_digests(docs, tokenizers).collect())) == sorted(rows)


def test_empty_table(spark, tokenizers):
    assert TA.alignment_digests(spark.createDataFrame([], "doc_id long, text string"), tokenizers).count() == 0
