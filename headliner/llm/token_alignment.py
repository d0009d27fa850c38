"""Aligning the tokens that two tokenizers make of the same text.

Tokenizer A is a byte-level vocabulary with merges, tokenizer B a sentence-piece model. Both see a
text after one space. Wherever a token of A and a token of B end at the same byte, both id lists
are cut, so the text falls into groups that hold the same bytes. The two tokens that end a group
are linked.

Null and empty texts have no tokens, nor do texts that B does not keep byte for byte (those that
hold its own space sign). Other columns pass through; one named like the result is replaced.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headliner.llm.buckets import small_batches
from headliner.llm.byte_bpe import SPLIT_PATTERN
from headliner.session import work_path
from headliner.sources.tables import read_table

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: The sign that stands for a space in sentence pieces.
SPACE_SIGN = "▁"
#: Texts whose alignments a task holds at a time.
BATCH_TEXTS = 500

ALIGNMENT = ("struct<n_a: bigint, n_b: bigint, groups: string, "
             "link_a: array<int>, link_b: array<int>>")


def byte_signs() -> dict[str, int]:
    """The character that byte-level vocabulary files write for each byte.

    Printable bytes stand for themselves; the others take the code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_byte_level(path: str) -> dict[bytes, int]:
    """Bytes and id of each ordinary entry of a byte-level vocabulary file.

    Ids of such files follow the order of their merges, so they serve as ranks.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {entry["id"] for entry in model.get("added_tokens", [])}
    signs = byte_signs()
    return {bytes(signs[c] for c in entry): i for entry, i in model["model"]["vocab"].items()
            if i not in special}


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a sentence-piece model stands for."""
    return [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i)
            else piece.replace(SPACE_SIGN, " ").encode()
            for i in range(pieces.get_piece_size()) for piece in [pieces.id_to_piece(i)]]


def common_slices(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the groups of two token lists over the same bytes end, in A and in B.

    Each list gets a dictionary from the byte where a token ends to the token's number. An end is its
    own hash, so the dictionaries are arrays, and their keys are intersected in order.
    """
    size = int(ends_a[-1]) + 1 if len(ends_a) else 0
    a, b = np.zeros(size, np.int32), np.zeros(size, np.int32)
    a[ends_a], b[ends_b] = np.arange(1, len(ends_a) + 1), np.arange(1, len(ends_b) + 1)
    common = np.flatnonzero((a > 0) & (b > 0))
    return a[common], b[common]


@dataclass(frozen=True)
class Tokenizers:
    """Both vocabularies, in a form that can be sent to every worker."""

    ranks: dict[bytes, int]
    pieces: bytes

    @staticmethod
    def load(byte_level_path: str, piece_path: str) -> Tokenizers:
        with open(piece_path, "rb") as file:
            return Tokenizers(load_byte_level(byte_level_path), file.read())


class Aligner:
    """Encodes texts with both tokenizers and aligns the results."""

    def __init__(self, tokenizers: Tokenizers):
        self.encode_a = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, special_tokens={},
                                          mergeable_ranks=tokenizers.ranks).encode_ordinary
        model = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces)
        self.encode_b, self.bytes_b = model.encode, piece_bytes(model)
        size_a = np.zeros(max(tokenizers.ranks.values()) + 1, np.int64)
        for piece, i in tokenizers.ranks.items():
            size_a[i] = len(piece)
        self.sizes = size_a, np.array(list(map(len, self.bytes_b)))
        #: Each id as text, with the sign behind it: within a group, between its halves, at its end.
        self.width = max(map(len, self.sizes))
        self.names = [f"{i}{sign}" for sign in ",|;" for i in range(self.width)]

    def align(self, text: str | None) -> tuple[int, int, str, np.ndarray, np.ndarray]:
        """Numbers of tokens, groups as text, and the linked ids of A and of B."""
        a, b = (self.encode_a(" " + text), self.encode_b(text)) if text else ([], [])
        if text and b"".join(map(self.bytes_b.__getitem__, b)) != (" " + text).encode():
            a, b = [], []
        a, b = np.array(a, np.int32), np.array(b, np.int32)
        ends_a, ends_b = common_slices(*(np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b))))
        link_a, link_b = a[ends_a - 1], b[ends_b - 1]
        # A group's tokens of A stand behind all groups before it, its tokens of B behind those of A too.
        before_b = np.repeat(np.append(0, ends_b[:-1]), np.diff(ends_a, prepend=0)) if len(a) else a
        before_a = np.repeat(ends_a, np.diff(ends_b, prepend=0))
        a[ends_a - 1] += self.width
        b[ends_b - 1] += 2 * self.width
        line = np.empty(len(a) + len(b), np.int32)
        line[np.arange(len(a)) + before_b], line[np.arange(len(b)) + before_a] = a, b
        groups = "".join(map(self.names.__getitem__, line.tolist()))
        return len(a), len(b), groups[:-1], link_a, link_b


def _alignments(texts: pa.Array, aligner: Aligner) -> pa.StructArray:
    n_a, n_b, groups, link_a, link_b = zip(*(aligner.align(text) for text in texts.to_pylist()))
    offsets = pa.array(np.cumsum([0, *map(len, link_a)]), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
         *(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (link_a, link_b))],
        ["n_a", "n_b", "groups", "link_a", "link_b"])


def align_texts(docs: DataFrame, tokenizers: Tokenizers, text: str = "text",
                out: str = "alignment") -> DataFrame:
    """Add the alignment of each text as the struct column `out`.

    It holds the numbers of tokens, `groups` as text (`a1,a2|b1;a3|b2,b3`, ids in order), and for
    each link the ids of its tokens in `link_a` and `link_b`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    keep = [c for c in docs.columns if c != out]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in keep)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(shared.value)
        for batch in small_batches(batches, BATCH_TEXTS):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), _alignments(batch.column(text), aligner)],
                [*keep, out])

    return docs.mapInArrow(align, f"{fields}, `{out}` {ALIGNMENT}")


def count_links(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked, and whether that is the most for its id of B.

    One of two linked tokens always ends in the other, so the pairs are no more than all tokens of
    both vocabularies have ends: about 600,000, however large the corpus.
    """
    pairs = links.select(F.inline(F.arrays_zip("link_a", "link_b"))) \
        .groupBy("link_a", "link_b").agg(F.count(F.lit(1)).alias("count"))
    most = F.max("count").over(Window.partitionBy("link_b"))
    return pairs.withColumn("best", F.col("count") == most)


def _pair_codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.int64) << 32) | b


def add_link_counts(links: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `support`: `n_best`, links that are the commonest of their id of B, and `count_sum`."""
    table = counts.toPandas()  # bounded by the vocabularies, see count_links
    codes = _pair_codes(table["link_a"].to_numpy(), table["link_b"].to_numpy())
    order = np.argsort(codes)
    shared = links.sparkSession.sparkContext.broadcast(
        (codes[order], table["count"].to_numpy(np.int64)[order], table["best"].to_numpy(bool)[order]))

    def looked_up(link_a: pa.Array, link_b: pa.Array) -> pa.StructArray:
        known, count, best = shared.value
        ends = np.concatenate(([0], np.cumsum(link_a.value_lengths().to_numpy())))
        place = np.searchsorted(known, _pair_codes(*(x.flatten().to_numpy() for x in (link_a, link_b))))
        sums = [np.concatenate(([0], np.cumsum(x[place], dtype=np.int64)))[ends] for x in (best, count)]
        return pa.StructArray.from_arrays([pa.array(np.diff(x)) for x in sums], ["n_best", "count_sum"])

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def support(link_a: pa.Array, link_b: pa.Array) -> pa.Array:
        return pa.concat_arrays([looked_up(link_a[i:i + BATCH_TEXTS], link_b[i:i + BATCH_TEXTS])
                                 for i in range(0, max(1, len(link_a)), BATCH_TEXTS)])

    return links.withColumn("support", support.asNondeterministic()("link_a", "link_b"))


def alignment_digests(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Sizes, link counts and a checksum of each text's alignment.

    Texts are encoded once: their links are written to the work folder, where they are counted
    over the corpus and then looked up.
    """
    spark = docs.sparkSession
    path = work_path(spark, "token_links")
    align_texts(docs.select("doc_id", "text"), tokenizers).select(
        "doc_id", "alignment.n_a", "alignment.n_b",
        F.when(F.col("alignment.n_a") > 0, F.sha2(F.col("alignment.groups").cast("binary"), 256))
        .otherwise("").alias("groups_sha256"), "alignment.link_a", "alignment.link_b").write.parquet(path)
    links = spark.read.parquet(path)
    size = F.size("link_a").cast("long")
    return add_link_counts(links, count_links(links)).select(
        "doc_id", "n_a", "n_b", size.alias("n_groups"), size.alias("n_links"),
        "support.n_best", "support.count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of every document between the installed byte-level and sentence-piece tokenizers."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = Tokenizers.load(os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
    return alignment_digests(read_table(spark, data_dir, "documents"), tokenizers)
