"""Byte-level byte pair encoding and decoding with a given rank file.

A text is cut by a split pattern. A Python worker encodes each distinct piece once: its bytes are
folded by always joining the neighbouring pair of the lowest rank. Decoding looks up each id's
bytes and joins them, so it returns exactly the encoded bytes.

Null and empty texts have no ids and decode to no bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.sources.tables import read_table

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Runs of non-spaces with the space before them, and runs of spaces. No piece crosses their ends.
RUN_PATTERN = r" ?\S+|\s+(?!\S)|\s+"
#: Distinct runs a Python worker remembers, and their greatest length. A full memory is emptied;
#: results do not depend on it.
REMEMBERED_RUNS = 500_000
REMEMBERED_LENGTH = 100
ID_BYTES = 4
#: Longer pieces are folded with a heap, whose work does not grow with the square of the length.
SHORT_PIECE = 64


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 piece and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Ids of one piece: join the pair of the lowest rank, leftmost first, until none is left."""
    whole = ranks.get(piece)
    if whole is not None:
        return (whole,)
    if len(piece) > SHORT_PIECE:
        return _merge_long_piece(piece, ranks)
    rank, none = ranks.get, len(ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    pairs = [rank(piece[i:i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (best := min(pairs)) != none:
        i = pairs.index(best)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i:
            pairs[i - 1] = rank(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = rank(parts[i] + parts[i + 1], none)
    return tuple(map(ranks.__getitem__, parts))


def _merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    n = len(piece)
    end = list(range(1, n + 1))  # end[i]: where the part that starts at i ends; 0 once joined
    before = list(range(-1, n))

    def offer(i: int) -> None:
        if i >= 0 and end[i] < n:
            j = end[end[i]]
            rank = ranks.get(piece[i:j])
            if rank is not None:
                heapq.heappush(heap, (rank, i, end[i], j))

    heap: list[tuple[int, int, int, int]] = []
    for i in range(n - 1):
        offer(i)
    while heap:
        _, i, middle, j = heapq.heappop(heap)
        if end[i] != middle or end[middle] != j:
            continue
        end[i], end[middle] = j, 0
        before[j] = i
        offer(before[i])
        offer(i)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return tuple(ids)


class RememberedIds(dict):
    """Ids, as packed 32-bit integers, of the runs met so far, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, run: str) -> bytes:
        pieces = self.split(run)
        if len(pieces) > 1:
            ids = b"".join(map(self.__getitem__, pieces))
        else:
            ids = array("i", merge_piece(run.encode("utf-8"), self.ranks)).tobytes()
        if len(run) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_RUNS:
                self.clear()
            self[run] = ids
        return ids


_REMEMBERED: dict[str, RememberedIds] = {}


def remembered(key: str, ranks: dict[bytes, int]) -> RememberedIds:
    """What this Python worker has encoded so far with the rank table named `key`."""
    if key not in _REMEMBERED:
        _REMEMBERED[key] = RememberedIds(ranks)
    return _REMEMBERED[key]


def encoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable:
    """A column function from text to its list of ids."""
    shared = spark.sparkContext.broadcast(ranks)
    key = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        runs = regex.compile(RUN_PATTERN).findall
        ids_of = remembered(key, shared.value).__getitem__
        packed = [b"".join(map(ids_of, runs(text.as_py() or ""))) for text in texts]
        offsets = np.cumsum([0, *map(len, packed)]) // ID_BYTES
        ids = pa.Array.from_buffers(pa.int32(), int(offsets[-1]),
                                    [None, pa.py_buffer(b"".join(packed))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    # Spark repeats a deterministic function for every column that uses its result.
    return encode.asNondeterministic()


def decoder(spark: SparkSession, ranks: dict[bytes, int]) -> Callable:
    """A column function from a list of ids to the bytes they stand for."""
    shared = spark.sparkContext.broadcast(sorted(ranks, key=ranks.__getitem__))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        pieces = pa.array(shared.value, pa.binary()).take(ids.flatten())
        if not len(pieces):
            return pa.array([b""] * len(ids), pa.binary())
        _, ends, data = pieces.buffers()
        rows = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        offsets = np.frombuffer(ends, np.int32)[rows]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), data])

    return decode


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text",
                 out: str = "ids") -> DataFrame:
    """Add each text's ids as `out`; an input column of that name is replaced."""
    return docs.withColumn(out, encoder(docs.sparkSession, ranks)(F.col(text)))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids",
               out: str = "decoded") -> DataFrame:
    """Add the bytes that each list of ids stands for as `out`."""
    return encoded.withColumn(out, decoder(encoded.sparkSession, ranks)(F.col(ids)))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text, decode it again and return lengths and checksums of both."""
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode_texts(docs.select("doc_id", "text"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and checksums of the ids and the decoded bytes of every document."""
    return token_digests(read_table(spark, data_dir, "documents"))
