"""Removal of word passages that already occur earlier in the corpus.

A window is `WINDOW_WORDS` consecutive words of one document. A window whose words also start
earlier (in a document of a smaller id, or further up in the same one) is a repeat, and every
word under a repeat is removed. Windows are judged on the input, not on what is left.

Equal windows have to meet in one task, however many copies of them there are:

1. Each task keeps the earliest place of every window among a few thousand texts. The others are
   repeats already, so copies of one text are merged before anything is shuffled by window.
2. What is left is shuffled by the words of the whole window. Texts that share only a line go
   to different buckets with each window that reaches beyond that line.
3. Inside a bucket, all places but the earliest of each window are repeats. They go back to their
   documents and are joined to runs.

Two codes tell windows apart: one is shuffled in full, the other one names the bucket.

Null texts have no words. Ids tell documents apart: rows that share an id are taken as copies of
one row, and a null id comes before all others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.buckets import bucket_count, pack, schema, small_batches, unpack
from headliner.llm.words import coded_texts, mix, run_codes
from headliner.sources.tables import read_table

WINDOW_WORDS = 20
NO_ID = -(1 << 63)


def split_repeats(code: np.ndarray, ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries with the earliest place of each window, and those with a later one.

    Entries of one id and place come from copies of one row and do not repeat each other.
    """
    order = np.lexsort((place, ids, code))
    new = np.concatenate(([True], code[order][1:] != code[order][:-1]))[:len(order)]
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = (ids[order] != ids[head]) | (place[order] != place[head])
    return np.sort(order[new]), np.sort(order[later])


def to_planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on: the upper ones compress to nothing."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(packed: list[bytes], kind: type) -> np.ndarray:
    """All numbers of some packed rows, in their order."""
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()
                           for x in packed] or [np.zeros(0, kind)])


def _with_planes(batch: pa.RecordBatch) -> pa.RecordBatch:
    for name, kind in (("id", np.int64), ("place", np.int32)):
        planes = [to_planes(np.frombuffer(x, kind)) for x in batch[name].to_pylist()]
        batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(planes, pa.binary()))
    return batch


def window_entries(docs: DataFrame, buckets: int, window: int = WINDOW_WORDS) -> DataFrame:
    """Packed windows of (id, text): the earliest of each few thousand texts by the window's bucket.

    The repeats among those texts have no code and are in buckets of their own.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId()
        for batch in small_batches(batches):
            found = [(id_, words) for id_, words in zip(batch["id"].to_numpy(), coded_texts(batch["text"]))
                     if len(words) >= window]
            if not found:
                continue
            chunk += 1
            code = np.concatenate([run_codes(w, window) for _, w in found])
            second = np.concatenate([run_codes(mix(w), window) for _, w in found])
            lengths = [len(w) - window + 1 for _, w in found]
            ids = np.repeat(np.array([i for i, _ in found], np.int64), lengths)
            place = np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])
            first, later = split_repeats(code, ids, place)
            yield _with_planes(pack(second[first], buckets, {
                "code": code[first], "id": ids[first], "place": place[first]}))
            if len(later):
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([buckets + chunk % 1000], pa.int32()), "code": pa.array([None], pa.binary()),
                    "id": pa.array([to_planes(ids[later])]), "place": pa.array([to_planes(place[later])])})

    return docs.mapInArrow(entries, schema("code", "id", "place"))


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(id, first, windows): runs of repeated windows by the place of their first word."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    buckets = bucket_count(docs)

    def repeats(rows: pa.Table) -> pa.Table:
        ids, place = (from_planes(rows[c].to_pylist(), k) for c, k in (("id", np.int64), ("place", np.int32)))
        if not rows["code"].null_count:
            _, later = split_repeats(unpack(rows, "code", np.uint64), ids, place)
            ids, place = ids[later], place[later]
        return pa.Table.from_batches([pack(mix(ids.view(np.uint64)), buckets, {"id": ids, "place": place})])

    def runs(rows: pa.Table) -> pa.Table:
        ids, place = unpack(rows, "id", np.int64), unpack(rows, "place", np.int32)
        order = np.lexsort((place, ids))
        ids, place = ids[order], place[order]
        new = np.concatenate(([True], (ids[1:] != ids[:-1]) | (place[1:] > place[:-1] + 1)))[:len(ids)]
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(ids)) - 1
        return pa.table({"id": ids[at], "first": place[at], "windows": place[last] - place[at] + np.int32(1)})

    return window_entries(docs, buckets, window).groupBy("bucket").applyInArrow(repeats, schema("id", "place")) \
        .groupBy("bucket").applyInArrow(runs, "id long, first int, windows int")


KEPT = "struct<text:string,n_words:long,n_removed:long>"


#: A word with the white space before it.
SPACED_WORD = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")


def _without(window: int, keep_layout: bool):
    @F.arrow_udf(KEPT)
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans):
            text = text.as_py() or b""
            words = SPACED_WORD.findall(text) if keep_layout else text.split()
            keep = np.ones(len(words) + 1, bool)
            for span in own.as_py() or []:
                keep[span["first"]:span["first"] + span["windows"] + window - 1] = False
            kept = [w for w, k in zip(words, keep.tolist()) if k] if own.is_valid else words
            left = (b"" if keep_layout else b" ").join(kept)
            if keep_layout and len(kept) == len(words):
                left = text
            out.append({"text": left.decode("utf-8", "replace"), "n_words": len(words),
                        "n_removed": len(words) - len(kept)})
        return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()),
                                        ("n_removed", pa.int64())]))
    return without


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, keep_layout: bool = False) -> DataFrame:
    """Add `kept`: the text left, with the numbers of words and removed words.

    The words left are joined by one space, or with `keep_layout` keep the white space before them.
    An input column named `kept` is replaced; no other name matters.
    """
    spans = repeated_spans(docs, window).groupBy(F.col("id").alias("_id")) \
        .agg(F.collect_set(F.struct("first", "windows")).alias("_spans"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"),
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"))
    kept = _without(window, keep_layout)(F.col("_row")["text"].cast("binary"), F.col("_spans"))
    return rows.join(spans, "_id", "left").withColumn("_kept", kept).select(
        *(F.col("_row")[c].alias(c) for c in docs.columns if c != "kept"), F.col("_kept").alias("kept"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a checksum of what is left of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "kept.n_words", "kept.n_removed",
        F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))
