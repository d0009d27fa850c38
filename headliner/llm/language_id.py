"""Telling the language of texts with string kernels.

A text is known by the set of runs of one to three characters it holds (a blended spectrum), in lower
case and with everything that is not a letter read as a space. The kernel of two texts is the size of
their sets' intersection over the geometric mean of their sizes.

1. A bounded number of texts of each language serve as landmarks. They span the space in which the
   kernel is approximated (Nyström).
2. Kernel ridge regression is fitted in that space for each language against the rest. Its sums run
   over all labelled texts, each partition adding up its own.
3. A batch of texts is scored with two matrix products.

Runs are told apart by an 18-bit hash. Null texts and texts without a letter get the language `und`
with score 0, as does every text when nothing was learnt. Texts of any length are read whole.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headliner.llm.partials import fold_partitions
from headliner.sources.tables import read_table

UNKNOWN = "und"
#: Landmarks in all, shared out evenly over the languages; and the most for one language.
LANDMARKS = 512
LANDMARKS_EACH = 64
RIDGE = 1e-5
HASH_BITS = 18
#: Texts whose sets are held as one matrix.
BATCH_TEXTS = 256


def letter_table() -> np.ndarray:
    """For each code point, that of its lower-case letter, or of a space if it is no letter."""
    table = np.full(sys.maxunicode + 1, 32, dtype=np.uint32)
    for i in range(sys.maxunicode + 1):
        if (c := chr(i)).isalpha():
            small = c.lower()
            table[i] = ord(small) if len(small) == 1 else i
    return table


class RunSets:
    """The hashed runs of characters that texts hold."""

    def __init__(self, letters: np.ndarray):
        self.letters = letters
        self.flags = np.zeros(1 << HASH_BITS, dtype=bool)

    def mark(self, text: str) -> np.ndarray:
        """Flags of the runs of a text, valid until the next call."""
        c = self.letters[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        self.flags[:] = False
        runs = c * np.uint32(0x9E3779B1)
        self.flags[runs >> np.uint32(32 - HASH_BITS)] = True
        for factor in (0x85EBCA6B, 0xC2B2AE35):
            runs = (runs[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(factor) + runs[-len(runs) + 1:] \
                if len(runs) > 1 else runs[:0]
            self.flags[runs >> np.uint32(32 - HASH_BITS)] = True
        return self.flags


@dataclass(frozen=True)
class Landmarks:
    """The runs of the landmark texts: which occur at all, and one column of flags a landmark."""

    letters: np.ndarray
    runs: np.ndarray
    sets: np.ndarray  # runs x landmarks, scaled by each landmark's size

    @staticmethod
    def of(texts: list[str]) -> Landmarks:
        letters = letter_table()
        reader = RunSets(letters)
        found = [np.flatnonzero(reader.mark(t)) for t in texts]
        runs = np.unique(np.concatenate(found))
        sets = np.zeros((len(runs), len(texts)), np.float32)
        for i, own in enumerate(found):
            sets[np.searchsorted(runs, own), i] = 1 / np.sqrt(len(own))
        return Landmarks(letters, runs, sets)

    def kernels(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The kernel of each text with each landmark, one matrix for each few texts."""
        reader = RunSets(self.letters)
        for start in range(0, len(texts), BATCH_TEXTS):
            part = texts[start:start + BATCH_TEXTS]
            held, size = np.zeros((len(part), len(self.runs)), np.float32), np.ones(len(part))
            for i, text in enumerate(part):
                if text:
                    flags = reader.mark(text)
                    held[i], size[i] = flags[self.runs], np.count_nonzero(flags)
            yield (held @ self.sets) / np.sqrt(size)[:, None]


def choose_landmarks(labelled: DataFrame, languages: int, each: int | None = None) -> list[str]:
    """Some different texts of each language, by a hash of the text."""
    each = each or max(1, min(LANDMARKS_EACH, LANDMARKS // max(1, languages)))
    code = F.xxhash64("text")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(code).alias("n"))
    # About four times as many as are needed, so that the ranking below sees few rows.
    near = labelled.join(F.broadcast(sizes), "lang") \
        .where(F.pmod(code, F.lit(1 << 30)) * F.col("n") < F.lit(float(4 * each + 16)) * (1 << 30)) \
        .select("lang", "text").distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    return [r["text"] for r in near.withColumn("place", place).where(F.col("place") <= each)
            .orderBy("lang", "place").collect()]


@dataclass(frozen=True)
class LanguageModel:
    """Landmarks, and for each language the weights of their kernels (last row: intercepts)."""

    languages: list[str]
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return np.concatenate([k @ self.weights[:-1] + self.weights[-1] for k in self.landmarks.kernels(texts)])


def readable(text: Column) -> Column:
    """Whether a text holds a letter."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of (text, lang) that have a language and a letter."""
    usable = labelled.select("text", "lang").where(F.col("lang").isNotNull() & readable(F.col("text")))
    languages = [r["lang"] for r in usable.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel([])
    chosen = choose_landmarks(usable, len(languages))
    landmarks = Landmarks.of(chosen)
    values, vectors = np.linalg.eigh(np.concatenate(list(landmarks.kernels(chosen))).astype(float))
    kept = values > 1e-6 * values[-1]
    to_space = vectors[:, kept] / np.sqrt(values[kept])  # kernels to coordinates of equal scale
    width = to_space.shape[1] + 1
    shared = usable.sparkSession.sparkContext.broadcast((landmarks, to_space))

    def summarise(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        marks, turn = shared.value
        total = np.zeros((width, width + len(languages)))
        for batch in batches:
            truth = pd.Categorical(batch.column("lang").to_pylist(), languages).codes
            start = 0
            for kernel in marks.kernels(batch.column("text").to_pylist()):
                x = np.column_stack([kernel @ turn, np.ones(len(kernel))])
                y = np.eye(len(languages))[truth[start:start + len(x)]]
                total += x.T @ np.column_stack([x, y])
                start += len(x)
        return total

    sums = fold_partitions(usable, summarise, np.add, np.zeros((width, width + len(languages))))
    penalty = np.diag([RIDGE * sums[width - 1, width - 1]] * (width - 1) + [0.0])
    solved = np.linalg.solve(sums[:, :width] + penalty, sums[:, width:])
    return LanguageModel(languages, landmarks, np.vstack([to_space @ solved[:-1], solved[-1]]))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1); input columns of those names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def best(texts: pa.Array) -> pa.Array:
        model = shared.value
        scores = model.scores(texts.to_pylist()) if len(texts) else np.zeros((0, 1))
        place = scores.argmax(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(model.languages, pa.string()).take(pa.array(place)),
             pa.array(np.clip(scores[np.arange(len(place)), place], 0, 1), pa.float64())], ["lang", "score"])

    known = readable(F.col(text)) if model.languages else F.lit(False)
    found = best.asNondeterministic()(text) if model.languages else F.lit(None).cast("struct<lang: string, score: double>")
    return docs.withColumns({"lang_pred": found, "score": known}).withColumns({
        "lang_pred": F.when(F.col("score"), F.col("lang_pred.lang")).otherwise(UNKNOWN),
        "score": F.when(F.col("score"), F.col("lang_pred.score")).otherwise(0.0)})


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of learning: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()).select("text", "lang"))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
