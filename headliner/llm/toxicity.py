"""Toxic passages by maximum-scoring segments of word log-odds.

1. Words of toxic and of clean labelled texts are compared by log-odds with an informative
   Dirichlet prior. Words, and word beginnings that cover inflected forms, whose log-odds are
   many standard errors above zero form a lexicon; every other word costs a little.
2. One linear scan of a text finds all its maximal scoring segments: toxic passages.
3. Extreme-value statistics turn a segment's score into the number of segments as good that
   clean text of this length would hold by chance. Only rarer ones count as significant, and
   their summed evidence gives the score of the text.
4. A logistic curve fitted to the same labelled texts maps the evidence to 0..1.

Null and empty texts hold no passage and get the score of a text without evidence. Without a
toxic and a clean labelled text the lexicon is empty and every text scores 0.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.buckets import small_batches
from headliner.sources.tables import read_table

#: Bound on the labelled texts that the lexicon and the curve are fitted to.
FIT_ROWS = 20_000
#: Standard errors that a word's log-odds must lie above zero.
LEAST_Z = 3.0
#: Log-odds that an entry of the lexicon must have. Words of long texts lie a little above zero.
LEAST_LIFT = 3.5
#: Different words that an entry must follow in toxic texts. Copies of one text add none.
LEAST_CONTEXTS = 4
#: Dirichlet prior: texts of each class that every entry is taken to occur in beforehand.
PRIOR_TEXTS = 0.5
#: Lengths of the word beginnings that stand for inflected forms.
BEGINNINGS = (5, 4)
TOXIC_FROM = 0.3

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
               for b in range(256))
PASSAGE = "struct<first:int,last:int,score:double,expected:double>"


def plain_words(text: bytes) -> list[bytes]:
    """Words without ASCII punctuation, A-Z in lower case."""
    return text.translate(_PLAIN).split()


@dataclass
class Lexicon:
    """Log-odds of toxic words and beginnings, the cost of any other word and the curve."""

    weights: dict[bytes, float]
    other: float = -0.05
    scale: float = 1.0
    share: float = 0.0
    intercept: float = -50.0
    slope: float = 0.0
    heads: set[bytes] = field(default_factory=set)

    def __post_init__(self) -> None:
        self.heads = {w[:BEGINNINGS[-1]] for w in self.weights}

    def weight(self, word: bytes) -> float:
        """Log-odds of the word itself, else of its longest beginning in the lexicon."""
        for entry in _entries(word):
            if entry in self.weights:
                return self.weights[entry]
        return self.other

    def passages(self, text: bytes) -> list[tuple[int, int, float, float]]:
        """First and last word, score and chance expectation of each toxic passage."""
        words, size = plain_words(text), BEGINNINGS[-1]
        heads = self.heads
        places = [i for i, w in enumerate(words) if w[:size] in heads]
        found = maximal_segments([(i, x) for i in places if (x := self.weight(words[i])) > 0],
                                 self.other)
        # Karlin and Altschul: expected chance segments = share * length * exp(-scale * score)
        return [(a, b, s, self.share * len(words) * math.exp(-self.scale * s))
                for a, b, s in found]

    def evidence(self, text: bytes) -> float:
        """Summed surprise of the passages that chance would not bring about."""
        return sum(-math.log(max(e, 1e-300)) for *_, e in self.passages(text) if e < 1)

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.intercept + self.slope * evidence))))


def maximal_segments(gains: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, in one pass (Ruzzo and Tompa).

    `gains` lists places with a positive value, in order; every other place has the value
    `other`, which is below zero. Returns first place, last place and score of each segment.
    """
    segments: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
    total, after = 0.0, 0
    for place, gain in gains:
        total += other * (place - after)
        after = place + 1
        first, low = place, total
        total += gain
        while segments:
            k = len(segments) - 1
            while k >= 0 and segments[k][2] >= low:
                k -= 1
            if k < 0 or segments[k][3] >= total:
                break
            first, low = segments[k][0], segments[k][2]
            del segments[k:]
        segments.append((first, place, low, total))
    return [(a, b, high - low) for a, b, low, high in segments]


def _entries(word: bytes) -> tuple[bytes, ...]:
    """What may stand for a word in the lexicon: itself and its beginnings."""
    return (word, *(word[:n] + b"*" for n in BEGINNINGS))


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold an entry, and under the empty entry all texts and words."""
    for batch in small_batches(batches, 4_000):
        counts: dict[bytes, list[int]] = {}
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = plain_words((text or "").encode())
            for entry in {b"", *chain.from_iterable(map(_entries, words))}:
                counts.setdefault(entry, [0, 0, 0, 0])[toxic] += 1
            counts[b""][2 + toxic] += len(words)
        yield pa.RecordBatch.from_pydict(
            {"entry": pa.array(counts, pa.binary())}
            | {name: pa.array([c[i] for c in counts.values()], pa.int64())
               for i, name in enumerate(("texts0", "texts1", "words0", "words1"))})


def _contexts(labelled: DataFrame, entries: list[bytes]) -> dict[bytes, tuple[int, int]]:
    """For each entry: different words before it, and its occurrences, in the toxic texts."""
    wanted = set(entries)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter((entry, before) for text in batch["text"].to_pylist()
                            for words in [plain_words((text or "").encode())]
                            for before, word in zip([b"", *words], words)
                            for entry in _entries(word) if entry in wanted)
            yield pa.RecordBatch.from_pydict({
                "entry": pa.array([e for e, _ in found], pa.binary()),
                "before": pa.array([b for _, b in found], pa.binary()),
                "n": pa.array(found.values(), pa.int64())})

    counted = labelled.where("toxic = 1").mapInArrow(pairs, "entry binary, before binary, n long") \
        .groupBy("entry").agg(F.countDistinct("before").alias("before"), F.sum("n").alias("n"))
    return {bytes(r.entry): (r.before, r.n) for r in counted.collect()}


def fit_lexicon(labelled: DataFrame) -> Lexicon:
    """Fit to rows of (text, toxic); the caller bounds their number (see `labelled_texts`)."""
    counts = labelled.mapInArrow(
        _text_counts, "entry binary, texts0 long, texts1 long, words0 long, words1 long") \
        .groupBy("entry").agg(*(F.sum(c).alias(c) for c in ("texts0", "texts1", "words0", "words1")))
    counts = counts.persist()
    totals = counts.where(F.length("entry") == 0).first()
    if not totals or not totals.texts0 or not totals.texts1:
        return Lexicon({})

    def odds(texts: str) -> Column:
        have = F.col(texts) + PRIOR_TEXTS
        return F.log(have / (totals[texts] + 2 * PRIOR_TEXTS - F.col(texts) - PRIOR_TEXTS))

    lift = odds("texts1") - odds("texts0")
    error = F.sqrt(1 / (F.col("texts1") + PRIOR_TEXTS) + 1 / (F.col("texts0") + PRIOR_TEXTS))
    likely = {bytes(r.entry): r for r in counts.where(
        (F.length("entry") > 0) & (F.col("texts1") >= LEAST_CONTEXTS) & (lift >= LEAST_LIFT)
        & (lift / error >= LEAST_Z))
        .select("entry", "texts0", lift.alias("lift")).collect()}
    counts.unpersist()
    contexts = _contexts(labelled, list(likely))
    kept = {e: r for e, r in likely.items() if contexts.get(e, (0, 0))[0] >= LEAST_CONTEXTS}
    if not kept:
        return Lexicon({})
    heads = [e for e in kept if len(e) == BEGINNINGS[-1] + 1 and e.endswith(b"*")] or list(kept)
    toxic = min(0.5, sum(contexts[e][1] for e in heads) / max(1, totals.words1))
    clean = (sum(kept[e].texts0 for e in heads) + 1) / max(1, totals.words0)
    lexicon = Lexicon({e: r.lift for e, r in kept.items()},
                      other=min(-0.01, math.log(1 - toxic)), share=clean)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.evidence(x.as_py() or b"") for x in texts], pa.float64())

    fitted = labelled.select(evidence(F.col("text").cast("binary")).alias("x"), "toxic").toPandas()
    lexicon.intercept, lexicon.slope = _logistic(fitted["x"].to_numpy(), fitted["toxic"].to_numpy())
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton steps with a weak ridge."""
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -50, 50)))
        slope = design.T @ (y - p) - 0.1 * beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), max(0.0, float(beta[1]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of learning: a quarter of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def labelled_texts(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """At most about `fit_rows` labelled texts that are not held out, chosen by a hash of the id."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out())
    share = min(1.0, fit_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)) \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_texts(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add `toxicity` (0 to 1) and `toxic_passages`; input columns of those names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf(f"array<{PASSAGE}>")
    def passages(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()),
                                   ("score", pa.float64()), ("expected", pa.float64())]))
        names = ("first", "last", "score", "expected")
        return pa.array([[dict(zip(names, p)) for p in shared.value.passages(x.as_py() or b"")
                          if p[3] < 1] for x in texts], kind)

    evidence = F.aggregate("toxic_passages", F.lit(0.0),
                           lambda total, p: total - F.log(F.greatest(p["expected"], F.lit(1e-300))))
    line = F.lit(lexicon.intercept) + F.lit(lexicon.slope) * evidence
    return docs.withColumn("toxic_passages", passages(F.col(text).cast("binary"))) \
        .withColumn("toxicity", 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), line)))))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, learnt from the labels not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = fit_lexicon(labelled_texts(docs, read_table(spark, data_dir, "labels")))
    return score_texts(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
        F.size("toxic_passages").alias("n_passages"))
