"""A hierarchical Pitman-Yor language model, and the log-probability it gives to texts.

Tokens are the words of a text, A-Z read as a-z, and one end. The restaurant that a token sits in is
named by the token before it, which is an end for the first word of a text. All these restaurants
share one parent, whose base is uniform over the known tokens and one unknown.

* Training counts every (context, token) pair. Pairs are dealt out by both, so the pairs of a very
  common context or token spread over all buckets.
* A sweep seats the customers of each pair again, given all other tables from the sweep before:
  blocked Gibbs sampling. Buckets send the tables of their pairs to the tasks that keep the totals
  of each token, as a context and as a dish of the parent, and get the new totals back.
* A token's probability is the average of its predictive probabilities over several sweeps.
* Scoring shuffles the pairs of all texts to the bucket that knows them and adds up by text. Pairs
  that only occur in scored texts are in the buckets too, without customers.

The number of restaurants grows with the corpus; only five sums over all of them are kept on the driver.
A token is as often a context as it occurs, because every text begins after an end and has one.

Null and empty texts are a single end. Without any training text every token is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.buckets import bucket_count
from headliner.llm.words import mix, text_chunks, word_codes
from headliner.sources.tables import read_table

END = np.uint64(0x656E64)
STRENGTH = 1.0
BURN_IN = 2
SAMPLES = 3
CHUNK_TEXTS = 2_000
#: Parts that texts are scored in, one after the other.
ROUNDS = 4


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, code and context of every token of a text column."""
    own, codes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for row, data, bounds in text_chunks(texts):
        starts, _, words = word_codes(data, lower=True)
        cuts = np.searchsorted(starts, bounds[1:])
        text = np.searchsorted(bounds, starts, side="right") - 1
        own.append(row + np.insert(text, cuts, np.arange(len(bounds) - 1)))
        codes.append(np.insert(words, cuts, END))
    code = np.concatenate(codes)
    return np.concatenate(own), code, np.concatenate(([END], code))[:-1]


def pair_codes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(context) + word)


def group_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[:len(values)])


def deal(keys: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple]:
    """The part that each key belongs to, with the entries of every column."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    at = group_starts(part[order])
    for own in np.split(order, at[1:]) if len(at) else []:
        yield int(part[own[0]]), tuple(c[own] for c in columns)


@dataclass(frozen=True)
class Totals:
    """Sums over all restaurants."""

    tokens: int
    types: int
    discounts: tuple[float, float]  # of the contexts and of their parent
    guests: float                   # tables of all contexts, which are the parent's customers
    above: float                    # tables of the parent

    @property
    def base(self) -> float:
        """Weight of a new table in the parent, times the uniform chance of its dish."""
        return (STRENGTH + self.discounts[1] * self.above) / (self.types + 1)


def seat(customers: np.ndarray, weight: np.ndarray, discount: float,
         random: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take, seated one after the other.

    `weight` is that of a new table. Beyond the first eight customers the chance of a new table
    changes slowly, so groups of an eighth of those seated come in at once.
    """
    tables, seated = np.minimum(customers, 1).astype(np.int64), 1
    active = np.flatnonzero(customers > 1)
    while len(active):
        group = np.minimum(max(1, seated // 8), customers[active] - seated)
        chance = weight[active] / (weight[active] + seated - discount * tables[active])
        tables[active] += random.binomial(group, np.clip(chance, 0, 1))
        seated += max(1, seated // 8)
        active = active[customers[active] > seated]
    return tables


@dataclass
class Bucket:
    """Some (context, token) pairs with their customers, and the tokens that occur in them."""

    number: int
    keys: np.ndarray     # distinct tokens, ordered by the part that keeps their totals
    cuts: np.ndarray     # where each part starts
    context: np.ndarray  # place in `keys`
    word: np.ndarray
    n: np.ndarray

    @classmethod
    def merge(cls, number: int, counts: list[tuple], parts: int) -> Bucket:
        none = np.zeros(0, np.uint64)
        context, word, n = (np.concatenate([none.astype(t), *(c[i] for c in counts)])
                            for i, t in enumerate((np.uint64, np.uint64, np.int64)))
        pair = pair_codes(context, word)
        order = np.argsort(pair)
        at = group_starts(pair[order])
        n = np.add.reduceat(n[order], at) if len(at) else n
        context, word = context[order[at]], word[order[at]]
        keys, place = np.unique(np.concatenate((context, word)), return_inverse=True)
        part = keys % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        moved = np.empty(len(keys), np.uint32)
        moved[order] = np.arange(len(keys))
        cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        return cls(number, keys[order], cuts, *np.split(moved[place], 2), n.astype(np.uint32))

    def tables(self, known: Known, totals: Totals, sweep: int) -> np.ndarray:
        """A new seating of each pair, the same one whenever it is asked for."""
        weight = known.open_table(totals)[self.context] * known.chance(totals)[self.word]
        return seat(self.n.astype(np.int64), weight, totals.discounts[0],
                    np.random.default_rng([sweep, self.number]))

    def report(self, tables: np.ndarray) -> Iterator[tuple]:
        """Tables as a context and as a dish of each token, for the part that keeps its totals."""
        return self.by_part(*(np.bincount(place, tables, len(self.keys)).astype(np.uint32)
                              for place in (self.context, self.word)))

    def by_part(self, *columns: np.ndarray) -> Iterator[tuple]:
        for part, (a, b) in enumerate(zip(self.cuts[:-1], self.cuts[1:])):
            yield part, (self.number, *(x[a:b] for x in columns))


@dataclass
class Known:
    """Totals of the tokens of a bucket, in the order of its `keys`."""

    count: np.ndarray   # occurrences, which are also its customers as a context; after the last sweep only
    opened: np.ndarray  # tables as a context
    left: np.ndarray    # customers in the parent less the discount of their tables
    sums: np.ndarray    # guests and tables of the whole parent

    def open_table(self, totals: Totals) -> np.ndarray:
        return STRENGTH + totals.discounts[0] * self.opened

    def chance(self, totals: Totals) -> np.ndarray:
        """The parent's probability of each token."""
        return (self.left + totals.base) / (STRENGTH + totals.guests)


@dataclass
class Part:
    """Some tokens with their occurrences, and where the tokens of each bucket are among them."""

    number: int
    count: np.ndarray
    places: list[np.ndarray]

    @classmethod
    def gather(cls, number: int, rows: list[tuple]) -> Part:
        none = np.zeros(0, np.uint64)
        keys, place = np.unique(np.concatenate([none, *(r[1] for r in rows)]), return_inverse=True)
        count = np.bincount(place, np.concatenate([none, *(r[2] for r in rows)]), len(keys)).astype(np.int64)
        ends = np.cumsum([len(r[1]) for r in rows], dtype=np.int64)
        return cls(number, count, np.split(place.astype(np.uint32), ends[:-1]) if rows else [])

    def add_up(self, rows: list[tuple], column: int) -> np.ndarray:
        """Sum by token over the reports of all buckets."""
        total = np.zeros(len(self.count), np.int64)
        for place, row in zip(self.places, rows):
            total[place] += row[column]
        return total


def singly(rdd: RDD) -> RDD:
    """The same elements, each pickled on its own.

    Otherwise `zip` starts one more Python worker for each side, in every task, to pickle them again.
    """
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def dealt(messages: RDD, parts: int) -> RDD:
    """One list for each receiver, in the order of the senders."""
    return singly(messages.partitionBy(parts, int).mapPartitions(
        lambda rows: [sorted((r for _, r in rows), key=lambda r: r[0])]))


def new_totals(parts: RDD, reports: RDD, totals: Totals, buckets: int, sweep: int) -> tuple[RDD, Totals]:
    """Seat the parent's customers, and give each bucket the totals of its tokens."""
    def answer(x: tuple[Part, list]) -> Iterator[tuple]:
        part, rows = x
        opened, guests = part.add_up(rows, 1), part.add_up(rows, 2)
        above = seat(guests, np.full(len(guests), totals.base), totals.discounts[1],
                     np.random.default_rng([sweep, part.number, 1]))
        left = (guests - totals.discounts[1] * above).astype(np.float32)
        for row, own in zip(rows, part.places):
            count = part.count[own if sweep == BURN_IN + SAMPLES - 1 else own[:0]]
            yield row[0], (part.number, count.astype(np.uint32), opened[own].astype(np.uint32), left[own],
                           np.array([guests.sum(), above.sum()], float))

    def known(found: list[tuple]) -> Known:
        none = np.zeros(0)
        return Known(*(np.concatenate([none, *(r[i] for r in found)]) for i in (1, 2, 3)),
                    np.sum([r[4] for r in found], axis=0) if found else np.zeros(2))

    answers = singly(dealt(parts.zip(reports).flatMap(answer), buckets).map(known)).persist(StorageLevel.DISK_ONLY)
    guests, above = answers.map(lambda k: k.sums).collect()[0]
    free_shuffle(answers)
    return answers, replace(totals, guests=float(guests), above=float(above))


@dataclass
class Model:
    """Pair counts of the texts of `docs`, dealt out to buckets."""

    docs: DataFrame
    counts: RDD
    buckets: int


def chunks(rows: Iterator) -> Iterator[tuple[list, pa.Array]]:
    """A few thousand rows at a time, with their texts."""
    while batch := list(islice(rows, CHUNK_TEXTS)):
        yield batch, pa.array([None if r.text is None else bytes(r.text) for r in batch], pa.binary())


def count_pairs(docs: DataFrame, buckets: int, learnt: Column) -> RDD:
    """(context, token, customers) by bucket; texts that are not learnt from bring no customers."""
    def count(rows: Iterator) -> Iterator[tuple]:
        for batch, texts in chunks(rows):
            text, word, context = tokens(texts)
            pair = pair_codes(context, word)
            order = np.argsort(pair)
            at = group_starts(pair[order])
            n = np.add.reduceat(np.array([r.learnt for r in batch], np.uint32)[text[order]], at)
            first = order[at]
            by = np.argsort(context[first])  # equal neighbours are compressed
            first, n = first[by], n[by].astype(np.uint32)
            yield from deal(pair[first], buckets, context[first], word[first], n)

    return docs.select(F.col("text").cast("binary").alias("text"), learnt.alias("learnt")).rdd.mapPartitions(count)


def train(docs: DataFrame, buckets: int, learnt: Column | None = None) -> Model:
    """Count the pairs of `docs`; only texts that are `learnt` from, by default all, shape the model."""
    counts = count_pairs(docs, buckets, F.lit(True) if learnt is None else learnt)
    return Model(docs, counts.partitionBy(buckets, int), buckets)


def widened(model: Model, docs: DataFrame) -> Model:
    """The same model with the pairs of `docs` in its buckets."""
    if docs is model.docs:
        return model
    counts = model.counts.union(count_pairs(docs, model.buckets, F.lit(False)))
    return Model(docs, counts.partitionBy(model.buckets, int), model.buckets)


def free_shuffle(rdd: RDD) -> None:
    """Drop the shuffle files behind data that is stored by now, back to the last data that is stored too.

    Spark makes them again if it has to.
    """
    rdd._jrdd.rdd().cleanShuffleDependencies(True)


def seated(model: Model) -> tuple[RDD, list[tuple[RDD, Totals]]]:
    """The buckets, and the totals of the sweep before the first kept one and of each kept one."""
    width = max(1, model.buckets // 4)
    pairs = singly(model.counts.mapPartitionsWithIndex(
        lambda i, rows: [Bucket.merge(i, [r for _, r in rows], width)])).persist(StorageLevel.DISK_ONLY)
    once, twice = pairs.map(lambda b: np.array([np.count_nonzero(b.n == k) for k in (1, 2)])).sum()
    free_shuffle(model.counts)
    keys = dealt(pairs.flatMap(lambda b: b.by_part(
        b.keys, np.bincount(b.word, b.n, len(b.keys)).astype(np.uint32))), width)
    parts = singly(keys.mapPartitionsWithIndex(lambda i, rows: [Part.gather(i, r) for r in rows])) \
        .persist(StorageLevel.DISK_ONLY)
    share = lambda once, twice: float(np.clip(once / max(1.0, once + 2 * twice), 0.05, 0.95))

    def sizes(x: tuple[Part, list]) -> np.ndarray:
        part, guests = x[0], x[0].add_up(x[1], 2)
        return np.array([part.count.sum(), *(np.count_nonzero(k) for k in (part.count, guests == 1, guests == 2)),
                         guests.sum()])

    reports = dealt(pairs.flatMap(lambda b: b.report(np.minimum(b.n, 1))), width)
    size, types, *few, guests = parts.zip(reports).map(sizes).sum()
    free_shuffle(keys)
    totals = Totals(int(size), int(types), (share(once, twice), share(*few)), float(guests), float(types))
    sweeps = [new_totals(parts, reports, totals, model.buckets, 0)]
    for sweep in range(1, BURN_IN + SAMPLES):
        known, totals = sweeps[-1]
        reports = dealt(pairs.zip(known).flatMap(
            lambda x, totals=totals, sweep=sweep: x[0].report(x[0].tables(x[1], totals, sweep))), width)
        sweeps.append(new_totals(parts, reports, totals, model.buckets, sweep))
        if sweep < BURN_IN:
            known.unpersist()
    parts.unpersist()
    return pairs, sweeps[BURN_IN - 1:]


def probabilities(bucket: Bucket, known: list[Known], totals: list[Totals]) -> np.ndarray:
    """Average over the kept sweeps of each pair's probability."""
    chance = np.zeros(len(bucket.n))
    for i in range(1, len(known)):
        now, t = known[i], totals[i]
        tables = bucket.tables(known[i - 1], totals[i - 1], BURN_IN - 1 + i)
        room = now.open_table(t)[bucket.context] * now.chance(t)[bucket.word]
        chance += (bucket.n - t.discounts[0] * tables + room) / (STRENGTH + known[-1].count[bucket.context])
    return chance / (len(known) - 1)


def pair_scores(row: tuple, totals: list[Totals]) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each pair of a bucket, and the occurrences of each of its tokens."""
    known: list[Known] = []
    while isinstance(row, tuple):
        row, last = row
        known.insert(0, last)
    return np.log10(probabilities(row, known, totals)), known[-1].count


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of each row of (doc_id, text).

    `score` is the model's log10 probability of the text, `base_score` that of single tokens with
    one added to each count. Texts are scored in a few rounds, so that only the pairs of one
    round are on disk at a time.
    """
    buckets = model.buckets
    pairs, sweeps = seated(widened(model, docs))
    totals = [t for _, t in sweeps]
    size = totals[0].tokens
    whole = np.log10(size + totals[0].types + 1)
    scores = singly(reduce(RDD.zip, [known for known, _ in sweeps], pairs).map(
        lambda row: pair_scores(row, totals))).persist(StorageLevel.DISK_ONLY)
    scores.count()
    for known, _ in sweeps:
        known.unpersist()

    def ask(rows: Iterator) -> Iterator[tuple]:
        chunk = TaskContext.get().partitionId() * 1_000_003
        for batch, texts in chunks(rows):
            chunk += 1
            text, word, context = tokens(texts)
            pair = pair_codes(context, word)
            order = np.argsort(pair, kind="stable")
            own = [r.doc_id for r in batch], np.bincount(text, minlength=len(batch))
            for bucket, (codes, slots) in deal(pair[order], buckets, pair[order], text[order].astype(np.uint16)):
                at = group_starts(codes)
                times = np.diff(np.append(at, len(codes))).astype(np.uint32)
                yield bucket, (chunk, codes[at], times, slots, own)
                own = None

    def look_up(row: tuple) -> Iterator[tuple]:
        (bucket, (score, count)), asked = row
        if not asked:
            return
        code = pair_codes(bucket.keys[bucket.context], bucket.keys[bucket.word])  # in order since the merge
        count = count[bucket.word]
        for chunk, codes, times, slots, own in asked:
            at = np.repeat(np.searchsorted(code, codes), times)
            here = np.flatnonzero(np.bincount(slots))  # with many buckets, few texts have a pair in one
            yield chunk, (own, here.astype(np.uint16), *(np.bincount(slots, x[at])[here] for x in (
                score, np.log10(count + 1) - whole)), np.bincount(slots, count[at] > 0)[here].astype(np.uint32))

    def by_text(rows: Iterator[tuple]) -> Iterator[tuple]:
        sums: dict[int, np.ndarray] = {}
        owners: dict[int, tuple] = {}
        for chunk, (own, here, *found) in rows:
            if own:
                owners[chunk] = own
            if chunk not in sums:
                sums[chunk] = np.zeros((3, CHUNK_TEXTS))
            sums[chunk][:, here] += found
        for chunk, (ids, sizes) in owners.items():
            score, base, known = sums.pop(chunk)
            yield from zip(ids, sizes.tolist(), np.rint(known).astype(int).tolist(), [size] * len(ids),
                           base.tolist(), score.tolist())

    def scored(some: DataFrame) -> RDD:
        asked = singly(some.select("doc_id", F.col("text").cast("binary").alias("text")).rdd.mapPartitions(ask)
                       .partitionBy(buckets, int).mapPartitions(lambda rows: [[r for _, r in rows]]))
        found = pairs.zip(scores).zip(asked).flatMap(look_up).partitionBy(buckets, int).mapPartitions(by_text) \
            .persist(StorageLevel.DISK_ONLY)
        found.count()
        free_shuffle(found)
        return found

    rounds = min(ROUNDS, buckets)
    mine = F.pmod(F.xxhash64("doc_id"), F.lit(rounds))
    found = docs.sparkSession.sparkContext.union([scored(docs.where(mine == i)) for i in range(rounds)])
    pairs.unpersist()
    scores.unpersist()
    return docs.sparkSession.createDataFrame(found, (
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"),
        verifySchema=False)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a seventh of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model trained on those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, bucket_count(docs), ~held_out())
    return score_texts(docs, model).withColumn("held_out", held_out())
