"""Documents whose sets of word n-grams are nearly equal, joined through prefix trees.

1. Each text becomes its set of n-gram codes in one global order. Texts with equal sets are one
   set from here on.
2. All n-grams are ordered by how many sets hold them, rare ones first. Two sets that are similar enough
   share one of their first n-grams in that order, so only sets that do are candidates. A passage that
   many documents quote is common and ties none of them together, unless they hold little else. Sets
   with such an n-gram are linked in a chain by size, never in all pairs.
3. The sets of a group of candidates of about one size go into prefix trees, one for each class of
   linked sets. A search walks shared beginnings once, adds up the overlap and leaves a branch as
   soon as the codes left on both sides cannot reach the threshold. Linked trees are joined.
4. Groups of more than `BLOCK_SETS` sets are searched block against block in separate tasks, and
   the classes found there are joined afterwards. No link is lost.

Words are runs without white space, A-Z read as a-z. A text with fewer words than an n-gram is
one short n-gram. Null texts and texts without words have an empty set and no links. Rows with a
null id link only with equal sets; a component is named by its smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headliner.llm.buckets import bucket_count, pack, schema, small_batches, unpack
from headliner.operators.components import connected_components
from headliner.llm.words import coded_texts, mix, run_codes
from headliner.session import ensure_checkpoint_dir
from headliner.sources.tables import read_table

NGRAM_WORDS = 3
PERCENT = 90
BLOCK_SETS = 4_000
#: Bytes of n-gram and set codes that candidates are found by. Two codes that agree in these by chance
#: only put unlike sets into one group, where the search tells them apart.
GRAM_BYTES = 5
SET_BYTES = 6
#: Sets of a tree that are compared directly before the tree is searched.
HUBS = 8
#: Sets of up to this many are searched together with other small groups in one call.
BATCH_SETS = 2_000


def ngram_set(words: np.ndarray, n: int = NGRAM_WORDS) -> np.ndarray:
    """The distinct n-gram codes of a text, in ascending order."""
    if 0 < len(words) < n:
        return run_codes(words, len(words)) + np.uint64(len(words))
    return np.unique(run_codes(words, n))


def set_code(codes: np.ndarray) -> np.uint64:
    """A 64-bit code of a whole set."""
    return mix(np.array([mix(codes).sum(dtype=np.uint64) + np.uint64(len(codes))], np.uint64))[0]


def size_classes(size: int, percent: int = PERCENT) -> list[int]:
    """Largest sizes of the classes in which a set of `size` codes can meet a similar set."""
    top = 8
    while top < size:
        top = top * 3 // 2
    return [top, top * 3 // 2] if size * 100 // percent > top else [top]


def low_bytes(codes: np.ndarray, width: int) -> np.ndarray:
    """The lowest `width` bytes of each 64-bit code, as a row each."""
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]


def from_low_bytes(packed: np.ndarray, width: int) -> np.ndarray:
    """The numbers that rows of `width` bytes stand for."""
    whole = np.zeros((len(packed) // width, 8), np.uint8)
    whole[:, :width] = packed.reshape(-1, width)
    return whole.view("<i8").ravel()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def pack_by_set(bucket: np.ndarray, buckets: int, owner: np.ndarray, size: np.ndarray,
                columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Entries by bucket; the set they belong to and its size are stored once for each run of entries."""
    order = np.lexsort((owner, bucket))
    bucket, owner, size = bucket[order], owner[order], size[order]
    at = np.flatnonzero(run_starts(bucket, owner))
    entries = pack(bucket, buckets, {name: values[order] for name, values in columns.items()})
    sets = pack(bucket[at], buckets, {
        "owner": low_bytes(owner[at], SET_BYTES), "size": size[at].astype(np.uint32),
        "times": np.diff(np.append(at, len(bucket))).astype(np.uint32)})
    return pa.RecordBatch.from_arrays([*entries.columns, *sets.columns[1:]],
                                      [*entries.schema.names, *sets.schema.names[1:]])


def unpack_sets(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Set and size of every entry that `pack_by_set` stored."""
    times = unpack(rows, "times", np.uint32)
    return (np.repeat(from_low_bytes(unpack(rows, "owner", np.uint8), SET_BYTES), times),
            np.repeat(unpack(rows, "size", np.uint32).astype(np.int64), times))


def shared_grams(gram: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries whose n-gram is in several sets, one for each set, and how common it is.

    How common is the number of sets on a scale of eighths of a power of two.
    """
    order = np.lexsort((owner, gram))
    order = order[run_starts(gram[order], owner[order])]
    at = np.flatnonzero(run_starts(gram[order]))
    sets = np.diff(np.append(at, len(order)))
    common = np.repeat(np.rint(8 * np.log2(np.maximum(sets, 1))).astype(np.uint8), sets)
    return order[common > 0], common[common > 0]


def rarest_grams(gram: np.ndarray, common: np.ndarray, owner: np.ndarray, size: np.ndarray,
                 percent: int = PERCENT) -> np.ndarray:
    """Of the shared n-grams of some sets, those of which two similar sets have at least one in common.

    Of its `size` n-grams a set may lack few in a similar one; the rarest of them, that many and one
    more, cannot all be missing there. N-grams that no other set has come first and are not among the
    entries.
    """
    order = np.lexsort((gram, common, owner))
    new = run_starts(owner[order])
    at = np.flatnonzero(new)
    shared = np.diff(np.append(at, len(order)))
    place = np.arange(len(order)) - np.repeat(at, shared)
    size = size[order]
    return order[size - np.repeat(shared, shared) + place <= size - (percent * size + 99) // 100]


def chained(gram: np.ndarray, owner: np.ndarray, size: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Links between sets that share an n-gram and are next to each other in size, as rows of two."""
    order = np.lexsort((owner, size, gram))
    gram, owner, size = gram[order], owner[order], size[order]
    near = (gram[1:] == gram[:-1]) & (100 * size[:-1] >= percent * size[1:]) & (owner[1:] != owner[:-1])
    return np.unique(np.column_stack([owner[:-1][near], owner[1:][near]]), axis=0)


def enough(overlap: int, a: int, b: int, percent: int = PERCENT) -> bool:
    return 100 * overlap >= percent * (a + b - overlap)


def overlap_of(a: np.ndarray, b: np.ndarray) -> int:
    """Codes that two ascending arrays share."""
    if len(a) < len(b):
        a, b = b, a
    place = np.searchsorted(a, b)
    place[place == len(a)] = 0
    return int(np.count_nonzero(a[place] == b))


@dataclass
class Node:
    """A run of codes that all sets below share, and the least and largest size of those sets."""

    codes: np.ndarray
    least: int
    most: int
    whole: tuple[np.ndarray, int] | None = None  # the set that ends here, and its size
    below: dict[int, Node] = field(default_factory=dict)


class PrefixTree:
    """The sets of one class of linked documents.

    A set is an ascending array of codes, and a size that may also count codes no other set has.
    """

    def __init__(self, percent: int = PERCENT):
        self.percent = percent
        self.root = Node(np.zeros(0, np.int64), 1 << 62, 0)
        self.sets: list[tuple[np.ndarray, int]] = []
        self.hubs: list[tuple[np.ndarray, int]] = []  # sets that linked lately, which often link again

    def add(self, codes: np.ndarray, size: int) -> None:
        self.sets.append((codes, size))
        node, at = self.root, 0
        while True:
            node.least, node.most = min(node.least, size), max(node.most, size)
            if at == len(codes):
                node.whole = min(node.whole or (codes, size), (codes, size), key=lambda s: s[1])
                return
            child = node.below.get(int(codes[at]))
            if child is None:
                node.below[int(codes[at])] = Node(codes[at:], size, size, (codes, size))
                return
            run = min(len(child.codes), len(codes) - at)
            differ = np.flatnonzero(child.codes[:run] != codes[at:at + run])
            shared = int(differ[0]) if len(differ) else run
            if shared < len(child.codes):
                upper = Node(child.codes[:shared], child.least, child.most)
                upper.below[int(child.codes[shared])] = child
                child.codes = child.codes[shared:]
                node.below[int(codes[at])] = upper
                child = upper
            node, at = child, at + shared

    def links(self, codes: np.ndarray, size: int) -> bool:
        """Whether any set of the tree is similar enough."""
        for i, (hub, n) in enumerate(self.hubs):
            if enough(overlap_of(codes, hub), size, n, self.percent):
                self.hubs.insert(0, self.hubs.pop(i))
                return True
        open_ = [(self.root, 0, 0)]
        while open_:
            node, depth, overlap = open_.pop()
            left = len(codes)
            if len(node.codes):
                overlap += overlap_of(codes, node.codes)
                depth += len(node.codes)
                left -= int(np.searchsorted(codes, node.codes[-1], side="right"))
            if node.whole is not None and enough(overlap, size, node.whole[1], self.percent):
                self.hubs = [node.whole, *self.hubs[:HUBS - 1]]
                return True
            reach = overlap + min(left, node.most - depth)
            if enough(reach, size, max(node.least, reach), self.percent):
                open_.extend((child, depth, overlap) for child in node.below.values())
        return False


def linked_classes(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set, the place of the first set of its class of directly or indirectly linked ones.

    Codes are renumbered by how many sets hold them. Trees start with the most common codes, so they
    share long beginnings. Two similar sets also share one of their rarest codes, so an index of
    those tells which trees to search.
    """
    _, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    shared = np.count_nonzero(counts > 1)
    ranked = np.split(rank[where], np.cumsum([len(s) for s in sets])[:-1])
    trees: dict[int, tuple[PrefixTree, list[int]]] = {}
    home_of = list(range(len(sets)))  # by place: the tree that took the set's tree in, or itself
    holders: dict[int, set[int]] = {}

    def tree_of(place: int) -> int:
        while home_of[place] != place:
            home_of[place] = place = home_of[home_of[place]]
        return place

    for place, codes in enumerate(ranked):
        size = len(codes)
        codes = np.sort(codes)
        rare = codes[(percent * size + 99) // 100 - 1:]
        codes, rare = codes[codes < shared], rare[rare < shared].tolist()
        near = {tree_of(p) for code in rare for p in holders.get(code, ())}
        linked = [t for t in sorted(near) if trees[t][0].links(codes, size)]
        home = max(linked, key=lambda t: len(trees[t][1]), default=place)
        tree, places = trees.setdefault(home, (PrefixTree(percent), []))
        for other in linked:
            if other != home:
                gone, moved = trees.pop(other)
                for codes_, size_ in gone.sets:
                    tree.add(codes_, size_)
                places.extend(moved)
                home_of[other] = home
        home_of[place] = home
        tree.add(codes, size)
        places.append(place)
        for code in rare:
            known = holders.setdefault(code, set())
            if len(known) > 1:
                known = holders[code] = {tree_of(p) for p in known}
            known.add(home)
    first = [0] * len(sets)
    for _, places in trees.values():
        least = min(places)
        for p in places:
            first[p] = least
    return first


def _sets(batch: pa.RecordBatch, n: int) -> Iterator[np.ndarray]:
    return (ngram_set(words, n) for words in coded_texts(batch["text"], lower=True))


def similar_documents(docs: DataFrame, n: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of `docs` (doc_id, text)."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    buckets = bucket_count(docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), int(set_code(s).view(np.int64)) if len(s) else None,
                      size_classes(len(s), percent)) for s in _sets(batch, n)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.int64()),
                 pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2] for f in found], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "code", "sizes"])

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            unique = {int(set_code(s)): s for s in _sets(batch, n) if len(s)}
            if unique:
                sizes = np.array([len(s) for s in unique.values()])
                code = np.concatenate(list(unique.values()))
                yield pack_by_set(code % np.uint64(buckets), buckets, np.repeat(np.array(list(unique), np.uint64), sizes),
                                  np.repeat(sizes, sizes), {"gram": low_bytes(code // np.uint64(buckets), GRAM_BYTES)})

    def shared(rows: pa.Table) -> pa.Table:
        gram = from_low_bytes(unpack(rows, "gram", np.uint8), GRAM_BYTES)
        owner, size = unpack_sets(rows)
        kept, common = shared_grams(gram, owner)
        owner = owner[kept].view(np.uint64)
        found = pack_by_set(mix(owner) % np.uint64(buckets), buckets, owner, size[kept],
                            {"gram": low_bytes(gram[kept], GRAM_BYTES), "common": common})
        source = pa.array(np.full(found.num_rows, rows["bucket"][0].as_py(), np.int32))
        return pa.Table.from_batches([found]).append_column("source", source)

    def rarest(rows: pa.Table) -> pa.Table:
        source = np.repeat(rows["source"].to_numpy(), [len(x) for x in rows["common"].to_pylist()])
        gram = mix(from_low_bytes(unpack(rows, "gram", np.uint8), GRAM_BYTES).view(np.uint64)
                   + (source.astype(np.uint64) << np.uint64(8 * GRAM_BYTES)))
        owner, size = unpack_sets(rows)
        kept = rarest_grams(gram, unpack(rows, "common", np.uint8), owner, size, percent)
        return pa.Table.from_batches([pack(gram[kept], buckets, {
            "gram": gram[kept], "owner": low_bytes(owner[kept], SET_BYTES), "size": size[kept].astype(np.uint32)})])

    def candidates(rows: pa.Table) -> pa.Table:
        links = chained(unpack(rows, "gram", np.uint64), from_low_bytes(unpack(rows, "owner", np.uint8), SET_BYTES),
                        unpack(rows, "size", np.uint32).astype(np.int64), percent)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    described = docs.mapInArrow(describe, "doc_id long, n_shingles long, code long, sizes array<long>").checkpoint()
    near = connected_components(
        docs.mapInArrow(grams, schema("gram", "owner", "size", "times"))
        .groupBy("bucket").applyInArrow(shared, schema("gram", "common", "owner", "size", "times") + ", source int")
        .groupBy("bucket").applyInArrow(rarest, schema("gram", "owner", "size")).groupBy("bucket")
        .applyInArrow(candidates, "a long, b long")).withColumnRenamed("node", "short").checkpoint()

    # One document stands for each set. Candidates meet only within a class of sizes, and larger
    # groups are cut into blocks that meet pairwise.
    sized = described.where("code IS NOT NULL").groupBy(F.col("code").alias("node")) \
        .agg(F.min("doc_id").alias("doc_id"), F.first("sizes").alias("sizes")) \
        .withColumn("short", F.col("node").bitwiseAND(F.lit((1 << 8 * SET_BYTES) - 1))) \
        .join(near, "short").withColumn("size", F.explode("sizes")) \
        .select("doc_id", "node", F.xxhash64("component", "size").alias("group")).checkpoint()
    blocks = sized.groupBy("group").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1") \
        .withColumn("blocks", F.ceil(F.col("sets") / BLOCK_SETS).cast("int"))
    batches = max(1, sized.count() // BATCH_SETS)
    members = sized.join(blocks, "group") \
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("block", F.when(F.col("blocks") == 1, F.concat(
            F.lit("s"), F.pmod(F.xxhash64("group"), F.lit(batches)))).otherwise(
            F.concat_ws(" ", "group", F.least("own", "other"), F.greatest("own", "other")))) \
        .groupBy("doc_id").agg(F.first("node").alias("node"),
                               F.collect_set(F.struct("group", "block")).alias("places"))

    def full_sets(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_:
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["places"],
                 pa.array([s.tobytes() for s in _sets(batch, n)], pa.binary())],
                ["node", "places", "codes"])

    def classes(rows: pa.Table) -> pa.Table:
        groups: dict[int, dict[int, np.ndarray]] = {}
        for node, group, codes in zip(*(rows[c].to_pylist() for c in ("node", "group", "codes"))):
            groups.setdefault(group, {})[node] = np.frombuffer(codes, np.uint64)
        a, b = [], []
        for group in groups.values():
            nodes = sorted(group, key=lambda x: (len(group[x]), x))
            first = linked_classes([group[x] for x in nodes], percent)
            a += [nodes[f] for f in first]
            b += nodes
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    linked = connected_components(
        docs.join(members, "doc_id").select("node", "places", "text")
        .mapInArrow(full_sets, "node long, places array<struct<group:bigint,block:string>>, codes binary")
        .select("node", "codes", F.inline("places"))
        .groupBy("block").applyInArrow(classes, "a long, b long"))
    named = described.join(linked.withColumnRenamed("node", "code"), "code", "left") \
        .withColumn("component", F.coalesce("component", "code"))
    least = named.where("component IS NOT NULL").groupBy("component") \
        .agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set size and component of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))
