"""TF-IDF features: terms, n-gram counts, vocabulary, idf, weights and sparse vectors.

Plan shape, chosen for very large corpora:

* the texts are grouped by document, which needs no shuffle where they already lie
  together; each document's n-grams are then counted within its own row, a batch of
  documents at a time, so no hash table or sort ever holds the n-grams of many documents;
* most n-grams are rare, and only the ``max_features`` most frequent are kept. Their
  occurrences are first added up in a fixed number of slots by hash, and only n-grams of
  heavy slots are written out and counted one by one;
* the vocabulary is bounded by ``max_features``, so every task has all of it. Packed counts
  hold the n-grams of a document in one row, and are weighted and normalised within it;
  only results that need a row for each term are unpacked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headliner.functions.text import STOP_WORDS, terms
from headliner.operators.ranking import bounded_broadcast


Keys = str | Sequence[str]

#: Slots that terms are added up in by hash, a power of two; about a megabyte for each task.
SLOTS = 2 ** 20


def _keys(key_col: Keys) -> list[str]:
    """Key columns of a document: one name or several (for example a key and its split)."""
    return [key_col] if isinstance(key_col, str) else list(key_col)


def analyze_text(docs: DataFrame, key_col: Keys, text_col: str,
                 stop_words: Sequence[str] = STOP_WORDS, out: str = "tokens") -> DataFrame:
    """Lower-cased word tokens of two or more characters, stop words removed."""
    return docs.select(*_keys(key_col), terms(text_col, stop_words).alias(out))


def _word_codes(words: pa.Array) -> np.ndarray:
    found = words.dictionary_encode("encode")
    return hash_array(found.dictionary.to_numpy(zero_copy_only=False).astype(object))[found.indices.to_numpy()]


def _ngram_slots(codes: np.ndarray, n: int, slots: int) -> np.ndarray:
    """The slot of the n words from each place on."""
    last = max(0, len(codes) - n + 1)
    mixed = np.zeros(last, np.uint64)
    for i in range(n):
        mixed = (mixed + codes[i:last + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return (mixed & np.uint64(slots - 1)).astype(np.int64)


def _counted_ngrams(docs: pa.Array, n_min: int, n_max: int, held: np.ndarray | None) -> pa.Array:
    """The distinct n-grams of each document with their counts; a document is a list of token lists."""
    texts = docs.flatten()
    words = texts.flatten().cast(pa.large_string())
    text = pc.list_parent_indices(texts).to_numpy()
    doc = pc.list_parent_indices(docs).to_numpy()[text]
    codes = None if held is None else _word_codes(words)
    space = pa.scalar(" ", pa.large_string())
    grams, owners = [], []
    for n in range(n_min, n_max + 1):
        whole = text[:max(0, len(text) - n + 1)] == text[n - 1:]
        if held is not None:
            whole &= held[_ngram_slots(codes, n, len(held))]
        starts = np.flatnonzero(whole)
        parts = [words.take(pa.array(starts + i)) for i in range(n)]
        grams.append(pc.binary_join_element_wise(*parts, space, null_handling="skip") if n > 1 else parts[0])
        owners.append(doc[starts])
    found = pa.concat_arrays(grams).dictionary_encode("encode")
    size = max(1, len(found.dictionary))
    pairs, counts = np.unique(np.concatenate(owners) * size + found.indices.to_numpy(), return_counts=True)
    ends = np.searchsorted(pairs, np.arange(len(docs) + 1) * size)
    terms_found = found.dictionary.take(pa.array(pairs % size)).cast(pa.string())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [terms_found, pa.array(counts, pa.int64())], ["term", "count"]))


def ngram_counts(tokens: DataFrame, key_col: Keys, tokens_col: str = "tokens",
                 n_min: int = 1, n_max: int = 3, held: np.ndarray | None = None,
                 packed: bool = False) -> DataFrame:
    """(keys..., term, count) for every distinct n-gram of each document.

    ``held`` says for each slot whether its n-grams are wanted; the others are left out.
    With ``packed``, each document has one row with all of them in ``ngrams``.
    """
    keys = _keys(key_col)
    docs = tokens.groupBy(*keys).agg(F.collect_list(tokens_col).alias("_texts"))
    count = F.arrow_udf(lambda texts: _counted_ngrams(texts, n_min, n_max, held),
                        "array<struct<term:string,count:bigint>>")
    found = docs.select(*keys, count("_texts").alias("ngrams"))
    return found if packed else unpacked(found, keys)


def unpacked(packed: DataFrame, key_col: Keys) -> DataFrame:
    """One row for each n-gram of packed counts, or for each term of packed weights."""
    return packed.select(*_keys(key_col), F.inline("ngrams" if "ngrams" in packed.columns else "weights"))


def _slot_loads(tokens: DataFrame, tokens_col: str, n_max: int, slots: int) -> DataFrame:
    """(_slot, _load): how many n-grams of all texts fall into each slot."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(slots, np.int64)
        for batch in batches:
            text = pc.list_parent_indices(batch.column(0)).to_numpy()
            codes = _word_codes(batch.column(0).flatten())
            loads += np.bincount(np.concatenate([
                _ngram_slots(codes, n, slots)[text[:max(0, len(text) - n + 1)] == text[n - 1:]]
                for n in range(1, n_max + 1)]), minlength=slots)
        used = np.flatnonzero(loads)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(loads[used])], ["_slot", "_load"])

    return tokens.select(tokens_col).mapInArrow(add_up, "_slot long, _load long") \
        .groupBy("_slot").agg(F.sum("_load").alias("_load"))


def vocabulary_counts(tokens: DataFrame, vocabulary: DataFrame, key_col: Keys, tokens_col: str = "tokens",
                      n_max: int = 3, packed: bool = False) -> DataFrame:
    """:func:`ngram_counts` without most n-grams that are not in ``vocabulary``, which is bounded.

    Tokens hold no spaces.
    """
    held = np.zeros(SLOTS, bool)
    for row in vocabulary.select("term").collect():
        words = row["term"].split(" ")
        held[_ngram_slots(_word_codes(pa.array(words)), len(words), SLOTS)] = True
    return ngram_counts(tokens, key_col, tokens_col, 1, n_max, held, packed)


def _statistics(counts: DataFrame, min_df: int) -> DataFrame:
    return counts.groupBy("term").agg(
        F.count(F.lit(1)).cast("bigint").alias("doc_freq"),
        F.sum("count").cast("bigint").alias("term_freq"),
    ).where(F.col("doc_freq") >= F.lit(int(min_df)))


def _most_frequent(slots: DataFrame, counts_in: Callable[[DataFrame], DataFrame], min_df: int,
                   most: int) -> DataFrame:
    """The ``most`` frequent terms in at least ``min_df`` documents, ties to the term that sorts first.

    A term is at most as frequent as all terms of its slot together. So once ``most`` terms are
    known, slots below the last of them cannot hold a better one. ``counts_in`` gives the counts
    of the terms in some slots.
    """
    slots = slots.cache()

    def best(some: DataFrame) -> DataFrame:
        return _statistics(counts_in(some.select("_slot")), min_df).orderBy(F.desc("term_freq"), "term") \
            .limit(most).cache()

    heavy = slots.orderBy(F.desc("_load")).limit(4 * most).cache()
    found = best(heavy)
    tried, lightest = heavy.agg(F.count(F.lit(1)), F.min("_load")).first()
    n, last = found.agg(F.count(F.lit(1)), F.min("term_freq")).first()
    if tried == slots.count() or (n == most and last > lightest):
        return found
    return best(slots.where(F.col("_load") >= (last if n == most else int(min_df))))


def _numbered(kept: DataFrame) -> DataFrame:
    by_term = Window.orderBy("term")
    return kept.select("term", (F.row_number().over(by_term) - 1).cast("int").alias("term_id"),
                       "doc_freq", "term_freq")


def fit_vocabulary(counts: DataFrame, min_df: int = 3, max_features: int | None = 5000) -> DataFrame:
    """Terms in at least ``min_df`` documents, then the ``max_features`` most frequent.

    Frequency ties go to the term that sorts first; ``term_id`` numbers the kept
    terms in code-point order from 0.
    """
    if max_features is None:
        return _numbered(_statistics(counts, min_df))
    counts = counts.withColumn("_slot", F.xxhash64("term").bitwiseAND(F.lit(SLOTS - 1)))
    return _numbered(_most_frequent(
        counts.groupBy("_slot").agg(F.sum("count").alias("_load")),
        lambda some: counts.join(F.broadcast(some), "_slot", "left_semi"), min_df, int(max_features)))


def fit_ngram_vocabulary(tokens: DataFrame, key_col: Keys, min_df: int = 3, max_features: int = 5000,
                         tokens_col: str = "tokens", n_max: int = 3) -> DataFrame:
    """:func:`fit_vocabulary` of the n-grams of token lists, without writing out the rare ones.

    Tokens hold no spaces.
    """
    def counts_in(some: DataFrame) -> DataFrame:
        held = np.zeros(SLOTS, bool)
        held[some.toPandas()["_slot"].to_numpy(int)] = True
        return ngram_counts(tokens, key_col, tokens_col, 1, n_max, held)

    return _numbered(_most_frequent(_slot_loads(tokens, tokens_col, n_max, SLOTS), counts_in, min_df,
                                    int(max_features)))


def fit_idf(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """Smoothed idf: ``ln((1 + N) / (1 + doc_freq)) + 1``; a term in every document gets 1."""
    return vocabulary.withColumn(
        "idf", F.log((F.lit(1.0 + n_docs)) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0))


def _weights(ngrams: pa.Array, terms: pa.Array, ids: np.ndarray, idf: np.ndarray) -> pa.Array:
    """The weights of each document's n-grams that are in ``terms``, by ascending term id."""
    found = ngrams.flatten()
    place = pc.index_in(found.field("term"), terms)
    known = pc.is_valid(place).to_numpy(zero_copy_only=False)
    at, doc = place.drop_null().to_numpy(), pc.list_parent_indices(ngrams).to_numpy()[known]
    raw = found.field("count").to_numpy()[known] * idf[at]
    weight = raw / np.sqrt(np.bincount(doc, raw * raw, len(ngrams)))[doc]
    order = np.lexsort((ids[at], doc))
    ends = np.searchsorted(doc, np.arange(len(ngrams) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(ids[at][order], pa.int32()), pa.array(weight[order])], ["term_id", "weight"]))


def tfidf_transform(counts: DataFrame, vocabulary: DataFrame, key_col: Keys) -> DataFrame:
    """(keys..., term_id, weight): count x idf of vocabulary terms, L2-normalised per document.

    Terms outside the vocabulary are dropped before normalising; documents with
    no vocabulary term have no rows. The vocabulary is capped (``max_features``
    rows), so it is broadcast and the counts are never shuffled to meet it.
    Packed counts give packed weights: one row for each document, with ``weights``.
    """
    keys = _keys(key_col)
    if "ngrams" in counts.columns:
        rows = vocabulary.select("term", "term_id", "idf").collect()
        terms_known, ids = pa.array([r["term"] for r in rows], pa.string()), np.array([r["term_id"] for r in rows], int)
        idf = np.array([r["idf"] for r in rows], float)
        weigh = F.arrow_udf(lambda ngrams: _weights(ngrams, terms_known, ids, idf),
                            "array<struct<term_id:int,weight:double>>")
        return counts.select(*keys, weigh("ngrams").alias("weights"))
    vocab = bounded_broadcast(vocabulary.select("term", "term_id", "idf"))
    raw = counts.join(vocab, "term").select(*keys, "term_id",
                                            (F.col("count") * F.col("idf")).alias("_raw"))
    per_doc = Window.partitionBy(*keys)
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(per_doc))
    return raw.select(*keys, "term_id", (F.col("_raw") / norm).alias("weight"))


def assemble_features(weights: DataFrame, docs: DataFrame, key_col: str, size: int) -> DataFrame:
    """One sparse row per document: ``size``, ascending ``indices`` and their ``values``.

    ``docs`` lists every document (one row per key); a document without terms
    gets empty arrays. ``weights`` may be packed.
    """
    packed = weights.select(key_col, F.col("weights").alias("_tw")) if "weights" in weights.columns else \
        weights.groupBy(key_col).agg(F.array_sort(F.collect_list(F.struct("term_id", "weight"))).alias("_tw"))
    j = docs.select(key_col).join(packed, key_col, "left")
    tw = F.coalesce(F.col("_tw"), F.array().cast("array<struct<term_id:int,weight:double>>"))
    return j.select(key_col, F.lit(int(size)).cast("int").alias("size"),
                    F.transform(tw, lambda x: x["term_id"]).alias("indices"),
                    F.transform(tw, lambda x: x["weight"]).alias("values"))


def top_terms_per_class(weights: DataFrame, classes: DataFrame | None, vocabulary: DataFrame,
                        key_col: str, class_col: str, k: int = 10) -> DataFrame:
    """Per class, the ``k`` terms with the largest summed weight (rounded to 6 places).

    ``weights`` either carries ``class_col`` already (pass ``classes=None``) or
    is joined to ``classes`` on the key. Ties go to the term that sorts first;
    ``rank`` runs from 1. The (class, term) table has at most classes x
    vocabulary rows, so ranking it is cheap.
    """
    j = weights if classes is None else weights.join(classes.select(key_col, class_col), key_col)
    sums = j.groupBy(class_col, "term_id").agg(F.round(F.sum("weight"), 6).alias("weight_sum"))
    sums = sums.join(bounded_broadcast(vocabulary.select("term_id", "term")), "term_id")
    order = Window.partitionBy(class_col).orderBy(F.desc("weight_sum"), F.col("term"))
    ranked = sums.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        F.col(class_col).alias("category"), "rank", "term", "weight_sum")
